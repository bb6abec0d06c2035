"""End-to-end pipeline tests, with each stage checked against a Python or SQL reference."""

import math
import os
from pathlib import Path

import pytest

from sectorsift.models.cascade import Cascade
from sectorsift.queries import cleaning_sql, duplicates_sql, labels_sql, modelling
from sectorsift.sources.tables import SCHEMAS, load, table_path
from tests import brute_force
from tests.brute_force import Page, is_usable_code, pad_code, load_reference_dataset
from tests.exact_fit import assert_near_optimal
from tests.support import as_tuples, assert_rows_equal, read_rows, run_sql, write_rows


def _expected_cleaning_results(
    data_dir: str, harvest: list[tuple], folder: Path
) -> tuple[dict, set, dict]:
    """Return each harvested row's code, the rows kept by deduplication, and the cleaned texts."""
    for name in SCHEMAS.keys() - {"corpus", "harvest"}:
        (folder / f"{name}.parquet").symlink_to(table_path(data_dir, name))
    write_rows(folder, "harvest", harvest)
    write_rows(folder, "corpus", [])

    def select(columns: str, table: str) -> list[tuple]:
        return as_tuples(run_sql(str(folder), f"SELECT {columns} FROM {table}"))

    codes = dict(select("row_no, code", f"({labels_sql.LABELLED_PAGES})"))
    corpus_rows = [
        (*row, html and Page(html).content, codes[row[0]]) for *row, html in harvest
    ]
    write_rows(folder, "corpus", corpus_rows)
    filtered_sql = cleaning_sql.filter_long_labelled(
        cleaning_sql.scrubbed(duplicates_sql.OWNERS_CORPUS)
    )
    deduplicated_ids = {
        row_no for (row_no,) in select("row_no", duplicates_sql.OWNERS_CORPUS)
    }
    return (
        codes,
        deduplicated_ids,
        dict(select("row_no, text", cleaning_sql.without_stopwords(filtered_sql))),
    )


def test_sites_to_model(spark, sample_dir, tmp_path):
    harvest = load_reference_dataset(sample_dir).harvest(10_000)
    codes, deduplicated_ids, texts = _expected_cleaning_results(
        sample_dir, harvest, tmp_path
    )
    expected = []
    for line_no, entity_id, _, html in harvest:
        drop_reasons = {
            "no_page": html is None,
            "duplicate": line_no not in deduplicated_ids,
            "unlabelled": codes[line_no] is None,
            "short": line_no not in texts,
            "bad_code": not is_usable_code(codes[line_no]),
        }
        outcome = next(filter(drop_reasons.get, drop_reasons), "usable")
        details = (
            (pad_code(codes[line_no]), texts[line_no])
            if outcome == "usable"
            else (None, None)
        )
        expected.append((line_no, entity_id, outcome, *details))
    result_df = modelling.sites_to_model(spark, sample_dir)
    assert_rows_equal(result_df.drop("split", "predicted"), expected)

    assert result_df.filter("(split IS NULL) = (outcome = 'usable')").isEmpty()
    assert result_df.filter("(predicted IS NULL) = (split <=> 'test')").isEmpty()
    train, test = (
        result_df.filter(result_df.split == split).collect()
        for split in ("train", "test")
    )
    assert len(test) == math.ceil((len(train) + len(test)) / 5)
    idfs = brute_force.compute_idfs([row.text for row in train + test])
    examples = [(brute_force.tfidf(row.text, idfs), row.code) for row in train]
    assert_near_optimal(
        examples, [(brute_force.tfidf(r.text, idfs), r.predicted) for r in test], True
    )


def test_register_audit(spark, sample_dir, tmp_path):
    reference = load_reference_dataset(sample_dir)
    expected = {}
    harvest = sorted(tuple(row.values()) for row in read_rows(sample_dir, "harvest"))
    codes, _, texts = _expected_cleaning_results(sample_dir, harvest, tmp_path)
    for row_no, entity_id, *_ in harvest:
        if (text := texts.get(row_no)) is not None:
            code_pair = pad_code(codes[row_no]), reference.predict(text)
            probabilities = [reference.probability(text, code) for code in code_pair]
            depth = len(os.path.commonprefix(code_pair))
            expected[entity_id] = entity_id, row_no, *code_pair, depth, *probabilities
    assert_rows_equal(modelling.register_audit(spark, sample_dir), expected.values())


@pytest.mark.usefixtures("without_broadcasts")
def test_assesses_malformed_codes_with_model_too_large_to_broadcast(spark, awkward_dir):
    model = Cascade.from_weights(load(spark, awkward_dir, "cascade_model"))
    df = load(spark, awkward_dir, "corpus").dropna(subset="code")
    reference = load_reference_dataset(awkward_dir)
    expected = [
        (row.row_no, reference.probability(row.text, row.code)) for row in df.collect()
    ]
    assert_rows_equal(model.assess(df).select("row_no", "code_probability"), expected)
