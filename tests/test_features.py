"""Test features, estimates, labels and metrics against worked examples and reference code."""

import math
from collections import Counter, defaultdict
from pathlib import Path

import pytest
from pyspark.errors import PySparkException

from sectorsift.operators import labels, tfidf
from sectorsift.queries.labels import train_val_test_split
from sectorsift.sources.tables import load
from tests import brute_force
from tests.support import assert_rows_equal, read_rows


def test_tfidf_worked_example(spark):
    documents = spark.sql("""
        FROM VALUES (1, 'bakker brood brood'), (2, 'bakker taart'), (3, 'garage auto a')
        AS documents(row_no, text)
    """)
    weights = tfidf.term_weights(documents, tfidf.fit_vocabulary(documents))
    expected = [0.409742, 0.912202, 0.605349, 0.795961, 0.707107, 0.707107]
    assert [row.weight for row in sorted(weights.collect())] == pytest.approx(
        expected, abs=1e-6
    )


@pytest.mark.parametrize("merge_limit", [10**9, 0])
def test_bounded_vocabulary_keeps_most_frequent_terms(
    spark, awkward_dir, monkeypatch, merge_limit
):
    monkeypatch.setattr(tfidf, "_MAX_MERGED_TERMS", merge_limit)
    idfs = brute_force.compute_idfs(
        [row["text"] for row in read_rows(awkward_dir, "corpus")], 55
    )
    vocabulary = tfidf.fit_vocabulary(load(spark, awkward_dir, "corpus"), 55)
    expected = [(feature, *entry) for feature, entry in enumerate(idfs.items())]
    assert_rows_equal(vocabulary.select("feature", "term", "idf"), expected)


def _subword_rows(
    data_dir: str, tokenizer_dir: Path, splits: dict[int, tuple]
) -> list[tuple]:
    """Tokenize the labelled rows and pad each to the longest sequence in its split."""
    tokenizer_path = str(tokenizer_dir / "byte_bpe_50k.json")
    tokenizer = pytest.importorskip("tokenizers").Tokenizer.from_file(tokenizer_path)
    rows = [row for row in read_rows(data_dir, "corpus") if row["code"] is not None]
    classes, max_lengths = sorted({row["code"] for row in rows}), Counter()
    for row in rows:
        row["ids"] = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids[
            :512
        ]
        row["split"] = splits.get(row["row_no"], ())
        max_lengths |= {row["split"]: len(row["ids"])}

    def pad_and_mask(row: dict) -> tuple[list, list]:
        pad_length = max_lengths[row["split"]] - len(row["ids"])
        return (
            row["ids"] + [50256] * pad_length,
            [1] * len(row["ids"]) + [0] * pad_length,
        )

    return [
        (r["row_no"], *r["split"], *pad_and_mask(r), classes.index(r["code"]))
        for r in rows
    ]


def _texts_by_root(data_dir: str) -> dict[str, list]:
    texts = defaultdict(list)
    for row in read_rows(data_dir, "corpus"):
        if brute_force.is_usable_code(row["code"]):
            texts[brute_force.pad_code(row["code"])[0]].append(row["text"])
    return texts


def test_unknown_codes_and_label_ids_raise(spark):
    dictionary = labels.build_label_dictionary(spark.sql("SELECT '47110' AS code"))
    with pytest.raises(PySparkException, match="Unknown code: 62010"):
        labels.encode_labels(spark.sql("SELECT '62010' AS code"), dictionary).collect()
    with pytest.raises(PySparkException, match="Unknown label_id: 1"):
        labels.decode_labels(spark.sql("SELECT 1 AS label_id"), dictionary).collect()
