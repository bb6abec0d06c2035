"""Tests for the cleaning job, its settings and the variant store."""

from collections.abc import Iterator
from dataclasses import replace
from pathlib import Path

import pytest

from sectorsift.operators.duplicates import DedupPolicy, deduplicate
from sectorsift.plans.cleaning import PLAIN_WORDS, CleaningSteps, run_cleaning
from sectorsift.queries import cleaning, cleaning_sql, duplicates_sql, labels_sql
from sectorsift.sources import filesystem, versions
from sectorsift.sources.resources import Resources
from sectorsift.sources.shards import (
    delete_entities,
    read_shards,
    rewrite_shards,
    write_shards,
)
from sectorsift.sources.tables import SCHEMAS, load, table_path
from tests.brute_force import Page
from tests.support import (
    as_tuples,
    assert_matches_sql,
    assert_rows_equal,
    get_parquet_mtimes,
    read_rows,
    run_sql,
    write_rows,
)


def _expected_extracted_rows(data_dir: str) -> Iterator[tuple]:
    for *row, html in map(dict.values, read_rows(data_dir, "harvest")):
        yield *row, None if html is None else Page(html).content


def test_extract_tag_text(spark, data_dir):
    expected = [(row[0], row[-1]) for row in _expected_extracted_rows(data_dir)]
    assert_rows_equal(cleaning.extract_tag_text(spark, data_dir), expected)


@pytest.mark.slow_job
def test_clean_corpus(spark, data_dir, tmp_path):
    """Compare against reference SQL, which can express every step after text extraction."""
    codes = {
        row[0]: row[2]
        for row in as_tuples(run_sql(data_dir, labels_sql.LABELLED_PAGES))
    }
    write_rows(
        tmp_path,
        "corpus",
        [(*row, codes[row[0]]) for row in _expected_extracted_rows(data_dir)],
    )
    for name in SCHEMAS.keys() - {"corpus"}:
        (tmp_path / f"{name}.parquet").symlink_to(table_path(data_dir, name))
    filtered_sql = cleaning_sql.filter_long_labelled(
        cleaning_sql.scrubbed(duplicates_sql.OWNERS_CORPUS)
    )
    cleaned_sql = cleaning_sql.without_stopwords(filtered_sql)
    sql = f"SELECT row_no, entity_id, batch_id, code, text FROM {cleaned_sql}"
    assert_matches_sql(cleaning.clean_corpus(spark, data_dir), str(tmp_path), sql)


@pytest.mark.parametrize(
    ("policy", "kept"),
    [
        (DedupPolicy.HEURISTIC, {23, 39, 38, 99, 50}),
        (DedupPolicy.DROP_ALL, {50, 60}),
        (DedupPolicy.BLOCKLIST, {21, 22, 23, *range(30, 40), *range(99, 108), 50}),
    ],
)
def test_dedup_policy_retains_expected_entities(spark, policy, kept):
    groups = [
        [10, 11, 12],
        [21, 23, 22],
        range(39, 29, -1),
        range(107, 98, -1),
        [50],
        [60],
    ]
    members = [
        (entity_id, f"page {n}")
        for n, group in enumerate(groups)
        for entity_id in group
    ]
    rows = [(row_no, *member) for row_no, member in enumerate(members)]
    corpus_df = spark.createDataFrame(rows, "row_no long, entity_id long, text string")
    id_list_rows = [
        (11, "bad"),
        (60, "bad"),
        (10, "preferred"),
        (22, "preferred"),
        (23, "preferred"),
    ]
    deduped_df = deduplicate(
        corpus_df, policy, spark.createDataFrame(id_list_rows, SCHEMAS["id_lists"])
    )
    assert {row.entity_id for row in deduped_df.collect()} == kept


@pytest.mark.parametrize(
    "switches",
    [
        {"deduplicate": True},
        {"deduplicate": True, "dedup_heuristic": True, "dedup_drop_all": True},
        {"ngrams": True, "stem": True},
        {"ngrams": False, "stem": True, "lemmatize": True},
    ],
)
def test_conflicting_settings_are_rejected(switches):
    with pytest.raises(ValueError):
        CleaningSteps(**switches)


@pytest.fixture
def stored(spark, tmp_path) -> str:
    corpus_df = spark.sql("""
        FROM VALUES (1L, 7L, 'Vers var Brood', '47110', 'x', 0L), (2L, 8L, 'Kort', '47110', 'y', 1L)
        AS rows(row_no, entity_id, text, code, note, batch_id)
    """)
    write_shards(corpus_df, f"{tmp_path}/live")
    return f"{tmp_path}/live"


def test_in_place_cleaning_keeps_backup_and_clears_fully_filtered_shards(
    spark, stored, tmp_path
):
    original_rows = as_tuples(read_shards(spark, stored))
    steps = replace(PLAIN_WORDS, min_words=2)
    run_cleaning(stored, steps, Resources(spark), backup=f"{tmp_path}/backup")
    assert_rows_equal(
        read_shards(spark, stored), [(1, 7, "vers brood", "47110", "x", 0)]
    )
    with pytest.raises(FileExistsError):
        run_cleaning(stored, PLAIN_WORDS, Resources(spark), backup=f"{tmp_path}/backup")
    assert_rows_equal(read_shards(spark, f"{tmp_path}/backup"), original_rows)


@pytest.mark.parametrize("crash_in", ["backup", "live"])
def test_cleaning_retry_after_crash_is_idempotent(
    spark, stored, tmp_path, monkeypatch, crash_in
):
    snapshot_df = read_shards(spark, stored)
    original_write = filesystem.write_new_text
    original_rows = as_tuples(snapshot_df)
    backup_dir = f"{tmp_path}/backup"
    steps = CleaningSteps(drop_unlabelled=True, ngram_range=(13, 14))

    def crash_before_commit(session, path, text):
        if path.startswith(f"{tmp_path}/{crash_in}/"):
            raise RuntimeError("power cut")
        original_write(session, path, text)

    with monkeypatch.context() as patch, pytest.raises(RuntimeError, match="power cut"):
        patch.setattr(filesystem, "write_new_text", crash_before_commit)
        run_cleaning(stored, steps, Resources(spark), backup=backup_dir)
    assert_rows_equal(read_shards(spark, stored), original_rows)
    backup_mtimes = get_parquet_mtimes(backup_dir)

    run_cleaning(stored, steps, Resources(spark), backup=backup_dir)
    committed_mtimes = get_parquet_mtimes(tmp_path)
    run_cleaning(
        stored, steps, Resources(spark), output=f"{stored}/", backup=backup_dir
    )
    assert get_parquet_mtimes(tmp_path) == committed_mtimes
    assert crash_in == "backup" or get_parquet_mtimes(backup_dir) == backup_mtimes
    expected_ngrams = "ers_var_brood vers_var_broo vers_var_brood"
    assert_rows_equal(
        read_shards(spark, stored).select("text"), [(expected_ngrams,), ("",)]
    )
    assert_rows_equal(read_shards(spark, backup_dir), original_rows)
    assert_rows_equal(snapshot_df, original_rows)


def test_maintenance_uses_current_version(spark, stored):
    stale_version = versions.get_current_version(spark, stored)
    run_cleaning(stored, replace(PLAIN_WORDS, min_words=1), Resources(spark))
    with pytest.raises(FileExistsError, match="another run"), versions.replacing(
        spark, stale_version
    ):
        pass
    assert delete_entities(spark, stored, spark.sql("SELECT 7L AS entity_id")) == 1
    for path in map(Path, versions.superseded(spark, stored)):
        for file in path.rglob("*.parquet"):
            file.write_bytes(b"")
    assert_rows_equal(
        read_shards(spark, stored).select("text", "batch_id"), [("kort", 1)]
    )
    assert f"{stored}/batch_id=0" in versions.superseded(spark, stored)


def test_unpartitioned_file_blocks_all_shard_rewrites(spark, stored, tmp_path):
    write_rows(tmp_path / "live", "corpus", [(3, 9, 0, "Los", None)])
    original_mtimes = get_parquet_mtimes(tmp_path)
    backup_dir = f"{tmp_path}/backup"
    rewrites = [
        lambda: run_cleaning(stored, PLAIN_WORDS, Resources(spark), backup=backup_dir),
        lambda: delete_entities(spark, stored, spark.sql("SELECT 7L AS entity_id")),
        lambda: rewrite_shards(spark, stored, [0], lambda df: df),
        lambda: write_shards(spark.sql("SELECT 1L AS row_no, 0L AS batch_id"), stored),
    ]
    for rewrite in rewrites:
        with pytest.raises(ValueError, match="loose file corpus.parquet"):
            rewrite()
    assert get_parquet_mtimes(tmp_path) == original_mtimes


def test_cleaning_applies_stem_lookup_table(spark, stored, tmp_path):
    write_rows(tmp_path, "lexicon", [("BROOD", "Broden"), ("brood", "z")])
    lexicon_path = table_path(str(tmp_path), "lexicon")
    steps = CleaningSteps(
        drop_unlabelled=True, ngrams=False, stem=True, stem_table=lexicon_path
    )
    run_cleaning(stored, steps, Resources(spark))
    assert_rows_equal(
        read_shards(spark, stored).select("text"), [("ver var broden",), ("kort",)]
    )


def test_questionable_settings_emit_warnings(spark, stored):
    with pytest.warns(UserWarning) as warnings:
        steps = CleaningSteps(remove_script_terms=True, ngrams=False)
        run_cleaning(stored, steps, Resources(spark))
    messages = " ".join(str(warning.message) for warning in warnings)
    assert "null code" in messages and "Script terms" in messages
    assert_rows_equal(
        read_shards(spark, stored).select("text"), [("Vers var Brood",), ("Kort",)]
    )


def test_errors_identify_missing_inputs(spark, stored, tmp_path):
    with pytest.raises(FileNotFoundError, match="shard folder"):
        run_cleaning(f"{tmp_path}/missing", PLAIN_WORDS, Resources(spark))
    with pytest.raises(FileNotFoundError, match="data folder"):
        Resources(spark, f"{tmp_path}/mistyped")
    with pytest.raises(FileNotFoundError, match="lexicon"):
        run_cleaning(stored, replace(PLAIN_WORDS, lemmatize=True), Resources(spark))
