"""Tests for reading and writing CSV lists and shards. All URLs are synthetic."""

from concurrent.futures import ThreadPoolExecutor
from threading import Barrier

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from sectorsift.sources import adoption, filesystem, shards
from sectorsift.sources.csv_lists import read_id_list, read_url_list
from sectorsift.sources.ledger import Ledger
from sectorsift.sources.tables import SCHEMAS, load
from tests.support import as_tuples, assert_rows_equal, get_parquet_mtimes


def test_csv_columns_are_selected_by_name(spark, tmp_path):
    content = (
        '\ufeffurl,note,entity_id,line_no\r\n" a,""b"" ",x,7,1\r\n,y,,2\r\n"",z,7,3\r\n'
    )
    (tmp_path / "list.csv").write_bytes(content.encode())
    expected = [(1, 7, ' a,"b" '), (2, None, None), (3, 7, None)]
    assert_rows_equal(read_url_list(spark, str(tmp_path)), expected)
    assert_rows_equal(read_id_list(spark, str(tmp_path)), [(7,)])


def test_read_url_list_reports_missing_path_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        read_url_list(spark, f"{tmp_path}/nowhere")
    (tmp_path / "list.csv").write_text("line_no,entity_id\n1,2\n")
    with pytest.raises(ValueError, match="lacks the column.* url"):
        read_url_list(spark, str(tmp_path))


def test_read_url_list_rejects_mismatched_headers(spark, tmp_path):
    (tmp_path / "a.csv").write_text("line_no,entity_id,url\n1,2,x\n")
    (tmp_path / "b.csv").write_text("entity_id,line_no,url\n3,4,y\n")
    with pytest.raises(Exception, match="header does not conform"):
        read_url_list(spark, str(tmp_path)).collect()


def test_reads_only_top_level_parquet_files(spark, tmp_path):
    pq.write_table(pa.table({"row_no": [1], "code": ["01110"]}), tmp_path / "a.parquet")
    pq.write_table(pa.table({"text": ["x"], "row_no": [2]}), tmp_path / "b [1].parquet")
    (tmp_path / "notes.txt").write_text("not a shard")
    for subfolder in ("backup", "old.parquet", "batch_id=3"):
        (tmp_path / subfolder).mkdir()
        pq.write_table(pa.table({"row_no": [3]}), tmp_path / subfolder / "c.parquet")
    for schema in ("row_no long, code string, text string", None):
        df = shards.read_unsharded_files(spark, str(tmp_path), schema)
        assert_rows_equal(
            df.select("row_no", "code", "text"), [(1, "01110", None), (2, None, "x")]
        )


def test_delete_entities_rewrites_only_affected_shards(spark, awkward_dir, tmp_path):
    corpus = load(spark, awkward_dir, "corpus")
    folder = str(tmp_path)
    shards.write_shards(corpus, folder)
    first_batch, *other_batches = shards.list_batch_ids(spark, folder)
    original_mtimes = [
        get_parquet_mtimes(tmp_path / f"batch_id={batch}") for batch in other_batches
    ]
    to_delete_df = corpus.filter(corpus.batch_id == first_batch)

    assert shards.delete_entities(spark, folder, to_delete_df) == to_delete_df.count()
    assert shards.delete_entities(spark, folder, to_delete_df) == 0
    assert [
        get_parquet_mtimes(tmp_path / f"batch_id={batch}") for batch in other_batches
    ] == original_mtimes
    remaining_df = shards.read_shards(spark, folder).select(corpus.columns)
    assert_rows_equal(
        remaining_df, as_tuples(corpus.filter(corpus.batch_id != first_batch))
    )


COLUMN_MAPPING = {"Nr": "entity_id", "Page": "text", "Kind": "code"}


def test_imported_shards_are_numbered_in_file_order(spark, tmp_path):
    source_table = pa.table(
        {"Nr": ["03", "1"], "Page": ["a", None], "Kind": [1110, None]}
    )
    pq.write_table(source_table, tmp_path / "part_10.parquet", row_group_size=1)
    pq.write_table(source_table.slice(0, 0), tmp_path / "part_9.parquet")
    pq.write_table(
        source_table.slice(1).drop_columns("Kind"),
        tmp_path / "part_2 [a+b] 100%.parquet",
    )
    original_mtimes = get_parquet_mtimes(tmp_path)
    adoption.import_shards(spark, str(tmp_path), f"{tmp_path}/corpus", COLUMN_MAPPING)

    df = shards.read_shards(spark, f"{tmp_path}/corpus", SCHEMAS["corpus"])
    expected = [(0, 0, 1, None, None), (1, 2, 3, "a", "1110"), (2, 2, 1, None, None)]
    assert_rows_equal(
        df.select("row_no", "batch_id", "entity_id", "text", "code"), expected
    )
    assert original_mtimes.items() <= get_parquet_mtimes(tmp_path).items()
    with pytest.raises(FileExistsError, match="holds a corpus"):
        adoption.import_shards(
            spark, str(tmp_path), f"{tmp_path}/corpus", COLUMN_MAPPING
        )


def test_import_shards_reports_missing_folder_or_column(spark, tmp_path):
    with pytest.raises(FileNotFoundError, match="nowhere"):
        adoption.import_shards(
            spark, f"{tmp_path}/nowhere", f"{tmp_path}/corpus", COLUMN_MAPPING
        )
    pq.write_table(pa.table({"Nr": [1]}), tmp_path / "a.parquet")
    with pytest.raises(ValueError, match="no column for text"):
        adoption.import_shards(
            spark, str(tmp_path), f"{tmp_path}/corpus", COLUMN_MAPPING
        )
    pq.write_table(pa.table({"Nr": [2], "Page": ["x"]}), tmp_path / "b.parquet")
    with pytest.raises(ValueError, match="a.parquet have no column for text"):
        adoption.import_shards(
            spark, str(tmp_path), f"{tmp_path}/corpus", COLUMN_MAPPING
        )


def test_imported_url_list_is_numbered_in_line_order(spark, tmp_path):
    (tmp_path / "a.csv").write_text("Site,Nr\nz.example,9\n")
    (tmp_path / "b.csv").write_text("Site,Nr\ny.example,8\nx.example,9\n")
    urls_df = adoption.import_url_list(spark, str(tmp_path), "Nr", "Site").orderBy(
        "line_no"
    )
    expected = [(9, "z.example"), (8, "y.example"), (9, "x.example")]
    assert as_tuples(urls_df.drop("line_no")) == expected


def test_only_one_concurrent_writer_commits_ledger_entry(spark, tmp_path, monkeypatch):
    ledger = Ledger(spark, f"{tmp_path}/two words")
    write_barrier = Barrier(8, timeout=30)
    write_text = filesystem.write_text
    monkeypatch.setattr(
        filesystem,
        "write_text",
        lambda *args: (write_text(*args), write_barrier.wait()),
    )
    with ThreadPoolExecutor(8) as pool:
        for entry_no in range(1, 6):
            futures = [
                pool.submit(ledger.add, entry_no, {"writer": n}) for n in range(8)
            ]
            errors = [future.exception() for future in futures]
            assert sum(isinstance(error, FileExistsError) for error in errors) == 7
            assert (len(ledger), ledger.read(entry_no)) == (
                entry_no,
                {"writer": errors.index(None)},
            )
