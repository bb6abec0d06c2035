"""A write-ahead journal for safely overwriting shards with data derived from them.

Spark overwrites a shard by deleting it and moving the new one into place, so a crash in between
would lose data. The new rows are therefore staged next to the shards first. One ledger entry
commits the rewrite, which stays pending until the next entry marks it as applied to the shards.
"""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from sectorsift.sources import filesystem
from sectorsift.sources.ledger import Ledger

_JOURNAL_DIR = "_rewrites"


@dataclass(frozen=True)
class Rewrite:
    """Data staged at ``path`` that fully replaces the given ``batches`` in ``folder``."""

    folder: str
    number: int
    path: str
    batches: list[int]


def get_pending_rewrite(spark: SparkSession, folder: str) -> Rewrite | None:
    """Return the rewrite that is committed but may not be fully applied, if any."""
    ledger = _ledger(spark, folder)
    if (entry_number := len(ledger)) % 2 == 0:
        return None
    entry = ledger.read(entry_number)
    return Rewrite(
        folder,
        entry_number,
        f"{folder}/{_JOURNAL_DIR}/{entry['name']}",
        entry["batches"],
    )


@contextmanager
def saved(rows: DataFrame, folder: str, batches: Sequence[int]) -> Iterator[None]:
    """Stage and commit ``rows`` as a pending rewrite, which the ``with`` block must ``close``.

    The staged data is deleted on success. On failure it is kept for the next writer to apply.

    Raises:
        FileExistsError: If another rewrite is pending or was started concurrently.
    """
    spark = rows.sparkSession
    ledger = _ledger(spark, folder)
    n_completed = len(ledger) // 2
    with filesystem.own_folder(
        spark, f"{folder}/{_JOURNAL_DIR}", "rows", keep_on_error=True
    ) as staging_dir:
        rows.write.mode("append").parquet(staging_dir)
        ledger.add(
            2 * n_completed + 1,
            {"name": staging_dir.rpartition("/")[2], "batches": list(batches)},
        )
        yield


def close(spark: SparkSession, rewrite: Rewrite) -> None:
    """Mark a rewrite as applied to all of its shards."""
    _ledger(spark, rewrite.folder).add(rewrite.number + 1, {"finished": rewrite.number})


def list_orphaned_paths(spark: SparkSession, folder: str) -> list[str]:
    """List the staging paths left by failed runs, excluding that of the pending rewrite."""
    names = filesystem.names_in(spark, f"{folder}/{_JOURNAL_DIR}")
    paths = [
        f"{folder}/{_JOURNAL_DIR}/{name}"
        for name in names
        if not name.endswith(".json")
    ]
    pending_rewrite = get_pending_rewrite(spark, folder)
    return [
        path for path in paths if not pending_rewrite or path != pending_rewrite.path
    ]


def _ledger(spark: SparkSession, folder: str) -> Ledger:
    return Ledger(spark, f"{folder}/{_JOURNAL_DIR}")
