"""Store harvested batches, upload them to a bucket and audit both writes."""

import threading
import time
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.operators.pages import coverage
from sectorsift.session import get_target_parallelism
from sectorsift.sources import filesystem, transfer, versions
from sectorsift.sources.partitioned import PartitionedTable
from sectorsift.sources.shards import (
    repartition_by_batch,
    apply_pending_rewrite,
    get_shard_table,
    write_shards,
)
from sectorsift.workspace import materialise

AUDIT_SCHEMA = (
    "batch_id long, n_rows long, n_pages long, scraped_pct double, "
    "stored boolean, uploaded boolean, error string, store_seconds double, upload_seconds double"
)

BATCHES_PER_COMMIT = 128


@dataclass(frozen=True)
class _WriteResult:
    """Result of a write. A write that was never attempted has no duration and no error."""

    seconds: float = -1.0
    error: str | None = None

    @property
    def succeeded(self) -> bool:
        return self.seconds >= 0


def shard_folder(folder: str) -> str:
    """Return the path to the shards in a harvest folder or bucket."""
    return f"{folder}/shards"


def audit_table(spark: SparkSession, folder: str) -> PartitionedTable:
    """Return the audit table of a harvest folder, which has one row per batch."""
    return PartitionedTable(spark, f"{folder}/audit", AUDIT_SCHEMA, ["batch_id"])


def completed_batches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ``batch_id`` of every batch recorded in the audit table without an error."""
    return (
        audit_table(spark, folder)
        .read()
        .filter(F.col("error").isNull())
        .select("batch_id")
    )


def publish_batches(
    pages: DataFrame,
    folder: str,
    bucket: str | None = None,
    *,
    upload_timeout: float | None = None,
    batches_per_commit: int = BATCHES_PER_COMMIT,
    counts: DataFrame | None = None,
) -> str | None:
    """Store each batch of ``pages`` as a shard, upload it to ``bucket`` and audit the results.

    Batches are committed in ordered groups. Each group is recorded in ``audit_table`` before the
    next starts, so a crash loses at most one group. A failed write does not raise: the error is
    recorded for the failing batches only, and the rest proceed. ``store_seconds`` is the duration
    of the write that included a batch and ``upload_seconds`` that of its own upload. Each is -1 if
    the step failed or was skipped.

    One job copies all files in a group. Any existing copy of a shard is moved to the bucket's
    ``_replaced`` folder. A bucket accessible only through Spark's writer is written the same way as
    ``folder``, so all batches in one write share its duration and timeout.

    Args:
        pages: Pages to publish. Filtering them by batch should be cheap, as it runs once per group.
        upload_timeout: Seconds after which a batch's upload is cancelled and marked as failed.
        counts: Precomputed ``coverage`` by batch, if cheaper than deriving it from ``pages``.

    Returns:
        The first error message, or None if all batches succeeded.
    """

    def store_group(group: Sequence[Row]) -> dict[int, _WriteResult]:
        return _store_batches(
            pages, [row.batch_id for row in group], shard_folder(folder)
        )

    counts = coverage(pages, ["batch_id"]) if counts is None else counts
    groups = _iter_batch_groups(counts, batches_per_commit)
    schema = pages.schema.toDDL()
    return _commit_groups(
        pages.sparkSession, groups, store_group, schema, folder, bucket, upload_timeout
    )


def reupload_batches(
    batches: DataFrame,
    schema: str,
    folder: str,
    bucket: str,
    upload_timeout: float | None = None,
) -> str | None:
    """Re-upload the given batches that are audited as stored. See ``publish_batches``."""
    spark = batches.sparkSession
    apply_pending_rewrite(spark, shard_folder(folder))
    stored = audit_table(spark, folder).read().filter("stored")
    groups = _iter_batch_groups(
        stored.join(batches, "batch_id", "left_semi"), BATCHES_PER_COMMIT
    )

    def get_audited_results(group: Sequence[Row]) -> dict[int, _WriteResult]:
        return {row.batch_id: _WriteResult(row.store_seconds) for row in group}

    return _commit_groups(
        spark, groups, get_audited_results, schema, folder, bucket, upload_timeout
    )


def _commit_groups(
    spark: SparkSession,
    groups: Iterator[list[Row]],
    store: Callable[[Sequence[Row]], dict[int, _WriteResult]],
    schema: str,
    folder: str,
    bucket: str | None,
    upload_timeout: float | None,
) -> str | None:
    """Store, upload and audit each group in order, and return the first error message, if any."""
    if bucket:
        filesystem.require_writable(spark, bucket)
        filesystem.make_folder(spark, folder)
    upload = (
        _upload_batches
        if bucket and transfer.can_reach(spark, [folder, bucket])
        else _store_batches
    )
    shard_table = get_shard_table(spark, shard_folder(folder), schema)
    first_error = None

    for group in groups:
        store_results, upload_results = store(group), {}
        if stored_ids := [
            batch_id
            for batch_id, result in store_results.items()
            if result.succeeded and bucket
        ]:
            upload_results = upload(
                shard_table.read(zip(stored_ids)),
                stored_ids,
                shard_folder(bucket),
                upload_timeout,
            )

        audit_rows = [
            _build_audit_row(
                row,
                store_results[row.batch_id],
                upload_results.get(row.batch_id, _WriteResult()),
            )
            for row in group
        ]
        audit = spark.createDataFrame(pa.Table.from_pylist(audit_rows), AUDIT_SCHEMA)
        if any(result.succeeded for result in upload_results.values()):
            audit_table(spark, bucket).replace(audit.filter("uploaded"))
        audit_table(spark, folder).replace(audit)
        errors = (
            f"Batch {row['batch_id']} failed: {row['error']}"
            for row in audit_rows
            if row["error"]
        )
        first_error = first_error or next(errors, None)
    return first_error


def _iter_batch_groups(counts: DataFrame, size: int) -> Iterator[list[Row]]:
    remaining = counts = materialise(counts)
    while group := remaining.orderBy("batch_id").take(size):
        yield group
        remaining = counts.filter(F.col("batch_id") > group[-1].batch_id)


def _store_batches(
    pages: DataFrame, batches: Sequence[int], shards: str, timeout: float | None = None
) -> dict[int, _WriteResult]:
    """Write batches in one job. On failure, bisect and retry to isolate the failing batches."""

    def write() -> None:
        batch_pages = pages.filter(F.col("batch_id").between(batches[0], batches[-1]))
        with _job_timeout(pages.sparkSession, timeout):
            write_shards(repartition_by_batch(batch_pages), shards)

    result = _try_write(write)
    if result.succeeded or len(batches) == 1:
        return dict.fromkeys(batches, result)
    left = batches[: len(batches) // 2]
    right = batches[len(batches) // 2 :]
    return _store_batches(pages, left, shards, timeout) | _store_batches(
        pages, right, shards, timeout
    )


def _upload_batches(
    stored: DataFrame, batches: Sequence[int], shards: str, timeout: float | None
) -> dict[int, _WriteResult]:
    """Copy stored batches to a staging folder in one job, then commit each fully copied shard."""
    spark = stored.sparkSession
    apply_pending_rewrite(spark, shards)
    shards = versions.get_current_version(spark, shards).path
    with filesystem.own_folder(spark, shards, "_incoming") as staging_path:
        copy_results = _copy_shard_files(
            stored, filesystem.to_uri(spark, staging_path), timeout
        )

        def commit_shard(shard: str) -> None:
            if filesystem.exists(spark, f"{shards}/{shard}"):
                filesystem.make_folder(spark, f"{shards}/_replaced")
                backup_path = f"{shards}/_replaced/{shard}-{uuid.uuid4().hex}"
                filesystem.move(spark, f"{shards}/{shard}", backup_path)
            filesystem.move(spark, f"{staging_path}/{shard}", f"{shards}/{shard}")

        def finalise_upload(shard: str) -> _WriteResult:
            copy_result = copy_results.get(
                shard, _WriteResult(error="The stored shard has no files")
            )
            commit_result = (
                _try_write(partial(commit_shard, shard))
                if copy_result.succeeded
                else copy_result
            )
            return copy_result if commit_result.succeeded else commit_result

        finalisers = [
            partial(finalise_upload, f"batch_id={batch_id}") for batch_id in batches
        ]
        return dict(zip(batches, run_concurrently(spark, finalisers)))


def _copy_shard_files(
    stored: DataFrame, staging_uri: str, timeout: float | None
) -> dict[str, _WriteResult]:
    """Copy the files in parallel tasks and aggregate the results by shard."""
    spark = stored.sparkSession
    source_files = pa.array(stored.inputFiles(), pa.string())
    relative_path = F.substring_index("source", "/", -2)
    files = spark.createDataFrame(pa.table({"source": source_files})).select(
        F.url_decode(F.substring_index(relative_path, "/", 1)).alias("shard"),
        "source",
        F.concat_ws("/", F.lit(staging_uri), relative_path).alias("target"),
    )
    n_tasks = max(min(len(source_files), get_target_parallelism(spark)), 1)
    copies_by_shard = transfer.copy_files(files.repartition(n_tasks), timeout).groupBy(
        "shard"
    )
    timeout_error = F.when(F.sum("seconds") > F.lit(timeout), _timeout_message(timeout))
    results = copies_by_shard.agg(
        F.sum("seconds"), F.coalesce(timeout_error, F.min("error"))
    ).collect()
    return {
        shard: _WriteResult(-1.0 if error else seconds, error)
        for shard, seconds, error in results
    }


def _timeout_message(seconds: float | None) -> str:
    return f"The upload timed out after {seconds} seconds"


def _try_write(write: Callable[[], None]) -> _WriteResult:
    start_time = time.monotonic()
    try:
        write()
    except (PySparkException, Py4JJavaError, OSError) as error:
        message = (
            error.java_exception.toString()
            if isinstance(error, Py4JJavaError)
            else str(error)
        )
        return _WriteResult(
            error=message.strip().partition("\n")[0] or type(error).__name__
        )
    return _WriteResult(seconds=time.monotonic() - start_time)


def _build_audit_row(counts: Row, store: _WriteResult, upload: _WriteResult) -> dict:
    return counts.asDict() | {
        "stored": store.succeeded,
        "uploaded": upload.succeeded,
        "error": store.error or upload.error,
        "store_seconds": store.seconds,
        "upload_seconds": upload.seconds,
    }


@contextmanager
def _job_timeout(spark: SparkSession, seconds: float | None) -> Iterator[None]:
    """Cancel the block's Spark jobs and raise ``TimeoutError`` if it exceeds ``seconds``."""
    if seconds is None:
        yield
        return
    sc = spark.sparkContext
    job_tag = f"upload-{uuid.uuid4().hex}"
    timer = threading.Timer(seconds, sc.cancelJobsWithTag, [job_tag])
    deadline = time.monotonic() + seconds
    sc.addJobTag(job_tag)
    timer.start()
    try:
        yield
    finally:
        timer.cancel()
        sc.removeJobTag(job_tag)
        if time.monotonic() >= deadline:
            raise TimeoutError(_timeout_message(seconds))
