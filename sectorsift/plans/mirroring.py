"""Reconcile a bucket with its harvest folder and repair it without rerunning the harvest.

The audit table only records the result at upload time. Files can be lost or corrupted later, so
both copies are read. Each is aggregated to one checksum per batch without shuffling any pages.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.plans.harvest import SHARD_SCHEMA
from sectorsift.plans.publishing import audit_table, shard_folder, reupload_batches
from sectorsift.sources import filesystem
from sectorsift.sources.ledger import rows_checksum
from sectorsift.sources.shards import read_shards
from sectorsift.sources.tables import empty_dataframe
from sectorsift.workspace import materialise

_REUPLOAD_STATUSES = ("missing", "different", "unrecorded")


def reconcile_bucket(
    spark: SparkSession, folder: str, bucket: str, schema: str = SHARD_SCHEMA
) -> DataFrame:
    """Compare every batch audited as stored in the harvest ``folder`` with its copy in ``bucket``.

    Returns:
        One row per ``batch_id`` with the audited row count (``n_rows``), the readable row count in
        the bucket (``n_bucket_rows``) and the first matching status (``finding``):

        - ``source_changed``: the source shard's row or page count no longer matches the audit;
        - ``missing``: the bucket has no readable rows for the batch;
        - ``different``: the bucket's rows differ from the source rows;
        - ``unrecorded``: the rows match, but the audit records no successful upload;
        - ``intact``.
    """
    filesystem.require_exists(spark, folder, "harvest folder")
    audit = audit_table(spark, folder).read().filter("stored")
    for alias, path in {"own": folder, "copy": bucket}.items():
        audit = audit.join(
            _summarise_batches(spark, path, schema, alias), "batch_id", "left"
        )

    source_stats = F.col("own")
    bucket_stats = F.col("copy")
    source_matches_audit = F.expr("own.n_rows <=> n_rows AND own.n_pages <=> n_pages")
    status = (
        F.when(~source_matches_audit, "source_changed")
        .when(bucket_stats.isNull(), "missing")
        .when(bucket_stats["digest"] != source_stats["digest"], "different")
        .when(~F.col("uploaded"), "unrecorded")
        .otherwise("intact")
    )
    n_bucket_rows = F.zeroifnull(bucket_stats["n_rows"]).alias("n_bucket_rows")
    return materialise(
        audit.select("batch_id", "n_rows", n_bucket_rows, status.alias("finding"))
    )


def mend_bucket(
    spark: SparkSession,
    folder: str,
    bucket: str,
    schema: str = SHARD_SCHEMA,
    upload_timeout: float | None = None,
) -> DataFrame:
    """Re-upload missing, different and unrecorded batches, and update both audit tables.

    Other batches are left unchanged, including those whose source shard has changed, as the bucket
    may hold the only valid copy. A failed upload does not raise or block other uploads.

    Returns:
        The ``reconcile_bucket`` results, plus a ``mended`` flag and any upload ``error``.
    """
    reconciliation = reconcile_bucket(spark, folder, bucket, schema)
    needs_reupload = F.col("finding").isin(*_REUPLOAD_STATUSES)
    reupload_batches(
        reconciliation.filter(needs_reupload), schema, folder, bucket, upload_timeout
    )
    upload_results = (
        audit_table(spark, folder).read().select("batch_id", "uploaded", "error")
    )
    repair_results = reconciliation.join(upload_results, "batch_id").select(
        *reconciliation.columns,
        (needs_reupload & F.col("uploaded")).alias("mended"),
        F.when(needs_reupload, F.col("error")).alias("error"),
    )
    return materialise(repair_results)


def _summarise_batches(
    spark: SparkSession, folder: str, schema: str, alias: str
) -> DataFrame:
    """Compute counts and a checksum of each batch's readable rows, in a struct named ``alias``."""
    df = empty_dataframe(spark, schema)
    shards_path = shard_folder(folder)
    columns = df.columns
    if filesystem.exists(spark, shards_path):
        df = read_shards(spark, shards_path, schema, skip_damaged=True)
    summary = F.struct(
        F.count("*").alias("n_rows"),
        F.count("html").alias("n_pages"),
        rows_checksum(*columns).alias("digest"),
    )
    return df.groupBy("batch_id").agg(summary.alias(alias))
