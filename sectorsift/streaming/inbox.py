"""Streaming file sources. An inbox is a folder where input files land, directly or in subfolders."""

from collections.abc import Callable, Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.session import settings, get_target_parallelism
from sectorsift.sources import filesystem
from sectorsift.sources.csv_lists import CSV_OPTIONS, STRICT_OPTIONS
from sectorsift.workspace import new_temp_path

BATCH_BYTES_KEY = "spark.sectorsift.deliveryBytes"
_BATCH_BYTES_PER_TASK = 128 * 2**20

_STATE_STORE_PROVIDER_KEY = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB_PROVIDER = (
    "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
)


def read_file_stream(
    spark: SparkSession, inbox: str, schema: str, file_format: str = "parquet"
) -> DataFrame:
    """Return a streaming DataFrame over the files in ``inbox``.

    A backlog is split into micro-batches of about one task per core. The session setting
    ``spark.sectorsift.deliveryBytes`` overrides the batch size in bytes.
    """
    filesystem.require_exists(spark, inbox, "inbox")
    max_bytes = spark.conf.get(
        BATCH_BYTES_KEY, str(_BATCH_BYTES_PER_TASK * get_target_parallelism(spark))
    )
    reader = (
        spark.readStream.format(file_format)
        .schema(schema)
        .option("maxBytesPerTrigger", max_bytes)
    )
    if file_format == "csv":
        reader = reader.options(**STRICT_OPTIONS)
    return reader.option("recursiveFileLookup", True).load(inbox)


def process_available_batches(
    stream_df: DataFrame,
    checkpoint_dir: str,
    batch_handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> None:
    """Call ``batch_handler`` with each unprocessed micro-batch and its batch ID.

    A failed batch is retried with the same rows and ID, so ``batch_handler`` must be idempotent:
    it must overwrite, rather than append to, any earlier output for that ID.

    State grows with the input, so it is kept off-heap in RocksDB unless another provider is set.
    """
    spark = stream_df.sparkSession
    writer = stream_df.writeStream.outputMode(output_mode).option(
        "checkpointLocation", checkpoint_dir
    )
    with settings(
        spark,
        {
            _STATE_STORE_PROVIDER_KEY: spark.conf.get(
                _STATE_STORE_PROVIDER_KEY, _ROCKSDB_PROVIDER
            )
        },
    ):
        query = writer.foreachBatch(batch_handler).trigger(availableNow=True).start()
    query.awaitTermination()


def replay(
    df: DataFrame, inbox: str, n_batches: int = 3, file_format: str = "parquet"
) -> Iterator[int]:
    """Replay a stored table into ``inbox``, e.g. for a backfill, yielding after each batch.

    Rows are assigned to batches at random, so they arrive out of order and duplicates span batches.
    """
    spark = df.sparkSession
    staging_dir = new_temp_path(spark, "deliveries")
    batched_df = df.withColumn("delivery", F.floor(F.rand(seed=0) * n_batches))
    writer = batched_df.write.format(file_format).partitionBy("delivery")
    if file_format == "csv":
        writer = writer.options(**CSV_OPTIONS, quoteAll=True)
    writer.save(staging_dir)
    filesystem.make_folder(spark, inbox)
    for batch_index, partition_dir in enumerate(
        filesystem.list_folder(spark, staging_dir)[1]
    ):
        filesystem.move(
            spark, f"{staging_dir}/{partition_dir}", f"{inbox}/{batch_index}"
        )
        yield batch_index
