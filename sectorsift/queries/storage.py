"""Queries that run table maintenance and return the resulting table contents."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.operators import metrics
from sectorsift.operators.labels import labelled
from sectorsift.queries.cleaning import store_as_shards
from sectorsift.sources import shards
from sectorsift.sources.csv_lists import read_id_list, write_csv_list
from sectorsift.sources.partitioned import PartitionedTable
from sectorsift.sources.tables import SCHEMAS, load
from sectorsift.workspace import materialise, new_temp_path


def _read_stored_corpus(spark: SparkSession, path: str) -> DataFrame:
    corpus_df = shards.read_shards(spark, path, SCHEMAS["corpus"])
    return corpus_df.select("row_no", "entity_id", "batch_id", "text", "code")


def shard_rewrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Back up the stored corpus, then drop unlabelled rows from its latest shard in place.

    The rewrite runs twice to simulate a retry. Returns rows from both the ``live`` store and the
    ``backup``.
    """
    live_dir = store_as_shards(spark, data_dir, "corpus")
    backup_dir = new_temp_path(spark, "backup")
    shards.back_up(_read_stored_corpus(spark, live_dir), backup_dir)
    latest_batch_ids = shards.list_batch_ids(spark, live_dir)[-1:]
    for _ in range(2):
        shards.rewrite_shards(spark, live_dir, latest_batch_ids, labelled)

    def read_store(store_name: str, path: str) -> DataFrame:
        return _read_stored_corpus(spark, path).select(
            F.lit(store_name).alias("store"), "*"
        )

    return read_store("live", live_dir).union(read_store("backup", backup_dir))


def remove_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delete the companies on the ``bad`` list from every shard of the stored corpus."""
    corpus_dir = store_as_shards(spark, data_dir, "corpus")
    id_list_path = new_temp_path(spark, "id-list")
    write_csv_list(
        load(spark, data_dir, "id_lists").filter(F.col("list_name") == "bad"),
        id_list_path,
    )
    shards.delete_entities(spark, corpus_dir, read_id_list(spark, id_list_path))
    return _read_stored_corpus(spark, corpus_dir)


def results_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the accuracy of all runs into one table, using two writes that overlap by one run.

    The first attempt writes every run except the latest. The second writes the latest two,
    inserting one partition and overwriting another.
    """
    prediction_counts_df = metrics.count_answers(load(spark, data_dir, "predictions"))
    results_df = materialise(metrics.depth_metrics(prediction_counts_df))
    run_id = F.col("run_id")
    sorted_runs_df = results_df.select(run_id).distinct().orderBy(run_id.desc())
    latest_run_ids = [row.run_id for row in sorted_runs_df.take(2)]
    schema = "run_id long, depth int, n_rows long, accuracy double, attempt int"
    table = PartitionedTable(spark, new_temp_path(spark, "results"), schema, ["run_id"])
    table.replace(
        results_df.filter(~run_id.isin(latest_run_ids[:1])).withColumn(
            "attempt", F.lit(1)
        )
    )
    table.replace(
        results_df.filter(run_id.isin(latest_run_ids)).withColumn("attempt", F.lit(2))
    )
    return table.read()
