"""Test that the flat classifier's input size per task stays bounded as the corpus grows."""

from pyspark.sql import functions as F

from sectorsift.models.checkpoints import CheckpointFolder
from sectorsift.models.flat import FlatClassifier, Network
from sectorsift.operators.labels import build_label_dictionary
from sectorsift.plans import flat
from tests.support import executed_plan


def test_single_partition_is_split_into_bounded_partitions(spark, monkeypatch):
    monkeypatch.setattr(flat, "_ROWS_PER_TASK", 500)
    repartitioned_df = flat._repartition_evenly(
        spark.range(0, 20_000, 1, 1).toDF("row_no"), 20_000
    )
    sizes = [
        size
        for _, size in repartitioned_df.groupBy(F.spark_partition_id())
        .count()
        .collect()
    ]
    assert sum(sizes) == 20_000
    assert max(sizes) < 600


def test_epoch_validation_does_not_scan_other_splits(spark, tmp_path, monkeypatch):
    df = spark.sql("""
        SELECT id AS row_no, string(id % 2) AS code, id AS text_hash, array(sin(id)) AS embedding,
               if(id < 4, 'validation', 'train') AS split
        FROM range(0, 20, 1, 2)
    """)
    loss_calls = []
    original_with_loss = FlatClassifier.with_loss

    def spy_with_loss(classifier, validation_df):
        loss_calls.append(
            (validation_df.count(), "Filter" in executed_plan(validation_df))
        )
        return original_with_loss(classifier, validation_df)

    monkeypatch.setattr(FlatClassifier, "with_loss", spy_with_loss)
    CheckpointFolder(spark, str(tmp_path)).train(
        df, build_label_dictionary(df), Network(2, 1, 1), 1
    )
    assert loss_calls == [(4, False)]
