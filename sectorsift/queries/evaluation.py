"""Queries that evaluate the stored predictions of earlier runs."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.functions.codes import repair_digits
from sectorsift.operators import metrics
from sectorsift.operators.labels import decode_scores
from sectorsift.sources.partitioned import PartitionedTable
from sectorsift.sources.tables import load, store
from sectorsift.sources.term_lists import get_label_mapping
from sectorsift.workspace import new_temp_path

_log = logging.getLogger(__name__)


def _load_prediction_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.count_answers(load(spark, data_dir, "predictions"))


def _decode_predictions(
    spark: SparkSession, data_dir: str, predictions: DataFrame
) -> DataFrame:
    return decode_scores(
        predictions, get_label_mapping(load(spark, data_dir, "term_lists"))
    )


def _load_flat_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = load(spark, data_dir, "predictions").filter(F.col("scores").isNotNull())
    return _decode_predictions(spark, data_dir, scored).withColumn(
        "predicted", F.col("decoded")
    )


def argmax_label(spark: SparkSession, data_dir: str) -> DataFrame:
    """Decode each score array to its highest-scoring code, and report any that fail to decode."""
    decoded = _load_flat_predictions(spark, data_dir).select(
        "prediction_id", "run_id", "label_id", "predicted"
    )
    report_path = new_temp_path(spark, "undecodable")
    if n_failed := store(
        decoded.filter(F.col("predicted").isNull()), report_path
    ).count():
        _log.warning(
            "%d score lists cannot be decoded; they are listed in %s",
            n_failed,
            report_path,
        )
    return decoded


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's confusion matrix over the top-level classes."""
    return metrics.confusion_matrix(_load_prediction_counts(spark, data_dir))


def prefix_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's accuracy and weighted F1 on code prefixes of length 1 to 5."""
    return metrics.depth_metrics(_load_prediction_counts(spark, data_dir))


def segment_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each run's metrics per hierarchy level, regardless of parent-level predictions."""
    scores = metrics.accuracy_and_f1(
        _load_prediction_counts(spark, data_dir), metrics.SEGMENTS
    )
    segment = metrics.slice_places().alias("segment")
    return scores.select("run_id", segment, "n_rows", "accuracy", "weighted_f1")


def kendall_tau(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute Kendall's tau between predicted and true codes, by prefix and segment."""
    return metrics.kendall_tau(
        _load_prediction_counts(spark, data_dir), metrics.ALL_SLICES
    )


def score_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Evaluate flat runs from their score arrays, separately for the validation and test splits."""
    predictions = _load_flat_predictions(spark, data_dir).withColumn(
        "code", repair_digits(F.col("code"))
    )
    group_cols = ["run_id", "split"]
    return metrics.depth_metrics(
        metrics.count_answers(predictions, group_cols), group_cols
    )


def metrics_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the evaluation report of six metrics by depth, partitioned by run."""
    report = metrics.report(
        metrics.slice_metrics(_load_prediction_counts(spark, data_dir))
    )
    table = PartitionedTable(
        spark, new_temp_path(spark, "reports"), report.schema.toDDL(), ["run_id"]
    )
    table.replace(report)
    return table.read()


def class_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each run's F1 per code, with the code it is most often misclassified as."""
    return metrics.class_report(_load_prediction_counts(spark, data_dir))


def run_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank hierarchical and flat runs together by their test accuracy at every depth."""
    test_predictions = load(spark, data_dir, "predictions").filter(
        F.col("split") == "test"
    )
    predicted_code = F.coalesce(repair_digits(F.col("predicted")), F.col("decoded"))
    decoded = _decode_predictions(spark, data_dir, test_predictions).withColumns(
        {"code": repair_digits(F.col("code")), "predicted": predicted_code}
    )
    ranked = metrics.rank_runs(metrics.depth_metrics(metrics.count_answers(decoded)))
    return ranked.select("depth", "run_id", "n_rows", "accuracy", "run_rank")
