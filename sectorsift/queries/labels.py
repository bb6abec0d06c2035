"""Queries on industry code labels: joining, validation, counting, sampling and splitting."""

from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.concurrency import run_concurrently
from sectorsift.functions import codes
from sectorsift.operators import hierarchy, labels, sampling
from sectorsift.plans import experiments, flat
from sectorsift.plans.relabelling import relabel
from sectorsift.sources.buckets import write_bucketed_table
from sectorsift.sources.tables import load, store
from sectorsift.workspace import new_temp_path

# The default cap, plus a very low one to show the label loss that downsampling can cause.
_COMPARED_CAPS = (experiments.USUAL_CAP, 20)


def _load_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    return load(spark, data_dir, "corpus").select("row_no", "code")


def attach_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each harvested row to its company's latest code in the register."""
    harvest_df = load(spark, data_dir, "harvest").select("row_no", "entity_id")
    return labels.attach_codes(harvest_df, load(spark, data_dir, "company_codes"))


def relabel_corpus(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket the corpus by company and join the latest register codes without shuffling text."""
    bucketed_dir = new_temp_path(spark, "by-company")
    register_df = load(spark, data_dir, "company_codes")
    write_bucketed_table(load(spark, data_dir, "corpus"), bucketed_dir)
    relabelled_df = relabel(
        bucketed_dir, register_df, new_temp_path(spark, "relabelled")
    )
    return relabelled_df.select("row_no", "entity_id", "text", "previous_code", "code")


def validate_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Restore leading zeros using lenient and strict rules, and report each code's validity."""
    code = F.col("code")
    return _load_codes(spark, data_dir).select(
        "row_no",
        codes.repair(code).alias("repaired"),
        codes.repair_digits(code).alias("repaired_strict"),
        codes.verdict(codes.repair(code)).alias("verdict"),
    )


def class_distribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count labelled rows and distinct codes at each level of the hierarchy."""
    labelled_df = labels.labelled(_load_codes(spark, data_dir))
    return labels.class_distribution(
        labelled_df.withColumn("code", codes.repair(F.col("code")))
    )


def median_class_size(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise top-level and full-code class sizes to help choose sampling caps."""
    codes_df = _load_codes(spark, data_dir)

    def summarise_level(level: str, df: DataFrame) -> DataFrame:
        return labels.class_size_summary(df, level).select(
            F.lit(level).alias("level"), "*"
        )

    return summarise_level("root", labels.usable(codes_df)).union(
        summarise_level("code", labels.labelled(codes_df))
    )


def label_encode(spark: SparkSession, data_dir: str) -> DataFrame:
    """Encode codes as label IDs using a saved dictionary, then decode them again."""
    labelled_df = labels.labelled(_load_codes(spark, data_dir))
    dictionary_df = store(
        labels.build_label_dictionary(labelled_df), new_temp_path(spark, "labels")
    )
    encoded_df = labels.encode_labels(labelled_df, dictionary_df).drop("code")
    n_labels = F.lit(dictionary_df.count()).cast("int").alias("n_labels")
    return labels.decode_labels(encoded_df, dictionary_df).select(
        "row_no", "code", "label_id", n_labels
    )


def hierarchy_targets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each usable row's training target and weight at each of its three hierarchy nodes."""
    targets_df = hierarchy.weighted_targets(labels.usable(_load_codes(spark, data_dir)))
    return targets_df.select("row_no", "level", "node", "target", "weight")


def node_census(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the size of each hierarchy node and whether it is trainable."""
    return hierarchy.node_census(
        hierarchy.node_classes(labels.usable(_load_codes(spark, data_dir)))
    )


def _sample_per_root(spark: SparkSession, data_dir: str) -> DataFrame:
    usable_df = labels.usable(_load_codes(spark, data_dir))

    def sample_with_cap(cap: int) -> DataFrame:
        flagged_df = sampling.cap_groups(usable_df, "root", cap, experiments.SEED)
        return flagged_df.withColumn("cap", F.lit(cap).cast("long"))

    samples = run_concurrently(
        spark, [partial(sample_with_cap, cap) for cap in _COMPARED_CAPS]
    )
    return reduce(DataFrame.union, samples)


def cap_per_root(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each top-level class with caps of 6,660 and 20 rows."""
    root_kept = F.col("n_kept").alias("root_kept")
    return _sample_per_root(spark, data_dir).select(
        "cap", "row_no", "root", root_kept, "kept"
    )


def lost_labels(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many rows of each code remain in the ``cap_per_root`` samples."""
    return labels.sampling_losses(
        _sample_per_root(spark, data_dir), F.col("kept"), ["cap"]
    )


def rebalancing_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row counts before and after sampling, and losses, per cap and top-level class."""
    return labels.losses_by_root(lost_labels(spark, data_dir), ["cap"])


def cap_at_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Downsample each full code to the median class size."""
    labelled_df = labels.labelled(_load_codes(spark, data_dir))
    cap = labels.median_cap(labelled_df, "code")
    return sampling.cap_groups(labelled_df, "code", cap, flat.SEED).select(
        "row_no",
        "code",
        F.lit(cap).cast("long").alias("cap"),
        F.col("n_kept").alias("code_kept"),
        "kept",
    )


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows into exactly 80% training and 20% test data."""
    labelled_df = labels.labelled(_load_codes(spark, data_dir))
    sizes = sampling.train_test_sizes(labelled_df.count())
    with_test_size_df = labelled_df.withColumn(
        "n_test", F.lit(sizes["test"]).cast("long")
    )
    return sampling.split_rows(with_test_size_df, sizes, experiments.SEED)


def train_val_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the labelled rows into exactly 70% training, 15% validation and 15% test data."""
    labelled_df = labels.labelled(_load_codes(spark, data_dir))
    sizes = sampling.train_validation_test_sizes(labelled_df.count())
    size_cols = (
        F.lit(sizes[s]).cast("long").alias(f"n_{s}")
        for s in ("train", "validation", "test")
    )
    return sampling.split_rows(
        labelled_df.select("row_no", *size_cols), sizes, flat.SEED
    )
