"""Label assignment, label encoding and class distribution statistics."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorsift.functions import codes
from sectorsift.operators.lookups import lookup_join, salted_join
from sectorsift.operators.ranking import number_rows
from sectorsift.workspace import materialise


def get_latest_codes(register: DataFrame) -> DataFrame:
    """Return each company's most recently recorded code.

    Null timestamps are treated as the oldest, and ties are broken by the smallest code.
    """
    recorded_at = F.col("recorded_at")
    sort_key = F.struct(recorded_at.isNull(), -F.unix_micros(recorded_at), "code")
    return (
        labelled(register)
        .groupBy("entity_id")
        .agg(F.min(sort_key)["code"].alias("code"))
    )


def attach_codes(pages: DataFrame, register: DataFrame) -> DataFrame:
    """Set ``code`` on every row to its company's current code, or to null if it has none."""
    # Force a sort-merge join. Based on its compressed size, Spark would otherwise collect a
    # million-row register on the driver to broadcast it.
    return salted_join(
        pages.drop("code"), get_latest_codes(register).hint("merge"), ["entity_id"]
    )


def labelled(rows: DataFrame) -> DataFrame:
    """Keep the rows with a non-null code, even if it is malformed."""
    return rows.filter(F.col("code").isNotNull())


def usable(rows: DataFrame) -> DataFrame:
    """Repair ``code``, keep the rows whose top-level class is known and add it as ``root``."""
    code = F.col("code")
    repaired = rows.withColumn("code", codes.repair(code))
    return repaired.filter(codes.has_known_top_level(code)).withColumn(
        "root", codes.root(code)
    )


def class_distribution(rows: DataFrame) -> DataFrame:
    """Count rows and distinct codes in total, per root, per two-character prefix and per code."""
    code = F.col("code")
    prefixes = {
        "total": F.lit(""),
        "root": codes.root(code),
        "second": codes.node(code, 3),
        "code": code,
    }
    levels = (
        F.struct(F.lit(k).alias("level"), v.alias("prefix"))
        for k, v in prefixes.items()
    )
    class_counts = rows.groupBy("code").count()
    return (
        class_counts.select("count", F.inline(F.array(*levels)))
        .groupBy("level", "prefix")
        .agg(F.sum("count").alias("n_rows"), F.count("*").alias("n_codes"))
        .withColumn(
            "share", F.col("n_rows") / class_counts.agg(F.sum("count")).scalar()
        )
    )


def class_size_summary(rows: DataFrame, label_col: str) -> DataFrame:
    """Return one row with the number of classes and their minimum, maximum and median size."""
    class_counts = rows.groupBy(label_col).count()
    return class_counts.agg(
        F.count("*").alias("n_classes"),
        F.min("count").alias("smallest"),
        F.max("count").alias("largest"),
        F.median("count").alias("median"),
    )


def median_cap(rows: DataFrame, label_col: str, multiplier: int = 1) -> int:
    """Return ``multiplier`` times the floor of the median class size."""
    return multiplier * int(class_size_summary(rows, label_col).first()["median"] or 1)


def sampling_losses(
    rows: DataFrame, is_sampled: Column, group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count rows per code before and after sampling, flagging codes with none left as ``lost``."""
    return (
        rows.groupBy(*group_cols, "code")
        .agg(F.count("*").alias("n_before"), F.count_if(is_sampled).alias("n_after"))
        .withColumn("lost", F.col("n_after") == 0)
    )


def losses_by_root(losses: DataFrame, group_cols: Sequence[str] = ()) -> DataFrame:
    """Aggregate ``sampling_losses`` per top-level class, counting lost codes and their rows."""
    is_lost = F.col("lost")
    return losses.groupBy(*group_cols, codes.root(F.col("code")).alias("root")).agg(
        F.sum("n_before").alias("n_before"),
        F.sum("n_after").alias("n_after"),
        F.count("*").alias("n_codes"),
        F.count_if(is_lost).alias("n_lost_codes"),
        F.sum(F.when(is_lost, F.col("n_before")).otherwise(0)).alias("n_lost_rows"),
    )


def build_label_dictionary(rows: DataFrame) -> DataFrame:
    """Return a materialised mapping from ``code`` to a zero-based ``label_id``, in code order."""
    distinct_codes = materialise(labelled(rows).select("code").distinct())
    numbered = number_rows(distinct_codes, "code", band=codes.node(F.col("code"), 3))
    label_id = (F.col("member_no") - 1).cast("int")
    return materialise(numbered.select("code", label_id.alias("label_id")))


def _map_labels(
    rows: DataFrame, dictionary: DataFrame, input_col: str, output_col: str
) -> DataFrame:
    is_unknown = F.col(input_col).isNotNull() & F.col(output_col).isNull()
    error = F.raise_error(
        F.concat(F.lit(f"Unknown {input_col}: "), F.col(input_col).cast("string"))
    )
    mapped = lookup_join(rows, dictionary, [input_col])
    return mapped.withColumn(
        output_col, F.when(is_unknown, error).otherwise(F.col(output_col))
    )


def encode_labels(rows: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Add the ``label_id`` of each ``code``. A code missing from the dictionary fails the job."""
    return _map_labels(rows, dictionary, "code", "label_id")


def decode_labels(
    rows: DataFrame, dictionary: DataFrame, output_col: str = "code"
) -> DataFrame:
    """Add the code of each ``label_id`` as ``output_col``. An unknown ID fails the job."""
    return _map_labels(
        rows, dictionary.withColumnRenamed("code", output_col), "label_id", output_col
    )


def decode_scores(predictions: DataFrame, dictionary: DataFrame) -> DataFrame:
    """Replace ``scores`` with its argmax, ``label_id``, and the matching code, ``decoded``.

    Ties are broken by the lowest index, and NaN ranks above every number. Both columns are null
    if there are no scores, and ``decoded`` is also null if the index is not in the dictionary.
    """
    argmax = F.array_position("scores", F.array_max("scores")) - 1
    indexed = predictions.withColumn("label_id", argmax.cast("int")).drop("scores")
    code_lookup = dictionary.select(
        "label_id", codes.repair_digits(F.col("code")).alias("decoded")
    )
    return lookup_join(indexed, code_lookup, ["label_id"], row_id="prediction_id")
