"""Exact row numbers for groups, or whole tables, that are too large for one task."""

import math
from collections.abc import Sequence

from pyspark.ml.feature import Bucketizer
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sectorsift.session import get_target_parallelism

_MAX_BANDS = 8192


def number_rows(
    df: DataFrame,
    order_by: str,
    group_by: Sequence[str] = (),
    *,
    band: Column | None = None,
) -> DataFrame:
    """Add ``member_no``, the one-based row number within each group, and ``group_size``.

    Rows are range-partitioned on ``order_by`` into bands and numbered within their group and band.
    Only the per-band row counts are combined to compute each band's starting offset.

    Args:
        order_by: A column of unique, non-null values.
        group_by: Non-null grouping columns. If empty, the whole table is one group.
        band: A coarse, order-preserving function of ``order_by``. Optional for numeric columns,
            which are bucketed by quantile by default.
    """
    banded = (
        _with_quantile_band(df, order_by)
        if band is None
        else df.withColumn("_band", band)
    )
    keys = [*group_by, "_band"]
    group_window = Window.partitionBy(*group_by)
    band_stats = banded.groupBy(*keys).agg(F.count("*").alias("_size"))
    band_stats = band_stats.select(
        *keys,
        (F.sum("_size").over(group_window.orderBy("_band")) - F.col("_size")).alias(
            "_before"
        ),
        F.sum("_size").over(group_window).alias("group_size"),
    )
    band_row_number = F.row_number().over(Window.partitionBy(*keys).orderBy(order_by))
    numbered = banded.join(band_stats, keys).withColumn(
        "member_no", F.col("_before") + band_row_number
    )
    return numbered.drop("_band", "_before")


def _with_quantile_band(df: DataFrame, column: str) -> DataFrame:
    n_bands = min(4 * get_target_parallelism(df.sparkSession), _MAX_BANDS)
    probabilities = [step / n_bands for step in range(1, n_bands)]
    quantiles = sorted(
        set(df.approxQuantile(column, probabilities, 0.25 / n_bands))
    ) or [0.0]
    splits = [-math.inf, *quantiles, math.inf]
    return Bucketizer(splits=splits, inputCol=column, outputCol="_band").transform(df)
