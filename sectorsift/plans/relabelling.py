"""Refresh a stored corpus's labels from the register, which changes far more often than the text."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.operators.labels import attach_codes
from sectorsift.sources import buckets


def relabel(source_path: str, register: DataFrame, output_path: str) -> DataFrame:
    """Update each row of a corpus bucketed by company with that company's current ``code``.

    The old code is kept as ``previous_code``. Only the register is shuffled: each corpus bucket is
    read, joined and written by one task. The result is stored with the same bucketing and returned.
    """
    spark = register.sparkSession
    corpus = buckets.read_bucketed_table(spark, source_path).withColumn(
        "previous_code", F.col("code")
    )
    relabelled = attach_codes(corpus, register)
    buckets.write_bucketed_table(
        relabelled, output_path, buckets.get_bucket_count(spark, source_path)
    )
    return buckets.read_bucketed_table(spark, output_path)
