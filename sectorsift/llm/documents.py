"""Helpers for joining computed results back to their source documents.

Rows are identified by a composite key of ``doc_id`` and ``variant``, a short hash of the text, so
rows with duplicate or null ids still get the result for their own text.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

IDENTITY_COLUMNS = ["doc_id", "variant"]


def temp_column_name(df: DataFrame) -> str:
    """Return a temporary column name that cannot collide with any column of ``df``."""
    return "_" * (1 + max(map(len, df.columns)))


def select_identity_and_text(docs: DataFrame) -> DataFrame:
    """Select the identity columns and the text of each row."""
    return docs.select(
        F.col("doc_id").cast("long"), F.hash("text").alias("variant"), "text"
    )


def join_results(docs: DataFrame, results: DataFrame, how: str) -> DataFrame:
    """Join ``results`` to ``docs`` as a struct column named ``temp_column_name(docs)``.

    ``results`` must be unique on the identity columns.
    """
    result_col = temp_column_name(docs)
    same_id = F.col("doc_id").eqNullSafe(F.col(result_col)["doc_id"])
    same_text = F.hash("text") == F.col(result_col)["variant"]
    return docs.join(
        results.select(F.struct("*").alias(result_col)), same_id & same_text, how
    )
