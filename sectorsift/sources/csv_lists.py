"""Read and write manually maintained CSV lists of company URLs and company IDs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sectorsift.sources import filesystem
from sectorsift.sources.tables import SCHEMAS

# RFC 4180: quotes are escaped by doubling, values may span lines and whitespace is preserved.
CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "escape": '"',
    "multiLine": True,
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Fail fast on a type mismatch or a header that does not match the schema.
STRICT_OPTIONS = CSV_OPTIONS | {"mode": "FAILFAST", "enforceSchema": False}


def write_csv_list(df: DataFrame, path: str) -> None:
    """Write ``df`` to a new directory of CSV files, each with a header."""
    df.write.options(**CSV_OPTIONS, quoteAll=True).csv(path)


def read_csv_list(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read the columns of ``schema`` by name from a CSV file or directory.

    All files must have the same header. Extra columns are ignored and empty fields become null.
    """
    filesystem.require_exists(spark, path, "list")
    expected_schema = StructType.fromDDL(schema)
    header = spark.read.options(**CSV_OPTIONS).csv(path).columns
    if missing_columns := [
        name for name in expected_schema.names if name not in header
    ]:
        raise ValueError(
            f"The list {path} lacks the column(s) {', '.join(missing_columns)}"
        )
    fields = [
        (
            expected_schema[n]
            if n in expected_schema.names
            else StructField(n, StringType())
        )
        for n in header
    ]
    df = spark.read.options(**STRICT_OPTIONS).schema(StructType(fields)).csv(path)
    return df.select(*expected_schema.names)


def read_url_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the sites to harvest, with columns ``line_no``, ``entity_id`` and ``url``."""
    return read_csv_list(spark, path, SCHEMAS["company_urls"])


def read_id_list(spark: SparkSession, path: str) -> DataFrame:
    """Read the distinct, non-null company IDs from the ``entity_id`` column of a CSV list."""
    return (
        read_csv_list(spark, path, "entity_id long")
        .filter(F.col("entity_id").isNotNull())
        .distinct()
    )
