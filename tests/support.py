"""Helpers for building small tables and comparing results."""

import math
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from sectorsift.sources.tables import SCHEMAS, table_path


def read_rows(data_dir: str, name: str) -> list[dict]:
    """Read a standard table without Spark."""
    return pq.read_table(table_path(data_dir, name)).to_pylist()


def write_rows(data_dir: Path, name: str, rows: Iterable[tuple]) -> None:
    """Write a standard table without Spark."""
    arrow_types = {
        "long": pa.int64(),
        "int": pa.int32(),
        "double": pa.float64(),
        "string": pa.string(),
        "timestamp": pa.timestamp("us", "UTC"),
        "array<float>": pa.list_(pa.float32()),
    }
    columns = (column.split() for column in SCHEMAS[name].split(","))
    schema = pa.schema((column, arrow_types[dtype]) for column, dtype in columns)
    records = [dict(zip(schema.names, row, strict=True)) for row in rows]
    pq.write_table(
        pa.Table.from_pylist(records, schema), table_path(str(data_dir), name)
    )


def run_sql(data_dir: str, sql: str) -> pa.Table:
    """Run a DuckDB statement on the standard tables."""
    with duckdb.connect() as connection:
        connection.execute("SET TimeZone = 'UTC'")
        for name in SCHEMAS:
            connection.read_parquet(table_path(data_dir, name)).create_view(name)
        return connection.sql(sql).to_arrow_table()


def as_tuples(table: DataFrame | pa.Table) -> list[tuple]:
    columns = (table.toArrow() if isinstance(table, DataFrame) else table).columns
    return list(zip(*(column.to_pylist() for column in columns)))


def _values_match(left, right) -> bool:
    if isinstance(left, float) and right is not None:
        return math.isclose(left, right, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(left, list | tuple) and right is not None:
        return len(left) == len(right) and all(map(_values_match, left, right))
    return left == right


def assert_rows_equal(actual: DataFrame, expected: Iterable[tuple]) -> None:
    """Assert that rows match in any order, with a tolerance for floating-point rounding."""

    def sort_key(row: tuple) -> list:
        return [
            (value is None, value)
            for value in row
            if not isinstance(value, float | list)
        ]

    actual_rows = sorted(as_tuples(actual), key=sort_key)
    expected_rows = sorted(expected, key=sort_key)
    for actual_row, expected_row in zip(actual_rows, expected_rows):
        assert _values_match(
            actual_row, expected_row
        ), f"{actual_row!r:.600} is not {expected_row!r:.600}"
    assert len(actual_rows) == len(
        expected_rows
    ), f"{len(actual_rows)} rows instead of {len(expected_rows)}"


def assert_matches_sql(actual: DataFrame, data_dir: str, sql: str) -> None:
    expected = run_sql(data_dir, sql)
    assert actual.columns == expected.column_names
    assert_rows_equal(actual, as_tuples(expected))


def apply_column_function(
    spark: SparkSession, function, values: Iterable[str | None]
) -> list:
    """Apply a column function to strings, preserving their order."""
    table = pa.table({"value": pa.array(values, pa.string())})
    result: Column = function(F.col("value"))
    return [row[0] for row in spark.createDataFrame(table).select(result).collect()]


def get_parquet_mtimes(directory: str | Path) -> dict[str, int]:
    """Map each Parquet file under ``directory`` to its modification time in nanoseconds."""
    return {
        str(file): file.stat().st_mtime_ns
        for file in Path(directory).rglob("*.parquet")
    }


def executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return its final physical plan after adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def sum_plan_metric(df: DataFrame, node_prefix: str, metric: str) -> int:
    """Execute ``df`` and sum ``metric`` over plan nodes whose name starts with ``node_prefix``."""
    df.collect()
    stack = [df._jdf.queryExecution().executedPlan()]
    total = 0
    while stack:
        node = stack.pop()
        name, children = node.nodeName(), node.children()
        total += (
            node.metrics().apply(metric).value() if name.startswith(node_prefix) else 0
        )
        stack += [children.apply(i) for i in range(children.size())]
        if name == "AdaptiveSparkPlan":
            stack.append(node.executedPlan())
        elif name.endswith("QueryStage"):
            stack.append(node.plan())
    return total


def simulate_executor_loss(spark: SparkSession) -> None:
    """Discard all shuffle outputs and cached blocks, as Spark does when executors are lost."""
    spark_env = spark._jsc.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for rdd_id in list(spark._jsc.getPersistentRDDs()):
        spark_env.blockManager().master().removeRdd(rdd_id, True)
