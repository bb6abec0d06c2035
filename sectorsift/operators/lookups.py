"""Joins and lookups for data with skewed keys.

A lookup table is broadcast only after its size has been estimated. Above the limit, configured by
the session setting ``spark.sectorsift.broadcastBytes``, the rows of each key are distributed across
many tasks and each task receives only the lookup entries that it needs.
"""

import math
from collections.abc import Callable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, DataType, StringType, StructType

from sectorsift.functions.arrow import slice_batches, map_arrays, release_memory
from sectorsift.session import get_target_parallelism
from sectorsift.workspace import materialise

BROADCAST_SETTING = "spark.sectorsift.broadcastBytes"
STORED_SALT_COLUMN = "join_salt"

_DEFAULT_BROADCAST_BYTES = 256 * 2**20
_HOT_ROWS = 10_000
_BLOCK_BYTES = 16 * 2**20
_VALUE_BYTES = 8
_ROW_BYTES = 32


def _value_bytes(value: str, data_type: DataType) -> str:
    """Return a SQL expression that estimates a value's in-memory size in bytes."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _value_bytes(f"{value}.`{f.name}`", f.dataType) for f in data_type
        )
    size_expr = "0"
    if isinstance(data_type, StringType | BinaryType):
        size_expr = f"octet_length({value})"
    elif isinstance(data_type, ArrayType):
        size_expr = f"{_VALUE_BYTES}L * array_size({value})"
        if isinstance(data_type.elementType, StringType):
            size_expr += f" + octet_length(array_join({value}, ''))"
    return f"{_VALUE_BYTES}L + coalesce({size_expr}, 0)"


def _total_bytes(table: DataFrame) -> Column:
    size_expr = " + ".join(
        _value_bytes(f"`{field.name}`", field.dataType) for field in table.schema
    )
    return F.expr(f"coalesce(sum({_ROW_BYTES} + {size_expr}), 0)")


def broadcast_limit(spark: SparkSession) -> int:
    """Return the broadcast size limit in bytes."""
    return int(spark.conf.get(BROADCAST_SETTING, str(_DEFAULT_BROADCAST_BYTES)))


def fits_broadcast(table: DataFrame, share: float = 1.0) -> bool:
    """Scan ``table`` and check that its size is at most ``share`` times the broadcast limit."""
    return table.agg(_total_bytes(table)).first()[0] <= share * broadcast_limit(
        table.sparkSession
    )


def compute_salt(row_id: str, n_tasks: int) -> Column:
    """Return a salt with enough values to spread one key evenly over ``n_tasks``."""
    return F.pmod(F.xxhash64(row_id), F.lit(4 * n_tasks))


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_id: str = "row_no",
) -> DataFrame:
    """Join ``df`` to ``lookup``, salting the join keys to spread skewed keys evenly across tasks.

    Each row's salt is derived from ``row_id``, and a lookup entry is replicated once per salt that
    its key occurs with, so rare keys need little or no replication. ``df`` is read twice, the
    first time for its keys only, and consecutive joins on the same keys shuffle it only once.
    Rows that are bucketed by the keys and ``STORED_SALT_COLUMN`` are not shuffled at all.
    ``how`` is ``left``, ``inner``, ``left_semi`` or ``left_anti``.
    """
    has_stored_salt = STORED_SALT_COLUMN in df.columns
    salt = (
        F.col(STORED_SALT_COLUMN)
        if has_stored_salt
        else compute_salt(row_id, get_target_parallelism(df.sparkSession))
    )
    join_keys = {f"_key_{name}": F.col(name) for name in on} | {"_salt": salt}
    salted_keys = df.select(*on, salt.alias("_salt")).distinct()
    salted_lookup = salted_keys.join(lookup, list(on)).withColumnsRenamed(
        dict(zip(on, join_keys))
    )
    join_conditions = [value == F.col(name) for name, value in join_keys.items()]
    return df.join(salted_lookup, join_conditions, how).drop(*join_keys)


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], row_id: str = "row_no"
) -> DataFrame:
    """Left-join a narrow ``df`` to a large ``lookup``, salting only the hot keys.

    The keys of ``df`` are counted first. All but the most frequent are joined without a salt,
    so a lookup that has just been aggregated by the join key is not shuffled again.
    """
    key_hash = F.xxhash64(*on)
    key_counts = (
        df.groupBy(key_hash.alias("key")).count().filter(F.col("count") > _HOT_ROWS)
    )
    hot_keys = key_counts.orderBy(F.desc("count")).take(
        4 * get_target_parallelism(df.sparkSession)
    )
    is_hot = key_hash.isin([row.key for row in hot_keys])
    columns = dict.fromkeys([*df.columns, *lookup.columns])
    joined = df.filter(~is_hot).join(lookup, list(on), "left").select(*columns)
    if not hot_keys:
        return joined
    return joined.unionByName(salted_join(df.filter(is_hot), lookup, on, row_id=row_id))


def lookup_join(
    df: DataFrame,
    lookup: DataFrame,
    on: Sequence[str],
    how: str = "left",
    row_id: str = "row_no",
) -> DataFrame:
    """Use a broadcast join if ``lookup`` is small enough, and a salted join otherwise.

    The size check evaluates ``lookup``, so materialise it first if it is expensive to compute.
    """
    if not fits_broadcast(lookup):
        return salted_join(df, lookup, on, how, row_id)
    joined = df.join(F.broadcast(lookup), list(on), how)
    left_cols = df.columns
    return joined.select(
        *left_cols, *(name for name in joined.columns if name not in left_cols)
    )


class SideTable:
    """A keyed lookup table, such as a lexicon or a model, for use in vectorised functions.

    A document references hundreds of entries, so exploding, joining and regrouping would shuffle
    the corpus many times over. Instead, the table is broadcast if it fits, and otherwise each block
    of documents is cogrouped with the entries that it needs. Tables that are used at the same time
    should each be given a ``share`` of the broadcast limit.
    """

    def __init__(self, table: DataFrame, key: str, share: float = 1.0):
        self._table = table
        self._key = key
        self._broadcast = None
        if fits_broadcast(table, share):
            sc = table.sparkSession.sparkContext
            self._broadcast = sc.broadcast(
                table.toArrow().sort_by(key).combine_chunks()
            )
            release_memory()

    @property
    def is_broadcast(self) -> bool:
        """Whether the table is broadcast, in which case functions receive all of it."""
        return self._broadcast is not None

    def with_column(
        self,
        df: DataFrame,
        name: str,
        function: Callable[[pa.Table, pa.Array], pa.Array],
        return_type: DataType,
        argument: Column,
        *,
        keys: Column | str | None = None,
        drop: Sequence[str] = (),
    ) -> DataFrame:
        """Set column ``name`` to ``function(table, argument)``, computed in Arrow batches.

        The function receives the table sorted by key, with at least the entries its batch needs.

        Args:
            keys: The lookup keys for each row: an array of keys, by default ``argument`` itself,
                or the name of a column that holds a single key.
            drop: Columns used only to compute ``argument``, dropped to avoid transferring them.
        """
        broadcast = self._broadcast
        key = self._key
        passthrough_df = df.drop(*drop)
        if broadcast is not None:
            result = map_arrays(
                argument, lambda batch: function(broadcast.value, batch), return_type
            )
            return df.withColumn(name, result).drop(*drop)

        staged = materialise(df.withColumn("_argument", argument).drop(*drop))
        columns = passthrough_df.columns
        hash_cols = staged.columns if drop else passthrough_df.columns
        if isinstance(keys, str):
            blocks = _with_block_by_key(staged, hash_cols, keys)
            lookup_key = F.col(keys)
        else:
            blocks = _with_block(staged, hash_cols)
            lookup_key = F.explode("_argument" if keys is None else keys)
        block_keys = blocks.select(
            F.col("_block").alias("_part"), lookup_key.alias(key)
        ).distinct()
        block_lookups = block_keys.join(self._table, key)

        def process_block(block: pa.Table, block_lookup: pa.Table) -> pa.Table:
            table = block_lookup.sort_by(key).combine_chunks()
            results = [
                function(table, batch)
                for batch in slice_batches(block["_argument"].chunks)
            ]
            return block.select(columns).append_column(
                "_result", pa.chunked_array(results)
            )

        cogrouped = blocks.groupBy("_block").cogroup(block_lookups.groupBy("_part"))
        schema = StructType(list(passthrough_df.schema)).add("_result", return_type)
        computed = cogrouped.applyInArrow(process_block, schema)
        return computed.withColumn(name, F.col("_result")).drop("_result")


def _with_block(df: DataFrame, hash_cols: Sequence[str]) -> DataFrame:
    """Hash rows into blocks of bounded size."""
    n_blocks = math.ceil(df.agg(_total_bytes(df)).first()[0] / _BLOCK_BYTES)
    n_blocks = max(n_blocks, 4 * get_target_parallelism(df.sparkSession))
    return df.withColumn("_block", F.pmod(F.xxhash64(*hash_cols), F.lit(n_blocks)))


def _with_block_by_key(df: DataFrame, hash_cols: Sequence[str], key: str) -> DataFrame:
    """Hash rows into blocks of bounded size, each containing a single value of ``key``."""
    n_blocks = F.ceil(_total_bytes(df) / _BLOCK_BYTES).alias("_n_blocks")
    block_counts = materialise(df.groupBy(key).agg(n_blocks))
    hashed = df.withColumn("_draw", F.xxhash64(*hash_cols))
    joined = lookup_join(hashed, block_counts, [key], row_id="_draw")
    return joined.withColumn("_block", F.xxhash64(key, F.pmod("_draw", "_n_blocks")))
