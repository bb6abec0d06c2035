"""Sharding by jump consistent hashing (Lamping and Veach, 2014), using built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from sectorsift.operators.ranking import number_rows
from sectorsift.session import get_target_parallelism

# The multiplier of the algorithm's 64-bit linear congruential generator.
_MULTIPLIER = 2862933555777941757
_LOW_32_MASK = 2**32 - 1

# A key needs ln(shards) jumps on average; the probability of exceeding this limit is below 1e-50.
_MAX_JUMPS = 128


def _advance_lcg(high: Column, low: Column) -> tuple[Column, Column]:
    """Return both 32-bit halves of ``state * _MULTIPLIER + 1`` modulo 2 ** 64.

    Spark raises an error on overflow. Representing the multiplier's low half as a negative number
    keeps every partial product within a signed long.
    """
    mul_high = (_MULTIPLIER >> 32) + 1
    mul_low = (_MULTIPLIER & _LOW_32_MASK) - 2**32
    low_term = low * mul_low + 1
    cross_term = (high * mul_low).bitwiseAND(_LOW_32_MASK) + (
        low * mul_high
    ).bitwiseAND(_LOW_32_MASK)
    return (F.shiftright(low_term, 32) + cross_term).bitwiseAND(
        _LOW_32_MASK
    ), low_term.bitwiseAND(_LOW_32_MASK)


def jump_hash(key: Column, n_shards: int) -> Column:
    """Map a 64-bit key to a shard from 0 to ``n_shards - 1``; a null key returns null."""
    if not 0 < n_shards < 2**31:
        raise ValueError(f"The number of shards must be a positive int, not {n_shards}")

    def build_state(high: Column, low: Column, shard: Column, target: Column) -> Column:
        fields = {"high": high, "low": low, "shard": shard, "target": target}
        return F.struct(
            *(value.cast("long").alias(name) for name, value in fields.items())
        )

    def jump(state: Column, _: Column) -> Column:
        high, low = _advance_lcg(state["high"], state["low"])
        target = (state["target"] + 1) * (float(2**31) / (F.shiftright(high, 1) + 1))
        next_state = build_state(high, low, state["target"], F.floor(target))
        return F.when(state["target"] < n_shards, next_state).otherwise(state)

    def extract_shard(state: Column) -> Column:
        error = F.raise_error(F.lit("A key did not settle on a shard"))
        return F.when(
            state["target"] >= n_shards, state["shard"].cast("int")
        ).otherwise(error)

    initial = build_state(
        F.shiftrightunsigned(key, 32), key.bitwiseAND(_LOW_32_MASK), F.lit(0), F.lit(0)
    )
    steps = F.array_repeat(F.lit(0), min(n_shards, _MAX_JUMPS))
    return F.when(key.isNotNull(), F.aggregate(steps, initial, jump, extract_shard))


def shard_for_key(key: str, n_shards: int) -> Column:
    """Return each row's shard, based only on the value of column ``key``.

    Adding a shard moves ``1 / (n_shards + 1)`` of the keys to it and leaves the rest in place. Keys
    are hashed as strings, so widening their type does not move them. All null keys share one shard.
    """
    return jump_hash(F.xxhash64(F.col(key).cast("string")), n_shards)


def assign_shards(df: DataFrame, n_shards: int, key: str = "doc_id") -> DataFrame:
    """Add each row's ``shard`` and its ``slot``, a consecutive zero-based index within the shard.

    Slots are ordered by a hash of ``doc_id``, giving a reproducible pseudorandom order. They are
    numbered in hash ranges, so no task processes a whole shard, even if ``key`` is heavily skewed.
    Rows with a duplicate or null ``doc_id`` get adjacent slots, with a hash of the full row as the
    tiebreaker. Shards may be empty, and empty input produces empty output.
    """
    data_cols = df.drop("shard", "slot").columns
    sharded_df = df.select(
        F.struct("*").alias("row"),
        shard_for_key(key, n_shards).alias("shard"),
        F.xxhash64(F.lit("slot"), F.col("doc_id").cast("string")).alias("draw"),
    )
    band_bits = (4 * get_target_parallelism(df.sparkSession)).bit_length()
    sharded_df = sharded_df.withColumn(
        "turn", F.struct("draw", F.xxhash64(F.col("row").cast("string")))
    )
    ranked_df = number_rows(
        sharded_df, "turn", ["shard"], band=F.shiftright("draw", 64 - band_bits)
    )
    slot = (F.col("member_no") - 1).alias("slot")
    return ranked_df.select(
        *(F.col("row")[name].alias(name) for name in data_cols), "shard", slot
    )


def find_reassigned_rows(
    df: DataFrame, n_before: int, n_after: int, key: str = "doc_id"
) -> DataFrame:
    """Return the rows that move from ``shard`` to ``new_shard`` when the shard count changes."""
    sharded_df = df.withColumns(
        {
            "shard": shard_for_key(key, n_before),
            "new_shard": shard_for_key(key, n_after),
        }
    )
    return sharded_df.filter(F.col("shard") != F.col("new_shard"))


def write_shards(df: DataFrame, path: str, n_shards: int, key: str = "doc_id") -> None:
    """Write a new Parquet table partitioned by shard. Large shards are split into several files."""
    sharded_df = df.withColumn("shard", shard_for_key(key, n_shards))
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
