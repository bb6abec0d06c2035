"""Map-side Bloom filtering that drops non-matching rows before they are shuffled.

The keys are stored in a blocked Bloom filter: a table in which each key sets one bit in every word
of one block. A broadcast join against it stays within whole-stage codegen, and uses about a tenth
of the memory needed to broadcast the keys themselves.
"""

import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sectorsift.operators.lookups import broadcast_limit

_WORDS_PER_BLOCK = 8
# 16 bits per key gives a false positive rate of about 0.1%.
_KEYS_PER_BLOCK = 32
_BYTES_PER_BLOCK = 128


def apply_bloom_filter(df: DataFrame, keys_df: DataFrame, key: str) -> DataFrame:
    """Keep every row whose ``key`` is in ``keys_df``, plus a few false positives.

    The filter size is capped at the broadcast limit, at the cost of more false positives. The key
    range is also pushed down to the scan to allow file skipping. ``keys_df`` is read twice.
    """
    n_keys, min_key, max_key = keys_df.agg(F.count(key), F.min(key), F.max(key)).first()
    in_range_df = df.filter(F.col(key).between(F.lit(min_key), F.lit(max_key)))
    max_blocks = broadcast_limit(df.sparkSession) // _BYTES_PER_BLOCK
    if (n_blocks := min(n_keys // _KEYS_PER_BLOCK + 1, max_blocks)) < 1:
        return in_range_df

    block_id = F.pmod(F.xxhash64(F.lit("block"), key), F.lit(n_blocks))
    bit_masks = {
        f"_word_{n}": F.expr(
            f"shiftleft(1L, int(shiftright(xxhash64(`{key}`), {6 * n}) & 63))"
        )
        for n in range(_WORDS_PER_BLOCK)
    }
    word_aggs = (F.bit_or(mask).alias(name) for name, mask in bit_masks.items())
    bloom_filter = keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    bit_checks = (F.col(name).bitwiseAND(mask) != 0 for name, mask in bit_masks.items())
    join_condition = reduce(operator.and_, bit_checks, block_id == F.col("_block"))
    return in_range_df.join(F.broadcast(bloom_filter), join_condition, "left_semi")
