"""Semi and anti joins that use a Bloom filter to avoid shuffling most rows of a large table."""

import math
import operator
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    lit,
    pmod,
    shiftright,
    xxhash64,
)

# Split-block Bloom filter: each key sets one bit in every 64-bit word of its block. Only non-empty
# blocks are broadcast, and the whole bit array is capped at 16 MB.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_MAX_BLOCKS = 1 << 18
_MAX_BROADCAST_KEYS = 100_000


def semi_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with a match in ``keys_df``, joining on all ``keys_df`` columns."""
    num_keys = keys_df.count()
    candidates_df, _ = _split_by_bloom_filter(df, keys_df, num_keys)
    return candidates_df.join(
        _apply_join_hint(keys_df, num_keys), keys_df.columns, "left_semi"
    ).select(df.columns)


def anti_join(df: DataFrame, keys_df: DataFrame) -> DataFrame:
    """Return the rows of ``df`` with no match in ``keys_df``; the complement of ``semi_join``."""
    num_keys = keys_df.count()
    candidates_df, unmatched_df = _split_by_bloom_filter(df, keys_df, num_keys)
    return unmatched_df.unionByName(
        candidates_df.join(
            _apply_join_hint(keys_df, num_keys), keys_df.columns, "left_anti"
        )
    )


def _apply_join_hint(keys_df: DataFrame, num_keys: int) -> DataFrame:
    """Force a sort-merge join when there are too many keys to broadcast.

    Spark estimates their size from the compressed files and would otherwise broadcast millions.
    """
    return keys_df.hint("merge") if num_keys > _MAX_BROADCAST_KEYS else keys_df


def _split_by_bloom_filter(
    df: DataFrame, keys_df: DataFrame, num_keys: int
) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that may match ``keys_df`` and rows that definitely do not.

    The Bloom filter uses two bytes per key and reaches its size cap at eight million keys. Beyond
    that, more false positives reach the subsequent exact join, but there are no false negatives.
    """
    key_hash = xxhash64(
        *[col(name).cast(df.schema[name].dataType) for name in keys_df.columns]
    )
    num_blocks = min(math.ceil(num_keys / _KEYS_PER_BLOCK) or 1, _MAX_BLOCKS)
    block_id = pmod(xxhash64(key_hash), lit(num_blocks))
    one = lit(1).cast("long")
    bit_offsets = [
        shiftright(key_hash, 6 * i).bitwiseAND(63).cast("int")
        for i in range(_WORDS_PER_BLOCK)
    ]
    masks = {
        f"_lane{i}": call_function("shiftleft", one, offset)
        for i, offset in enumerate(bit_offsets)
    }
    word_aggs = [bit_or(mask).alias(word_col) for word_col, mask in masks.items()]
    bloom_df = keys_df.groupBy(block_id.alias("_block")).agg(*word_aggs)
    probed_df = df.join(broadcast(bloom_df), block_id == col("_block"), "left")
    bit_checks = [
        col(word_col).bitwiseAND(mask) != 0 for word_col, mask in masks.items()
    ]
    might_match = coalesce(reduce(operator.and_, bit_checks), lit(False))
    return tuple(
        probed_df.filter(condition).select(df.columns)
        for condition in (might_match, ~might_match)
    )
