"""A blocked Bloom filter (Putze, Sanders and Singler) implemented with built-in Spark functions."""

import operator
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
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

from nightbook.llm.frames import left_join, row_key, stored, unique_column_name

_LANES = 8
_BLOCK_BITS = 64 * _LANES


class BlockedBloomFilter:
    """A Bloom filter of 512-bit blocks. Each key sets one bit in all eight lanes of one block.

    The block table is broadcast and its bit array is capped at ``max_bytes``. Sixteen bits per key
    give a false positive rate of about 0.1%. Exceeding the capacity raises that rate, but never
    causes false negatives.
    """

    def __init__(
        self,
        df: DataFrame,
        key: Column,
        bits_per_key: int = 16,
        max_bytes: int = 32 << 20,
    ):
        n_bits = min(df.count() * bits_per_key, 8 * max_bytes)
        self.n_blocks = max(-(-n_bits // _BLOCK_BITS), 1)
        hashes = df.select(xxhash64(key).alias("hash"))
        lanes = [bit_or(mask) for mask in _lane_masks(col("hash"))]
        by_block = hashes.groupBy(self._block(col("hash")).alias("block"))
        self._blocks = stored(by_block.agg(array(*lanes).alias("lanes")))

    def split(self, df: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches, without a shuffle."""
        hash_col, block_col, lanes_col = temp_cols = [
            unique_column_name(df, n) for n in ("hash", "block", "lanes")
        ]
        probed = (
            df.withColumn(hash_col, xxhash64(key))
            .withColumn(block_col, self._block(col(hash_col)))
            .join(broadcast(self._blocks.toDF(block_col, lanes_col)), block_col, "left")
        )
        masks = enumerate(_lane_masks(col(hash_col)))
        all_bits_set = reduce(
            operator.and_,
            [col(lanes_col)[i].bitwiseAND(mask) != 0 for i, mask in masks],
        )
        might_contain = coalesce(all_bits_set, lit(False))
        return probed.filter(might_contain).drop(*temp_cols), probed.filter(
            ~might_contain
        ).drop(*temp_cols)

    def _block(self, key_hash: Column) -> Column:
        return pmod(xxhash64(key_hash), lit(self.n_blocks))


def left_join_sparse(
    docs: DataFrame, lookup_df: DataFrame, key: Column | None = None
) -> DataFrame:
    """Like ``left_join``, for when few rows match: most unmatched rows skip the shuffle."""
    lookup_df, key = stored(lookup_df), row_key() if key is None else key
    candidate_df, unmatched_df = BlockedBloomFilter(lookup_df, col("key")).split(
        docs, key
    )
    null_cols = {
        field.name: lit(None).cast(field.dataType)
        for field in lookup_df.drop("key").schema
    }
    return left_join(candidate_df, lookup_df, key).union(
        unmatched_df.drop(*null_cols).withColumns(null_cols)
    )


def _lane_masks(key_hash: Column) -> list[Column]:
    """Return a single-bit mask for each lane, using six bits of the hash per lane."""
    positions = [
        shiftright(key_hash, 6 * lane).bitwiseAND(63).cast("int")
        for lane in range(_LANES)
    ]
    return [
        call_function("shiftleft", lit(1).cast("long"), position)
        for position in positions
    ]
