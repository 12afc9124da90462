"""Bloom filters stored as small tables, used to drop non-matching rows before a shuffle.

A filter is a table of blocks with eight 64-bit words each. A key hashes to one block and sets one
bit in each of its words (Putze, Sanders and Singler, "Cache-, Hash- and Space-Efficient Bloom
Filters", 2007). Building the filter is therefore an aggregation, and probing it a broadcast join.
"""

import math
import operator
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

# Gives a false positive rate of about 0.1%.
BITS_PER_KEY = 16
MAX_BYTES = 64 << 20

_WORD_COLUMNS = tuple(f"_word_{i}" for i in range(8))
_BLOCK_BITS = 64 * len(_WORD_COLUMNS)
# With fewer bits per key than this, most absent keys would be false positives.
_MIN_BITS_PER_KEY = 3


@dataclass(frozen=True)
class BloomFilter:
    """Approximates a key set of any size in at most `MAX_BYTES`. Null is treated as a valid key."""

    keys: StructType
    n_blocks: int
    blocks: DataFrame | None

    @classmethod
    def of(cls, keys_df: DataFrame, distinct_count: int | None = None) -> "BloomFilter":
        """Build a filter from `keys_df`, which has about `distinct_count` distinct rows.

        If the keys would saturate the largest allowed filter, return a no-op filter instead.
        """
        if distinct_count is None:
            distinct_count = keys_df.agg(
                F.approx_count_distinct(F.xxhash64(*keys_df.columns))
            ).first()[0]
        n_bits = min(distinct_count * BITS_PER_KEY, 8 * MAX_BYTES)
        n_blocks = max(math.ceil(n_bits / _BLOCK_BITS), 1)
        if n_bits < distinct_count * _MIN_BITS_PER_KEY:
            return cls(keys_df.schema, n_blocks, None)
        one = F.lit(1).cast("bigint")
        word_aggs = (
            F.bit_or(F.call_function("shiftleft", one, _bit_index(i))).alias(word)
            for i, word in enumerate(_WORD_COLUMNS)
        )
        hashed_df = _with_key_hash(keys_df, keys_df.schema)
        blocks = hashed_df.groupBy(_block_index(n_blocks).alias("_block")).agg(
            *word_aggs
        )
        return cls(keys_df.schema, n_blocks, blocks)

    def screen(self, df: DataFrame) -> DataFrame:
        """Return the rows whose key is in the filter, including false positives.

        Key columns are matched by name. Rows with the same key are kept or dropped together, so
        per-key aggregates of the result are complete.
        """
        if self.blocks is None:
            return df
        # Spark would push a semi join below the hash projection and recompute the keys per bit.
        return self._asked(df, "inner").drop("_block")

    def screened_out(self, df: DataFrame) -> DataFrame:
        """Return the rows that `screen` drops. Their keys are definitely not in the set."""
        if self.blocks is None:
            return df.limit(0)
        return self._asked(df, "left").filter(F.isnull("_block")).drop("_block")

    def _asked(self, df: DataFrame, how: str) -> DataFrame:
        """Probe the filter with a broadcast join; matching rows get a non-null `_block`."""
        bit_checks = (
            F.bit_get(word, _bit_index(i)) == 1 for i, word in enumerate(_WORD_COLUMNS)
        )
        condition = reduce(
            operator.and_, bit_checks, F.col("_block") == _block_index(self.n_blocks)
        )
        joined_df = _with_key_hash(df, self.keys).join(
            F.broadcast(self.blocks), condition, how
        )
        return joined_df.drop("_hash", *_WORD_COLUMNS)


def _with_key_hash(df: DataFrame, key_schema: StructType) -> DataFrame:
    return df.withColumn(
        "_hash", F.xxhash64(*(df[k.name].cast(k.dataType) for k in key_schema))
    )


def _block_index(n_blocks: int) -> Column:
    return F.pmod(F.xxhash64("_hash"), F.lit(n_blocks))


def _bit_index(word_index: int) -> Column:
    return F.shiftright("_hash", 6 * word_index).bitwiseAND(63).cast("int")
