"""A Bloom filter stored as a table, so it can be built and probed in parallel at any size."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, expr, lit, pmod, xxhash64, zeroifnull

from twinledger.functions.columns import quoted
from twinledger.runtime import get_broadcast_threshold

# Split-block Bloom filter: each key sets one bit in every word of a single block. With 32 keys per
# 512-bit block, the false positive rate is about 0.1%.
_WORDS_PER_BLOCK = 8
_KEYS_PER_BLOCK = 32
_BLOCK_BYTES = 8 * (_WORDS_PER_BLOCK + 3)


@dataclass(frozen=True)
class BloomFilter:
    """A probabilistic key set that uses under three bytes per key and has no false negatives.

    Keys are hashed, so they must have the same data types when building and probing.
    """

    table: DataFrame
    blocks: int

    @classmethod
    def of(cls, df: DataFrame, keys: Sequence[str], capacity: int) -> "BloomFilter":
        """Build a filter from the keys of ``df``, sized for ``capacity`` distinct keys."""
        num_blocks = capacity // _KEYS_PER_BLOCK + 1
        word_aggs = [
            expr(f"bit_or({_bit_mask_sql(i)}) AS word_{i}")
            for i in range(_WORDS_PER_BLOCK)
        ]
        filter_df = (
            _with_bloom_hashes(df, keys, num_blocks)
            .groupBy(col("_block").alias("block"))
            .agg(*word_aggs)
        )
        return cls(
            filter_df.withColumn("blocks", lit(num_blocks).cast("bigint")), num_blocks
        )

    @classmethod
    def from_table(cls, filter_df: DataFrame) -> "BloomFilter":
        """Restore a filter from its previously saved ``table``."""
        return cls(filter_df, filter_df.agg(F.max("blocks")).first()[0] or 1)

    @property
    def fits_broadcast(self) -> bool:
        """Whether the filter is small enough to broadcast. If not, probing requires a shuffle."""
        return self.blocks * _BLOCK_BYTES <= get_broadcast_threshold(
            self.table.sparkSession
        )

    def possibly_present(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return all rows whose key is in the set, plus a few false positives."""
        return self._probe(df, keys, "left_semi")

    def certainly_absent(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Return the rows whose key is not in the set, except for a few false positives."""
        return self._probe(df, keys, "left_anti")

    def _probe(self, df: DataFrame, keys: Sequence[str], how: str) -> DataFrame:
        filter_df = self.table.alias("bloom")
        bit_checks = [
            f"(bloom.word_{i} & {_bit_mask_sql(i)}) != 0"
            for i in range(_WORDS_PER_BLOCK)
        ]
        condition = expr(" AND ".join(["bloom.block = _block", *bit_checks]))
        hashed_df = _with_bloom_hashes(df, keys, self.blocks)
        probed_df = hashed_df.join(
            broadcast(filter_df) if self.fits_broadcast else filter_df, condition, how
        )
        return probed_df.drop("_block", "_bits")


def apply_bloom_filter(
    df: DataFrame, keys_df: DataFrame, keys: Sequence[str], capacity: int
) -> DataFrame:
    """Drop nearly all rows whose key is not in ``keys_df`` (null-safe) to shrink a later shuffle.

    Matching rows are never dropped. ``capacity`` is an upper bound on the number of keys in
    ``keys_df``. If the filter is too large to broadcast, ``df`` is returned unfiltered.
    """
    cast_keys = [col(quoted(key)).cast(df.schema[key].dataType) for key in keys]
    bloom = BloomFilter.of(keys_df.select(*cast_keys), keys, capacity)
    return bloom.possibly_present(df, keys) if bloom.fits_broadcast else df


def _with_bloom_hashes(
    df: DataFrame, keys: Sequence[str], num_blocks: int
) -> DataFrame:
    # Make this non-nullable, or Spark would hash each key again just for the null check.
    block_index = zeroifnull(pmod("_hash", lit(num_blocks)))
    hashed_df = df.withColumn("_hash", xxhash64(*map(quoted, keys)))
    return hashed_df.withColumns(
        {"_block": block_index, "_bits": xxhash64("_hash")}
    ).drop("_hash")


def _bit_mask_sql(word_index: int) -> str:
    """Return SQL for the bit a hashed key sets in a word; each word uses six bits of the hash."""
    return (
        f"shiftleft(1L, cast(shiftrightunsigned(_bits, {6 * word_index}) & 63 AS int))"
    )
