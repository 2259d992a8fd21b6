"""Join rows to a materialized lookup table using the cheapest strategy for its measured size."""

import logging
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, col, count, lit, octet_length, zeroifnull

from twinledger.functions.columns import as_column, total
from twinledger.operators.bloom import apply_bloom_filter
from twinledger.runtime import get_broadcast_threshold, get_shuffle_partitions

_log = logging.getLogger(__name__)

_BYTES_PER_FIELD = 12
# A hash join cannot spill, so use a sort-merge join above this size per shuffle partition.
_HASH_JOIN_BYTES = 32 * 2**20


def null_safe_join(
    rows: DataFrame, other_df: DataFrame, keys: Sequence[str], how: str
) -> DataFrame:
    """Join on ``keys`` with null-safe equality, keeping the key columns of ``rows``."""
    aliases = {key: f"_other_key_{i}" for i, key in enumerate(keys)}
    condition = [
        as_column(key).eqNullSafe(col(alias)) for key, alias in aliases.items()
    ]
    return rows.join(other_df.withColumnsRenamed(aliases), condition, how).drop(
        *aliases.values()
    )


class LookupTable:
    """A materialized DataFrame with a flat schema and one row per key, whose size is measured once.

    Spark can only estimate this size when planning a join. With the measured size, a small table
    is broadcast, and a larger one uses a Bloom filter to drop non-matching rows before the
    shuffle. Pass ``selective=False`` if nearly every row will match. Pass ``worth_bytes`` to raise
    the broadcast threshold to that size when the input rows are expensive to shuffle.
    """

    def __init__(
        self,
        lookup_df: DataFrame,
        keys: Sequence[str],
        *,
        selective: bool = True,
        worth_bytes: int = 0,
    ) -> None:
        self._facts = lookup_df
        self._keys = list(keys)
        self._selective = selective
        self._worth_bytes = worth_bytes
        self._count, self._bytes = lookup_df.agg(
            count("*"), total(_estimate_row_bytes(lookup_df))
        ).first()

    @property
    def fits_broadcast(self) -> bool:
        """Whether the session allows broadcast joins and the table is small enough for one."""
        threshold = get_broadcast_threshold(self._facts.sparkSession)
        return threshold >= 0 and self._bytes <= max(threshold, self._worth_bytes)

    def join(self, rows: DataFrame, how: str) -> DataFrame:
        """Join ``rows`` to the table (null-safe); ``how`` is ``inner`` or any left join type."""
        lookup_df = self._facts
        if self.fits_broadcast:
            return null_safe_join(rows, broadcast(lookup_df), self._keys, how)
        if self._selective and how in ("inner", "left_semi"):
            rows = apply_bloom_filter(rows, lookup_df, self._keys, self._count)
        fits_hash_join = self._bytes <= _HASH_JOIN_BYTES * get_shuffle_partitions(
            lookup_df.sparkSession
        )
        strategy = "shuffle_hash" if fits_hash_join else "merge"
        _log.info("joining %d keys of %s by %s", self._count, self._keys, strategy)
        return null_safe_join(rows, lookup_df.hint(strategy), self._keys, how)


def _estimate_row_bytes(df: DataFrame) -> Column:
    row_bytes = lit(_BYTES_PER_FIELD * len(df.columns)).cast("bigint")
    for name, dtype in df.dtypes:
        if dtype in ("string", "binary"):
            row_bytes += zeroifnull(octet_length(as_column(name)))
    return row_bytes
