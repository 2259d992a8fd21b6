"""Skew-aware joins that stay balanced when one key holds a large share of the rows.

Rows are counted per key before the join. The most frequent keys, the *hot* keys, are split off
using a size-limited broadcast list and joined separately. All other keys use a regular join, so
the thresholds here affect only a job's performance, never its result.
"""

import logging
import math
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    greatest,
    least,
    lit,
    rand,
    sequence,
    sqrt,
)

from twinledger.functions.columns import ColumnOrName, as_column, total
from twinledger.model import LEFT, RIGHT, SIDES
from twinledger.operators.lookup import LookupTable, null_safe_join
from twinledger.operators.sides import (
    total_row_count,
    count_keys_by_side,
    stack_sides,
    union_all,
    is_unmatched,
)
from twinledger.runtime import materialize, get_shuffle_tasks

_log = logging.getLogger(__name__)

# Row count above which a key is hot in a many-to-one join.
HOT_KEY_ROWS = 20_000
# Row count on either side above which a key is hot in a many-to-many join.
TILE_ROWS = 128
# Size limit of the broadcast list. Any key cut from it holds under 1/50,000 of the rows.
MAX_HOT_KEYS = 50_000
# Target number of values (rows x columns) per task when sorting or grouping full rows.
TASK_VALUES = 3_000_000

# Above this many partitions, Spark buffers shuffle output in memory instead of writing it directly
# to files. Tasks may therefore grow by up to _TASK_GROWTH times before more are added.
_UNBUFFERED_TASKS = 200
_TASK_GROWTH = 6
# Expected number of sampled rows for a key right at the hot key threshold.
_SAMPLES_PER_HOT_KEY = 20
_TILES_PER_TASK = 8
_PRESERVED_SIDES = {"inner": (), "left": (LEFT,), "full": SIDES}

CombineFn = Callable[[DataFrame, DataFrame], DataFrame]
TransformFn = Callable[[DataFrame], DataFrame]


def is_hot_key(size: ColumnOrName) -> Column:
    """Return true for a key with too many rows for a single task."""
    return as_column(size) > HOT_KEY_ROWS


def estimate_task_count(rows: DataFrame, row_count: float) -> int:
    """Estimate the tasks needed for ``row_count`` rows of this width, keeping task size bounded."""
    cores = rows.sparkSession.sparkContext.defaultParallelism
    target_tasks = row_count * len(rows.columns) / TASK_VALUES
    rounded_tasks = cores * math.ceil(target_tasks / cores)
    max_tasks = max(_UNBUFFERED_TASKS, cores, math.ceil(target_tasks / _TASK_GROWTH))
    return max(min(rounded_tasks, max_tasks), 1)


class KeyGroups:
    """Rows partitioned for per-key processing, with null keys treated as equal.

    When most keys have few rows, map-side aggregation saves nothing and holds an entire input
    split in memory. The ``cold`` rows are therefore repartitioned by key, unaggregated, into
    partitions of bounded size, so per-key windows and aggregations need no further shuffle. The
    ``hot`` rows are not shuffled; ``hot`` is None if there are none. The hot keys and partition
    count are estimated from a sample, which affects only routing: every row ends up in exactly one
    of the two DataFrames.
    """

    def __init__(self, rows: DataFrame, keys: Sequence[str]) -> None:
        fraction = min(_SAMPLES_PER_HOT_KEY / HOT_KEY_ROWS, 1.0)
        sampled = rows.select(*keys).sample(fraction, seed=0)
        key_counts = materialize(
            sampled.groupBy(*keys).agg((count("*") / fraction).alias("_rows"))
        )
        row_count, has_hot_keys = key_counts.agg(
            total("_rows"), F.max(is_hot_key("_rows"))
        ).first()
        self.hot = None
        if has_hot_keys:
            hot_keys = _get_largest_keys(
                key_counts.where(is_hot_key("_rows")), col("_rows")
            )
            rows, self.hot = _split(rows, hot_keys, keys)
        self.cold = rows.repartition(estimate_task_count(rows, row_count), *keys)

    def apply(
        self, transform: TransformFn, *, hot: TransformFn | None = None
    ) -> DataFrame:
        """Apply ``transform`` to all keys, using ``hot`` instead for the hot keys if given."""
        cold_result = transform(self.cold)
        return (
            cold_result
            if self.hot is None
            else cold_result.unionByName((hot or transform)(self.hot))
        )


def join_key_stats(
    rows: DataFrame,
    key_stats: DataFrame,
    keys: Sequence[str],
    *,
    size: ColumnOrName,
    where: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Join each row to its key's statistics, if they satisfy ``where``.

    Unmatched rows are dropped or, with ``how="left"``, get nulls. This replaces a window over
    ``keys``, which would send each key to a single task. ``key_stats`` has one row per key, with
    null keys treated as equal, and ``size`` is evaluated on it to give an upper bound on the key's
    row count. The statistics are broadcast if small enough. Otherwise hot keys use a broadcast
    join and only the remaining rows are shuffled.
    """
    required_stats = (
        key_stats if where is None else key_stats.where(where | is_hot_key(size))
    )
    return join_materialized_key_stats(
        rows, materialize(required_stats), keys, size=size, where=where, how=how
    )


def join_materialized_key_stats(
    rows: DataFrame,
    key_stats: DataFrame,
    keys: Sequence[str],
    *,
    size: ColumnOrName,
    where: Column | None = None,
    how: str = "inner",
) -> DataFrame:
    """Like ``join_key_stats``, but ``key_stats`` must be materialized and include all hot keys."""
    condition = lit(True) if where is None else where
    lookup = LookupTable(key_stats.where(condition), keys, selective=where is not None)
    if lookup.fits_broadcast or key_stats.where(is_hot_key(size)).count() == 0:
        return lookup.join(rows, how)
    hot_stats = _get_largest_keys(key_stats.where(is_hot_key(size)), as_column(size))
    cold_rows, hot_rows = _split(rows, hot_stats, keys)
    hot_joined = null_safe_join(
        hot_rows, broadcast(hot_stats.where(condition)), keys, how
    )
    return lookup.join(cold_rows, how).unionByName(hot_joined)


def with_group_aggregates(
    rows: DataFrame,
    keys: Sequence[str],
    *aggregates: Column,
    where: Column | None = None,
) -> DataFrame:
    """Add group aggregates to each row, like a window but without sending a group to one task."""
    rows = materialize(rows)
    key_stats = rows.groupBy(*keys).agg(count("*").alias("_group_rows"), *aggregates)
    return join_key_stats(rows, key_stats, keys, size="_group_rows", where=where).drop(
        "_group_rows"
    )


class SkewedKeys:
    """The join keys of two tables that have too many rows to join in a single task.

    ``found`` is true if any exist. Pass ``counts``, the row counts per key and side, to avoid
    scanning the tables; it may include keys that were filtered out of a table entirely.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        keys: Sequence[str],
        counts: DataFrame | None = None,
    ) -> None:
        self._keys = list(keys)
        self._tasks = get_shuffle_tasks(left.sparkSession)
        if counts is None:
            counts = count_keys_by_side(
                stack_sides(left.select(*keys), right.select(*keys)), keys
            )
        skewed_counts = counts.where(greatest("left_rows", "right_rows") > TILE_ROWS)
        self._hot = _get_largest_keys(skewed_counts, total_row_count())
        largest_key = self._hot.first()
        self.found = largest_key is not None
        if self.found:
            _log.info(
                "keys of %s repeat often; the heaviest is %s",
                self._keys,
                largest_key.asDict(),
            )

    def combine(
        self, left: DataFrame, right: DataFrame, *, cold: CombineFn, hot: CombineFn
    ) -> DataFrame:
        """Apply ``hot`` to rows with skewed keys and ``cold`` to the rest, and union the results."""
        if not self.found:
            return cold(left, right)
        cold_rows, hot_rows = zip(
            *(_split(rows, self._hot, self._keys) for rows in (left, right))
        )
        return cold(*cold_rows).unionByName(hot(*hot_rows))

    def tiled_join(
        self, left: DataFrame, right: DataFrame, how: str = "inner"
    ) -> DataFrame:
        """Join rows with skewed keys, salting both sides to spread each key across tasks.

        Each row gets a random salt (its slice) and is replicated for every salt of the other side.
        Each combination of salts (a tile) is joined separately, so every pair appears exactly once.
        """
        salted = {LEFT: self._deal(left, LEFT), RIGHT: self._deal(right, RIGHT)}
        salted_keys = [*self._keys, "_left_slice", "_right_slice"]
        helper_columns = ["_left_slices", "_right_slices", "_partnerless"]

        def replicate_side(side: str, other_side: str) -> DataFrame:
            other_salts = explode(sequence(lit(0), col(f"_{other_side}_slices") - 1))
            rows = salted[side].where(~col("_partnerless"))
            rows = rows.withColumn(f"_{other_side}_slice", other_salts).drop(
                *helper_columns
            )
            return rows.repartition(self._tasks, *salted_keys)

        pairs = replicate_side(LEFT, RIGHT).join(
            replicate_side(RIGHT, LEFT).hint("merge"), salted_keys
        )
        unmatched = [
            salted[side].where("_partnerless") for side in _PRESERVED_SIDES[how]
        ]
        return union_all([pairs, *unmatched]).drop(
            "_left_slice", "_right_slice", *helper_columns
        )

    def _deal(self, rows: DataFrame, side: str) -> DataFrame:
        """Add a random salt to each row, materialized so that task retries see the same values."""
        # Square tiles minimize replication, and a few per task are enough to balance the load.
        num_tiles = _TILES_PER_TASK * self._tasks
        pairs_per_tile = col("left_rows") / num_tiles * col("right_rows")
        rows_per_salt = greatest(sqrt(pairs_per_tile), lit(TILE_ROWS))
        salt_counts = [
            least(ceil(col(f"{side_name}_rows") / rows_per_salt), lit(num_tiles))
            .cast("int")
            .alias(f"_{side_name}_slices")
            for side_name in SIDES
        ]
        salt_lookup = self._hot.select(
            *self._keys, *salt_counts, is_unmatched(self._keys).alias("_partnerless")
        )
        rows = null_safe_join(rows, broadcast(salt_lookup), self._keys, "inner")
        salt = (rand() * col(f"_{side}_slices")).cast("int")
        return materialize(rows.withColumn(f"_{side}_slice", salt))


def skew_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str = "inner",
    counts: DataFrame | None = None,
    *,
    merge: bool = False,
) -> DataFrame:
    """Return the same rows as ``left.join(right, keys, how)``, salting the skewed keys.

    Use this when the result must list every matching pair. ``how`` is ``inner``, ``left`` or
    ``full``, and the sides must share no column names besides the join keys. See ``SkewedKeys`` for
    ``counts``. Set ``merge`` to force a sort-merge join if Spark would otherwise underestimate the
    input size and broadcast it.
    """
    skewed_keys = SkewedKeys(left, right, keys, counts)
    return skewed_keys.combine(
        left,
        right,
        cold=lambda left, right: left.join(
            right.hint("merge") if merge else right, [*keys], how
        ),
        hot=lambda left, right: skewed_keys.tiled_join(left, right, how),
    )


def repeat_rows(rows: DataFrame, count_column: str) -> DataFrame:
    """Repeat each row by its positive ``count_column`` value, splitting large counts across tasks."""
    offsets = sequence(lit(0).cast("bigint"), col(count_column) - 1, lit(HOT_KEY_ROWS))
    chunks = rows.withColumn("_start", explode(offsets))
    chunk_size = least(col(count_column) - col("_start"), lit(HOT_KEY_ROWS)).cast("int")
    return (
        chunks.repartition(get_shuffle_tasks(rows.sparkSession))
        .withColumn("_copy", explode(sequence(lit(1), chunk_size)))
        .drop(count_column, "_start", "_copy")
    )


def _get_largest_keys(keys: DataFrame, size: Column) -> DataFrame:
    return materialize(keys.orderBy(size.desc()).limit(MAX_HOT_KEYS))


def _split(
    rows: DataFrame, hot: DataFrame, keys: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those with cold keys and those with keys in ``hot``, without a shuffle."""
    hot_keys = broadcast(hot.select(*keys))
    return null_safe_join(rows, hot_keys, keys, "left_anti"), null_safe_join(
        rows, hot_keys, keys, "left_semi"
    )
