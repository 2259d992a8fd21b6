"""Statistics over all left/right value pairs per key, without materializing the full cross product.

Non-skewed keys use a regular join. For a hot key, each side's values are sorted and split into
slices, and a *tile* represents the cross product of one left and one right slice. The slice bounds
limit any distance metric within a tile, so only the few tiles that overlap a requested quantile or
threshold are expanded. For a key with n rows this costs O(n^(4/3)) instead of O(n^2), and the
results are exact. The inputs are packed numeric values, see ``cells.pack_sides``.
"""

from collections.abc import Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    cbrt,
    ceil,
    col,
    collect_list,
    count,
    desc,
    explode_outer,
    floor,
    lit,
    nullifzero,
    posexplode,
    signum,
    sort_array,
    struct,
    transform,
    when,
)

from twinledger.functions.columns import any_of
from twinledger.functions.spans import Span
from twinledger.model import LEFT, RIGHT, SIDES
from twinledger.operators.alignment import other_columns
from twinledger.operators.cells import explode_paired_cells, explode_side_cells
from twinledger.operators.ordered import (
    QuantileLevels,
    exact_quantiles,
    quantile_neighbours,
    with_running_totals,
)
from twinledger.operators.sides import key_pair_count, stack_sides, unstack_sides
from twinledger.operators.skew import SkewedKeys, join_key_stats, skew_join
from twinledger.runtime import materialize


def tile_value_range(side: str) -> Span:
    """Return the range of a tile's values on the given side."""
    return Span(col(f"{side}_low"), col(f"{side}_high"))


@dataclass(frozen=True)
class NumberPairs:
    """Value pairs stored as tiles: join keys, ``position``, left pass-through columns, two slices.

    A slice consists of ``<side>_low``, ``_high``, ``_rows``, ``_mean``, ``_variance`` and
    ``_members``. An expanded pair is a tile with a single value in each slice; ``all_formed``
    indicates that every tile is already expanded.
    """

    tiles: DataFrame
    all_formed: bool

    @classmethod
    def of(
        cls, left: DataFrame, right: DataFrame, keys: Sequence[str]
    ) -> "NumberPairs":
        """Build the pairs matching on ``keys`` and ``position``, prepared for repeated reads."""

        def build_joined_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
            value_cols = [f"{side}_value" for side in SIDES]
            cells = explode_paired_cells(
                materialize(left.join(right, list(keys)))
            ).dropna(subset=value_cols)
            for side, value_col in zip(SIDES, value_cols):
                cells = cells.withColumns(
                    _single_value_slice(side, col(value_col), lit(1).cast("bigint"))
                )
            return cells.drop(*value_cols)

        def build_sliced_tiles(left: DataFrame, right: DataFrame) -> DataFrame:
            value_counts, cell_keys = _cumulative_value_counts(left, right)
            return _build_tile_grid(
                _build_slices(value_counts, cell_keys), keys, cell_keys
            )

        skewed_keys = SkewedKeys(left, right, keys)
        tiles = skewed_keys.combine(
            left, right, cold=build_joined_tiles, hot=build_sliced_tiles
        )
        return cls(tiles, all_formed=not skewed_keys.found)

    def where(self, condition: Column) -> "NumberPairs":
        """Filter the tiles by ``condition``."""
        return replace(self, tiles=self.tiles.where(condition))

    def opened(self, condition: Column) -> "NumberPairs":
        """Expand the tiles matching ``condition`` into value pairs, leaving the rest unchanged."""
        if self.all_formed:
            return self
        tiles = self.tiles.withColumn("_open", condition)
        member = col("_member")
        for side in SIDES:
            members = when(col("_open"), col(f"{side}_members"))
            expanded_cols = {
                name: when(member.isNull(), col(name)).otherwise(value)
                for name, value in _single_value_slice(
                    side, member["value"], member["rows"]
                ).items()
            }
            tiles = tiles.withColumn("_member", explode_outer(members)).withColumns(
                expanded_cols
            )
        return replace(self, tiles=tiles.drop("_open", "_member"))

    def formed(self, condition: Column) -> DataFrame:
        """Return matching pairs as ``left_value``, ``right_value`` and a ``pairs`` count.

        ``condition`` also prunes tiles, so it must hold for a tile if it holds for any pair in it.
        """
        tiles = self.where(condition).opened(lit(True)).where(condition).tiles
        value_cols = {f"{side}_value": tile_value_range(side).low for side in SIDES}
        return tiles.withColumns({**value_cols, "pairs": key_pair_count()})

    def highest(self, metric: Span, k: int) -> DataFrame:
        """Return a superset of the top ``k`` distinct pairs by ``metric``, including ties."""
        if self.all_formed:
            return self.formed(metric.high.isNotNull())
        sliced_tiles = self.tiles.where(col("left_members").isNotNull())
        lower_bounds = (
            sliced_tiles.select(metric.low.alias("low")).dropna().orderBy(desc("low"))
        )
        num_bounds, threshold = (
            lower_bounds.limit(k).agg(count("*"), F.min("low")).first()
        )
        return self.formed(
            metric.high >= (threshold if num_bounds == k else float("-inf"))
        )

    def quantiles(
        self, group_cols: Sequence[str], metric: Span, levels: QuantileLevels
    ) -> DataFrame:
        """Compute the named exact quantiles of ``metric`` and the total ``weight`` per group."""
        pairs = (
            self if self.all_formed else self._opened_around(group_cols, metric, levels)
        )
        return exact_quantiles(
            pairs.tiles, group_cols, metric.low, key_pair_count(), levels
        )

    def with_median(
        self, group_cols: Sequence[str], metric: Span, output_col: str
    ) -> "NumberPairs":
        """Add the group median of ``metric`` to each tile as ``output_col``."""
        medians = self.quantiles(group_cols, metric, {output_col: 0.5})
        return replace(
            self,
            tiles=join_key_stats(self.tiles, medians, group_cols, size="weight").drop(
                "weight"
            ),
        )

    def _opened_around(
        self, group_cols: Sequence[str], metric: Span, levels: QuantileLevels
    ) -> "NumberPairs":
        """Expand the tiles that may contain a quantile; the rest lie entirely below or above it.

        Each quantile is bracketed by the same quantile of the tiles' lower and upper bounds.
        """
        exploded_bounds = posexplode(array(metric.low, metric.high)).alias(
            "_end", "_at"
        )
        tile_bounds = self.tiles.select("*", exploded_bounds)
        bound_quantiles = quantile_neighbours(
            tile_bounds, [*group_cols, "_end"], col("_at"), key_pair_count(), levels
        )
        brackets = bound_quantiles.groupBy(*group_cols).agg(
            F.max("weight").alias("weight"),
            *(F.min(f"{name}_below").alias(f"{name}_below") for name in levels),
            *(F.max(f"{name}_above").alias(f"{name}_above") for name in levels),
        )
        may_contain_quantile = any_of(
            metric.meets(Span(col(f"{name}_below"), col(f"{name}_above")))
            for name in levels
        )
        bracketed_tiles = join_key_stats(
            self.tiles, brackets, group_cols, size="weight"
        )
        return replace(self, tiles=bracketed_tiles).opened(may_contain_quantile)


def coarse_pairs(
    left: DataFrame, right: DataFrame, keys: Sequence[str], steps: int
) -> DataFrame:
    """Return bucketed pairs as ``left_value``, ``right_value`` and a ``pairs`` count.

    Each side's values are rounded up to the next of ``steps`` evenly spaced quantiles, giving at
    most ``steps`` squared value pairs per key and position. Every pair with a defined percent
    difference (a non-zero right value) is still counted. The fraction of pairs within any
    percentage tolerance changes by less than ``2 / steps``.
    """
    nonzero_right = right.withColumn(
        "right_values", transform("right_values", nullifzero)
    )
    value_counts, cell_keys = _cumulative_value_counts(left, nonzero_right)
    bucket = floor((col("rows_through") - col("rows")) * steps / col("rows_total"))
    bucketed_df = value_counts.groupBy(*cell_keys, bucket.alias("step")).agg(
        F.max("value").alias("value"), F.sum("rows").alias("rows")
    )
    grid = _build_tile_grid(bucketed_df.drop("step"), keys, cell_keys)
    return grid.withColumn("pairs", key_pair_count()).drop("left_rows", "right_rows")


def _cumulative_value_counts(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, list[str]]:
    """Return each side's value counts with running totals, and the grouping columns used."""
    cells = stack_sides(
        explode_side_cells(left, LEFT), explode_side_cells(right, RIGHT)
    ).dropna(subset="value")
    cell_keys = other_columns(cells, ["value"])
    value_counts = cells.groupBy(*cell_keys, "value").agg(
        count("*").alias("rows"), lit(1).alias("rank")
    )
    return (
        with_running_totals(value_counts, cell_keys, ["value"], ["rows", "rank"]),
        cell_keys,
    )


def _build_slices(value_counts: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Group consecutive values of the same sign into slices.

    The slice size is the cube root of the distinct count, e.g. 10,000 for 10^12 values.
    """
    slice_index = floor((col("rank_through") - 1) / ceil(cbrt("rank_total")))
    slices = value_counts.groupBy(
        *cell_keys, slice_index.alias("run"), signum("value").alias("sign")
    ).agg(
        F.min("value").alias("low"),
        F.max("value").alias("high"),
        F.sum("rows").alias("rows"),
        sort_array(collect_list(struct("value", "rows"))).alias("members"),
    )

    def compute_moment(centre_col: str, power: int) -> Column:
        terms = transform(
            "members", lambda m: m["rows"] * (m["value"] - col(centre_col)) ** power
        )
        return aggregate(terms, lit(0.0), lambda acc, term: acc + term) / col("rows")

    slices = slices.withColumn("mean", col("low") + compute_moment("low", 1))
    return slices.withColumn("variance", compute_moment("mean", 2)).drop("run", "sign")


def _build_tile_grid(
    slices: DataFrame, keys: Sequence[str], cell_keys: Sequence[str]
) -> DataFrame:
    """Join left and right slices on key and position, prefixing the slice columns by side."""
    join_keys = [*keys, "position"]
    slice_cols = other_columns(slices, cell_keys)
    left, right = unstack_sides(materialize(slices))
    left, right = (
        df.withColumnsRenamed({name: f"{side}_{name}" for name in slice_cols})
        for side, df in zip(SIDES, (left, right.select(*join_keys, *slice_cols)))
    )
    return skew_join(left, right, join_keys)


def _single_value_slice(
    side: str, value: Column, row_count: Column
) -> dict[str, Column]:
    """Return the column expressions for a slice containing a single value."""
    fields = {"low": value, "high": value, "rows": row_count, "mean": value}
    fields |= {"variance": lit(0.0), "members": lit(None)}
    return {f"{side}_{name}": field for name, field in fields.items()}
