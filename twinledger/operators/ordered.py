"""Running totals, ranks and exact quantiles over groups of any size.

A plain window function would sort each group in a single task. Instead, groups are
range-partitioned and processed in parallel, and only one subtotal per partition is combined.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    ceil,
    col,
    count,
    desc,
    first,
    floor,
    least,
    lit,
    log,
    row_number,
    signum,
    spark_partition_id,
    when,
)

from twinledger.functions.columns import ColumnOrName, any_of
from twinledger.operators.sides import union_all
from twinledger.operators.skew import join_key_stats
from twinledger.runtime import materialize

# Histogram bins per factor of e. Doubles span under 1,500 such factors for each sign, which bounds
# the number of bins per group.
_BINS_PER_FOLD = 64
# Offset that makes the log of the smallest double positive; also exceeds the log of the largest.
_LOG_SPAN = 750

QuantileLevels = Mapping[str, float]


def with_running_totals(
    rows: DataFrame,
    group: Sequence[str],
    order_by: Sequence[ColumnOrName],
    weight_cols: Sequence[str],
) -> DataFrame:
    """Add an inclusive running total and a group total for each weight column.

    The new columns are ``<weight>_through`` and ``<weight>_total``. ``order_by`` must be unique
    within a group; aggregate ties first.
    """
    partitioned_df = rows.repartitionByRange(*group, *order_by).withColumn(
        "_range", spark_partition_id()
    )
    partitioned_df = materialize(partitioned_df)

    # Start each partition with an offset row holding the group's total over preceding partitions.
    subtotals = partitioned_df.groupBy(*group, "_range").agg(
        *(F.sum(w).alias(w) for w in weight_cols)
    )
    group_window = Window.partitionBy(*group)
    preceding_window = group_window.orderBy("_range").rowsBetween(
        Window.unboundedPreceding, -1
    )
    offset_rows = subtotals.select(
        *group,
        "_range",
        lit(True).alias("_opener"),
        *(F.sum(weight).over(preceding_window).alias(weight) for weight in weight_cols),
        *(
            F.sum(weight).over(group_window).alias(f"{weight}_total")
            for weight in weight_cols
        ),
    )

    running_window = (
        Window.partitionBy(*group, "_range")
        .orderBy(desc("_opener"), *order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"{weight}_through": F.sum(weight).over(running_window)
        for weight in weight_cols
    }
    group_totals = {
        f"{weight}_total": first(f"{weight}_total").over(running_window)
        for weight in weight_cols
    }
    return (
        union_all([partitioned_df.withColumn("_opener", lit(False)), offset_rows])
        .withColumns(running_totals | group_totals)
        .where(~col("_opener"))
        .drop("_range", "_opener")
    )


def with_rank(
    rows: DataFrame,
    group: Sequence[str],
    by: Sequence[str],
    *,
    descending: bool = False,
) -> DataFrame:
    """Add ``rank``: 1 plus the number of rows in the group that sort strictly earlier."""
    keys = [*group, *by]
    tie_counts = rows.groupBy(*keys).agg(count("*").alias("tied"))
    order_by = [desc(name) if descending else asc(name) for name in by]
    ranks = with_running_totals(tie_counts, group, order_by, ["tied"]).select(
        *keys, "tied", (col("tied_through") - col("tied") + 1).alias("rank")
    )
    return join_key_stats(rows, ranks, keys, size="tied").drop("tied")


def top_k_rows(rows: DataFrame, order_by: Sequence[ColumnOrName], k: int) -> DataFrame:
    """Return the top ``k`` rows, numbered by ``place``; each task emits only its local top k."""
    top_rows = rows.orderBy(*order_by).limit(k)
    return top_rows.select(
        row_number().over(Window.orderBy(*order_by)).alias("place"), "*"
    )


def exact_quantiles(
    rows: DataFrame,
    group: Sequence[str],
    value: Column,
    weight: Column,
    levels: QuantileLevels,
) -> DataFrame:
    """Return one row per group with the named quantiles of ``value`` and the total ``weight``.

    ``weight`` is the frequency of each row's value; null values are ignored. Quantiles are
    interpolated linearly at the zero-based position ``level * (n - 1)``.
    """

    def interpolate(name: str, level: float) -> Column:
        lower = col(f"{name}_below")
        upper = col(f"{name}_above")
        fraction = _quantile_position(level) - floor(_quantile_position(level))
        return when(lower == upper, lower).otherwise(
            lower * (1 - fraction) + upper * fraction
        )

    return quantile_neighbours(rows, group, value, weight, levels).select(
        *group,
        "weight",
        *(interpolate(name, level).alias(name) for name, level in levels.items()),
    )


def quantile_neighbours(
    rows: DataFrame,
    group: Sequence[str],
    value: Column,
    weight: Column,
    levels: QuantileLevels,
) -> DataFrame:
    """Return the values that bracket each quantile, as ``<name>_below`` and ``<name>_above``.

    This is ``exact_quantiles`` without the interpolation. The input is scanned twice and never
    fully sorted: a histogram locates the few bins containing the target positions, and only the
    values in those bins are sorted.
    """
    values = rows.select(*group, value.alias("_value"), weight.alias("_weight"))
    values = values.where(col("_value").isNotNull()).withColumn(
        "_bin", _bin_index(col("_value"))
    )
    bin_keys = [*group, "_bin"]

    group_window = Window.partitionBy(*group)
    bins = values.groupBy(*bin_keys).agg(F.sum("_weight").alias("_in_bin"))
    bins = bins.withColumns(
        {
            "_below_bin": F.sum("_in_bin").over(group_window.orderBy("_bin"))
            - col("_in_bin"),
            "weight": F.sum("_in_bin").over(group_window),
        }
    )
    positions = {
        f"{name}_{suffix}": round_fn(_quantile_position(level))
        for name, level in levels.items()
        for suffix, round_fn in (("below", floor), ("above", ceil))
    }
    is_target_bin = any_of(
        _range_contains(col("_below_bin"), col("_in_bin"), pos)
        for pos in positions.values()
    )

    candidates = join_key_stats(
        values, bins, bin_keys, size="_in_bin", where=is_target_bin
    )
    candidates = candidates.groupBy(*bin_keys, "_below_bin", "weight", "_value").agg(
        F.sum("_weight").alias("_weight")
    )
    candidates = with_running_totals(candidates, bin_keys, ["_value"], ["_weight"])
    start_pos = col("_below_bin") + col("_weight_through") - col("_weight")
    neighbour_aggs = [
        F.max(
            when(_range_contains(start_pos, col("_weight"), pos), col("_value"))
        ).alias(name)
        for name, pos in positions.items()
    ]
    return candidates.groupBy(*group, "weight").agg(*neighbour_aggs)


def _quantile_position(level: float) -> Column:
    return level * (col("weight") - 1)


def _bin_index(value: Column) -> Column:
    """Return a log-scale bin index that is monotonically non-decreasing in ``value``."""
    magnitude = least(log(F.abs(value)), lit(_LOG_SPAN)) + _LOG_SPAN
    return (signum(value) * magnitude * _BINS_PER_FOLD).cast("int")


def _range_contains(start: Column, length: Column, position: Column) -> Column:
    return (start <= position) & (position < start + length)
