"""Margin drift between the two systems, per engine family."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, posexplode, sqrt, try_divide, when

from twinledger.functions.codes import base_family
from twinledger.functions.columns import column_name_at
from twinledger.functions.spans import Span
from twinledger.functions.verdicts import percent_difference
from twinledger.model import LEFT, MARGINS, RIGHT, SIDES, STATS_KEY
from twinledger.operators.cells import pack_sides, to_double_array
from twinledger.operators.lookup import null_safe_join
from twinledger.operators.number_pairs import NumberPairs, tile_value_range
from twinledger.operators.ordered import with_running_totals, top_k_rows
from twinledger.operators.regression import fit_linear_regressions
from twinledger.operators.sides import (
    key_pair_count,
    count_keys_by_side,
    stack_sides,
    union_all,
)
from twinledger.operators.skew import repeat_rows
from twinledger.plans.stats.rules import read_aligned_stats

LARGEST_PER_PARAMETER = 100

# Scale factor and recommended outlier threshold for the Iglewicz-Hoaglin modified z-score.
_MODIFIED_Z_FACTOR = 0.6745
_MODIFIED_Z_THRESHOLD = 3.5
# Families with a median absolute deviation below this vary too little to score outliers.
_MIN_SPREAD = 1e-9
# Fitted values this close to zero are numerical noise.
_FIT_NOISE = 1e-5

_GROUP_COLUMNS = ("position", "base_family")


def drift_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean and RMS difference and exact percent-difference quantiles per margin and family."""
    pairs = NumberPairs.of(*_read_margins_with_family(spark, data_dir), STATS_KEY)

    def weighted_mean(tile_metric: Column) -> Column:
        return F.sum(tile_metric * key_pair_count()) / F.sum(key_pair_count())

    bias = col("left_mean") - col("right_mean")
    mean_squared_difference = bias * bias + col("left_variance") + col("right_variance")
    moments_df = pairs.tiles.groupBy(*_GROUP_COLUMNS).agg(
        F.sum(key_pair_count()).alias("pairs"),
        weighted_mean(bias).alias("mean_difference"),
        sqrt(weighted_mean(mean_squared_difference)).alias("rms_difference"),
    )
    quantile_levels = {"median_percent": 0.5, "p95_percent": 0.95, "max_percent": 1.0}
    quantiles_df = pairs.quantiles(
        _GROUP_COLUMNS, _percent_difference_range(), quantile_levels
    )
    return null_safe_join(moments_df, quantiles_df, _GROUP_COLUMNS, "left").select(
        *_group_labels(), "pairs", "mean_difference", "rms_difference", *quantile_levels
    )


def drift_outliers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outliers among the nonzero differences per margin and family by modified z-score.

    The score uses the median and the median absolute deviation (MAD), which are robust to outliers.
    """
    pairs = NumberPairs.of(*_read_margins_with_family(spark, data_dir), STATS_KEY)
    difference = _difference_range()
    may_be_equal = difference.meets(Span.at(lit(0.0)))
    deviation = difference - Span.at(col("centre"))
    unequal_pairs = (
        pairs.opened(may_be_equal)
        .where(~may_be_equal)
        .with_median(_GROUP_COLUMNS, difference, "centre")
        .with_median(_GROUP_COLUMNS, abs(deviation), "spread")
        .where(col("spread") >= _MIN_SPREAD)
    )

    def modified_z_score(deviation_col: Column) -> Column:
        return try_divide(_MODIFIED_Z_FACTOR * deviation_col, "spread")

    outliers_df = unequal_pairs.formed(
        modified_z_score(abs(deviation).high) > _MODIFIED_Z_THRESHOLD
    ).select(
        *_group_labels(),
        *STATS_KEY,
        difference.low.alias("difference"),
        modified_z_score(deviation.low).alias("score"),
        "pairs",
    )
    return repeat_rows(outliers_df, "pairs")


def drift_calibration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Regress new margins on old margins per family; the slope and intercept reveal unit errors."""
    regressions_df = fit_linear_regressions(
        *_read_margins_with_family(spark, data_dir), STATS_KEY, by=["base_family"]
    )
    fit_columns = [
        when(F.abs(name) <= _FIT_NOISE, 0.0).otherwise(col(name)).alias(name)
        for name in ("slope", "intercept", "rms_residual")
    ]
    return regressions_df.select(*_group_labels(), "pairs", *fit_columns)


def largest_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the largest percent differences for each margin, to prioritise manual review."""
    packed_sides = pack_sides(
        *read_aligned_stats(spark, data_dir), STATS_KEY, to_double_array(MARGINS)
    )
    pairs = NumberPairs.of(*packed_sides, STATS_KEY)
    left_value = col("left_value")
    right_value = col("right_value")
    output_columns = [*STATS_KEY, "left_value", "right_value"]

    def get_top_differences(position: int, name: str) -> DataFrame:
        candidates_df = (
            pairs.where(col("position") == position)
            .highest(_percent_difference_range(), LARGEST_PER_PARAMETER)
            .where(left_value != right_value)
            .select(
                *output_columns,
                percent_difference(left_value, right_value).alias("difference"),
            )
            .distinct()
        )
        top_df = top_k_rows(
            candidates_df,
            [F.abs("difference").desc(), *output_columns],
            LARGEST_PER_PARAMETER,
        )
        return top_df.select(lit(name).alias("parameter"), "*")

    return union_all(
        get_top_differences(position, name) for position, name in enumerate(MARGINS)
    )


def distribution_shift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact Kolmogorov-Smirnov distance between the sides' margins; keys need not match."""
    exploded_margins = posexplode(to_double_array(MARGINS)).alias("position", "value")
    events = stack_sides(*read_aligned_stats(spark, data_dir))
    margins_df = events.select(
        "side", base_family().alias("base_family"), exploded_margins
    )
    value_counts = count_keys_by_side(
        margins_df.dropna(subset="value"), [*_GROUP_COLUMNS, "value"]
    )
    value_counts = with_running_totals(
        value_counts, _GROUP_COLUMNS, ["value"], ["left_rows", "right_rows"]
    )
    left_cdf, right_cdf = (
        try_divide(f"{side}_rows_through", f"{side}_rows_total") for side in SIDES
    )
    return (
        value_counts.groupBy(*_group_labels())
        .agg(
            *(F.sum(f"{side}_rows").alias(f"{side}_count") for side in SIDES),
            F.max(F.abs(left_cdf - right_cdf)).alias("distance"),
        )
        .dropna(subset="distance")
    )


def _read_margins_with_family(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both sides' margins as arrays of doubles, taking the base family from the left side."""
    left, right = read_aligned_stats(spark, data_dir)
    left = left.withColumn("base_family", base_family())
    return pack_sides(
        left, right, STATS_KEY, to_double_array(MARGINS), carry=["base_family"]
    )


def _difference_range() -> Span:
    return tile_value_range(LEFT) - tile_value_range(RIGHT)


def _percent_difference_range() -> Span:
    return abs(_difference_range()).percent_of(abs(tile_value_range(RIGHT)))


def _group_labels() -> list[Column]:
    return [column_name_at(MARGINS).alias("parameter"), col("base_family")]
