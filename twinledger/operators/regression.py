"""Least-squares regression over all row pairs with matching keys, using mergeable moments."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    count,
    covar_pop,
    lit,
    sqrt,
    try_divide,
    var_pop,
    when,
)

from twinledger.functions.columns import any_null
from twinledger.model import LEFT, RIGHT, SIDES
from twinledger.operators.cells import explode_paired_cells, explode_side_cells
from twinledger.operators.skew import SkewedKeys, join_key_stats
from twinledger.runtime import materialize


def fit_linear_regressions(
    left: DataFrame, right: DataFrame, keys: Sequence[str], by: Sequence[str]
) -> DataFrame:
    """Fit ``right = intercept + slope * left`` per ``position`` and left-side ``by`` columns.

    Takes packed numeric values and also returns ``pairs`` and ``rms_residual``. The fit is null
    when the left values are constant. The pairs of one key form a cross product with zero
    covariance between the sides, so a hot key needs only per-side moments, not individual pairs.
    """
    group_cols = ["position", *by]

    def compute_pair_moments(left: DataFrame, right: DataFrame) -> DataFrame:
        cells = explode_paired_cells(left.join(right, list(keys)))
        return cells.where(~any_null(["left_value", "right_value"])).select(
            *group_cols,
            lit(1).cast("bigint").alias("pairs"),
            *(col("left_value").alias(name) for name in ("lowest", "highest")),
            *(col(f"{side}_value").alias(f"{side}_mean") for side in SIDES),
            *(lit(0.0).alias(f"{side}_variance") for side in SIDES),
        )

    def compute_key_moments(left: DataFrame, right: DataFrame) -> DataFrame:
        left, right = (
            explode_side_cells(df, side).dropna(subset="value")
            for side, df in ((LEFT, left), (RIGHT, right))
        )
        cell_keys = [*keys, "position"]
        right_count = count("*").alias("partners")
        return (
            left.groupBy(*keys, *group_cols)
            .agg(*_left_moments("value"))
            .join(
                right.groupBy(*cell_keys).agg(right_count, *_moments(RIGHT, "value")),
                cell_keys,
            )
            .withColumn("pairs", col("pairs") * col("partners"))
            .drop(*keys, "partners")
        )

    # Each row holds the moments of either a single pair or all pairs of a hot key.
    skewed_keys = SkewedKeys(left, right, keys)
    moments_df = materialize(
        skewed_keys.combine(
            left, right, cold=compute_pair_moments, hot=compute_key_moments
        )
    )

    # Compute residuals against the fitted line: subtracting moments would cause catastrophic
    # cancellation when there is an outlier.
    slope = col("slope")
    residual = col("right_mean") - col("intercept") - slope * col("left_mean")
    mean_squared_error = (
        residual * residual
        + col("right_variance")
        + slope * slope * col("left_variance")
    )
    rms = sqrt(F.sum(col("pairs") * mean_squared_error) / F.sum("pairs"))
    return (
        join_key_stats(
            moments_df,
            _fit_from_moments(moments_df, group_cols),
            group_cols,
            size="all_pairs",
        )
        .groupBy(*group_cols, "slope", "intercept")
        .agg(F.sum("pairs").alias("pairs"), rms.alias("rms_residual"))
    )


def _fit_from_moments(moments_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    covariance = covar_pop("left_mean", "right_mean").alias("covariance")
    moment_aggs = [
        *_left_moments("left_mean"),
        *_moments(RIGHT, "right_mean"),
        covariance,
    ]
    single_pair_moments = (
        moments_df.where("pairs = 1").groupBy(*group_cols).agg(*moment_aggs)
    )
    partial_moments = single_pair_moments.unionByName(
        moments_df.where("pairs > 1").withColumn("covariance", lit(0.0))
    )
    slope = when(col("varies"), try_divide("covariance", "left_variance"))
    return _merge_moments(partial_moments, group_cols).select(
        *group_cols,
        col("pairs").alias("all_pairs"),
        slope.alias("slope"),
        (col("right_mean") - slope * col("left_mean")).alias("intercept"),
    )


def _left_moments(value_col: str) -> list[Column]:
    min_max = F.min(value_col).alias("lowest"), F.max(value_col).alias("highest")
    return [count("*").alias("pairs"), *min_max, *_moments(LEFT, value_col)]


def _moments(side: str, value_col: str) -> list[Column]:
    return [
        avg(value_col).alias(f"{side}_mean"),
        var_pop(value_col).alias(f"{side}_variance"),
    ]


def _merge_moments(partial_moments: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge each group's partial moments: one row for all non-skewed keys and one per hot key."""
    group_window = Window.partitionBy(*group_cols)
    partial_moments = partial_moments.withColumn(
        "share", col("pairs") / F.sum("pairs").over(group_window)
    )

    def weighted_mean(value: Column) -> Column:
        return F.sum(col("share") * value)

    def offset_from_group_mean(side: str) -> Column:
        mean = col(f"{side}_mean")
        return mean - weighted_mean(mean).over(group_window)

    left_offset = col("left_offset")
    right_offset = col("right_offset")
    return (
        partial_moments.withColumns(
            {
                "left_offset": offset_from_group_mean(LEFT),
                "right_offset": offset_from_group_mean(RIGHT),
            }
        )
        .groupBy(*group_cols)
        .agg(
            F.sum("pairs").alias("pairs"),
            (F.min("lowest") < F.max("highest")).alias("varies"),
            weighted_mean(col("left_mean")).alias("left_mean"),
            weighted_mean(col("right_mean")).alias("right_mean"),
            weighted_mean(col("left_variance") + left_offset * left_offset).alias(
                "left_variance"
            ),
            weighted_mean(col("right_variance") + right_offset * right_offset).alias(
                "right_variance"
            ),
            weighted_mean(col("covariance") + left_offset * right_offset).alias(
                "covariance"
            ),
        )
    )
