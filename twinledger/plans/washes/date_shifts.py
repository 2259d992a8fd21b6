"""Measure how many missing washes are date shifts, under the default and alternative rules."""

from dataclasses import replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_list,
    count,
    count_if,
    date_from_unix_date,
    greatest,
    inline,
    least,
    lit,
    struct,
    transform,
    when,
)

from twinledger.functions.columns import total
from twinledger.model import LEFT, RIGHT, SIDES, WASH_KEY, WASH_SERIES
from twinledger.operators.chains import (
    match_one_to_one,
    count_hops_from_left,
    with_chain_id,
)
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import (
    held_by,
    is_on_both_sides,
    count_keys_by_side,
    on_side,
    side_sums,
    stack_sides,
)
from twinledger.operators.skew import KeyGroups, join_key_stats
from twinledger.operators.tolerance import (
    Tolerance,
    count_by_series_day,
    with_day_number,
    find_near_pairs,
    with_nearest_opposite,
)
from twinledger.plans.washes.rules import (
    WASH_TOLERANCE,
    classify_missing_washes,
    unresolved,
)
from twinledger.runtime import materialize
from twinledger.sources.tables import read_washes

# Maximum date shift that the profile still treats as the same wash.
PROFILE_DAYS = 31
# Maximum tolerance evaluated by the sweep, inclusive.
SWEEP_DAYS = 14


def near_date_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of missing washes, one from each system, that are less than a week apart."""
    return find_near_pairs(_missing(spark, data_dir), WASH_TOLERANCE)


def unresolved_washes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the washes still missing on either side after applying the date tolerance."""
    return unresolved(
        classify_missing_washes(stack_sides(*read_washes(spark, data_dir)))
    )


def nearest_counterpart(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each missing wash, find the engine's previous and next wash in the other system."""
    engine_tolerance = Tolerance(("esn",), "wash_date")
    daily_counts = count_by_series_day(
        stack_sides(*read_washes(spark, data_dir)), engine_tolerance
    )
    return (
        with_nearest_opposite(daily_counts, engine_tolerance.series)
        .where(~is_on_both_sides())
        .select(
            when(held_by(LEFT), LEFT).otherwise(RIGHT).alias("side"),
            "esn",
            date_from_unix_date("day").alias("wash_date"),
            date_from_unix_date("previous_day").alias("previous_date"),
            date_from_unix_date("next_day").alias("next_date"),
            (col("day") - col("nearest_day")).alias("nearest_gap"),
        )
    )


def date_shift_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distribution of signed date shifts for left-only washes, by source.

    A peak at one day suggests a time zone mismatch, a long tail suggests late booking, and a null
    shift suggests actual data loss.
    """
    keys = [*WASH_SERIES, "day"]
    washes = with_day_number(_missing(spark, data_dir), WASH_TOLERANCE)
    washes = materialize(washes.select("side", *keys, "source_type").distinct())
    shift = col("nearest_day") - col("day")
    shifts = with_nearest_opposite(
        count_keys_by_side(washes, keys), WASH_SERIES
    ).select(
        *keys,
        "left_rows",
        when(F.abs(shift) <= PROFILE_DAYS, shift).alias("shift_days"),
    )
    # Window partitions stay small: each source has at most one row per possible shift.
    source_total = F.sum("washes").over(Window.partitionBy("source_type"))
    return (
        join_key_stats(
            washes.where(on_side(LEFT)),
            shifts,
            keys,
            size="left_rows",
            where=held_by(LEFT),
        )
        .groupBy("source_type", "shift_days")
        .agg(count("*").alias("washes"))
        .withColumn("share", col("washes") / source_total)
    )


def tolerance_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unresolved washes at each tolerance, to validate or tune the seven-day default.

    All tolerances are evaluated in one pass by computing two gaps per day: the smallest needed to
    match it directly, and the smallest needed to match it indirectly via a paired right-side day.
    """
    max_tolerance = replace(WASH_TOLERANCE, days=SWEEP_DAYS)
    day = col("day")
    daily_counts = count_keys_by_side(
        _missing(spark, data_dir), [*WASH_SERIES, max_tolerance.day().alias("day")]
    )
    daily_counts = with_nearest_opposite(daily_counts, WASH_SERIES)
    daily_counts = daily_counts.withColumn("paired_at", F.abs(day - col("nearest_day")))

    is_pairable = held_by(RIGHT) & col("paired_at").isNotNull()
    neighbours = collect_list(when(is_pairable, struct("day", "paired_at")))
    indirect_gaps = transform(
        "around", lambda x: greatest(F.abs(day - x["day"]), x["paired_at"])
    )
    gap_counts = (
        daily_counts.withColumn(
            "around", neighbours.over(max_tolerance.neighbourhood())
        )
        .groupBy(
            least("paired_at", lit(SWEEP_DAYS)).alias("paired_at"),
            least(array_min(indirect_gaps), lit(SWEEP_DAYS)).alias("reached_at"),
        )
        .agg(*side_sums())
    )

    def count_unresolved(tolerance_days: int) -> Column:
        is_unpaired, is_unreachable = (
            col(gap) >= tolerance_days for gap in ("paired_at", "reached_at")
        )
        return struct(
            lit(tolerance_days).alias("tolerance_days"),
            total("left_rows", is_unpaired).alias("final_only_left"),
            total("right_rows", is_unpaired).alias("right_after_round_one"),
            total("right_rows", is_unreachable).alias("final_only_right"),
        )

    outcomes = array(*map(count_unresolved, range(1, SWEEP_DAYS + 1)))
    return gap_counts.agg(outcomes.alias("outcomes")).select(inline("outcomes"))


def wash_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster records that may be the same wash and compare each system's date count per cluster."""
    washes = stack_sides(*read_washes(spark, data_dir)).select(
        "side", *WASH_SERIES, "wash_date"
    )
    clusters = KeyGroups(washes, WASH_SERIES).apply(_build_date_clusters)
    status = (
        when(col("right_dates") == 0, "left_only")
        .when(col("left_dates") == 0, "right_only")
        .when(col("left_dates") == col("right_dates"), "balanced")
        .otherwise("unbalanced")
    )
    return clusters.drop("chain").withColumn("status", status)


def near_date_closure(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pass that resolves each right-only wash given unlimited passes, or null if none.

    High pass numbers indicate washes that the new system rebooked every few days.
    """
    daily_counts = count_by_series_day(_missing(spark, data_dir), WASH_TOLERANCE)
    return count_hops_from_left(daily_counts, WASH_TOLERANCE).select(
        *WASH_SERIES,
        date_from_unix_date("day").alias("wash_date"),
        col("steps").alias("forgiven_in"),
    )


def one_to_one_matching(spark: SparkSession, data_dir: str) -> DataFrame:
    """Match date-shifted washes one-to-one, closest first, so that no wash is matched twice."""
    matches = match_one_to_one(
        count_by_series_day(_missing(spark, data_dir), WASH_TOLERANCE), WASH_TOLERANCE
    )
    day = col("day")
    partner_day = col("partner_day")
    return matches.where(held_by(LEFT) | partner_day.isNull()).select(
        *WASH_SERIES,
        date_from_unix_date(when(held_by(LEFT), day)).alias("left_date"),
        date_from_unix_date(when(held_by(LEFT), partner_day).otherwise(day)).alias(
            "right_date"
        ),
        (day - partner_day).alias("date_diff"),
    )


def _build_date_clusters(washes: DataFrame) -> DataFrame:
    return (
        with_chain_id(count_by_series_day(washes, WASH_TOLERANCE), WASH_TOLERANCE)
        .groupBy(*WASH_SERIES, "chain")
        .agg(
            date_from_unix_date(F.min("day")).alias("first_date"),
            date_from_unix_date(F.max("day")).alias("last_date"),
            *(count_if(held_by(side)).alias(f"{side}_dates") for side in SIDES),
        )
    )


def _missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_missing_rows(stack_sides(*read_washes(spark, data_dir)), WASH_KEY)
