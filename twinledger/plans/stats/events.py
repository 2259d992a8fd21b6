"""Event-level reconciliation of the statistics extracts: missing events and margin comparisons."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    col,
    count,
    count_if,
    date_from_unix_date,
    lag,
    posexplode,
    when,
)

from twinledger.functions.columns import any_null, column_name_at
from twinledger.functions.dates import iso_date
from twinledger.functions.verdicts import NOT_MATCHED, match_flag
from twinledger.model import LEFT, MARGIN_PREFIX, MARGINS, RIGHT, SIDES, STATS_KEY
from twinledger.operators.alignment import select_with_side_suffix
from twinledger.operators.comparison import unpivot_comparisons, values_equal
from twinledger.operators.presence import (
    date_gaps,
    find_missing_rows,
    filter_to_shared_dates,
)
from twinledger.operators.sides import (
    held_by,
    count_keys_by_side,
    on_side,
    stack_sides,
    unstack_sides,
)
from twinledger.operators.skew import join_key_stats, skew_join
from twinledger.operators.tolerance import (
    Tolerance,
    with_day_number,
    with_nearest_opposite,
)
from twinledger.plans.stats.extracts import EVENT_COLUMNS
from twinledger.plans.stats.rules import (
    MARGIN_PARAMETERS,
    compare_events,
    read_aligned_stats,
)
from twinledger.runtime import materialize, resolve_output_folder, run_concurrently
from twinledger.sources.csv_files import write_csv
from twinledger.sources.tables import store_table

EVENT_TOLERANCE = Tolerance(("esn", "event_type"), "event_date")
# Minimum consecutive events with a null margin to count as an outage; a single one is noise.
MIN_OUTAGE_EVENTS = 2


def missing_stats_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return events present in only one system and write them to CSV with all common columns."""
    missing_df = materialize(_missing(spark, data_dir))
    folder = resolve_output_folder(spark, output_dir, "missing-events")
    _write_sides(unstack_sides(missing_df), [f"{folder}/only_{side}" for side in SIDES])
    return missing_df.select("side", *EVENT_COLUMNS)


def missing_date_gap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gap in days between every left-only and right-only event of each engine."""
    return date_gaps(
        materialize(_missing(spark, data_dir).select("side", *STATS_KEY)), *STATS_KEY
    )


def shared_date_events(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return both extracts, filtered to dates the other system has for any engine."""
    left, right = read_aligned_stats(spark, data_dir)
    filtered_dfs = filter_to_shared_dates(
        left, right, "event_date"
    ), filter_to_shared_dates(right, left, "event_date")
    folder = resolve_output_folder(spark, output_dir, "shared-dates")
    _write_sides(filtered_dfs, [f"{folder}/{side}" for side in SIDES])
    return stack_sides(*(df.select(*EVENT_COLUMNS) for df in filtered_dfs))


def consolidated_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return both systems' margins with comparison results; the CSV output includes all columns."""
    comparison_df = compare_events(
        *read_aligned_stats(spark, data_dir), MARGIN_PARAMETERS
    )
    write_csv(
        comparison_df,
        f"{resolve_output_folder(spark, output_dir, 'consolidated')}/compared",
    )
    return comparison_df.select(
        *STATS_KEY,
        *(f"{name}_{side}" for side in SIDES for name in MARGINS),
        *(
            f"{name}_{suffix}"
            for name in MARGINS
            for suffix in ("comparison", "difference")
        ),
    )


def parameter_comparison(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return one row per compared event and margin, partitioned by ``parameter``."""
    path = f"{resolve_output_folder(spark, output_dir, 'parameters')}/parameters"
    return store_table(_compare_margins(spark, data_dir), path, split_by="parameter")


def mismatched_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mismatched margins and their differences for follow-up."""
    comparison_df = _compare_margins(spark, data_dir)
    return comparison_df.where(col("comparison") == NOT_MATCHED).drop("comparison")


def near_date_value_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each left-only event's margins with the nearest right-only event within tolerance.

    Equal margins confirm that both rows are the same event with a shifted date.
    """
    series_columns = EVENT_TOLERANCE.series
    keys = [*series_columns, "day"]
    events = with_day_number(_missing(spark, data_dir), EVENT_TOLERANCE)
    events = materialize(events.select("side", *keys, *MARGINS))
    gap_days = col("day") - col("nearest_day")
    nearest_df = with_nearest_opposite(count_keys_by_side(events, keys), series_columns)
    within_tolerance = held_by(LEFT) & (F.abs(gap_days) < EVENT_TOLERANCE.days)

    left, right = unstack_sides(events)
    left = select_with_side_suffix(left, keys, MARGINS, LEFT)
    left = join_key_stats(
        left, nearest_df, keys, size="left_rows", where=within_tolerance
    )
    right = select_with_side_suffix(right, keys, MARGINS, RIGHT).withColumnRenamed(
        "day", "nearest_day"
    )
    return skew_join(left, right, [*series_columns, "nearest_day"]).select(
        *series_columns,
        date_from_unix_date("day").alias("left_date"),
        date_from_unix_date("nearest_day").alias("right_date"),
        gap_days.alias("date_diff"),
        *(
            match_flag(values_equal(name)).alias(
                f"{name.removeprefix(MARGIN_PREFIX)}_comparison"
            )
            for name in MARGINS
        ),
    )


def value_outage_runs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find runs of consecutive shared events per engine where a margin is null in only one system."""
    stacked_df = stack_sides(*read_aligned_stats(spark, data_dir)).withColumn(
        "date", iso_date("event_date")
    )
    non_null_flags = [
        array(*(F.max(when(on_side(side), col(name).isNotNull())) for name in MARGINS))
        for side in SIDES
    ]
    # A side's flag is null when the event is missing from that side.
    events = (
        stacked_df.where(~any_null(["esn", "date"]))
        .groupBy("esn", "date")
        .agg(*(flags.alias(side) for side, flags in zip(SIDES, non_null_flags)))
        .select(
            "esn", "date", posexplode(arrays_zip(*SIDES)).alias("position", "filled")
        )
        .select("esn", "date", "position", "filled.*")
        .dropna()
    )
    has_left, has_right = col(LEFT), col(RIGHT)
    events = events.withColumn(
        "blank_side",
        when(has_right & ~has_left, LEFT).when(has_left & ~has_right, RIGHT),
    )

    # Each engine now has at most one event per day, so the date range bounds the window partition size.
    window = Window.partitionBy("position", "esn").orderBy("date")
    is_run_start = ~col("blank_side").eqNullSafe(lag("blank_side").over(window))
    return (
        events.withColumn("changes", is_run_start)
        .withColumn("run", count_if("changes").over(window))
        .dropna(subset="blank_side")
        .groupBy("position", "esn", "run", "blank_side")
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            count("*").alias("events"),
        )
        .where(col("events") >= MIN_OUTAGE_EVENTS)
        .withColumn("parameter", column_name_at(MARGINS))
        .select("parameter", "esn", "first_date", "last_date", "blank_side", "events")
    )


def _compare_margins(spark: SparkSession, data_dir: str) -> DataFrame:
    left, right = (
        df.select(*STATS_KEY, *MARGINS) for df in read_aligned_stats(spark, data_dir)
    )
    return unpivot_comparisons(
        compare_events(left, right, MARGIN_PARAMETERS), STATS_KEY, MARGIN_PARAMETERS
    )


def _missing(spark: SparkSession, data_dir: str) -> DataFrame:
    return find_missing_rows(
        stack_sides(*read_aligned_stats(spark, data_dir)), STATS_KEY
    )


def _write_sides(side_dfs: Sequence[DataFrame], paths: Sequence[str]) -> None:
    write_tasks = [partial(write_csv, df, path) for df, path in zip(side_dfs, paths)]
    run_concurrently(side_dfs[0].sparkSession, *write_tasks)
