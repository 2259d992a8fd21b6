"""Merge the margins from both systems into one reconciled table."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, when

from twinledger.functions.columns import any_of
from twinledger.functions.dates import iso_date
from twinledger.functions.numbers import to_number
from twinledger.model import LEFT, MARGIN_PREFIX, MARGINS, RIGHT, STATS_KEY
from twinledger.operators.sides import on_side, stack_sides
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import resolve_output_folder, run_concurrently
from twinledger.sources.tables import store_table, write_table


def reconcile_margins(events: DataFrame) -> DataFrame:
    """Return each event's margins and their origins, preferring the new system over the old.

    A side is used only if it has exactly one distinct numeric value for the event's margin.
    ``conflict`` flags events with more than one distinct value for any margin across both sides.
    """
    parsed_events = events.select(
        "side",
        "esn",
        iso_date("event_date").alias("event_date"),
        *(to_number(name).alias(name) for name in MARGINS),
    )

    def get_unique_value(name: str, side: str) -> Column:
        side_value = when(on_side(side), col(name))
        return when(F.min(side_value) == F.max(side_value), F.min(side_value))

    agg_exprs = []
    for name in MARGINS:
        right_value = get_unique_value(name, RIGHT)
        left_value = get_unique_value(name, LEFT)
        origin = when(right_value.isNotNull(), RIGHT).when(left_value.isNotNull(), LEFT)
        agg_exprs.append(coalesce(right_value, left_value).alias(name))
        agg_exprs.append(origin.alias(f"{name.removeprefix(MARGIN_PREFIX)}_origin"))
    has_conflict = any_of(~F.min(name).eqNullSafe(F.max(name)) for name in MARGINS)
    return parsed_events.groupBy(*STATS_KEY).agg(
        *agg_exprs, has_conflict.alias("conflict")
    )


def merged_margins(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write and return the reconciled margins, quarantining rows with an invalid key."""
    events = stack_sides(*read_aligned_stats(spark, data_dir))
    has_valid_key = col("esn").isNotNull() & iso_date("event_date").isNotNull()
    folder = resolve_output_folder(spark, output_dir, "merged-margins")
    merged, _ = run_concurrently(
        spark,
        partial(
            store_table,
            reconcile_margins(events.where(has_valid_key)),
            f"{folder}/margins",
        ),
        partial(write_table, events.where(~has_valid_key), f"{folder}/set_aside"),
    )
    return merged
