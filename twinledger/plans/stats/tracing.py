"""Root cause analysis: trace mismatches to an event's source record or a margin's inputs."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count_if,
    date_diff,
    expr,
    greatest,
    lit,
    struct,
    when,
)

from twinledger.functions.columns import any_of, explode_records
from twinledger.functions.dates import iso_date
from twinledger.functions.numbers import to_number
from twinledger.functions.verdicts import NULL_TEXT
from twinledger.model import MARGIN_PREFIX, SIDES, STATS_KEY
from twinledger.operators.sides import on_side, side_counts, stack_sides
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import materialize

# Margins copied from a neighbouring event, mapped to (neighbour date column, source margin).
COPIED_MARGINS = {
    "prev": ("event_date_prev", "aft"),
    "next": ("event_date_next", "bfr"),
}
# Margins computed from other margins of the same event, mapped to their inputs.
COMPUTED_MARGINS = {
    "rec": ("bfr", "aft"),
    "delta_prev": ("bfr", "prev"),
    "delta_next": ("aft", "next"),
}


def record_key_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each source record's serial and date across both systems and classify the change."""
    events = stack_sides(*read_aligned_stats(spark, data_dir)).where(
        col("org_key_column") != NULL_TEXT
    )
    keys_df = events.select("org_key_column", "side", *STATS_KEY).distinct()

    def value_if_unique(side: str, name: str) -> Column:
        return when(count_if(on_side(side)) == 1, F.max(when(on_side(side), col(name))))

    aliases = dict(zip(STATS_KEY, ("esn", "date")))
    records_df = keys_df.groupBy("org_key_column").agg(
        *(count_if(on_side(side)).alias(f"{side}_keys") for side in SIDES),
        *(
            value_if_unique(side, name).alias(f"{side}_{aliases[name]}")
            for side in SIDES
            for name in STATS_KEY
        ),
    )
    same_serial = expr("left_esn <=> right_esn")
    same_date = expr("left_date <=> right_date")
    status = (
        when(col("right_keys") == 0, "only_left")
        .when(col("left_keys") == 0, "only_right")
        .when(greatest("left_keys", "right_keys") > 1, "several_keys")
        .when(same_serial & same_date, "same")
        .when(same_serial, "date_changed")
        .when(same_date, "serial_changed")
        .otherwise("both_changed")
    )
    gap_days = date_diff(iso_date("left_date"), iso_date("right_date"))
    return records_df.withColumns({"status": status, "date_diff": gap_days})


def knock_on_mismatches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify mismatches in derived margins as calculation errors or as propagated from inputs.

    The cause is ``inherited`` if an input also differs, and ``own`` otherwise. A copied margin can
    also be ``other_neighbour`` (the systems reference different events) or ``untraceable`` (the
    referenced event is not found). Only events that occur exactly once in each system are included.
    """
    events = materialize(
        _collapse_events_by_key(stack_sides(*read_aligned_stats(spark, data_dir)))
    )
    output_columns = [*STATS_KEY, "column_name", "left_value", "right_value"]

    def find_mismatches(fields_by_margin: dict[str, dict[str, Column]]) -> DataFrame:
        records = [
            {"column_name": lit(MARGIN_PREFIX + name)}
            | {f"{side}_value": col(side)[name] for side in SIDES}
            | extra_fields
            for name, extra_fields in fields_by_margin.items()
        ]
        return events.select(*STATS_KEY, explode_records(records)).where(
            "NOT left_value <=> right_value"
        )

    computed_df = find_mismatches(
        {
            name: {"input_differs": _any_field_differs(*inputs)}
            for name, inputs in COMPUTED_MARGINS.items()
        }
    )
    copied_df = find_mismatches(
        {
            name: {
                "moved": _any_field_differs(date_column),
                "date": col("left")[date_column],
                "input": lit(margin),
            }
            for name, (date_column, margin) in COPIED_MARGINS.items()
        }
    )
    exploded_inputs = explode_records(
        {"input": lit(margin), "input_differs": _any_field_differs(margin)}
        for _, margin in COPIED_MARGINS.values()
    )
    neighbours_df = events.select(
        "esn", col("event_date").alias("date"), exploded_inputs
    )

    input_cause = when(col("input_differs"), "inherited").when(
        ~col("input_differs"), "own"
    )
    copied_cause = coalesce(
        when(col("moved"), "other_neighbour"), input_cause, lit("untraceable")
    )
    copied_df = copied_df.join(neighbours_df, ["esn", "date", "input"], "left")
    causes_df = copied_df.select(*output_columns, copied_cause).union(
        computed_df.select(*output_columns, input_cause)
    )
    return causes_df.toDF(*output_columns, "cause")


def _collapse_events_by_key(stacked_df: DataFrame) -> DataFrame:
    """Return one row per one-to-one key, with a struct of margins and neighbour dates for each side."""
    margin_names = ["bfr", "aft", *COPIED_MARGINS, *COMPUTED_MARGINS]
    margins = [
        to_number(col(MARGIN_PREFIX + name)).alias(name) for name in margin_names
    ]
    values_struct = struct(
        *margins, *(date_column for date_column, _ in COPIED_MARGINS.values())
    )
    side_structs = [
        F.max(when(on_side(side), col("values"))).alias(side) for side in SIDES
    ]
    return (
        stacked_df.dropna(subset=STATS_KEY)
        .withColumn("values", values_struct)
        .groupBy(*STATS_KEY)
        .agg(*side_counts(), *side_structs)
        .where("left_rows = 1 AND right_rows = 1")
    )


def _any_field_differs(*field_names: str) -> Column:
    return any_of(
        ~col("left")[name].eqNullSafe(col("right")[name]) for name in field_names
    )
