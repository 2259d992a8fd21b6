"""Presence job: find washes that exist in only one system and attribute mismatches to columns."""

from collections.abc import Mapping, Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    sort_array,
    struct,
    transform,
    when,
    zeroifnull,
)

from twinledger.functions.columns import any_null
from twinledger.model import INDEX_COLUMNS, LEFT, SIDES, TOLERANCE_DAYS, WASH_COLUMNS
from twinledger.operators.alignment import ColumnAliases, require_columns
from twinledger.operators.sides import on_side, unstack_sides
from twinledger.operators.summary import (
    line,
    explode_numbered_lines,
    combine_aggregates,
)
from twinledger.operators.tolerance import Tolerance, count_near_pairs, flag_date_shifts
from twinledger.plans.washes.rules import (
    WASH_TOLERANCE,
    count_missing_washes,
    unresolved,
    find_wash_mismatches,
)
from twinledger.runtime import materialize, resolve_output_folder, run_concurrently
from twinledger.sources.extracts import Extract, open_extracts
from twinledger.sources.reports import Report, resolve_folder_names
from twinledger.sources.tables import read_table

PRESENCE_OUTPUTS = (
    "only_left",
    "only_right",
    "final_only_left",
    "final_only_right",
    "summary",
)


def compare_presence(
    left: DataFrame,
    right: DataFrame,
    *,
    tolerance_days: int = TOLERANCE_DAYS,
    as_recorded: bool = False,
) -> Report:
    """Compare two wash extracts and report ``only_<side>`` and ``final_only_<side>`` tables.

    Any extra columns are passed through, and compared if they exist on both sides.
    ``as_recorded`` reproduces previously issued reports, which used cumulative column counts
    and a second date-tolerance pass with no limit on the gap.
    """
    require_columns(left, right, WASH_COLUMNS)
    left, right = left.drop(*INDEX_COLUMNS), right.drop(*INDEX_COLUMNS)
    tolerance = replace(WASH_TOLERANCE, days=tolerance_days)

    aliases = ColumnAliases(left, right, WASH_COLUMNS)
    mismatches = find_wash_mismatches(
        aliases.apply(left), aliases.apply(right), aliases.real_name
    )
    flagged_rows, attribution = run_concurrently(
        left.sparkSession,
        lambda: materialize(flag_date_shifts(mismatches.missing(), tolerance)),
        lambda: materialize(mismatches.attribution(accumulating=as_recorded)),
    )
    near_pair_counts = count_near_pairs(flagged_rows.where("forgiven"), tolerance)
    if as_recorded:
        flagged_rows = _flag_unbounded_date_shifts(flagged_rows, tolerance)

    tables = {
        f"{stage}_{side}": aliases.restore(side_rows, extract)
        for stage, rows in (
            ("only", flagged_rows),
            ("final_only", unresolved(flagged_rows)),
        )
        for side, side_rows, extract in zip(SIDES, unstack_sides(rows), (left, right))
    }
    counts = [mismatches.totals(), count_missing_washes(flagged_rows), near_pair_counts]
    return Report(_build_summary(counts, attribution), tables)


def run_presence_job(
    spark: SparkSession,
    left: Extract,
    right: Extract,
    output_dir: str,
    *,
    tolerance_days: int = TOLERANCE_DAYS,
    as_recorded: bool = False,
    output_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compare two wash extracts, write all results as CSV and return the summary.

    ``output_names`` overrides the folder names of individual ``PRESENCE_OUTPUTS``.
    """
    folder_names = resolve_folder_names(PRESENCE_OUTPUTS, output_names or {})
    extracts = open_extracts(spark, left, right, WASH_COLUMNS)
    report = compare_presence(
        *extracts, tolerance_days=tolerance_days, as_recorded=as_recorded
    )
    return report.write(output_dir, folder_names)


def presence_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the presence job on the two wash extracts and return its summary."""
    left, right = (read_table(spark, data_dir, f"wash_{side}") for side in SIDES)
    return run_presence_job(
        spark, left, right, resolve_output_folder(spark, output_dir, "presence")
    )


def presence_report_as_recorded(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the presence job with the legacy logic to reproduce previously issued reports."""
    left, right = (read_table(spark, data_dir, f"wash_{side}") for side in SIDES)
    folder = resolve_output_folder(spark, output_dir, "presence-as-recorded")
    return run_presence_job(spark, left, right, folder, as_recorded=True)


def _flag_unbounded_date_shifts(
    flagged_rows: DataFrame, tolerance: Tolerance
) -> DataFrame:
    """Apply the unbounded second pass: flag every right row with a complete key as a date shift."""
    has_complete_key = ~any_null([*tolerance.series, tolerance.date])
    return flagged_rows.withColumn(
        "forgiven", when(on_side(LEFT), col("forgiven")).otherwise(has_complete_key)
    )


def _build_summary(counts: Sequence[DataFrame], attribution: DataFrame) -> DataFrame:
    # The collected list stays small: at most one entry per column.
    column_mismatches = sort_array(
        collect_list(struct("position", "column_name", "net"))
    )
    mismatch_totals = attribution.where("reported").agg(
        F.sum("net").alias("nets"), column_mismatches.alias("blamed")
    )
    lines = concat(
        array(*map(line, ("left_rows", "right_rows", "only_left", "only_right"))),
        array(line("total_mismatching", zeroifnull("nets"))),
        transform(
            "blamed", lambda c: line("column_mismatch", c["net"], c["column_name"])
        ),
        array(*map(line, ("near_date_pairs", "final_only_left", "final_only_right"))),
    )
    return explode_numbered_lines(combine_aggregates(*counts, mismatch_totals), lines)
