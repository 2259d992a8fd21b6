"""Value job: compare the two systems' statistics on the dates that both cover."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, col, count, count_if, lit

from twinledger.functions.columns import total
from twinledger.model import RIGHT, SIDES, STATS_KEY, STATS_REQUIRED
from twinledger.operators.alignment import ColumnAliases, require_columns
from twinledger.operators.comparison import (
    Parameters,
    unpivot_comparisons,
    values_equal,
)
from twinledger.operators.presence import date_gaps, filter_to_shared_dates
from twinledger.operators.sides import (
    total_row_count,
    held_by,
    count_keys_by_side,
    stack_sides,
    is_unmatched,
    unstack_sides,
)
from twinledger.operators.skew import join_materialized_key_stats
from twinledger.operators.summary import (
    line,
    explode_numbered_lines,
    combine_aggregates,
)
from twinledger.plans.stats.rules import MARGIN_PARAMETERS, align_stats, compare_events
from twinledger.runtime import materialize, resolve_output_folder, run_concurrently
from twinledger.sources.csv_files import read_csv_output
from twinledger.sources.extracts import Extract, open_extracts
from twinledger.sources.reports import Report, resolve_folder_names
from twinledger.sources.tables import read_stats

VALUE_OUTPUTS = (
    "compared",
    "parameters",
    "only_left",
    "only_right",
    "date_gaps",
    "summary",
)
FLAG_PARAMETERS = Parameters(("region", "tk_egthdm_prev"))


def compare_values(left: DataFrame, right: DataFrame, parameters: Parameters) -> Report:
    """Compare two statistics extracts on their common columns.

    The tables are ``compared``, ``parameters``, ``only_left``, ``only_right`` and ``date_gaps``.
    ``parameters`` is written with one partition for each parameter that has rows. The extracts are
    scanned three times: for the key counts, for the missing rows and for the comparison.
    """
    require_columns(left, right, [*STATS_REQUIRED, *parameters.names])
    left, right = align_stats(left, right, keep=parameters.names)
    aliases = ColumnAliases(left, right, STATS_KEY)
    events = stack_sides(aliases.apply(left), aliases.apply(right))
    key_counts = materialize(count_keys_by_side(events, STATS_KEY))
    is_missing = is_unmatched(STATS_KEY)
    missing_rows, compared_rows = run_concurrently(
        left.sparkSession,
        lambda: materialize(
            join_materialized_key_stats(
                events, key_counts, STATS_KEY, size=total_row_count(), where=is_missing
            )
        ),
        lambda: materialize(
            compare_events(left, right, parameters, key_counts, whole=True)
        ),
    )
    only_left, only_right = (
        aliases.restore(rows, left) for rows in unstack_sides(missing_rows)
    )
    tables = {
        "compared": compared_rows,
        "parameters": unpivot_comparisons(compared_rows, STATS_KEY, parameters),
        "only_left": only_left,
        "only_right": only_right,
        "date_gaps": date_gaps(missing_rows, *STATS_KEY),
    }
    summary = _build_summary(key_counts, compared_rows, parameters)
    return Report(summary, tables, split_by={"parameters": "parameter"})


def run_value_job(
    spark: SparkSession,
    left: Extract,
    right: Extract,
    output_dir: str,
    parameters: Parameters = MARGIN_PARAMETERS,
    *,
    output_names: Mapping[str, str] | None = None,
) -> DataFrame:
    """Compare two statistics extracts, write all results as CSV and return the summary.

    ``output_names`` overrides the folder names of individual ``VALUE_OUTPUTS``.
    """
    folder_names = resolve_folder_names(VALUE_OUTPUTS, output_names or {})
    extracts = open_extracts(spark, left, right, [*STATS_REQUIRED, *parameters.names])
    return compare_values(*extracts, parameters).write(output_dir, folder_names)


def value_report(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the value job on both margins, including differences, and return its summary."""
    folder = resolve_output_folder(spark, output_dir, "values")
    return run_value_job(spark, *read_stats(spark, data_dir), folder)


def value_report_flags_only(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run the value job without computing differences and read back its ``parameters`` output."""
    folder = resolve_output_folder(spark, output_dir, "value-flags")
    report = compare_values(*read_stats(spark, data_dir), FLAG_PARAMETERS)
    report.write(folder)
    return read_csv_output(
        spark, f"{folder}/parameters", report.tables["parameters"].schema
    )


def _build_summary(
    keys: DataFrame, compared_rows: DataFrame, parameters: Parameters
) -> DataFrame:
    match_count_aliases = {
        name: f"matched_{index}" for index, name in enumerate(parameters.distinct)
    }
    shared_date_keys = filter_to_shared_dates(
        keys, keys.where(held_by(RIGHT)), "event_date"
    )
    counts = combine_aggregates(
        keys.agg(
            *(total(f"{side}_rows").alias(f"{side}_rows") for side in SIDES),
            *(
                total(f"{side}_rows", is_unmatched(STATS_KEY)).alias(f"only_{side}")
                for side in SIDES
            ),
        ),
        shared_date_keys.agg(total("left_rows").alias("left_on_shared_dates")),
        compared_rows.agg(
            count("*").alias("compared"),
            *(
                count_if(values_equal(name)).alias(alias)
                for name, alias in match_count_aliases.items()
            ),
        ),
    )
    categories = (
        "left_rows",
        "right_rows",
        "left_on_shared_dates",
        "only_left",
        "only_right",
    )
    lines = [line(category) for category in categories]
    for name, alias in match_count_aliases.items():
        lines.append(line("not_matched", col("compared") - col(alias), lit(name)))
        lines.append(line("matched", alias, lit(name)))
    return explode_numbered_lines(counts, array(*lines))
