"""Schema alignment and event comparison rules shared by all statistics jobs."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from twinledger.functions.dates import truncate_to_date
from twinledger.model import MARGINS, RIGHT, STATS_KEY, DATETIME_COLUMNS
from twinledger.operators.alignment import common_columns, other_columns, select_columns
from twinledger.operators.comparison import (
    Parameters,
    join_sides,
    with_comparison_columns,
)
from twinledger.operators.presence import filter_to_shared_dates
from twinledger.operators.sides import held_by
from twinledger.sources.tables import read_stats

MARGIN_PARAMETERS = Parameters(MARGINS, with_difference=MARGINS)


def align_stats(
    left: DataFrame, right: DataFrame, keep: Sequence[str] = ()
) -> tuple[DataFrame, DataFrame]:
    """Select the common columns of both statistics extracts and truncate left timestamps to dates.

    Right dates are unchanged: the new system should not write times, so any time is a discrepancy.
    """
    columns = common_columns(left, right, keep)
    truncated_dates = {
        name: truncate_to_date(name) for name in DATETIME_COLUMNS if name in columns
    }
    return select_columns(left, columns).withColumns(truncated_dates), select_columns(
        right, columns
    )


def read_aligned_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame]:
    """Read both statistics extracts and align them for comparison."""
    return align_stats(*read_stats(spark, data_dir))


def compare_events(
    left: DataFrame,
    right: DataFrame,
    parameters: Parameters,
    key_counts: DataFrame | None = None,
    *,
    whole: bool = False,
) -> DataFrame:
    """Left-join aligned events by key, restricted to shared dates, and add comparison columns.

    All columns are included, suffixed by side; Spark prunes those the caller does not use.
    If precomputed ``key_counts`` are provided, the extracts are scanned only for the join. See
    ``join_sides`` for ``whole``.
    """
    columns = list(dict.fromkeys([*other_columns(left, STATS_KEY), *parameters.names]))
    right_keys = right if key_counts is None else key_counts.where(held_by(RIGHT))
    filtered_left = filter_to_shared_dates(left, right_keys, "event_date")
    joined_df = join_sides(
        filtered_left, right, STATS_KEY, columns, "left", key_counts, whole=whole
    )
    return with_comparison_columns(joined_df, parameters)
