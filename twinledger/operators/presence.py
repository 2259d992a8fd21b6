"""Find rows that are present on one side and missing from the other."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import broadcast, col, date_diff, lit

from twinledger.functions.dates import iso_date, leading_date
from twinledger.model import LEFT, RIGHT
from twinledger.operators.alignment import select_with_side_suffix
from twinledger.operators.sides import (
    total_row_count,
    held_by,
    is_on_both_sides,
    count_keys_by_side,
    on_side,
    side_counts_over,
    stack_sides,
    is_unmatched,
    unstack_sides,
)
from twinledger.operators.skew import KeyGroups, join_key_stats, skew_join


def find_missing_rows(
    df: DataFrame, keys: Sequence[str], side: str | None = None
) -> DataFrame:
    """Return stacked rows whose key has no match on the other side, optionally for one side only.

    Duplicates are preserved, and a key containing a null never matches. A single shuffle covers
    both directions. Hot keys use aggregated counts instead, to avoid shuffling their rows.
    """
    side_filter = lit(True) if side is None else on_side(side)

    def filter_by_window(df: DataFrame) -> DataFrame:
        counted_df = df.withColumns(side_counts_over(Window.partitionBy(*keys)))
        return counted_df.where(is_unmatched(keys) & side_filter)

    def filter_by_key_counts(df: DataFrame) -> DataFrame:
        counts = count_keys_by_side(df, keys)
        return join_key_stats(
            df.where(side_filter),
            counts,
            keys,
            size=total_row_count(),
            where=is_unmatched(keys),
        )

    return (
        KeyGroups(df, keys)
        .apply(filter_by_window, hot=filter_by_key_counts)
        .drop("left_rows", "right_rows")
    )


def with_missing_flag(
    df: DataFrame, keys: Sequence[str], among: DataFrame
) -> DataFrame:
    """Add a ``missing`` flag that is true when a row's key has no match on the other side.

    ``df`` must be a subset of the stacked rows in ``among``.
    """
    counts = count_keys_by_side(among, keys)
    joined_df = join_key_stats(
        df, counts, keys, size=total_row_count(), where=is_unmatched(keys), how="left"
    )
    return joined_df.withColumn("missing", total_row_count().isNotNull()).drop(
        "left_rows", "right_rows"
    )


def filter_to_shared_dates(
    df: DataFrame, other_df: DataFrame, date_col: str, scope_cols: Sequence[str] = ()
) -> DataFrame:
    """Keep rows whose date prefix equals the entire date value of some row in ``other_df``.

    If ``scope_cols`` is given, the two rows must also match on those columns.
    """
    other_dates = other_df.select(*scope_cols, iso_date(date_col).alias("_day"))
    if not scope_cols:
        # The broadcast size is bounded: years 1 to 9999 contain under 3.7 million dates.
        distinct_dates = broadcast(other_dates.distinct())
        return df.join(
            distinct_dates,
            leading_date(date_col) == distinct_dates["_day"],
            "left_semi",
        )
    keys = [*scope_cols, "_day"]
    dated_df = df.withColumn("_day", leading_date(date_col))
    counts = count_keys_by_side(stack_sides(dated_df.select(*keys), other_dates), keys)
    is_shared_date = is_on_both_sides() & col("_day").isNotNull()
    matched_df = join_key_stats(
        dated_df, counts, keys, size="left_rows", where=is_shared_date
    )
    return matched_df.drop("_day", "left_rows", "right_rows")


def date_gaps(missing_df: DataFrame, entity_col: str, date_col: str) -> DataFrame:
    """Full outer join the unmatched left and right rows by entity and add their date difference.

    ``date_diff`` is left minus right in days. A row with no counterpart appears once, with the
    other date null. Output size per entity is the product of its left and right row counts.
    """
    left, right = unstack_sides(missing_df)
    pairs = skew_join(
        select_with_side_suffix(left, [entity_col], [date_col], LEFT),
        select_with_side_suffix(right, [entity_col], [date_col], RIGHT),
        [entity_col],
        "full",
    )
    gap_days = date_diff(
        leading_date(f"{date_col}_left"), leading_date(f"{date_col}_right")
    )
    return pairs.withColumn("date_diff", gap_days)
