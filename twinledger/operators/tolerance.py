"""Date tolerance matching for records whose dates differ by a few days.

Rows that could be the same event form a *series*, such as one engine's washes of one type. The
operators aggregate a series to daily counts before searching for nearby dates. These are bounded
by the number of calendar days, so a window over them is safe even for a series that holds a third
of all rows, and checking for a match needs no pairwise join.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    floor,
    sequence,
    unix_date,
    when,
)

from twinledger.functions.columns import any_null, total
from twinledger.functions.dates import iso_date
from twinledger.model import LEFT, RIGHT, TOLERANCE_DAYS
from twinledger.operators.alignment import other_columns, select_with_side_suffix
from twinledger.operators.sides import (
    total_row_count,
    held_by,
    count_keys_by_side,
    on_side,
    unstack_sides,
)
from twinledger.operators.skew import KeyGroups, join_key_stats, skew_join
from twinledger.runtime import materialize


@dataclass(frozen=True)
class Tolerance:
    """A date tolerance: rows are *near* if they share a series and are less than ``days`` apart."""

    series: tuple[str, ...]
    date: str
    days: int = TOLERANCE_DAYS

    def __post_init__(self) -> None:
        if self.days < 1:
            raise ValueError(f"the tolerance must be at least one day, not {self.days}")

    @property
    def reach(self) -> int:
        """The maximum date difference, in days, that is within tolerance."""
        return self.days - 1

    def within(self, *scope: str) -> "Tolerance":
        """Return a copy of this rule that also partitions by the ``scope`` columns."""
        return replace(self, series=(*scope, *self.series))

    def day(self) -> Column:
        """Return the epoch day, or null (no match) for an invalid date or a null series column."""
        return when(~any_null(self.series), unix_date(iso_date(self.date)))

    def timeline(self) -> WindowSpec:
        """Return a window partitioned by series and ordered by day."""
        return Window.partitionBy(*self.series).orderBy("day")

    def neighbourhood(self) -> WindowSpec:
        """Return a range window over the days within tolerance, including the current day."""
        return self.timeline().rangeBetween(-self.reach, self.reach)

    def bucket(self, day: Column) -> Column:
        """Return the date bucket of ``day``, used to turn a range join into an equi-join."""
        return floor(day / max(2 * self.reach, 1))

    def near_buckets(self, day: Column) -> Column:
        """Return the one or two buckets that cover all days within tolerance of ``day``."""
        return sequence(self.bucket(day - self.reach), self.bucket(day + self.reach))


def with_day_number(rows: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Add the epoch ``day`` and drop rows with an invalid date or a null series column."""
    return rows.withColumn("day", tolerance.day()).where(col("day").isNotNull())


def count_by_series_day(rows: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Count stacked rows per series and ``day``, as ``left_rows`` and ``right_rows``."""
    return count_keys_by_side(
        with_day_number(rows, tolerance), [*tolerance.series, "day"]
    )


def with_nearest_opposite(daily_counts: DataFrame, series: Sequence[str]) -> DataFrame:
    """For each day present on only one side, add the closest days on the other side.

    Adds ``previous_day``, ``next_day`` and the closer of the two, ``nearest_day``. Ties resolve to
    the later day.
    """
    series_window = Window.partitionBy(*series).orderBy("day")

    def get_opposite_day(function_name: str) -> Column:
        left_day, right_day = (
            expr(f"{function_name}(if({side}_rows > 0, day, NULL)) IGNORE NULLS").over(
                series_window
            )
            for side in (LEFT, RIGHT)
        )
        return when(held_by(LEFT), right_day).otherwise(left_day)

    daily_counts = daily_counts.withColumns(
        {"previous_day": get_opposite_day("lag"), "next_day": get_opposite_day("lead")}
    )
    day = col("day")
    previous_day = col("previous_day")
    next_day = col("next_day")
    nearest_day = when(day - previous_day < next_day - day, previous_day).otherwise(
        coalesce(next_day, previous_day)
    )
    return daily_counts.withColumn("nearest_day", nearest_day)


def flag_date_shifts(missing: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Add a ``forgiven`` flag to stacked missing rows, true if a date shift explains the row.

    The first pass flags every row within tolerance of a missing row on the other side. The second
    pass runs once, on the right side only, and flags rows within tolerance of a right row flagged
    in the first pass, because the new system sometimes records a shifted wash again.
    """
    return explain_date_shifts(missing, tolerance).drop("paired")


def explain_date_shifts(missing: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Like ``flag_date_shifts``, but also add ``paired``, true for rows flagged in the first pass."""
    keys = [*tolerance.series, "day"]
    window = tolerance.neighbourhood()

    def flag_rows(
        rows: DataFrame, has_side: Callable[[str], Column] = on_side
    ) -> DataFrame:
        both_sides_near = F.max(has_side(LEFT)).over(window) & F.max(
            has_side(RIGHT)
        ).over(window)
        near_paired_right = has_side(RIGHT) & F.max(
            col("paired") & has_side(RIGHT)
        ).over(window)
        first_pass = rows.withColumn("paired", col("day").isNotNull() & both_sides_near)
        return first_pass.withColumn("forgiven", col("paired") | near_paired_right)

    def flag_via_daily_counts(rows: DataFrame) -> DataFrame:
        daily_counts = flag_rows(count_keys_by_side(rows, keys), held_by)
        daily_flags = daily_counts.select(
            *keys, total_row_count().alias("_rows"), "paired", "forgiven"
        )
        flagged = join_key_stats(
            rows, daily_flags, keys, size="_rows", where=col("forgiven"), how="left"
        )
        return flagged.drop("_rows")

    series_groups = KeyGroups(
        missing.withColumn("day", tolerance.day()), tolerance.series
    )
    non_null_flags = {
        name: col(name).eqNullSafe(True) for name in ("paired", "forgiven")
    }
    return (
        series_groups.apply(flag_rows, hot=flag_via_daily_counts)
        .drop("day")
        .withColumns(non_null_flags)
    )


def find_near_pairs(missing: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the distinct left/right row pairs within tolerance, with the absolute ``date_diff``.

    Non-series columns appear twice, suffixed by side. Rows are joined on series and date bucket,
    so the join produces about two candidates for each pair returned.
    """
    join_keys = [*tolerance.series, "bucket"]
    left, right = unstack_sides(
        materialize(with_day_number(missing, tolerance).distinct())
    )
    value_columns = other_columns(left, tolerance.series)
    left = left.withColumn("bucket", explode(tolerance.near_buckets(col("day"))))
    right = right.withColumn("bucket", tolerance.bucket(col("day")))
    return (
        skew_join(
            select_with_side_suffix(left, join_keys, value_columns, LEFT),
            select_with_side_suffix(right, join_keys, value_columns, RIGHT),
            join_keys,
        )
        .withColumn("date_diff", F.abs(col("day_left") - col("day_right")))
        .where(col("date_diff") < tolerance.days)
        .drop("bucket", "day_left", "day_right")
    )


def count_near_pairs(missing: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return the ``find_near_pairs`` count as a single ``near_date_pairs`` row, without joining."""
    match_count = F.sum("right_rows").over(tolerance.neighbourhood())
    daily_counts = count_by_series_day(missing.distinct(), tolerance).withColumn(
        "partners", match_count
    )
    return daily_counts.agg(
        total(col("left_rows") * col("partners")).alias("near_date_pairs")
    )
