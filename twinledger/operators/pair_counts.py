"""Exact counts over all row pairs with matching keys, at a cost that scales with the row count.

A key with a million rows on each side has 10^12 pairs. Non-skewed keys use a regular join. For hot
keys the same counts are derived from each side's value frequencies, without materializing any
pairs. The inputs are packed rows, see ``cells.pack_sides``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    explode,
    get,
    lit,
    nvl,
    when,
)

from twinledger.functions.columns import any_of, explode_records, total
from twinledger.functions.numbers import to_number
from twinledger.functions.verdicts import (
    NULL_TEXT,
    normalise_text,
    mismatch_cause,
    within_one_percent,
)
from twinledger.model import LEFT, RIGHT
from twinledger.operators.cells import explode_paired_cells, explode_side_cells
from twinledger.operators.ordered import with_running_totals
from twinledger.operators.sides import (
    key_pair_count,
    held_by,
    is_on_both_sides,
    count_keys_by_side,
    side_sums,
    stack_sides,
    union_all,
)
from twinledger.operators.skew import SkewedKeys, join_key_stats
from twinledger.runtime import materialize

# Numeric and text placeholders per side, chosen to compare as the most severe mismatch.
_PLACEHOLDER_VALUES = {LEFT: ("1", "a"), RIGHT: ("2", "b")}


def count_equal_cells(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count the ``pairs`` with equal, non-null values per ``position``."""

    def count_by_join(left: DataFrame, right: DataFrame) -> DataFrame:
        cells = explode_paired_cells(left.join(right, list(keys))).where(
            "left_value = right_value"
        )
        return cells.select("position", lit(1).alias("pairs"))

    def count_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
        value_counts = _count_values_by_side(left, right, keys).where(
            col("value").isNotNull()
        )
        return value_counts.select("position", key_pair_count().alias("pairs"))

    counts = SkewedKeys(left, right, keys).combine(
        left, right, cold=count_by_join, hot=count_by_frequency
    )
    return counts.groupBy("position").agg(F.sum("pairs").alias("pairs"))


def count_mismatch_causes(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Count ``pairs`` per ``position`` and observed ``cause``; see ``verdicts.mismatch_cause``."""

    def count_by_join(left: DataFrame, right: DataFrame) -> DataFrame:
        cells = explode_paired_cells(left.join(right, list(keys)))
        return cells.select("position", _cause_column(), lit(1).alias("pairs"))

    def count_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
        value_counts = _count_values_by_side(left, right, keys).withColumn(
            "number", to_number("value")
        )
        return _cause_count_deltas(materialize(value_counts), [*keys, "position"])

    counts = SkewedKeys(left, right, keys).combine(
        left, right, cold=count_by_join, hot=count_by_frequency
    )
    return (
        counts.groupBy("position", "cause")
        .agg(F.sum("pairs").alias("pairs"))
        .where("pairs > 0")
    )


def count_conflicts(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    num_cols: int,
    group_cols: Sequence[str],
) -> DataFrame:
    """Count total ``pairs`` and ``disagreeing`` pairs, grouped by the left-side ``group_cols``.

    A pair disagrees if, at any of the ``num_cols`` positions, both values are non-null and differ.
    """

    def count_by_join(left: DataFrame, right: DataFrame) -> DataFrame:
        has_conflict = any_of(
            get("left_values", k) != get("right_values", k) for k in range(num_cols)
        )
        return left.join(right, list(keys)).select(
            *group_cols,
            lit(1).alias("pairs"),
            when(has_conflict, 0).otherwise(1).alias("agreeing"),
        )

    def count_by_frequency(left: DataFrame, right: DataFrame) -> DataFrame:
        # Explode each left row into patterns a right row must match: wildcard, null or exact value.
        pattern_cols = [f"pattern_{k}" for k in range(num_cols)]
        wildcard, null_token = lit("*"), lit("")
        probe_df = left.withColumn("must_agree", explode(lit([False, True])))
        for k, name in enumerate(pattern_cols):
            left_token, right_token = (
                concat(lit("="), get(f"{s}_values", k)) for s in (LEFT, RIGHT)
            )
            allowed_tokens = when(
                col("must_agree") & left_token.isNotNull(),
                array(null_token, left_token),
            )
            probe_df = probe_df.withColumn(
                name, explode(coalesce(allowed_tokens, array(wildcard)))
            )
            right = right.withColumn(
                name, explode(array(wildcard, nvl(right_token, null_token)))
            )
        join_keys = [*keys, *pattern_cols]
        pattern_counts = count_keys_by_side(
            stack_sides(probe_df.select(*join_keys), right.select(*join_keys)),
            join_keys,
        )
        return join_key_stats(
            probe_df,
            pattern_counts,
            join_keys,
            size="left_rows",
            where=is_on_both_sides(),
        ).select(
            *group_cols,
            when(~col("must_agree"), col("right_rows")).alias("pairs"),
            when(col("must_agree"), col("right_rows")).alias("agreeing"),
        )

    counts = SkewedKeys(left, right, keys).combine(
        left, right, cold=count_by_join, hot=count_by_frequency
    )
    return counts.groupBy(*group_cols).agg(
        total("pairs").alias("pairs"),
        (total("pairs") - total("agreeing")).alias("disagreeing"),
    )


def _count_values_by_side(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    cells = stack_sides(
        explode_side_cells(left, LEFT), explode_side_cells(right, RIGHT)
    )
    return count_keys_by_side(cells, [*keys, "position", "value"])


def _cause_column() -> Column:
    return mismatch_cause(col("left_value"), col("right_value")).alias("cause")


def _cause_count_deltas(value_counts: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Compute signed pair count deltas per mismatch cause from each cell's value counts.

    Every pair is first assigned the most severe cause possible for its value types. Each less
    severe cause is a subset of the previous one, so its pairs are then reclassified.
    """
    value = col("value")
    is_number = col("number").isNotNull()
    is_text = ~is_number & (value != NULL_TEXT)

    def count_by_type(side: str) -> DataFrame:
        number_placeholder, text_placeholder = _PLACEHOLDER_VALUES[side]
        placeholder = (
            when(is_number, number_placeholder)
            .when(is_text, text_placeholder)
            .otherwise(value)
        )
        row_count = F.sum(f"{side}_rows").alias(f"{side}_rows")
        return value_counts.groupBy(*cell_keys, placeholder.alias(f"{side}_value")).agg(
            row_count
        )

    def count_equivalent_values(df: DataFrame, normalised_value: Column) -> DataFrame:
        return df.groupBy(*cell_keys, normalised_value).agg(*side_sums())

    def reclassify(counts: DataFrame, from_cause: str, to_cause: str) -> DataFrame:
        deltas = [(from_cause, -key_pair_count()), (to_cause, key_pair_count())]
        return counts.select(
            "position",
            explode_records(
                {"cause": lit(cause), "pairs": delta} for cause, delta in deltas
            ),
        )

    type_pairs = count_by_type(LEFT).join(count_by_type(RIGHT), list(cell_keys))
    number_counts = value_counts.where(is_number)
    text_counts = value_counts.where(is_text)
    return union_all(
        [
            type_pairs.select(
                "position", _cause_column(), key_pair_count().alias("pairs")
            ),
            reclassify(
                _count_close_pairs(number_counts, cell_keys),
                "large_drift",
                "small_drift",
            ),
            reclassify(
                count_equivalent_values(number_counts, col("number")),
                "small_drift",
                "number_format",
            ),
            reclassify(number_counts, "number_format", "matched"),
            reclassify(
                count_equivalent_values(text_counts, normalise_text(value)),
                "other_text",
                "case_or_space",
            ),
            reclassify(text_counts, "case_or_space", "matched"),
        ]
    )


def _count_close_pairs(number_counts: DataFrame, cell_keys: Sequence[str]) -> DataFrame:
    """Return rows whose ``left_rows * right_rows`` sum to the number of pairs within one percent.

    Uses a sweep line: each right value defines a tolerance interval, and the number of left values
    inside it is the difference between the running totals at its endpoints. Floating-point rounding
    can only misclassify the endpoint itself, so testing the endpoint determines whether it sorts
    before or after an equal left value.
    """
    number = col("number")

    def build_endpoints(sign: int) -> DataFrame:
        endpoint = number + sign * F.abs(number) / 100
        tiebreaker = when(within_one_percent(endpoint, number), sign).otherwise(-sign)
        signed_count = (sign * col("right_rows")).alias("right_rows")
        return number_counts.where(held_by(RIGHT)).select(
            *cell_keys, endpoint.alias("at"), tiebreaker.alias("tie"), signed_count
        )

    left_points = number_counts.where(held_by(LEFT)).select(
        *cell_keys, number.alias("at"), lit(0).alias("tie"), "left_rows"
    )
    events = (
        union_all([left_points, build_endpoints(-1), build_endpoints(1)])
        .groupBy(*cell_keys, "at", "tie")
        .agg(*side_sums())
    )
    return with_running_totals(events, cell_keys, ["at", "tie"], ["left_rows"]).select(
        "position", col("left_rows_through").alias("left_rows"), "right_rows"
    )
