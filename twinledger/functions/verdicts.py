"""Column expressions that compare left and right values and classify mismatches."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lower, trim, try_divide, when

from twinledger.functions.numbers import to_number

MATCHED = "Matched"
NOT_MATCHED = "Not Matched"

# Placeholder that some exports write for an empty field.
NULL_TEXT = "NULL"


def match_flag(is_equal: Column) -> Column:
    """Return ``Matched`` if the condition is true, or ``Not Matched`` if it is false or null."""
    return when(is_equal, MATCHED).otherwise(NOT_MATCHED)


def percent_difference(left: Column, right: Column) -> Column:
    """Return the absolute difference as a percentage of ``right``.

    The result has the sign of ``right`` and is null if ``right`` is zero.
    """
    return try_divide(F.abs(left - right), right) * 100


def difference(left: Column, right: Column) -> Column:
    """Return the percent difference of two strings or, if one is null, the other as a number."""
    left_number = to_number(left)
    right_number = to_number(right)
    return (
        when(left.isNull(), right_number)
        .when(right.isNull(), left_number)
        .otherwise(percent_difference(left_number, right_number))
    )


def difference_kind(left: Column, right: Column) -> Column:
    """Classify the result of ``difference`` as ``percent``, ``left_only`` or ``right_only``."""
    return (
        when(left.isNotNull() & right.isNotNull(), "percent")
        .when(left.isNotNull(), "left_only")
        .when(right.isNotNull(), "right_only")
    )


def null_kind(left: Column, right: Column) -> Column:
    """Return ``both_null``, ``left_null`` or ``right_null``, or null if both values are present."""
    return (
        when(left.isNull() & right.isNull(), "both_null")
        .when(left.isNull(), "left_null")
        .when(right.isNull(), "right_null")
    )


def within_one_percent(left: Column, right: Column) -> Column:
    """Return whether two numbers differ by at most 1% of ``right``."""
    return 100 * F.abs(left - right) <= F.abs(right)


def normalise_text(text: Column) -> Column:
    """Trim surrounding spaces and convert to lowercase."""
    return lower(trim(text))


def mismatch_cause(left: Column, right: Column) -> Column:
    """Return the least severe mismatch category that applies to two strings, or ``matched``."""
    left_number = to_number(left)
    right_number = to_number(right)
    within_tolerance = within_one_percent(left_number, right_number)
    return coalesce(
        null_kind(left, right),
        when(left == right, "matched")
        .when((left == NULL_TEXT) | (right == NULL_TEXT), "null_text")
        .when(left_number == right_number, "number_format")
        .when(within_tolerance, "small_drift")
        .when(~within_tolerance, "large_drift")
        .when(normalise_text(left) == normalise_text(right), "case_or_space")
        .otherwise("other_text"),
    )
