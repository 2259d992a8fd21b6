"""Numeric parsing helpers that are stricter than a cast. Invalid input returns null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import when

from twinledger.functions.columns import ColumnOrName, as_column

_DECIMAL_PATTERN = r"\A *[+-]?(?:[0-9]+(?:\.[0-9]*)?|\.[0-9]+)(?:[eE][+-]?[0-9]+)? *\z"
_SERIAL_PATTERN = r"\A[0-9]{1,18}\z"

# Amounts of this magnitude or more are treated as data errors and excluded from exact totals.
_AMOUNT_LIMIT = 1e12
# Amounts below this magnitude round to zero at six decimal places.
_NEGLIGIBLE_AMOUNT = 1e-7


def to_number(text: ColumnOrName) -> Column:
    """Parse a decimal string as a finite double, allowing a sign, exponent and space padding."""
    text = as_column(text)
    value = text.try_cast("double")
    return when(text.rlike(_DECIMAL_PATTERN) & (F.abs(value) < float("inf")), value)


def to_amount(text: ColumnOrName) -> Column:
    """Parse a string as ``decimal(28,6)`` for exact sums, rounding half away from zero.

    The string is cast directly, because going through a double would change how ties round.
    Negligible amounts return null, because the cast is very slow for huge negative exponents.
    """
    magnitude = F.abs(to_number(text))
    in_range = (magnitude >= _NEGLIGIBLE_AMOUNT) & (magnitude < _AMOUNT_LIMIT)
    return when(in_range, as_column(text).try_cast("decimal(28,6)"))


def to_serial(text: ColumnOrName) -> Column:
    """Parse a string of 1 to 18 ASCII digits as a bigint."""
    text = as_column(text)
    return when(text.rlike(_SERIAL_PATTERN), text.try_cast("bigint"))
