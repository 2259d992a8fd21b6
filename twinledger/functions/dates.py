"""Date parsing helpers. Invalid input returns null, and results ignore the session time zone."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    date_from_unix_date,
    floor,
    octet_length,
    regexp_replace,
    substring,
    unix_seconds,
    when,
)

from twinledger.functions.columns import ColumnOrName, as_column

UNDATED = "undated"

_US_DATE = r"\A([0-9]{2})/([0-9]{2})/([0-9]{4})\z"
_SECONDS_PER_DAY = 86_400


def truncate_to_date(text: ColumnOrName) -> Column:
    """Return the first ten characters without validating them."""
    return substring(as_column(text), 1, 10)


def iso_date(text: ColumnOrName) -> Column:
    """Parse a string that is exactly a valid ``yyyy-MM-dd`` date."""
    text = as_column(text)
    # The cast validates the digits and calendar date, but also accepts signs, unpadded fields and
    # trailing text. These checks reject those at a fraction of the cost of a regular expression.
    is_iso_format = (
        (octet_length(text) == 10)
        & (text >= "0001")
        & (text.substr(5, 1) == "-")
        & (text.substr(8, 1) == "-")
        & text.substr(10, 1).between("0", "9")
    )
    return when(is_iso_format, text.try_cast("date"))


def leading_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` date from the start of a string."""
    return iso_date(truncate_to_date(text))


def lenient_date(text: ColumnOrName) -> Column:
    """Parse a ``yyyy-MM-dd`` or ``MM/dd/yyyy`` date from the start of a string."""
    iso_text = regexp_replace(truncate_to_date(text), _US_DATE, "$3-$1-$2")
    return coalesce(leading_date(text), iso_date(iso_text))


def year_period(text: ColumnOrName) -> Column:
    """Return the ``yyyy`` part of a valid ISO date, or ``undated``."""
    year = substring(as_column(text), 1, 4)
    return when(iso_date(text).isNotNull(), year).otherwise(UNDATED)


def month_period(text: ColumnOrName) -> Column:
    """Return the ``yyyy-MM`` part of a leading ISO date, or ``undated``."""
    month = substring(as_column(text), 1, 7)
    return when(leading_date(text).isNotNull(), month).otherwise(UNDATED)


def to_utc_date(timestamp: ColumnOrName) -> Column:
    """Convert a timestamp to its UTC date."""
    epoch_days = floor(unix_seconds(as_column(timestamp)) / _SECONDS_PER_DAY)
    return date_from_unix_date(epoch_days.cast("int"))
