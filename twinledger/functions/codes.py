"""Normalisation of engine serial numbers and family names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    left,
    length,
    lit,
    ltrim,
    nullif,
    regexp_replace,
    substring_index,
    trim,
    when,
)

from twinledger.functions.columns import ColumnOrName, as_column


def base_family(family: ColumnOrName = "engine_family") -> Column:
    """Return the engine family without its variant: the trimmed text before the first hyphen."""
    return trim(substring_index(as_column(family), "-", 1))


def clean_serial(serial: ColumnOrName) -> Column:
    """Strip the padding spaces, trailing ``.0`` and leading zeros that exports add to a serial."""
    serial = as_column(serial)
    trimmed = trim(serial)
    without_suffix = when(
        trimmed.endswith(".0"), left(trimmed, length(trimmed) - 2)
    ).otherwise(trimmed)
    # Fast path: nearly all serials are already clean, and checking is far cheaper than trimming.
    is_clean = (serial >= "1") & ~serial.endswith(" ") & ~serial.endswith(".0")
    return when(is_clean, serial).otherwise(
        nullif(ltrim(without_suffix, lit("0")), lit(""))
    )


def normalise_run_number(run_number: ColumnOrName = "esn_run_no") -> Column:
    """Strip the legacy system's ``R`` prefix from an engine run number."""
    return regexp_replace(as_column(run_number), r"\AR", "")
