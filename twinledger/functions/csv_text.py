"""Parse CSV files stored as one string value per file, each with its own header.

Spark's CSV reader applies one header to all files and does not expose a record's field count.
The input is RFC 4180 with one record per line.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_except,
    array_join,
    array_remove,
    concat,
    length,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    substring,
    transform,
    when,
)

from twinledger.functions.columns import ColumnOrName, as_column, string_array_literal

_LINE_END = r"\r?\n"
# An optional byte-order mark and any empty lines before the header.
_PREAMBLE = r"\A\x{FEFF}?+(?:\r?\n)*+"
_HEADER = rf"{_PREAMBLE}([^\n]*?)(?:{_LINE_END}|\z)"
# A quoted or unquoted field and its comma. Possessive quantifiers avoid backtracking on long fields.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def _unquote(field: Column) -> Column:
    unescaped = replace(substring(field, 2, length(field) - 2), lit('""'), lit('"'))
    return when(field.like('"%"'), unescaped).otherwise(field)


def fields(line: Column) -> Column:
    """Split a CSV line into an array of unquoted fields."""
    raw_fields = regexp_extract_all(concat(line, lit(",")), lit(_FIELD), 1)
    return when(line.contains('"'), transform(raw_fields, _unquote)).otherwise(
        split(line, ",")
    )


def header_line(text: ColumnOrName) -> Column:
    """Return the first non-empty line, or an empty string if there is none."""
    return regexp_extract(as_column(text), _HEADER, 1)


def parse_header_fields(line: Column) -> Column:
    """Parse a ``header_line`` into column names, or an empty array if the file has no header."""
    return when(line != "", fields(line)).otherwise(string_array_literal([]))


def record_lines(text: ColumnOrName) -> Column:
    """Return the non-empty lines after the header."""
    body = regexp_replace(as_column(text), _HEADER, "")
    return array_remove(split(body, _LINE_END), "")


def missing_column_names(
    header: ColumnOrName, required_columns: Sequence[str]
) -> Column:
    """Return the required columns missing from a header, comma-separated, or null if none are."""
    missing_columns = array_except(
        string_array_literal(required_columns), as_column(header)
    )
    return nullif(array_join(missing_columns, ","), lit(""))
