"""Helpers for referencing, packing and aggregating columns."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    expr,
    get,
    inline,
    lit,
    struct,
    when,
)

ColumnOrName = Column | str


def quoted(name: str) -> str:
    """Backtick-quote a column name, so Spark does not parse dots as nested field access."""
    return "`" + name.replace("`", "``") + "`"


def as_column(column: ColumnOrName) -> Column:
    """Convert a literal column name to a Column, or return a Column unchanged."""
    return col(quoted(column)) if isinstance(column, str) else column


def any_of(conditions: Iterable[Column]) -> Column:
    """Combine conditions with OR, returning false for an empty iterable."""
    return reduce(or_, conditions, lit(False))


def any_null(column_names: Iterable[str]) -> Column:
    """Return true if any of the named columns is null."""
    return any_of(as_column(name).isNull() for name in column_names)


def total(value: ColumnOrName, where: Column | None = None) -> Column:
    """Sum ``value`` over the rows matching ``where``, returning 0 instead of null if none match."""
    addend = as_column(value) if where is None else when(where, as_column(value))
    return coalesce(F.sum(addend), lit(0))


def pack_columns(column_names: Sequence[str]) -> Column:
    """Pack the named columns into an array, so a single expression can process a wide table."""
    return expr(f"array({', '.join(map(quoted, column_names))})")


def string_array_literal(values: Sequence[str]) -> Column:
    """Build an ``array<string>`` literal."""
    return array(*map(lit, values)).cast("array<string>")


def column_name_at(
    column_names: Sequence[str], position: ColumnOrName = "position"
) -> Column:
    """Return the column name at a zero-based position in ``pack_columns(column_names)``."""
    return get(string_array_literal(column_names), position)


def explode_records(records: Iterable[Mapping[str, ColumnOrName]]) -> Column:
    """Explode each input row into one row per mapping of output column names to expressions."""
    structs = [
        struct(*(as_column(value).alias(name) for name, value in record.items()))
        for record in records
    ]
    return inline(array(*structs))
