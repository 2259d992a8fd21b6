"""Compare left and right values side by side, with match flags and differences."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    concat_ws,
    inline,
    is_valid_utf8,
    lit,
    split,
    when,
)

from twinledger.functions.columns import (
    as_column,
    pack_columns,
    quoted,
    string_array_literal,
)
from twinledger.functions.verdicts import difference, difference_kind, match_flag
from twinledger.model import LEFT, RIGHT, SIDES
from twinledger.operators.alignment import select_with_side_suffix
from twinledger.operators.skew import skew_join

# Field delimiter and null placeholder for serialized values.
_SEPARATOR = "\x1f"
_NULL_SENTINEL = "\x1e"


@dataclass(frozen=True)
class Parameters:
    """The columns to compare, and the subset for which a difference is also computed."""

    names: tuple[str, ...]
    with_difference: tuple[str, ...] = ()

    @property
    def distinct(self) -> list[str]:
        """The compared columns, deduplicated in their original order."""
        return list(dict.fromkeys(self.names))

    @property
    def measured(self) -> list[str]:
        """The compared columns for which a difference is computed."""
        return [name for name in self.distinct if name in self.with_difference]


def both_values(name: str) -> tuple[Column, Column]:
    """Return the left and right values of a column in side-by-side rows."""
    return as_column(f"{name}_{LEFT}"), as_column(f"{name}_{RIGHT}")


def values_equal(name: str) -> Column:
    """Return whether a column's left and right values are equal; null if either is null."""
    left, right = both_values(name)
    return left == right


def join_sides(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str],
    how: str,
    key_counts_df: DataFrame | None = None,
    *,
    whole: bool = False,
) -> DataFrame:
    """Join the two sides many-to-many on ``keys``, suffixing the value columns by side.

    Set ``whole`` if all columns will be used. Each row's strings are then shuffled as one string,
    avoiding per-field offsets and padding: about half of the bytes when values are short.
    """
    left_df, right_df = select_with_side_suffix(
        left_df, keys, columns, LEFT
    ), select_with_side_suffix(right_df, keys, columns, RIGHT)
    value_types = {
        dtype for df in (left_df, right_df) for _, dtype in df.dtypes[len(keys) :]
    }
    if not whole or value_types != {"string"}:
        return skew_join(left_df, right_df, keys, how, key_counts_df)
    left_df, right_df = _serialize_values(left_df, keys, LEFT), _serialize_values(
        right_df, keys, RIGHT
    )
    return _deserialize_values(
        skew_join(left_df, right_df, keys, how, key_counts_df, merge=True),
        keys,
        columns,
    )


def with_comparison_columns(joined_df: DataFrame, parameters: Parameters) -> DataFrame:
    """Add ``<name>_comparison`` and, if requested, ``<name>_difference`` for each parameter."""
    comparison_cols = {}
    for name in parameters.distinct:
        comparison_cols[f"{name}_comparison"] = match_flag(values_equal(name))
        if name in parameters.measured:
            comparison_cols[f"{name}_difference"] = difference(*both_values(name))
    return joined_df.withColumns(comparison_cols)


def unpivot_comparisons(
    joined_df: DataFrame, keys: Sequence[str], parameters: Parameters
) -> DataFrame:
    """Unpivot to one row per joined row and ``parameter``, with both values and their comparison.

    The difference columns are included only if at least one parameter requests them.
    """
    names = parameters.distinct
    value_arrays = [
        pack_columns([f"{name}_{side}" for name in names])
        .cast("array<string>")
        .alias(f"{side}_value")
        for side in (LEFT, RIGHT)
    ]
    cells = inline(
        arrays_zip(string_array_literal(names).alias("parameter"), *value_arrays)
    )
    left = col("left_value")
    right = col("right_value")
    unpivoted_df = joined_df.select(*keys, cells).select(
        "parameter", *keys, left, right, match_flag(left == right).alias("comparison")
    )
    if not parameters.measured:
        return unpivoted_df
    needs_difference = col("parameter").isin(parameters.measured)
    return unpivoted_df.withColumns(
        {
            "difference": when(needs_difference, difference(left, right)),
            "difference_kind": when(needs_difference, difference_kind(left, right)),
        }
    )


def _serialize_values(df: DataFrame, keys: Sequence[str], side: str) -> DataFrame:
    """Serialize non-key values to one delimited string, or to an array if that would be lossy."""
    values = [as_column(name) for name in df.columns[len(keys) :]]
    raw_text = concat_ws(" ", *values)
    is_lossless = (
        is_valid_utf8(raw_text)
        & ~raw_text.contains(_SEPARATOR)
        & ~raw_text.contains(_NULL_SENTINEL)
    )
    serialized = concat_ws(
        _SEPARATOR, *(coalesce(value, lit(_NULL_SENTINEL)) for value in values)
    )
    return df.withColumn("_fits", is_lossless).select(
        *map(quoted, keys),
        when(col("_fits"), serialized).alias(f"_{side}_text"),
        when(~col("_fits"), array(*values)).alias(f"_{side}_array"),
    )


def _deserialize_values(
    joined_df: DataFrame, keys: Sequence[str], columns: Sequence[str]
) -> DataFrame:
    """Restore one column per value from the joined output of ``_serialize_values``."""
    split_cols = {f"_{side}_text": split(f"_{side}_text", _SEPARATOR) for side in SIDES}
    value_exprs = [
        f"if(_{side}_text[{i}] != '{_NULL_SENTINEL}', _{side}_text[{i}], _{side}_array[{i}]) "
        f"AS {quoted(f'{name}_{side}')}"
        for side in SIDES
        for i, name in enumerate(columns)
    ]
    return joined_df.withColumns(split_cols).selectExpr(
        *map(quoted, keys), *value_exprs
    )
