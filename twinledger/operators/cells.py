"""Unpivot wide rows to *cells*, one row per column ``position``, so one expression covers them all.

Rows are joined before they are exploded into cells, so each row is shuffled once rather than
once per column.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import get, posexplode, transform

from twinledger.functions.columns import any_null, pack_columns
from twinledger.functions.numbers import to_number
from twinledger.model import LEFT


def to_double_array(columns: Sequence[str]) -> Column:
    """Parse string columns into one array of doubles, with null for non-numeric values."""
    return transform(pack_columns(columns), to_number)


def pack_sides(
    left_df: DataFrame,
    right_df: DataFrame,
    keys: Sequence[str],
    values: Column,
    carry: Sequence[str] = (),
) -> tuple[DataFrame, DataFrame]:
    """Select each side's keys and its ``left_values`` or ``right_values`` array.

    Rows with a null in any key column are dropped. The left side also keeps the ``carry`` columns.
    """
    has_complete_key = ~any_null(keys)
    return (
        left_df.where(has_complete_key).select(
            *keys, *carry, values.alias("left_values")
        ),
        right_df.where(has_complete_key).select(*keys, values.alias("right_values")),
    )


def explode_side_cells(df: DataFrame, side: str, value_col: str = "value") -> DataFrame:
    """Explode one side's packed rows into cells with ``position`` and ``value_col``."""
    array_col = f"{side}_values"
    return df.select("*", posexplode(array_col).alias("position", value_col)).drop(
        array_col
    )


def explode_paired_cells(pairs_df: DataFrame) -> DataFrame:
    """Explode joined packed rows into ``position``, ``left_value`` and ``right_value`` cells."""
    cells_df = explode_side_cells(pairs_df, LEFT, "left_value")
    return cells_df.withColumn("right_value", get("right_values", "position")).drop(
        "right_values"
    )
