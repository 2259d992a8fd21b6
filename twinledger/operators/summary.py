"""Helpers for building a job's summary lines from single-row aggregates."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, first, lit, posexplode, struct, upper

from twinledger.functions.columns import ColumnOrName, as_column
from twinledger.operators.sides import union_all


def combine_aggregates(*aggregates: DataFrame) -> DataFrame:
    """Combine the columns of several single-row DataFrames into one row."""
    rows = union_all(aggregates)
    return rows.agg(
        *(first(name, ignorenulls=True).alias(name) for name in rows.columns)
    )


def line(
    category: str, count: ColumnOrName | None = None, column: Column | None = None
) -> Column:
    """Build the struct for one summary line. ``count`` defaults to the column ``category`` names."""
    return struct(
        lit(category).alias("category"),
        upper(lit(None).cast("string") if column is None else column).alias(
            "column_name"
        ),
        as_column(category if count is None else count).cast("bigint").alias("total"),
    )


def explode_numbered_lines(counts: DataFrame, lines: Column) -> DataFrame:
    """Explode an array of summary lines over a single-row DataFrame, with a 1-based ``position``."""
    rows = counts.select(posexplode(lines).alias("index", "line"))
    return rows.select((col("index") + 1).alias("position"), "line.*")
