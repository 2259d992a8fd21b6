"""Stack two tables into one DataFrame with a ``side`` column, and count rows per key and side.

Most comparisons need only one aggregation over the stacked rows. Spark partially aggregates before
the shuffle, so a key's shuffle cost does not depend on its row count.
"""

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, lit

from twinledger.functions.columns import ColumnOrName, any_null
from twinledger.model import LEFT, RIGHT, SIDES


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def stack_sides(left: DataFrame, right: DataFrame) -> DataFrame:
    """Union both tables, adding ``side`` as the first column."""
    return union_all(
        df.select(lit(side).alias("side"), "*")
        for side, df in zip(SIDES, (left, right))
    )


def on_side(side: str) -> Column:
    """Return a predicate matching stacked rows from the given side."""
    return col("side") == side


def unstack_sides(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split a stacked DataFrame into its left and right rows."""
    return df.where(on_side(LEFT)).drop("side"), df.where(on_side(RIGHT)).drop("side")


def count_keys_by_side(df: DataFrame, keys: Sequence[ColumnOrName]) -> DataFrame:
    """Count stacked rows per key as ``left_rows`` and ``right_rows``, treating nulls as equal."""
    return df.groupBy(*keys).agg(*side_counts())


def side_counts() -> list[Column]:
    """Return aggregate expressions that count stacked rows as ``left_rows`` and ``right_rows``."""
    return [count_if(on_side(side)).alias(f"{side}_rows") for side in SIDES]


def side_counts_over(window: WindowSpec) -> dict[str, Column]:
    """Return window expressions that count stacked rows as ``left_rows`` and ``right_rows``."""
    return {f"{side}_rows": count_if(on_side(side)).over(window) for side in SIDES}


def side_sums() -> list[Column]:
    """Return aggregate expressions that roll up per-side counts to a coarser grain."""
    return [F.sum(f"{side}_rows").alias(f"{side}_rows") for side in SIDES]


def held_by(side: str) -> Column:
    """Return a predicate on key counts that matches keys present on the given side."""
    return col(f"{side}_rows") > 0


def is_on_both_sides() -> Column:
    """Return a predicate on key counts that matches keys present on both sides."""
    return held_by(LEFT) & held_by(RIGHT)


def total_row_count() -> Column:
    """Return a key's total row count across both sides."""
    return col("left_rows") + col("right_rows")


def key_pair_count() -> Column:
    """Return the number of left/right row pairs for a key."""
    return col("left_rows") * col("right_rows")


def is_unmatched(keys: Sequence[str]) -> Column:
    """Return a predicate on key counts that matches keys on only one side or containing a null."""
    return ~is_on_both_sides() | any_null(keys)
