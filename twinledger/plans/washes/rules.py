"""Matching, missing-row and date tolerance rules shared by all wash jobs."""

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_if, when

from twinledger.functions.codes import base_family
from twinledger.functions.columns import as_column
from twinledger.model import LEFT, SIDES, WASH_KEY, WASH_SERIES
from twinledger.operators.alignment import common_columns
from twinledger.operators.attribution import KeyMismatches
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import on_side, stack_sides
from twinledger.operators.tolerance import Tolerance, flag_date_shifts
from twinledger.runtime import materialize

WASH_TOLERANCE = Tolerance(WASH_SERIES, "wash_date")


def with_base_family(washes: DataFrame) -> DataFrame:
    """Strip the variant from the left side's ``engine_family`` to match the new system's format."""
    return washes.withColumn("engine_family", base_family())


def find_wash_mismatches(
    left: DataFrame, right: DataFrame, label_fn: Callable[[str], str] = str
) -> KeyMismatches:
    """Compare two wash extracts by key, then by their common columns in left column order.

    The old system adds a variant to the family, so its base family is compared instead.
    ``label_fn`` maps a column name to the name it is reported under.
    """
    value_columns = [
        name for name in common_columns(left, right) if name not in WASH_KEY
    ]
    value_exprs = {label_fn(name): as_column(name) for name in value_columns}
    value_exprs["engine_family"] = when(on_side(LEFT), base_family()).otherwise(
        col("engine_family")
    )
    return KeyMismatches(stack_sides(left, right), WASH_KEY, value_exprs)


def classify_missing_washes(
    washes: DataFrame,
    tolerance: Tolerance = WASH_TOLERANCE,
    *,
    scope: Sequence[str] = (),
) -> DataFrame:
    """Find missing rows in stacked washes and flag tolerated date shifts as ``forgiven``.

    If ``scope`` is given, rows are only compared within each group of those columns.
    """
    missing = materialize(find_missing_rows(washes, [*scope, *WASH_KEY]))
    return flag_date_shifts(missing, tolerance.within(*scope))


def unresolved(classified: DataFrame) -> DataFrame:
    """Return the classified rows that are not explained by a date shift."""
    return classified.where(~col("forgiven")).drop("forgiven")


def count_missing_washes(
    classified: DataFrame, group_by: Sequence[str] = ()
) -> DataFrame:
    """Count missing rows before (``only_<side>``) and after (``final_only_<side>``) date matching."""
    is_unresolved = ~col("forgiven")
    return classified.groupBy(*group_by).agg(
        *(count_if(on_side(side)).alias(f"only_{side}") for side in SIDES),
        *(
            count_if(on_side(side) & is_unresolved).alias(f"final_only_{side}")
            for side in SIDES
        ),
    )
