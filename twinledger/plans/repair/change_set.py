"""Derive the inserts, updates and deletes that sync the new system's statistics with the old.

A key's *versions* on a side are its distinct rows over the common columns, treating nulls as equal.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    collect_set,
    count_if,
    sha2,
    sort_array,
    struct,
    to_json,
    transform,
    unhex,
    when,
    zeroifnull,
)

from twinledger.functions.codes import base_family, normalise_run_number
from twinledger.functions.columns import any_null, column_name_at, pack_columns
from twinledger.model import LEFT, RIGHT, STATS_KEY
from twinledger.operators.cells import explode_paired_cells
from twinledger.operators.sides import (
    held_by,
    is_on_both_sides,
    count_keys_by_side,
    stack_sides,
    union_all,
)
from twinledger.operators.skew import join_key_stats
from twinledger.plans.stats.rules import align_stats
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.stored import BatchLog, TableLayout
from twinledger.sources.tables import read_stats, store_table, write_table

INSERT = "insert"
UPDATE = "update"
DELETE = "delete"
REVIEW = "review"


def find_differing_keys(left: DataFrame, right: DataFrame) -> DataFrame:
    """Return each non-null key whose versions differ, with its ``action`` and ``rows_before``.

    ``rows_before`` is the key's row count on the right. A key with several left versions is marked
    for ``review`` because the correct version is ambiguous.
    """
    rows = stack_sides(*_align_for_comparison(left, right)).dropna(subset=STATS_KEY)
    row_hash = unhex(sha2(to_json(pack_columns(rows.columns[1:])), 256)).alias(
        "version"
    )
    action = (
        when(count_if(held_by(LEFT)) > 1, REVIEW)
        .when(~F.max(held_by(LEFT)), DELETE)
        .when(~F.max(held_by(RIGHT)), INSERT)
        .otherwise(UPDATE)
    )
    return (
        count_keys_by_side(rows, [*STATS_KEY, row_hash])
        .groupBy(*STATS_KEY)
        .agg(
            when(~F.min(is_on_both_sides()), action).alias("action"),
            F.sum("right_rows").alias("rows_before"),
        )
        .dropna(subset="action")
    )


def derive_changes(left: DataFrame, right: DataFrame) -> DataFrame:
    """Extend ``find_differing_keys`` with ``changed_columns`` and the ``new`` row of each upsert."""
    differing_keys = materialize(find_differing_keys(left, right))
    left, right = _align_for_comparison(left, right)
    upsert_keys = differing_keys.where(col("action").isin(INSERT, UPDATE))
    new_rows = left.join(upsert_keys, list(STATS_KEY), "left_semi").distinct()
    new_rows = new_rows.select(
        *STATS_KEY, pack_columns(left.columns).alias("left_values")
    )
    changes = materialize(differing_keys.join(new_rows, list(STATS_KEY), "left"))

    updates = changes.where(col("action") == UPDATE)
    new_values = [
        col("left_values")[index].alias(name) for index, name in enumerate(left.columns)
    ]
    new_row_struct = when(col("left_values").isNotNull(), struct(*new_values)).alias(
        "new"
    )
    return changes.join(
        _find_changed_columns(updates, right), list(STATS_KEY), "left"
    ).select(*STATS_KEY, "action", "changed_columns", "rows_before", new_row_struct)


class VersionedStatsTable:
    """A stored copy of the new system's statistics; each change set creates a new table version."""

    def __init__(self, right: DataFrame, folder: str) -> None:
        layout = TableLayout(right.schema.toNullable().toDDL())
        self._versions = BatchLog(right.sparkSession, folder, rows=layout)
        self._versions.append(0, rows=right)

    def read(self) -> DataFrame:
        """Return the latest committed version of the table."""
        return self._versions.read("rows", self._versions.batches()[-1:])

    def apply(self, changes: DataFrame) -> None:
        """Replace all rows of each changed key with its new row, if any. This is idempotent.

        Columns that exist only in the new system are null in the new rows.
        """
        applicable_changes = changes.where(col("action") != REVIEW)
        flagged_rows = join_key_stats(
            self.read(),
            applicable_changes.select(
                *STATS_KEY, col("rows_before").alias("_replaced")
            ),
            STATS_KEY,
            size="_replaced",
            how="left",
        )
        new_rows = applicable_changes.where("new IS NOT NULL").select("new.*")
        self._versions.append(
            rows=union_all([flagged_rows.where("_replaced IS NULL"), new_rows])
        )


def stats_change_set(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Derive the changes that repair the statistics, apply them to a copy, and verify that copy."""
    left, right = read_stats(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "change-set")
    null_key_rows = stack_sides(left, right).where(any_null(STATS_KEY))
    write_table(null_key_rows, f"{folder}/null_keys", split_by="side")
    changes = store_table(derive_changes(left, right), f"{folder}/changes")

    target = VersionedStatsTable(right, f"{folder}/copy")
    target.apply(changes)
    if (
        remaining := find_differing_keys(left, target.read())
        .where(col("action") != REVIEW)
        .count()
    ):
        raise RuntimeError(
            f"{remaining} keys still differ after the changes were applied"
        )
    counts_after = target.read().groupBy(*STATS_KEY).count()
    changes_with_counts = changes.drop("new").join(
        counts_after, list(STATS_KEY), "left"
    )
    return changes_with_counts.withColumn("rows_after", zeroifnull("count")).drop(
        "count"
    )


def _align_for_comparison(
    left: DataFrame, right: DataFrame
) -> tuple[DataFrame, DataFrame]:
    """Select the common columns and normalise the left values to the new system's format."""
    left, right = align_stats(left, right)
    return (
        left.withColumns(
            {"engine_family": base_family(), "esn_run_no": normalise_run_number()}
        ),
        right,
    )


def _find_changed_columns(updates: DataFrame, right: DataFrame) -> DataFrame:
    """For each updated key, list the columns in which any right row differs from the new row."""
    old_rows = right.dropna(subset=STATS_KEY)
    old_rows = old_rows.select(
        *STATS_KEY, pack_columns(right.columns).alias("right_values")
    )
    cells = explode_paired_cells(
        join_key_stats(old_rows, updates, STATS_KEY, size="rows_before")
    )
    positions = sort_array(collect_set("position"))
    column_names = transform(
        positions, lambda position: column_name_at(right.columns, position)
    )
    mismatches_by_key = cells.where("NOT left_value <=> right_value").groupBy(
        *STATS_KEY
    )
    return mismatches_by_key.agg(array_join(column_names, ",").alias("changed_columns"))
