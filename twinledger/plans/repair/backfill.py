"""Backfill washes that are missing from the new system."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from twinledger.model import LEFT, RIGHT, WASH_COLUMNS
from twinledger.operators.sides import on_side, stack_sides
from twinledger.plans.washes.rules import (
    WASH_TOLERANCE,
    classify_missing_washes,
    unresolved,
    with_base_family,
)
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.stored import BatchLog, TableLayout
from twinledger.sources.tables import WASH_SCHEMA, read_washes, write_table


class BackfillTarget:
    """A stored copy of the new system's washes into which missing washes are backfilled.

    A merge compares against the current target and appends only new rows, so it is idempotent:
    rerunning it, even after an interruption, does not insert duplicates.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._folder = folder
        self._log = BatchLog(
            spark, folder, target=TableLayout(f"{WASH_SCHEMA}, origin string")
        )

    def seed(self, right: DataFrame) -> None:
        """Copy the new system's washes into the target, unless it is already seeded."""
        self._log.append(0, target=right.withColumn("origin", lit(RIGHT)))

    def merge(self, left: DataFrame) -> None:
        """Insert left washes that are missing from the target and not explained by a date shift.

        Rows without a serial, a type or a valid date are quarantined in ``set_aside`` instead.
        """
        washes = stack_sides(
            left.select(*WASH_COLUMNS), self.read().select(*WASH_COLUMNS)
        )
        missing_rows = materialize(
            unresolved(classify_missing_washes(washes))
            .where(on_side(LEFT))
            .drop("side")
        )
        is_valid = WASH_TOLERANCE.day().isNotNull()
        write_table(missing_rows.where(~is_valid), f"{self._folder}/set_aside")
        inserts = with_base_family(missing_rows.where(is_valid)).distinct()
        self._log.append(target=inserts.withColumn("origin", lit("backfill")))

    def read(self) -> DataFrame:
        """Return all rows of the target; ``origin`` is ``right`` or ``backfill``."""
        return self._log.read("target")


def backfill_merge(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Backfill a copy of the new system's washes from the old system, and return the copy."""
    left, right = read_washes(spark, data_dir)
    target = BackfillTarget(spark, resolve_output_folder(spark, output_dir, "backfill"))
    target.seed(right)
    target.merge(left)
    return target.read()
