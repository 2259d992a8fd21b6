"""A resumable presence check over a long history, checkpointed by year."""

from datetime import MAXYEAR, MINYEAR

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    date_add,
    date_sub,
    explode_outer,
    greatest,
    least,
    lit,
    lpad,
    sequence,
    when,
    year,
)

from twinledger.functions.dates import UNDATED, iso_date
from twinledger.model import WASH_COLUMNS
from twinledger.operators.alignment import require_columns
from twinledger.operators.sides import stack_sides, union_all
from twinledger.operators.tolerance import Tolerance
from twinledger.plans.washes.rules import (
    WASH_TOLERANCE,
    classify_missing_washes,
    unresolved,
)
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.stored import BatchLog, TableLayout
from twinledger.sources.tables import WASH_SCHEMA, read_washes

_GROUP_COLUMNS = ("period", "side")
_TOTALS_SCHEMA = "period string, side string, total_rows bigint"


class YearlyPresenceRun:
    """A presence check that saves its progress in ``folder`` per period (a year or ``undated``).

    The extracts are read once and staged, partitioned by period. Each partition holds the period's
    rows plus those just outside it that can affect them, so the totals across periods match those
    of a single full run. Each period is then checked and committed independently.
    """

    def __init__(
        self,
        left: DataFrame,
        right: DataFrame,
        folder: str,
        tolerance: Tolerance = WASH_TOLERANCE,
    ) -> None:
        require_columns(left, right, WASH_COLUMNS)
        self._tolerance = tolerance
        staging_layout = TableLayout(
            f"side string, {WASH_SCHEMA}, bears_on string", "bears_on"
        )
        self._staged = BatchLog(
            left.sparkSession, f"{folder}/staged", washes=staging_layout
        )
        washes = stack_sides(left.select(*WASH_COLUMNS), right.select(*WASH_COLUMNS))
        self._staged.append(0, washes=_explode_affected_periods(washes, tolerance))
        self._results = BatchLog(
            left.sparkSession,
            f"{folder}/results",
            unresolved=TableLayout(
                f"period string, side string, {WASH_SCHEMA}", "period"
            ),
            counts=TableLayout(
                f"{_TOTALS_SCHEMA}, missing_rows bigint, unresolved_rows bigint",
                "period",
            ),
        )

    def outstanding(self) -> list[str]:
        """Return the pending periods in order; there are at most 10,000."""
        committed_batches = set(self._results.batches())
        return sorted(
            p
            for p in self._staged.parts("washes", 0)
            if _period_batch_id(p) not in committed_batches
        )

    def advance(self, max_periods: int | None = None) -> None:
        """Check and commit each pending period, up to ``max_periods`` if given."""
        for period in self.outstanding()[:max_periods]:
            self._check(period)

    def counts(self) -> DataFrame:
        """Return the total, missing and unresolved row counts per completed period and side."""
        return self._results.read("counts")

    def unresolved(self) -> DataFrame:
        """Return the unresolved rows of the completed periods."""
        return self._results.read("unresolved")

    def _check(self, period: str) -> None:
        # Only washes with a valid date are staged under a year, so dates need not be parsed again.
        in_period = (
            lit(True) if period == UNDATED else col("wash_date").startswith(period)
        )
        staged = self._staged.read_parts("washes", {period: 0})
        washes = staged.drop("bears_on")
        classified = materialize(
            classify_missing_washes(washes, self._tolerance).where(in_period)
        )
        classified = classified.withColumn("period", lit(period))
        period_rows = staged.where(in_period).withColumnRenamed("bears_on", "period")
        counts = [
            count_if(col("forgiven").isNull()).alias("total_rows"),
            count("forgiven").alias("missing_rows"),
            count_if(~col("forgiven")).alias("unresolved_rows"),
        ]
        self._results.append(
            _period_batch_id(period),
            unresolved=unresolved(classified),
            counts=union_all([period_rows, classified])
            .groupBy(*_GROUP_COLUMNS)
            .agg(*counts),
        )


def resumable_presence_by_year(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check the full history in two runs: stop halfway, then resume from the saved state."""
    left, right = read_washes(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "presence-by-year")
    initial_run = YearlyPresenceRun(left, right, folder)
    initial_run.advance(max_periods=len(initial_run.outstanding()) // 2)

    resumed_run = YearlyPresenceRun(left, right, folder)
    resumed_run.advance()
    return resumed_run.counts()


def _explode_affected_periods(washes: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Emit a row for each wash's own period and any other it can affect, named in ``bears_on``."""
    # A right row can be matched indirectly through a paired right row, so double the tolerance.
    day = col("day")
    overlap_days = 2 * tolerance.reach
    first_year = greatest(year(date_sub(day, overlap_days)), lit(MINYEAR))
    last_year = least(year(date_add(day, overlap_days)), lit(MAXYEAR))
    period = coalesce(lpad(col("year").cast("string"), 4, "0"), lit(UNDATED))
    return (
        washes.withColumn("day", iso_date("wash_date"))
        .withColumn(
            "year",
            explode_outer(when(day.isNotNull(), sequence(first_year, last_year))),
        )
        .withColumn("bears_on", period)
    )


def _period_batch_id(period: str) -> int:
    """Return the batch ID under which a period's results are committed."""
    return 0 if period == UNDATED else int(period)
