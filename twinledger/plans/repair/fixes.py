"""Apply the correction log to the new system's margins and measure its impact."""

from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, posexplode, struct, when

from twinledger.functions.columns import any_null, column_name_at, pack_columns
from twinledger.model import LEFT, MARGINS, RIGHT, STATS_KEY
from twinledger.operators.batches import split_by_time
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import stack_sides, union_all
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import materialize, resolve_output_folder, run_concurrently
from twinledger.sources.stored import BatchLog, KeyedTable, TableLayout
from twinledger.sources.tables import FIX_SCHEMA, read_table, store_table

UPSERT = "upsert"
DELETE = "delete"

_TARGET_COLUMNS = (*STATS_KEY, *MARGINS)


def is_valid_fix() -> Column:
    """Return a predicate for fixes with no null key columns and a supported change type."""
    return ~any_null([*STATS_KEY, "change_type"]) & col("change_type").isin(
        UPSERT, DELETE
    )


def winning_fixes(fixes: DataFrame) -> DataFrame:
    """Return the latest valid fix per key, breaking ties by highest id. Also supports streaming."""
    latest_fix = F.max(struct("issued_at", "fix_id", "change_type", *MARGINS)).alias(
        "winner"
    )
    latest_fixes = fixes.where(is_valid_fix()).groupBy(*STATS_KEY).agg(latest_fix)
    return latest_fixes.select(*STATS_KEY, "winner.*")


class CorrectedMargins:
    """The new system's margins and the latest fix for each key, merged incrementally.

    Deletes are kept as tombstones, so a late-arriving older upsert cannot restore a deleted key.
    This also makes the result independent of order, batch boundaries and replays.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self._spark = spark
        self._folder = folder
        layout = TableLayout(", ".join(f"{name} string" for name in _TARGET_COLUMNS))
        self._original = BatchLog(spark, f"{folder}/original", margins=layout)
        self._winners = KeyedTable(
            spark, f"{folder}/winners", FIX_SCHEMA, STATS_KEY, "event_date"
        )
        self._quarantine = KeyedTable(
            spark, f"{folder}/quarantine", FIX_SCHEMA, ["fix_id"]
        )

    def seed(self, right: DataFrame) -> None:
        """Store the uncorrected margins, unless they are already seeded."""
        self._original.append(0, margins=right)

    def merge(self, fixes: DataFrame) -> None:
        """Merge one batch of fixes and quarantine the invalid ones."""
        run_concurrently(
            self._spark,
            partial(self._winners.accumulate, fixes, winning_fixes),
            partial(self._quarantine.merge, fixes.where(~is_valid_fix()).distinct()),
        )

    def publish(self) -> DataFrame:
        """Write and return the corrected ``target``; ``fix_id`` is null in unchanged rows."""
        latest_fixes = materialize(self._winners.read())
        rows = stack_sides(
            self._original.read("margins"), latest_fixes.select(*STATS_KEY)
        )
        unchanged_rows = find_missing_rows(rows, STATS_KEY, LEFT)
        target = union_all(
            [unchanged_rows, latest_fixes.where(col("change_type") == UPSERT)]
        )
        return store_table(
            target.select(*_TARGET_COLUMNS, "fix_id"), f"{self._folder}/target"
        )

    def quarantined(self) -> DataFrame:
        """Return the quarantined fixes, deduplicated."""
        return self._quarantine.read()


def apply_stats_fixes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Merge the correction log, in batches, into a copy of the new system's margins."""
    margins = CorrectedMargins(
        spark, resolve_output_folder(spark, output_dir, "corrected-margins")
    )
    margins.seed(read_table(spark, data_dir, "stats_right"))
    for batch in split_by_time(read_table(spark, data_dir, "stats_fixes"), "issued_at"):
        margins.merge(batch)
    return margins.publish()


def fix_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count left events per margin by state (missing, matched, not matched) before and after fixes.

    Rows are grouped by value rather than joined, so duplicate keys do not cause fan-out.
    """
    latest_fixes = winning_fixes(read_table(spark, data_dir, "stats_fixes"))
    sources = [
        stack_sides(*read_aligned_stats(spark, data_dir)).withColumnRenamed(
            "side", "source"
        ),
        latest_fixes.withColumnRenamed("change_type", "source"),
    ]
    exploded_margins = posexplode(pack_columns(MARGINS)).alias("position", "value")
    cells = union_all(
        df.select("source", *STATS_KEY, exploded_margins) for df in sources
    )
    value_presence = (
        cells.dropna(subset=STATS_KEY)
        .groupBy(*STATS_KEY, "position", "value")
        .agg(
            *(
                F.max(col("source") == name).alias(name)
                for name in (LEFT, RIGHT, UPSERT, DELETE)
            )
        )
    )

    def get_match_state(source: str) -> Column:
        is_match = col(LEFT) & col(source) & col("value").isNotNull()
        state = when(~F.max(source), "missing").when(F.max(is_match), "matched")
        return state.otherwise("not_matched")

    state_before = get_match_state(RIGHT)
    state_after = when(
        F.max(UPSERT) | F.max(DELETE), get_match_state(UPSERT)
    ).otherwise(state_before)
    return (
        value_presence.groupBy(*STATS_KEY, "position")
        .agg(
            F.max(LEFT).alias("on_left"),
            state_before.alias("state_before"),
            state_after.alias("state_after"),
        )
        .where("on_left")
        .groupBy(
            column_name_at(MARGINS).alias("parameter"), "state_before", "state_after"
        )
        .agg(count("*").alias("events"))
    )
