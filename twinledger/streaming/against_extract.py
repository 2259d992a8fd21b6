"""Validate the new system's incoming data against the legacy system's static extracts.

A micro-batch is usually much smaller than an extract, so the extract is stored once, partitioned by
month, and each batch reads only the partitions it needs. A Bloom filter on the batch's keys then
prefilters those rows before the shuffle.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_append,
    col,
    count,
    date_add,
    explode,
    get,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from twinledger.functions.columns import pack_columns
from twinledger.functions.dates import truncate_to_date, iso_date
from twinledger.functions.verdicts import match_flag
from twinledger.model import (
    LEFT,
    MARGIN_PREFIX,
    MARGINS,
    RIGHT,
    STATS_KEY,
    WASH_KEY,
    WASH_SERIES,
)
from twinledger.operators.bloom import apply_bloom_filter
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import held_by, count_keys_by_side, stack_sides
from twinledger.operators.skew import KeyGroups, join_key_stats, skew_join
from twinledger.operators.tolerance import with_day_number
from twinledger.plans.repair.fixes import UPSERT, winning_fixes
from twinledger.plans.washes.rules import WASH_TOLERANCE
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.stored import BatchLog, KeyedTable, TableLayout, MonthlyTable
from twinledger.sources.tables import WASH_SCHEMA, read_table, stream_table
from twinledger.streaming.monitor import Monitor


class UnknownWashes(Monitor):
    """Detect streamed washes that are missing from the legacy system.

    ``maybe_shifted`` is set if the legacy system has a matching wash within the date tolerance.
    """

    def __init__(self, spark: SparkSession, folder: str, left: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = "esn string, wash_date string, wash_type string"
        self._left = MonthlyTable(spark, f"{folder}/extract", schema, "wash_date")
        if not self._left.log.batches():
            washes = KeyGroups(left.select(*TableLayout(schema).columns), WASH_KEY)
            self._left.replace(0, washes.apply(lambda df: df.distinct()), left.count())
        findings_layout = TableLayout(f"{WASH_SCHEMA}, maybe_shifted boolean")
        self._log = BatchLog(spark, folder, findings=findings_layout)

    def read(self) -> DataFrame:
        return self._log.read("findings")

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        return {"findings": stream.writeStream.foreachBatch(self._check)}

    def _check(self, washes: DataFrame, batch_id: int) -> None:
        left = self._left.read(self._left.months_of(_dates_within_tolerance(washes)))
        candidates = apply_bloom_filter(left, washes, WASH_KEY, washes.count())
        unmatched = materialize(
            find_missing_rows(stack_sides(candidates, washes), WASH_KEY, RIGHT)
        )
        unmatched = unmatched.drop("side").withColumn("day", WASH_TOLERANCE.day())

        keys = [*WASH_SERIES, "day"]
        combined = stack_sides(
            _prefilter_nearby_washes(left, unmatched), unmatched
        ).select("side", *keys)
        day_stats = KeyGroups(combined, WASH_SERIES).apply(_flag_days_near_left)
        findings = join_key_stats(
            unmatched, day_stats, keys, size="right_rows", where=held_by(RIGHT)
        )
        self._log.append(batch_id, findings=findings)


class FixValidator(Monitor):
    """Validate each corrected event's effective fix against the legacy system's margins."""

    _SCHEMA = (
        "esn string, event_date string, fix_id bigint, change_type string, on_left boolean, "
        "bfr_comparison string, aft_comparison string"
    )

    def __init__(self, spark: SparkSession, folder: str, left: DataFrame) -> None:
        super().__init__(spark, folder)
        schema = "esn string, event_date string, left_values array<string>"
        margins = left.select(
            "esn", truncate_to_date("event_date"), pack_columns(MARGINS)
        )
        self._left = MonthlyTable(spark, f"{folder}/extract", schema, "event_date")
        self._left.replace(0, margins.toDF(*TableLayout(schema).columns).distinct())
        self._verdicts = KeyedTable(
            spark, f"{folder}/verdicts", self._SCHEMA, STATS_KEY, "event_date"
        )

    def read(self) -> DataFrame:
        return self._verdicts.read()

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        writer = winning_fixes(stream).writeStream.outputMode("update")
        return {"verdicts": writer.foreachBatch(self._verify)}

    def _verify(self, fixes: DataFrame, _batch_id: int) -> None:
        def compare_margin(index: int, name: str) -> Column:
            flag = match_flag(F.max(col(name) == get("left_values", index)))
            output_column = f"{name.removeprefix(MARGIN_PREFIX)}_comparison"
            return when(col("change_type") == UPSERT, flag).alias(output_column)

        fixes = materialize(fixes)
        left = self._left.read(self._left.months_of(fixes))
        left = apply_bloom_filter(left, fixes, STATS_KEY, fixes.count())
        joined = skew_join(fixes, left, STATS_KEY, "left")
        results = joined.groupBy(*STATS_KEY, "fix_id", "change_type").agg(
            (count("left_values") > 0).alias("on_left"),
            *(compare_margin(index, name) for index, name in enumerate(MARGINS)),
        )
        self._verdicts.merge(results)


def stream_missing_washes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Stream the new system's washes and return those missing from the legacy system."""
    folder = resolve_output_folder(spark, output_dir, "unknown-washes")
    monitor = UnknownWashes(spark, folder, read_table(spark, data_dir, "wash_left"))
    return monitor.catch_up(stream_table(spark, data_dir, "wash_right"))


def stream_fix_verification(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Validate the stream of fixes and return the result for each corrected event."""
    folder = resolve_output_folder(spark, output_dir, "fix-verdicts")
    monitor = FixValidator(spark, folder, read_table(spark, data_dir, "stats_left"))
    return monitor.catch_up(stream_table(spark, data_dir, "stats_fixes"))


def _flag_days_near_left(washes: DataFrame) -> DataFrame:
    """Count each side's washes per series and day.

    Days within the date tolerance of a left-side wash are flagged as ``maybe_shifted``.
    """
    has_nearby_left = F.max(held_by(LEFT)).over(WASH_TOLERANCE.neighbourhood())
    return count_keys_by_side(washes, [*WASH_SERIES, "day"]).withColumn(
        "maybe_shifted", has_nearby_left
    )


def _dates_within_tolerance(washes: DataFrame) -> DataFrame:
    """Return each ``wash_date`` in ``washes`` and every date within its tolerance window."""
    dates = washes.select("wash_date").distinct()
    max_offset = WASH_TOLERANCE.reach
    nearby_dates = transform(
        sequence(lit(-max_offset), lit(max_offset)),
        lambda offset: date_add(iso_date("wash_date"), offset).cast("string"),
    )
    return dates.select(
        explode(array_append(nearby_dates, col("wash_date"))).alias("wash_date")
    )


def _prefilter_nearby_washes(left: DataFrame, washes: DataFrame) -> DataFrame:
    """Bloom-filter ``left`` to a superset of the rows within the date tolerance of ``washes``."""
    day = col("day")
    bucketed_washes = washes.withColumn(
        "bucket", explode(WASH_TOLERANCE.near_buckets(day))
    )
    left = with_day_number(left, WASH_TOLERANCE).withColumn(
        "bucket", WASH_TOLERANCE.bucket(day)
    )
    return apply_bloom_filter(
        left, bucketed_washes, [*WASH_SERIES, "bucket"], bucketed_washes.count()
    )
