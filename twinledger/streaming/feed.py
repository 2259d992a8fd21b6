"""Streaming monitors for the feed of wash messages from both systems."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    date_diff,
    date_from_unix_date,
    explode,
    struct,
    when,
)
from pyspark.sql.streaming import DataStreamWriter

from twinledger.functions.columns import any_null
from twinledger.functions.dates import iso_date, to_utc_date
from twinledger.model import SIDES, TOLERANCE_DAYS, WASH_KEY, WASH_SERIES
from twinledger.operators.sides import on_side, unstack_sides
from twinledger.operators.tolerance import with_day_number
from twinledger.plans.washes.rules import WASH_TOLERANCE
from twinledger.runtime import resolve_output_folder
from twinledger.sources.stored import KeyedTable
from twinledger.sources.tables import FEED_SCHEMA, stream_table
from twinledger.streaming.copies import deduplicate_stream
from twinledger.streaming.monitor import Monitor, append_to, upsert_into

_MESSAGE_KEY = ("message_id",)
_ENVELOPE_COLUMNS = (*_MESSAGE_KEY, "sent_at", "side")


def is_valid_message() -> Column:
    """Return a predicate for messages with a known side and a non-null serial number and date."""
    return ~any_null(["side", *WASH_KEY]) & col("side").isin(*SIDES)


def _message_counts_by_side() -> list[Column]:
    return [count_if(on_side(side)).alias(f"{side}_messages") for side in SIDES]


class PresenceStatus(Monitor):
    """Track whether both systems have reported each wash, and which reported it first."""

    _SCHEMA = (
        "esn string, wash_date string, left_messages bigint, right_messages bigint, "
        "status string, first_side string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._status = KeyedTable(
            spark, f"{folder}/status", self._SCHEMA, WASH_KEY, "wash_date"
        )

    def read(self) -> DataFrame:
        return self._status.read()

    def quarantined(self) -> DataFrame:
        """Read the messages that failed validation."""
        return self._spark.read.schema(FEED_SCHEMA).parquet(
            f"{self._folder}/quarantine"
        )

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        messages = deduplicate_stream(
            stream.where(is_valid_message()).select(*_ENVELOPE_COLUMNS, *WASH_KEY),
            _MESSAGE_KEY,
        )
        first_side = F.min(struct("sent_at", "message_id", "side"))["side"].alias(
            "first_side"
        )
        status = (
            when(col("right_messages") == 0, "only_left")
            .when(col("left_messages") == 0, "only_right")
            .otherwise("matched")
        )
        washes = messages.groupBy(*WASH_KEY).agg(*_message_counts_by_side(), first_side)
        return {
            "status": upsert_into(self._status, washes.withColumn("status", status)),
            "quarantine": append_to(
                f"{self._folder}/quarantine", stream.where(~is_valid_message())
            ),
        }


class DailyMessageCounts(Monitor):
    """Count each system's messages per day and source to detect outages and backlogs."""

    _KEY = ("sent_day", "source_type")
    _SCHEMA = (
        "sent_day date, source_type string, left_messages bigint, right_messages bigint, "
        "imbalance bigint, backdated bigint"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._days = KeyedTable(spark, f"{folder}/days", self._SCHEMA, self._KEY)

    def read(self) -> DataFrame:
        return self._days.read()

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        is_backdated = date_diff("sent_day", iso_date("wash_date")) >= TOLERANCE_DAYS
        messages = stream.where(col("side").isin(*SIDES))
        daily_counts = (
            deduplicate_stream(
                messages.select(*_ENVELOPE_COLUMNS, "source_type", "wash_date"),
                _MESSAGE_KEY,
            )
            .withColumn("sent_day", to_utc_date("sent_at"))
            .groupBy(*self._KEY)
            .agg(*_message_counts_by_side(), count_if(is_backdated).alias("backdated"))
            .withColumn("imbalance", col("left_messages") - col("right_messages"))
        )
        return {"days": upsert_into(self._days, daily_counts)}


class NearDatePairs(Monitor):
    """Pair left and right reports for the same engine and wash type within the date tolerance.

    Each side is deduplicated by day and joined on date buckets, so a join key has at most a dozen
    rows, no matter how often a serial number is reported.
    """

    _SCHEMA = (
        "esn string, wash_type string, left_date date, right_date date, date_diff int"
    )

    def read(self) -> DataFrame:
        return self._spark.read.schema(self._SCHEMA).parquet(f"{self._folder}/pairs")

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        reports = with_day_number(stream, WASH_TOLERANCE).select(
            "side", *WASH_SERIES, "day"
        )
        left, right = (
            deduplicate_stream(df, df.columns).withColumnRenamed("day", f"{side}_day")
            for side, df in zip(SIDES, unstack_sides(reports))
        )
        left_day = col("left_day")
        right_day = col("right_day")
        left = left.withColumn("bucket", explode(WASH_TOLERANCE.near_buckets(left_day)))
        right = right.withColumn("bucket", WASH_TOLERANCE.bucket(right_day))
        candidate_pairs = left.join(right, [*WASH_SERIES, "bucket"]).select(
            *WASH_SERIES,
            date_from_unix_date(left_day).alias("left_date"),
            date_from_unix_date(right_day).alias("right_date"),
            F.abs(left_day - right_day).alias("date_diff"),
        )
        matched_pairs = candidate_pairs.where(col("date_diff") < WASH_TOLERANCE.days)
        return {"pairs": append_to(f"{self._folder}/pairs", matched_pairs)}


def stream_presence_status(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available feed messages and return the status of every reported wash."""
    monitor = PresenceStatus(
        spark, resolve_output_folder(spark, output_dir, "presence-status")
    )
    return monitor.catch_up(stream_table(spark, data_dir, "wash_feed"))


def stream_daily_balance(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available feed messages and return their counts per day and source."""
    monitor = DailyMessageCounts(
        spark, resolve_output_folder(spark, output_dir, "daily-balance")
    )
    return monitor.catch_up(stream_table(spark, data_dir, "wash_feed"))


def stream_near_date_pairs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available feed messages and return wash pairs less than a week apart."""
    monitor = NearDatePairs(
        spark, resolve_output_folder(spark, output_dir, "live-pairs")
    )
    return monitor.catch_up(stream_table(spark, data_dir, "wash_feed"))
