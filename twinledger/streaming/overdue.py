"""Alerts for washes that one system reported and the other did not confirm in time."""

from datetime import timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, least, lit, struct, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from twinledger.model import LEFT, RIGHT, SIDES, WASH_KEY
from twinledger.operators.sides import on_side
from twinledger.runtime import materialize, resolve_output_folder
from twinledger.sources.stored import BatchLog, KeyedTable, TableLayout
from twinledger.sources.tables import stream_table
from twinledger.streaming.feed import is_valid_message
from twinledger.streaming.monitor import Monitor

CONFIRMATION_TIMEOUT = timedelta(hours=168)

_ALERT_SCHEMA = "esn string, wash_date string, message_id bigint, side string, confirmed_late boolean"


class OverdueWashes(Monitor):
    """Maintain alerts for overdue washes using event time (the maximum ``sent_at`` seen so far).

    A deadline can expire without a new message for that wash, so unconfirmed washes that are not
    yet due are kept in a separate table. Each micro-batch checks only that table and its own washes
    instead of the full history. A late-arriving confirmation sent before the deadline retracts the
    alert.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._alerts = KeyedTable(
            spark, f"{folder}/alerts", _ALERT_SCHEMA, WASH_KEY, "wash_date"
        )
        self._progress = BatchLog(
            spark,
            f"{folder}/progress",
            waiting=TableLayout(f"{_ALERT_SCHEMA}, deadline bigint"),
            clock=TableLayout("latest bigint"),
        )

    def read(self) -> DataFrame:
        return self._alerts.read()

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        # Invalid messages still advance event time, so keep them under a single null key.
        keys = [when(is_valid_message(), col(name)).alias(name) for name in WASH_KEY]
        message = struct(unix_micros("sent_at").alias("sent"), "message_id", "side")
        first_reports = stream.groupBy(*keys).agg(
            *(F.min(when(on_side(side), message)).alias(side) for side in SIDES),
            F.max(unix_micros("sent_at")).alias("latest"),
        )
        return {
            "alerts": first_reports.writeStream.outputMode("update").foreachBatch(
                self._update
            )
        }

    def _update(self, first_reports: DataFrame, batch_id: int) -> None:
        # Materialize even on replay: Spark commits its state only when the batch is computed.
        first_reports = materialize(first_reports)
        committed_ids = self._progress.batches()
        if batch_id in committed_ids:
            return
        event_time = self._progress.read("clock", committed_ids[-1:]).union(
            first_reports.select("latest")
        )
        event_time = event_time.agg(F.max("latest").alias("latest"))
        is_overdue = col("deadline") <= lit(event_time.first().latest)

        changed = first_reports.dropna(subset=WASH_KEY)
        pending = self._progress.read("waiting", committed_ids[-1:])
        unconfirmed = materialize(
            pending.join(changed, list(WASH_KEY), "left_anti").unionByName(
                _get_unconfirmed_washes(changed)
            )
        )
        overdue = unconfirmed.where(is_overdue)
        retracted = self._alerts.read(only=changed).join(
            overdue, list(WASH_KEY), "left_anti"
        )
        self._alerts.merge(overdue, deletes=retracted)
        self._progress.append(
            batch_id, waiting=unconfirmed.where(~is_overdue), clock=event_time
        )


def stream_overdue_washes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available feed messages and return washes not confirmed within seven days."""
    monitor = OverdueWashes(spark, resolve_output_folder(spark, output_dir, "overdue"))
    return monitor.catch_up(stream_table(spark, data_dir, "wash_feed"))


def _get_unconfirmed_washes(first_reports: DataFrame) -> DataFrame:
    """Return washes whose first message the other side has not confirmed before ``deadline``."""
    first_message = least(LEFT, RIGHT)
    confirmed_at = when(first_message["side"] == LEFT, col(RIGHT)).otherwise(col(LEFT))[
        "sent"
    ]
    deadline = first_message["sent"] + CONFIRMATION_TIMEOUT // timedelta(microseconds=1)
    return first_reports.where(
        confirmed_at.isNull() | (confirmed_at >= deadline)
    ).select(
        *WASH_KEY,
        first_message["message_id"].alias("message_id"),
        first_message["side"].alias("side"),
        confirmed_at.isNotNull().alias("confirmed_late"),
        deadline.alias("deadline"),
    )
