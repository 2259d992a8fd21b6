"""Track CSV file deliveries as they arrive."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, size, struct, when
from pyspark.sql.streaming import DataStreamWriter

from twinledger.functions.csv_text import record_lines
from twinledger.model import SIDES
from twinledger.operators.sides import on_side
from twinledger.runtime import resolve_output_folder
from twinledger.sources.stored import KeyedTable
from twinledger.sources.tables import stream_table
from twinledger.streaming.monitor import Monitor, upsert_into


class DeliveryTracker(Monitor):
    """Track whether both files of each delivery have arrived and their record counts match.

    Records are counted map-side, so file contents are never shuffled or kept in state.
    """

    _SCHEMA = (
        "delivery_id bigint, files bigint, left_file_id bigint, right_file_id bigint, "
        "left_records bigint, right_records bigint, status string"
    )

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        self._deliveries = KeyedTable(
            spark, f"{folder}/deliveries", self._SCHEMA, ["delivery_id"]
        )

    def read(self) -> DataFrame:
        return self._deliveries.read()

    def _sinks(self, stream: DataFrame) -> dict[str, DataStreamWriter]:
        record_count = size(record_lines("csv_text")).cast("bigint").alias("records")
        files = stream.where(col("side").isin(*SIDES)).select(
            "delivery_id", "side", struct("file_id", record_count).alias("file")
        )
        latest_files = {side: F.max(when(on_side(side), col("file"))) for side in SIDES}
        deliveries = files.groupBy("delivery_id").agg(
            count("*").alias("files"),
            *(latest_files[side]["file_id"].alias(f"{side}_file_id") for side in SIDES),
            *(latest_files[side]["records"].alias(f"{side}_records") for side in SIDES),
        )
        counts_match = col("left_records") == col("right_records")
        status = (
            when(counts_match, "balanced")
            .when(~counts_match, "unbalanced")
            .otherwise("waiting")
        )
        deliveries = deliveries.withColumn("status", status)
        return {"deliveries": upsert_into(self._deliveries, deliveries)}


def stream_delivery_tracker(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Process all available files and return the status of every delivery."""
    monitor = DeliveryTracker(
        spark, resolve_output_folder(spark, output_dir, "delivery-tracker")
    )
    return monitor.catch_up(stream_table(spark, data_dir, "export_files"))
