"""Exactly-once ingestion of delivered wash files into a single table."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, concat, lit

from twinledger.model import WASH_COLUMNS
from twinledger.runtime import resolve_output_folder
from twinledger.sources.delivered import WASH_DATASET, parse_file_records, with_header
from twinledger.sources.stored import BatchLog, TableLayout
from twinledger.sources.tables import WASH_SCHEMA, read_table


class WashFileStore:
    """Storage for ingested wash records, partitioned by side, and for rejected files."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        record_schema = f"file_id bigint, record_no bigint, side string, {WASH_SCHEMA}, ragged boolean"
        self._log = BatchLog(
            spark,
            folder,
            records=TableLayout(record_schema, split_by="side"),
            rejected=TableLayout(
                "file_id bigint, file_name string, reason string, csv_text string"
            ),
            seen=TableLayout("file_id bigint"),
        )

    def load(self, files: DataFrame) -> None:
        """Ingest the wash files in ``files``, skipping any ``file_id`` already processed."""
        wash_files = files.where(col("dataset") == WASH_DATASET)
        new_files = with_header(
            wash_files.join(self._log.read("seen"), "file_id", "left_anti")
        )
        has_required_columns = col("missing_columns").isNull()
        reason = concat(lit("the header lacks "), "missing_columns")
        self._log.append(
            records=parse_file_records(
                new_files.where(has_required_columns),
                WASH_COLUMNS,
                tags=["file_id", "side"],
            ),
            rejected=new_files.where(~has_required_columns).withColumn(
                "reason", reason
            ),
            seen=new_files,
        )

    def records(self) -> DataFrame:
        """Return all ingested records, with values unchanged apart from CSV unquoting."""
        return self._log.read("records")

    def rejected(self) -> DataFrame:
        """Return the files that are missing a required column, with the ``reason``."""
        return self._log.read("rejected")


def csv_wash_ingest(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Ingest all delivered wash files, regardless of column order, and return the stored records."""
    store = WashFileStore(spark, resolve_output_folder(spark, output_dir, "wash-files"))
    store.load(read_table(spark, data_dir, "export_files"))
    return store.records()
