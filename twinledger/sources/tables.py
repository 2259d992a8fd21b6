"""Batch and streaming readers for Parquet tables in a data folder, and writers for results."""

from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array, inline, lit, spark_partition_id, struct
from pyspark.sql.types import ArrayType, StructType

from twinledger.errors import InputError
from twinledger.functions.columns import quoted
from twinledger.model import WASH_COLUMNS

WASH_SCHEMA = ", ".join(f"{name} string" for name in WASH_COLUMNS)
FEED_SCHEMA = f"message_id bigint, sent_at timestamp, side string, {WASH_SCHEMA}"
FIX_SCHEMA = (
    "fix_id bigint, issued_at timestamp, change_type string, esn string, event_date string, "
    "tk_egthdm_bfr string, tk_egthdm_aft string"
)
FILE_SCHEMA = (
    "file_id bigint, delivery_id bigint, dataset string, side string, file_name string, "
    "csv_text string"
)

_EXTRACT_TABLES = ("wash_left", "wash_right", "stats_left", "stats_right")
_STREAM_SCHEMAS = {
    "wash_right": WASH_SCHEMA,
    "wash_feed": FEED_SCHEMA,
    "stats_fixes": FIX_SCHEMA,
    "export_files": FILE_SCHEMA,
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a single file or a folder."""
    try:
        return spark.read.parquet(f"{data_dir}/{name}.parquet")
    except AnalysisException as error:
        raise InputError(
            f"cannot read the table {name}: {error.getMessage()}"
        ) from error


def read_washes(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the left and right wash extracts."""
    left, right = (
        read_table(spark, data_dir, name) for name in ("wash_left", "wash_right")
    )
    return left.select(*WASH_COLUMNS), right.select(*WASH_COLUMNS)


def read_stats(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the left and right statistics extracts as stored."""
    return read_table(spark, data_dir, "stats_left"), read_table(
        spark, data_dir, "stats_right"
    )


def read_extracts(spark: SparkSession, data_dir: str) -> dict[str, DataFrame]:
    """Read all four extracts, keyed by the table names used in configuration."""
    return {name: read_table(spark, data_dir, name) for name in _EXTRACT_TABLES}


def stream_table(
    spark: SparkSession, data_dir: str, name: str, *, files_per_batch: int = 10_000
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet`` as a stream with an explicit schema."""
    reader = spark.readStream.schema(_STREAM_SCHEMAS[name])
    # The file source rejects a single-file path, so use a glob that matches a file or a folder.
    path = f"{data_dir}/{{{name}.parquet}}"
    return reader.option("maxFilesPerTrigger", files_per_batch).parquet(path)


def literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Sequence]
) -> DataFrame:
    """Build a small DataFrame from literals; ``createDataFrame`` would start Python workers."""
    records = array(*(struct(*map(lit, row)) for row in rows))
    records = records.cast(ArrayType(StructType.fromDDL(schema)))
    # The limit lets the optimizer prune an empty table from the query plan.
    return spark.range(1, numPartitions=1).select(inline(records)).limit(len(rows))


def write_table(rows: DataFrame, path: str, *, split_by: str | None = None) -> None:
    """Write or overwrite a Parquet table, optionally partitioned by ``split_by``."""
    writer = rows.write.option("partitionOverwriteMode", "static").mode("overwrite")
    (writer.partitionBy(split_by) if split_by else writer).parquet(path)


def store_table(
    rows: DataFrame, path: str, *, split_by: str | None = None
) -> DataFrame:
    """Write or overwrite a Parquet table and read it back."""
    write_table(rows, path, split_by=split_by)
    stored = rows.sparkSession.read.schema(rows.schema).parquet(path)
    return stored.select(*map(quoted, rows.columns))


def ensure_min_parallelism(df: DataFrame) -> DataFrame:
    """Repartition a scan with fewer non-empty partitions than cores, before costly per-row work.

    Tables with at least as many files as cores are returned unchanged. Otherwise the non-empty
    partitions are counted, without reading any columns, because a file with a single row group can
    have many splits of which only one contains rows.
    """
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    if len(df.inputFiles()) >= num_cores:
        return df
    non_empty_partitions = df.select(spark_partition_id()).distinct().count()
    return df.repartition(num_cores) if non_empty_partitions < num_cores else df
