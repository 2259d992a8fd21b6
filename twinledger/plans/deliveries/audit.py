"""Validation of delivered files before any comparison runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    array_union,
    coalesce,
    col,
    explode,
    get,
    max_by,
    nullifzero,
    size,
    when,
)

from twinledger.functions.csv_text import fields, record_lines
from twinledger.model import SIDES
from twinledger.operators.sides import on_side
from twinledger.sources.delivered import with_header
from twinledger.sources.tables import read_table


def csv_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each file's column, record and ragged record counts, and its most severe issue."""
    files = with_header(read_table(spark, data_dir, "export_files"))
    column_count = size("header")
    ragged_lines = F.filter("lines", lambda line: size(fields(line)) != column_count)
    file_stats = files.withColumn("lines", record_lines("csv_text")).select(
        "file_id",
        column_count.alias("header_fields"),
        get("header", 0).eqNullSafe("").alias("has_index"),
        "missing_columns",
        size("lines").cast("bigint").alias("records"),
        size(ragged_lines).cast("bigint").alias("ragged_records"),
    )
    status = (
        when(col("header_fields") == 0, "empty")
        .when(col("missing_columns").isNotNull(), "missing_columns")
        .when(col("records") == 0, "no_records")
        .when(col("ragged_records") > 0, "ragged")
        .otherwise("ok")
    )
    return file_stats.withColumn("status", status)


def delivery_schema_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Diff the headers of each delivery's latest file per side; comparisons skip unshared columns."""
    files = with_header(read_table(spark, data_dir, "export_files"))
    named_columns = array_remove("header", "")
    latest_headers = [
        max_by(named_columns, when(on_side(side), col("file_id"))) for side in SIDES
    ]
    headers = files.groupBy("delivery_id").agg(
        *(
            coalesce(header, array()).alias(side)
            for side, header in zip(SIDES, latest_headers)
        )
    )
    columns = headers.withColumn("column_name", explode(array_union(*SIDES)))
    left_position, right_position = (
        nullifzero(array_position(side, col("column_name"))).cast("int")
        for side in SIDES
    )
    presence = when(right_position.isNull(), "left_only").when(
        left_position.isNull(), "right_only"
    )
    return columns.select(
        "delivery_id",
        "column_name",
        left_position.alias("left_position"),
        right_position.alias("right_position"),
        presence.otherwise("both").alias("presence"),
    )
