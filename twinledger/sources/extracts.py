"""Load a job's two input extracts from DataFrames, files or catalog tables."""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from twinledger.errors import InputError
from twinledger.functions.columns import as_column
from twinledger.operators.alignment import require_column_names
from twinledger.runtime import run_concurrently
from twinledger.sources.csv_files import read_csv_columns, read_csv
from twinledger.sources.folders import Folder

# A DataFrame, a path to CSV (with a header) or Parquet data, or a catalog table name.
Extract = DataFrame | str


def open_extracts(
    spark: SparkSession, left: Extract, right: Extract, required_columns: Sequence[str]
) -> list[DataFrame]:
    """Load both extracts with all columns cast to string.

    Jobs scan their inputs several times, usually for only a few columns, so CSV is parsed once and
    staged as Parquet in the shared folder. Raises ``InputError`` if a required column is missing.
    """
    column_names, loaders = zip(
        *(_resolve_source(spark, source) for source in (left, right))
    )
    require_column_names(*column_names, required_columns)
    return run_concurrently(spark, *loaders)


def _resolve_source(
    spark: SparkSession, source: Extract
) -> tuple[list[str], Callable[[], DataFrame]]:
    """Return the extract's column names and a callable that loads it."""
    if isinstance(source, DataFrame):
        return source.columns, partial(_cast_to_strings, source)
    data_file = Folder(spark, source).first_data_file() if source else None
    if data_file is not None:
        if data_file.endswith(".parquet"):
            return _resolve_source(spark, spark.read.parquet(source))
        return read_csv_columns(spark, source), partial(read_csv, spark, source)
    is_table_name = all(part.isidentifier() for part in source.split("."))
    if is_table_name and spark.catalog.tableExists(source):
        return _resolve_source(spark, spark.table(source))
    raise InputError(f"no file and no table is called {source!r}")


def _cast_to_strings(rows: DataFrame) -> DataFrame:
    non_string_columns = [name for name, dtype in rows.dtypes if dtype != "string"]
    return rows.withColumns(
        {name: as_column(name).cast("string") for name in non_string_columns}
    )
