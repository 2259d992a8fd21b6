"""DataFrame helpers for large text rows: struct packing, semi and anti joins, and Arrow mapping."""

from collections.abc import Callable, Iterator, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from twinledger.operators.lookup import LookupTable

# Broadcast key tables up to this measured size to avoid shuffling the full text.
_KEY_LIST_BYTES = 16 * 2**20

_BATCH_SETTING = "spark.sql.execution.arrow.maxBytesPerBatch"
_BATCH_BYTES = 4 * 2**20


def pack_row() -> Column:
    """Pack all columns into the ``carried`` struct to avoid collisions with temporary columns."""
    return struct("*").alias("carried")


def unpack_row(df: DataFrame, extra_columns: Sequence[str] = ()) -> DataFrame:
    """Unpack ``carried`` and append ``extra_columns``, replacing any fields of the same name."""
    field_names = [
        name
        for name in df.schema["carried"].dataType.names
        if name.lower() not in extra_columns
    ]
    return df.select(
        *(col("carried").getField(name).alias(name) for name in field_names),
        *extra_columns
    )


def semi_join(df: DataFrame, keys_df: DataFrame, **keys: Column) -> DataFrame:
    """Return rows whose ``keys`` have a null-safe match in the same-named columns of ``keys_df``.

    ``keys_df`` is read twice, so it should be materialized.
    """
    return _filter_by_keys(df, keys_df, keys, "left_semi")


def anti_join(df: DataFrame, keys_df: DataFrame, **keys: Column) -> DataFrame:
    """Return rows whose ``keys`` have no match in ``keys_df``, the complement of ``semi_join``."""
    return _filter_by_keys(df, keys_df, keys, "left_anti")


def map_large_rows(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]],
    schema: str,
) -> DataFrame:
    """Apply ``mapInArrow`` with a batch size limit suited to multi-kilobyte rows."""
    limit_arrow_batch_size(df.sparkSession)
    return df.mapInArrow(func, schema)


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit in bytes, unless it is already configured.

    Spark's default batch of 10,000 rows holds tens of megabytes of text, which is copied several
    times off-heap during transfer to Python.
    """
    if spark.conf.get(_BATCH_SETTING, None) is None:
        spark.conf.set(_BATCH_SETTING, _BATCH_BYTES)


def _filter_by_keys(
    df: DataFrame, keys_df: DataFrame, keys: Mapping[str, Column], how: str
) -> DataFrame:
    lookup = LookupTable(keys_df.select(*keys), list(keys), worth_bytes=_KEY_LIST_BYTES)
    packed_df = df.select(
        pack_row(), *(expr.alias(name) for name, expr in keys.items())
    )
    return unpack_row(lookup.join(packed_df, how))
