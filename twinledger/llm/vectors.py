"""Shared helpers for building and searching a nearest-neighbour graph."""

from collections.abc import Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, exists, forall, md5, row_number, to_json, unhex

from twinledger.functions.columns import ColumnOrName
from twinledger.llm.arrays import from_list_array
from twinledger.runtime import get_shuffle_tasks


def filter_valid_vectors(df: DataFrame) -> DataFrame:
    """Return ``vec_id``, ``embedding`` and the embedding's ``digest`` for each valid row.

    Drops rows with a null id, and vectors that are null, zero, or have a null or non-finite value.
    """
    is_finite = forall("embedding", lambda value: F.abs(value) < float("inf"))
    is_nonzero = exists("embedding", lambda value: value != 0)
    digest = unhex(md5(to_json("embedding"))).alias("digest")
    valid_df = df.where(col("vec_id").isNotNull() & is_finite & is_nonzero)
    return valid_df.select(col("vec_id").cast("bigint"), "embedding", digest)


def to_padded_matrix(vectors: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Stack vectors into a matrix, zero-padding or truncating each to ``width`` values."""
    values, offsets = from_list_array(vectors)
    lengths = np.diff(offsets)
    if (lengths == width).all():
        return values.reshape(len(lengths), width)
    matrix = np.zeros((len(lengths), lengths.max(initial=width)), dtype=values.dtype)
    matrix[np.arange(matrix.shape[1]) < lengths[:, None]] = values
    return matrix[:, :width]


def top_k_per_group(
    df: DataFrame, group_key: str, order_by: Sequence[ColumnOrName], k: int
) -> DataFrame:
    """Return each group's top ``k`` rows with their ``rank``; Spark prunes before the shuffle."""
    rank = row_number().over(Window.partitionBy(group_key).orderBy(*order_by))
    return df.withColumn("rank", rank).where(col("rank") <= k)


def repartition_and_group(df: DataFrame, *keys: str) -> GroupedData:
    """Group by ``keys`` across all shuffle tasks, as groups are compute-heavy for their size."""
    # Re-alias the columns to avoid ambiguous references when both sides of a cogroup share lineage.
    aliased_df = df.toDF(*df.columns)
    return aliased_df.repartition(get_shuffle_tasks(df.sparkSession), *keys).groupBy(
        *keys
    )
