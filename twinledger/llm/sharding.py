"""Assign indivisible groups of rows to shards with best-fit decreasing bin packing.

Only the histogram of group sizes is collected to the driver. Sizes that sum to ``total`` have at
most ``sqrt(2 * total) + 1`` distinct values, regardless of the row count. Spark ranks the groups of
each size and joins them to the rank ranges planned for that size.
"""

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    explode,
    expr,
    greatest,
    lit,
    monotonically_increasing_id,
    octet_length,
    sequence,
    sha2,
    struct,
    unhex,
    zeroifnull,
)

from twinledger.functions.columns import ColumnOrName, as_column
from twinledger.llm.bin_packing import best_fit_decreasing, compute_balanced_capacity
from twinledger.llm.frames import pack_row, unpack_row
from twinledger.operators.ordered import with_running_totals
from twinledger.operators.skew import join_key_stats
from twinledger.runtime import materialize
from twinledger.sources.tables import write_table

# Per-document storage overhead in a shard.
RECORD_HEADER_BYTES = 8

# Groups join to the plan in buckets of this many ranks, so a common size does not become a hot key.
_RANKS_PER_BUCKET = 1024


def shard_documents(
    docs: DataFrame, *, capacity: int | None = None, shards: int | None = None
) -> DataFrame:
    """Shard documents by stored size with ``assign_shards``, co-locating identical texts.

    Null and empty texts form one group, and each counts only its header size.
    """
    size = record_size_bytes("text")
    group_key = text_digest("text")
    return assign_shards(
        docs, size, group_key, ["doc_id"], capacity=capacity, shards=shards
    )


def record_size_bytes(text: ColumnOrName) -> Column:
    """Return the UTF-8 byte length of the text (0 for null) plus the record header size."""
    return zeroifnull(octet_length(text)).cast("bigint") + RECORD_HEADER_BYTES


def text_digest(text: ColumnOrName) -> Column:
    """Return the binary SHA-256 digest of the text, treating null as an empty string."""
    return unhex(sha2(coalesce(text, lit("")), 256))


def assign_shards(
    df: DataFrame,
    size: ColumnOrName,
    group_key: ColumnOrName,
    order_by: Sequence[ColumnOrName],
    *,
    capacity: int | None = None,
    shards: int | None = None,
) -> DataFrame:
    """Add ``shard`` and ``slot`` (position in the shard) columns, both zero-based and contiguous.

    Rows with the same ``group_key``, including null, share a shard and get consecutive slots sorted
    by ``order_by``; ties still get distinct slots. A null or negative size counts as 0. All columns
    are preserved, except that existing ``shard`` or ``slot`` columns are replaced. Empty input
    produces no shards.

    Pass either ``capacity``, to use as few shards of that size as best fit finds, or ``shards``, to
    balance rows across that many shards. A group larger than the capacity, or than an even share,
    gets a dedicated shard.
    """
    if (capacity is None) == (shards is None) or (
        shards if capacity is None else capacity
    ) < 1:
        raise ValueError(
            "give either a positive capacity or a positive number of shards"
        )
    # Materialize so that row ids stay stable across task retries.
    indexed_df = materialize(
        df.select(
            pack_row(),
            monotonically_increasing_id().alias("row"),
            greatest(as_column(size).cast("bigint"), lit(0)).alias("size"),
            as_column(group_key).alias("group"),
            struct(*map(as_column, order_by)).alias("order"),
        )
    )
    metadata_df = materialize(indexed_df.drop("carried"))
    groups_df = materialize(
        metadata_df.groupBy("group").agg(
            F.sum("size").alias("group_size"), count("*").alias("members")
        )
    )
    assigned_df = join_key_stats(
        metadata_df, _place(groups_df, capacity, shards), ["group"], size="members"
    )
    slots_df = _with_row_number(assigned_df, "shard", ["group", "order", "row"], "slot")
    joined_df = indexed_df.select("row", "carried").join(
        slots_df.select("row", "shard", "slot"), "row"
    )
    return unpack_row(joined_df, ["shard", "slot"])


def write_shards(sharded_df: DataFrame, folder: str) -> None:
    """Write sharded rows as Parquet, with one ``shard=<n>`` partition directory per shard.

    A large shard is written by several tasks. Reading its files in name order returns the rows in
    slot order. Empty input creates no partition directories.
    """
    sorted_df = sharded_df.repartitionByRange("shard", "slot").sortWithinPartitions(
        "shard", "slot"
    )
    write_table(sorted_df, folder, split_by="shard")


def _place(groups_df: DataFrame, capacity: int | None, shards: int | None) -> DataFrame:
    histogram = sorted(
        map(tuple, groups_df.groupBy("group_size").count().collect()), reverse=True
    )
    plan = list(
        best_fit_decreasing(
            histogram, capacity or compute_balanced_capacity(histogram, shards), shards
        )
    )
    names = ("group_size", "first", "last", "shard")
    columns = [
        pa.array((rank_range[i] for rank_range in plan), pa.int64())
        for i in range(len(names))
    ]
    plan_df = groups_df.sparkSession.createDataFrame(pa.table(columns, names=names))

    def to_bucket(rank_col: str) -> Column:
        return expr(f"{rank_col} div {_RANKS_PER_BUCKET}")

    plan_df = plan_df.withColumn(
        "bucket", explode(sequence(to_bucket("first"), to_bucket("last")))
    )
    return (
        _with_row_number(groups_df, "group_size", ["group"], "rank")
        .withColumn("bucket", to_bucket("rank"))
        .join(plan_df.hint("shuffle_hash"), ["group_size", "bucket"])
        .where(col("rank").between(col("first"), col("last")))
        .select("group", "members", col("shard").cast("int"))
    )


def _with_row_number(
    df: DataFrame, partition_by: str, order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a zero-based row number per partition key without moving a key's rows to one task."""
    totals_df = with_running_totals(
        df.withColumn("one", lit(1)), [partition_by], order_by, ["one"]
    )
    return totals_df.select(*df.columns, (col("one_through") - 1).alias(output_col))
