"""Column-level profiling, match rates and mismatch analysis across all common columns."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    count,
    count_distinct,
    explode,
    greatest,
    length,
    lit,
    posexplode,
    sequence,
    size,
    try_divide,
    when,
)

from twinledger.functions.columns import (
    column_name_at,
    pack_columns,
    string_array_literal,
    total,
)
from twinledger.functions.numbers import to_number
from twinledger.functions.verdicts import NULL_TEXT, null_kind
from twinledger.model import STATS_KEY
from twinledger.operators.alignment import common_columns, other_columns
from twinledger.operators.cells import pack_sides, explode_paired_cells
from twinledger.operators.pair_counts import count_mismatch_causes, count_equal_cells
from twinledger.operators.presence import filter_to_shared_dates
from twinledger.operators.sides import count_keys_by_side, stack_sides, union_all
from twinledger.operators.signatures import count_signatures, differs_at
from twinledger.operators.skew import skew_join
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.sources.tables import ensure_min_parallelism, read_stats


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each common column per side: null and distinct counts, numeric range and max length."""
    left, right = read_stats(spark, data_dir)
    columns = common_columns(left, right)
    stacked_df = stack_sides(
        *(df.select(pack_columns(columns).alias("values")) for df in (left, right))
    )
    value_counts = (
        ensure_min_parallelism(stacked_df)
        .select("side", posexplode("values").alias("position", "value"))
        .groupBy("side", "position", "value")
        .agg(count("*").alias("rows"))
        .withColumn("number", to_number("value"))
    )
    positions_df = _column_positions(spark.range(1), columns)
    value = col("value")
    return (
        union_all([value_counts, stack_sides(positions_df, positions_df)])
        .groupBy("side", column_name_at(columns).alias("column_name"))
        .agg(
            total("rows", value.isNull()).alias("nulls"),
            total("rows", value == NULL_TEXT).alias("null_texts"),
            count(value).alias("distinct_values"),
            total("rows", col("number").isNotNull()).alias("numbers"),
            F.min("number").alias("min_number"),
            F.max("number").alias("max_number"),
            F.max(length(value)).alias("max_length"),
        )
    )


def column_match_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count matches and mismatches per common column, using the value comparison job's rules."""
    left, right = read_aligned_stats(spark, data_dir)
    columns = other_columns(left, STATS_KEY)
    left = filter_to_shared_dates(left, right, "event_date")
    match_counts = count_equal_cells(
        *pack_sides(left, right, STATS_KEY, pack_columns(columns)), STATS_KEY
    )

    # As in a left join, a left row is compared once per matching right row, or once against nulls.
    join_fanout = greatest(when(col("esn").isNotNull(), col("right_rows")), lit(1))
    key_counts = count_keys_by_side(
        stack_sides(left.select(*STATS_KEY), right.select(*STATS_KEY)), STATS_KEY
    )
    total_compared_df = key_counts.agg(
        total(col("left_rows") * join_fanout).alias("compared")
    )
    return (
        union_all([match_counts, _column_positions(total_compared_df, columns)])
        .groupBy(column_name_at(columns).alias("column_name"))
        .agg(
            total("pairs").alias("matched"),
            (total("compared") - total("pairs")).alias("not_matched"),
            try_divide(total("pairs"), total("compared")).alias("match_rate"),
        )
    )


def mismatched_cells(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per mismatched value for events present in both systems."""
    left, right, columns = _read_packed_stats(spark, data_dir)
    left_value = col("left_value")
    right_value = col("right_value")
    mismatch_kind = null_kind(left_value, right_value).when(
        left_value != right_value, "different"
    )
    cells_df = explode_paired_cells(skew_join(left, right, STATS_KEY)).select(
        *STATS_KEY,
        column_name_at(columns).alias("column_name"),
        left_value,
        right_value,
        mismatch_kind.alias("kind"),
    )
    return cells_df.dropna(subset="kind")


def mismatch_causes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each column's value pairs by category: match, null, formatting, drift or true mismatch."""
    left, right, columns = _read_packed_stats(spark, data_dir)
    cause_counts = count_mismatch_causes(left, right, STATS_KEY)
    return cause_counts.select(
        column_name_at(columns).alias("column_name"), "cause", "pairs"
    )


def mismatch_signatures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group row pairs by their exact set of mismatched columns to show which differ together."""
    left, right, columns = _read_packed_stats(spark, data_dir)
    mismatched_columns = F.filter(
        string_array_literal(columns), lambda _, position: differs_at(position)
    )
    return (
        count_signatures(left, right, STATS_KEY, len(columns))
        .groupBy("mask")
        .agg(F.sum("pairs").alias("pairs"), count_distinct("esn").alias("engines"))
        .select(
            array_join(mismatched_columns, ",").alias("signature"),
            size(mismatched_columns).alias("column_count"),
            "pairs",
            "engines",
        )
    )


def _read_packed_stats(
    spark: SparkSession, data_dir: str
) -> tuple[DataFrame, DataFrame, list[str]]:
    left, right = read_aligned_stats(spark, data_dir)
    columns = other_columns(left, STATS_KEY)
    return *pack_sides(left, right, STATS_KEY, pack_columns(columns)), columns


def _column_positions(single_row_df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Generate one row per column position so that columns without values still appear in the output."""
    return single_row_df.withColumn(
        "position", explode(sequence(lit(0), lit(len(columns) - 1)))
    )
