"""Column-level mismatch attribution and code mappings for the wash extracts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count_if, when, zeroifnull

from twinledger.functions.codes import base_family
from twinledger.functions.columns import any_null, column_name_at, pack_columns
from twinledger.model import SIDES, WASH_CODES, WASH_COLUMNS, WASH_KEY
from twinledger.operators.attribution import leave_one_out
from twinledger.operators.cells import explode_paired_cells
from twinledger.operators.sides import on_side, stack_sides
from twinledger.operators.skew import with_group_aggregates
from twinledger.plans.washes.rules import find_wash_mismatches, with_base_family
from twinledger.sources.tables import read_washes


def column_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the additional washes that become unmatched as each column is added to the join key."""
    return (
        find_wash_mismatches(*read_washes(spark, data_dir))
        .attribution()
        .drop("reported")
    )


def first_breaking_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each wash without an exact match and the first column that leaves it with no candidates."""
    return find_wash_mismatches(*read_washes(spark, data_dir)).broken_rows()


def leave_one_out_attribution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report unmatched washes that differ in exactly one column, regardless of column order."""
    left, right = read_washes(spark, data_dir)
    washes = stack_sides(with_base_family(left), right)
    return leave_one_out(washes, WASH_COLUMNS, ignorable=("wash_date", *WASH_CODES))


def base_family_map(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map the old system's family names to base families and count both forms in the new system."""
    left_counts, right_counts = (
        df.groupBy("engine_family").count() for df in read_washes(spark, data_dir)
    )
    return (
        left_counts.select("engine_family", base_family().alias("base_family"), "count")
        .join(right_counts.toDF("engine_family", "raw"), "engine_family", "left")
        .join(right_counts.toDF("base_family", "base"), "base_family", "left")
        .select(
            "engine_family",
            "base_family",
            col("count").alias("left_rows"),
            zeroifnull("raw").alias("right_rows_raw"),
            zeroifnull("base").alias("right_rows_base"),
        )
    )


def code_crosswalk(spark: SparkSession, data_dir: str) -> DataFrame:
    """Map old type, source and family codes to new ones, using keys that occur exactly once per side."""
    washes = stack_sides(*read_washes(spark, data_dir)).where(~any_null(WASH_KEY))

    def codes_if_unique(side: str) -> Column:
        codes = any_value(
            when(on_side(side), pack_columns(WASH_CODES)), ignoreNulls=True
        )
        return when(count_if(on_side(side)) == 1, codes).alias(f"{side}_values")

    pairs_df = washes.groupBy(*WASH_KEY).agg(*map(codes_if_unique, SIDES)).dropna()
    mapping_counts = (
        explode_paired_cells(pairs_df.groupBy("left_values", "right_values").count())
        .groupBy("position", "left_value", "right_value")
        .agg(F.sum("count").alias("pairs"))
    )
    agg_exprs = [F.sum("pairs").alias("all_pairs"), F.max("pairs").alias("most_pairs")]
    return with_group_aggregates(
        mapping_counts, ["position", "left_value"], *agg_exprs
    ).select(
        column_name_at(WASH_CODES).alias("column_name"),
        "left_value",
        "right_value",
        "pairs",
        (col("pairs") / col("all_pairs")).alias("share"),
        (col("pairs") == col("most_pairs")).alias("is_usual"),
    )
