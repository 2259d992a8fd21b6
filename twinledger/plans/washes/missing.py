"""Find washes that exist in only one system and break down where they occur."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, col, count, grouping_id, lit, when, year

from twinledger.functions.codes import base_family
from twinledger.functions.columns import any_null, total
from twinledger.functions.dates import iso_date
from twinledger.model import (
    LEFT,
    RIGHT,
    SIDES,
    STATS_KEY,
    UNIDENTIFIED_ESN,
    WASH_COLUMNS,
    WASH_KEY,
)
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import (
    held_by,
    count_keys_by_side,
    stack_sides,
    union_all,
    is_unmatched,
)
from twinledger.operators.skew import join_key_stats
from twinledger.plans.stats.rules import align_stats
from twinledger.plans.washes.rules import with_base_family
from twinledger.runtime import materialize
from twinledger.sources.tables import read_stats, read_washes


def missing_washes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return washes whose serial and date exist in only one system, identified by ``side``."""
    return find_missing_rows(stack_sides(*read_washes(spark, data_dir)), WASH_KEY)


def row_copy_differences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return full rows whose occurrence counts differ between the systems.

    The presence check misses these because it only requires one row per key on each side.
    """
    left, right = read_washes(spark, data_dir)
    return (
        count_keys_by_side(stack_sides(with_base_family(left), right), WASH_COLUMNS)
        .toDF(*WASH_COLUMNS, "left_copies", "right_copies")
        .withColumn("surplus", col("left_copies") - col("right_copies"))
        .where(col("surplus") != 0)
    )


def presence_breakdown(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and missing washes by family, source and year, with subtotals.

    ``level`` is the number of grouping columns, which distinguishes subtotals from null values.
    """
    washes = stack_sides(*read_washes(spark, data_dir))
    dimensions = ("base_family", "source_type", "wash_year")
    group_exprs = [base_family(), "source_type", year(iso_date("wash_date"))]
    row_counts = count_keys_by_side(washes, group_exprs).toDF(
        *dimensions, "left_rows", "right_rows"
    )
    missing_counts = count_keys_by_side(
        find_missing_rows(washes, WASH_KEY), group_exprs
    ).toDF(*dimensions, "only_left", "only_right")
    counts = materialize(union_all([row_counts, missing_counts]))

    sum_exprs = [
        total(name).alias(name) for name in counts.columns if name not in dimensions
    ]
    level = (len(dimensions) - bit_count(grouping_id())).alias("level")
    subtotals = (
        counts.rollup(*dimensions).agg(level, *sum_exprs).where(col("level") > 0)
    )
    # Unlike a rollup, a global aggregate returns a row even for empty extracts.
    grand_total = counts.agg(lit(0).alias("level"), *sum_exprs)
    return union_all([subtotals, grand_total]).select("level", *counts.columns)


def engine_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each engine's history was migrated completely, partially or not at all."""
    key_counts = count_keys_by_side(
        stack_sides(*read_washes(spark, data_dir)).dropna(subset="esn"), WASH_KEY
    )
    is_missing = is_unmatched(WASH_KEY)
    missing_date = when(is_missing, iso_date("wash_date"))
    engine_stats = key_counts.groupBy("esn").agg(
        *(total(f"{side}_rows").alias(f"{side}_rows") for side in SIDES),
        *(total(f"{side}_rows", is_missing).alias(f"only_{side}") for side in SIDES),
        F.min(missing_date).alias("first_missing"),
        F.max(missing_date).alias("last_missing"),
    )
    status = (
        when(~held_by(RIGHT), "left_only")
        .when(~held_by(LEFT), "right_only")
        .when(col("only_left") + col("only_right") == 0, "complete")
        .otherwise("partial")
    )
    return engine_stats.withColumn("status", status)


def washes_against_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each system's washes with its own statistics to find which stage drops events.

    ``no_stats`` marks a monitored engine's wash that has no statistics; ``no_wash`` is the reverse.
    """
    washes = stack_sides(*read_washes(spark, data_dir)).select(
        "side",
        "esn",
        col("wash_date").alias("event_date"),
        lit(False).alias("is_stats"),
    )
    stats = stack_sides(*align_stats(*read_stats(spark, data_dir))).select(
        "side", *STATS_KEY, lit(True).alias("is_stats"), "shop_visit"
    )
    is_identified = ~any_null(STATS_KEY) & (col("esn") != UNIDENTIFIED_ESN)
    events = union_all([washes, stats]).where(is_identified)

    # Few engines are monitored, so filter out the rest before shuffling by event key.
    engine_stats = events.groupBy("side", "esn").agg(
        count("*").alias("rows"), F.max("is_stats").alias("monitored")
    )
    events = join_key_stats(
        events, engine_stats, ["side", "esn"], size="rows", where=col("monitored")
    )
    is_wash_missing = F.min("is_stats") & F.max(col("shop_visit") == "FALSE")
    finding = when(~F.max("is_stats"), "no_stats").when(is_wash_missing, "no_wash")
    return (
        events.groupBy("side", *STATS_KEY)
        .agg(finding.alias("finding"))
        .dropna(subset="finding")
    )
