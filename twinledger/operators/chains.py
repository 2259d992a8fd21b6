"""Clustering, transitive matching and one-to-one matching of days within a date tolerance.

These are graph problems, but the nodes are ordered by date, so each needs one shuffle by series and
no iterative joins. All take daily counts per series; see ``tolerance.count_by_series_day``.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_repeat,
    arrays_zip,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    count_if,
    get,
    inline,
    lag,
    lead,
    least,
    lit,
    log2,
    pmod,
    size,
    sort_array,
    struct,
    transform,
    when,
)

from twinledger.model import LEFT, RIGHT
from twinledger.operators.sides import held_by
from twinledger.operators.tolerance import Tolerance


def with_chain_id(days_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Sessionize each series by adding a ``chain`` ID that increments at gaps beyond tolerance."""
    series_window = tolerance.timeline()
    starts_chain = col("day") - lag("day").over(series_window) > tolerance.reach
    flagged_df = days_df.withColumn("breaks", starts_chain)
    return flagged_df.withColumn("chain", count_if("breaks").over(series_window)).drop(
        "breaks"
    )


def count_hops_from_left(days_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Return each right day's minimum hop count to a left day as ``steps``; null if unreachable.

    Hops stay within the tolerance and pass through right days. Window functions resolve one and two
    hops. From any other day, the shortest path takes the longest hop in one direction until it
    reaches a resolved day. Each chain is traversed in a single row, with at most one entry per day.
    """
    tolerance_window = tolerance.neighbourhood()
    series_window = tolerance.timeline()
    max_gap = tolerance.reach
    right_df = days_df.withColumn(
        "paired", F.max(held_by(LEFT)).over(tolerance_window)
    ).where(held_by(RIGHT))
    node = struct(
        "day",
        when(col("paired"), 1)
        .when(F.max("paired").over(tolerance_window), 2)
        .alias("known"),
        (1 - count("*").over(series_window.rangeBetween(-max_gap, 0)))
        .cast("int")
        .alias("back"),
        (count("*").over(series_window.rangeBetween(0, max_gap)) - 1)
        .cast("int")
        .alias("ahead"),
    )
    chains_df = (
        with_chain_id(right_df.withColumn("stop", node), tolerance)
        .groupBy(*tolerance.series, "chain")
        .agg(sort_array(collect_list("stop")).alias("stops"))
        .withColumns(
            {
                direction: _count_directed_hops(col("stops"), direction)
                for direction in ("back", "ahead")
            }
        )
    )
    hops_df = chains_df.select(
        *tolerance.series, inline(arrays_zip("stops", "back", "ahead"))
    )
    return hops_df.select(
        *tolerance.series, "stops.day", least("back", "ahead").alias("steps")
    )


def _count_directed_hops(nodes: Column, direction: str) -> Column:
    """Count each node's hops to a left day in one direction, in log n pointer-doubling passes."""

    def make_pointer(target: Column, hops: Column) -> Column:
        return struct(target.alias("to"), hops.alias("steps"))

    def init_pointer(node: Column, index: Column) -> Column:
        offset = when(node["known"].isNull(), node[direction]).otherwise(0)
        return make_pointer(index + offset, (offset != 0).cast("int"))

    def double_pointers(pointers: Column, _: Column) -> Column:
        def advance_pointer(pointer: Column) -> Column:
            successor = get(pointers, pointer["to"])
            return make_pointer(successor["to"], pointer["steps"] + successor["steps"])

        return transform(pointers, advance_pointer)

    passes = array_repeat(lit(0), ceil(log2(size(nodes))).cast("int"))
    final_pointers = aggregate(passes, transform(nodes, init_pointer), double_pointers)
    return transform(
        final_pointers,
        lambda pointer: get(nodes, pointer["to"])["known"] + pointer["steps"],
    )


def match_one_to_one(days_df: DataFrame, tolerance: Tolerance) -> DataFrame:
    """Greedily match days found on only one side, adding ``partner_day`` (null if unmatched).

    Pairs are accepted by ascending gap, then by date. For a given gap, the unmatched days form runs
    that alternate sides at exactly that distance. Matching by date pairs a run's first day with its
    second, its third with its fourth, and so on. Every gap reuses the same partitioning.
    """
    days_df = days_df.withColumns(
        {"on_left": held_by(LEFT), "partner_day": lit(None).cast("int")}
    )
    days_df = days_df.repartition(*tolerance.series)
    day = col("day")
    is_unmatched = col("partner_day").isNull()
    for gap in range(1, tolerance.days):
        window = Window.partitionBy(*tolerance.series, "lane").orderBy("day")
        continues_run = (day - lag("day").over(window) == gap) & (
            lag("on_left").over(window) != col("on_left")
        )
        run_start = F.max(when(~col("follows"), day)).over(window)
        partner_day = (
            when(~is_unmatched, col("partner_day"))
            .when((day - run_start) % (2 * gap) == gap, day - gap)
            .when(lead("follows").over(window), day + gap)
        )
        days_df = (
            days_df.withColumn("lane", when(is_unmatched, pmod(day, lit(gap))))
            .withColumn("follows", coalesce(continues_run, lit(False)))
            .withColumn("partner_day", partner_day)
        )
    return days_df.drop("on_left", "lane", "follows")
