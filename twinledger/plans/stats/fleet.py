"""Mismatch breakdowns by customer and fleet segment."""

from itertools import combinations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    col,
    count,
    explode,
    lit,
    struct,
    try_divide,
    when,
)

from twinledger.functions.columns import any_null, pack_columns, total
from twinledger.model import LEFT, MARGINS, STATS_KEY
from twinledger.operators.cells import pack_sides
from twinledger.operators.ordered import top_k_rows, with_rank
from twinledger.operators.pair_counts import count_conflicts
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import count_keys_by_side, stack_sides, union_all
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import materialize, run_concurrently

SEGMENT_ATTRIBUTES = (
    "event_type",
    "engine_family",
    "source_type",
    "customer",
    "region",
)
NUM_WORST_SEGMENTS = 50


def customer_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise results per customer and rank by agreement rate to decide the migration order."""
    columns = (*STATS_KEY, *MARGINS, "customer")
    events = stack_sides(
        *(df.select(*columns) for df in read_aligned_stats(spark, data_dir))
    )
    missing_df, unmatched_left_df = run_concurrently(
        spark,
        lambda: find_missing_rows(events, STATS_KEY),
        lambda: find_missing_rows(events, [*STATS_KEY, *MARGINS], LEFT),
    )
    count_dfs = [
        count_keys_by_side(events, ["customer"]),
        count_keys_by_side(missing_df, ["customer"]).toDF(
            "customer", "only_left", "only_right"
        ),
        unmatched_left_df.groupBy("customer").agg(count("*").alias("unconfirmed")),
    ]
    match_count = total("left_rows") - total("unconfirmed")
    scorecard_df = (
        union_all(count_dfs)
        .groupBy("customer")
        .agg(
            *(
                total(name).alias(name)
                for name in ("left_rows", "right_rows", "only_left", "only_right")
            ),
            match_count.alias("agreeing"),
            (total("unconfirmed") - total("only_left")).alias("differing"),
            try_divide(match_count, total("left_rows") + total("only_right")).alias(
                "agreement"
            ),
        )
    )
    ranked_df = with_rank(materialize(scorecard_df), [], ["agreement"], descending=True)
    rank = when(col("agreement").isNotNull(), col("rank").cast("int"))
    return ranked_df.select(*scorecard_df.columns, rank.alias("place"))


def mismatch_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the one- and two-attribute segments with the most margin mismatches above the expected count."""
    left, right = pack_sides(
        *read_aligned_stats(spark, data_dir),
        STATS_KEY,
        pack_columns(MARGINS),
        carry=SEGMENT_ATTRIBUTES,
    )
    conflict_counts = materialize(
        count_conflicts(left, right, STATS_KEY, len(MARGINS), SEGMENT_ATTRIBUTES)
    )
    agg_exprs = [
        total("pairs").alias("pairs"),
        total("disagreeing").alias("disagreeing"),
    ]
    totals = conflict_counts.agg(*agg_exprs).first()

    grouping_sets = [
        *combinations(SEGMENT_ATTRIBUTES, 1),
        *combinations(SEGMENT_ATTRIBUTES, 2),
    ]
    exploded_df = conflict_counts.withColumn(
        "segment", explode(array(*map(_segment, grouping_sets)))
    )
    segments_df = (
        exploded_df.dropna(subset="segment").groupBy("segment").agg(*agg_exprs)
    )

    # Scaling the excess by the total pair count keeps it an integer, so ordering and ties are exact.
    pair_count, mismatch_count = (
        col(name).cast("decimal(19,0)") for name in ("pairs", "disagreeing")
    )
    scaled_excess = mismatch_count * totals.pairs - pair_count * totals.disagreeing
    top_df = top_k_rows(
        segments_df.where(scaled_excess > 0),
        [scaled_excess.desc(), "segment"],
        NUM_WORST_SEGMENTS,
    )
    excess = try_divide(scaled_excess.cast("double"), lit(totals.pairs))
    return top_df.select(
        "place", "segment.*", "pairs", "disagreeing", excess.alias("excess")
    )


def _segment(attributes: tuple[str, ...]) -> Column:
    """Build a struct identifying the row's segment for ``attributes``, or null if any of them is null."""
    null_string = lit(None).cast("string")
    padded_pairs = [(lit(name), col(name)) for name in attributes] + [
        (null_string, null_string)
    ]
    fields = []
    for index, (attribute, value) in enumerate(padded_pairs[:2], start=1):
        fields += [attribute.alias(f"attribute_{index}"), value.alias(f"value_{index}")]
    return when(~any_null(attributes), struct(*fields))
