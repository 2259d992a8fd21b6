"""Find washes that appear missing only because the systems record their keys differently."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, sort_array, unix_date, when

from twinledger.functions.codes import clean_serial
from twinledger.functions.columns import any_null
from twinledger.functions.dates import iso_date, lenient_date
from twinledger.model import LEFT, RIGHT, WASH_KEY
from twinledger.operators.bloom import apply_bloom_filter
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import (
    total_row_count,
    held_by,
    is_on_both_sides,
    count_keys_by_side,
    stack_sides,
)
from twinledger.operators.similarity import find_similar_sets
from twinledger.operators.skew import with_group_aggregates
from twinledger.runtime import materialize
from twinledger.sources.tables import read_washes

# Minimum overlap in wash history for two serials to be treated as the same engine.
MIN_SHARED_DATES = 5
MIN_SIMILARITY = 0.5


def key_cleanup_matches(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return missing keys that match the other side after normalizing padding and date formats."""
    clean_key_exprs = {
        "clean_esn": clean_serial("esn"),
        "clean_date": lenient_date("wash_date"),
    }
    washes = stack_sides(*read_washes(spark, data_dir)).withColumns(clean_key_exprs)

    # If two forms of a key differ, at least one is dirty. Dirty keys are rare, so prefilter on them.
    is_dirty = (col("clean_esn") != col("esn")) | iso_date("wash_date").isNull()
    candidate_keys = materialize(washes.where(is_dirty).select(*clean_key_exprs))
    candidates = apply_bloom_filter(
        washes, candidate_keys, list(clean_key_exprs), candidate_keys.count()
    )

    key_counts = count_keys_by_side(candidates, [*WASH_KEY, *clean_key_exprs])
    is_resolvable = (
        F.max(held_by(LEFT)) & F.max(held_by(RIGHT)) & F.max(~is_on_both_sides())
    )
    resolvable_keys = with_group_aggregates(
        key_counts,
        list(clean_key_exprs),
        is_resolvable.alias("mends"),
        where=col("mends") & ~any_null(clean_key_exprs),
    )
    return resolvable_keys.where(~is_on_both_sides()).select(
        when(held_by(LEFT), LEFT).otherwise(RIGHT).alias("side"),
        *WASH_KEY,
        *clean_key_exprs,
        total_row_count().alias("missing_rows"),
    )


def renumbered_engines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of left-only and right-only serials that have similar sets of wash dates."""
    washes = stack_sides(*read_washes(spark, data_dir)).dropna(subset="esn")
    # A history holds distinct days, so the date range bounds its size regardless of row count.
    history = sort_array(collect_set(unix_date(iso_date("wash_date"))))
    histories = (
        find_missing_rows(washes, ["esn"])
        .groupBy("side", col("esn").alias("id"))
        .agg(history.alias("elements"))
    )
    pairs = find_similar_sets(
        histories, min_shared=MIN_SHARED_DATES, min_similarity=MIN_SIMILARITY
    )
    return pairs.toDF("left_esn", "right_esn", "shared_dates", "similarity")
