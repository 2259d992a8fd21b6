"""Find similar sets across two tables using MinHash LSH to avoid an all-pairs comparison."""

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_intersect,
    col,
    explode,
    lit,
    md5,
    sequence,
    size,
    sort_array,
    to_json,
    transform,
    xxhash64,
)

from twinledger.model import SIDES
from twinledger.operators.sides import (
    total_row_count,
    is_on_both_sides,
    count_keys_by_side,
    unstack_sides,
)
from twinledger.operators.skew import join_key_stats, skew_join
from twinledger.runtime import materialize, get_shuffle_tasks

# Number of elements per signature. Dates have low cardinality, so sets often share one or two by
# chance, but rarely four.
_SIGNATURE_LENGTH = 4


def find_similar_sets(
    sets_df: DataFrame,
    *,
    min_shared: int,
    min_similarity: float,
    miss_rate: float = 0.002,
) -> DataFrame:
    """Find left/right set pairs that meet the ``shared`` and Jaccard ``similarity`` thresholds.

    ``sets_df`` has ``side``, ``id`` and a sorted array of distinct ``elements``; the result
    identifies pairs by ``left_id`` and ``right_id``. In each band, a set's signature is built from
    its smallest few element hashes. Sets with a common signature are then compared exactly, so
    there are no false positives, and the least similar qualifying pair is missed with probability
    at most ``miss_rate``. Identical sets are deduplicated before comparison.
    """
    eligible_sets = sets_df.where(size("elements") >= min_shared)
    eligible_sets = materialize(
        eligible_sets.withColumn("set", md5(to_json("elements")))
    )
    distinct_sets = eligible_sets.select("side", "set", "elements").distinct()
    distinct_sets = materialize(
        distinct_sets.repartition(get_shuffle_tasks(sets_df.sparkSession), "set")
    )

    signature_length = min(_SIGNATURE_LENGTH, min_shared)
    num_bands = _bands_needed(signature_length, min_shared, min_similarity, miss_rate)
    candidates = _find_lsh_candidates(distinct_sets, signature_length, num_bands)
    for side, df in _split_by_side(distinct_sets, "elements").items():
        candidates = candidates.join(df, f"{side}_set")

    intersection_size = size(array_intersect("left_elements", "right_elements")).cast(
        "bigint"
    )
    union_size = size("left_elements") + size("right_elements") - col("shared")
    similar_pairs = (
        candidates.withColumn("shared", intersection_size)
        .select(
            "left_set",
            "right_set",
            "shared",
            (col("shared") / union_size).alias("similarity"),
        )
        .where((col("shared") >= min_shared) & (col("similarity") >= min_similarity))
    )
    for side, df in _split_by_side(eligible_sets, "id").items():
        similar_pairs = skew_join(materialize(similar_pairs), df, [f"{side}_set"])
    return similar_pairs.select("left_id", "right_id", "shared", "similarity")


def _bands_needed(
    signature_length: int, min_shared: int, min_similarity: float, miss_rate: float
) -> int:
    """Return the number of bands needed to keep the false negative rate within ``miss_rate``.

    Signatures match if the ``signature_length`` smallest hashes of the union are in both sets.
    """
    union_size = min_shared / min_similarity
    match_prob = math.prod(
        (min_shared - k) / (union_size - k) for k in range(signature_length)
    )
    return (
        1
        if match_prob >= 1
        else math.ceil(math.log(miss_rate) / math.log1p(-match_prob))
    )


def _find_lsh_candidates(
    distinct_sets: DataFrame, signature_length: int, num_bands: int
) -> DataFrame:
    hashes = transform("elements", lambda element: xxhash64("band", element))
    signature = xxhash64(F.slice(sort_array(hashes), 1, signature_length)).alias(
        "signature"
    )
    banded_df = distinct_sets.withColumn(
        "band", explode(sequence(lit(1), lit(num_bands)))
    )
    signatures = materialize(banded_df.select("side", "set", signature))

    keys = ["signature"]
    matched_df = join_key_stats(
        signatures,
        count_keys_by_side(signatures, keys),
        keys,
        size=total_row_count(),
        where=is_on_both_sides(),
    )
    left, right = unstack_sides(materialize(matched_df.select(*signatures.columns)))
    pairs = skew_join(
        left.toDF("left_set", *keys), right.toDF("right_set", *keys), keys
    )
    return pairs.select("left_set", "right_set").distinct()


def _split_by_side(sets_df: DataFrame, column: str) -> dict[str, DataFrame]:
    """Split the sets by side, with columns ``<side>_set`` and ``<side>_<column>``."""
    return {
        side: df.select("set", column).toDF(f"{side}_set", f"{side}_{column}")
        for side, df in zip(SIDES, unstack_sides(sets_df))
    }
