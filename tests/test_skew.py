"""Every join strategy matches a plain join, and hot keys are distributed across tasks."""

import random
from collections import Counter

import pytest
from pyspark.sql.functions import col, lit, nullifzero, spark_partition_id, when

from tests.support import (
    BROADCAST_SETTING,
    as_if_huge,
    create_df,
    get_physical_plan,
    collect_row_counts,
    setting,
)
from twinledger.operators import lookup
from twinledger.operators.bloom import apply_bloom_filter
from twinledger.operators.lookup import LookupTable
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import stack_sides
from twinledger.operators.skew import KeyGroups, join_key_stats, skew_join, repeat_rows


def create_skewed_df(spark, value_col, seed):
    """Create data whose frequent keys, including null, exceed the ``as_if_huge`` hot-key limit."""
    rng = random.Random(seed)
    keys = [None] * 3 + ["hot"] * 8 + [f"own-{seed}"] * 3 + [str(i) for i in range(12)]
    rows = [(rng.choice(keys), rng.randrange(5)) for _ in range(150)]
    return create_df(spark, f"key string, {value_col} int", rows)


def max_partition_share(df):
    """Return the fraction of rows in the largest partition."""
    sizes = [size for _, size in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["inner", "left", "full"])
def test_skew_join_matches_plain_join(spark, how):
    left_df = create_skewed_df(spark, "a", seed=1)
    right_df = create_skewed_df(spark, "b", seed=2)
    expected = collect_row_counts(left_df.join(right_df, "key", how))
    with as_if_huge(spark):
        assert (
            collect_row_counts(skew_join(left_df, right_df, ["key"], how)) == expected
        )


@pytest.mark.parametrize("how", ["inner", "left"])
def test_join_key_stats_adds_aggregates_to_each_row(spark, either_route, how):
    df = create_skewed_df(spark, "a", seed=3)
    counts = Counter(key for key, _ in df.collect())
    expected = [(k, a, counts[k] if counts[k] % 2 else None) for k, a in df.collect()]
    is_odd = col("count") % 2 == 1
    joined_df = join_key_stats(
        df, df.groupBy("key").count(), ["key"], size="count", where=is_odd, how=how
    )
    assert collect_row_counts(joined_df) == Counter(
        row for row in expected if row[2] or how == "left"
    )


def test_missing_hot_key_rows_stay_distributed_across_partitions(spark):
    key = when(col("id") % 3 == 0, -1).otherwise(col("id")).alias("key")
    left_df = spark.range(90_000, numPartitions=8).select(key)
    right_df = spark.range(80_000, numPartitions=8).toDF("key")
    with as_if_huge(spark):
        missing_df = find_missing_rows(stack_sides(left_df, right_df), ["key"])
        assert max_partition_share(missing_df.where("key = -1")) < 0.2
        assert missing_df.count() == 30_000 + 6_667 + 26_667


def test_skew_join_distributes_hot_key_across_partitions(spark):
    left_df, right_df = (
        spark.range(1_000).toDF(name).withColumn("key", lit(1)) for name in "ab"
    )
    joined_df = skew_join(left_df, right_df, ["key"])
    assert max_partition_share(joined_df) < 0.3
    assert joined_df.count() == joined_df.distinct().count() == 1_000_000


def test_repeat_rows_is_exact_for_large_counts(spark):
    counts_df = create_df(
        spark, "key string, times bigint", [("a", 1), ("b", 40_000), (None, 100_001)]
    )
    assert collect_row_counts(
        repeat_rows(counts_df, "times").groupBy("key").count()
    ) == collect_row_counts(counts_df)


@pytest.mark.parametrize(
    ("threshold", "hash_bytes", "joins"),
    [
        ("1m", 2**20, ["BroadcastHashJoin"]),
        ("10k", 2**20, ["ShuffledHashJoin", "BroadcastHashJoin"]),
        ("100b", 2**20, ["ShuffledHashJoin"]),
        ("-1", 100, ["SortMergeJoin"]),
    ],
    ids=["broadcast", "sieved", "hashed", "sorted"],
)
def test_lookup_selects_join_strategy_by_size(
    spark, monkeypatch, threshold, hash_bytes, joins
):
    monkeypatch.setattr(lookup, "_HASH_JOIN_BYTES", hash_bytes)
    with setting(spark, BROADCAST_SETTING, threshold):
        joined_df = LookupTable(spark.range(0, 9_000, 3), ["id"]).join(
            spark.range(30_000), "inner"
        )
        assert [
            token
            for token in get_physical_plan(joined_df).split()
            if token.endswith("Join")
        ] == joins
        assert sorted(row.id for row in joined_df.collect()) == list(range(0, 9_000, 3))


def test_bloom_filter_has_no_false_negatives_across_key_types(spark):
    key = nullifzero("id")
    df = spark.range(100_000).select(key.alias("key"))
    keys_df = spark.range(5_000).select(key.cast("int").alias("key"))
    retained_keys = {
        row.key for row in apply_bloom_filter(df, keys_df, ["key"], 5_000).collect()
    }
    assert retained_keys >= {None, *range(1, 5_000)}
    assert len(retained_keys) < 5_300


def test_key_groups_split_rows_into_disjoint_hot_and_cold_keys(spark):
    df = create_skewed_df(spark, "a", seed=4)
    with as_if_huge(spark):
        groups = KeyGroups(df, ["key"])
        cold_rows = collect_row_counts(groups.cold)
        hot_rows = collect_row_counts(groups.hot)
    assert cold_rows + hot_rows == collect_row_counts(df)
    assert cold_rows and "hot" in {key for key, _ in hot_rows}
    assert {key for key, _ in cold_rows}.isdisjoint(key for key, _ in hot_rows)
