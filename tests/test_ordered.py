"""Tests that range-partitioned and tiled order statistics match a full sort."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import col

from tests.support import create_df, collect_row_counts
from twinledger.model import LEFT, RIGHT, SIDES
from twinledger.operators.number_pairs import (
    NumberPairs,
    coarse_pairs,
    tile_value_range,
)
from twinledger.operators.ordered import exact_quantiles, with_rank

QUANTILE_LEVELS = {"least": 0.0, "median": 0.5, "p95": 0.95, "most": 1.0}


@pytest.fixture(scope="module")
def hot_key(spark):
    """Return left and right DataFrames for one hot key, plus sorted pairwise percent differences.

    Values are packed into arrays and include ties, zeros and both signs.
    """
    left, right = np.random.default_rng(1).normal(30, 20, (2, 1_500)).round(2)
    left[:200], right[:20] = 43.3, 0.0
    dfs = [
        create_df(
            spark,
            f"key int, {side}_values array<double>",
            [(1, [x]) for x in [*xs, None]],
        )
        for side, xs in zip(SIDES, (left, right))
    ]
    nonzero_right = right[right != 0]
    return *dfs, np.sort(
        np.abs(left[:, None] - nonzero_right) / np.abs(nonzero_right) * 100, axis=None
    )


def test_ranks_continue_across_range_partitions(spark, many_ranges):
    rng = random.Random(1)
    rows = [(rng.choice(["a", "a", "b", None]), rng.randrange(60)) for _ in range(400)]
    expected = [(g, x, 1 + sum(h == g and y > x for h, y in rows)) for g, x in rows]
    ranked_df = with_rank(
        create_df(spark, "g string, x int", rows), ["g"], ["x"], descending=True
    )
    assert collect_row_counts(ranked_df) == Counter(expected)


def test_weighted_quantiles_match_numpy_on_repeated_values(spark, many_ranges):
    rng = random.Random(2)
    groups = {
        "wide": [
            rng.choice([-1, 0, 1]) * 10 ** rng.uniform(-300, 300) for _ in range(200)
        ],
        "narrow": [1 + rng.random() * 1e-6 for _ in range(200)],
        None: [5e-324],
    }
    rows = [
        (group, x, rng.randint(1, 9))
        for group, xs in groups.items()
        for x in [*xs, None]
    ]
    weighted_df = create_df(spark, "g string, x double, w bigint", rows)
    actual = exact_quantiles(
        weighted_df, ["g"], col("x"), col("w"), QUANTILE_LEVELS
    ).collect()
    assert len(actual) == len(groups)
    for group, weight, *quantiles in actual:
        values = [
            x for g, x, w in rows if g == group and x is not None for _ in range(w)
        ]
        assert weight == len(values)
        assert quantiles == pytest.approx(
            np.quantile(values, list(QUANTILE_LEVELS.values())), rel=1e-12
        )


def test_tiled_quantiles_are_exact_without_materializing_all_pairs(hot_key):
    left_df, right_df, pct_diffs = hot_key
    pairs = NumberPairs.of(left_df, right_df, ["key"])
    pct_diff_span = abs(tile_value_range(LEFT) - tile_value_range(RIGHT)).percent_of(
        abs(tile_value_range(RIGHT))
    )
    _, weight, *quantiles = pairs.quantiles(
        ["position"], pct_diff_span, QUANTILE_LEVELS
    ).first()
    assert weight == len(pct_diffs)
    assert quantiles == pytest.approx(
        np.quantile(pct_diffs, list(QUANTILE_LEVELS.values())), rel=1e-12
    )
    assert pairs.tiles.count() < len(pct_diffs) / 100


def test_coarse_pairs_cdf_is_within_error_bound(hot_key):
    left_df, right_df, pct_diffs = hot_key
    steps = 50
    coarse_df = coarse_pairs(left_df, right_df, ["key"], steps)
    x, y, pair_counts = np.array(
        coarse_df.select("left_value", "right_value", "pairs").collect()
    ).T
    assert pair_counts.sum() == len(pct_diffs)
    assert len(pair_counts) <= steps**2
    for threshold in np.quantile(pct_diffs, np.linspace(0, 1, 41)):
        approx_cdf = (
            pair_counts[np.abs(x - y) / np.abs(y) * 100 <= threshold].sum()
            / pair_counts.sum()
        )
        assert abs(approx_cdf - np.mean(pct_diffs <= threshold)) < 2 / steps
