"""Accuracy tests comparing estimates, samples and similarity searches with exact results."""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta
from fractions import Fraction
from itertools import product
from statistics import mean

import pytest

from tests.awkward import write_rows
from tests.support import connect, fetch, collect_row_counts, parse_date_or_none
from twinledger.model import SIDES
from twinledger.operators.skew import TILE_ROWS
from twinledger.plans.estimates.margins import approx_drift_quantiles
from twinledger.plans.plain_sql import with_definitions
from twinledger.plans.stats.drift import drift_calibration
from twinledger.plans.washes.serials import renumbered_engines


def washes(data_dir):
    return [fetch(data_dir, f"FROM wash_{side}") for side in SIDES]


def key_counts(data_dir):
    return [
        Counter(row[:2] for row in rows if None not in row[:2])
        for rows in washes(data_dir)
    ]


def similar_engines(data_dir):
    left, right = histories = defaultdict(set), defaultdict(set)
    for dates_by_esn, rows in zip(histories, washes(data_dir)):
        for esn, raw_date, *_ in rows:
            dates_by_esn[esn] |= {parse_date_or_none(raw_date)} - {None}
    return {
        (a, b, overlap, overlap / len(left[a] | right[b]))
        for a in left.keys() - right.keys() - {None}
        for b in right.keys() - left.keys() - {None}
        if (overlap := len(left[a] & right[b])) >= 5
        and 2 * overlap >= len(left[a] | right[b])
    }


def test_quantile_rank_error_is_within_half_percent(spark, any_dir, either_route):
    exact_sql = """
        SELECT column_name, list_sort(list(abs(x - y) / abs(y) * 100)) FROM paired_cells
        WHERE starts_with(column_name, 'tk_egthdm_') AND x IS NOT NULL AND y <> 0 GROUP BY ALL
    """
    pct_diffs = dict(fetch(any_dir, with_definitions(exact_sql)))
    actual = approx_drift_quantiles(spark, any_dir).collect()
    assert sorted(row[:2] for row in actual) == sorted(
        (k, len(v)) for k, v in pct_diffs.items()
    )
    for name, count, *quantiles in actual:
        for level, quantile in zip((0.5, 0.9, 0.99), quantiles):
            min_rank = max(1, math.floor((level - 0.005) * count))
            max_rank = min(count, math.ceil((level + 0.005) * count))
            assert (
                pct_diffs[name][min_rank - 1]
                <= quantile
                <= pct_diffs[name][max_rank - 1]
            )


def test_unmatched_hot_key_does_not_affect_quantiles(spark, small_dir, tmp_path):
    unmatched_sql = (
        f"SELECT 'x' AS esn, '2020-01-01' AS event_date FROM range({TILE_ROWS + 1})"
    )
    with connect(small_dir) as connection:
        left = connection.sql(f"FROM stats_left UNION ALL BY NAME {unmatched_sql}")
        left.write_parquet(str(tmp_path / "stats_left.parquet"))
        connection.sql("FROM stats_right").write_parquet(
            str(tmp_path / "stats_right.parquet")
        )
    expected = collect_row_counts(approx_drift_quantiles(spark, small_dir))
    assert collect_row_counts(approx_drift_quantiles(spark, str(tmp_path))) == expected


def test_rms_residual_is_accurate_with_extreme_outlier(
    spark, schemas, tmp_path, either_route
):
    rng = random.Random(1)
    sides = [
        [(key, key + rng.gauss(0, 0.5)) for key in range(60) for _ in range(3)]
        + [(-1, 1e9)]
        for _ in SIDES
    ]
    for side, samples in zip(SIDES, sides):
        rows = [
            {"esn": str(k), "event_date": "d", "tk_egthdm_bfr": str(v)}
            for k, v in samples
        ]
        write_rows(tmp_path, f"stats_{side}", rows, schemas[f"stats_{side}"])

    pairs = [(Fraction(x), Fraction(y)) for (a, x), (b, y) in product(*sides) if a == b]
    mean_x, mean_y = map(mean, zip(*pairs))
    centred = [(x - mean_x, y - mean_y) for x, y in pairs]
    slope = sum(x * y for x, y in centred) / sum(x * x for x, _ in centred)
    expected_rms = math.sqrt(mean((y - slope * x) ** 2 for x, y in centred))
    (fit,) = drift_calibration(spark, str(tmp_path)).collect()
    assert fit.rms_residual == pytest.approx(expected_rms, rel=1e-9)


def test_renumbered_engines_match_brute_force_search(spark, any_dir):
    assert collect_row_counts(renumbered_engines(spark, any_dir)) == Counter(
        similar_engines(any_dir)
    )


def test_finds_engines_at_similarity_threshold(spark, schemas, tmp_path, either_route):
    rng = random.Random(1)
    histories = [rng.sample(range(3_000), 10) for _ in range(100)] + [
        list(range(10))
    ] * 4
    for table, day_slice in (("wash_left", slice(0, 8)), ("wash_right", slice(3, 10))):
        rows = [
            {
                "esn": f"{table}-{engine_id}",
                "wash_date": str(date(2014, 1, 1) + timedelta(day)),
            }
            for engine_id, days in enumerate(histories)
            for day in days[day_slice]
        ]
        write_rows(tmp_path, table, rows, schemas[table])
    actual = collect_row_counts(renumbered_engines(spark, str(tmp_path)))
    expected = similar_engines(tmp_path)
    assert actual <= Counter(expected)
    assert len(actual) >= 0.95 * len(expected) > 100
