"""Tests for matching and hop counts along chains of nearby dates, against naive implementations."""

import random
from collections import Counter, defaultdict
from itertools import accumulate, product

from tests.support import (
    assert_matches_reference_sql,
    fetch,
    create_df,
    collect_row_counts,
    rows_per_task,
    parse_date_or_none,
)
from twinledger.operators import skew
from twinledger.operators.chains import match_one_to_one, count_hops_from_left
from twinledger.operators.tolerance import Tolerance
from twinledger.plans.plain_sql import get_plain_sql
from twinledger.plans.washes.date_shifts import one_to_one_matching, wash_clusters
from twinledger.plans.washes.missing import missing_washes

WEEK_TOLERANCE = Tolerance(("series",), "date")


def generate_calendars():
    """Generate left and right days per series: two long chains and random series of varying density."""
    rng = random.Random(1)
    series = [
        ({0}, set(range(3, 6_000, 4))),
        (set(range(0, 900, 4)), set(range(2, 900, 4))),
    ]
    for max_gap, left_fraction in product((2, 4, 7, 12), (0.02, 0.1, 0.5)):
        days = set(accumulate(rng.randint(1, max_gap) for _ in range(200)))
        left = {day - 300 for day in days if rng.random() < left_fraction}
        series.append((left, {day - 300 for day in days} - left))
    return series


def create_calendar_df(spark, series):
    rows = [
        (series_id, day, int(day in left), int(day in right))
        for series_id, (left, right) in enumerate(series)
        for day in left | right
    ]
    return create_df(
        spark, "series int, day int, left_rows bigint, right_rows bigint", rows
    )


def match_greedily(left, right):
    matches = {}
    for gap, a, b in sorted((abs(a - b), a, b) for a in left for b in right):
        if gap < WEEK_TOLERANCE.days and a not in matches and b not in matches:
            matches |= {a: b, b: a}
    return matches


def test_one_to_one_matching_equals_greedy_reference(spark):
    expected = Counter()
    for series_id, (left, right) in enumerate(generate_calendars()):
        matches = match_greedily(left, right)
        expected.update((series_id, day, matches.get(day)) for day in left | right)
    matched_df = match_one_to_one(
        create_calendar_df(spark, generate_calendars()), WEEK_TOLERANCE
    )
    assert (
        collect_row_counts(matched_df.select("series", "day", "partner_day"))
        == expected
    )


def test_hop_counts_match_breadth_first_search(spark):
    expected = Counter()
    for series_id, (frontier, unvisited) in enumerate(generate_calendars()):
        hops = 0
        while frontier:
            hops += 1
            frontier = unvisited & {
                day + gap for day in frontier for gap in range(-6, 7)
            }
            unvisited = unvisited - frontier
            expected.update((series_id, day, hops) for day in frontier)
        expected.update((series_id, day, None) for day in unvisited)
    assert (
        collect_row_counts(
            count_hops_from_left(
                create_calendar_df(spark, generate_calendars()), WEEK_TOLERANCE
            )
        )
        == expected
    )


def test_each_missing_wash_appears_once_as_matched_or_unmatched(spark, awkward_dir):
    series = defaultdict(lambda: {"left": set(), "right": set()})
    for side, esn, date_text, wash_type, *_ in fetch(
        awkward_dir, get_plain_sql(missing_washes)
    ):
        if None not in (esn, wash_type, parse_date_or_none(date_text)):
            series[esn, wash_type][side].add(parse_date_or_none(date_text).toordinal())
    expected = set()
    for key, days_by_side in series.items():
        matches = match_greedily(**days_by_side)
        expected |= {(*key, day, matches.get(day)) for day in days_by_side["left"]}
        expected |= {(*key, matches.get(day), day) for day in days_by_side["right"]}

    actual = Counter()
    for esn, wash_type, left, right, gap in one_to_one_matching(
        spark, awkward_dir
    ).collect():
        assert gap == ((left - right).days if left and right else None)
        actual[
            esn, wash_type, left and left.toordinal(), right and right.toordinal()
        ] += 1
    assert actual == Counter(expected)


def test_wash_clustering_parallelism_scales_with_input_size(
    spark, typical_dir, monkeypatch
):
    monkeypatch.setattr(skew, "TASK_VALUES", 4 * 2_000, raising=False)
    clusters_df = wash_clusters(spark, typical_dir)
    assert max(rows_per_task(clusters_df)) < 3_000
    assert_matches_reference_sql(clusters_df, wash_clusters, typical_dir)
