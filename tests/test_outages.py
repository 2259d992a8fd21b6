"""Tests for distinguishing source outages from random record loss."""

from datetime import date, timedelta

from tests.support import create_washes_df
from twinledger.model import UNIDENTIFIED_ESN
from twinledger.plans.washes.outages import count_daily_losses, find_outages


def collect_outages(spark, left, right):
    return find_outages(
        count_daily_losses(
            create_washes_df(spark, left), create_washes_df(spark, right)
        )
    ).collect()


def make_daily_washes(source, days, shift=0):
    return [
        (
            f"{source}-{day}-{n}",
            str(date(2021, 1, 1) + timedelta(day + shift)),
            "RINSE",
            source,
        )
        for day in days
        for n in range(5)
    ]


def test_only_sustained_loss_is_flagged_as_outage(spark):
    days = [date(2021, 1, 1) + timedelta(2 * i) for i in range(100)]
    left = [
        (source, str(day), "RINSE", source)
        for day in days
        for source in ("RIG", "PORTAL")
    ]
    missing_keys = {("PORTAL", str(day)) for day in days[40:50]} | {
        ("RIG", str(day)) for day in days[:2]
    }
    right = [row for row in left if row[:2] not in missing_keys]

    (outage,) = collect_outages(spark, left, right)
    assert outage[:5] == ("PORTAL", days[40], days[49], 10, 10)
    assert outage.usual_rate < 0.01


def test_detects_total_source_outage_and_counts_unidentified_washes(spark):
    missing, matched = make_daily_washes("PORTAL", range(300)), make_daily_washes(
        "RIG", range(300)
    )
    missing += [
        (esn, "2021-02-01", "RINSE", "PORTAL") for esn in (None, UNIDENTIFIED_ESN)
    ]
    expected = [("PORTAL", date(2021, 1, 1), date(2021, 10, 27), 1_500, 1_500, 2)]
    assert [
        row[:6] for row in collect_outages(spark, missing + matched, matched)
    ] == expected
    assert [row[:6] for row in collect_outages(spark, missing, [])] == expected


def test_detects_two_long_outages_for_same_source(spark):
    outages = collect_outages(
        spark, make_daily_washes("RIG", range(300)), make_daily_washes("RIG", [100])
    )
    assert sorted(row.missing_washes for row in outages) == [500, 995]


def test_one_day_date_shift_is_not_flagged_as_outage(spark):
    on_time = make_daily_washes("RIG", [*range(100), *range(130, 300)])
    late = make_daily_washes("RIG", range(100, 130), shift=1)
    assert (
        collect_outages(spark, make_daily_washes("RIG", range(300)), on_time + late)
        == []
    )
