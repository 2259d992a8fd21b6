"""Tests for column expressions on realistic export values and malformed input."""

import csv
import io
import itertools
from datetime import UTC, date, datetime
from decimal import Decimal

import pytest
from pyspark.sql.functions import col

from tests.awkward import INVALID_NUMBERS, NUMBERS, EDGE_CASE_DATES, TEXTS
from tests.support import create_df, parse_date_or_none
from twinledger.functions import codes, csv_text, dates, numbers, verdicts
from twinledger.functions.spans import Span


def apply_to_texts(spark, function, texts):
    df = create_df(spark, "text string", zip(texts))
    return dict(df.select("text", function(col("text"))).collect())


@pytest.mark.parametrize(
    ("function", "expected"),
    [
        (
            dates.iso_date,
            {
                text: parse_date_or_none(text)
                for text in [*EDGE_CASE_DATES, "2024-02-29"]
            },
        ),
        (
            dates.leading_date,
            {"2021-12-30 08:15": date(2021, 12, 30), "2021-12-3": None},
        ),
        (
            dates.lenient_date,
            {"12/30/2021 x": date(2021, 12, 30), "30/12/2021": None, "": None},
        ),
        (
            dates.year_period,
            {"0999-01-01": "0999", "2021-02-30": "undated", None: "undated"},
        ),
        (dates.month_period, {"2021-12-30 08:15": "2021-12", "2021-13-01": "undated"}),
        (
            numbers.to_number,
            {text: float(text) for text in NUMBERS} | dict.fromkeys(INVALID_NUMBERS),
        ),
        (
            numbers.to_amount,
            {"-0.0000015": Decimal("-0.000002"), "1e12": None, " 1e2 ": 100},
        ),
        (
            numbers.to_serial,
            {"007": 7, "9" * 18: 10**18 - 1, "9" * 19: None, "7.0": None},
        ),
        (
            codes.base_family,
            {"KV20 - 2": "KV20", "-3K": "", "QX7–5": "QX7–5", None: None},
        ),
        (
            codes.clean_serial,
            {" 0070.0 ": "70", "1.0.0": "1.0", "000": None, "10": "10"},
        ),
        (
            codes.clean_serial,
            {"7 ": "7", "": None, ".0": None, "-07": "-07", None: None},
        ),
        (csv_text.header_line, {"\ufeff\r\na,b\r\n1": "a,b", "": "", "\n\n": ""}),
        (
            csv_text.record_lines,
            {"a\r\n\r\n1\n \n2": ["1", " ", "2"], "a\n": [], "": []},
        ),
    ],
    ids=lambda value: getattr(value, "__name__", ""),
)
def test_strings_are_parsed_strictly(spark, function, expected):
    assert apply_to_texts(spark, function, expected) == expected


def test_iso_date_rejects_malformed_dates(spark):
    # Synthetic data: a date with any two characters replaced, dropped or expanded to two digits.
    texts = set()
    for i, j in itertools.combinations(range(10), 2):
        for replacements in itertools.product(
            [*"019-+ T\t\n\0/é٣", "", "11"], repeat=2
        ):
            characters = list("2004-02-29")
            characters[i], characters[j] = replacements
            texts.add("".join(characters))
    assert apply_to_texts(spark, dates.iso_date, texts) == {
        text: parse_date_or_none(text) for text in texts
    }


def test_csv_fields_round_trip(spark):
    values = [text for text in TEXTS if text is not None and "\n" not in text] + [
        '",' * 50_000
    ]
    expected = {}
    for record in itertools.product(values, repeat=2):
        for quoting in (csv.QUOTE_MINIMAL, csv.QUOTE_ALL):
            buffer = io.StringIO()
            csv.writer(buffer, quoting=quoting).writerow(record)
            expected[buffer.getvalue().removesuffix("\r\n")] = list(record)
    assert apply_to_texts(spark, csv_text.fields, expected) == expected


def test_to_utc_date_ignores_session_timezone(spark):
    timestamps = [
        datetime(2024, 3, 1, 23, 59, tzinfo=UTC),
        datetime(1969, 12, 31, 23, tzinfo=UTC),
    ]
    dates_df = create_df(spark, "at timestamp", zip(timestamps)).select(
        dates.to_utc_date("at")
    )
    assert [day for (day,) in dates_df.collect()] == [ts.date() for ts in timestamps]


def test_verdicts_classify_string_pairs(spark):
    expected = [
        ("50", "50", "Matched", 0.0, "percent", "matched"),
        ("43.30", "43.3", "Not Matched", 0.0, "percent", "number_format"),
        ("101", "100", "Not Matched", 1.0, "percent", "small_drift"),
        ("-3", "-2", "Not Matched", -50.0, "percent", "large_drift"),
        ("3", "0", "Not Matched", None, "percent", "large_drift"),
        ("3", None, "Not Matched", 3.0, "left_only", "right_null"),
        (None, "n/a", "Not Matched", None, "right_only", "left_null"),
        (None, None, "Not Matched", None, None, "both_null"),
        ("NULL", "3", "Not Matched", None, "percent", "null_text"),
        ("É ", "é", "Not Matched", None, "percent", "case_or_space"),
        ("1,5", "1.5", "Not Matched", None, "percent", "other_text"),
    ]
    left, right = col("a"), col("b")
    result_df = create_df(
        spark, "a string, b string", [case[:2] for case in expected]
    ).select(
        "*",
        verdicts.match_flag(left == right),
        verdicts.difference(left, right),
        verdicts.difference_kind(left, right),
        verdicts.mismatch_cause(left, right),
    )
    assert list(map(tuple, result_df.collect())) == expected


def test_span_arithmetic_bounds_percent_difference(spark):
    triples = list(
        itertools.combinations_with_replacement([-7.1, -0.3, 0.0, 0.1, 0.3, 52.7], 3)
    )
    cases = [
        (*left, *right)
        for left in triples
        for right in triples
        if right[0] * right[2] > 0
    ]
    left = Span(col("a"), col("c"))
    right = Span(col("d"), col("f"))
    pct_diff = abs(left - right).percent_of(abs(right))
    df = create_df(spark, ", ".join(f"{name} double" for name in "abcdef"), cases)
    for x, y, low, high in df.select("b", "e", pct_diff.low, pct_diff.high).collect():
        assert low <= abs(x - y) / abs(y) * 100 <= high
