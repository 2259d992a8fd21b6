"""End-to-end tests for the presence job on a dataset small enough to verify by hand."""

import pytest
from pyspark.sql.functions import lit, raise_error

from tests.support import with_read_counter, read_csv_rows, create_washes_df
from twinledger import InputError, compare_presence, run_presence_job
from twinledger.model import WASH_COLUMNS

LEFT = [
    ("same", "2021-01-01", "RINSE", "RIG", "KV20 - 2"),
    ("recoded", "2021-01-01", "RINSE", "PORTAL"),
    ("shifted", "2021-01-01"),
    ("week", "2021-01-01"),
    ("lost", "2021-01-01"),
    ("lost", "2021-01-01"),
    (None, "2021-01-01"),
]
RIGHT = [
    ("same", "2021-01-01"),
    ("recoded", "2021-01-01"),
    ("shifted", "2021-01-07"),
    ("shifted", "2021-01-13"),
    ("shifted", "2021-01-19"),
    ("week", "2021-01-08"),
    (None, "2021-01-01"),
]


@pytest.fixture
def extracts(spark):
    return create_washes_df(spark, LEFT), create_washes_df(spark, RIGHT)


def get_summary_totals(summary_df):
    return [
        (row.column_name or row.category, row.total)
        for row in sorted(summary_df.collect())
    ]


def read_output_keys(output_dir):
    return sorted(
        (row["esn"], row["wash_date"][-2:]) for row in read_csv_rows(output_dir)
    )


def test_csv_and_table_inputs_produce_summary_and_five_outputs(
    spark, extracts, tmp_path
):
    left_df, right_df = extracts
    left_df.toPandas().to_csv(tmp_path / "left.csv")
    right_df.createOrReplaceTempView("new_washes")
    output_dir = tmp_path / "out"
    summary_df = run_presence_job(
        spark, str(tmp_path / "left.csv"), "new_washes", str(output_dir)
    )

    assert get_summary_totals(summary_df) == [
        ("left_rows", 7),
        ("right_rows", 7),
        ("only_left", 5),
        ("only_right", 5),
        ("total_mismatching", 12),
        ("ESN", 4),
        ("WASH_DATE", 6),
        ("SOURCE_TYPE", 2),
        ("near_date_pairs", 1),
        ("final_only_left", 4),
        ("final_only_right", 3),
    ]
    written_totals = [
        int(row["total"]) for row in read_csv_rows(output_dir / "summary")
    ]
    assert written_totals == [total for _, total in get_summary_totals(summary_df)]
    assert (
        len(read_output_keys(output_dir / "only_left"))
        == len(read_output_keys(output_dir / "only_right"))
        == 5
    )
    assert [esn for esn, _ in read_output_keys(output_dir / "final_only_left")] == [
        "",
        "lost",
        "lost",
        "week",
    ]
    assert read_output_keys(output_dir / "final_only_right") == [
        ("", "01"),
        ("shifted", "19"),
        ("week", "08"),
    ]
    assert tuple(read_csv_rows(output_dir / "only_left")[0]) == WASH_COLUMNS

    # A rerun overwrites all previous output, including partial files from an interrupted run.
    (output_dir / "only_left" / "part-stopped.csv").write_text(
        "esn,wash_date\nhalf,written"
    )
    run_presence_job(spark, right_df, right_df, str(output_dir))
    assert (
        read_output_keys(output_dir / "only_left")
        == read_output_keys(output_dir / "final_only_right")
        == [("", "01")]
    )


def test_as_recorded_reproduces_issued_report_totals(extracts):
    assert get_summary_totals(compare_presence(*extracts, as_recorded=True).summary)[
        4:
    ] == [
        ("total_mismatching", 8),
        ("ESN", 4),
        ("WASH_DATE", 6),
        ("SOURCE_TYPE", -2),
        ("near_date_pairs", 1),
        ("final_only_left", 4),
        ("final_only_right", 1),
    ]


def test_wider_date_tolerance_matches_more_rows(extracts):
    report = compare_presence(*extracts, tolerance_days=8)
    assert {row.esn for row in report.tables["final_only_left"].collect()} == {
        "lost",
        None,
    }


def test_extra_columns_are_preserved_and_compared_when_shared(extracts):
    left_df, right_df = extracts
    left_df = left_df.withColumns({"crew.no": lit("1"), "missing": lit("a hose")})
    report = compare_presence(left_df, right_df.withColumn("crew.no", lit("2")))
    assert ("CREW.NO", 2) in get_summary_totals(report.summary)
    assert report.tables["only_left"].columns == left_df.columns
    assert report.tables["only_right"].columns == [*WASH_COLUMNS, "crew.no"]


def test_compares_and_preserves_wide_schema_with_arbitrary_column_names(extracts):
    columns = [
        "Side",
        "day",
        "forgiven",
        "left_rows",
        "_missing",
        "length",
        "column_0",
        "a `b` (°C)",
    ]
    columns += [f"extra{i}" for i in range(100)]
    left_df, right_df = (
        df.withColumns(dict.fromkeys(columns, lit("x"))) for df in extracts
    )
    report = compare_presence(left_df, right_df.withColumn("extra99", lit("y")))
    assert get_summary_totals(report.summary)[7:-3] == [
        ("SOURCE_TYPE", 2),
        ("EXTRA99", 2),
    ]
    unmatched_df = report.tables["final_only_left"]
    assert unmatched_df.columns == left_df.columns
    assert [set(row[5:]) for row in unmatched_df.collect()] == [{"x"}] * 4


def test_inputs_are_scanned_twice(spark, extracts, tmp_path):
    instrumented_dfs, rows_read = with_read_counter(*extracts)
    run_presence_job(spark, *instrumented_dfs, str(tmp_path))
    assert rows_read.value == 2 * (len(LEFT) + len(RIGHT))


def test_failed_rerun_leaves_no_stale_summary(spark, extracts, tmp_path):
    report = compare_presence(*extracts)
    report.write(str(tmp_path))
    report.tables["only_left"] = spark.range(1).select(
        raise_error("stopped").cast("string")
    )
    with pytest.raises(Exception, match="stopped"):
        report.write(str(tmp_path))
    assert read_csv_rows(tmp_path / "summary") == []


def test_invalid_inputs_are_rejected_before_writing(spark, extracts, tmp_path):
    left_df, right_df = extracts
    for invalid_input, message in [
        (right_df.drop("wash_type", "esn"), "the right input lacks esn, wash_type"),
        (right_df.withColumnRenamed("esn", "ESN"), "the right input lacks esn"),
        (str(tmp_path / "absent.csv"), "no file and no table"),
    ]:
        with pytest.raises(InputError, match=message):
            run_presence_job(spark, left_df, invalid_input, str(tmp_path / "out"))
    assert not list(tmp_path.iterdir())
