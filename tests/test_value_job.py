"""Tests for the output files of the value job and the other statistics exports."""

from collections import Counter

import pytest

from tests.support import with_read_counter, read_csv_rows, fetch, create_df
from twinledger import InputError, Parameters, run_value_job
from twinledger.plans.repair.margins import merged_margins
from twinledger.plans.stats.events import (
    consolidated_comparison,
    missing_stats_events,
    parameter_comparison,
    shared_date_events,
)
from twinledger.plans.stats.extracts import (
    aligned_extract,
    csv_round_trip,
    typed_stats_load,
)
from twinledger.sources.extracts import open_extracts

LEFT_CSV = """\
,esn,event_date,flight_dttm,fuel,margin,region
0,1,2021-01-01 08:00:00,2020-12-31 23:00:00,9,55,North
1,1,2021-02-01,2021-01-31,9,43.30,"South, far"
2,2,2021-02-01,2021-01-31,9,7,
3,1,2021-03-31,2021-03-30,9,1,North
"""
RIGHT_CSV = """\
,region,esn,event_date,flight_dttm,margin
0,North,1,2021-01-01,2020-12-31,50
1,"South, far",1,2021-02-01,2021-01-31,43.3
2,North,1,2021-03-01,2021-02-28,1
"""
PARAMETERS = Parameters(("margin", "region"), with_difference=("margin",))


@pytest.fixture
def inputs(tmp_path):
    (tmp_path / "left.csv").write_text(LEFT_CSV)
    (tmp_path / "right.csv").write_text(RIGHT_CSV)
    return str(tmp_path / "left.csv"), str(tmp_path / "right.csv")


@pytest.fixture(scope="module")
def common(schemas):
    right_columns = set(schemas["stats_right"].names) - {"row_index"}
    return [name for name in schemas["stats_left"].names if name in right_columns]


def read_output_values(output_dir):
    return sorted(tuple(row.values()) for row in read_csv_rows(output_dir))


def test_all_results_are_written(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    summary_df = run_value_job(spark, *inputs, str(output_dir), PARAMETERS)

    assert [row.total for row in sorted(summary_df.collect())] == [
        4,
        3,
        3,
        2,
        1,
        3,
        0,
        1,
        2,
    ]
    assert len(read_csv_rows(output_dir / "summary")) == 9
    assert read_output_values(output_dir / "parameters" / "parameter=margin") == [
        ("1", "2021-01-01", "55", "50", "Not Matched", "10.0", "percent"),
        ("1", "2021-02-01", "43.30", "43.3", "Not Matched", "0.0", "percent"),
        ("2", "2021-02-01", "7", "", "Not Matched", "7.0", "left_only"),
    ]
    assert read_output_values(output_dir / "only_right") == [
        ("1", "2021-03-01", "2021-02-28", "1", "North")
    ]
    assert len(read_csv_rows(output_dir / "only_left")) == 2
    assert read_output_values(output_dir / "date_gaps") == [
        ("1", "2021-03-31", "2021-03-01", "30"),
        ("2", "2021-02-01", "", ""),
    ]
    first_row = min(
        read_csv_rows(output_dir / "compared"), key=lambda row: row["event_date"]
    )
    assert (
        first_row["flight_dttm_left"] == first_row["flight_dttm_right"] == "2020-12-31"
    )
    assert list(first_row)[-3:] == [
        "margin_comparison",
        "margin_difference",
        "region_comparison",
    ]
    assert len(first_row) == 2 + 2 * 3 + 3


def test_rerun_removes_stale_parameter_partitions(spark, inputs, tmp_path):
    output_dir = tmp_path / "out"
    run_value_job(spark, *inputs, str(output_dir), Parameters(("region",)))
    (partition_dir,) = (output_dir / "parameters").glob("parameter=*")
    assert partition_dir.name == "parameter=region"
    assert "difference" not in read_csv_rows(partition_dir)[0]

    schema = "esn string, event_date string, flight_dttm string, region string"
    run_value_job(
        spark,
        inputs[0],
        create_df(spark, schema, []),
        str(output_dir),
        Parameters(("region",)),
    )
    assert not list((output_dir / "parameters").glob("parameter=*"))


def test_extracts_are_scanned_three_times(spark, inputs, tmp_path):
    instrumented_dfs, rows_read = with_read_counter(*open_extracts(spark, *inputs, []))
    run_value_job(spark, *instrumented_dfs, str(tmp_path / "out"), PARAMETERS)
    assert rows_read.value == 3 * (4 + 3)


def test_parameter_names_do_not_collide_with_internal_columns(spark, inputs, tmp_path):
    rename_map = {"margin": "side", "region": "_day"}
    extracts = [
        df.withColumnsRenamed(rename_map) for df in open_extracts(spark, *inputs, [])
    ]
    summary_df = run_value_job(
        spark, *extracts, str(tmp_path / "out"), Parameters(("side", "_day"))
    )
    assert [row.total for row in sorted(summary_df.collect())] == [
        4,
        3,
        3,
        2,
        1,
        3,
        0,
        1,
        2,
    ]
    (unmatched_row,) = read_csv_rows(tmp_path / "out" / "only_right")
    assert (unmatched_row["side"], unmatched_row["_day"]) == ("1", "North")


def test_long_format_comparison_is_partitioned_by_parameter(
    spark, awkward_dir, tmp_path
):
    rows = parameter_comparison(spark, awkward_dir, str(tmp_path)).collect()
    partitions = {
        path.name: path for path in (tmp_path / "parameters").glob("parameter=*")
    }
    row_counts = {
        name: spark.read.parquet(str(path)).count() for name, path in partitions.items()
    }
    assert row_counts == Counter(f"parameter={row.parameter}" for row in rows)
    assert len(row_counts) == 2


def test_parameter_missing_from_one_input_fails_before_writing(spark, inputs, tmp_path):
    with pytest.raises(InputError, match="the right input lacks fuel"):
        run_value_job(
            spark, *inputs, str(tmp_path / "out"), Parameters(("margin", "fuel"))
        )
    assert not (tmp_path / "out").exists()


def test_csv_export_preserves_all_values(spark, awkward_dir, tmp_path):
    csv_round_trip(spark, awkward_dir, str(tmp_path))
    source_rows = fetch(awkward_dir, "SELECT * EXCLUDE row_index FROM stats_right")
    expected = Counter(tuple(value or "" for value in row) for row in source_rows)
    assert Counter(read_output_values(tmp_path / "stats_right")) == expected


def test_aligned_extracts_are_globally_sorted(
    spark, awkward_dir, tmp_path, many_ranges
):
    sorted_rows = (
        aligned_extract(spark, awkward_dir, str(tmp_path))
        .orderBy("sort_rank")
        .collect()
    )
    for side in ("left", "right"):
        assert len(list((tmp_path / side).glob("*.csv"))) > 1
        output_keys = [
            (row["esn"], row["event_date"]) for row in read_csv_rows(tmp_path / side)
        ]
        assert output_keys == [
            (r.esn or "", r.event_date or "") for r in sorted_rows if r.side == side
        ]


@pytest.mark.parametrize(
    ("query", "prefix"),
    [(missing_stats_events, "only_"), (shared_date_events, ""), (aligned_extract, "")],
)
def test_exports_include_all_rows_and_common_columns(
    spark, awkward_dir, tmp_path, common, query, prefix
):
    row_counts = Counter(
        row.side for row in query(spark, awkward_dir, str(tmp_path)).collect()
    )
    for side in ("left", "right"):
        output_rows = read_csv_rows(tmp_path / f"{prefix}{side}")
        assert (len(output_rows), list(output_rows[0])) == (row_counts[side], common)


def test_consolidated_output_has_left_and_right_columns(
    spark, awkward_dir, tmp_path, common
):
    comparison_df = consolidated_comparison(spark, awkward_dir, str(tmp_path))
    output_rows = read_csv_rows(tmp_path / "compared")
    suffixed_columns = {
        f"{name}_{side}" for name in common[2:] for side in ("left", "right")
    }
    assert (len(output_rows), set(output_rows[0])) == (
        comparison_df.count(),
        suffixed_columns | set(comparison_df.columns),
    )


def test_invalid_rows_are_quarantined_with_raw_values(spark, awkward_dir, tmp_path):
    loaded_df = typed_stats_load(spark, awkward_dir, str(tmp_path))
    typed_df, quarantined_df = (
        spark.read.parquet(str(tmp_path / name)) for name in ("typed", "quarantine")
    )
    assert (tmp_path / "typed" / "side=left").is_dir()
    assert typed_df.count() == loaded_df.where("faulty_columns IS NULL").count()
    assert (
        quarantined_df.where(
            "raw_tk_egthdm_bfr = '1,5' AND faulty_columns LIKE '%_bfr%'"
        ).count()
        > 0
    )


def test_margins_with_invalid_keys_are_quarantined(spark, awkward_dir, tmp_path):
    merged_margins(spark, awkward_dir, str(tmp_path))
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside")).where(
        "side = 'right'"
    )
    invalid_filter = "esn IS NULL OR event_date = '2021-02-30'"
    expected = fetch(awkward_dir, f"FROM stats_right WHERE {invalid_filter}")
    assert quarantined_df.where(invalid_filter).count() == len(expected) > 0
