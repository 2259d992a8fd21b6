"""Tests for config parsing, config-driven runs and the CLI."""

import json

import pytest

from tests.support import assert_matches_reference_sql, read_csv_rows, fetch
from twinledger import ConfigError, JobConfig, Parameters
from twinledger import __main__ as command_line
from twinledger.catalog import QUERIES
from twinledger.plans.jobs import runner
from twinledger.plans.jobs.presence import presence_report
from twinledger.plans.jobs.runner import run_from_config
from twinledger.plans.jobs.values import value_report
from twinledger.plans.plain_sql import get_plain_sql

SETTINGS = {
    "module": "mvp2",
    "input": {"left": "old", "right": "new"},
    "output": {"output_path": "margins"},
    "parameters": ["margin"],
    "difference_calculation_parameters": ["margin"],
    "separate_store": "True",
}


def make_config(**overrides):
    return JobConfig.from_json(json.dumps(SETTINGS | overrides))


def test_module_and_separate_store_determine_job_and_parameters():
    assert make_config().parameters == Parameters(
        ("margin",), with_difference=("margin",)
    )
    assert make_config(separate_store="true").parameters == Parameters(("margin",))
    assert make_config(module="MVP1").job == "value"
    assert make_config(module="mvp1", parameters=None).job == "presence"


@pytest.mark.parametrize(
    ("text", "message"),
    [
        ("module = mvp1", "not valid JSON"),
        ("[]", "not a JSON object"),
        (json.dumps(SETTINGS | {"input": {"left": "old"}}), "input.right is missing"),
        (json.dumps(SETTINGS | {"separate_store": None}), "separate_store is missing"),
        (json.dumps(SETTINGS | {"parameters": "margin"}), "must be a list"),
    ],
)
def test_invalid_config_raises_descriptive_error(text, message):
    with pytest.raises(ConfigError, match=message):
        JobConfig.from_json(text)


@pytest.mark.parametrize("path", ["../up", "/root", "a/../../b", "s3a://bucket/x", "."])
def test_output_path_cannot_escape_base_dir(tmp_path, path):
    output_dir = make_config(output={"output_path": path}).output_dir(str(tmp_path))
    assert (tmp_path / output_dir).resolve().is_relative_to(tmp_path)


@pytest.mark.parametrize(
    ("names", "message"),
    [
        (
            {"only_left": "lost.csv", "only_right": "Lost.csv"},
            "only_left and only_right share",
        ),
        ({"compared": "summary"}, "compared and summary share"),
        ({"summary": ""}, "empty name"),
        ({"summary": 7}, "must be a text"),
    ],
)
def test_invalid_output_names_are_rejected_before_writing(
    spark, tmp_path, names, message
):
    with pytest.raises(ConfigError, match=message):
        runner.run_config(
            spark, make_config(output={"output_path": "x", **names}), str(tmp_path)
        )
    assert not list(tmp_path.iterdir())


def test_stored_configs_succeed_or_fail_independently(spark, small_dir, tmp_path):
    results = run_from_config(spark, small_dir, str(tmp_path)).collect()
    json_by_id = dict(fetch(small_dir, "FROM run_configs"))
    assert sorted(result.config_id for result in results) == sorted(json_by_id)
    assert {result.job for result in results} == {"presence", "value", None}

    output_dirs = set()
    for config_id, status, job, *counts, error in results:
        if status == "failed":
            assert error and job is None and counts == [None] * 4
            continue
        expected = fetch(
            small_dir,
            get_plain_sql(presence_report if job == "presence" else value_report),
        )
        totals = {category: total for _, category, _, total in expected}
        assert counts == [
            totals[c] for c in ("left_rows", "right_rows", "only_left", "only_right")
        ]
        assert (status, error) == ("completed", None)
        output_dirs.add(
            tmp_path / JobConfig.from_json(json_by_id[config_id]).output_path
        )
    assert set(tmp_path.iterdir()) == output_dirs
    assert all(read_csv_rows(output_dir / "summary") for output_dir in output_dirs)


def test_edge_case_configs_write_only_under_base_dir(spark, awkward_dir, tmp_path):
    results_df = run_from_config(spark, awkward_dir, str(tmp_path / "base"))
    completed_df = results_df.where("status = 'completed'").select("config_id", "job")
    assert dict(completed_df.collect()) == {0: "presence", 1: "value", 2: "value"}
    assert [path.name for path in tmp_path.iterdir()] == ["base"]


def test_runtime_failure_is_reported(spark, awkward_dir, tmp_path, monkeypatch):
    def fail(*_):
        raise OSError("the disk is full")

    monkeypatch.setattr(runner, "run_config", fail)
    results_df = run_from_config(spark, awkward_dir, str(tmp_path)).where(
        "config_id < 2"
    )
    assert [row.error for row in results_df.collect()] == [
        "OSError: the disk is full"
    ] * 2


def test_cli_run_prints_summary_or_error(spark, tmp_path, capsys, monkeypatch):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    extract_path = tmp_path / "events.csv"
    config_path = tmp_path / "job.json"
    extract_path.write_text(
        "\ufeffesn,event_date,flight_dttm,margin\r\n1,2021-01-01,,5\r\n"
    )
    args = ["run", str(config_path), "--base-dir", str(tmp_path)]

    config_path.write_text(json.dumps(SETTINGS))
    assert command_line.main(args) == 2
    assert "no file and no table is called 'old'" in capsys.readouterr().err

    inputs = {"left": str(extract_path), "right": str(extract_path)}
    config_path.write_text(json.dumps(SETTINGS | {"input": inputs}))
    assert command_line.main(args) == 0
    assert capsys.readouterr().out.splitlines()[-1].split() == [
        "matched",
        "MARGIN",
        "1",
    ]
    assert len(read_csv_rows(tmp_path / "margins" / "compared")) == 1


@pytest.mark.parametrize("name", ["base_family_map", "merged_margins"])
def test_cli_query_writes_result(spark, small_dir, tmp_path, monkeypatch, name):
    monkeypatch.setattr(command_line, "build_session", lambda: spark)
    args = ["query", name, "--output-dir", str(tmp_path), "--data-dir"]
    assert command_line.main([*args, str(tmp_path / "nowhere")]) == 2
    assert command_line.main([*args, small_dir]) == 0
    assert_matches_reference_sql(
        spark.read.parquet(str(tmp_path / "result")), QUERIES[name], small_dir
    )


def test_cli_list_describes_every_query(capsys):
    assert command_line.main(["list"]) == 0
    entries = [
        line.split() for line in capsys.readouterr().out.splitlines() if line[0] == " "
    ]
    assert [name for name, *description in entries if description] == list(QUERIES)
