"""Tests for the files written by the triage, change set and named output queries."""

from collections import Counter

import pytest

from tests.support import (
    read_csv_rows,
    fetch,
    collect_row_counts,
    stopping_before_commit,
)
from twinledger.plans.jobs.handover import named_output_run
from twinledger.plans.repair.change_set import VersionedStatsTable, stats_change_set
from twinledger.plans.washes.triage import missing_wash_triage
from twinledger.sources.tables import read_table


def test_triage_output_is_partitioned_by_cause_and_matches_summary(
    spark, awkward_dir, tmp_path
):
    counts = collect_row_counts(
        missing_wash_triage(spark, awkward_dir, str(tmp_path)).select("side", "cause")
    )
    partitions = {
        path.name.removeprefix("cause="): path
        for path in tmp_path.glob("washes/cause=*")
    }
    output_rows = [
        (row["side"], cause)
        for cause, path in partitions.items()
        for row in read_csv_rows(path)
    ]
    summary = {
        (r["side"], r["cause"]): int(r["washes"])
        for r in read_csv_rows(tmp_path / "summary")
    }
    assert Counter(output_rows) == summary == counts
    assert len(partitions) == 7


def test_applying_change_set_is_idempotent(spark, awkward_dir, tmp_path):
    stats_change_set(spark, awkward_dir, str(tmp_path))
    table = VersionedStatsTable(
        read_table(spark, awkward_dir, "stats_right"), str(tmp_path / "copy")
    )
    changes_df = spark.read.parquet(str(tmp_path / "changes"))
    expected = collect_row_counts(table.read())
    with stopping_before_commit():
        table.apply(changes_df)
    table.apply(changes_df)
    assert collect_row_counts(table.read()) == expected

    null_key_filter = "esn IS NULL OR event_date IS NULL"
    null_key_rows = Counter(
        fetch(awkward_dir, f"FROM stats_right WHERE {null_key_filter}")
    )
    assert collect_row_counts(table.read().where(null_key_filter)) == null_key_rows
    assert (
        spark.read.parquet(str(tmp_path / "null_keys/side=right")).count()
        == null_key_rows.total()
    )


def test_raises_if_keys_still_differ_after_repair(spark, awkward_dir, monkeypatch):
    monkeypatch.setattr(VersionedStatsTable, "apply", lambda *_: None)
    with pytest.raises(RuntimeError, match="keys still differ"):
        stats_change_set(spark, awkward_dir)


def test_empty_named_outputs_include_header(spark, empty_dir, tmp_path):
    named_output_run(spark, empty_dir, str(tmp_path))
    output_dirs = list(tmp_path.glob("*/q1 *.csv"))
    assert len(output_dirs) == 10
    assert all(
        "," in next(output_dir.glob("*.csv")).read_text() for output_dir in output_dirs
    )
    assert len(read_csv_rows(tmp_path / "values" / "q1 summary.csv")) == 9
