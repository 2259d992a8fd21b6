"""Stateful jobs produce the same result regardless of restarts, replays and batching."""

from collections import Counter

import pytest

from tests.support import (
    BROADCAST_SETTING,
    assert_matches_reference_sql,
    counting_shuffles,
    fetch,
    create_df,
    collect_row_counts,
    setting,
    stopping_before_commit,
    create_washes_df,
)
from twinledger.plans.jobs.by_year import YearlyPresenceRun, resumable_presence_by_year
from twinledger.plans.repair.backfill import BackfillTarget, backfill_merge
from twinledger.plans.repair.breaks import BreakHistory, incremental_break_table
from twinledger.plans.repair.fixes import CorrectedMargins, apply_stats_fixes
from twinledger.plans.washes.date_shifts import unresolved_washes
from twinledger.sources import stored
from twinledger.sources.folders import Folder
from twinledger.sources.stored import BatchLog, KeyedTable, TableLayout
from twinledger.sources.tables import read_table, read_washes

SCHEMA = "key string, value int"


def test_batch_log_ignores_uncommitted_and_replayed_batches(spark, tmp_path):
    log = BatchLog(spark, str(tmp_path), rows=TableLayout(SCHEMA, split_by="key"))
    with stopping_before_commit():
        log.append(rows=create_df(spark, SCHEMA, [("half", 0)]))
    assert log.read("rows").isEmpty()

    log.append(rows=create_df(spark, SCHEMA, [("007", 1)]))
    log.append(0, rows=create_df(spark, SCHEMA, [("replayed", 2)]))
    assert collect_row_counts(log.read("rows")) == Counter([("007", 1)])


def test_keyed_table_applies_upserts_and_deletes_across_snapshots(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr(stored, "SNAPSHOT_EVERY", 3)
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"])
    expected = {"a": 0, "b": 0, "c": 0, None: 0}
    table.seed(create_df(spark, SCHEMA, expected.items()))
    for value, (upsert_key, delete_key) in enumerate(
        [("a", "b"), (None, "a"), ("b", "x"), ("a", None)], 1
    ):
        table.merge(
            create_df(spark, SCHEMA, [(upsert_key, value)]),
            create_df(spark, SCHEMA, [(delete_key, 0)]),
        )
        expected[upsert_key] = value
        expected.pop(delete_key, None)
        assert collect_row_counts(table.read()) == Counter(expected.items())
    assert collect_row_counts(
        table.read(only=create_df(spark, SCHEMA, [("b", 0)]))
    ) == Counter([("b", 3)])


def test_keyed_table_reads_and_rewrites_only_affected_partitions(
    spark, tmp_path, monkeypatch
):
    def list_dirs(pattern):
        return sorted(
            str(path.relative_to(tmp_path)) for path in tmp_path.glob(pattern)
        )

    monkeypatch.setattr(stored, "SNAPSHOT_EVERY", 1)
    rows = [("2021-01-05", 0), ("2021-02-05", 0), ("2021-03-05", 0)]
    KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "key").seed(
        create_df(spark, SCHEMA, rows)
    )
    table = KeyedTable(spark, str(tmp_path), SCHEMA, ["key"], "key")
    (input_file,) = table.read(only=create_df(spark, SCHEMA, rows[:1])).inputFiles()
    assert "month=2021-01" in input_file

    table.merge(
        create_df(spark, SCHEMA, []), deletes=create_df(spark, SCHEMA, rows[2:])
    )
    for value in (1, 2, 3):
        table.merge(create_df(spark, SCHEMA, [("2021-01-05", value)]))
    assert collect_row_counts(table.read()) == Counter(
        [("2021-01-05", 3), ("2021-02-05", 0)]
    )
    assert list_dirs("changes/rows/*") == ["changes/rows/batch=4"]
    assert list_dirs("snapshots/rows/batch=[1-9]/month=*") == [
        "snapshots/rows/batch=1/month=2021-03",
        "snapshots/rows/batch=3/month=2021-01",
        "snapshots/rows/batch=4/month=2021-01",
    ]


def test_failure_in_third_period_keeps_first_two_committed(
    spark, tmp_path, monkeypatch
):
    def fail_on_third_period(folder, name):
        if name == "2021":
            raise InterruptedError
        original_mark(folder, name)

    washes_df = create_washes_df(
        spark, [("1", f"{year}-06-01") for year in range(2019, 2023)]
    )
    run = YearlyPresenceRun(washes_df, washes_df, str(tmp_path))
    original_mark = Folder.mark
    monkeypatch.setattr(Folder, "mark", fail_on_third_period)
    with pytest.raises(InterruptedError):
        run.advance()
    assert YearlyPresenceRun(washes_df, washes_df, str(tmp_path)).outstanding() == [
        "2021",
        "2022",
    ]
    assert {row.period for row in run.counts().collect()} == {"2019", "2020"}


def test_yearly_run_skips_completed_periods_and_retries_failed_step(
    spark, awkward_dir, tmp_path
):
    def resume_run():
        return YearlyPresenceRun(*read_washes(spark, awkward_dir), str(tmp_path))

    periods = resume_run().outstanding()
    num_completed = periods.index("2021") + 1
    resume_run().advance(max_periods=num_completed)
    file_mtimes = {
        path: path.stat().st_mtime_ns for path in tmp_path.rglob("*.parquet")
    }
    with stopping_before_commit():
        resume_run().advance(max_periods=1)
    assert resume_run().outstanding() == periods[num_completed:]

    resume_run().advance()
    assert all(path.stat().st_mtime_ns == mtime for path, mtime in file_mtimes.items())
    assert_matches_reference_sql(
        resume_run().counts(), resumable_presence_by_year, awkward_dir
    )
    assert_matches_reference_sql(
        resume_run().unresolved().drop("period"), unresolved_washes, awkward_dir
    )


def test_date_matching_looks_back_two_tolerance_windows_into_previous_year(
    spark, tmp_path
):
    left_df = create_washes_df(spark, [("1", "2021-12-20")])
    right_df = create_washes_df(
        spark, [("1", "2021-12-26"), ("1", "2022-01-01"), ("1", "2022-01-02")]
    )
    run = YearlyPresenceRun(left_df, right_df, str(tmp_path))
    run.advance()
    assert [row.wash_date for row in run.unresolved().collect()] == ["2022-01-02"]


def test_backfill_is_idempotent(spark, awkward_dir, tmp_path):
    left_df, right_df = read_washes(spark, awkward_dir)
    target = BackfillTarget(spark, str(tmp_path))
    target.seed(right_df)
    with stopping_before_commit():
        target.merge(left_df)
    target.merge(left_df)
    assert_matches_reference_sql(
        backfill_merge(spark, awkward_dir, str(tmp_path)), backfill_merge, awkward_dir
    )
    quarantined_df = spark.read.parquet(str(tmp_path / "set_aside"))
    assert collect_row_counts(
        quarantined_df.where("esn IS NULL")
    ) == collect_row_counts(left_df.where("esn IS NULL"))


def test_fix_merge_handles_out_of_order_and_duplicate_batches(
    spark, awkward_dir, tmp_path
):
    fixes_df = read_table(spark, awkward_dir, "stats_fixes")
    newer_df, older_df = (
        fixes_df.where(f"issued_at {op} '2024-03-14'") for op in (">=", "<")
    )
    margins = CorrectedMargins(spark, str(tmp_path))
    margins.seed(read_table(spark, awkward_dir, "stats_right"))
    margins.merge(newer_df)
    with stopping_before_commit():
        margins.merge(older_df)
    for _ in range(2):
        margins.merge(older_df)

    assert_matches_reference_sql(margins.publish(), apply_stats_fixes, awkward_dir)
    invalid_filter = (
        "esn IS NULL OR event_date IS NULL OR change_type NOT IN ('upsert', 'delete')"
    )
    invalid_ids = fetch(
        awkward_dir, f"SELECT DISTINCT fix_id FROM stats_fixes WHERE {invalid_filter}"
    )
    assert collect_row_counts(margins.quarantined().select("fix_id")) == Counter(
        invalid_ids
    )


def test_break_history_merges_out_of_order_batches_without_extracts(
    spark, awkward_dir, tmp_path
):
    feed_df = read_table(spark, awkward_dir, "wash_feed")
    newer_df, older_df = (
        feed_df.where(f"sent_at {op} '2024-03-14'") for op in (">=", "<")
    )
    BreakHistory(spark, str(tmp_path)).seed(*read_washes(spark, awkward_dir))
    history = BreakHistory(spark, str(tmp_path))
    with stopping_before_commit():
        history.merge(older_df)
    for batch_df in (newer_df, older_df, newer_df):
        history.merge(batch_df)
    assert_matches_reference_sql(history.breaks(), incremental_break_table, awkward_dir)


def test_yearly_shuffle_is_stable_when_missing_keys_exceed_broadcast_threshold(
    spark, tmp_path
):
    left_df, right_df = (
        create_washes_df(
            spark,
            [(str(serial), "2021-06-01") for serial in range(start, start + 20_000)],
        )
        for start in (0, 2_000)
    )
    shuffle_bytes = []
    for threshold in ("10m", "1k"):
        run = YearlyPresenceRun(left_df, right_df, str(tmp_path / threshold))
        with setting(spark, BROADCAST_SETTING, threshold), counting_shuffles(
            spark
        ) as metrics:
            run.advance()
        assert [row[2:] for row in run.counts().collect()] == [
            (20_000, 2_000, 2_000)
        ] * 2
        shuffle_bytes.append(metrics["bytes"])
    assert shuffle_bytes[1] < 1.2 * shuffle_bytes[0]
