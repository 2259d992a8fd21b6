"""Streaming queries produce the expected result with incremental input and restarts."""

import shutil
from concurrent.futures import ThreadPoolExecutor
from datetime import UTC, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from tests.awkward import write_rows
from tests.support import assert_matches_reference_sql, fetch, create_washes_df
from twinledger.model import MARGINS, STATS_KEY
from twinledger.operators import skew
from twinledger.sources.tables import stream_table
from twinledger.streaming.against_extract import (
    FixValidator,
    UnknownWashes,
    stream_fix_verification,
    stream_missing_washes,
)
from twinledger.streaming.deliveries import stream_delivery_tracker
from twinledger.streaming.feed import (
    PresenceStatus,
    stream_daily_balance,
    stream_near_date_pairs,
    stream_presence_status,
)
from twinledger.streaming.overdue import stream_overdue_washes

STREAMED_TABLES = {
    stream_missing_washes: "wash_right",
    stream_fix_verification: "stats_fixes",
    stream_delivery_tracker: "export_files",
    stream_daily_balance: "wash_feed",
    stream_near_date_pairs: "wash_feed",
    stream_presence_status: "wash_feed",
    stream_overdue_washes: "wash_feed",
}


def run_in_three_sittings(spark, query, source_dir, folder):
    """Run the query once per third of the unordered input, replaying the second batch."""
    file_name = f"{STREAMED_TABLES[query]}.parquet"
    landing_dir = folder / "landing"
    output_dir = folder / "output"
    shutil.copytree(source_dir, landing_dir, ignore=shutil.ignore_patterns(file_name))
    (landing_dir / file_name).mkdir()
    table = pq.read_table(Path(source_dir) / file_name)
    for run_index in range(3):
        batch = table.take(list(range(run_index, len(table), 3)))
        pq.write_table(batch, landing_dir / file_name / f"part-{run_index}.parquet")
        result_df = query(spark, str(landing_dir), str(output_dir))
        if run_index == 1:
            # Simulate a crash after the batch is written but before its checkpoint commit.
            for pattern in ("1", ".1.crc"):
                for commit_file in output_dir.glob(f"checkpoints/*/commits/{pattern}"):
                    commit_file.unlink()
    return result_df


@pytest.fixture(scope="module")
def results(spark, awkward_dir, tmp_path_factory):
    folders = {
        query: tmp_path_factory.mktemp(query.__name__) for query in STREAMED_TABLES
    }
    with ThreadPoolExecutor(4) as pool:
        return {
            query: pool.submit(run_in_three_sittings, spark, query, awkward_dir, folder)
            for query, folder in folders.items()
        }


@pytest.mark.parametrize("query", STREAMED_TABLES)
def test_output_is_exactly_once_across_restarts_and_replays(
    results, awkward_dir, query
):
    assert_matches_reference_sql(results[query].result(), query, awkward_dir)


def test_small_batch_prunes_unrelated_month_partitions(spark, schemas, tmp_path):
    washes_df = create_washes_df(
        spark, [("1", f"2021-{month:02}-28") for month in range(1, 13)]
    )
    events_df = washes_df.drop("engine_family").toDF(*STATS_KEY, *MARGINS)
    monitor = UnknownWashes(spark, str(tmp_path / "unknown"), washes_df)
    validator = FixValidator(spark, str(tmp_path / "verdicts"), events_df)
    # Corrupt every partition except February and March, so reading any other month fails.
    other_files = [
        p for p in tmp_path.rglob("*.parquet") if p.parent.name[-2:] not in ("02", "03")
    ]
    assert len(other_files) == 20
    for path in other_files:
        path.write_text("not Parquet")

    days = [f"2021-03-{day:02}" for day in range(1, 11)]
    incoming_rows = [
        {"esn": "1", "wash_date": day, "wash_type": "RINSE"} for day in days
    ]
    write_rows(tmp_path, "wash_right", incoming_rows, schemas["wash_right"])
    unmatched_df = monitor.catch_up(stream_table(spark, str(tmp_path), "wash_right"))
    assert [row.maybe_shifted for row in sorted(unmatched_df.collect())] == [
        True
    ] * 6 + [False] * 4

    fix = {"fix_id": 1, "change_type": "delete", "esn": "1", "event_date": "2021-03-28"}
    write_rows(tmp_path, "stats_fixes", [fix], schemas["stats_fixes"])
    assert (
        validator.catch_up(stream_table(spark, str(tmp_path), "stats_fixes"))
        .first()
        .on_left
    )


def test_invalid_messages_are_quarantined(spark, awkward_dir, tmp_path):
    stream_presence_status(spark, awkward_dir, str(tmp_path))
    quarantined_df = (
        PresenceStatus(spark, str(tmp_path)).quarantined().select("message_id")
    )
    invalid_filter = "esn IS NULL OR wash_date IS NULL OR side NOT IN ('left', 'right')"
    expected = fetch(
        awkward_dir, f"SELECT message_id FROM wash_feed WHERE {invalid_filter}"
    )
    assert sorted(quarantined_df.collect()) == sorted(expected)


def test_messages_are_partially_deduplicated_before_stateful_operator(
    spark, schemas, tmp_path
):
    message = {
        "message_id": 1,
        "sent_at": datetime(2024, 1, 1, tzinfo=UTC),
        "side": "left",
    }
    duplicates = [message | {"esn": "1", "wash_date": "2024-01-01"}] * 50_000
    write_rows(tmp_path, "wash_feed", duplicates, schemas["wash_feed"])
    monitor = PresenceStatus(spark, str(tmp_path / "output"))
    queries = monitor.start(
        stream_table(spark, str(tmp_path), "wash_feed"), availableNow=True
    )
    for query in queries:
        query.awaitTermination()

    operators = {
        state.operatorName: state for state in queries[0].lastProgress.stateOperators
    }
    assert operators["dedupe"].customMetrics["numDroppedDuplicateRows"] < 10
    assert monitor.read().select("left_messages").collect() == [(1,)]


def test_write_parallelism_scales_with_extract_size(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(skew, "TASK_VALUES", 4 * 500, raising=False)
    washes_df = create_washes_df(
        spark, [(str(serial % 20_000), "2021-06-01") for serial in range(21_000)]
    )
    UnknownWashes(spark, str(tmp_path), washes_df)
    row_counts = [
        pq.read_metadata(path).num_rows for path in tmp_path.rglob("*.parquet")
    ]
    assert sum(row_counts) == 20_000 and max(row_counts) < 1_000
