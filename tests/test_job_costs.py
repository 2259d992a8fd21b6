"""Tests that job shuffle volume stays proportional to input size."""

from tests.support import (
    BROADCAST_SETTING,
    counting_shuffles,
    setting,
    create_washes_df,
)
from twinledger import run_presence_job


def test_presence_shuffle_is_stable_when_mismatched_keys_exceed_broadcast_threshold(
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
        with setting(spark, BROADCAST_SETTING, threshold), counting_shuffles(
            spark
        ) as metrics:
            summary_df = run_presence_job(
                spark, left_df, right_df, str(tmp_path / threshold)
            )
        totals = {row.category: row.total for row in summary_df.collect()}
        assert (totals["left_rows"], totals["only_left"]) == (20_000, 2_000)
        shuffle_bytes.append(metrics["bytes"])
    assert shuffle_bytes[1] < 1.1 * shuffle_bytes[0]
