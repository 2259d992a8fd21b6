"""Tests for checkpointing and concurrent Spark actions."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from twinledger import ConfigError
from twinledger.runtime import (
    CHECKPOINT_SETTING,
    materialize,
    run_concurrently,
    get_shared_folder,
)


def test_materialize_writes_to_configured_checkpoint_dir(spark):
    checkpoint_dir = Path(spark.conf.get(CHECKPOINT_SETTING))
    existing_checkpoints = set(checkpoint_dir.glob("*/rdd-*"))
    df = materialize(spark.range(5))
    assert set(checkpoint_dir.glob("*/rdd-*")) - existing_checkpoints
    assert df.count() == 5


def test_cluster_requires_configured_checkpoint_dir():
    mock_spark = Mock()
    mock_spark.conf.get.return_value = (
        mock_spark.sparkContext.getCheckpointDir.return_value
    ) = None
    mock_spark.sparkContext.master = "yarn"
    with pytest.raises(ConfigError, match=CHECKPOINT_SETTING):
        get_shared_folder(mock_spark)


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: counts.append(spark.range(3).count())
        )
    assert counts == [3]


def test_size_estimates_stay_bounded_across_iterative_joins(spark):
    df = spark.range(3)
    for _ in range(6):
        df = materialize(df.join(df, "id").join(df, "id"))
    assert df._jdf.queryExecution().analyzed().stats().sizeInBytes() < 2**63
    assert sorted(df.collect()) == [(0,), (1,), (2,)]
