"""Spark runtime helpers for session setup, shared scratch storage and concurrent actions."""

import atexit
import re
import shutil
import tempfile
import uuid
from collections.abc import Callable, Mapping
from concurrent.futures import ThreadPoolExecutor
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from twinledger.errors import ConfigError

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_CONCURRENT_ACTIONS = 8
_SESSION_DEFAULTS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Use RocksDB because streams keep state for every key seen, which would outgrow the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the library's defaults, which do not affect results."""
    options = {**_SESSION_DEFAULTS, **(settings or {})}
    return SparkSession.builder.appName("twinledger").config(map=options).getOrCreate()


def get_shared_folder(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, which is shared by all executors.

    In local mode only, fall back to a temporary directory that is removed when the process
    exits.
    """
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not sc.master.startswith("local"):
        raise ConfigError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    temp_dir = tempfile.mkdtemp(prefix="twinledger-")
    atexit.register(shutil.rmtree, temp_dir, ignore_errors=True)
    sc.setCheckpointDir(temp_dir)
    return sc.getCheckpointDir()


def new_scratch_folder(spark: SparkSession, prefix: str) -> str:
    """Return a unique path under the shared directory."""
    return (
        f"{get_shared_folder(spark).rstrip('/')}/twinledger/{prefix}-{uuid.uuid4().hex}"
    )


def resolve_output_folder(
    spark: SparkSession, output_dir: str | None, job_name: str
) -> str:
    """Return ``output_dir`` if given, otherwise a unique path under the shared directory."""
    return output_dir or new_scratch_folder(spark, job_name)


def materialize(frame: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``frame`` to the shared directory so that it survives executor loss."""
    spark = frame.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(get_shared_folder(spark))
    return _reset_inflated_size_estimate(frame.checkpoint())


def get_broadcast_threshold(spark: SparkSession) -> int:
    """Return the auto-broadcast join threshold in bytes; negative if it is disabled."""
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    amount, unit = re.fullmatch(r"(-?\d+)([kmgtp]?)b?", setting).groups()
    return int(amount) * 1024 ** ("kmgtp".index(unit) + 1 if unit else 0)


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def get_shuffle_tasks(spark: SparkSession) -> int:
    """Return the task count for a stage that is compute-heavy relative to its input size."""
    return max(get_shuffle_partitions(spark), spark.sparkContext.defaultParallelism)


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently so that stragglers do not leave executors idle.

    Results are returned in input order. Errors are raised only after all actions have finished.
    """
    with ThreadPoolExecutor(max_workers=_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
    return [future.result() for future in futures]


def _reset_inflated_size_estimate(df: DataFrame) -> DataFrame:
    """Reset a checkpointed DataFrame's size estimate to unknown if it exceeds the int64 range.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs. In
    iterative jobs, the digit count grows exponentially until planning runs out of time and memory.
    """
    query_execution = df._jdf.queryExecution()
    spark = df.sparkSession
    if query_execution.analyzed().stats().sizeInBytes() < 2**63:
        return df
    jdf = spark._jsparkSession.internalCreateDataFrame(
        query_execution.toRdd(), df._jdf.schema(), False
    )
    return DataFrame(jdf, spark)
