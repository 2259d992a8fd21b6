"""Run reconciliation jobs from their configurations."""

import logging
from collections import defaultdict
from collections.abc import Mapping
from functools import partial
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from twinledger.errors import ConfigError, InputError
from twinledger.plans.jobs.config import JobConfig
from twinledger.plans.jobs.presence import run_presence_job
from twinledger.plans.jobs.values import run_value_job
from twinledger.runtime import resolve_output_folder, run_concurrently
from twinledger.sources.extracts import Extract
from twinledger.sources.tables import literal_table, read_extracts, read_table

_log = logging.getLogger(__name__)

_COUNT_COLUMNS = ("left_rows", "right_rows", "only_left", "only_right")
_OUTCOME_SCHEMA = (
    "config_id bigint, status string, job string, left_rows bigint, right_rows bigint, "
    "only_left bigint, only_right bigint, error string"
)


class _JobOutcome(NamedTuple):
    config_id: int
    status: str
    job: str | None = None
    left_rows: int | None = None
    right_rows: int | None = None
    only_left: int | None = None
    only_right: int | None = None
    error: str | None = None


def run_config(
    spark: SparkSession,
    config: JobConfig,
    base_dir: str,
    tables: Mapping[str, DataFrame] | None = None,
) -> DataFrame:
    """Run one configuration, write its outputs under ``base_dir`` and return the job's summary.

    Inputs are looked up in ``tables`` if given, and otherwise read as paths or catalog tables.
    Nothing is written unless both inputs exist and have the required columns.
    """
    left = _resolve_extract(config.left, tables)
    right = _resolve_extract(config.right, tables)
    if config.parameters is None:
        job = partial(run_presence_job, as_recorded=config.as_recorded)
    else:
        job = partial(run_value_job, parameters=config.parameters)
    return job(
        spark,
        left,
        right,
        config.output_dir(base_dir),
        output_names=config.output_names,
    )


def run_configs(
    configs: DataFrame, base_dir: str, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Run every configuration and report its outcome; a failure does not stop the others.

    Configurations run concurrently, but those sharing a top-level output folder run sequentially.
    """
    spark = configs.sparkSession
    outcomes, queues = [], defaultdict(dict)
    # Collect the hand-written config rows because jobs must be submitted from the driver.
    for config_id, config_json in sorted(
        configs.select("config_id", "config_json").collect()
    ):
        try:
            config = JobConfig.from_json(config_json)
        except ConfigError as error:
            outcomes.append(_failed_outcome(config_id, error))
        else:
            queues[config.output_steps[:1]][config_id] = config

    def run_sequentially(queue: Mapping[int, JobConfig]) -> list[_JobOutcome]:
        return [
            _try_run_job(spark, *config_entry, base_dir, tables)
            for config_entry in queue.items()
        ]

    for queue_outcomes in run_concurrently(
        spark, *(partial(run_sequentially, queue) for queue in queues.values())
    ):
        outcomes += queue_outcomes
    return literal_table(spark, _OUTCOME_SCHEMA, sorted(outcomes))


def run_from_config(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Run every stored configuration against the four extracts."""
    configs = read_table(spark, data_dir, "run_configs")
    base_dir = resolve_output_folder(spark, output_dir, "configured-runs")
    return run_configs(configs, base_dir, read_extracts(spark, data_dir))


def _resolve_extract(name: str, tables: Mapping[str, DataFrame] | None) -> Extract:
    if tables is None:
        return name
    if name not in tables:
        raise InputError(f"unknown table {name!r}; the tables are {', '.join(tables)}")
    return tables[name]


def _try_run_job(
    spark: SparkSession,
    config_id: int,
    config: JobConfig,
    base_dir: str,
    tables: Mapping[str, DataFrame],
) -> _JobOutcome:
    try:
        summary = run_config(spark, config, base_dir, tables)
        totals = {row.category: row.total for row in summary.collect()}
    except (ConfigError, InputError) as error:
        return _failed_outcome(config_id, error)
    except Exception as error:
        _log.exception("configuration %s failed while running", config_id)
        return _JobOutcome(
            config_id, "failed", error=f"{type(error).__name__}: {error}"
        )
    return _JobOutcome(
        config_id, "completed", config.job, *(totals[name] for name in _COUNT_COLUMNS)
    )


def _failed_outcome(config_id: int, error: ValueError) -> _JobOutcome:
    _log.warning("configuration %s was refused: %s", config_id, error)
    return _JobOutcome(config_id, "failed", error=str(error))
