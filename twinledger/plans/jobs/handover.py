"""Run both jobs with custom output names and build a manifest of the written outputs."""

import json
from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit

from twinledger.model import MARGINS, SIDES
from twinledger.operators.sides import union_all
from twinledger.plans.jobs.config import PRESENCE_MODULE, VALUE_MODULE, JobConfig
from twinledger.plans.jobs.runner import run_config
from twinledger.runtime import resolve_output_folder, run_concurrently
from twinledger.sources.csv_files import read_csv_output
from twinledger.sources.reports import escaped
from twinledger.sources.tables import read_extracts

_PRESENCE_SETTINGS = {
    "module": PRESENCE_MODULE,
    "input": {side: f"wash_{side}" for side in SIDES},
}
_PRESENCE_LISTINGS = ("only_left", "only_right", "final_only_left", "final_only_right")
_VALUE_SETTINGS = {
    "module": VALUE_MODULE,
    "input": {side: f"stats_{side}" for side in SIDES},
    "parameters": MARGINS,
    "difference_calculation_parameters": MARGINS,
    "separate_store": "True",
}
_VALUE_LISTINGS = ("only_left", "only_right", "compared", "date_gaps")


def count_output_records(
    spark: SparkSession, config: JobConfig, base_dir: str, outputs: Sequence[str]
) -> DataFrame:
    """Read back a completed run's ``outputs``; return each ``setting``, name and record count."""
    output_names = {
        output: escaped(config.output_names.get(output, output)) for output in outputs
    }
    return union_all(
        read_csv_output(spark, f"{config.output_dir(base_dir)}/{name}").select(
            lit(config.job).alias("job"),
            lit(setting).alias("setting"),
            lit(name).alias("output_name"),
            count("*").alias("records"),
        )
        for setting, name in output_names.items()
    )


def named_output_run(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    pattern: str = "q1 {}.csv",
) -> DataFrame:
    """Run both jobs with outputs named using ``pattern``, and return record counts per output."""
    base_dir = resolve_output_folder(spark, output_dir, "handover")
    tables = read_extracts(spark, data_dir)

    def run_job(output_path: str, settings: dict, outputs: Sequence[str]) -> DataFrame:
        output_names = {
            output: pattern.format(output) for output in (*outputs, "summary")
        }
        output_settings = {"output_path": output_path, **output_names}
        config = JobConfig.from_json(
            json.dumps({**settings, "output": output_settings})
        )
        run_config(spark, config, base_dir, tables)
        return count_output_records(spark, config, base_dir, outputs)

    run_presence_job = partial(
        run_job, "presence", _PRESENCE_SETTINGS, _PRESENCE_LISTINGS
    )
    run_value_job = partial(run_job, "values", _VALUE_SETTINGS, _VALUE_LISTINGS)
    return union_all(run_concurrently(spark, run_presence_job, run_value_job))
