"""Reconcile engine-wash history between a legacy system and its replacement using Spark."""

import sys

from pyspark import cloudpickle

from twinledger.errors import ConfigError, InputError
from twinledger.operators.comparison import Parameters
from twinledger.plans.jobs.config import JobConfig
from twinledger.plans.jobs.presence import compare_presence, run_presence_job
from twinledger.plans.jobs.runner import run_config
from twinledger.plans.jobs.values import compare_values, run_value_job
from twinledger.runtime import build_session
from twinledger.sources.csv_files import load_csv
from twinledger.sources.reports import Report

# Pickle the library's functions by value, so it does not need to be installed on executors.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

__all__ = [
    "ConfigError",
    "InputError",
    "JobConfig",
    "Parameters",
    "Report",
    "build_session",
    "compare_presence",
    "compare_values",
    "load_csv",
    "run_config",
    "run_presence_job",
    "run_value_job",
]
