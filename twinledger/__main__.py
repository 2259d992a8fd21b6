"""Verify that a new system holds the same engine-wash history as the one it replaces."""

import argparse
import inspect
import logging
import sys
from collections.abc import Sequence
from dataclasses import replace
from pathlib import Path

from twinledger.catalog import QUERIES, SUBJECTS
from twinledger.errors import ConfigError, InputError
from twinledger.plans.jobs.config import JobConfig
from twinledger.plans.jobs.runner import run_config
from twinledger.runtime import build_session
from twinledger.sources.tables import store_table


def main(argv: Sequence[str] | None = None) -> int:
    """Run the CLI and return 0 on success, or 2 if the configuration or inputs are invalid."""
    args = vars(_build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("twinledger").setLevel(logging.INFO)
    try:
        args.pop("command")(**args)
    except (ConfigError, InputError, FileNotFoundError) as error:
        print(f"twinledger: {error}", file=sys.stderr)
        return 2
    return 0


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="twinledger", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    run_parser = subparsers.add_parser(
        "run", help="run the job that a configuration names"
    )
    run_parser.add_argument(
        "config_file", type=Path, help="JSON file with the job's settings"
    )
    run_parser.add_argument(
        "--base-dir", required=True, help="folder that output_path lies in"
    )
    run_parser.add_argument(
        "--as-recorded", action="store_true", help="count as issued reports did"
    )
    run_parser.set_defaults(command=_run)

    query_parser = subparsers.add_parser(
        "query", help="run one query and store its result"
    )
    query_parser.add_argument(
        "name", choices=QUERIES, metavar="name", help="a name shown by 'list'"
    )
    query_parser.add_argument(
        "--data-dir", required=True, help="folder that holds the Parquet tables"
    )
    query_parser.add_argument(
        "--output-dir", required=True, help="folder for results and stored state"
    )
    query_parser.set_defaults(command=_query)

    subparsers.add_parser("list", help="tell what each query does").set_defaults(
        command=_list
    )
    return parser


def _run(config_file: Path, base_dir: str, as_recorded: bool) -> None:
    config = JobConfig.from_json(config_file.read_text(encoding="utf-8-sig"))
    summary_df = run_config(
        build_session(), replace(config, as_recorded=as_recorded), base_dir
    )
    for row in sorted(summary_df.collect()):
        label = f"{row.category} {row.column_name or ''}"
        print(f"{label:<48}{row.total:>16,}")


def _query(name: str, data_dir: str, output_dir: str) -> None:
    query = QUERIES[name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    dir_args = (data_dir, output_dir) if accepts_output_dir else (data_dir,)
    result_path = f"{output_dir}/result"
    result_df = store_table(query(build_session(), *dir_args), result_path)
    print(f"{result_df.count():,} rows written to {result_path}")


def _list() -> None:
    for subject, queries in SUBJECTS.items():
        print(subject)
        for query in queries:
            print(f"  {query.__name__:<29}{inspect.getdoc(query).splitlines()[0]}")


if __name__ == "__main__":
    sys.exit(main())
