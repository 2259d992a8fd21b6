"""Unoptimized reference implementations of the queries in plain DuckDB SQL."""

import inspect
from collections.abc import Callable
from pathlib import Path

from pyspark.sql import DataFrame

_DEFINITIONS_PATH = Path(__file__).with_name("definitions.sql")


def get_plain_sql(query: Callable[..., DataFrame]) -> str | None:
    """Return the query's reference SQL, or None if it has no exact expected result.

    The SQL is a single statement over views named after the input tables.
    """
    sql_path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return (
        with_definitions(sql_path.read_text(encoding="utf-8"))
        if sql_path.exists()
        else None
    )


def with_definitions(statement: str) -> str:
    """Prepend the shared SQL definitions to a statement."""
    return f"{_DEFINITIONS_PATH.read_text(encoding='utf-8')}\nSELECT * FROM (\n{statement})"
