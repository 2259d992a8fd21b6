"""Test helpers for building small inputs, simulating edge cases and comparing results."""

import csv
import math
from collections import Counter
from collections.abc import Callable, Iterable, Iterator, Sequence
from contextlib import contextmanager
from datetime import date
from pathlib import Path
from unittest.mock import patch

import duckdb
import pyarrow as pa
import pytest
from pyspark import Accumulator
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from twinledger.operators import skew
from twinledger.plans.plain_sql import get_plain_sql
from twinledger.sources.folders import Folder
from twinledger.sources.tables import WASH_SCHEMA

TABLES = (
    "wash_left",
    "wash_right",
    "stats_left",
    "stats_right",
    "export_files",
    "run_configs",
    "wash_feed",
    "stats_fixes",
    "pair_reviews",
)

BROADCAST_SETTING = "spark.sql.autoBroadcastJoinThreshold"

_SPARK_TYPES = {"VARCHAR": "string", "INTEGER": "int"}


@contextmanager
def setting(spark: SparkSession, name: str, value: str) -> Iterator[None]:
    """Temporarily override a session config, resetting it to its default on exit."""
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)


@contextmanager
def as_if_huge(spark: SparkSession) -> Iterator[None]:
    """Force large-table code paths by disabling auto-broadcast and lowering the skew thresholds."""
    limits = {"HOT_KEY_ROWS": 4, "TILE_ROWS": 2, "MAX_HOT_KEYS": 6}
    with setting(spark, BROADCAST_SETTING, "-1"), patch.multiple(skew, **limits):
        yield


@contextmanager
def stopping_before_commit() -> Iterator[None]:
    """Simulate a job failure after its files are written but before the batch is committed."""
    error_type = InterruptedError
    with patch.object(Folder, "mark", side_effect=error_type), pytest.raises(
        error_type
    ):
        yield


def with_read_counter(*dfs: DataFrame) -> tuple[list[DataFrame], Accumulator]:
    """Return instrumented DataFrames and an accumulator that counts the rows read from them."""
    rows_read = dfs[0].sparkSession.sparkContext.accumulator(0)

    def count_rows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows_read.add(batch.num_rows)
            yield batch

    return [df.mapInArrow(count_rows, df.schema) for df in dfs], rows_read


def rows_per_task(df: DataFrame) -> list[int]:
    """Return the row count of each non-empty partition."""
    return [
        row_count for _, row_count in df.groupBy(spark_partition_id()).count().collect()
    ]


@contextmanager
def counting_shuffles(spark: SparkSession) -> Iterator[Counter]:
    """Yield a counter whose ``bytes`` entry is set on exit to the block's shuffle write size."""
    jvm_context = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        jvm_context.listenerBus().waitUntilEmpty()
        return jvm_context.statusStore().executorList(True).head().totalShuffleWrite()

    shuffle_metrics = Counter()
    initial_bytes = get_shuffle_write_bytes()
    yield shuffle_metrics
    shuffle_metrics["bytes"] = get_shuffle_write_bytes() - initial_bytes


def connect(data_dir: str | Path) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with a view for each of the ``TABLES`` present in ``data_dir``."""
    connection = duckdb.connect()
    for name in TABLES:
        path = Path(data_dir) / f"{name}.parquet"
        if path.exists():
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(f"CREATE VIEW {name} AS FROM read_parquet('{files}')")
    return connection


def fetch(data_dir: str | Path, sql: str) -> list[tuple]:
    """Run ``sql`` in DuckDB against the tables in ``data_dir`` and return all rows."""
    with connect(data_dir) as connection:
        return connection.sql(sql).fetchall()


def create_df(spark: SparkSession, schema: str, rows: Iterable[Sequence]) -> DataFrame:
    """Create a DataFrame from ``rows``, using Arrow to avoid starting Python workers."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def create_washes_df(spark: SparkSession, rows: Iterable[Sequence]) -> DataFrame:
    """Create a wash extract DataFrame, filling omitted trailing columns with defaults."""
    defaults = (None, None, "RINSE", "RIG", "KV20")
    return create_df(
        spark, WASH_SCHEMA, [(*row, *defaults[len(row) :]) for row in rows]
    )


def parse_date_or_none(text: str | None) -> date | None:
    """Parse a strict ``yyyy-MM-dd`` date, returning ``None`` if it is missing or invalid."""
    try:
        parsed = date.fromisoformat(text or "")
    except ValueError:
        return None
    return parsed if str(parsed) == text else None


def read_csv_rows(directory: Path) -> list[dict[str, str]]:
    """Read the records of all CSV files in ``directory``, in file order, without Spark."""
    records = []
    for path in sorted(directory.glob("*.csv")):
        with path.open(encoding="utf-8", newline="") as file:
            records += csv.DictReader(file)
    return records


def get_physical_plan(df: DataFrame) -> str:
    """Return the DataFrame's initial physical plan as a string."""
    return df._jdf.queryExecution().executedPlan().toString()


def collect_row_counts(df: DataFrame) -> Counter:
    """Collect the DataFrame's rows into a multiset of tuples."""
    return Counter(map(tuple, df.collect()))


def assert_same_rows(actual: Iterable[Sequence], expected: Iterable[Sequence]) -> None:
    """Assert that the rows are equal as multisets, comparing floats with a 1e-9 tolerance."""
    actual = Counter(map(tuple, actual))
    expected = Counter(map(tuple, expected))
    extra_rows = sorted((actual - expected).elements(), key=_sort_key)
    missing_rows = sorted((expected - actual).elements(), key=_sort_key)
    assert len(extra_rows) == len(
        missing_rows
    ), f"surplus {extra_rows[:3]}, lacking {missing_rows[:3]}"
    for got, wanted in zip(extra_rows, missing_rows):
        assert all(map(_is_close, got, wanted)), f"got {got}, wanted {wanted}"


def assert_matches_reference_sql(
    result_df: DataFrame, query: Callable, data_dir: str | Path
) -> None:
    """Assert that column names, types and rows match the query's reference SQL run in DuckDB."""
    with connect(data_dir) as connection:
        expected = connection.sql(get_plain_sql(query))
        expected_types = [
            _SPARK_TYPES.get(str(dtype), str(dtype).lower()) for dtype in expected.types
        ]
        assert result_df.dtypes == list(zip(expected.columns, expected_types))
        assert_same_rows(result_df.collect(), expected.fetchall())


def _sort_key(row: Sequence) -> tuple:
    non_float_reprs = [repr(value) for value in row if not isinstance(value, float)]
    return non_float_reprs, [value for value in row if isinstance(value, float)]


def _is_close(got: object, wanted: object) -> bool:
    if isinstance(got, float) and isinstance(wanted, float):
        return math.isclose(got, wanted, rel_tol=1e-9, abs_tol=1e-9)
    return got == wanted
