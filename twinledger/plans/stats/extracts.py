"""Loading, aligning and exporting the statistics extracts."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat_ws,
    lit,
    nullif,
    spark_partition_id,
    trim,
    when,
)

from twinledger.functions.dates import leading_date
from twinledger.functions.numbers import to_number, to_serial
from twinledger.functions.verdicts import NULL_TEXT
from twinledger.model import INDEX_COLUMNS, MARGINS, SIDES, STATS_KEY
from twinledger.operators.alignment import require_columns
from twinledger.operators.ordered import with_rank
from twinledger.operators.sides import stack_sides, union_all
from twinledger.plans.stats.rules import read_aligned_stats
from twinledger.runtime import resolve_output_folder, run_concurrently
from twinledger.sources.csv_files import read_csv_output, write_csv
from twinledger.sources.tables import read_stats, read_table, store_table

# Columns returned in event listings; the output files include all common columns.
EVENT_COLUMNS = (*STATS_KEY, "event_type", "org_key_column", *MARGINS, "flight_dttm")

_FREE_TEXT_COLUMNS = ("operator_name", "country", "shift_cause", "remarks")
_CONVERSIONS = {
    "esn": to_serial,
    "event_date": leading_date,
    "flight_dttm": leading_date,
    **dict.fromkeys(MARGINS, to_number),
}


def with_typed_columns(events: DataFrame) -> DataFrame:
    """Cast the keys, dates and margins of stacked events, keeping the strings as ``raw_<name>``.

    ``faulty_columns`` lists the columns that fail to cast and any null key columns.
    """
    typed_columns, error_exprs = [], []
    for name, convert in _CONVERSIONS.items():
        trimmed = trim(f"raw_{name}")
        typed_columns.append(convert(trimmed).alias(name))
        expects_value = lit(True) if name in STATS_KEY else ~trimmed.isin("", NULL_TEXT)
        error_exprs.append(when(expects_value & col(name).isNull(), name))
    raw_df = events.select(
        "side", *(col(name).alias(f"raw_{name}") for name in _CONVERSIONS)
    )
    invalid_columns = nullif(concat_ws(",", *error_exprs), lit(""))
    return raw_df.select("*", *typed_columns).withColumn(
        "faulty_columns", invalid_columns
    )


def sort_by_key(events: DataFrame) -> DataFrame:
    """Sort events by key across all partitions.

    Range partitioning includes the input partition ID, so a hot key can span several partitions.
    """
    salted_df = events.withColumn("_split", spark_partition_id())
    partitioned_df = salted_df.repartitionByRange(*STATS_KEY, "_split").drop("_split")
    return partitioned_df.sortWithinPartitions(*STATS_KEY)


def csv_round_trip(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the right extract to CSV, including free-text columns, and read it back."""
    events = read_table(spark, data_dir, "stats_right").drop(*INDEX_COLUMNS)
    path = f"{resolve_output_folder(spark, output_dir, 'export')}/stats_right"
    write_csv(events, path)
    exported_df = read_csv_output(spark, path, events.schema)
    return exported_df.select(*STATS_KEY, "event_type", *MARGINS, *_FREE_TEXT_COLUMNS)


def typed_stats_load(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load keys and margins into a typed table, quarantine invalid rows, and return both."""
    left, right = read_stats(spark, data_dir)
    require_columns(left, right, list(_CONVERSIONS))
    events = with_typed_columns(
        stack_sides(left.select(*_CONVERSIONS), right.select(*_CONVERSIONS))
    )
    valid_df = events.where(col("faulty_columns").isNull()).select(
        "side", *_CONVERSIONS
    )
    folder = resolve_output_folder(spark, output_dir, "typed-stats")
    stored_dfs = run_concurrently(
        spark,
        partial(store_table, valid_df, f"{folder}/typed", split_by="side"),
        partial(
            store_table, events.dropna(subset="faulty_columns"), f"{folder}/quarantine"
        ),
    )
    return union_all(stored_dfs).select(*valid_df.columns, "faulty_columns")


def aligned_extract(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write both extracts with the same columns, sorted by key, and return each row's rank."""
    side_dfs = read_aligned_stats(spark, data_dir)
    folder = resolve_output_folder(spark, output_dir, "aligned")
    events = stack_sides(*(df.select(*EVENT_COLUMNS) for df in side_dfs))
    write_tasks = [
        partial(write_csv, sort_by_key(df), f"{folder}/{side}")
        for side, df in zip(SIDES, side_dfs)
    ]
    ranked_df, *_ = run_concurrently(
        spark, partial(with_rank, events, ["side"], STATS_KEY), *write_tasks
    )
    return ranked_df.select("side", col("rank").alias("sort_rank"), *EVENT_COLUMNS)
