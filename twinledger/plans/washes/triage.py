"""Assign one root cause to each missing wash, so that only actual losses need investigation."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, lit, when

from twinledger.functions.codes import clean_serial
from twinledger.functions.columns import any_null
from twinledger.functions.dates import lenient_date
from twinledger.model import WASH_COLUMNS, WASH_KEY
from twinledger.operators.presence import find_missing_rows
from twinledger.operators.sides import (
    total_row_count,
    is_on_both_sides,
    count_keys_by_side,
    side_sums,
    stack_sides,
    union_all,
)
from twinledger.operators.skew import join_key_stats
from twinledger.operators.tolerance import Tolerance, explain_date_shifts
from twinledger.runtime import materialize, resolve_output_folder, run_concurrently
from twinledger.sources.reports import Report
from twinledger.sources.tables import read_washes

_CLEAN_KEY = ("serial", "date")
_CLEAN_TOLERANCE = Tolerance(("serial", "wash_type"), "date")


def triage_missing_washes(washes: DataFrame) -> DataFrame:
    """Find missing rows in stacked washes and label each with the first applicable ``cause``.

    Serials and dates are normalized first. The causes, in order, are: ``unusable_key`` if the
    normalized serial or date is null; ``key_format`` if the other side has the normalized key;
    ``date_shift`` and ``repeat_booking`` for the two date tolerance passes; ``unknown_engine`` and
    ``uncovered_day`` if the serial or date never appears on the other side; and otherwise ``lost``.
    """
    clean_key_exprs = {
        "serial": clean_serial("esn"),
        "date": lenient_date("wash_date").cast("string"),
    }
    has_valid_key = ~any_null(_CLEAN_KEY)
    key_counts, missing = run_concurrently(
        washes.sparkSession,
        partial(
            materialize,
            count_keys_by_side(
                washes.withColumns(clean_key_exprs).where(has_valid_key), _CLEAN_KEY
            ),
        ),
        lambda: materialize(
            find_missing_rows(washes, WASH_KEY).withColumns(clean_key_exprs)
        ),
    )

    def flag_unmatched(df: DataFrame, flag_name: str, *join_keys: str) -> DataFrame:
        counts = key_counts.groupBy(*join_keys).agg(*side_sums())
        joined = join_key_stats(
            df,
            counts,
            join_keys,
            size=total_row_count(),
            where=~is_on_both_sides(),
            how="left",
        )
        return joined.select(
            *df.columns, total_row_count().isNotNull().alias(flag_name)
        )

    flagged = materialize(
        flag_unmatched(missing.where(has_valid_key), "lacks_key", *_CLEAN_KEY)
    )
    unmatched = explain_date_shifts(flagged.where("lacks_key"), _CLEAN_TOLERANCE)
    unmatched = flag_unmatched(
        flag_unmatched(unmatched, "lacks_serial", "serial"), "lacks_date", "date"
    )
    cause = (
        when(col("paired"), "date_shift")
        .when(col("forgiven"), "repeat_booking")
        .when(col("lacks_serial"), "unknown_engine")
        .when(col("lacks_date"), "uncovered_day")
        .otherwise("lost")
    )
    classified_dfs = [
        missing.where(~has_valid_key).withColumn("cause", lit("unusable_key")),
        flagged.where("NOT lacks_key").withColumn("cause", lit("key_format")),
        unmatched.withColumn("cause", cause),
    ]
    return union_all(classified_dfs).select("side", *WASH_COLUMNS, "cause")


def missing_wash_triage(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the triaged washes and write them partitioned by cause, with summary counts."""
    washes = materialize(
        triage_missing_washes(stack_sides(*read_washes(spark, data_dir)))
    )
    summary = washes.groupBy("side", "cause").agg(count("*").alias("washes"))
    report = Report(summary, {"washes": washes}, split_by={"washes": "cause"})
    report.write(resolve_output_folder(spark, output_dir, "triage"))
    return washes
