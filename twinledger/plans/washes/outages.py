"""Detect outages: date ranges in which a source's data did not reach the new system."""

import math

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count_if, least, lit, log, when

from twinledger.functions.columns import total
from twinledger.functions.dates import iso_date
from twinledger.model import LEFT, UNIDENTIFIED_ESN
from twinledger.operators.sides import on_side, stack_sides, union_all
from twinledger.plans.washes.rules import classify_missing_washes, unresolved
from twinledger.runtime import materialize
from twinledger.sources.tables import read_washes

# Losses must be a million times more likely under an outage than under the source's baseline rate.
MIN_LOG_LIKELIHOOD_RATIO = math.log(1e6)
# A day with a loss rate above this is a candidate outage day, so it also caps the baseline rate.
_OUTAGE_LOSS_THRESHOLD = 0.5


def count_daily_losses(left: DataFrame, right: DataFrame) -> DataFrame:
    """Count the old system's ``washes`` and ``missing_washes`` per source and valid ``date``.

    Date-shifted washes do not count as missing. Washes with a null or placeholder serial cannot be
    matched reliably, so they are counted separately as ``unidentified_washes``.
    """
    is_identified = coalesce(col("esn") != UNIDENTIFIED_ESN, lit(False))
    classified = classify_missing_washes(stack_sides(left, right).where(is_identified))
    left_only = unresolved(classified).where(on_side(LEFT))
    return (
        union_all(
            [
                left.withColumn("identified", is_identified),
                left_only.withColumn("lost", lit(True)),
            ]
        )
        .groupBy("source_type", iso_date("wash_date").alias("date"))
        .agg(
            count_if("identified").alias("washes"),
            F.count("lost").alias("missing_washes"),
            count_if(~col("identified")).alias("unidentified_washes"),
        )
        .dropna(subset="date")
    )


def find_outages(
    daily_losses: DataFrame, min_evidence: float = MIN_LOG_LIKELIHOOD_RATIO
) -> DataFrame:
    """Find runs of days that each lost most of their washes in ``count_daily_losses`` output.

    Days without washes do not break a run. ``evidence`` is the log-likelihood ratio of the run's
    loss rate against the source's baseline, ``usual_rate``. Filtering on it avoids false positives
    for low-volume or lossy sources. The baseline uses the source's other days, excluding runs too
    extreme for any baseline rate. It is smoothed with one pseudo-observation at the other sources'
    rate, which also acts as the fallback when no days remain.
    """
    wash_count = col("washes")
    missing_count = col("missing_washes")
    runs = materialize(_aggregate_outage_runs(daily_losses))
    is_baseline = ~col("is_out") | (
        _log_likelihood_ratio(lit(_OUTAGE_LOSS_THRESHOLD)) < min_evidence
    )
    total_washes, total_missing = runs.agg(
        total(wash_count, is_baseline), total(missing_count, is_baseline)
    ).first()

    run_washes, run_missing = (
        when(is_baseline, count).otherwise(0) for count in (wash_count, missing_count)
    )
    source_window = Window.partitionBy("source_type")
    source_washes = F.sum(run_washes).over(source_window)
    source_missing = F.sum(run_missing).over(source_window)
    prior_rate = (total_missing - source_missing + _OUTAGE_LOSS_THRESHOLD) / (
        total_washes - source_washes + 1
    )
    baseline_rate = (source_missing - run_missing + prior_rate) / (
        source_washes - run_washes + 1
    )
    return (
        runs.withColumn("usual_rate", least(baseline_rate, lit(_OUTAGE_LOSS_THRESHOLD)))
        .where("is_out")
        .withColumn("evidence", _log_likelihood_ratio(col("usual_rate")))
        .where(col("evidence") >= min_evidence)
        .drop("run", "is_out")
    )


def _aggregate_outage_runs(daily_losses: DataFrame) -> DataFrame:
    """Aggregate each source into one row per ``is_out`` run and one row for its remaining days."""
    wash_count, missing_count, unidentified_count = map(
        col, ("washes", "missing_washes", "unidentified_washes")
    )
    # Each source has one row per day, so the date range bounds the window partition size.
    running_window = Window.partitionBy("source_type").orderBy("date")
    is_outage_day = missing_count > _OUTAGE_LOSS_THRESHOLD * wash_count
    run_id = when(
        is_outage_day, count_if(~is_outage_day & (wash_count > 0)).over(running_window)
    )
    cumulative_unidentified = col("through")
    return (
        daily_losses.withColumns(
            {"run": run_id, "through": F.sum(unidentified_count).over(running_window)}
        )
        .where(wash_count > 0)
        .groupBy("source_type", "run", is_outage_day.alias("is_out"))
        .agg(
            F.min("date").alias("first_date"),
            F.max("date").alias("last_date"),
            F.sum(wash_count).alias("washes"),
            F.sum(missing_count).alias("missing_washes"),
            (
                F.max(cumulative_unidentified)
                - F.min(cumulative_unidentified - unidentified_count)
            ).alias("unidentified_washes"),
        )
    )


def _log_likelihood_ratio(baseline_rate: Column) -> Column:
    wash_count = col("washes")
    missing_count = col("missing_washes")

    def log_ratio_term(count: Column, expected_rate: Column) -> Column:
        return when(
            count > 0, count * log(count / wash_count / expected_rate)
        ).otherwise(0.0)

    return log_ratio_term(missing_count, baseline_rate) + log_ratio_term(
        wash_count - missing_count, 1 - baseline_rate
    )


def source_outages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the date ranges in which a source's washes did not arrive and need a backfill."""
    return find_outages(count_daily_losses(*read_washes(spark, data_dir)))
