"""Supervised models that train on data before 2022 and score data from 2022 onwards."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    date_diff,
    floor,
    greatest,
    least,
    lit,
    year,
)

from twinledger.functions.codes import base_family, clean_serial
from twinledger.functions.dates import iso_date
from twinledger.model import UNIDENTIFIED_ESN, WASH_KEY
from twinledger.operators.classifier import Classifier, Features, category
from twinledger.operators.presence import with_missing_flag
from twinledger.operators.sides import stack_sides
from twinledger.runtime import resolve_output_folder
from twinledger.sources.tables import read_table, read_washes

FIRST_SCORED_YEAR = 2022

# Clip predicted risk so that it is never exactly 0 or 1.
_MIN_RISK = 1e-6


def learned_pair_matcher(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the probability that two records with different dates are the same wash.

    Date shifts vary by source, so a model trained on labelled pairs outperforms a fixed seven-day
    tolerance. The model is saved, then reloaded to score the pairs outside the training period.
    """
    pairs = read_table(spark, data_dir, "pair_reviews")
    is_training = _is_training_period("left_date")
    features = _pair_features()
    model_path = f"{resolve_output_folder(spark, output_dir, 'pair-matcher')}/model"
    training_pairs = pairs.where(is_training).dropna(subset="same_wash")
    Classifier.fit(training_pairs, features, "same_wash").save(spark, model_path)

    model = Classifier.load(spark, model_path)
    base_rate = model.positives / model.examples if model.examples else 0.5
    scored = model.score(
        pairs.where(~is_training), features, "probability", fallback=base_rate
    )
    predicted = col("probability") >= 0.5
    return scored.select("review_id", "probability", predicted.alias("predicted"))


def missing_risk_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the ``risk`` that each recent wash is missing from the new system.

    Features come only from the row itself. ``missing`` is the ground-truth label.
    """
    left, right = read_washes(spark, data_dir)
    left = left.where(
        (col("esn") != UNIDENTIFIED_ESN) & iso_date("wash_date").isNotNull()
    )
    examples = with_missing_flag(
        left.distinct(), WASH_KEY, among=stack_sides(left, right)
    )

    is_training = _is_training_period("wash_date")
    features = _wash_features()
    model = Classifier.fit(examples.where(is_training), features, "missing")
    smoothed_base_rate = (model.positives + 1) / (model.examples + 2)
    scored = model.score(
        examples.where(~is_training), features, "risk", fallback=smoothed_base_rate
    )
    clipped_risk = least(greatest("risk", lit(_MIN_RISK)), lit(1 - _MIN_RISK))
    return scored.withColumn("risk", clipped_risk)


def _is_training_period(date_column: str) -> Column:
    return coalesce(year(iso_date(date_column)) < FIRST_SCORED_YEAR, lit(False))


def _pair_features() -> Features:
    gap_days = date_diff(iso_date("right_date"), iso_date("left_date"))
    same_type = col("left_type") == col("right_type")
    same_source = col("left_source") == col("right_source")
    return {
        "gap": category(gap_days),
        "gap_by_source": category(gap_days, "left_source"),
        "weeks_by_source": category(floor(gap_days / 7), "left_source"),
        "types": category("left_type", "right_type"),
        "sources": category("left_source", "right_source"),
        "same_codes": category(same_type, same_source),
    }


def _wash_features() -> Features:
    return {
        "source": category("source_type"),
        "type": category("wash_type"),
        "family": category(base_family()),
        "tidy_serial": category(clean_serial("esn") == col("esn")),
    }
