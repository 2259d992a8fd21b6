"""Resample data sources to target mixture weights using entropy balancing.

Among all sampling rates that meet the token constraints, those that minimize KL divergence from the
corpus are exponential tilts: ``rate = min(max_rate, exp(tilt[source] + slopes . gaps))``, where
``gaps`` holds a document's deviations from the target means. Tilts and slopes are the variables of
the convex dual problem, which is solved with Newton's method. The Hessian is diagonal in the tilts,
so they stay in a DataFrame regardless of the number of sources. Only the Schur complement, with one
row per mean constraint, is collected to the driver.
"""

from collections.abc import Iterable, Sequence
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_repeat,
    asc_nulls_last,
    coalesce,
    col,
    count,
    exp,
    floor,
    get,
    greatest,
    inline,
    least,
    lit,
    log,
    log1p,
    shiftrightunsigned,
    struct,
    try_divide,
    when,
    xxhash64,
    zeroifnull,
)

from twinledger.functions.columns import ColumnOrName, as_column, total
from twinledger.llm.frames import pack_row, unpack_row
from twinledger.operators.lookup import null_safe_join
from twinledger.operators.ordered import with_running_totals
from twinledger.operators.skew import join_key_stats, join_materialized_key_stats
from twinledger.runtime import materialize

_TOLERANCE = 1e-8
_MAX_NEWTON_STEPS = 60
# Upper bound on how much a single slope update can change the log of a sampling rate.
_MAX_STEP_SIZE = 2.0


class MeanConstraint(NamedTuple):
    """A target for the token-weighted mean of ``value`` in the mix; nulls are imputed as ``mean``.

    If ``value`` is a boolean condition, ``mean`` is the fraction of tokens that should satisfy it.
    """

    value: Column
    mean: float


@dataclass(frozen=True)
class MixConfig:
    """Source weights, token budget and constraints for a data mix.

    ``weights`` has one ``weight`` per ``source``. Null is treated as a regular source, and unlisted
    sources have weight 0. The budget is ``budget_share`` of all tokens and is allocated by weight.
    Each source's target is capped at ``max_rate`` times its size, and the excess is redistributed
    to the other sources.
    """

    weights: DataFrame
    means: Sequence[MeanConstraint] = ()
    budget_share: float = 1.0
    max_rate: int = 3
    seed: int = 0


def plan_mix(docs: DataFrame, size_col: ColumnOrName, config: MixConfig) -> DataFrame:
    """Add per-source ``source_size`` and ``target``, and per-document ``rate`` and ``copies``.

    Null sizes count as 0, and a source with no tokens gets no copies. A source's sampled token
    count differs from its target by at most half of its largest document. Sampling is
    deterministic, as the random value depends only on ``doc_id`` and the seed. Rows that share an
    id are rounded as one document, and rows with a null id are hashed on their column values.
    Input columns are preserved unless an added column has the same name. Empty input produces
    empty output.

    Raises ``ValueError`` if no sampling rates satisfy the mean constraints in ``config``.
    """
    return unpack_row(
        _build_mix_plan(docs, size_col, config),
        ["source_size", "target", "rate", "copies"],
    )


def sample_mix(docs: DataFrame, size_col: ColumnOrName, config: MixConfig) -> DataFrame:
    """Return each row of ``docs`` unchanged, repeated ``copies`` times (see ``plan_mix``)."""
    return _build_mix_plan(docs, size_col, config).select(
        inline(array_repeat("carried", "copies"))
    )


def assign_cyclic_weights(docs: DataFrame, weights: Sequence[float]) -> DataFrame:
    """Assign ``weights`` round-robin to the sources, sorted by code point with nulls last."""
    sources = docs.select(
        "source", lit(0).alias("corpus"), lit(1).alias("one")
    ).distinct()
    ranked_df = with_running_totals(
        materialize(sources), ["corpus"], [asc_nulls_last("source")], ["one"]
    )
    weight_idx = ((col("one_through") - 1) % len(weights)).cast("int")
    return ranked_df.select(
        "source", get(lit(list(map(float, weights))), weight_idx).alias("weight")
    )


def _build_mix_plan(
    docs: DataFrame, size_col: ColumnOrName, config: MixConfig
) -> DataFrame:
    deviations = [
        zeroifnull(value.cast("double") - mean) for value, mean in config.means
    ]
    fallback_key = when(col("doc_id").isNull(), struct("*").cast("string"))
    uniform_hash = _uniform(xxhash64("doc_id", lit(config.seed), fallback_key))
    feature_cols = [
        col("source"),
        _double_array(deviations).alias("gaps"),
        uniform_hash.alias("draw"),
    ]
    tokens = zeroifnull(as_column(size_col).cast("bigint")).alias("tokens")
    features_df = materialize(docs.select(*feature_cols, tokens))
    sources, slopes = _solve_dual(
        features_df,
        _with_targets(features_df, config),
        len(deviations),
        config.max_rate,
    )

    rate = F.round(least(_tilted_rate(slopes), lit(config.max_rate)), 12)
    rates_df = join_materialized_key_stats(
        features_df, sources, ["source"], size="members"
    ).withColumn("rate", rate)
    sources = null_safe_join(
        sources, _compute_rounding_cutoffs(rates_df), ["source"], "left"
    )
    rounded_up = coalesce(_sampling_priority() <= col("cutoff"), lit(False))
    return (
        join_key_stats(
            docs.select(pack_row(), *feature_cols), sources, ["source"], size="members"
        )
        .withColumn("rate", rate)
        .withColumn("copies", floor("rate").cast("int") + rounded_up.cast("int"))
    )


def _with_targets(features_df: DataFrame, config: MixConfig) -> DataFrame:
    """Return one row per source with its token ``target``, allocated by water-filling.

    The number of tokens per unit of weight is increased until no additional source reaches its cap.
    """
    sizes_df = features_df.groupBy("source").agg(
        F.sum("tokens").alias("source_size"), count("*").alias("members")
    )
    weights_df = config.weights.groupBy("source").agg(
        F.max("weight").cast("double").alias("weight")
    )
    sources = materialize(null_safe_join(sizes_df, weights_df, ["source"], "left"))
    weight = greatest("weight", lit(0.0))
    cap = col("source_size") * config.max_rate

    tokens_per_weight = 0.0
    while True:
        is_capped = cap <= weight * tokens_per_weight
        total_tokens, capped_tokens, uncapped_weight = sources.agg(
            total("source_size"), total(cap, is_capped), total(weight, ~is_capped)
        ).first()
        remaining_budget = config.budget_share * total_tokens - capped_tokens
        next_tokens_per_weight = (
            remaining_budget / uncapped_weight if uncapped_weight else tokens_per_weight
        )
        if next_tokens_per_weight <= tokens_per_weight:
            return sources.withColumn(
                "target", least(weight * tokens_per_weight, cap)
            ).drop("weight")
        tokens_per_weight = next_tokens_per_weight


def _solve_dual(
    features_df: DataFrame, sources: DataFrame, num_moments: int, max_rate: int
) -> tuple[DataFrame, np.ndarray]:
    """Solve the dual; return the sources with their ``tilt`` (null for a 0 target) and the slopes."""
    token_counts_df = materialize(
        features_df.groupBy("source", "gaps").agg(F.sum("tokens").alias("tokens"))
    )
    sources = sources.withColumn("tilt", when(col("target") > 0, 0.0))
    slopes = np.zeros(num_moments)
    for _ in range(_MAX_NEWTON_STEPS):
        derivatives_df = materialize(
            _compute_dual_derivatives(token_counts_df, sources, slopes, max_rate)
        )
        error, step = _slope_step(derivatives_df, num_moments)
        if error <= _TOLERANCE:
            return derivatives_df.select(*sources.columns), slopes
        tilt = col("tilt") + _tilt_step(step)
        sources = derivatives_df.withColumn("tilt", tilt).select(*sources.columns)
        slopes = slopes + step
    raise ValueError(
        f"no rates of at most {max_rate} meet both the targets and the wanted means"
    )


def _compute_dual_derivatives(
    token_counts_df: DataFrame, sources: DataFrame, slopes: np.ndarray, max_rate: int
) -> DataFrame:
    """Aggregate the dual's gradient and Hessian terms per source; capped rates add no curvature."""
    expected_tokens = col("tokens") * least(_tilted_rate(slopes), lit(max_rate))
    uncapped_tokens = when(_tilted_rate(slopes) < max_rate, expected_tokens).otherwise(
        0.0
    )
    deviations = [col("gaps")[i] for i in range(len(slopes))]
    return (
        join_materialized_key_stats(
            token_counts_df, sources, ["source"], size="members"
        )
        .groupBy(*sources.columns)
        .agg(
            F.sum(expected_tokens).alias("taken"),
            F.sum(uncapped_tokens).alias("free"),
            _double_array(F.sum(expected_tokens * dev) for dev in deviations).alias(
                "taken_gaps"
            ),
            _double_array(F.sum(uncapped_tokens * dev) for dev in deviations).alias(
                "free_gaps"
            ),
            _double_array(
                F.sum(uncapped_tokens * a * b) for a in deviations for b in deviations
            ).alias("free_products"),
            _double_array(F.max(F.abs(dev)) for dev in deviations).alias("widest_gaps"),
        )
    )


def _slope_step(
    derivatives_df: DataFrame, num_moments: int
) -> tuple[float, np.ndarray]:
    """Return the maximum relative constraint violation and the Newton step for the slopes."""
    axes = range(num_moments)
    residual = col("target") - col("taken")
    stats = derivatives_df.agg(
        zeroifnull(F.max(try_divide(F.abs(residual), "target"))),
        total("target"),
        _double_array(zeroifnull(F.max(col("widest_gaps")[i])) for i in axes),
        _double_array(total(col("taken_gaps")[i]) for i in axes),
        _double_array(total(_centre(i) * residual) for i in axes),
        _double_array(
            total(
                col("free_products")[i * num_moments + j]
                - _centre(i) * col("free_gaps")[j]
            )
            for i in axes
            for j in axes
        ),
    ).first()
    source_error, budget, max_deviations, gradient, tilt_correction, schur = map(
        np.array, stats
    )
    scale = np.where(max_deviations > 0, max_deviations, 1.0)
    error = np.max(np.abs(gradient) / scale / max(budget, 1), initial=source_error)
    reduced_hessian = schur.reshape(num_moments, num_moments) / np.outer(scale, scale)
    scaled_step = np.linalg.lstsq(
        reduced_hessian, -(gradient + tilt_correction) / scale, rcond=1e-12
    )[0]
    return error, scaled_step / scale / max(
        np.abs(scaled_step).sum() / _MAX_STEP_SIZE, 1
    )


def _tilt_step(slope_step: np.ndarray) -> Column:
    """Return a tilt's Newton step, damped from ``x`` to ``log(1 + x)`` to prevent overshooting."""
    uncapped_step = log1p(try_divide(col("target") - col("taken"), "free"))
    step = coalesce(uncapped_step, log(try_divide("target", "taken")))
    return step - sum(_centre(i) * float(delta) for i, delta in enumerate(slope_step))


def _compute_rounding_cutoffs(rates_df: DataFrame) -> DataFrame:
    """Return, per source, the largest priority to round up given its fractional token budget."""
    # Decimal sums are order-independent, so a document exactly on the cutoff rounds consistently.
    fractional_tokens = (col("tokens") * _fractional_rate()).cast("decimal(18, 6)")
    priority_totals_df = (
        rates_df.where(_fractional_rate() > 0)
        .groupBy("source", _sampling_priority().alias("priority"))
        .agg(F.sum("tokens").alias("tokens"), F.sum(fractional_tokens).alias("owed"))
    )
    return (
        with_running_totals(
            materialize(priority_totals_df),
            ["source"],
            ["priority"],
            ["tokens", "owed"],
        )
        .where(col("tokens_through") - col("tokens") / 2 <= col("owed_total"))
        .groupBy("source")
        .agg(F.max("priority").alias("cutoff"))
    )


def _sampling_priority() -> Column:
    """Return the Pareto sampling sort key; inclusion probability tracks the fractional rate."""
    return try_divide(
        col("draw") * (1 - _fractional_rate()), (1 - col("draw")) * _fractional_rate()
    )


def _fractional_rate() -> Column:
    return col("rate") - floor("rate")


def _tilted_rate(slopes: np.ndarray) -> Column:
    linear_term = sum(col("gaps")[i] * float(slope) for i, slope in enumerate(slopes))
    return zeroifnull(exp(col("tilt") + linear_term))


def _centre(axis: int) -> Column:
    return zeroifnull(try_divide(col("free_gaps")[axis], "free"))


def _uniform(hash_col: Column) -> Column:
    """Map a 64-bit hash to a uniform value in the open interval (0, 1)."""
    return (shiftrightunsigned(hash_col, 12) + 0.5) / 2**52


def _double_array(values: Iterable[Column]) -> Column:
    return array(*values).cast("array<double>")
