"""Unsupervised probabilistic record linkage using the Fellegi-Sunter model.

The model estimates how often each field agrees between matching records (m probability) and between
non-matching records (u probability). A candidate pair's field weights add up to its match log-odds.
Correlated fields form a group, which contributes once, using the mean of their weights.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, pairwise

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_contains,
    array_remove,
    array_repeat,
    bool_or,
    col,
    collect_list,
    explode,
    flatten,
    greatest,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    tanh,
    transform,
    when,
    xxhash64,
    zip_with,
)

from twinledger.functions.columns import any_null, total
from twinledger.model import LEFT, RIGHT
from twinledger.operators.alignment import other_columns, select_with_side_suffix
from twinledger.operators.sides import (
    total_row_count,
    is_on_both_sides,
    count_keys_by_side,
    unstack_sides,
)
from twinledger.operators.skew import join_key_stats, skew_join
from twinledger.runtime import materialize

# Blocks with more records than this on both sides are refined before pairs are generated.
LARGE_BLOCK_ROWS = 32

_MAX_ITERATIONS = 30
# Fitting stops once no weight changes by more than this.
_CONVERGENCE_TOLERANCE = 0.01
_PAIR_KEY = ["id_left", "id_right"]


def generate_candidate_pairs(
    records: DataFrame, blocking_rules: Sequence[Sequence[str]]
) -> DataFrame:
    """Generate candidate pairs from distinct stacked records, with columns suffixed by side.

    A blocking rule is a list of columns. Records that agree on them form a block, whose two sides
    are cross joined. In a large block, a pair must also share a ``fields`` value that is rare in
    that block. A right record that shares none falls back to pairing with the whole block.
    """
    blocking_index = _BlockingIndex(records, blocking_rules)
    return blocking_index.with_records(blocking_index.pairs).drop(*_PAIR_KEY)


def fit_link_model(
    records: DataFrame,
    blocking_rules: Sequence[Sequence[str]],
    group_sizes: Sequence[int],
) -> tuple[DataFrame, "LinkModel"]:
    """Return candidate pairs with their ``agreement`` column, and the fitted model.

    The candidates include each right record's best link within its blocks.

    Fitting starts from the same pairs as ``generate_candidate_pairs``. A rare value can be shared
    by chance, so a right record skips the rest of a large block only if it has a link that no
    skipped pair could equal. The others are paired with their whole block and the model is
    refitted, until no such records remain.
    """
    blocking_index = _BlockingIndex(records, blocking_rules)
    candidates_df = materialize(
        with_agreement(blocking_index.with_records(blocking_index.pairs), group_sizes)
    )
    model = LinkModel.fit(records, candidates_df, sum(group_sizes))
    pruned_df = blocking_index.spared
    while pruned_df is not None:
        best_score = F.max(model.log_odds()).alias("best")
        scores_df = candidates_df.groupBy(col("id_right").alias("id")).agg(best_score)
        has_best_link = (
            col("best") > greatest(lit(0.0), model.ceiling(group_sizes))
        ).alias("served")
        evaluated_df = materialize(
            pruned_df.join(scores_df, "id").select(
                "block", "id", "common", has_best_link
            )
        )
        if evaluated_df.where("NOT served").isEmpty():
            break
        new_pairs_df = blocking_index.whole(evaluated_df.where("NOT served")).join(
            candidates_df, _PAIR_KEY, "left_anti"
        )
        new_pairs_df = with_agreement(
            blocking_index.with_records(new_pairs_df), group_sizes
        )
        candidates_df = materialize(candidates_df.unionByName(new_pairs_df))
        model = LinkModel.fit(records, candidates_df, sum(group_sizes))
        pruned_df = evaluated_df.where("served")
    return candidates_df.drop(*_PAIR_KEY), model


def with_agreement(pairs_df: DataFrame, group_sizes: Sequence[int]) -> DataFrame:
    """Add ``agreement``: each ``fields`` entry's share of its group, negative if the sides differ.

    ``group_sizes`` defines consecutive groups of fields. A field null on either side gets zero.
    """
    signs = zip_with(
        "fields_left",
        "fields_right",
        lambda left, right: when(left == right, 1).when(left != right, -1).otherwise(0),
    )
    group_starts = accumulate(group_sizes, initial=1)
    group_signs = [
        F.slice("signs", start, size) for start, size in zip(group_starts, group_sizes)
    ]

    def normalize_group(group: Column) -> Column:
        num_compared = greatest(F.size(array_remove(group, 0)), lit(1))
        return zip_with(
            group, array_repeat(num_compared, F.size(group)), lambda sign, n: sign / n
        )

    agreement = flatten(transform(array(*group_signs), normalize_group))
    return (
        pairs_df.withColumn("signs", signs)
        .withColumn("agreement", agreement)
        .drop("signs")
    )


@dataclass(frozen=True)
class LinkModel:
    """Prior match log-odds of a random pair, and per-field agreement and disagreement weights."""

    prior: float
    agree: tuple[float, ...]
    differ: tuple[float, ...]

    @classmethod
    def fit(
        cls, records: DataFrame, candidates_df: DataFrame, num_fields: int
    ) -> "LinkModel":
        """Fit by expectation maximization on records whose ``fields`` has ``num_fields`` entries.

        The model covers all left-right pairs and treats non-candidates as non-matches. Their
        agreement counts are derived from value frequencies, so those pairs are never generated.
        Spark aggregates the candidates, which must be the materialized output of
        ``with_agreement``, and only one row per field is collected to the driver.
        """
        total_pairs = math.prod(count_keys_by_side(records, []).first())
        total_agreeing, total_differing = _count_chance_agreement(records, num_fields)
        model = cls(0.0, (1.0,) * num_fields, (-1.0,) * num_fields)
        for _ in range(_MAX_ITERATIONS):
            links, agreeing, differing = model._expected_links(candidates_df)
            m_probs = _smoothed_rate(agreeing, differing)
            u_probs = _smoothed_rate(
                total_agreeing - agreeing, total_differing - differing
            )
            prior = _smoothed_rate(links[0], total_pairs - links[0])
            weights = np.log([m_probs / u_probs, (1 - m_probs) / (1 - u_probs)])
            max_delta = np.abs(weights - [model.agree, model.differ]).max()
            model = cls(math.log(prior / (1 - prior)), *map(tuple, weights.tolist()))
            if max_delta < _CONVERGENCE_TOLERANCE:
                break
        return model

    def log_odds(self) -> Column:
        """Return the match log-odds for pairs produced by ``with_agreement``."""
        agree_weights = lit(np.array(self.agree))
        differ_weights = lit(np.array(self.differ))
        terms = transform(
            "agreement",
            lambda share, i: when(share > 0, share * agree_weights[i]).otherwise(
                -share * differ_weights[i]
            ),
        )
        return aggregate(terms, lit(self.prior), lambda acc, term: acc + term)

    def ceiling(self, group_sizes: Sequence[int]) -> Column:
        """Return an upper bound on ``log_odds`` when only the positions in ``common`` can agree."""
        max_weights = [
            when(
                array_contains("common", i), max(agree_weight, differ_weight)
            ).otherwise(differ_weight)
            for i, (agree_weight, differ_weight) in enumerate(
                zip(self.agree, self.differ)
            )
        ]
        group_bounds = pairwise(accumulate(group_sizes, initial=0))
        terms = (
            greatest(lit(0.0), *max_weights[start:stop]) for start, stop in group_bounds
        )
        return sum(terms, lit(self.prior))

    def _expected_links(self, candidates_df: DataFrame) -> np.ndarray:
        """Return the expected total, agreeing and differing link counts per field (E-step)."""
        scored_df = candidates_df.withColumn(
            "belief", (1 + tanh(self.log_odds() / 2)) / 2
        )
        cells_df = scored_df.select(
            "belief", posexplode("agreement").alias("position", "share")
        )
        share = col("share")
        sums = total("belief"), total("belief", share > 0), total("belief", share < 0)
        return _to_field_matrix(
            cells_df.groupBy("position").agg(*sums), len(self.agree)
        )


class _BlockingIndex:
    """Records grouped into blocks, with the IDs of the initial candidate ``pairs``.

    ``spared`` lists the right records paired with only part of a large block, each with the
    positions of its values that are ``common`` in that block. It is None if no block is large.
    """

    def __init__(
        self, records: DataFrame, blocking_rules: Sequence[Sequence[str]]
    ) -> None:
        self._records = materialize(
            records.withColumn("id", monotonically_increasing_id())
        )
        blocking_keys = array(
            *(
                when(~any_null(rule), xxhash64(lit(i), *rule))
                for i, rule in enumerate(blocking_rules)
            )
        )
        postings_df = self._records.select(
            "side", "id", explode(blocking_keys).alias("block")
        )
        blocked_df = _filter_shared_blocks(postings_df, ["block"])
        self._crowd = blocked_df.where("crowded")
        self.pairs = _pairs(*unstack_sides(blocked_df.where("NOT crowded")), ["block"])
        self.spared = None
        if not self._crowd.isEmpty():
            self._refine()

    def whole(self, right_df: DataFrame) -> DataFrame:
        """Pair each right record with every left record in its large ``block``."""
        left_df, _ = unstack_sides(self._crowd)
        return _pairs(left_df, right_df.select("block", "id"), ["block"])

    def with_records(self, pairs_df: DataFrame) -> DataFrame:
        """Deduplicate the pairs and join their records' columns, suffixed by side."""
        columns = other_columns(self._records, ["side"])
        pairs_df = pairs_df.select(*_PAIR_KEY).distinct()
        for side in (LEFT, RIGHT):
            pairs_df = pairs_df.join(
                select_with_side_suffix(self._records, [], columns, side), f"id_{side}"
            )
        return pairs_df

    def _refine(self) -> None:
        keys = ["block", "position", "value"]
        cells_df = self._crowd.join(self._records.select("id", "fields"), "id").select(
            "side", "id", "block", posexplode("fields").alias("position", "value")
        )
        shared_df = _filter_shared_blocks(cells_df, keys)
        refined_pairs_df = materialize(
            _pairs(*unstack_sides(shared_df.where("NOT crowded")), keys).distinct()
        )
        _, right_cells_df = unstack_sides(shared_df)
        right_stats_df = right_cells_df.groupBy("block", "id").agg(
            collect_list(when(col("crowded"), col("position"))).alias("common"),
            bool_or(~col("crowded")).alias("shares_rare"),
        )
        self.spared = materialize(
            right_stats_df.where("shares_rare").drop("shares_rare")
        )
        _, right_df = unstack_sides(self._crowd)
        fallback_df = right_df.join(self.spared, ["block", "id"], "left_anti")
        self.pairs = self.pairs.union(refined_pairs_df).union(self.whole(fallback_df))


def _filter_shared_blocks(postings_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Keep the postings of blocks present on both sides, flagging large blocks as ``crowded``."""
    postings_df = postings_df.dropna(subset=keys)
    counted_df = join_key_stats(
        postings_df,
        count_keys_by_side(postings_df, keys),
        keys,
        size=total_row_count(),
        where=is_on_both_sides(),
    )
    is_large_block = least("left_rows", "right_rows") > LARGE_BLOCK_ROWS
    return materialize(
        counted_df.select(*postings_df.columns, is_large_block.alias("crowded"))
    )


def _pairs(left_df: DataFrame, right_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    left_df = select_with_side_suffix(left_df, keys, ["id"], LEFT)
    right_df = select_with_side_suffix(right_df, keys, ["id"], RIGHT)
    return skew_join(left_df, right_df, keys).select("block", "id_left", "id_right")


def _count_chance_agreement(
    records: DataFrame, num_fields: int
) -> tuple[np.ndarray, np.ndarray]:
    """Count the agreeing and differing pairs per field, across all left-right record pairs."""
    cells_df = records.select(
        "side", posexplode("fields").alias("position", "value")
    ).dropna()
    left_count = col("left_rows").cast("double")
    right_count = col("right_rows").cast("double")
    value_counts_df = count_keys_by_side(cells_df, ["position", "value"])
    pair_counts_df = value_counts_df.groupBy("position").agg(
        total(left_count * right_count), total(left_count) * total(right_count)
    )
    agreeing, comparable = _to_field_matrix(pair_counts_df, num_fields)
    return agreeing, comparable - agreeing


def _to_field_matrix(sums_df: DataFrame, num_fields: int) -> np.ndarray:
    """Collect each column after ``position`` into a matrix row, with 0 for missing fields."""
    matrix = np.zeros((len(sums_df.columns) - 1, num_fields))
    for position, *values in sums_df.collect():
        matrix[:, position] = values
    return matrix


def _smoothed_rate(successes: np.ndarray, failures: np.ndarray) -> np.ndarray:
    """Return the success rate with additive smoothing (pseudocount 0.5), so it is never 0 or 1."""
    return (successes + 0.5) / (successes + failures + 1)
