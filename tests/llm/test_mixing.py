"""Tests for source mixing: targets, sampling rates and copy counts against reference values."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql.functions import col, lit

from tests.llm.corpus import create_documents_df, read_table_rows
from tests.support import create_df, collect_row_counts
from twinledger.llm.mixing import (
    MixConfig,
    MeanConstraint,
    assign_cyclic_weights,
    plan_mix,
    sample_mix,
)
from twinledger.llm.queries import source_mix
from twinledger.llm.texts import word_count

WEIGHTS = {"hot": 1.0, "books": 5.0, "tiny": 5.0, "small": 2.0, None: 2.0, "blank": 3.0}


def compute_expected_targets(sizes, weights):
    targets, uncapped_sources = {}, {source for source in sizes if weights.get(source)}
    while True:
        size_per_weight = (sum(sizes.values()) - sum(targets.values())) / sum(
            map(weights.get, uncapped_sources)
        )
        capped_sources = {
            source
            for source in uncapped_sources
            if size_per_weight * weights[source] > 3 * sizes[source]
        }
        if not capped_sources:
            return {
                source: targets.get(source, size_per_weight * weights.get(source, 0))
                for source in sizes
            }
        targets |= {source: 3 * sizes[source] for source in capped_sources}
        uncapped_sources -= capped_sources


def group_by_source(rows):
    groups = defaultdict(list)
    for row in rows:
        groups[row.source].append(row)
    return groups


def assert_on_target(rows, weights):
    groups = group_by_source(rows)
    sizes = {
        source: sum(row.size or 0 for row in source_rows)
        for source, source_rows in groups.items()
    }
    for source, target in compute_expected_targets(sizes, weights).items():
        source_rows = [row for row in groups[source] if row.size]
        assert {row.source_size for row in groups[source]} == {sizes[source]}
        assert all(row.target == pytest.approx(target) for row in groups[source])
        assert sum(row.size * row.rate for row in source_rows) == pytest.approx(target)
        rounding_error = abs(sum(row.size * row.copies for row in source_rows) - target)
        assert (
            rounding_error
            <= max((row.size for row in source_rows), default=0) / 2 + 1e-3
        )
    assert all(
        math.floor(row.rate) <= row.copies <= math.ceil(row.rate) <= 3 for row in rows
    )


@pytest.fixture(scope="module")
def sized(spark):
    rng = random.Random(1)
    sources = ["hot"] * 900 + ["books"] * 500 + ["tiny"] * 4 + ["small"] * 90
    sources += [None, "unlisted"] * 150
    rows = [
        (n, source, rng.randint(1, 300), rng.random())
        for n, source in enumerate(sources)
    ]
    rows += [(-1, "blank", 0, 0.5), (-2, "blank", None, None)]
    return create_df(
        spark, "doc_id bigint, source string, size bigint, score double", rows
    )


@pytest.fixture(scope="module")
def weights(spark):
    return create_df(spark, "source string, weight double", WEIGHTS.items())


def test_redistributes_excess_from_capped_sources(
    sized, weights, either_route, many_ranges
):
    rows = plan_mix(sized, "size", MixConfig(weights)).collect()
    assert_on_target(rows, WEIGHTS)
    assert {row.copies for row in rows if row.source in ("tiny", "small")} == {3}


def test_rounds_copies_per_row_when_ids_are_null(sized, weights):
    null_ids_df = sized.withColumn("doc_id", lit(None).cast("bigint"))
    assert_on_target(
        plan_mix(null_ids_df, "size", MixConfig(weights)).collect(), WEIGHTS
    )


def test_sample_matches_plan_regardless_of_partitioning(sized, weights):
    plan_rows = plan_mix(sized, "size", MixConfig(weights)).collect()
    mixed_df = sample_mix(sized.repartition(5), "size", MixConfig(weights))
    assert collect_row_counts(mixed_df) == {
        row[:4]: row.copies for row in plan_rows if row.copies
    }


def test_mean_constraints_apply_exponential_tilting(sized, weights):
    constraints = [
        MeanConstraint(col("score"), 0.6),
        MeanConstraint(col("size") > 200, 0.5),
    ]
    rows = plan_mix(sized, "size", MixConfig(weights, constraints)).collect()
    assert_on_target(rows, WEIGHTS)

    eligible_rows = [row for row in rows if row.rate]
    features = np.array([(row.score, row.size > 200) for row in eligible_rows])
    tokens = [row.size * row.rate for row in eligible_rows]
    assert np.average(features, axis=0, weights=tokens) == pytest.approx([0.6, 0.5])

    # At minimum KL divergence, uncapped log rates are linear in the source and the features.
    design_matrix = np.hstack(
        [features, [[row.source == name for name in WEIGHTS] for row in eligible_rows]]
    )
    is_uncapped = [row.rate < 2.999 for row in eligible_rows]
    log_rates = np.log([row.rate for row in eligible_rows])
    coefficients = np.linalg.lstsq(design_matrix[is_uncapped], log_rates[is_uncapped])[
        0
    ]
    assert design_matrix[is_uncapped] @ coefficients == pytest.approx(
        log_rates[is_uncapped], abs=1e-8
    )
    assert coefficients[0] > 1


def test_infeasible_mean_constraint_raises(sized, weights, monkeypatch):
    monkeypatch.setattr("twinledger.llm.mixing._MAX_NEWTON_STEPS", 3)
    with pytest.raises(ValueError, match="no rates"):
        plan_mix(sized, "size", MixConfig(weights, [MeanConstraint(col("score"), 1.5)]))


def test_assigns_weights_in_code_point_order_with_nulls_last(spark):
    sources = ["", "B", "a10", "a2", "￿", "😀", None]
    docs = create_documents_df(
        spark, [(1, "", "en", source) for source in reversed(sources * 2)]
    )
    assert dict(assign_cyclic_weights(docs, (5, 2, 1)).collect()) == dict(
        zip(sources, [5, 2, 1] * 3)
    )


def test_mix_preserves_edge_case_values_and_handles_empty_input(odd_docs, no_docs):
    config = MixConfig(assign_cyclic_weights(odd_docs, (5, 2, 1)))
    input_counts = collect_row_counts(odd_docs)
    output_counts = collect_row_counts(sample_mix(odd_docs, word_count("text"), config))
    assert all(count <= 3 * input_counts[row] for row, count in output_counts.items())
    assert all(
        output_counts[row] == 3 * count
        for row, count in input_counts.items()
        if row[3] != "b"
    )
    assert sample_mix(
        no_docs, word_count("text"), MixConfig(assign_cyclic_weights(no_docs, (1,)))
    ).isEmpty()


def test_corpus_mix_matches_source_weights(spark, typical_dir):
    input_rows = read_table_rows(typical_dir, "documents")
    rows = source_mix(spark, typical_dir).collect()
    sizes = sorted(
        (row["doc_id"], len(row["text"].encode().split())) for row in input_rows
    )
    assert sorted(row[:2] for row in rows) == sizes
    assert all(row.taken == row.size * row.copies for row in rows)
    assert_on_target(rows, dict(zip(sorted(group_by_source(rows)), [5, 2, 1] * 7)))
