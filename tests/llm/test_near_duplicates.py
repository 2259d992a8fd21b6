"""Tests for near-duplicate clustering against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations, pairwise
from unittest.mock import patch

import numpy as np
import pytest

from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    create_documents_df,
    prose,
    read_table_rows,
    words,
)
from tests.support import (
    BROADCAST_SETTING,
    counting_shuffles,
    create_df,
    collect_row_counts,
    setting,
)
from twinledger.llm import near_duplicates as operator
from twinledger.llm.components import connected_components
from twinledger.llm.minhash import BlockJoin, SimilarityConfig
from twinledger.llm.near_duplicates import drop_near_duplicates, cluster_near_duplicates
from twinledger.llm.queries import near_duplicates


def build_shingles(text, width):
    tokens = (text or "").encode().lower().split()
    starts = range(max(len(tokens) - width + 1, bool(tokens)))
    return {tuple(tokens[start : start + width]) for start in starts}


def compute_expected_components(edges):
    parents = {}

    def find_root(node):
        while node in parents:
            node = parents[node]
        return node

    for edge in edges:
        low, high = sorted(map(find_root, edge))
        if low != high:
            parents[high] = low
    return {node: find_root(node) for node in parents}


def brute_force_clusters(rows, width=5):
    shingle_sets = [(row[0], build_shingles(row[1], width)) for row in rows]
    valid_sets = [
        (doc_id, shingles)
        for doc_id, shingles in shingle_sets
        if shingles and doc_id is not None
    ]
    roots = compute_expected_components(
        (left_id, right_id)
        for (left_id, a), (right_id, b) in combinations(valid_sets, 2)
        if 5 * min(len(a), len(b)) >= 4 * max(len(a), len(b))
        and 9 * len(a & b) >= 4 * (len(a) + len(b))
    )
    return Counter(
        (i, len(shingles), roots.get(i, i), i not in roots)
        for i, shingles in shingle_sets
    )


def apply_random_edits(base_words, num_edits, seed):
    rng = random.Random(str(seed))
    edited_words = list(base_words)
    for word in words(num_edits, seed):
        edited_words[rng.randrange(len(edited_words))] = word
    return " ".join(edited_words)


@pytest.fixture(scope="module")
def tangled():
    """Build a dense near-duplicate cluster, a chain, borderline pairs and texts sharing a passage."""
    base_words = words(120, "swarm")
    chain_words = words(400, "chain")
    texts = [apply_random_edits(base_words, i % 6, i) for i in range(240)]
    texts += [" ".join(chain_words[start : start + 100]) for start in range(0, 300, 10)]
    for i in range(40):
        pair_words = words(104, f"pair {i}")
        texts += [" ".join(pair_words), "\n".join(pair_words[: 84 - i % 2]).upper()]
    texts += [
        f"{prose(80, 'passage')} {prose(8 + n % 30, f'own {n}')}" for n in range(90)
    ]
    texts += ["Short text", "short  TEXT", "short text too", "É a", "é a", "", None]
    random.Random(1).shuffle(texts)
    return list(enumerate(texts))


def test_clusters_match_brute_force(spark, tangled):
    assert collect_row_counts(
        cluster_near_duplicates(create_documents_df(spark, tangled))
    ) == brute_force_clusters(tangled)


def test_small_blocks_preserve_cross_block_edges(
    spark, tangled, either_route, monkeypatch
):
    monkeypatch.setattr(operator, "BLOCK_WEIGHT", 10_000)
    assert collect_row_counts(
        cluster_near_duplicates(create_documents_df(spark, tangled))
    ) == brute_force_clusters(tangled)


def test_mutual_near_duplicates_need_one_comparison_each():
    texts = [f"{prose(200, 'base')} {n}".encode() for n in range(300)]
    shingle_sets = list(SimilarityConfig().shingle_sets(texts))
    join = BlockJoin(
        SimilarityConfig(),
        np.concatenate(shingle_sets),
        np.arange(301) * 197,
        np.arange(300),
        0,
    )
    with patch.object(join, "_overlaps", wraps=join._overlaps) as overlaps_spy:
        for i in range(300):
            join.probe(i, np.arange(32))
    assert not join.labels.any()
    assert sum(len(call.args[1]) for call in overlaps_spy.call_args_list) == 299


def test_minhash_collisions_follow_binomial_distribution_assumed_by_threshold():
    config = SimilarityConfig(shingle_words=1)
    collisions = []
    for trial in range(2_000):
        tokens = [f"{trial}-{i}" for i in range(50)]
        shingle_sets = config.shingle_sets(
            [" ".join(part).encode() for part in (tokens[:45], tokens[5:])]
        )
        collisions.append(np.equal(*map(config.signature, shingle_sets)).sum())
    assert np.mean(collisions) == pytest.approx(64 * 0.8, abs=0.3)
    assert np.var(collisions) == pytest.approx(64 * 0.8 * 0.2, rel=0.1)
    assert min(collisions) > config.min_collisions == 33


def test_connected_components_handles_long_chains_and_large_stars(spark):
    rng = random.Random(2)
    edges = [
        *pairwise(rng.sample(range(100), 100)),
        *((700, leaf) for leaf in range(200, 500)),
    ]
    edges += [(rng.randrange(800, 999), rng.randrange(800, 999)) for _ in range(120)]
    edges_df = create_df(spark, "a bigint, b bigint", [*edges, (5, 5), (1_000, None)])
    assert collect_row_counts(connected_components(edges_df)) == Counter(
        compute_expected_components(edges).items()
    )


def test_clusters_and_deduplicates_edge_case_rows(odd_docs):
    assert collect_row_counts(
        cluster_near_duplicates(odd_docs)
    ) == brute_force_clusters(EDGE_CASE_ROWS)
    deduplicated_df = drop_near_duplicates(odd_docs)
    row_counts = collect_row_counts(deduplicated_df)
    assert (
        deduplicated_df.columns == odd_docs.columns
        and row_counts <= collect_row_counts(odd_docs)
    )
    expected = [-(2**62), 1, 2, 3, 4, 5, 6, 7, 8, 10, None, None]
    assert Counter(row[0] for row in row_counts.elements()) == Counter(expected)


def test_empty_input_yields_no_clusters(no_docs):
    assert cluster_near_duplicates(no_docs).isEmpty()


def test_corpus_clusters_match_brute_force(spark, typical_dir):
    rows = [
        (row["doc_id"], row["text"])
        for row in read_table_rows(typical_dir, "documents")
    ]
    assert collect_row_counts(
        near_duplicates(spark, typical_dir)
    ) == brute_force_clusters(rows, width=4)


def test_many_small_candidate_groups_avoid_extra_shuffle_of_shingle_sets(spark):
    rows = [
        (doc_id, f"{prose(2_000, f'pair {doc_id // 2}')} {doc_id}")
        for doc_id in range(200)
    ]
    expected = Counter((doc_id, doc_id - doc_id % 2) for doc_id in range(200))
    shuffle_bytes = []
    for threshold in ("10m", "1k"):
        with setting(spark, BROADCAST_SETTING, threshold), counting_shuffles(
            spark
        ) as shuffle_metrics:
            clusters_df = cluster_near_duplicates(create_documents_df(spark, rows))
            assert (
                collect_row_counts(clusters_df.select("doc_id", "component_id"))
                == expected
            )
        shuffle_bytes.append(shuffle_metrics["bytes"])
    total_shingle_bytes = 200 * 2_000 * 8
    assert shuffle_bytes[1] - shuffle_bytes[0] < total_shingle_bytes / 2
