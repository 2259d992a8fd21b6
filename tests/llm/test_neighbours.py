"""Tests for approximate nearest neighbour search, with recall measured against brute force."""

import math
from collections import defaultdict

import numpy as np
import pytest

from tests.llm.corpus import read_table_rows, with_conflicting_columns
from tests.support import counting_shuffles, create_df
from twinledger.llm.graph_search import search
from twinledger.llm.neighbour_graph import NNDescentConfig, build_graph
from twinledger.llm.queries import nearest_neighbours

SCHEMA = "vec_id bigint, embedding array<float>"


def compute_recall(results_df, vectors, k):
    """Return recall@k, asserting that each query has ``k`` ranked results with exact scores."""
    vectors = np.asarray(vectors, dtype=np.float64)
    results_by_query = defaultdict(list)
    for row in sorted(results_df.collect()):
        results_by_query[row.query_id].append(row)
    assert sorted(results_by_query) == list(range(0, len(vectors), 20))
    hits = 0
    for query_id, rows in results_by_query.items():
        scores = (vectors * vectors[query_id]).sum(axis=1)
        scores[query_id] = -math.inf
        ids = [row.vec_id for row in rows]
        assert [row.rank for row in rows] == list(range(1, k + 1))
        assert [row.score for row in rows] == pytest.approx(scores[ids], rel=1e-12)
        assert rows == sorted(rows, key=lambda row: (-row.score, row.vec_id))
        hits += len(set(ids) & set(np.argsort(-scores, kind="stable")[:k]))
    return hits / k / len(results_by_query)


def test_shared_block_search_handles_clusters_duplicates_and_varying_norms(
    spark, monkeypatch
):
    monkeypatch.setattr("twinledger.llm.graph_search._SHARE_VALUES", 10_000)
    rng = np.random.default_rng(1)
    clusters = np.repeat(rng.normal(size=(20, 32)), 100, axis=0) + rng.normal(
        0, 0.02, (2000, 32)
    )
    scaled = rng.normal(size=(2000, 32)) * rng.lognormal(0, 0.3, (2000, 1))
    duplicates = np.repeat(rng.normal(size=(1, 32)), 2000, axis=0)
    vectors = rng.permutation(np.vstack([clusters, scaled, duplicates])).astype(
        np.float32
    )

    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    graph = build_graph(df)
    assert (graph.size, graph.members.count()) == (4001, 6000)
    assert (
        compute_recall(search(graph, df.where("vec_id % 20 = 0"), 20), vectors, 20)
        > 0.95
    )


def test_beam_width_increases_to_meet_min_recall(spark):
    vectors = np.random.default_rng(3).normal(size=(2000, 48)).astype(np.float32)
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    graph = build_graph(df, NNDescentConfig(degree=12))
    queries_df = df.where("vec_id % 20 = 0")
    assert (
        compute_recall(
            search(graph, queries_df, 20, beam=24, min_recall=0), vectors, 20
        )
        < 0.9
    )
    assert (
        compute_recall(
            search(graph, queries_df, 20, beam=24, min_recall=0.91), vectors, 20
        )
        > 0.9
    )


def test_nn_descent_finds_most_true_neighbours(spark):
    vectors = np.random.default_rng(2).normal(size=(3000, 8))
    vectors = (vectors / np.linalg.norm(vectors, axis=1, keepdims=True)).astype(
        np.float32
    )
    graph = build_graph(
        create_df(spark, SCHEMA, enumerate(vectors.tolist())),
        NNDescentConfig(degree=12),
    )
    true_neighbours = np.argsort(-vectors @ vectors.T)[:, 1:13]
    hits = [
        len(set(row.circle) & set(true_neighbours[row.node]))
        for row in graph.nodes.collect()
    ]
    assert np.mean(hits) > 0.9 * 12


def test_search_skips_invalid_vectors_and_deduplicates_ids(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        (0, [1.0, 0.0]),
        (0, [1.0, 0.0]),
        (3, [2.0, 5.0]),
        (2, [2.0, 1.0]),
        (1, [-1.0]),
    ]
    rows += [(4, [2.0**100, 0.0, 7.0]), (4, [0.5, 0.0]), (None, [9.0, 9.0])]
    rows += enumerate(invalid_vectors, 5)
    df = with_conflicting_columns(create_df(spark, SCHEMA, rows))
    results_df = search(build_graph(df), df.where("vec_id = 0 OR vec_id > 4"), 20)
    expected = [(0, 1, 4, 2.0**100), (0, 2, 2, 2.0), (0, 3, 3, 2.0), (0, 4, 1, -1.0)]
    assert sorted(results_df.collect()) == expected


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]])
def test_search_returns_no_results_without_other_vectors(spark, rows):
    graph = build_graph(create_df(spark, SCHEMA, rows))
    assert search(graph, create_df(spark, SCHEMA, [(0, [1.0])]), 5).collect() == []


def test_nearest_neighbours_query_has_high_recall(spark, data_root):
    data_dir = str(data_root / "sf0.1")
    embeddings = sorted(
        (row["vec_id"], row["embedding"])
        for row in read_table_rows(data_dir, "embeddings")
    )
    assert (
        compute_recall(
            nearest_neighbours(spark, data_dir),
            [vector for _, vector in embeddings],
            20,
        )
        > 0.95
    )


def test_iterations_and_hops_do_not_reshuffle_vectors(spark):
    vectors = np.random.default_rng(4).normal(size=(7000, 64)).astype(np.float32)
    df = create_df(spark, SCHEMA, enumerate(vectors.tolist()))
    with counting_shuffles(spark) as shuffle_metrics:
        graph = build_graph(df)
        assert (
            compute_recall(search(graph, df.where("vec_id % 20 = 0"), 20), vectors, 20)
            > 0.95
        )
    assert 0 < shuffle_metrics["bytes"] < 15 * vectors.nbytes
    assert (graph.shards, graph.nodes.count()) == (3, 7000)
