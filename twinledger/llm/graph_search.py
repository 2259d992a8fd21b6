"""Batch approximate nearest neighbour (ANN) search using beam search over a neighbour graph.

Queries are replicated to every shard of the graph, and the per-shard results are merged. Within a
shard, each query maintains a *beam* of the highest-scoring nodes visited so far. Each iteration
scores the neighbours of the best unexpanded nodes and prunes the beam. Traversal needs no shuffle,
and the cost per query scales with the beam width and the number of shards.

Recall is first measured against a brute-force search on a sample of the queries. The beam width is
doubled while recall is below the target.
"""

import logging
import math
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    pmod,
    sequence,
    xxhash64,
)

from twinledger.llm.arrays import from_list_array
from twinledger.llm.frames import map_large_rows
from twinledger.llm.neighbour_graph import NeighbourGraph
from twinledger.llm.vectors import (
    to_padded_matrix,
    top_k_per_group,
    repartition_and_group,
    filter_valid_vectors,
)
from twinledger.runtime import materialize

_log = logging.getLogger(__name__)

PROBE_QUERIES = 100

_MAX_BEAM = 2**14
# Split the queries across tasks when their vectors and beams exceed this many values in total.
_SHARE_VALUES = 2**21


def search(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int,
    *,
    beam: int = 256,
    min_recall: float = 0.95
) -> DataFrame:
    """Return the approximate ``k`` nearest neighbours of each query.

    The output columns are ``query_id``, ``rank``, ``vec_id`` and ``score``. ``queries`` has the same
    schema as the graph's input and is filtered with ``filter_valid_vectors``. A query never matches
    its own id. Scores are exact double-precision inner products, with ties broken by the smaller id.
    If an id has multiple vectors, on either side, its highest score is used.

    The initial beam width is ``beam`` divided by the square root of the shard count, because each
    shard holds fewer of the nearest neighbours as the shard count grows.
    """
    beam = max(math.ceil(beam / math.sqrt(graph.shards)), k + 1)
    walks = materialize(_init_walks(graph, filter_valid_vectors(queries).distinct()))
    probes = materialize(
        walks.orderBy(xxhash64("query_id", "embedding")).limit(PROBE_QUERIES)
    )
    ground_truth = materialize(_brute_force_search(graph, probes, k + 1))
    while True:
        recall = _compute_recall(
            ground_truth, _search_all_shards(graph, probes, beam, k + 1)
        )
        _log.info("recall is %.3f with a beam of %d", recall, beam)
        if recall >= min_recall or beam >= min(graph.size / graph.shards, _MAX_BEAM):
            break
        beam *= 2
    if recall < min_recall:
        _log.warning(
            "recall stays at %.3f; build the graph with a larger degree", recall
        )

    members_df = top_k_per_group(graph.members, "node", ["vec_id"], k + 1)
    scored_df = (
        _search_all_shards(graph, walks, beam, k + 1)
        .join(members_df, "node")
        .where("vec_id != query_id")
        .groupBy("query_id", "vec_id")
        .agg(F.max("score").alias("score"))
    )
    ranked_df = top_k_per_group(scored_df, "query_id", [desc("score"), "vec_id"], k)
    return ranked_df.select("query_id", "rank", "vec_id", "score")


def _init_walks(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Assign each query a unique ``walk`` id and look up its graph node (``own``, -1 if absent)."""
    return queries.join(graph.nodes.select("digest", "node"), "digest", "left").select(
        monotonically_increasing_id().alias("walk"),
        col("vec_id").alias("query_id"),
        "embedding",
        coalesce("node", lit(-1)).alias("own"),
    )


def _search_all_shards(
    graph: NeighbourGraph, walks: DataFrame, beam: int, k: int
) -> DataFrame:
    """Return the top ``k`` nodes per walk across all shards, with their ``score``."""
    dim, num_shards = graph.width, graph.shards

    def explode_range(n: int) -> Column:
        return explode(sequence(lit(0).cast("bigint"), lit(n - 1)))

    def search_group(query_table: pa.Table, node_table: pa.Table) -> pa.Table:
        return _search_shard(
            query_table, node_table.sort_by("node"), dim, num_shards, beam, k
        )

    num_salts = walks.count() * (dim + beam) // _SHARE_VALUES + 1
    salt = pmod(xxhash64("walk"), lit(num_salts)).alias("share")
    queries_df = walks.select(
        explode_range(num_shards).alias("shard"), salt, *walks.columns
    )
    shard = (col("node") % num_shards).alias("shard")
    nodes_df = graph.nodes.select(
        shard, explode_range(num_salts).alias("share"), "node", "embedding", "circle"
    )
    cogrouped = repartition_and_group(queries_df, "shard", "share").cogroup(
        repartition_and_group(nodes_df, "shard", "share")
    )
    candidates_df = cogrouped.applyInArrow(
        search_group, "walk bigint, query_id bigint, node bigint, score double"
    )
    return top_k_per_group(candidates_df, "walk", [desc("score"), "node"], k).drop(
        "rank"
    )


def _search_shard(
    query_table: pa.Table,
    node_table: pa.Table,
    dim: int,
    num_shards: int,
    beam: int,
    k: int,
) -> pa.Table:
    """Return the top ``k`` nodes per walk within one shard.

    The entry points are evenly spaced nodes, plus the query's own node if it is in this shard.
    """
    num_nodes, k = node_table.num_rows, min(k, node_table.num_rows)
    node_ids = node_table["node"].to_numpy()
    vectors = to_padded_matrix(node_table["embedding"], dim).astype(np.float64)
    neighbour_ids, offsets = from_list_array(node_table["circle"])
    degrees = np.diff(offsets)
    adjacency, col_indices = np.indices((num_nodes, degrees.max(initial=0)))
    adjacency[col_indices < degrees[:, None]] = neighbour_ids // num_shards

    seed_rows = (
        np.linspace(0, num_nodes - 1, min(num_nodes, beam)).round().astype(np.int64)
    )
    queries = to_padded_matrix(query_table["embedding"], dim).astype(np.float64)
    rows = np.empty((len(queries), k), np.int64)
    scores = np.empty((len(queries), k))
    for i, (query, query_node) in enumerate(
        zip(queries, query_table["own"].to_pylist())
    ):
        in_shard = (
            query_node
            in node_ids[query_node // num_shards : query_node // num_shards + 1]
        )
        entry_points = (
            np.append(seed_rows, query_node // num_shards) if in_shard else seed_rows
        )
        rows[i], scores[i] = (
            arr[:k]
            for arr in _beam_search(vectors, adjacency, query, entry_points, beam)
        )
    results = query_table.select(["walk", "query_id"]).take(
        np.repeat(np.arange(len(queries)), k)
    )
    results = results.append_column("node", pa.array(node_ids[rows.ravel()]))
    return results.append_column("score", pa.array(scores.ravel()))


def _beam_search(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    query: np.ndarray,
    candidates: np.ndarray,
    beam: int,
) -> tuple[np.ndarray, np.ndarray]:
    """Search until the whole beam is expanded; return its row indices and scores, best first."""
    visited, expanded = np.zeros((2, len(vectors)), dtype=bool)
    rows, scores = np.empty(0, np.int64), np.empty(0)
    while candidates.size:
        prev_visited = visited.copy()
        visited[candidates] = True
        new_rows = (visited != prev_visited).nonzero()[0]
        new_scores = np.einsum("ij,j", vectors.take(new_rows, axis=0), query)
        meets_cutoff = new_scores >= (scores[-1] if len(rows) == beam else -np.inf)
        rows = np.concatenate([rows, new_rows[meets_cutoff]])
        scores = np.concatenate([scores, new_scores[meets_cutoff]])
        top_indices = np.lexsort((rows, -scores))[:beam]
        rows = rows[top_indices]
        scores = scores[top_indices]
        frontier = rows[~expanded[rows]][: beam // 4 + 1]
        expanded[frontier] = True
        candidates = adjacency[frontier].ravel()
    return rows, scores


def _brute_force_search(graph: NeighbourGraph, walks: DataFrame, k: int) -> DataFrame:
    """Return the exact top ``k`` nodes for a small set of walks, in one scan of all vectors."""
    probes = walks.toArrow()
    walk_ids = probes["walk"].to_numpy()
    queries = to_padded_matrix(probes["embedding"], graph.width)

    def search_batch(nodes: pa.RecordBatch) -> pa.RecordBatch:
        nodes = nodes.sort_by("node")
        scores = (
            queries.astype(np.float64)
            @ to_padded_matrix(nodes["embedding"], queries.shape[1]).T
        )
        top_indices = np.argsort(-scores, kind="stable")[:, :k]
        return pa.record_batch(
            {
                "walk": np.repeat(walk_ids, top_indices.shape[1]),
                "node": nodes["node"].take(top_indices.ravel()),
                "score": np.take_along_axis(scores, top_indices, axis=1).ravel(),
            }
        )

    vectors_df = graph.nodes.select("node", "embedding")
    candidates_df = _map_batches(
        vectors_df, search_batch, "walk bigint, node bigint, score double"
    )
    return top_k_per_group(candidates_df, "walk", [desc("score"), "node"], k).select(
        "walk", "node"
    )


def _compute_recall(ground_truth: DataFrame, results: DataFrame) -> float:
    hit = col("score").isNotNull().cast("double")
    recall = (
        ground_truth.join(results, ["walk", "node"], "left").agg(avg(hit)).first()[0]
    )
    return 1.0 if recall is None else recall


def _map_batches(
    df: DataFrame, func: Callable[[pa.RecordBatch], pa.RecordBatch], schema: str
) -> DataFrame:
    return map_large_rows(df, lambda batches: map(func, batches), schema)
