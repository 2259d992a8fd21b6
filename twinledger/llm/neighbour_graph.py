"""Build an inner-product k-nearest-neighbour graph with NN-descent, in shards of bounded size.

Spark partitions the vectors into shards, and each shard's graph is initialised randomly. A node's
adjacency list (the ``circle`` column) holds its forward and reverse neighbours. Nodes in the same
list are neighbours of neighbours, so each iteration compares them, and every node keeps the best
candidates seen so far. See Dong, Charikar and Li, "Efficient k-nearest neighbor graph construction
for generic similarity measures" (2011).

Edges never cross shards, so the iterations need no shuffle. Identical vectors share one node.
"""

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import any_value, col, count, lit, zeroifnull

from twinledger.llm.arrays import lengths_to_offsets, to_list_array
from twinledger.llm.vectors import (
    to_padded_matrix,
    repartition_and_group,
    filter_valid_vectors,
)
from twinledger.operators.ordered import with_running_totals
from twinledger.runtime import materialize

# Per-shard limits on the number of vectors and on the total number of vector elements.
_SHARD_NODES = 2**15
_SHARD_VALUES = 2**23
# Smaller tables still get this many shards, provided each has enough nodes for a graph.
_FEW_SHARDS = 12
_FEW_NODES = 2**11
# Approximate number of vector elements or inner products per batch of adjacency lists.
_STEP_VALUES = 2**17
# Hash slots per neighbour in the known-pairs table. Collisions delay about one in this many new
# pairs by an iteration.
_MARKS = 32


@dataclass(frozen=True)
class NNDescentConfig:
    """Parameters for NN-descent graph construction.

    Each node keeps its ``degree`` nearest neighbours. The descent stops once an iteration replaces
    at most ``settled_share`` of the edges. Each node then gets ``shortcuts`` random edges to
    connect separate clusters.
    """

    degree: int = 32
    settled_share: float = 0.25
    max_iterations: int = 20
    shortcuts: int = 2


@dataclass(frozen=True)
class NeighbourGraph:
    """A sharded nearest-neighbour graph.

    ``nodes`` holds each node's ``embedding`` and adjacency list (``circle``), and ``members`` maps
    vector ids to nodes. The ``size`` nodes are numbered from 0 in order of their minimum vector id.
    A node's shard is its number modulo ``shards``, and ``width`` is the maximum vector dimension.
    """

    nodes: DataFrame
    members: DataFrame
    size: int
    width: int
    shards: int


def build_graph(
    vectors: DataFrame, config: NNDescentConfig = NNDescentConfig()
) -> NeighbourGraph:
    """Index the (``vec_id``, ``embedding``) rows that pass ``filter_valid_vectors``."""
    valid_vectors = materialize(filter_valid_vectors(vectors))
    nodes = materialize(_assign_node_ids(valid_vectors))
    num_nodes, max_dim = nodes.agg(
        count("*"), zeroifnull(F.max(F.size("embedding")))
    ).first()
    min_shards = math.ceil(
        max(num_nodes / _SHARD_NODES, num_nodes * max_dim / _SHARD_VALUES, 1)
    )
    num_shards = max(min_shards, min(num_nodes // _FEW_NODES, _FEW_SHARDS))

    def build_shard_graph(shard: pa.Table) -> pa.Table:
        shard = shard.drop_columns("shard").sort_by("node")
        indices, offsets = _run_nn_descent(
            to_padded_matrix(shard["embedding"], max_dim).astype(np.float64), config
        )
        return shard.append_column(
            "circle", to_list_array(shard["node"].to_numpy()[indices], offsets)
        )

    sharded_nodes = repartition_and_group(
        nodes.withColumn("shard", col("node") % num_shards), "shard"
    )
    schema = f"{nodes.schema.toNullable().toDDL()}, circle array<bigint>"
    graph = materialize(sharded_nodes.applyInArrow(build_shard_graph, schema))
    members = valid_vectors.join(graph.select("digest", "node"), "digest").select(
        "node", "vec_id"
    )
    return NeighbourGraph(graph, members.distinct(), num_nodes, max_dim, num_shards)


def _assign_node_ids(vectors: DataFrame) -> DataFrame:
    distinct_vectors = vectors.groupBy("digest").agg(
        F.min("vec_id").alias("first_id"),
        any_value("embedding").alias("embedding"),
        lit(0).alias("graph"),
        lit(1).alias("one"),
    )
    numbered = with_running_totals(
        materialize(distinct_vectors), ["graph"], ["first_id", "digest"], ["one"]
    )
    return numbered.select(
        (col("one_through") - 1).alias("node"), "digest", "embedding"
    )


def _run_nn_descent(
    vectors: np.ndarray, config: NNDescentConfig
) -> tuple[np.ndarray, np.ndarray]:
    """Return a shard's final adjacency lists as flattened row indices and list offsets."""
    num_nodes = len(vectors)
    rng = np.random.default_rng(0)
    node_ids = np.arange(num_nodes)[:, None]
    neighbours = rng.integers(num_nodes, size=(num_nodes, config.degree))
    scores = np.full(neighbours.shape, -np.inf)
    for _ in range(config.max_iterations):
        candidates = _propose_candidates(
            vectors, _build_adjacency_lists(neighbours, scores), neighbours, scores, rng
        )
        neighbours, scores, num_replaced = _update_neighbours(
            neighbours, scores, *candidates
        )
        if num_replaced <= config.settled_share * neighbours.size:
            break

    shortcuts = rng.integers(num_nodes, size=(num_nodes, config.shortcuts))
    adjacency = np.sort(
        np.hstack([_build_adjacency_lists(neighbours, scores), shortcuts])
    )
    keep_mask = (np.diff(adjacency, prepend=-1) > 0) & (adjacency != node_ids)
    return adjacency[keep_mask], lengths_to_offsets(keep_mask.sum(axis=1))


def _build_adjacency_lists(neighbours: np.ndarray, scores: np.ndarray) -> np.ndarray:
    """Concatenate each node's nearest neighbours with an equal number of reverse neighbours."""
    sources = np.indices(neighbours.shape)[0].ravel()
    reverse_neighbours, _, _ = _select_top_edges(
        neighbours.ravel(), sources, scores.ravel(), neighbours.shape
    )
    return np.hstack([neighbours, reverse_neighbours])


def _propose_candidates(
    vectors: np.ndarray,
    adjacency: np.ndarray,
    neighbours: np.ndarray,
    scores: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return candidate edges as (sources, targets, scores).

    Each node in an adjacency list is paired with its best new match in that list, provided the
    match scores higher than the node's worst current neighbour.
    """
    node_ids = np.arange(len(vectors))[:, None]
    num_slots = _MARKS * neighbours.shape[1]
    node_slots = rng.permutation(len(vectors)) % num_slots
    known_pairs = np.zeros((len(vectors), num_slots), dtype=bool)
    known_pairs[
        node_ids,
        node_slots[
            np.hstack([node_ids, np.where(scores > -np.inf, neighbours, node_ids)])
        ],
    ] = True

    targets = np.empty_like(adjacency)
    candidate_scores = np.empty(adjacency.shape)
    list_size = adjacency.shape[1]
    batch_size = _STEP_VALUES // (list_size * max(list_size, vectors.shape[1])) + 1
    for start in range(0, len(adjacency), batch_size):
        batch = slice(start, start + batch_size)
        batch_nodes = adjacency[batch]
        batch_vectors = vectors.take(batch_nodes, axis=0)
        products = batch_vectors @ batch_vectors.transpose(0, 2, 1)
        pair_slots = (batch_nodes * num_slots)[:, :, None] + node_slots[batch_nodes][
            :, None, :
        ]
        np.putmask(products, known_pairs.take(pair_slots), -np.inf)
        best_indices = products.argmax(axis=2)
        targets[batch] = np.take_along_axis(batch_nodes, best_indices, axis=1)
        candidate_scores[batch] = np.take_along_axis(
            products, best_indices[:, :, None], axis=2
        )[:, :, 0]
    is_improvement = candidate_scores > scores[:, -1][adjacency]
    return (
        adjacency[is_improvement],
        targets[is_improvement],
        candidate_scores[is_improvement],
    )


def _update_neighbours(
    neighbours: np.ndarray,
    scores: np.ndarray,
    sources: np.ndarray,
    targets: np.ndarray,
    candidate_scores: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge in candidate edges and return the neighbours, their scores and the new edge count."""
    _, unique_indices = np.unique(
        sources * len(neighbours) + targets, return_index=True
    )
    existing_edges = np.nonzero(scores > -np.inf)
    neighbours, scores, edge_indices = _select_top_edges(
        np.append(sources[unique_indices], existing_edges[0]),
        np.append(targets[unique_indices], neighbours[existing_edges]),
        np.append(candidate_scores[unique_indices], scores[existing_edges]),
        neighbours.shape,
    )
    return neighbours, scores, np.count_nonzero(edge_indices < len(unique_indices))


def _select_top_edges(
    sources: np.ndarray, targets: np.ndarray, scores: np.ndarray, shape: tuple[int, int]
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each source's top-k targets (padded with self-loops), scores and input edge indices."""
    order = np.argsort(-scores)
    order = order[
        np.argsort(sources[order].astype(np.min_scalar_type(shape[0])), kind="stable")
    ]
    counts = np.bincount(sources, minlength=shape[0])
    edge_indices = order[
        np.arange(len(order)) - np.repeat(lengths_to_offsets(counts)[:-1], counts)
        < shape[1]
    ]
    top_targets = np.indices(shape)[0]
    top_scores = np.full(shape, -np.inf)
    is_filled = np.arange(shape[1]) < counts[:, None]
    top_targets[is_filled], top_scores[is_filled] = (
        targets[edge_indices],
        scores[edge_indices],
    )
    return top_targets, top_scores, edge_indices
