"""Distributed connected components for graphs that are too large for one machine.

This alternates the large-star and small-star steps of Kiveris et al., "Connected Components in
MapReduce and Beyond" (2014). The number of edges never grows, and long chains shrink geometrically.
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit, when

from twinledger.functions.columns import explode_records
from twinledger.operators.skew import join_materialized_key_stats
from twinledger.runtime import materialize


def connected_components(pairs: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, the smallest reachable id.

    Component roots have no output row. Self-loops, duplicate edges and edges with a null endpoint
    are ignored.
    """
    endpoints = greatest(*pairs.columns).alias("node"), least(*pairs.columns).alias(
        "lower"
    )
    edges = pairs.select(*endpoints).where("node != lower")
    for step in cycle((_large_star, _small_star)):
        edges = materialize(edges.distinct())
        unconverged_nodes = materialize(_find_unconverged_nodes(edges))
        if unconverged_nodes.count() == 0:
            return edges.withColumnRenamed("lower", "component")
        edges = step(edges, unconverged_nodes)


def _find_unconverged_nodes(edges: DataFrame) -> DataFrame:
    """Return nodes that are neither star centres nor star leaves, with their smallest neighbour."""
    endpoints = explode_records(
        [{"node": "node", "lower": "lower"}, {"node": "lower", "lower": lit(None)}]
    )
    return (
        edges.select(endpoints)
        .groupBy("node")
        .agg(F.min("lower").alias("lowest"), count("*").alias("degree"))
        .where("lowest IS NOT NULL AND degree > 1")
    )


def _large_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to its smallest neighbour."""
    node_stats = unsettled.withColumnRenamed("node", "lower")
    joined = join_materialized_key_stats(
        edges, node_stats, ["lower"], size="degree", how="left"
    )
    return joined.select("node", coalesce("lowest", "lower").alias("lower"))


def _small_star(edges: DataFrame, unsettled: DataFrame) -> DataFrame:
    """Reconnect each node's other smaller neighbours to its smallest neighbour."""
    joined = join_materialized_key_stats(
        edges, unsettled, ["node"], size="degree", how="left"
    )
    node = when(col("lower") > col("lowest"), col("lower")).otherwise(col("node"))
    return joined.select(node.alias("node"), coalesce("lowest", "lower").alias("lower"))
