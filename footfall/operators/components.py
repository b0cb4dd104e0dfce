"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020)."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    explode,
    greatest,
    least,
    lit,
    struct,
    xxhash64,
)

from footfall.scratch import ScratchTables, materialize


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` of the edges ``a``-``b`` with its ``component``, identified by one of its nodes.

    Each iteration labels a node with the minimum among itself and its neighbours, then contracts nodes
    that share a label. The graph is expected to shrink by a constant factor per iteration, so even a
    long chain takes a logarithmic number of iterations. Adjacency lists are never built.
    """
    with ScratchTables() as scratch:
        edges = scratch.keep(edges.select("a", "b"))
        levels = []
        for iteration in count():
            levels.append(scratch.keep(_select_min_neighbours(edges, iteration)))
            edges = scratch.keep(_contract_edges(edges, levels[-1]), replacing=edges)
            if edges.isEmpty():
                break
        components = levels.pop()
        for labels in reversed(levels):
            parent_labels = components.select(
                col("node").alias("component"), col("component").alias("later")
            )
            components = labels.join(parent_labels, "component", "left").select(
                "node", coalesce("later", "component").alias("component")
            )
        return materialize(components)


def _select_min_neighbours(edges: DataFrame, iteration: int) -> DataFrame:
    """Label each node with the minimum among itself and its neighbours.

    The first iteration orders by node ID, which collapses stars immediately; later ones order by a hash.
    """

    def sort_key(endpoint: str) -> Column:
        priority = xxhash64(lit(iteration), endpoint) if iteration else lit(0)
        return struct(priority.alias("draw"), col(endpoint).alias("node"))

    min_endpoint = least(sort_key("a"), sort_key("b"))
    candidates = edges.select(
        explode(array("a", "b")).alias("node"), min_endpoint.alias("offer")
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, labels: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = edges.join(labels.toDF(endpoint, f"label_{endpoint}"), endpoint)
    label_cols = ("label_a", "label_b")
    cross_edges = edges.filter(col("label_a") != col("label_b"))
    return cross_edges.select(
        least(*label_cols).alias("a"), greatest(*label_cols).alias("b")
    ).distinct()
