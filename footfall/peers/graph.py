"""Centrality and community detection on the company transition graph."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, lit, when

from footfall.functions.numbers import arg_max
from footfall.operators.joins import join_to_edges, graph_shuffle_settings
from footfall.peers.moves import top_peers
from footfall.scratch import ScratchTables, materialize

# Number of iterations per query plan before the lineage is truncated.
_CHECKPOINT_INTERVAL = 5
# Leaves a margin below the 0.5 that the PageRank error bound allows.
_CONVERGENCE_FACTOR = 0.4


def pagerank(
    transitions: DataFrame,
    damping: float = 0.85,
    tolerance: float = 1e-3,
    max_steps: int = 1000,
) -> DataFrame:
    """Return each company's weighted in- and out-degree, and its PageRank within the relative ``tolerance``.

    Scores solve ``score = teleport + damping * inflow``. Any ``teleport`` gives the same solution up to
    scale, so it is adjusted at each checkpoint to keep the total constant. This removes the slowest-decaying
    error component. Once no score changes by more than a fraction e of ``teleport``, each has a relative
    error of at most e, or 2e after the scores are normalised to sum to 1.
    """
    nodes = materialize(_compute_degrees(transitions))
    # A zero-weight self-loop keeps every company in the result and carries its previous score forward.
    edges = materialize(
        transitions.join(nodes, "cik")
        .select("cik", "peer_cik", (col("moves") / col("moves_out")).alias("share"))
        .union(nodes.select("cik", col("cik").alias("peer_cik"), lit(0.0)))
    )
    delta = col("score") - col("previous")
    scores = nodes.select("cik", lit(1.0).alias("score"))
    teleport = 1 - damping
    scratch = ScratchTables()
    with graph_shuffle_settings(
        nodes, edges, transitions.sparkSession.sparkContext.defaultParallelism
    ):
        for _ in range(0, max_steps, _CHECKPOINT_INTERVAL):
            previous_scores = scores
            for _ in range(_CHECKPOINT_INTERVAL):
                scores = _pagerank_step(scores, edges, damping, teleport)
            scores = scratch.keep(scores, replacing=previous_scores)
            total, max_delta, mean_delta = scores.agg(
                F.sum("score"), F.max(F.abs(delta)), avg(delta)
            ).first()
            if total is None or max_delta <= _CONVERGENCE_FACTOR * tolerance * teleport:
                return nodes.join(scores, "cik").select(
                    *nodes.columns, (col("score") / lit(total)).alias("score")
                )
            teleport -= mean_delta
    raise RuntimeError(
        f"PageRank did not reach a tolerance of {tolerance} in {max_steps} steps"
    )


def detect_communities(transitions: DataFrame, num_steps: int = 10) -> DataFrame:
    """Run label propagation over companies that are mutual top peers.

    In each step, every company adopts the label with the most votes. Each edge votes with its
    weight, and a company votes for its own label with its maximum edge weight. A company's degree
    is bounded by the number of top peers, so its votes fit in one partition.
    """
    peers = top_peers(transitions).select("cik", "peer_cik", "moves")
    mutual_edges = materialize(
        peers.join(
            peers.toDF("peer_cik", "cik", "moves_back"), ["cik", "peer_cik"]
        ).select(
            "cik",
            col("peer_cik").alias("voter"),
            (col("moves") + col("moves_back")).alias("weight"),
        )
    )
    self_loops = (
        mutual_edges.groupBy("cik")
        .agg(F.max("weight").alias("weight"))
        .withColumn("voter", col("cik"))
    )
    edges = materialize(mutual_edges.unionByName(self_loops))
    labels = self_loops.select("cik", col("cik").alias("community"))
    scratch, checkpoint = ScratchTables(), None
    for step in range(1, num_steps + 1):
        labels = (
            labels.withColumnRenamed("cik", "voter")
            .join(edges, "voter")
            .repartition("cik")
            .groupBy("cik", "community")
            .agg(F.sum("weight").alias("votes"))
            .groupBy("cik")
            .agg(arg_max("community", by="votes").alias("community"))
        )
        if step % _CHECKPOINT_INTERVAL == 0 or step == num_steps:
            labels = checkpoint = scratch.keep(labels, replacing=checkpoint)
    sizes = labels.groupBy("community").agg(count("*").alias("members"))
    return labels.join(sizes, "community").select("cik", "community", "members")


def _compute_degrees(transitions: DataFrame) -> DataFrame:
    outgoing = transitions.select(
        "cik", lit(0).alias("moves_in"), col("moves").alias("moves_out")
    )
    endpoints = outgoing.union(transitions.select("peer_cik", "moves", lit(0)))
    return endpoints.groupBy("cik").agg(
        F.sum("moves_in").alias("moves_in"), F.sum("moves_out").alias("moves_out")
    )


def _pagerank_step(
    scores: DataFrame, edges: DataFrame, damping: float, teleport: float
) -> DataFrame:
    """Run one PageRank iteration and return each company's new ``score`` and its ``previous`` one."""
    inflow = F.sum(col("score") * col("share"))
    previous_score = F.max(when(col("cik") == col("peer_cik"), col("score")))
    return (
        join_to_edges(scores, edges, "cik", "peer_cik")
        .groupBy("peer_cik")
        .agg(
            (teleport + damping * inflow).alias("score"),
            previous_score.alias("previous"),
        )
        .withColumnRenamed("peer_cik", "cik")
    )
