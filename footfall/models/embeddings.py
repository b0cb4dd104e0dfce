"""Company embeddings that place consecutively viewed companies close together.

The embeddings are the leading eigenvectors of the random walk between companies, computed by
subspace iteration: random vectors are repeatedly averaged with their neighbours' until only
neighbourhood-level structure remains. Each step is a join and an aggregation, so unlike Word2Vec,
no single machine has to hold all the vectors.
"""

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, lit, transform, xxhash64

from footfall.functions.numbers import l2_norm
from footfall.operators.joins import join_to_edges, graph_shuffle_settings
from footfall.scratch import ScratchTables, materialize

_CHECKPOINT_INTERVAL = 3
# Dimensions are smoothed independently. Splitting by dimension rather than by edge shuffles no extra partial sums.
_DIMENSION_GROUPS = 4
_MIN_TASKS_PER_GROUP = 3
# Self-loop weight, which stops two connected companies from simply swapping vectors at each step.
_SELF_WEIGHT = 0.3
# Eigenvalues below this fraction of the largest are rounding noise, and are dropped rather than amplified.
_EPSILON = 1e-12


def compute_company_embeddings(
    transitions: DataFrame, dimensions: int = 32, steps: int = 6, seed: int = 1
) -> DataFrame:
    """Compute a unit-length ``embedding`` for each company with a transition; dot products measure similarity.

    The ``moves`` column counts inbound and outbound transitions, indicating how reliable the embedding is.
    """
    undirected = transitions.union(transitions.select("peer_cik", "cik", "moves"))
    companies = materialize(
        undirected.groupBy("cik").agg(F.sum("moves").alias("all_moves"))
    )
    edges = materialize(
        undirected.join(companies, "cik")
        .select(
            "cik",
            "peer_cik",
            ((1 - _SELF_WEIGHT) * col("moves") / col("all_moves")).alias("weight"),
        )
        .union(companies.select("cik", col("cik").alias("peer_cik"), lit(_SELF_WEIGHT)))
    )

    dim_cols = [f"v{i}" for i in range(dimensions)]
    random_init = [
        (xxhash64(lit(seed), lit(dim), "cik") / 2.0**63).alias(dim) for dim in dim_cols
    ]
    groups = [
        dim_cols[start::_DIMENSION_GROUPS]
        for start in range(min(_DIMENSION_GROUPS, dimensions))
    ]
    n_tasks = max(
        _MIN_TASKS_PER_GROUP,
        transitions.sparkSession.sparkContext.defaultParallelism // len(groups),
    )
    vectors = companies.select("cik", *random_init)
    scratch, checkpoint = ScratchTables(), None
    for step in range(0, steps, _CHECKPOINT_INTERVAL):
        parts = [
            _smooth_vectors(
                vectors, edges, group, min(_CHECKPOINT_INTERVAL, steps - step)
            )
            for group in groups
        ]
        smoothed = reduce(lambda acc, part: acc.join(part, "cik"), parts).select(
            "cik", *dim_cols
        )
        with graph_shuffle_settings(companies, edges, n_tasks):
            checkpoint = scratch.keep(smoothed, replacing=checkpoint)
        vectors = _whiten_vectors(checkpoint, dim_cols)

    unit_vector = transform(
        "vector", lambda value: (value / col("length")).cast("float")
    )
    return (
        vectors.select("cik", array(*dim_cols).alias("vector"))
        .withColumn("length", l2_norm(col("vector")))
        .join(companies, "cik")
        .select("cik", col("all_moves").alias("moves"), unit_vector.alias("embedding"))
    )


def _smooth_vectors(
    vectors: DataFrame, edges: DataFrame, dim_cols: list[str], steps: int
) -> DataFrame:
    """Apply ``steps`` rounds of weighted neighbour averaging to the dimensions in ``dim_cols``."""
    averages = [F.sum(col("weight") * col(dim)).alias(dim) for dim in dim_cols]
    for _ in range(steps):
        peers = vectors.select(col("cik").alias("peer_cik"), *dim_cols)
        vectors = (
            join_to_edges(peers, edges, "peer_cik", "cik").groupBy("cik").agg(*averages)
        )
    return vectors


def _whiten_vectors(vectors: DataFrame, dim_cols: list[str]) -> DataFrame:
    """Re-orthonormalise the dimensions so that smoothing doesn't collapse them onto a single direction."""
    n_dims = len(dim_cols)

    def to_matrix(batch: pa.RecordBatch) -> np.ndarray:
        return np.column_stack([batch[dim].to_numpy() for dim in dim_cols])

    def compute_partial_gram(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        products = sum(
            (matrix.T @ matrix for matrix in map(to_matrix, batches)),
            np.zeros((n_dims, n_dims)),
        )
        yield pa.record_batch(
            {"cell": np.arange(n_dims * n_dims), "product": products.ravel()}
        )

    cells = (
        vectors.mapInArrow(compute_partial_gram, "cell bigint, product double")
        .groupBy("cell")
        .sum("product")
    )
    gram = np.zeros(n_dims * n_dims)
    for cell, product in cells.collect():
        gram[cell] = product
    eigenvalues, eigenvectors = np.linalg.eigh(gram.reshape(n_dims, n_dims))
    above_cutoff = eigenvalues > _EPSILON * eigenvalues.max()
    whitening = (
        eigenvectors[:, above_cutoff]
        / np.sqrt(eigenvalues[above_cutoff])
        @ eigenvectors[:, above_cutoff].T
    )

    def apply_whitening(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.record_batch(
                [batch["cik"], *(whitening @ to_matrix(batch).T)],
                names=["cik", *dim_cols],
            )

    return vectors.mapInArrow(apply_whitening, vectors.schema)
