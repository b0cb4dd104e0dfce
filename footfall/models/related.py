"""Approximate nearest neighbour search over company embeddings by cosine similarity.

The search uses an inverted file (IVF) index: each vector is assigned to the cell of its nearest
k-means centroid and compared with all vectors in its few nearest cells. A vector is therefore
shuffled once per probed cell rather than once per comparison.
"""

import math
import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count_if,
    desc,
    explode,
    lit,
    pmod,
    sequence,
    when,
    xxhash64,
)

from footfall.functions.numbers import l2_norm
from footfall.operators.joins import spread
from footfall.operators.ranking import top_per_group
from footfall.scratch import ScratchTables, materialize
from footfall.sources.files import empty_dataframe

_MAX_CELLS = 1024
_SAMPLE_PER_CELL = 128
_KMEANS_ITERATIONS = 8
# Number of companies searched by brute force to estimate how many cells must be probed.
_RECALL_SAMPLE_SIZE = 500
# Cells with more members or queries than this are split across tasks.
_TILE_SIDE = 2**15
_SIMILARITIES_PER_BATCH = 2**20
_CANDIDATE_SCHEMA = "cik string, related_cik string, similarity double"
_RESULT_SCHEMA = (
    "cik string, rank int, related_cik string, similarity double, vector array<double>"
)

# Pickle this module's functions by value so executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_related_companies(
    embeddings: DataFrame, keep: int = 10, probes: int = 16, min_recall: float = 0.95
) -> DataFrame:
    """Return the ``keep`` nearest neighbours of each ``cik`` that has an ``embedding``.

    The rank 1 row also carries the company's own ``vector``. Similarities are exact, but a true
    neighbour may be missed. Each company probes ``probes`` cells, or more if needed to reach
    ``min_recall`` on a sample. At most 1,024 centroids are fitted, on about 128 vectors each.
    """
    vector = col("embedding").cast("array<double>")
    with ScratchTables() as scratch:
        stored = scratch.keep(embeddings.select("cik", "embedding"))
        vectors = stored.filter(col("cik").isNotNull() & (l2_norm(vector) > 0))
        count = vectors.count()
        if not count:
            return empty_dataframe(embeddings.sparkSession, _RESULT_SCHEMA)
        # Larger cells cost more compute but no extra shuffle, and miss fewer neighbours at cell boundaries.
        num_cells = min(math.ceil(math.sqrt(count) / 4), _MAX_CELLS)
        centroids = _fit_centroids(
            _to_unit_vectors(
                _sample_vectors(vectors, _SAMPLE_PER_CELL * num_cells, count, "fit")
            ),
            num_cells,
        )
        if probes < num_cells:
            sample_queries = _sample_vectors(
                vectors, _RECALL_SAMPLE_SIZE, count, "trial"
            )
            probes = max(
                probes,
                _estimate_num_probes(
                    vectors, sample_queries, centroids, keep, min_recall
                ),
            )
        indexed = scratch.keep(_with_nearest_cells(vectors, centroids, probes))

        # Search each vector's own cell first to get a similarity threshold that prunes candidates from other cells.
        no_threshold = lit(-math.inf)
        members = indexed.select("cik", "embedding", col("cells")[0].alias("cell"))
        own_cell_matches = scratch.keep(
            _select_top_candidates(
                _generate_candidates(
                    members, members.withColumn("floor", no_threshold), keep
                ),
                keep,
            )
        )
        queries = indexed.join(
            own_cell_matches.filter(col("rank") == keep), "cik", "left"
        ).select(
            "cik",
            "embedding",
            explode(F.slice("cells", 2, probes)).alias("cell"),
            coalesce("similarity", no_threshold).alias("floor"),
        )
        nearest = _select_top_candidates(
            _generate_candidates(members, queries, keep).unionByName(
                own_cell_matches.drop("rank")
            ),
            keep,
        )
        own_vector = when(col("rank") == 1, vector).alias("vector")
        return materialize(
            nearest.join(indexed, "cik").select(
                "cik", "rank", "related_cik", "similarity", own_vector
            )
        )


def _select_top_candidates(candidates: DataFrame, keep: int) -> DataFrame:
    return top_per_group(candidates, ["cik"], [desc("similarity"), "related_cik"], keep)


def _sample_vectors(vectors: DataFrame, size: int, count: int, salt: str) -> pa.Table:
    """Deterministically sample about ``size`` of the ``count`` vectors, in pseudo-random order."""
    hashed = vectors.withColumn("draw", xxhash64(lit(salt), "cik"))
    return hashed.filter(pmod("draw", lit(count)) < size).toArrow().sort_by("draw")


def _fit_centroids(sample: np.ndarray, num_cells: int) -> np.ndarray:
    """Fit centroids with spherical k-means. The centroid of an empty cluster is left unchanged."""
    centroids = sample[:num_cells].copy()
    for _ in range(_KMEANS_ITERATIONS):
        sums = np.zeros_like(centroids)
        np.add.at(sums, _find_nearest_cells(sample, centroids, 1)[:, 0], sample)
        norms = np.linalg.norm(sums, axis=1, keepdims=True)
        np.divide(sums, norms, out=centroids, where=norms > 0)
    return centroids


def _estimate_num_probes(
    vectors: DataFrame,
    queries: pa.Table,
    centroids: np.ndarray,
    keep: int,
    min_recall: float,
) -> int:
    """Estimate how many cells must be probed to reach ``min_recall`` on the sample ``queries``."""

    def search_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        cell_ranks = (
            np.argsort(
                _find_nearest_cells(
                    _to_unit_vectors(queries), centroids, len(centroids)
                ),
                axis=1,
            )
            + 1
        )
        for members in (pa.table(batch) for batch in batches if len(batch)):
            query_idx, member_idx, candidates = _find_nearest_neighbours(
                queries, members, np.full(len(queries), -np.inf), keep
            )
            member_cells = pc.list_flatten(members["cells"]).to_numpy()
            yield from candidates.append_column(
                "probes", pa.array(cell_ranks[query_idx, member_cells[member_idx]])
            ).to_batches()

    true_neighbours = _select_top_candidates(
        _with_nearest_cells(vectors, centroids, 1).mapInArrow(
            search_batches, f"{_CANDIDATE_SCHEMA}, probes bigint"
        ),
        keep,
    )
    required_probes = [
        probes for (probes,) in true_neighbours.select("probes").collect()
    ]
    return int(np.quantile(required_probes or [1], min_recall, method="higher"))


def _with_nearest_cells(
    vectors: DataFrame, centroids: np.ndarray, probes: int
) -> DataFrame:
    """Add a ``cells`` column listing each vector's nearest cells, starting with its own."""

    def assign_cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in filter(len, batches):
            cells = _find_nearest_cells(
                _to_unit_vectors(batch), centroids, probes
            ).astype(np.int32)
            offsets = np.arange(len(cells) + 1, dtype=np.int32) * cells.shape[1]
            yield batch.append_column(
                "cells", pa.ListArray.from_arrays(offsets, cells.ravel())
            )

    return vectors.mapInArrow(
        assign_cells, f"{vectors.schema.toDDL()}, cells array<int>"
    )


def _generate_candidates(
    members: DataFrame, queries: DataFrame, keep: int
) -> DataFrame:
    """Return the ``keep`` nearest members of each query's ``cell`` with similarity above ``floor``, per tile.

    To handle skew, large cells are split into a grid of tiles, in which each query is still
    compared with each member exactly once.
    """
    combined = queries.unionByName(members, allowMissingColumns=True)
    is_member = col("floor").isNull()
    axes = {"across": is_member, "down": ~is_member}
    grid_sizes = combined.groupBy("cell").agg(
        *(
            ceil(count_if(condition) / _TILE_SIDE).alias(axis)
            for axis, condition in axes.items()
        )
    )
    num_cols, num_rows = map(col, axes)
    col_idx, row_idx = (
        pmod(xxhash64("cik"), axis_size) for axis_size in (num_cols, num_rows)
    )
    column_tiles = sequence(col_idx * num_rows, (col_idx + 1) * num_rows - 1)
    row_tiles = sequence(row_idx, num_cols * num_rows - 1, num_rows)
    tiled = combined.join(
        broadcast(grid_sizes.filter(num_cols * num_rows > 0)), "cell"
    ).select(
        *combined.columns,
        explode(when(is_member, column_tiles).otherwise(row_tiles)).alias("tile"),
    )

    def search_tile(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("cik")
        tile_queries = tile.filter(tile["floor"].is_valid())
        tile_members = tile.filter(tile["floor"].is_null())
        *_, candidates = _find_nearest_neighbours(
            tile_queries, tile_members, tile_queries["floor"].to_numpy(), keep
        )
        return candidates

    return (
        spread(tiled, "cell", "tile")
        .groupBy("cell", "tile")
        .applyInArrow(search_tile, _CANDIDATE_SCHEMA)
    )


def _find_nearest_neighbours(
    queries: pa.Table, members: pa.Table, thresholds: np.ndarray, keep: int
) -> tuple[np.ndarray, np.ndarray, pa.Table]:
    """Find each query's ``keep`` nearest members above its similarity threshold, excluding itself.

    Return the query row indices, the member row indices and the table of candidate pairs.
    """
    self_idx = (
        pc.index_in(queries["cik"], members["cik"].combine_chunks())
        .fill_null(-1)
        .to_numpy()
    )
    results, keep = [], min(keep, len(members))
    for row_idx, cosines in _cosines(
        _to_unit_vectors(queries), _to_unit_vectors(members)
    ):
        has_self_match = self_idx[row_idx] >= 0
        cosines[has_self_match, self_idx[row_idx][has_self_match]] = -np.inf
        has_candidates = cosines.max(axis=1) > thresholds[row_idx]
        row_idx = row_idx[has_candidates]
        cosines = cosines[has_candidates]
        top_idx = np.argpartition(cosines, -keep, axis=1)[:, -keep:]
        top_cosines = np.take_along_axis(cosines, top_idx, axis=1)
        above_threshold = np.nonzero(top_cosines > thresholds[row_idx, None])
        results.append(
            (
                row_idx[above_threshold[0]],
                top_idx[above_threshold],
                top_cosines[above_threshold],
            )
        )
    query_idx, member_idx, similarity = map(np.concatenate, zip(*results, strict=True))
    pair_columns = {
        "cik": queries["cik"].take(query_idx),
        "related_cik": members["cik"].take(member_idx),
    }
    return query_idx, member_idx, pa.table({**pair_columns, "similarity": similarity})


def _find_nearest_cells(
    unit_vectors: np.ndarray, centroids: np.ndarray, count: int
) -> np.ndarray:
    results, count = [], min(count, len(centroids))
    for _, cosines in _cosines(unit_vectors, centroids):
        top_idx = np.argpartition(cosines, -count, axis=1)[:, -count:]
        results.append(
            np.take_along_axis(
                top_idx,
                np.argsort(-np.take_along_axis(cosines, top_idx, axis=1), axis=1),
                axis=1,
            )
        )
    return np.concatenate(results)


def _cosines(
    queries: np.ndarray, targets: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the cosine similarity matrix of two sets of unit vectors as batches of (row indices, similarities)."""
    batch_size = max(_SIMILARITIES_PER_BATCH // len(targets), 1)
    for row_idx in np.split(
        np.arange(len(queries)), range(batch_size, len(queries), batch_size)
    ):
        yield row_idx, queries[row_idx] @ targets.T


def _to_unit_vectors(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    vectors = (
        pc.list_flatten(table["embedding"])
        .to_numpy()
        .astype(float)
        .reshape(len(table), -1)
    )
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
