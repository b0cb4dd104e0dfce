"""Test approximate nearest neighbour search against brute force."""

import numpy as np
import pytest

from footfall.models import related
from tests.support import collect_sorted_rows

EMBEDDINGS_SCHEMA = "cik string, embedding array<double>"


def create_embeddings_df(spark, vectors):
    return spark.createDataFrame(
        [(str(cik), vector) for cik, vector in enumerate(vectors)], EMBEDDINGS_SCHEMA
    ).coalesce(2)


def compute_recall_at_10(related_df, vectors):
    """Return recall@10, asserting that each pair is unique and has the correct cosine similarity."""
    unit_vectors = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T - 9 * np.eye(len(vectors))
    related_pdf = related_df.toPandas()
    query_idx = related_pdf.cik.astype(int)
    match_idx = related_pdf.related_cik.astype(int)
    assert (
        len(related_pdf)
        == len(set(zip(query_idx, match_idx, strict=True)))
        == 10 * len(vectors)
    )
    np.testing.assert_allclose(
        related_pdf.similarity, cosines[query_idx, match_idx], atol=1e-12
    )
    return (
        cosines[query_idx, match_idx]
        >= np.sort(cosines, axis=1)[query_idx, -10] - 1e-12
    ).mean()


def test_unclustered_vectors_get_more_probes_and_are_not_joined_to_pairs(
    spark, step_plans
):
    vectors = np.random.default_rng(0).normal(size=(2500, 32))
    assert (
        compute_recall_at_10(
            related.find_related_companies(
                create_embeddings_df(spark, vectors.tolist()), probes=1
            ),
            vectors,
        )
        >= 0.93
    )
    assert not any(
        "Join [similar_cik" in plan or "Join [related_cik" in plan
        for plan in step_plans
    )


def test_oversized_cell_is_tiled_without_losing_recall(spark, monkeypatch):
    monkeypatch.setattr(related, "_TILE_SIDE", 16)
    vectors = np.vstack(
        [np.random.default_rng(1).normal(size=(60, 4)), np.ones((40, 4))]
    )
    assert (
        compute_recall_at_10(
            related.find_related_companies(
                create_embeddings_df(spark, vectors.tolist())
            ),
            vectors,
        )
        == 1
    )


@pytest.mark.parametrize(
    "size, expected", [(1, []), (2, [("0", "1", -1.0), ("1", "0", -1.0)])]
)
def test_small_input_returns_all_other_companies(spark, size, expected):
    related_df = related.find_related_companies(
        create_embeddings_df(spark, [[1.0, 0.0], [-2.0, 0.0]][:size])
    )
    assert (
        collect_sorted_rows(related_df, "cik", "related_cik", "similarity") == expected
    )
