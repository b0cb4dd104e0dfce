import shutil
import zlib

import numpy as np
import pandas as pd

from footfall.llm import queries
from footfall.llm.quality_ranking import classify, learn_weights, compute_strengths
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text
from tests.support import collect_sorted_rows, get_sample_folder, table

LABELS_SCHEMA = "doc_id bigint, quality bigint"


def generate_noisy_text(seed, noise_interval):
    return " ".join(
        word + "$$$" * (i % noise_interval == 0)
        for i, word in enumerate(generate_text(seed, 120).split())
    )


def test_pairwise_training_ranks_unseen_texts(spark):
    noise_intervals = (1, 3, 12, 200)
    docs = documents(
        spark,
        [
            (doc_id, generate_noisy_text(doc_id, noise_intervals[doc_id % 4]))
            for doc_id in range(80)
        ],
    )
    pairs = [(doc_id + 1, doc_id) for doc_id in range(60) if doc_id % 4 < 3]
    weights = learn_weights(
        docs, table(spark, [*pairs, (999, 0), (None, 1)], "winner bigint, loser bigint")
    )
    unseen = np.reshape(
        collect_sorted_rows(compute_strengths(docs, weights), "doc_id", "strength")[
            60:
        ],
        (5, 4, 2),
    )
    assert (np.diff(unseen[:, :, 1]) > 0).all()


def test_edge_cases_are_scored_and_quantile_sets_pass_rate(spark):
    training_rows = [
        (doc_id, generate_noisy_text(doc_id, 1 if doc_id % 2 else 200))
        for doc_id in range(88)
    ]
    edge_cases = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000)], start=100),
        (None, "no id"),
        training_rows[0],
        (200, training_rows[0][1]),
    ]
    labels = [
        *((doc_id, 1 - doc_id % 2) for doc_id in range(60)),
        (0, 1),
        (1, 1),
        (None, 0),
        (100, None),
        (999, 0),
    ]
    docs = documents(
        spark,
        training_rows + edge_cases,
        clashing=["key", "quality", "score", "features"],
    )
    result = classify(
        docs, table(spark, labels, LABELS_SCHEMA), max_examples=40, quantile=0.25
    ).collect()
    assert len(result) == 100 and all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in result
    )
    assert abs(sum(row.predicted for row in result) - 75) <= 3
    assert len({row.score for row in result if row.doc_id in (0, 200)}) == 1


def test_all_documents_pass_without_labels_and_empty_input_returns_no_rows(spark):
    empty_labels = table(spark, [], LABELS_SCHEMA)
    assert collect_sorted_rows(
        classify(documents(spark, [(1, "a"), (2, None)]), empty_labels), "predicted"
    ) == [(1,), (1,)]
    assert classify(documents(spark, []), empty_labels).collect() == []


def test_quality_scores_query_is_accurate_on_held_out_set_without_label_leakage(
    spark, tmp_path
):
    folder = get_sample_folder("sf0.01")
    labels = pd.read_parquet(f"{folder}/labels.parquet")
    held_out = labels.doc_id.map(
        lambda doc_id: zlib.crc32(str(doc_id).encode()) % 3 == 1
    )
    labels.assign(quality=labels.quality.mask(held_out, 1 - labels.quality)).to_parquet(
        tmp_path / "labels.parquet"
    )
    shutil.copyfile(f"{folder}/documents.parquet", tmp_path / "documents.parquet")

    scores = queries.quality_scores(spark, folder)
    assert collect_sorted_rows(scores) == collect_sorted_rows(
        queries.quality_scores(spark, str(tmp_path))
    )
    predictions = labels[held_out].merge(scores.toPandas())
    assert (
        predictions.held_out.all()
        and (predictions.predicted == predictions.quality).mean() >= 0.97
    )
