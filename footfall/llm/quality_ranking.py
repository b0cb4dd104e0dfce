"""A pairwise ranking classifier for text quality (Bradley and Terry, 1952).

A text's strength is a weighted sum of its features. The probability that one text is preferred to
another is the logistic function of their strength difference. Pairwise comparisons give a ranking
but no intercept, so the decision threshold is set at a quantile of the strengths across the corpus.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    broadcast,
    col,
    count,
    count_if,
    exp,
    explode,
    floor,
    min_by,
    xxhash64,
)

from footfall.llm.columns import document_key
from footfall.llm.text_features import N_FEATURES, extract_text_features
from footfall.scratch import materialize

MAX_EXAMPLES = 10_000
MAX_PAIRS = 20_000

_RIDGE = 1e-3
_MAX_NEWTON_STEPS = 50
# Bin width of the strength histogram. The ridge penalty bounds the weights, and therefore the number of bins.
_BIN_WIDTH = 0.01


def classify(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = MAX_EXAMPLES,
    quantile: float | None = None,
) -> DataFrame:
    """Return ``doc_id``, ``key``, ``strength``, ``score`` (0 to 1) and ``predicted`` for each row of ``docs``.

    ``labels`` maps a subset of ``doc_id`` values to a ``quality`` of 1 or 0. Nulls and ids with
    conflicting labels are ignored, and training uses at most ``max_examples`` ids. The score is 0.5 at
    the given ``quantile`` of all strengths, and ``predicted`` is 1 at or above that threshold. The
    default quantile maximises accuracy on the labels.

    Null text is scored as an empty string. Without examples of both classes, all texts have the same
    strength and are predicted good unless the labels are negative. Texts are not truncated, and
    identical texts get the same prediction. Other columns are ignored. Empty input gives empty output.
    """
    valid_labels = labels.filter(
        col("doc_id").isNotNull() & col("quality").isin(0, 1)
    ).groupBy("doc_id")
    valid_labels = materialize(
        valid_labels.agg(avg("quality").alias("quality")).filter(
            col("quality").isin(0, 1)
        )
    )
    strengths = materialize(
        compute_strengths(
            docs,
            learn_weights(docs, build_preference_pairs(valid_labels, max_examples)),
        )
    )
    threshold = _strength_at_quantile(
        strengths.join(valid_labels, "doc_id", "left"), quantile
    )
    scored = strengths.withColumn("score", 1 / (1 + exp(threshold - col("strength"))))
    return scored.withColumn("predicted", (col("score") >= 0.5).cast("int"))


def build_preference_pairs(
    labels: DataFrame, max_examples: int = MAX_EXAMPLES, n_pairs: int = MAX_PAIRS
) -> DataFrame:
    """Build pairs of a positive ``winner`` and a negative ``loser`` from up to ``max_examples`` ids sampled by hash."""

    def sample_ids(quality: int) -> list:
        ids = (
            labels.filter(col("quality") == quality)
            .select("doc_id")
            .orderBy(xxhash64("doc_id"), "doc_id")
        )
        return [doc_id for (doc_id,) in ids.limit(max_examples // 2).collect()]

    good_ids, bad_ids = sample_ids(1), sample_ids(0)
    pair_indices = np.random.default_rng(0).choice(
        len(good_ids) * len(bad_ids),
        min(n_pairs, len(good_ids) * len(bad_ids)),
        replace=False,
    )
    pairs = {
        "winner": [good_ids[i // len(bad_ids)] for i in pair_indices],
        "loser": [bad_ids[i % len(bad_ids)] for i in pair_indices],
    }
    id_type = labels.schema["doc_id"].dataType.simpleString()
    return labels.sparkSession.createDataFrame(
        pa.table(pairs), f"winner {id_type}, loser {id_type}"
    )


def learn_weights(
    docs: DataFrame, pairs: DataFrame, max_pairs: int = MAX_PAIRS
) -> np.ndarray:
    """Minimise the logistic loss on feature differences, using at most ``max_pairs`` (``winner``, ``loser``) pairs.

    Pairs with an unknown id are skipped. If several texts share an id, the one with the smallest hash is used.
    """
    pairs = (
        pairs.select("winner", "loser")
        .orderBy(xxhash64("winner", "loser"))
        .limit(max_pairs)
    )
    ids = pairs.select(explode(array("winner", "loser")).alias("doc_id")).distinct()

    @arrow_udf("array<float>")
    def features_udf(texts: pa.Array) -> pa.Array:
        rows = [
            extract_text_features(text.as_py()).astype(np.float32)
            for text in texts.cast(pa.large_binary())
        ]
        return pa.array(rows, pa.list_(pa.float32()))

    examples = (
        docs.join(broadcast(ids), "doc_id", "left_semi")
        .select(
            "doc_id",
            xxhash64("text").alias("text_hash"),
            features_udf("text").alias("features"),
        )
        .groupBy("doc_id")
        .agg(min_by("features", "text_hash").alias("features"))
        .toArrow()
    )
    features = dict(
        zip(
            examples["doc_id"].to_pylist(), examples["features"].to_numpy(), strict=True
        )
    )
    differences = [
        features[winner] - features[loser]
        for winner, loser in pairs.collect()
        if {winner, loser} <= features.keys()
    ]
    return _fit(np.array(differences)) if differences else np.zeros(N_FEATURES)


def compute_strengths(docs: DataFrame, weights: np.ndarray) -> DataFrame:
    """Return ``doc_id``, ``key`` and ``strength`` for each row of ``docs``."""

    @arrow_udf("double")
    def strength_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                extract_text_features(text.as_py()) @ weights
                for text in texts.cast(pa.large_binary())
            ],
            pa.float64(),
        )

    return docs.select(
        "doc_id", document_key().alias("key"), strength_udf("text").alias("strength")
    )


def _fit(differences: np.ndarray) -> np.ndarray:
    """Minimise the mean of ``log(1 + exp(-difference @ weights))`` plus a ridge penalty, using Newton's method."""
    weights = np.zeros(N_FEATURES)
    for _ in range(_MAX_NEWTON_STEPS):
        error_probs = (1 - np.tanh(differences @ weights.astype(np.float32) / 2)) / 2
        gradient = _RIDGE * weights - error_probs @ differences / len(differences)
        scaled = (
            differences
            * np.sqrt(error_probs * (1 - error_probs) / len(differences))[:, None]
        )
        step = np.linalg.solve(
            scaled.T @ scaled + _RIDGE * np.eye(N_FEATURES), gradient
        )
        weights -= step
        if np.abs(step).max() < 1e-4:
            break
    return weights


def _strength_at_quantile(strengths: DataFrame, quantile: float | None) -> float:
    """Estimate the strength at ``quantile`` from a histogram. If None, use the quantile that best fits the labels."""
    bins = strengths.groupBy(floor(col("strength") / _BIN_WIDTH))
    histogram = bins.agg(
        count("*"), count_if(col("quality") == 0), count_if(col("quality") == 1)
    ).collect()
    if not histogram:
        return 0.0
    bin_ids, n_rows, n_bad, n_good = np.array(sorted(histogram)).T
    # Candidate thresholds: one before the first bin and one after each bin.
    thresholds = (
        np.concatenate(
            [bin_ids[:1], (bin_ids[:-1] + 1 + bin_ids[1:]) / 2, bin_ids[-1:] + 1]
        )
        * _BIN_WIDTH
    )
    cdf = np.append(0, n_rows.cumsum()) / n_rows.sum()
    if quantile is None:
        gain = np.append(0, (n_bad - n_good).cumsum())
        best_indices = (gain == gain.max()).nonzero()[0]
        midpoint = (thresholds[best_indices[0]] + thresholds[best_indices[-1]]) / 2
        quantile = cdf[
            best_indices[np.abs(thresholds[best_indices] - midpoint).argmin()]
        ]
    return float(thresholds[np.abs(cdf - quantile).argmin()])
