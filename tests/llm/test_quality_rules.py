import math
import re
from collections import Counter
from itertools import product

import pytest

from footfall.llm import queries
from footfall.llm.quality_rules import (
    BAD,
    GOOD,
    LabelModel,
    assess_quality,
    drop_low_quality,
    with_quality_predictions,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import collect_sorted_rows, get_sample_folder

BASE_COLUMNS = (
    "doc_id",
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def brute_force(doc_id, text):
    text = text or ""
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\r\v\f")]
    trigrams = list(zip(words, words[1:], words[2:], strict=False))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            start + offset
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    counts = (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        len(lines) - len(set(lines)),
    )
    return (
        doc_id,
        *counts,
        n_repeat_words,
        len(words) < 50 or 2 * n_repeat_words > len(words),
    )


def test_edge_case_counts_match_brute_force(spark):
    half_repeated = f"{generate_text(1, 25)} x {generate_text(1, 25)} " + " ".join(
        map(str, range(49))
    )
    texts = [
        *EDGE_CASE_TEXTS,
        "a a a a",
        "a b c A b c",
        "x\n\n \n \nx\nx\r\nx\n<#*$%&|>",
        generate_text(2, 49),
        generate_text(2, 50),
    ]
    rows = [
        *enumerate(
            [*texts, half_repeated, half_repeated[:-3], generate_text(3, 60_000)]
        ),
        (None, "no id"),
        (3, "one"),
    ]
    result = assess_quality(
        documents(spark, rows, clashing=["key", "signals", "n_words", "votes"])
    )
    assert Counter(collect_sorted_rows(result, *BASE_COLUMNS)) == Counter(
        brute_force(*row) for row in rows
    )
    assert result.filter("base_failed AND kept").isEmpty()


def test_label_model_recovers_accuracies_without_labels():
    accuracies = [(0.99, 0.9), (0.95, 0.6), (0.7, 0.8), (0.98, 0.4), (0.9, 0.7)]

    def marginal_probability(votes):
        pairs = list(zip(votes, accuracies, strict=True))
        likelihood_good = math.prod(
            accuracy_good if vote == GOOD else 1 - accuracy_good
            for vote, (accuracy_good, _) in pairs
        )
        likelihood_bad = math.prod(
            accuracy_bad if vote == BAD else 1 - accuracy_bad
            for vote, (_, accuracy_bad) in pairs
        )
        return 0.6 * likelihood_good + 0.4 * likelihood_bad

    model = LabelModel.fit(
        {
            votes: round(1e6 * marginal_probability(votes))
            for votes in product((GOOD, BAD), repeat=5)
        },
        5,
    )
    assert model.good_share == pytest.approx(0.6, abs=0.03)
    for fitted, expected in zip(model.accuracies, accuracies, strict=True):
        assert (fitted[GOOD], fitted[BAD]) == pytest.approx(expected, abs=0.06)


def test_drops_low_quality_documents_but_tolerates_one_negative_vote(spark):
    words = generate_text(0, 200).split()
    bad_texts = [
        " | ".join(words),
        "### ".join(words),
        " ".join(f"{word} {word}" for word in words),
        "spam " * 99,
        None,
    ]
    good_texts = [
        *(generate_text(seed, 60 + 9 * seed) for seed in range(30)),
        generate_text(50, 200).upper(),
    ]
    docs = documents(
        spark, enumerate([*good_texts, *bad_texts]), clashing=["key", "kept"]
    )
    assert collect_sorted_rows(drop_low_quality(docs)) == [
        (*row, "mine", "mine") for row in enumerate(good_texts)
    ]
    assert [
        kept
        for _, kept in collect_sorted_rows(
            with_quality_predictions(docs), "doc_id", "kept"
        )
    ] == [True] * 31 + [False] * 5


def test_clean_corpus_keeps_all_rows_and_empty_input_returns_no_rows(spark):
    assert (
        drop_low_quality(
            documents(
                spark, [(seed % 20, generate_text(seed % 30, 80)) for seed in range(90)]
            )
        ).count()
        == 90
    )
    assert drop_low_quality(documents(spark, [])).collect() == []


def test_quality_verdicts_query_matches_brute_force_and_agrees_with_unseen_labels(
    spark,
):
    result = queries.quality_verdicts(spark, get_sample_folder("sf0.01"))
    rows = sample_rows("documents", "doc_id", "text", scale="sf0.01")
    assert collect_sorted_rows(result, *BASE_COLUMNS) == [
        brute_force(*row) for row in rows
    ]
    predictions = dict(
        result.filter("NOT base_failed").select("doc_id", "kept").collect()
    )
    labels = sample_rows("labels", "doc_id", "quality", scale="sf0.01")
    matches = [
        predictions[doc_id] == quality
        for doc_id, quality in labels
        if doc_id in predictions
    ]
    assert sum(matches) >= 0.99 * len(matches)
