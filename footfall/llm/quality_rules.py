"""Weakly supervised quality filtering, using only built-in Spark functions.

Each rule labels a document good or bad, or abstains. No ground truth is needed: expectation-maximisation
estimates each rule's accuracy from the agreement between rules across the corpus (Dawid and
Skene, 1979), and the votes are combined into the probability that each document is good. Unlike a
filter where every rule must pass, a single outlying signal doesn't drop a document.

The model is fitted on vote pattern counts, with at most ``3 ** n_rules`` distinct patterns.
"""

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import Self

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, col, exp, lit, try_divide, when

from footfall.llm.columns import join_by_document_key, document_key, exclude_documents
from footfall.llm.signals import text_signals
from footfall.scratch import materialize

GOOD, ABSTAIN, BAD = 1, 0, -1
MIN_WORDS = 50
MAX_REPEAT_PERCENT = 50

# Ratios are unreliable for documents with fewer words than this.
_MIN_WORDS_TO_VOTE = 10
# Priors: most text is good, and a rule rarely rejects good text but detects only some kinds of
# bad text. The prior weight is expressed as a fraction of the corpus.
_PRIOR_GOOD_SHARE = 0.8
_PRIOR_ACCURACY = {GOOD: 0.99, BAD: 0.3}
_PRIOR_WEIGHT = 0.02
_MAX_ITERATIONS = 200

Votes = tuple[int, ...]


@dataclass(frozen=True)
class Rule:
    """A rule on the ratio of two signals: votes good within ``usual``, bad outside ``tolerable``, else abstains."""

    name: str
    numerator: str
    denominator: str
    usual: tuple[float, float]
    tolerable: tuple[float, float]

    def vote(self) -> Column:
        """Return this rule's vote as an expression over the signal columns."""
        ratio = when(
            col("n_words") >= _MIN_WORDS_TO_VOTE,
            try_divide(self.numerator, self.denominator),
        )
        return (
            when(ratio.between(*self.usual), GOOD)
            .when(~ratio.between(*self.tolerable), BAD)
            .otherwise(ABSTAIN)
        )


# Intended for prose in languages with whitespace-delimited words.
RULES = (
    Rule("word_length", "word_chars", "n_words", usual=(3.5, 7), tolerable=(3, 10)),
    Rule("symbols", "n_symbols", "n_words", usual=(0, 0.03), tolerable=(0, 0.1)),
    Rule("punctuation", "n_marks", "word_chars", usual=(0, 0.07), tolerable=(0, 0.1)),
    Rule(
        "broken_words",
        "n_broken_words",
        "n_words",
        usual=(0, 0.05),
        tolerable=(0, 0.15),
    ),
    Rule(
        "function_words",
        "n_short_words",
        "n_words",
        usual=(0.15, 0.7),
        tolerable=(0.08, 0.9),
    ),
    Rule("shouting", "n_capitals", "word_chars", usual=(0, 0.15), tolerable=(0, 0.4)),
    Rule(
        "duplicate_lines", "n_dup_lines", "n_lines", usual=(0, 0.2), tolerable=(0, 0.4)
    ),
    Rule(
        "repeated_phrases",
        "n_repeat_words",
        "n_words",
        usual=(0, 0.25),
        tolerable=(0, 0.4),
    ),
    Rule("stutter", "n_echoed_words", "n_words", usual=(0, 0.05), tolerable=(0, 0.15)),
    Rule(
        "vocabulary", "n_single_words", "n_words", usual=(0.1, 1), tolerable=(0.02, 1)
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """Dawid-Skene model parameters: the fraction of good documents and each rule's per-class accuracy."""

    good_share: float
    accuracies: tuple[Mapping[int, float], ...]

    @classmethod
    def fit(cls, pattern_counts: Mapping[Votes, int], n_rules: int) -> Self:
        """Fit the model by expectation-maximisation, given the document count for each vote pattern."""
        total = sum(pattern_counts.values())
        frequencies = {
            votes: pattern_counts[votes] / total for votes in sorted(pattern_counts)
        }
        model = cls(_PRIOR_GOOD_SHARE, (_PRIOR_ACCURACY,) * n_rules)
        posteriors: dict[Votes, float] = {}
        for _ in range(_MAX_ITERATIONS):
            previous, posteriors = posteriors, {
                votes: model.probability(votes) for votes in frequencies
            }
            if all(
                abs(posterior - previous.get(votes, -1)) < 1e-7
                for votes, posterior in posteriors.items()
            ):
                break
            good_weights = {
                votes: frequency * posteriors[votes]
                for votes, frequency in frequencies.items()
            }
            bad_weights = {
                votes: frequency - good_weights[votes]
                for votes, frequency in frequencies.items()
            }
            model = cls(
                _smooth_with_prior(sum(good_weights.values()), 1, _PRIOR_GOOD_SHARE),
                tuple(
                    {
                        GOOD: _accuracy(good_weights, i, GOOD),
                        BAD: _accuracy(bad_weights, i, BAD),
                    }
                    for i in range(n_rules)
                ),
            )
        return model

    def evidence(self, rule_index: int, vote: int) -> float:
        """Return one vote's contribution to the log-odds that a document is good."""
        sensitivity = self.accuracies[rule_index][GOOD]
        specificity = self.accuracies[rule_index][BAD]
        return math.log(
            {
                GOOD: sensitivity / (1 - specificity),
                ABSTAIN: 1,
                BAD: (1 - sensitivity) / specificity,
            }[vote]
        )

    def probability(self, votes: Votes) -> float:
        """Return the posterior probability that a document with these votes is good."""
        evidence = sum(
            self.evidence(rule_index, vote) for rule_index, vote in enumerate(votes)
        )
        return 1 / (1 + (1 / self.good_share - 1) * math.exp(-evidence))

    def probability_column(self, votes: Column) -> Column:
        """Compute :meth:`probability` for a column of vote arrays."""
        evidence = sum(
            lit([self.evidence(rule_index, vote) for vote in (BAD, ABSTAIN, GOOD)])[
                votes[rule_index] - BAD
            ]
            for rule_index in range(len(self.accuracies))
        )
        return 1 / (1 + (1 / self.good_share - 1) * exp(-evidence))


def assess_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, ``key``, the signals, ``votes``, ``p_good``, ``base_failed`` and ``kept`` for each row.

    A document fails the base check if it has fewer than 50 words (including null and empty texts), or if
    more than half of its words are in repeated phrases. It is kept if it passes and ``p_good`` is at least
    ``min_probability``. The model is fitted on all rows, including duplicates and null ids. Empty input
    gives empty output. Texts are read once and not truncated; other columns are ignored.
    """
    nested_signals = docs.select(
        "doc_id", document_key().alias("key"), text_signals().alias("signals")
    )
    signals = materialize(nested_signals.select("doc_id", "key", "signals.*"))
    with_votes = signals.withColumn("votes", array(*(rule.vote() for rule in rules)))
    pattern_counts = {
        tuple(votes): count
        for votes, count in with_votes.groupBy("votes").count().collect()
    }
    model = LabelModel.fit(pattern_counts, len(rules))
    is_repetitive = 100 * col("n_repeat_words") > MAX_REPEAT_PERCENT * col("n_words")
    return (
        with_votes.withColumn("p_good", model.probability_column(col("votes")))
        .withColumn("base_failed", (col("n_words") < MIN_WORDS) | is_repetitive)
        .withColumn("kept", ~col("base_failed") & (col("p_good") >= min_probability))
    )


def with_quality_predictions(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Add the ``p_good`` and ``kept`` columns from :func:`assess_quality` to every document."""
    return join_by_document_key(
        docs,
        assess_quality(docs, rules, min_probability)
        .select("key", "p_good", "kept")
        .distinct(),
    )


def drop_low_quality(
    docs: DataFrame, rules: Sequence[Rule] = RULES, min_probability: float = 0.5
) -> DataFrame:
    """Return the documents that :func:`assess_quality` marks as ``kept``, unchanged."""
    return exclude_documents(
        docs, assess_quality(docs, rules, min_probability).filter(~col("kept"))
    )


def _accuracy(
    pattern_weights: Mapping[Votes, float], rule_index: int, true_label: int
) -> float:
    """Estimate a rule's accuracy on class ``true_label`` from that class's pattern weights, excluding abstentions."""
    correct_weight = sum(
        weight
        for votes, weight in pattern_weights.items()
        if votes[rule_index] == true_label
    )
    total_weight = sum(
        weight
        for votes, weight in pattern_weights.items()
        if votes[rule_index] != ABSTAIN
    )
    return _smooth_with_prior(correct_weight, total_weight, _PRIOR_ACCURACY[true_label])


def _smooth_with_prior(numerator: float, denominator: float, prior: float) -> float:
    return (numerator + _PRIOR_WEIGHT * prior) / (denominator + _PRIOR_WEIGHT)
