import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from footfall.llm import queries, tiles
from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.count_tree import CountTree
from footfall.llm.jaccard_join import drop_near_duplicates, find_near_duplicates
from footfall.llm.shingles import (
    shingle_fingerprint,
    count_shared_shingles,
    compute_shingles,
)
from footfall.operators.joins import spread
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    documents,
    id_order,
    generate_text,
    sample_rows,
)
from tests.support import collect_sorted_rows, get_sample_folder


def shingle_set(text):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))}
        if words
        else set()
    )


def meets_jaccard_threshold(left, right):
    return bool(left) and 100 * len(left & right) >= 80 * (
        len(left) + len(right) - len(left & right)
    )


def brute_force(rows, n_columns=4):
    shingle_sets = [shingle_set(text) for _, text in rows]
    components = [{i} for i in range(len(rows))]
    n_links = Counter()
    for left, right in combinations(range(len(rows)), 2):
        if meets_jaccard_threshold(shingle_sets[left], shingle_sets[right]):
            n_links.update([left, right])
            merged = components[left] | components[right]
            for member in merged:
                components[member] = merged
    component_ids = [
        min((rows[member][0] for member in component), key=id_order)
        for component in components
    ]
    return Counter(
        (row[0], len(shingle_sets[i]), component_ids[i], n_links[i])[:n_columns]
        for i, row in enumerate(rows)
    )


def apply_random_edits(text, seed, n_edits):
    words = text.split()
    for position in random.Random(seed).sample(range(len(words)), n_edits):
        words[position] = "edit"
    return " ".join(words)


def make_numbered_text(prefix, start, stop):
    return " ".join(f"{prefix}{i}" for i in range(start, stop))


def test_count_tree_prunes_unrelated_sets_without_false_negatives():
    texts = [
        apply_random_edits(generate_text(cluster, 150), seed, seed % 4)
        for cluster in range(60)
        for seed in range(5)
    ]
    tokens = [compute_shingles(text.encode(), 5) for text in texts]
    shingle_sets = list(map(shingle_set, texts))
    tree = CountTree(
        np.concatenate(tokens), lengths_to_offsets(list(map(len, tokens))), 80
    )
    for query, query_set in enumerate(shingle_sets):
        candidates = np.setdiff1d(tree.candidates(query), [query])
        assert set(candidates // 5) <= {query // 5}
        expected = [
            i
            for i in range(len(shingle_sets))
            if i != query and meets_jaccard_threshold(query_set, shingle_sets[i])
        ]
        assert tree.verify(query, candidates).tolist() == expected


@pytest.mark.parametrize("partitions", [1, 4])
def test_shared_shingle_counts_are_correct_regardless_of_partitioning(
    spark, partitions
):
    texts = [
        *(
            apply_random_edits(generate_text(cluster, 80), seed, 1)
            for cluster in range(20)
            for seed in range(2)
        ),
        generate_text(99, 80),
    ]
    docs = documents(spark, enumerate(texts)).repartition(partitions)
    counts = dict(count_shared_shingles(docs, 5, 0).collect())
    doc_frequencies = Counter(
        shingle for text in texts for shingle in shingle_set(text)
    )
    for text, fingerprint_high in docs.select(
        "text", shingle_fingerprint("text", 5)["high"]
    ).collect():
        assert counts.get(fingerprint_high, 0) == sum(
            doc_frequencies[shingle] > 1 for shingle in shingle_set(text)
        )


@pytest.mark.parametrize("count_links", [False, True])
def test_clusters_chains_thresholds_and_edge_cases_match_brute_force(
    spark, count_links
):
    source = generate_text(1, 120)
    boilerplate = generate_text(2, 90)
    long_text = generate_text(3, 30_000)
    texts = [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE",
        "é",
        "É",
        *(apply_random_edits(source, seed, seed % 4) for seed in range(90)),
        *(f"{boilerplate} {generate_text(10 + i, i)}" for i in range(30)),
        *(
            make_numbered_text("chain", start, start + 100)
            for start in range(90, -1, -10)
        ),
        # Exactly at the Jaccard threshold (80 of 100 shingles shared), then just below it (79).
        *(make_numbered_text("at", 0, stop) for stop in (104, 84)),
        *(make_numbered_text("below", 0, stop) for stop in (104, 83)),
        long_text,
        apply_random_edits(long_text, 0, 300),
    ]
    rows = [
        *enumerate(texts),
        (None, source),
        (None, "alone"),
        (5, "twice"),
        (5, "twice"),
        (-1, boilerplate),
    ]
    docs = documents(
        spark, rows, clashing=["key", "set", "number", "shingles", "n_links"]
    )
    result = find_near_duplicates(docs, count_links=count_links, sets_per_part=8).drop(
        "is_linked", "key", "first_key"
    )
    assert Counter(collect_sorted_rows(result)) == brute_force(rows, 3 + count_links)


def test_large_near_duplicate_cluster_scales_linearly(spark, monkeypatch):
    def spread_spy(df, *keys):
        row_counts.append(df.count())
        return spread(df, *keys)

    row_counts = []
    source = generate_text(1, 150).split()
    monkeypatch.setattr(tiles, "spread", spread_spy)
    variants = [
        " ".join([*source[: n % 150], f"edit{n}", *source[n % 150 + 1 :]])
        for n in range(3000)
    ]
    result = find_near_duplicates(
        documents(spark, enumerate(variants)), sets_per_part=20
    )
    assert collect_sorted_rows(result.groupBy("component_id").count()) == [(0, 3000)]
    assert sum(row_counts) < 10 * 3000


def test_deduplication_keeps_one_document_per_component(spark):
    source = generate_text(1, 200)
    expected_rows = [
        (None, "no id"),
        (2, apply_random_edits(source, 0, 1)),
        (4, "repeated"),
        (5, None),
        (6, None),
        (7, ""),
    ]
    docs = documents(
        spark,
        [*expected_rows, (3, source), (None, source), (4, "repeated")],
        clashing=["key", "row"],
    )
    assert collect_sorted_rows(drop_near_duplicates(docs)) == [
        (*row, "mine", "mine") for row in expected_rows
    ]


def test_empty_input_returns_no_rows(spark):
    assert drop_near_duplicates(documents(spark, [])).collect() == []


def test_near_duplicate_groups_query_matches_brute_force(spark):
    result = queries.near_duplicate_groups(spark, get_sample_folder("sf0.001"))
    assert Counter(collect_sorted_rows(result)) == brute_force(
        sample_rows("documents", "doc_id", "text"), 3
    )
