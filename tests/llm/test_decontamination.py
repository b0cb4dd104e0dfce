import hashlib
import re
from collections import Counter

import pytest

from footfall.llm import queries
from footfall.llm.decontamination import (
    remove_contaminated_spans,
    drop_contaminated,
    find_contamination,
)
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import (
    get_physical_plan,
    collect_sorted_rows,
    get_sample_folder,
    table,
)

ITEMS_SCHEMA = "item_id bigint, text string"


def tokenize(text):
    return tuple(
        re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower())
    )


def brute_force(rows, items):
    item_ids_by_ngram = {}
    for item_id, text in items:
        words = tokenize(text)
        for start in range(max(len(words) - 12, 1) if words else 0):
            item_ids_by_ngram.setdefault(words[start : start + 13], set()).add(item_id)
    for doc_id, text in rows:
        words = tokenize(text)
        hit_positions = set()
        matched_ids = set()
        for length in set(map(len, item_ids_by_ngram)):
            for start in range(len(words) - length + 1):
                if words[start : start + length] in item_ids_by_ngram:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= item_ids_by_ngram[words[start : start + length]] - {
                        None
                    }
        yield doc_id, len(words), len(hit_positions), tuple(sorted(matched_ids)), bool(
            hit_positions
        ) and 20 * len(hit_positions) >= len(words)


@pytest.mark.parametrize("block_bytes", [2**20, 2000])
def test_find_contamination_matches_brute_force_on_edge_cases(spark, block_bytes):
    long_item = generate_text(1, 20)
    items = [
        (10, long_item),
        (9, long_item),
        (9, "Two Words"),
        (2, "solo"),
        (None, "no name"),
        (3, None),
        (4, "?!"),
    ]
    items += [(5, "É é"), (2, "solo"), (6, "k")]
    texts = [
        *EDGE_CASE_TEXTS,
        long_item.upper().replace("É", "é").replace(" ", " ,\n"),
        " ".join(long_item.split()[:12]),
        " ".join(long_item.split()[3:16]),
        f"{generate_text(2, 30_000)} {long_item} two_words solo solo",
        "solo " + "x " * 19,
        "solo " + "x " * 20,
        "this has no name and ends in two",
    ]
    rows = [
        *enumerate(texts),
        (None, "solo"),
        (None, "two words"),
        (1, "solo"),
        (1, "solo"),
    ]
    docs = documents(
        spark, rows, clashing=["key", "finding", "words", "start", "n_hit", "N_WORDS"]
    )
    result = find_contamination(
        docs, table(spark, items, ITEMS_SCHEMA), block_bytes=block_bytes
    ).collect()
    actual = Counter(
        (row.doc_id, row.n_words, row.n_hit, tuple(row.item_ids), row.contaminated)
        for row in result
    )
    assert actual == Counter(brute_force(rows, items))
    assert {(row.key, row.finding, row.words, row.start) for row in result} == {
        ("mine",) * 4
    }


def test_removes_contaminated_documents_or_spans(spark):
    rows = [
        (1, "“Keep, Red fox! red FOX; this é.”"),
        (2, "red fox " + "x " * 39),
        (3, None),
        (4, "- red fox"),
    ]
    docs = documents(spark, rows, clashing=["spans", "key"])
    benchmark = table(spark, [(1, "red fox")], ITEMS_SCHEMA)
    assert collect_sorted_rows(drop_contaminated(docs, benchmark)) == [
        (*row, "mine", "mine") for row in rows[1:3]
    ]
    cleaned_docs = remove_contaminated_spans(docs, benchmark)
    assert cleaned_docs.columns == docs.columns
    assert collect_sorted_rows(cleaned_docs, "doc_id", "text") == [
        (1, "“Keep, this é.”"),
        (2, "x " * 39),
        (3, None),
        (4, "- "),
    ]


def test_empty_tables(spark):
    assert (
        find_contamination(
            documents(spark, []), table(spark, [(1, "a")], ITEMS_SCHEMA)
        ).collect()
        == []
    )
    result = find_contamination(
        documents(spark, [(1, "a b")]), table(spark, [], ITEMS_SCHEMA)
    )
    assert collect_sorted_rows(
        result, "n_words", "n_hit", "item_ids", "contaminated"
    ) == [(2, 0, [], False)]


def test_benchmark_contamination_matches_brute_force_without_python_udfs(spark):
    rows = sample_rows("documents", "doc_id", "text")
    items = sample_rows("benchmark", "item_id", "text")
    expected = [
        (
            *counts,
            len(ids),
            hashlib.sha256(",".join(sorted(map(str, ids))).encode()).hexdigest(),
            contaminated,
        )
        for *counts, ids, contaminated in brute_force(rows, items)
    ]
    result = queries.benchmark_contamination(spark, get_sample_folder("sf0.001"))
    assert collect_sorted_rows(result) == expected and any(row[-1] for row in expected)
    assert not re.search("Python|Arrow", get_physical_plan(result))
