import hashlib
import random
import re
from collections import Counter

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import asc_nulls_last, xxhash64

from footfall.llm import queries
from footfall.llm.arrays import lengths_to_offsets
from footfall.llm.repeats import remove_repeats
from footfall.llm.suffix_array import build_suffix_arrays
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import collect_sorted_rows, get_sample_folder


def brute_force(ordered_rows, window):
    """Return the expected removed spans and remaining bytes for each distinct row."""
    seen, results = set(), {}
    for doc_id, text in dict.fromkeys(ordered_rows):
        data = (text or "").encode()
        removed_mask = bytearray(len(data))
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                removed_mask[start : start + window] = b"\1" * window
            seen.add(data[start : start + window])
        kept_bytes = bytes(
            byte
            for byte, is_removed in zip(data, removed_mask, strict=True)
            if not is_removed
        )
        results[doc_id, text] = (
            tuple(run.span() for run in re.finditer(b"\1+", removed_mask)),
            kept_bytes,
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    docs = documents(spark, rows, clashing=["key", "bytes", "start", "Kept"])
    sorted_docs = docs.orderBy(asc_nulls_last("doc_id"), xxhash64("text")).select(
        "doc_id", "text"
    )
    expected = brute_force(map(tuple, sorted_docs.collect()), window)
    result = remove_repeats(docs, window, **options).collect()
    assert Counter((row.doc_id, row.text) for row in result) == Counter(rows)
    for row in result:
        assert (tuple(map(tuple, row.removed_spans)), row.kept) == expected[
            row.doc_id, row.text
        ], row.doc_id
        assert row.key == row.bytes == row.start == "mine"


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(b"\0aab\xff"), max_size=40).map(bytes),
        min_size=1,
        max_size=5,
    )
)
def test_suffix_arrays_match_sorted_suffixes(texts):
    offsets = lengths_to_offsets([len(text) for text in texts])
    suffixes = [
        (i, text[start:], offsets[i] + start)
        for i, text in enumerate(texts)
        for start in range(len(text))
    ]
    result = build_suffix_arrays(np.frombuffer(b"".join(texts), np.uint8), offsets)
    assert result.tolist() == [position for _, _, position in sorted(suffixes)]


def test_duplicates_boilerplate_periodic_text_and_edge_cases_match_brute_force(spark):
    source = generate_text(1, 200)
    boilerplate = generate_text(2, 40)
    long_text = generate_text(3, 12_000)
    ascii_source = source.replace("é", "e")
    texts = [
        *EDGE_CASE_TEXTS,
        source,
        source,
        source.replace(".", "!", 3),
        ascii_source,
        *(f"{i}<{ascii_source[-length:]}" for i, length in enumerate((99, 100, 101))),
        *(
            f"{generate_text(10 + i, 20)}\n{boilerplate}\n{generate_text(90 + i, i)}"
            for i in range(40)
        ),
        "a" * 100,
        "b" * 101,
        "word " * 20_000,
        "word " * 30,
        f"{long_text} {long_text[30_000:36_000]}",
        "é" + "x" * 60 + "y" * 60 + "é",
        "ĩ" + "x" * 60 + "y" * 60 + "è",
    ]
    duplicate_row = (7, generate_text(4, 50))
    assert_matches_brute_force(
        spark,
        [
            *enumerate(texts),
            duplicate_row,
            duplicate_row,
            (7, generate_text(4, 60)),
            (None, source),
            (-5, boilerplate),
        ],
        100,
    )


@pytest.mark.parametrize("order", [1, -1])
def test_detects_repeats_across_long_and_short_periodic_runs(spark, order):
    runs = [
        "word " * 1000,
        "word " * 20,
        "word " * 30,
        "one more line\n" * 200,
        "one more line\n" * 8,
    ]
    texts = [
        text for seed, run in enumerate(runs) for text in (run, generate_text(seed, 40))
    ]
    assert_matches_brute_force(spark, [*enumerate(texts[::order])], 100)


@pytest.mark.parametrize(
    ("window", "alphabet", "crowd"), [(9, "abc", 3), (24, "ab", 1000)]
)
def test_small_alphabet_random_texts_match_brute_force(spark, window, alphabet, crowd):
    rng = random.Random(window)
    rows = [
        (doc_id, "".join(rng.choices(alphabet, k=rng.randrange(400))))
        for doc_id in range(80)
    ]
    assert_matches_brute_force(spark, rows, window, crowd=crowd)


def test_empty_input_returns_no_rows_and_zero_window_raises(spark):
    assert_matches_brute_force(spark, [], 100)
    with pytest.raises(ValueError):
        remove_repeats(documents(spark, []), 0)


def test_repeated_passages_query_matches_brute_force(spark):
    expected = [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(kept_bytes),
            len(spans),
            hashlib.sha256(kept_bytes).hexdigest(),
        )
        for (doc_id, text), (spans, kept_bytes) in brute_force(
            sample_rows("documents", "doc_id", "text"), 100
        ).items()
    ]
    assert (
        collect_sorted_rows(
            queries.repeated_passages(spark, get_sample_folder("sf0.001"))
        )
        == expected
    )
