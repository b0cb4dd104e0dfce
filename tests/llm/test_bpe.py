import hashlib
import random
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from footfall.llm import bpe, queries
from footfall.llm.automata import Transducer, Utf8StreamDecoder
from footfall.llm.settings import load_default_ranks
from tests.llm.support import EDGE_CASE_TEXTS, documents, generate_text, sample_rows
from tests.support import get_physical_plan, collect_sorted_rows, get_sample_folder

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}
EDGE_BYTES = b"a\x80\x8f\x90\x9f\xa0\xbf\xc0\xc2\xe0\xe2\xed\xf0\xf4\xff"


def build_tiktoken_encoding(ranks):
    return tiktoken.Encoding(
        "test", pat_str=bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def ranks():
    return load_default_ranks()


@pytest.fixture(scope="module")
def expected_ids(ranks):
    encoding = build_tiktoken_encoding(ranks)
    return lambda text: encoding.encode_ordinary(text or "")


@pytest.fixture(scope="module")
def codec(ranks):
    return bpe.Codec(ranks)


@settings(deadline=None, max_examples=150)
@given(
    st.lists(
        st.text(st.sampled_from(" \n\t\x1c\x85\xa0 　'stld.,!1²aeé日😀€"), max_size=30),
        max_size=4,
    )
)
def test_codec_matches_tiktoken_on_mixed_whitespace_punctuation_and_scripts(
    codec, expected_ids, texts
):
    ids = codec.encode(pa.array(texts, pa.string()))
    assert ids.to_pylist() == list(map(expected_ids, texts))
    assert codec.decode(ids).to_pylist() == texts


@pytest.mark.parametrize("seed", range(20))
def test_transducer_matches_tiktoken_on_random_vocabulary_with_arc_eviction(seed):
    rng = random.Random(seed)
    tokens = dict.fromkeys(
        "".join(rng.choices("abc", k=rng.randint(2, 5))).encode() for _ in range(40)
    )
    ranks = BYTE_RANKS | {token: rank for rank, token in enumerate(tokens, start=256)}
    transducer = Transducer(ranks, max_arcs=50)
    encoding = build_tiktoken_encoding(ranks)
    for piece in (
        "".join(rng.choices("abc", k=rng.randint(1, 40))) for _ in range(100)
    ):
        assert transducer.encode(piece.encode()) == encoding.encode_ordinary(piece)


def test_lookahead_is_bounded_for_long_inputs(ranks, expected_ids):
    transducer = Transducer(ranks)
    for piece in (
        "a" * 20_000,
        "=" * 20_000,
        generate_text(0, 2000).replace(" ", "").replace(".", ""),
    ):
        assert transducer.encode(piece.encode()) == expected_ids(piece)
    assert transducer.lookahead <= 2 * max(map(len, ranks))


@given(st.lists(st.sampled_from(EDGE_BYTES)), st.sets(st.integers(0, 20)))
def test_stream_decoding_is_independent_of_chunk_boundaries(byte_values, split_offsets):
    data = bytes(byte_values)
    decoder = Utf8StreamDecoder()
    decoded_chunks = [
        decoder.feed(data[start:stop])
        for start, stop in pairwise([0, *sorted(split_offsets), None])
    ]
    assert "".join(decoded_chunks) + decoder.finish() == data.decode(errors="replace")


def test_stream_emits_character_on_final_byte(codec, ranks):
    single_byte_batches = [np.array([ranks[bytes([byte])]]) for byte in "a😀".encode()]
    assert list(codec.stream(single_byte_batches)) == ["a", "", "", "", "😀", ""]


def test_edge_case_rows_round_trip(spark, ranks, expected_ids):
    rows = [
        *enumerate([*EDGE_CASE_TEXTS, generate_text(1, 60_000), "<|endoftext|>"]),
        (None, "no id"),
        (3, "one"),
    ]
    docs = documents(spark, rows, clashing=["record", "TOKEN_IDS", "decoded"])
    for result in (
        bpe.round_trip(docs, ranks),
        bpe.decode(bpe.encode(docs, ranks), ranks),
    ):
        actual = result.collect()
        assert len(actual) == len(rows)
        for row in actual:
            assert (row.token_ids, row.decoded, row.record) == (
                expected_ids(row.text),
                row.text or "",
                "mine",
            )


def test_decode_replaces_unknown_ids_and_invalid_utf8(spark):
    ids = spark.sql(
        "SELECT explode(array(NULL, array(), array(97, -1, NULL, 999), array(98, 226))) AS token_ids"
    )
    assert collect_sorted_rows(bpe.decode(ids, BYTE_RANKS), "decoded") == [
        ("",),
        ("",),
        ("a���",),
        ("b�",),
    ]


def test_accepts_empty_input_and_rejects_vocabulary_with_missing_bytes(spark):
    assert bpe.round_trip(documents(spark, []), BYTE_RANKS).collect() == []
    with pytest.raises(ValueError):
        bpe.encode(documents(spark, []), {b"a": 0})


def test_token_digests_hashes_all_documents_in_one_udf_pass(spark, expected_ids):
    def sha256(text):
        return hashlib.sha256(text.encode()).hexdigest()

    encoded = [
        (doc_id, expected_ids(text), text)
        for doc_id, text in sample_rows("documents", "doc_id", "text")
    ]
    result = queries.token_digests(spark, get_sample_folder("sf0.001"))
    assert get_physical_plan(result).count("ArrowEvalPython") == 1
    assert collect_sorted_rows(result) == [
        (i, len(ids), sha256(",".join(map(str, ids))), sha256(text))
        for i, ids, text in encoded
    ]
