"""Byte-level BPE encoding and decoding. Neither requires a shuffle."""

import base64
from collections.abc import Iterable, Iterator
from itertools import pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark import Broadcast
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf

from footfall.llm.arrays import to_binary_array, flatten_to_bytes, split_batches
from footfall.llm.automata import Transducer, Utf8StreamDecoder
from footfall.llm.columns import with_struct_fields

# Pre-tokenization splits text into separately encoded pieces: contractions, words, numbers, punctuation and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# Lookup table marking the UTF-8 lead bytes of all whitespace characters.
_IS_WHITESPACE_LEAD_BYTE = np.isin(
    np.arange(256), [*range(0x09, 0x0E), 0x20, 0xC2, 0xE1, 0xE2, 0xE3]
)
_CHUNK_BYTES = 4 * 2**20
_STREAM_TOKENS = 4096
_REPLACEMENT = "\N{REPLACEMENT CHARACTER}".encode()
_MAX_CACHE_BYTES = 16 * 2**20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a vocabulary file with one base64-encoded token and its rank per line. The rank is also the token ID."""
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


def encode(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Encode ``text`` into a ``token_ids`` column, without truncation or special tokens.

    Null or empty text produces no tokens. Rows are encoded independently, so duplicates are preserved and empty
    input gives empty output. Equally ranked merges apply leftmost first. An existing ``token_ids`` is overwritten.
    """
    codec = _WorkerCodec(docs.sparkSession, ranks)

    @arrow_udf("array<int>")
    def encode_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return codec.get().encode_all(batches)

    return docs.withColumn("token_ids", encode_udf("text"))


def decode(df: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` column. A null array decodes to an empty string.

    Invalid UTF-8, null IDs and out-of-vocabulary IDs are replaced with U+FFFD.
    """
    codec = _WorkerCodec(df.sparkSession, ranks)

    @arrow_udf("string")
    def decode_udf(ids: pa.Array) -> pa.Array:
        return codec.get().decode(ids)

    return df.withColumn("decoded", decode_udf("token_ids"))


def round_trip(docs: DataFrame, ranks: dict[bytes, int]) -> DataFrame:
    """Apply :func:`encode` and then :func:`decode`, using one Python worker per task instead of two."""
    codec = _WorkerCodec(docs.sparkSession, ranks)

    @arrow_udf("token_ids array<int>, decoded string")
    def round_trip_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in codec.get().encode_all(batches):
            yield pa.StructArray.from_arrays(
                [ids, codec.get().decode(ids)], ["token_ids", "decoded"]
            )

    return with_struct_fields(docs, round_trip_udf("text"))


class Codec:
    """A BPE encoder and decoder for Arrow arrays, using a single vocabulary."""

    def __init__(self, ranks: dict[bytes, int]):
        self._transducer = Transducer(ranks)
        self._pieces = regex.compile(SPLIT_PATTERN).findall
        tokens_by_rank = {rank: token for token, rank in ranks.items()}
        self._unknown = max(tokens_by_rank) + 1
        self._spellings = pa.array(
            [
                tokens_by_rank.get(rank, _REPLACEMENT)
                for rank in range(self._unknown + 1)
            ]
        )
        self._words = pa.array([], pa.large_binary())
        self._word_ids = self._encode_words([])

    def encode_all(self, batches: Iterable[pa.Array]) -> Iterator[pa.Array]:
        """Run :meth:`encode` in small chunks, releasing memory that Arrow would retain for the worker's lifetime."""
        for texts in split_batches(batches, _CHUNK_BYTES):
            yield self.encode(texts)
            pa.default_memory_pool().release_unused()

    def encode(self, texts: pa.Array) -> pa.Array:
        """Encode each text as a list of token IDs."""
        data, offsets = flatten_to_bytes(texts)
        # A space followed by non-whitespace always starts a piece, so it is safe to split into words there.
        space_offsets = (data[:-1] == 0x20).nonzero()[0]
        word_offsets = np.sort(
            np.concatenate(
                [
                    offsets,
                    space_offsets[~_IS_WHITESPACE_LEAD_BYTE[data[space_offsets + 1]]],
                ]
            ),
            kind="stable",
        )
        words = to_binary_array(data, word_offsets).dictionary_encode()
        ids = self._ids_of(words.dictionary).take(words.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(np.searchsorted(word_offsets, offsets)), ids.values
        )

    def decode(self, id_lists: pa.Array) -> pa.Array:
        """Decode each list of token IDs to text."""
        ids = id_lists.values.fill_null(-1).to_numpy()
        texts = []
        for start, stop in pairwise(id_lists.offsets.to_pylist()):
            chunks = (
                ids[i : min(i + _STREAM_TOKENS, stop)]
                for i in range(start, stop, _STREAM_TOKENS)
            )
            texts.append("".join(self.stream(chunks)))
        return pa.array(texts, pa.string())

    def stream(self, chunks: Iterable[np.ndarray]) -> Iterator[str]:
        """Decode token IDs incrementally, yielding the characters completed by each chunk."""
        decoder = Utf8StreamDecoder()
        for ids in chunks:
            lookup_ids = np.where(
                (ids >= 0) & (ids < self._unknown), ids, self._unknown
            )
            yield decoder.feed(
                self._spellings.take(lookup_ids).buffers()[2].to_pybytes()
            )
        yield decoder.finish()

    def _ids_of(self, words: pa.Array) -> pa.Array:
        """Return token IDs for distinct words. The first words seen, which include the common ones, are cached."""
        cache_indices = pc.index_in(words, self._words).fill_null(-1).to_numpy().copy()
        is_new = cache_indices < 0
        new_words = words.filter(is_new)
        cache_indices[is_new] = len(self._words) + np.arange(len(new_words))
        word_ids = pa.concat_arrays(
            [self._word_ids, self._encode_words(new_words.to_pylist())]
        )
        if self._words.nbytes + new_words.nbytes + word_ids.nbytes <= _MAX_CACHE_BYTES:
            self._words, self._word_ids = (
                pa.concat_arrays([self._words, new_words]),
                word_ids,
            )
        return word_ids.take(cache_indices)

    def _encode_words(self, words: list[bytes]) -> pa.Array:
        encode_piece = self._transducer.encode
        ids, offsets = [], [0]
        for word in words:
            for piece in self._pieces(word.decode(errors="replace")):
                ids += encode_piece(piece.encode())
            offsets.append(len(ids))
        return pa.ListArray.from_arrays(
            pa.array(offsets, pa.int32()), pa.array(ids, pa.int32())
        )


class _WorkerCodec:
    """Lazily creates one :class:`Codec` per Python worker, so later tasks reuse its cached arcs.

    The codec is stored in the broadcast value, which workers retain between tasks.
    """

    def __init__(self, spark: SparkSession, ranks: dict[bytes, int]):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError(
                "a byte-level vocabulary needs a token for each of the 256 bytes"
            )
        self._shared: Broadcast = spark.sparkContext.broadcast({"ranks": ranks})

    def get(self) -> Codec:
        worker_state = self._shared.value
        if "codec" not in worker_state:
            worker_state["codec"] = Codec(worker_state["ranks"])
        return worker_state["codec"]
