"""Small helpers for the Arrow and numpy arrays that tasks work on."""

from collections.abc import Iterable, Iterator
from itertools import pairwise

import numpy as np
import pyarrow as pa


def flatten_to_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of all strings end to end, and the ``len(texts) + 1`` offsets between them. Null is empty."""
    texts = texts.cast(pa.large_binary())
    if texts.null_count:
        texts = texts.fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def to_binary_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    """The inverse of :func:`flat_bytes`, without a copy of the bytes."""
    buffers = [None, pa.py_buffer(offsets.astype(np.int64)), pa.py_buffer(data)]
    return pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, buffers)


def lengths_to_offsets(lengths: Iterable[int] | np.ndarray) -> np.ndarray:
    """Where items of these lengths begin when laid end to end, and where the last one ends."""
    return np.concatenate(([0], np.cumsum(lengths, dtype=np.int64)))


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """``range(start, start + length)`` for each pair, end to end."""
    ends = lengths.cumsum()
    return np.arange(ends[-1] if len(ends) else 0) + (starts - ends + lengths).repeat(
        lengths
    )


def changes(values: np.ndarray) -> np.ndarray:
    """True for the first value and for each that differs from the one before."""
    changed = np.ones(len(values), bool)
    changed[1:] = values[1:] != values[:-1]
    return changed


def find_runs(begins: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The starts and lengths of the runs that begin where ``begins`` is true."""
    starts = begins.nonzero()[0]
    lengths = np.empty_like(starts)
    lengths[:-1] = starts[1:]
    lengths[-1:] = len(begins)
    return starts, lengths - starts


def chunk_slices(offsets: np.ndarray, size: int) -> Iterator[slice]:
    """Slices of the items between ``offsets``, each holding at most ``size`` plus its last item."""
    cuts = changes(offsets[:-1] // size).nonzero()[0]
    return (
        slice(start, stop)
        for start, stop in pairwise([*cuts.tolist(), len(offsets) - 1])
    )


def split_batches(batches: Iterable[pa.Array], size: int) -> Iterator[pa.Array]:
    """Batches of strings, cut into :func:`portions` of about ``size`` bytes."""
    return (
        texts[part]
        for texts in batches
        for part in chunk_slices(flatten_to_bytes(texts)[1], size)
    )


def rebatch_by_key(
    batches: Iterable[pa.RecordBatch], key: str
) -> Iterator[pa.RecordBatch]:
    """Cut batches that are sorted by ``key`` anew, so that no key's rows are divided."""
    held: list[pa.RecordBatch] = []
    for batch in filter(len, batches):
        keys = np.asarray(batch[key])
        last_group = int(np.searchsorted(keys, keys[-1]))
        if last_group or (held and held[-1][key][-1].as_py() != keys[0]):
            complete = pa.concat_batches([*held, batch[:last_group]])
            held = []
            yield complete
        held.append(batch[last_group:])
    if held:
        complete, held = pa.concat_batches(held), []
        yield complete


def groups(batches: Iterable[pa.RecordBatch], key: str) -> Iterator[pa.RecordBatch]:
    """The rows of each ``key`` in turn, from batches that are sorted by it."""
    for batch in rebatch_by_key(batches, key):
        for start, length in zip(
            *find_runs(changes(np.asarray(batch[key]))), strict=True
        ):
            yield batch.slice(start, length)


def mix(first: np.ndarray, second: np.ndarray) -> np.ndarray:
    """Combine two arrays of unsigned 64-bit hashes, in a way that depends on their order."""
    mixed = first * np.uint64(0x9E3779B97F4A7C15)
    mixed ^= mixed >> np.uint64(29)
    mixed += second
    return mixed
