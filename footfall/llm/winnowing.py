"""Winnowing fingerprints for matching identical byte windows (Schleimer, Wilkerson and Aiken, 2003).

A window's anchor is the minimum hash of its substrings of a fixed, shorter length. Identical windows
share an anchor, and adjacent windows usually do, so a text has far fewer anchors than bytes.
"""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import arrow_udf

from footfall.llm.arrays import (
    changes,
    mix,
    lengths_to_offsets,
    find_runs,
    split_batches,
)

_CHUNK_BYTES = 2**20
_POSITION_BITS = 16
_WINDOWS_PER_BATCH = 2**15
_POSITION_MASK = np.uint64(2**_POSITION_BITS - 1)
MAX_WINDOW_BYTES = 2**_POSITION_BITS - _WINDOWS_PER_BATCH


def find_anchor_spans(column: str, window_bytes: int, anchor_bytes: int) -> Column:
    """Return the spans of consecutive windows that share an ``anchor`` in a binary column.

    A span's windows begin at offsets in ``[start, stop)``. ``uses`` is 2 if they select the anchor at
    multiple positions, as in periodic text, and 1 otherwise.
    """

    @arrow_udf("array<struct<anchor: bigint, start: int, stop: int, uses: int>>")
    def winnow(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return (
            _lists(texts, window_bytes, anchor_bytes)
            for texts in split_batches(batches, _CHUNK_BYTES)
        )

    return winnow(column)


def _lists(texts: pa.Array, window_bytes: int, anchor_bytes: int) -> pa.Array:
    span_batches = [np.empty((4, 0), np.int64)]
    counts = np.zeros(len(texts), np.int64)
    for row, text in enumerate(texts):
        data = np.frombuffer(text.as_buffer(), np.uint8)
        for start in range(0, len(data) - window_bytes + 1, _WINDOWS_PER_BATCH):
            chunk = data[start : start + _WINDOWS_PER_BATCH + window_bytes - 1]
            span_batches.append(
                _compute_anchor_spans(chunk, start, window_bytes, anchor_bytes)
            )
            counts[row] += span_batches[-1].shape[1]
    anchors, *other_fields = np.concatenate(span_batches, axis=1)
    fields = [anchors, *(field.astype(np.int32) for field in other_fields)]
    spans = pa.StructArray.from_arrays(fields, ["anchor", "start", "stop", "uses"])
    return pa.ListArray.from_arrays(lengths_to_offsets(counts).astype(np.int32), spans)


def _compute_anchor_spans(
    data: np.ndarray, offset: int, window_bytes: int, anchor_bytes: int
) -> np.ndarray:
    if anchor_bytes < 8:
        units, unit_bytes = data.astype(np.uint64), 1
    else:
        units = np.ndarray(len(data) - 7, "<u8", data, strides=1).copy()
        unit_bytes = 8
    hashes = _expand_windows(units, unit_bytes, anchor_bytes, mix) * np.uint64(
        0xD6E8FEB86659FD93
    )
    # Pack each hash's position into its low bits, so the sliding minimum also gives the argmin.
    packed = hashes & ~_POSITION_MASK | np.arange(len(hashes), dtype=np.uint64)
    positions = (
        _expand_windows(
            packed, anchor_bytes, window_bytes, np.minimum, anchor_bytes - 1
        )
        & _POSITION_MASK
    ).view(np.int64)
    anchors = hashes.view(np.int64)[positions]
    starts, lengths = find_runs(changes(anchors))
    uses = 1 + (positions[starts] != positions[starts + lengths - 1])
    return np.array([anchors[starts], offset + starts, offset + starts + lengths, uses])


def _expand_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable,
    overlap: int = 0,
) -> np.ndarray:
    """Combine values for sliding windows of ``width`` bytes into windows of ``target_width`` bytes by doubling."""
    while width < target_width:
        shift = min(width - overlap, target_width - width)
        values = combine(values[:-shift], values[shift:])
        width = width + shift
    return values
