"""Exact substring deduplication across a corpus, using suffix arrays.

A window is any ``window_bytes`` consecutive bytes of one document. Identical windows are adjacent in
a suffix array, and all but the earliest are duplicates. Rather than build one array for the corpus,
passages are partitioned into small shards by their windows' anchors, which co-locates identical windows:

* An anchor that occurs only once cannot be part of a duplicate, so its windows are skipped.
* Other anchors are assigned the shard of one of their occurrences, so a duplicated passage is
  shuffled intact to the same shard as its copies.
* A hot anchor, such as one in boilerplate, would skew its shard. Its passages are deduplicated,
  keeping the earliest, and then resharded with each window as its own anchor.

Hashes are used only for shard assignment. Windows are always compared byte for byte.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    coalesce,
    col,
    collect_list,
    explode,
    get,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    sequence,
    shiftleft,
    shiftright,
    size,
    sort_array,
    struct,
    substring,
    when,
    xxhash64,
    zip_with,
)

from footfall.llm.arrays import (
    changes,
    flatten_to_bytes,
    chunk_slices,
    concat_ranges,
    find_runs,
    rebatch_by_key,
)
from footfall.llm.columns import (
    join_by_document_key,
    document_key,
    document_sort_key,
    text_or_empty,
)
from footfall.llm.spans import SPAN_BYTES, map_span_gaps, merge_spans, collect_spans
from footfall.llm.suffix_array import build_suffix_arrays
from footfall.llm.winnowing import MAX_WINDOW_BYTES, find_anchor_spans
from footfall.operators.joins import broadcast_if_small_in_bytes, spread
from footfall.scratch import ScratchTables, materialize

WINDOW_BYTES = 100
HOT_ANCHOR_THRESHOLD = 12

_ANCHOR_BYTES = 32
# Each shard holds all copies of roughly 2**_SHARD_BITS bytes of text.
_SHARD_BITS = 9
_MAX_PASSAGE_WINDOWS = 2048
_BYTES_PER_BATCH = 2**20
_COMPARISONS_PER_BATCH = 2**14


def remove_repeats(
    docs: DataFrame, window_bytes: int = WINDOW_BYTES, crowd: int = HOT_ANCHOR_THRESHOLD
) -> DataFrame:
    """Add ``removed_spans`` (maximal runs of duplicate bytes) and ``kept`` (the remaining bytes of the UTF-8 text).

    A byte is a duplicate if it is in a window that also occurs earlier, either in a document with a
    smaller id or in the same document. Windows may overlap and are matched against the original input.
    A span boundary may split a multi-byte character, so ``kept`` is binary. Null text is treated as
    empty, and texts shorter than a window are unchanged.

    Null ids sort last, and a hash breaks ties between different texts with the same id. Rows with the
    same id and text are treated as one document and get the same result. Texts are not truncated, empty
    input gives empty output, and existing columns with the output names are overwritten. ``crowd`` is
    the hot anchor threshold and affects only partitioning.
    """
    if not 0 < window_bytes <= MAX_WINDOW_BYTES:
        raise ValueError(f"window_bytes must be from 1 to {MAX_WINDOW_BYTES}")
    text_bytes = text_or_empty().cast("binary")
    texts = docs.select(
        document_key().alias("key"), lit(0).alias("start"), text_bytes.alias("bytes")
    )
    with ScratchTables() as scratch:
        spans = merge_spans(_find_repeated_spans(texts, window_bytes, crowd, scratch))
        removed_spans = materialize(
            spans.groupBy("key").agg(collect_spans().alias("removed_spans"))
        )
    spans = coalesce("removed_spans", array())
    kept_segments = map_span_gaps(
        spans,
        F.length(text_bytes),
        lambda pos, length: substring(text_bytes, pos, length).cast("string"),
    )
    output_cols = {
        "removed_spans": spans,
        "kept": array_join(kept_segments, "").cast("binary"),
    }
    return join_by_document_key(
        docs, removed_spans, SPAN_BYTES * size("removed_spans")
    ).withColumns(output_cols)


def _find_repeated_spans(
    texts: DataFrame, window_bytes: int, crowd: int, scratch: ScratchTables
) -> DataFrame:
    """Return spans (``key``, ``start``, ``stop``) that together cover all duplicate windows.

    In this module, a passage is a row with a document ``key``, a ``start`` offset and the ``bytes`` from that offset.
    """
    passages = _shard_passages(
        texts, window_bytes, min(_ANCHOR_BYTES, window_bytes // 2 + 1), crowd, scratch
    )
    hot_passages, hot_duplicates = _deduplicate_passages(
        passages.filter("crowded"), scratch
    )
    resharded, resharded_duplicates = _deduplicate_passages(
        _shard_passages(hot_passages, window_bytes, window_bytes, None, scratch),
        scratch,
    )
    shards = passages.filter(~col("crowded")).select(resharded.columns).union(resharded)
    sorted_shards = spread(shards, "shard").sortWithinPartitions(
        "shard", document_sort_key("key"), "start"
    )
    search = partial(_search_shards, window_bytes=window_bytes)
    repeated_spans = sorted_shards.mapInArrow(
        search,
        f"key {texts.schema['key'].dataType.simpleString()}, start int, stop int",
    )
    return repeated_spans.union(hot_duplicates).union(resharded_duplicates)


def _shard_passages(
    passages: DataFrame,
    window_bytes: int,
    anchor_bytes: int,
    crowd: int | None,
    scratch: ScratchTables,
) -> DataFrame:
    """Extract the sub-passages with repeated anchors, each with a ``shard`` and a ``crowded`` flag for hot anchors."""
    anchor_spans = find_anchor_spans("bytes", window_bytes, anchor_bytes).alias(
        "stretches"
    )
    winnowed = scratch.keep(
        passages.select(
            "key", "start", monotonically_increasing_id().alias("number"), anchor_spans
        )
    )
    assignments = _assign_shards(
        winnowed.select("number", inline("stretches")), crowd, scratch
    )
    assignments = (
        winnowed.select("key", "start", "number")
        .join(assignments, "number")
        .drop("number")
    )
    assignments = scratch.keep(
        assignments.dropDuplicates(["key", "start"]), replacing=winnowed
    )

    offset, stop = col("first"), col("part.stop")
    length = least(stop - offset, lit(_MAX_PASSAGE_WINDOWS)) + window_bytes - 1
    parts = (
        passages.join(
            broadcast_if_small_in_bytes(
                assignments, 2 * SPAN_BYTES * (size("parts") + 1)
            ),
            ["key", "start"],
        )
        .withColumn("part", explode("parts"))
        .withColumn(
            "first",
            explode(sequence("part.start", stop - 1, lit(_MAX_PASSAGE_WINDOWS))),
        )
        .withColumns(
            {
                "start": col("start") + offset,
                "bytes": substring("bytes", offset + 1, length),
            }
        )
    )
    return scratch.keep(
        parts.select("part.shard", "part.crowded", "key", "start", "bytes"),
        replacing=assignments,
    )


def _assign_shards(
    anchor_spans: DataFrame, crowd: int | None, scratch: ScratchTables
) -> DataFrame:
    """Return the ``parts`` of each passage ``number``: runs of consecutive windows assigned to the same shard."""
    # Locations sort by passage first, so the minimum favours one passage. Nearby offsets in it share a location.
    location = shiftleft(xxhash64("number"), 31 - _SHARD_BITS) + shiftright(
        "start", _SHARD_BITS
    )
    # All spans of an anchor must be routed together to co-locate identical windows, so one long span makes it hot.
    has_long_span = (F.max(col("stop") - col("start")) > _MAX_PASSAGE_WINDOWS).alias(
        "any_long"
    )
    anchors = anchor_spans.groupBy("anchor").agg(
        F.sum("uses").alias("all_uses"), F.min(location).alias("home"), has_long_span
    )
    is_hot = (
        lit(False) if crowd is None else (col("all_uses") > crowd) | col("any_long")
    )
    shard = when(is_hot, col("anchor")).otherwise(col("home"))
    part = struct("start", "stop", shard.alias("shard"), is_hot.alias("crowded"))
    # Materialize the anchors first; otherwise Spark cannot split a hot anchor's skewed partition across tasks.
    shared_spans = anchor_spans.join(
        scratch.keep(anchors.filter(col("all_uses") > 1)).hint("shuffle_hash"), "anchor"
    )
    assignments = shared_spans.groupBy("number").agg(
        sort_array(collect_list(part)).alias("parts")
    )
    return assignments.withColumn("parts", _merge_adjacent_parts(col("parts")))


def _merge_adjacent_parts(parts: Column) -> Column:
    def is_boundary(left: Column, right: Column) -> Column:
        return coalesce(
            (left["stop"] != right["start"]) | (left["shard"] != right["shard"]),
            lit(True),
        )

    first_parts = F.filter(parts, lambda part, i: is_boundary(get(parts, i - 1), part))
    last_parts = F.filter(parts, lambda part, i: is_boundary(part, get(parts, i + 1)))
    return zip_with(
        first_parts,
        last_parts,
        lambda first, last: first.withField("stop", last["stop"]),
    )


def _deduplicate_passages(
    passages: DataFrame, scratch: ScratchTables
) -> tuple[DataFrame, DataFrame]:
    """Return the earliest occurrence of each distinct passage as its representative, and the duplicates' spans."""
    earliest = F.min(struct(document_sort_key("key"), "key", "start")).alias("earliest")
    distinct = passages.groupBy("shard", "bytes").agg(earliest)
    distinct = scratch.keep(
        distinct.select("shard", "earliest.key", "earliest.start", "bytes")
    )
    spans = passages.select(
        "key", "start", (col("start") + F.length("bytes")).alias("stop")
    )
    return distinct, spans.join(distinct, ["key", "start"], "left_anti")


def _search_shards(
    batches: Iterator[pa.RecordBatch], window_bytes: int
) -> Iterator[pa.RecordBatch]:
    for batch in rebatch_by_key(batches, "shard"):
        shard_offsets = np.append(
            changes(batch["shard"].to_numpy()).nonzero()[0], len(batch)
        )
        for shard_slice in chunk_slices(
            flatten_to_bytes(batch["bytes"])[1][shard_offsets], _BYTES_PER_BATCH
        ):
            bounds = shard_offsets[shard_slice.start : shard_slice.stop + 1]
            yield _find_repeats_in_shards(
                batch[bounds[0] : bounds[-1]], bounds - bounds[0], window_bytes
            )


def _find_repeats_in_shards(
    passages: pa.RecordBatch, shard_bounds: np.ndarray, window_bytes: int
) -> pa.RecordBatch:
    """Find the spans of duplicate windows. Each shard must be complete and sorted with its earliest passage first."""
    data, offsets = flatten_to_bytes(passages["bytes"])
    is_window_start = np.zeros(len(data), bool)
    is_window_start[
        concat_ranges(offsets[:-1], np.diff(offsets) - window_bytes + 1)
    ] = True
    suffixes = build_suffix_arrays(data, offsets[shard_bounds])
    suffixes = suffixes[is_window_start[suffixes]]

    run_starts, run_lengths = find_runs(
        _differs_from_previous(data, suffixes, window_bytes)
    )
    duplicates = np.sort(
        suffixes[
            suffixes != np.minimum.reduceat(suffixes, run_starts).repeat(run_lengths)
        ]
    )
    rows = offsets.searchsorted(duplicates, side="right") - 1
    run_starts, run_lengths = find_runs(
        changes(duplicates - np.arange(len(duplicates))) | changes(rows)
    )
    rows = rows[run_starts]
    starts = (
        passages["start"].to_numpy()[rows] + duplicates[run_starts] - offsets[rows]
    ).astype(np.int32)
    stops = (starts + run_lengths + window_bytes - 1).astype(np.int32)
    return pa.record_batch(
        {"key": passages["key"].take(rows), "start": starts, "stop": stops}
    )


def _differs_from_previous(
    data: np.ndarray, starts: np.ndarray, window_bytes: int
) -> np.ndarray:
    windows = np.ndarray(
        len(data) - window_bytes + 1, f"S{window_bytes}", data, strides=1
    )
    differs = np.ones(len(starts), bool)
    for i in range(1, len(starts), _COMPARISONS_PER_BATCH):
        chunk = windows[starts[i - 1 : i + _COMPARISONS_PER_BATCH]]
        differs[i : i + _COMPARISONS_PER_BATCH] = chunk[1:] != chunk[:-1]
    return differs
