"""Detect and remove benchmark contamination in training text using only built-in Spark functions.

A word is a run of ASCII letters, digits and non-ASCII characters, with ASCII letters lowercased. An
n-gram is ``ngram_size`` consecutive words of a benchmark item, or all words of a shorter item. A
document word counts as a hit if it falls inside any occurrence of a benchmark n-gram.

The n-grams are broadcast as a hash set and documents are scanned without repartitioning, so only
matches are shuffled. A benchmark too large for one broadcast is split into blocks, with one scan per block.
"""

import math
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    explode,
    flatten,
    get,
    least,
    lit,
    octet_length,
    pmod,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    size,
    sort_array,
    split,
    when,
    xxhash64,
)

from footfall.llm.columns import (
    join_by_document_key,
    document_key,
    indices,
    let,
    lower_ascii,
    text_or_empty,
    unique_column_name,
    exclude_documents,
)
from footfall.llm.spans import SPAN_BYTES, map_span_gaps, merge_spans, collect_spans
from footfall.operators.joins import MAX_BROADCAST_BYTES
from footfall.scratch import ScratchTables, materialize

WINDOW_WORDS = 13
MIN_PERCENT = 5

_SEPARATOR_CHARS = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"
_WORD = f"[^{_SEPARATOR_CHARS}]+"
# Positions are prefiltered on a prefix of at most this many words, which cheaply eliminates nearly all of them.
_PREFIX_WORDS = 4
_ENTRY_BYTES = 64


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
    block_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Annotate each document with its overlap with ``benchmark``, which has ``item_id`` and ``text`` columns.

    Adds ``n_words``; ``n_hit``; ``hit_spans``, the runs of matched words as zero-based ``start`` and
    ``stop`` offsets; ``item_ids``, the sorted distinct IDs of matching items; and ``contaminated``,
    true if there is a match and at least ``min_percent`` percent of the words are matched.

    Null or empty text has no words or n-grams. Rows with the same ``item_id`` count as one item. Items
    with a null ID can match but aren't listed, and an empty benchmark matches nothing. Texts are never
    truncated. Each row of ``docs`` produces one output row, even if its ID is null or duplicated.
    Existing columns are preserved unless they share a name with an added column.
    """
    matches = _find_matching_documents(docs, benchmark, ngram_size, block_bytes).drop(
        "n_words"
    )
    annotated = join_by_document_key(
        docs,
        matches,
        SPAN_BYTES * size("hit_spans") + octet_length(col("item_ids").cast("string")),
    )
    output_columns = {
        "n_words": regexp_count(text_or_empty(), lit(_WORD)).cast("long"),
        "n_hit": coalesce("n_hit", lit(0)),
        "hit_spans": coalesce("hit_spans", array()),
        "item_ids": coalesce("item_ids", array()),
    }
    return annotated.withColumns(output_columns).withColumn(
        "contaminated", _is_contaminated(min_percent)
    )


def drop_contaminated(
    docs: DataFrame,
    benchmark: DataFrame,
    ngram_size: int = WINDOW_WORDS,
    min_percent: int = MIN_PERCENT,
) -> DataFrame:
    """Drop documents that :func:`find_contamination` would flag as contaminated, leaving the rest unchanged."""
    matches = _find_matching_documents(docs, benchmark, ngram_size, MAX_BROADCAST_BYTES)
    return exclude_documents(docs, matches.filter(_is_contaminated(min_percent)))


def remove_contaminated_spans(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int = WINDOW_WORDS
) -> DataFrame:
    """Remove matched words and their trailing separators from ``text``. All rows are kept, and nulls stay null."""
    temp_col = unique_column_name(docs, "spans")
    matches = _find_matching_documents(docs, benchmark, ngram_size, MAX_BROADCAST_BYTES)
    spans = col(temp_col)

    def concat_unmatched(segments: Column) -> Column:
        unmatched = map_span_gaps(
            spans,
            size(segments),
            lambda start, length: F.slice(segments, start, length),
        )
        return array_join(flatten(unmatched), "")

    leading_separators = regexp_extract("text", f"^[{_SEPARATOR_CHARS}]*", 0)
    cleaned_text = concat(
        leading_separators,
        let(
            regexp_extract_all("text", lit(f"{_WORD}[{_SEPARATOR_CHARS}]*"), 0),
            concat_unmatched,
        ),
    )
    annotated = join_by_document_key(
        docs,
        matches.select("key", col("hit_spans").alias(temp_col)),
        SPAN_BYTES * size(spans),
    )
    return annotated.withColumn(
        "text", when(spans.isNull(), col("text")).otherwise(cleaned_text)
    ).drop(temp_col)


def _is_contaminated(min_percent: int) -> Column:
    return (col("n_hit") > 0) & (100 * col("n_hit") >= min_percent * col("n_words"))


def _words() -> Column:
    return regexp_extract_all(lower_ascii(text_or_empty()), lit(_WORD), 0).alias(
        "words"
    )


def _find_matching_documents(
    docs: DataFrame, benchmark: DataFrame, ngram_size: int, block_bytes: int
) -> DataFrame:
    """Return ``key``, ``n_words``, ``n_hit``, ``hit_spans`` and ``item_ids`` for documents matching any n-gram."""
    with ScratchTables() as scratch:
        ngrams = scratch.keep(_build_benchmark_windows(benchmark, ngram_size))
        row_bytes = octet_length(concat_ws(" ", "passage", "item_id")) + _ENTRY_BYTES
        total_bytes, min_length = ngrams.agg(F.sum(row_bytes), F.min("length")).first()
        n_blocks = math.ceil((total_bytes or 1) / block_bytes)
        prefix_length = min(min_length or 1, _PREFIX_WORDS)
        block_id = pmod(xxhash64("passage", "item_id"), lit(n_blocks))
        block_matches = [
            scratch.keep(
                _find_occurrences(docs, ngrams.filter(block_id == i), prefix_length)
            )
            for i in range(n_blocks)
        ]
        return materialize(_merge_occurrences(reduce(DataFrame.union, block_matches)))


def _build_benchmark_windows(benchmark: DataFrame, ngram_size: int) -> DataFrame:
    """Return each item's distinct n-grams as a ``passage`` of ``length`` space-separated words."""
    items = benchmark.select("item_id", _words()).withColumn(
        "length", least(size("words"), lit(ngram_size))
    )
    positions = items.withColumn(
        "start", explode(indices(size("words") - col("length") + 1))
    )
    return (
        positions.filter(col("length") > 0)
        .select("item_id", "length", _passage_text().alias("passage"))
        .distinct()
    )


def _passage_text() -> Column:
    return array_join(F.slice("words", col("start") + 1, col("length")), " ")


def _find_occurrences(
    docs: DataFrame, ngrams: DataFrame, prefix_length: int
) -> DataFrame:
    """Find all occurrences of ``ngrams`` in ``docs``. The caller must ensure the block is small enough to broadcast."""

    def hash_prefix(words: Column, start: Column) -> Column:
        return xxhash64(
            *(get(words, start + offset) for offset in range(prefix_length))
        )

    prefix_hashes = ngrams.select(
        hash_prefix(split("passage", " "), lit(0)).alias("opening"), "length"
    ).distinct()
    items_by_passage = ngrams.groupBy("passage").agg(
        collect_set("item_id").alias("item_ids")
    )
    positions = (
        docs.select(document_key().alias("key"), _words())
        .withColumn("start", explode(indices(size("words") - prefix_length + 1)))
        .withColumn("opening", hash_prefix(col("words"), col("start")))
    )
    candidates = positions.join(broadcast(prefix_hashes), "opening").select(
        "key",
        size("words").cast("long").alias("n_words"),
        "start",
        least(col("start") + col("length"), size("words")).alias("stop"),
        _passage_text().alias("passage"),
    )
    # Join on the passage text so hash collisions can't produce false positives.
    return candidates.join(broadcast(items_by_passage), "passage").drop("passage")


def _merge_occurrences(occurrences: DataFrame) -> DataFrame:
    spans = merge_spans(
        occurrences, F.max("n_words").alias("n_words"), _collect_item_ids()
    )
    n_hit = F.sum(col("stop") - col("start"))
    return spans.groupBy("key", "n_words").agg(
        n_hit.alias("n_hit"), collect_spans().alias("hit_spans"), _collect_item_ids()
    )


def _collect_item_ids() -> Column:
    return sort_array(array_distinct(flatten(collect_set("item_ids")))).alias(
        "item_ids"
    )
