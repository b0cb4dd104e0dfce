"""Document-level text statistics, computed with built-in Spark functions and no shuffle."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_join,
    flatten,
    get,
    length,
    lit,
    regexp_count,
    regexp_extract_all,
    size,
    sort_array,
    split,
    struct,
    transform,
    xxhash64,
)

from footfall.llm.columns import indices, let, text_or_empty

_SPACE = r"\x20\x09-\x0D"
_WORD_END = f"(?![^{_SPACE}])"
_LETTER_OR_DIGIT = r"a-z\p{L}\p{M}\p{N}"

# Maps each signal name to the regex whose matches it counts.
_PATTERNS = {
    "n_symbols": "[#*$%&|<>]",
    "n_marks": f"[^{_LETTER_OR_DIGIT}{_SPACE}]",
    "n_capitals": r"\p{Lu}",
    "n_short_words": rf"[{_SPACE}]\p{{L}}{{1,3}}+{_WORD_END}",
    "n_broken_words": f"[^{_LETTER_OR_DIGIT}][^{_LETTER_OR_DIGIT}{_SPACE}]{_WORD_END}",
}


def text_signals(column: str = "text") -> Column:
    """Return a struct of text statistics. Words are split on ASCII whitespace, and null text is treated as empty.

    * ``n_words`` and ``word_chars``: the number of words and their total length in code points
    * ``n_lines`` and ``n_dup_lines``: non-blank lines, and those that duplicate an earlier line
    * ``n_repeat_words``: words in a trigram that occurs more than once
    * ``n_echoed_words`` and ``n_single_words``: words equal to the previous word, and words that occur only once
    * ``n_short_words``: words of up to three letters, excluding the first word (a proxy for function words)
    * ``n_broken_words``: words that are a single punctuation mark or end in several
    * ``n_symbols``, ``n_marks`` and ``n_capitals``: characters in ``#*$%&|<>``, characters that are
      neither alphanumeric nor whitespace, and uppercase letters
    """
    text = text_or_empty(column)

    def build_signals(words: Column, hashes: Column, lines: Column) -> Column:
        counts = {
            "n_words": size(words),
            "word_chars": length(array_join(words, "")),
            "n_lines": size(lines),
            "n_dup_lines": size(lines) - size(array_distinct(lines)),
            "n_repeat_words": _count_repeated_trigram_words(hashes),
            "n_echoed_words": size(
                F.filter(hashes, lambda word_hash, i: word_hash == get(hashes, i - 1))
            ),
            "n_single_words": size(words)
            - size(let(sort_array(hashes), _filter_duplicated_items)),
            **{
                name: regexp_count(text, lit(pattern))
                for name, pattern in _PATTERNS.items()
            },
        }
        return struct(
            *(count.cast("long").alias(name) for name, count in counts.items())
        )

    def compute_from_words(words: Column) -> Column:
        hashes = transform(words, lambda word: xxhash64(word))
        lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
        return let(
            struct(hashes.alias("hashes"), lines.alias("lines")),
            lambda s: build_signals(words, s.hashes, s.lines),
        )

    return let(regexp_extract_all(text, lit(f"[^{_SPACE}]+"), 0), compute_from_words)


def _filter_duplicated_items(
    items: Column, key: Callable[[Column], Column] = lambda item: item
) -> Column:
    """Return the items whose key occurs more than once. Requires sorted input, which keeps this fast for long texts."""

    def is_duplicated(item: Column, i: Column) -> Column:
        return (key(item) == key(get(items, i - 1))) | (
            key(item) == key(get(items, i + 1))
        )

    return F.filter(items, is_duplicated)


def _count_repeated_trigram_words(hashes: Column) -> Column:
    def build_trigram(i: Column) -> Column:
        return struct(
            xxhash64(hashes[i], hashes[i + 1], hashes[i + 2]).alias("hash"),
            i.alias("start"),
        )

    trigrams = sort_array(transform(indices(size(hashes) - 2), build_trigram))
    starts = let(
        trigrams,
        lambda items: _filter_duplicated_items(items, key=lambda item: item["hash"]),
    )["start"]
    return size(
        array_distinct(flatten(transform(starts, lambda i: array(i, i + 1, i + 2))))
    )
