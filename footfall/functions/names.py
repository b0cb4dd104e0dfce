"""Company name normalisation and keyword matching."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    collate,
    concat,
    initcap,
    lit,
    regexp_extract_all,
    regexp_like,
    regexp_replace,
    replace,
    transform,
    translate,
    upper,
    when,
)

WILDCARDS = "[%_]"


def upper_case(text: Column) -> Column:
    """Convert to upper case, using the Unicode collation so the result is locale-independent."""
    return upper(collate(text, "UNICODE")).cast("string")


def strip_name(name: Column) -> Column:
    """Strip all leading and trailing Unicode whitespace; ``trim`` would leave tabs."""
    return regexp_replace(name, r"(?U)^\s+|(?<!\s)\s+\z", "")


def title_case(name: Column) -> Column:
    """Capitalise each sequence of letters, so that ``O'ZED L.P.`` becomes ``O'Zed L.P.``."""
    tokens = regexp_extract_all(name, lit(r"\p{L}+|\P{L}+"), 0)
    title_cased = transform(
        tokens,
        lambda token: when(token.rlike(r"^\p{L}"), initcap(token)).otherwise(token),
    )
    return array_join(title_cased, "")


def name_core(name: Column) -> Column:
    """Remove non-alphanumeric characters for punctuation-insensitive name comparison."""
    return regexp_replace(name, r"[^\p{L}\p{Nd}]+", "")


def tokenize_name(name: Column) -> Column:
    """Split a name into tokens on ASCII whitespace."""
    return regexp_extract_all(name, lit(r"\S+"), 0)


def contains_keyword(name: Column, keyword: Column) -> Column:
    """Check whether the name contains the keyword, where ``%`` matches any substring and ``_`` one character.

    All other characters, including backslash, match literally. The segments between ``%`` are
    matched as atomic groups to prevent catastrophic backtracking on keywords with many wildcards.
    """
    escaped = regexp_replace(keyword, r"[\p{Punct}&&[^%_]]", r"\\$0")
    pattern_body = replace(translate(escaped, "_", "."), lit("%"), lit(")(?>.*?"))
    pattern = concat(lit("(?s)^(?>.*?"), pattern_body, lit(")"))
    return when(keyword.rlike(WILDCARDS), regexp_like(name, pattern)).otherwise(
        name.contains(keyword)
    )
