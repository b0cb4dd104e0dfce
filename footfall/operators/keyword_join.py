"""Match keywords against names using an n-gram index instead of a cross join."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    array_max,
    coalesce,
    col,
    explode,
    length,
    lit,
    sequence,
    split,
    struct,
    substr,
    transform,
    when,
)

from footfall.functions.names import WILDCARDS, contains_keyword
from footfall.operators.joins import salted_join, spread
from footfall.scratch import materialize

# Indexed n-gram sizes. Every name contains the empty n-gram, which handles keywords
# that consist only of wildcards.
_NGRAM_SIZES = [0, 1, 2, 4, 6]


def keyword_join(keywords: DataFrame, names: DataFrame) -> DataFrame:
    """Join each row of ``names`` to every ``keyword`` that its ``name`` contains, with wildcard support.

    A matching name must contain every literal substring of the keyword, so each keyword is joined
    only to names containing its rarest n-gram. Candidates are then checked against the full keyword.
    """
    literals = split("keyword", WILDCARDS)
    max_length = array_max(transform(literals, lambda literal: length(literal)))
    ngram_size = array_max(F.filter(lit(_NGRAM_SIZES), lambda size: size <= max_length))
    keyword_ngrams = keywords.select(
        "keyword", ngram_size.alias("width"), explode(literals).alias("piece")
    ).select(
        "keyword", explode(_distinct_ngrams(col("piece"), col("width"))).alias("gram")
    )
    name_ngrams = materialize(
        spread(
            names.withColumn("width", explode(lit(_NGRAM_SIZES))),
            *names.columns,
            "width"
        )
        .select(
            *names.columns,
            explode(_distinct_ngrams(col("name"), col("width"))).alias("gram")
        )
        .join(keyword_ngrams, "gram", "left_semi")
    )
    rarest_ngrams = materialize(
        keyword_ngrams.join(name_ngrams.groupBy("gram").count(), "gram", "left")
        .groupBy("keyword")
        .agg(F.min(struct(coalesce("count", lit(0)), "gram"))["gram"].alias("gram"))
    )
    candidates = salted_join(
        name_ngrams, rarest_ngrams, ["gram"], spread_by=names.columns
    )
    return candidates.filter(contains_keyword(col("name"), col("keyword"))).select(
        "keyword", *names.columns
    )


def _distinct_ngrams(text: Column, size: Column) -> Column:
    """Return the distinct n-grams of length ``size``, or null if the text is shorter than that."""
    starts = when(length(text) >= size, sequence(lit(1), length(text) - size + 1))
    return array_distinct(transform(starts, lambda start: substr(text, start, size)))
