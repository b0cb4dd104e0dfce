"""Search suggestions: prefix autocomplete and fuzzy matching."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, explode, left, length, lit

from footfall.functions.names import tokenize_name
from footfall.operators.edit_distance import edit_distance_join
from footfall.operators.ranking import top_per_group
from footfall.plans.rollup import total_by
from footfall.scratch import materialize
from footfall.search.keywords import filter_name_searches


def build_completions(
    companies: DataFrame,
    facts: DataFrame,
    prefix_lengths: Sequence[int] = (3, 4, 5),
    top_k: int = 10,
) -> DataFrame:
    """Return the ``top_k`` most requested companies for each prefix (``typed``) of a word in their names."""
    prefixes = (
        _words(companies)
        .withColumn("length", explode(lit(list(prefix_lengths))))
        .filter(length("word") >= col("length"))
        .select(left("word", "length").alias("typed"), "cik")
        .distinct()
    )
    candidates = prefixes.join(
        total_by(facts, "cik", name="requests"), "cik", "left"
    ).fillna(0, ["requests"])
    completions = top_per_group(candidates, ["typed"], [desc("requests"), "cik"], top_k)
    return completions.select("typed", "cik", "rank", "requests")


def suggest_fuzzy_matches(
    submissions: DataFrame, companies: DataFrame, max_edits: int = 2, top_k: int = 5
) -> DataFrame:
    """Suggest companies for name searches with no selection, ranked by edit distance to any word in their names."""
    unresolved = filter_name_searches(submissions).filter(
        col("company_selector").isNull() & (col("keyword") != "")
    )
    # Ties are broken by ascending CIK, so only the first ``top_k`` companies per word can be suggested.
    word_index = materialize(
        top_per_group(_words(companies).distinct(), ["word"], ["cik"], top_k)
    )
    vocabulary = word_index.filter(col("rank") == 1).select("word")
    distances = (
        edit_distance_join(
            materialize(unresolved.select("keyword").distinct()), vocabulary, max_edits
        )
        .join(word_index, "word")
        .groupBy("keyword", "cik")
        .agg(F.min("distance").alias("distance"))
    )
    return top_per_group(distances, ["keyword"], ["distance", "cik"], top_k)


def _words(companies: DataFrame) -> DataFrame:
    return companies.select("cik", explode(tokenize_name(col("name"))).alias("word"))
