"""Case-insensitive keyword search over company names. ``%`` and ``_`` are wildcards."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, lit

from footfall.functions.names import (
    contains_keyword,
    strip_name,
    title_case,
    upper_case,
)
from footfall.functions.numbers import arg_max
from footfall.operators.keyword_join import keyword_join
from footfall.plans.rollup import total_by


def search(companies: DataFrame, keyword: str) -> DataFrame:
    """Return the ``cik`` and cleaned ``name`` for every company name that contains the keyword."""
    return _filter_by_keyword(companies, keyword).select(
        "cik", title_case(strip_name(col("name"))).alias("name")
    )


def filter_name_searches(submissions: DataFrame) -> DataFrame:
    """Return name-search submissions with a non-null ``keyword``, converted to upper case."""
    searches = submissions.filter(
        (col("search_method") == "name") & col("keyword").isNotNull()
    )
    return searches.withColumn("keyword", upper_case(col("keyword")))


def summarise_searches(submissions: DataFrame, companies: DataFrame) -> DataFrame:
    """Return the search count, match counts and alphabetically first match for each submitted keyword."""
    search_counts = (
        filter_name_searches(submissions)
        .groupBy("keyword")
        .agg(count("*").alias("searches"))
    )
    match_stats = (
        keyword_join(search_counts, companies)
        .groupBy("keyword")
        .agg(
            count("*").alias("matched_names"),
            count_distinct("cik").alias("matched_companies"),
            F.min("name").alias("first_name"),
        )
    )
    return search_counts.join(match_stats, "keyword", "left").fillna(
        0, ["matched_names", "matched_companies"]
    )


def group_country_totals(
    facts: DataFrame, companies: DataFrame, keyword: str
) -> DataFrame:
    """Return total requests, company count and top company per country for companies matching the keyword."""
    matched_facts = facts.join(
        _filter_by_keyword(companies, keyword), "cik", "left_semi"
    )
    return (
        total_by(matched_facts, "country_iso_code", "cik")
        .groupBy("country_iso_code")
        .agg(
            F.sum("total").alias("total"),
            count("*").alias("companies"),
            arg_max("cik", by="total").alias("top_cik"),
        )
    )


def _filter_by_keyword(companies: DataFrame, keyword: str) -> DataFrame:
    return companies.filter(contains_keyword(col("name"), upper_case(lit(keyword))))
