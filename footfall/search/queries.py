"""Predefined name search queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall import defaults
from footfall.dataset import Dataset
from footfall.period import Period
from footfall.scratch import create_scratch_folder
from footfall.search import keywords, namesakes, suggestions
from footfall.sources.json_records import write_json


def search_companies(
    spark: SparkSession, data_dir: str, keyword: str = defaults.KEYWORD
) -> DataFrame:
    """Write the companies whose name contains the keyword as JSON records, and read them back."""
    matches = keywords.search(Dataset(spark, data_dir).companies, keyword)
    return write_json(matches, create_scratch_folder(spark, "matches"))


def batch_company_search(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarise matches per submitted keyword, to identify searches with no results or too many."""
    dataset = Dataset(spark, data_dir)
    return keywords.summarise_searches(dataset.report_requests, dataset.companies)


def keyword_country_totals(
    spark: SparkSession,
    data_dir: str,
    keyword: str = defaults.KEYWORD,
    start: str = defaults.FIRST_DAY,
    end: str = defaults.LAST_DAY,
) -> DataFrame:
    """Return request totals per country for the companies matching the keyword."""
    dataset = Dataset(spark, data_dir, Period.parse(start, end))
    return keywords.group_country_totals(dataset.hits, dataset.companies, keyword)


def fuzzy_company_suggestions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Suggest companies within an edit distance of two for searches where no company was selected."""
    dataset = Dataset(spark, data_dir)
    return suggestions.suggest_fuzzy_matches(dataset.report_requests, dataset.companies)


def search_autocomplete(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most requested companies for each three- to five-character prefix of any word in a name."""
    dataset = Dataset(spark, data_dir)
    return suggestions.build_completions(dataset.companies, dataset.hits)


def similar_company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return pairs of CIKs with identical or nearly identical names."""
    return namesakes.find_similar_name_pairs(Dataset(spark, data_dir).companies)


def company_families(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group CIKs transitively by shared names, and report each family's total requests."""
    dataset = Dataset(spark, data_dir)
    return namesakes.group_by_shared_names(dataset.companies, dataset.hits)
