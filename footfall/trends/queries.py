"""Predefined trend queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.trends import audiences, companies, filings


def company_weekly_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's gap-filled weekly series, with change, moving average and running total."""
    return companies.weekly_trend(Dataset(spark, data_dir).hits)


def attention_spikes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days when a company's requests spiked above its trailing four-week baseline."""
    return companies.detect_spikes(Dataset(spark, data_dir).facts)


def rising_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top five cities by quarter-over-quarter increase in requests."""
    return companies.rising_cities(Dataset(spark, data_dir).hits)


def interest_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return streaks of four or more consecutive weeks in which a city requested a company."""
    return companies.find_streaks(Dataset(spark, data_dir).hits)


def rolling_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return distinct visitor counts per country over trailing 1-, 7- and 28-day windows."""
    return audiences.count_rolling_visitors(Dataset(spark, data_dir).counted)


def visitor_retention(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return monthly cohort retention for each company's visitors."""
    return audiences.retention(Dataset(spark, data_dir).requests)


def filing_attention_decay(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how quickly each filing's request volume decays after its first request."""
    return filings.attention_decay(Dataset(spark, data_dir).requests)
