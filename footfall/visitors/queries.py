"""Visitor analytics queries over the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.visitors import leads, reading, robots, sessions


def visitor_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each visitor's requests, splitting on inactivity gaps longer than 30 minutes."""
    return sessions.sessions(Dataset(spark, data_dir).requests)


def robot_visitor_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the visitor-days classified as robot traffic by crawler flag or behavior."""
    return robots.detect_robot_days(Dataset(spark, data_dir).requests)


def human_country_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return request totals per company and country, split into robot and human traffic."""
    dataset = Dataset(spark, data_dir)
    return robots.human_country_totals(
        dataset.counted, robots.detect_robot_days(dataset.requests)
    )


def top_filings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top five filings by distinct visitor count."""
    return reading.top_filings(Dataset(spark, data_dir).requests)


def index_to_document_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's conversion rate from a filing's index page to one of its documents."""
    return reading.index_funnel(Dataset(spark, data_dir).requests)


def investor_leads(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's top 20 leads: networks with repeated non-robot downloads of its filings."""
    dataset = Dataset(spark, data_dir)
    return leads.investor_leads(
        dataset.counted, robots.detect_robot_days(dataset.requests)
    )
