"""Predefined approximate queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.scratch import create_scratch_folder
from footfall.sketches import audiences, traffic, visitors


def approx_unique_visitors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store a sketch per company and day, then estimate unique visitors per period from the sketches alone."""
    store = visitors.summary_store(spark, create_scratch_folder(spark, "summaries"))
    store.replace(visitors.build_daily_summaries(Dataset(spark, data_dir).requests))
    return visitors.estimate_visitors_per_period(store.read())


def approx_audience_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of shared visitors for each pair of the 100 most requested companies."""
    return visitors.estimate_audience_overlap(Dataset(spark, data_dir).requests)


def approx_heavy_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the IP addresses that account for a significant share of each month's traffic."""
    return traffic.find_heavy_hitters(Dataset(spark, data_dir).requests)


def approx_size_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate response size quantiles per month and HTTP status."""
    return traffic.estimate_size_quantiles(Dataset(spark, data_dir).requests)


def approx_similar_audiences(spark: SparkSession, data_dir: str) -> DataFrame:
    """For each company, find up to five others with a similar request distribution across cities."""
    return audiences.find_similar_audiences(Dataset(spark, data_dir).hits)
