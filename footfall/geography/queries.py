"""Predefined geographic queries over a dataset directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.geography import audience, centres, local_time, proximity


def geo_hierarchy_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up each company's requests at the city, region, country, continent and world levels."""
    dataset = Dataset(spark, data_dir)
    return audience.hierarchy_totals(dataset.hits, dataset.locations)


def top_companies_per_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the 20 most requested companies for each city."""
    dataset = Dataset(spark, data_dir)
    return audience.top_companies(dataset.hits, dataset.companies)


def city_interest_lift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find cities that request a company at least twice as often as expected from their overall traffic."""
    return audience.interest_lift(Dataset(spark, data_dir).hits)


def audience_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how concentrated each company's audience is across cities."""
    return audience.concentration(Dataset(spark, data_dir).hits)


def map_tiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each company's requests into web map tiles at zoom levels 2, 5 and 8."""
    dataset = Dataset(spark, data_dir)
    return audience.tile_totals(dataset.hits, dataset.cities)


def local_hour_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each country's filing requests by local weekday and hour."""
    dataset = Dataset(spark, data_dir)
    return local_time.hour_profile(dataset.counted, dataset.locations)


def fill_city_centres(spark: SparkSession, data_dir: str) -> DataFrame:
    """Derive centres from IP address blocks for cities with missing coordinates."""
    dataset = Dataset(spark, data_dir)
    return centres.derive_city_centres(dataset.networks, dataset.cities)


def city_catchment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the audience within 100 km of each city."""
    dataset = Dataset(spark, data_dir)
    return proximity.catchments(dataset.hits, dataset.cities)


def metro_areas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster cities into metropolitan areas by linking those at most 30 km apart."""
    dataset = Dataset(spark, data_dir)
    return proximity.metro_areas(dataset.hits, dataset.cities)


def roadshow_cities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Greedily select up to five cities per company that cover the most requests within 100 km."""
    dataset = Dataset(spark, data_dir)
    return proximity.select_roadshow_stops(dataset.hits, dataset.cities)
