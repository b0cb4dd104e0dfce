"""Entry points that run IP geolocation queries on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.networks import changes, coverage
from footfall.operators.blocks import AddressIndex
from footfall.scratch import materialize, create_scratch_folder


def geolocate_addresses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each client IP in the log with its block and city, or the reason the lookup failed."""
    data = Dataset(spark, data_dir)
    return coverage.geolocate_ips(data.log, data.index)


def unlocated_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the networks with traffic that is excluded from reports because it resolves to no city."""
    data = Dataset(spark, data_dir)
    return coverage.unlocated_networks(data.requests, data.index)


def flatten_ip_ranges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten nested blocks into disjoint ranges with one city each, for systems that use range lookups."""
    return coverage.build_city_ranges(Dataset(spark, data_dir).networks)


def merge_network_changes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the geolocation snapshot to a table, merge in the change feed, and return the active blocks."""
    data = Dataset(spark, data_dir)
    folder = create_scratch_folder(spark, "blocks")
    table = changes.BlockTable(spark, f"{folder}/table")
    table.start_from(data.networks)
    table.merge(data.network_changes, f"{folder}/rejected")
    return table.read()


def network_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each block's city assignments with their validity periods."""
    data = Dataset(spark, data_dir)
    return changes.build_block_history(data.networks, data.network_changes)


def facts_as_of_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the facts, geolocating each request against the database as of its request date."""
    data = Dataset(spark, data_dir)
    history = changes.build_block_history(data.networks, data.network_changes)
    return changes.roll_up_as_of(data.requests, history, data.locations)


def relocation_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how much traffic would change city if the log were geolocated with the updated database."""
    data = Dataset(spark, data_dir)
    updated_index = AddressIndex(
        materialize(changes.get_current_blocks(data.networks, data.network_changes))
    )
    return coverage.count_location_changes(data.requests, data.index, updated_index)
