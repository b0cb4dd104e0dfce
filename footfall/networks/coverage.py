"""Geolocation coverage of the client IPs in the log."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat,
    count,
    count_if,
    desc,
    lag,
    lit,
    substring_index,
    when,
)

from footfall.functions.addresses import is_valid_ipv4, unmask_ip
from footfall.operators.blocks import (
    SHARD_BITS,
    AddressIndex,
    to_disjoint_ranges,
    parse_valid_blocks,
)
from footfall.operators.ranking import with_global_rank

LOCATED = "located"


def lookup_status() -> Column:
    """Classify a row from ``AddressIndex.look_up`` as ``bad_address``, ``no_block``, ``no_city`` or ``located``."""
    return (
        when(col("geoname_id").isNotNull(), LOCATED)
        .when(col("network").isNotNull(), "no_city")
        .when(is_valid_ipv4(col("address")), "no_block")
        .otherwise("bad_address")
    )


def geolocate_ips(log: DataFrame, index: AddressIndex) -> DataFrame:
    """Return the block, city and status of each distinct ``ip``. Valid IPv4 addresses skip unmasking."""
    ip = col("ip")
    ip_counts = (
        log.filter(ip.isNotNull()).groupBy("ip").agg(count("*").alias("requests"))
    )
    geolocated = index.look_up(
        ip_counts.withColumn(
            "address", when(is_valid_ipv4(ip), ip).otherwise(unmask_ip(ip))
        )
    )
    return geolocated.select(
        "ip",
        "address",
        "network",
        "geoname_id",
        lookup_status().alias("status"),
        "requests",
    )


def unlocated_networks(requests: DataFrame, index: AddressIndex) -> DataFrame:
    """Return the /16 networks with requests that resolve to no city, ranked by the number of such requests."""
    addresses = index.look_up(_count_requests_by_address(requests)).filter(
        lookup_status() != "bad_address"
    )
    is_unlocated = col("geoname_id").isNull()
    networks = (
        addresses.groupBy(
            concat(substring_index("address", ".", 2), lit(".0.0/16")).alias("network")
        )
        .agg(
            F.sum("requests").alias("requests"),
            F.sum(when(is_unlocated, col("requests"))).alias("lost_requests"),
            count_if(is_unlocated).alias("lost_addresses"),
        )
        .filter(col("lost_addresses") > 0)
        .withColumn("lost_share", col("lost_requests") / col("requests"))
    )
    return with_global_rank(networks, [desc("lost_requests")]).withColumn(
        "rank", col("rank").cast("int")
    )


def count_location_changes(
    requests: DataFrame, old_index: AddressIndex, new_index: AddressIndex
) -> DataFrame:
    """Count the addresses and requests whose city changes between the two indexes, including to or from null."""
    addresses = _count_requests_by_address(requests)
    for index, city_col in (
        (old_index, "old_geoname_id"),
        (new_index, "new_geoname_id"),
    ):
        addresses = (
            index.look_up(addresses)
            .drop("network")
            .withColumnRenamed("geoname_id", city_col)
        )
    return (
        addresses.filter(~col("old_geoname_id").eqNullSafe(col("new_geoname_id")))
        .groupBy("old_geoname_id", "new_geoname_id")
        .agg(count("*").alias("addresses"), F.sum("requests").alias("requests"))
    )


def build_city_ranges(networks: DataFrame) -> DataFrame:
    """Build the maximal contiguous address ranges that map to a single city.

    Adjacent ranges are merged within each shard first. Only those that touch a shard boundary, at
    most two per shard, are then merged with the same city's ranges from other shards.
    """
    ranges = to_disjoint_ranges(parse_valid_blocks(networks)).filter(
        col("geoname_id").isNotNull()
    )
    shard_size = 2**SHARD_BITS
    is_interior = (col("first_address") % shard_size != 0) & (
        (col("last_address") + 1) % shard_size != 0
    )
    shard_ranges = _merge_adjacent_ranges(ranges).withColumn(
        "shard", when(is_interior, col("shard"))
    )
    return _merge_adjacent_ranges(shard_ranges).select(
        "first_address", "last_address", "geoname_id"
    )


def _merge_adjacent_ranges(ranges: DataFrame) -> DataFrame:
    address_window = Window.partitionBy("shard", "geoname_id").orderBy("first_address")
    return (
        ranges.withColumn(
            "after_gap",
            col("first_address") > lag("last_address").over(address_window) + 1,
        )
        .withColumn("run", count_if("after_gap").over(address_window))
        .groupBy("shard", "geoname_id", "run")
        .agg(
            F.min("first_address").alias("first_address"),
            F.max("last_address").alias("last_address"),
        )
    )


def _count_requests_by_address(requests: DataFrame) -> DataFrame:
    return (
        requests.filter(col("ip").isNotNull())
        .groupBy("address")
        .agg(count("*").alias("requests"))
    )
