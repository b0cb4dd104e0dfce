"""Derive coordinates for cities missing from the manually maintained list of city centres."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions.sphere import to_lat_lng, is_valid_position, to_unit_vector
from footfall.operators.blocks import parse_valid_blocks


def derive_city_centres(networks: DataFrame, cities: DataFrame) -> DataFrame:
    """Compute the centroid of the CIDR block coordinates for each city missing from ``cities``.

    Coordinates are averaged as unit vectors, so blocks on both sides of the antimeridian yield a centroid near it.
    """
    lat, lng = col("latitude"), col("longitude")
    return (
        parse_valid_blocks(networks)
        .filter(col("geoname_id").isNotNull() & is_valid_position(lat, lng))
        .groupBy("geoname_id")
        .agg(
            count("*").alias("blocks"),
            *(
                F.sum(component).alias(axis)
                for axis, component in to_unit_vector(lat, lng).items()
            )
        )
        .join(cities, "geoname_id", "left_anti")
        .withColumns(to_lat_lng(col("x"), col("y"), col("z")))
        .select("geoname_id", "blocks", "lat", "lng")
    )
