"""Request activity by local weekday and hour."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_contains,
    col,
    convert_timezone,
    count,
    hour,
    lit,
    split,
    weekday,
)

from footfall.operators.filters import drop_nulls
from footfall.operators.joins import broadcast_if_few_rows

# IANA names missing from Java's available zone IDs, mapped to equivalent zones.
_ZONE_ALIASES = {
    "EST": "America/Panama",
    "HST": "Pacific/Honolulu",
    "MST": "America/Phoenix",
    "ROC": "Asia/Taipei",
    "GMT+0": "GMT",
    "GMT-0": "GMT",
}


def hour_profile(requests: DataFrame, locations: DataFrame) -> DataFrame:
    """Return each country's request count and ``share`` by local ``weekday`` (1 is Monday) and ``hour``.

    Requests with a null timestamp, or from a city without a supported time zone, are excluded.
    """
    zones = locations.select("geoname_id", "time_zone").replace(
        _ZONE_ALIASES, subset=["time_zone"]
    )
    is_supported = array_contains(
        _supported_time_zones(locations.sparkSession), col("time_zone")
    )
    local_ts = convert_timezone(lit("UTC"), col("time_zone"), "requested_at")
    hourly_counts = (
        drop_nulls(requests, "requested_at")
        .join(broadcast_if_few_rows(zones.filter(is_supported)), "geoname_id")
        .groupBy(
            "country_iso_code",
            (weekday(local_ts) + 1).alias("weekday"),
            hour(local_ts).alias("hour"),
        )
        .agg(count("*").alias("requests"))
    )
    return hourly_counts.withColumn(
        "share",
        col("requests")
        / F.sum("requests").over(Window.partitionBy("country_iso_code")),
    )


def _supported_time_zones(spark: SparkSession) -> Column:
    """Return an array of the IANA zones supported by the cluster's JVM. Spark would fail on unknown names."""
    zone_ids = spark._jvm.java.time.ZoneId.getAvailableZoneIds().toString().strip("[]")
    names = [name for name in zone_ids.split(", ") if not name.startswith("SystemV/")]
    return split(lit(" ".join(names)), " ")
