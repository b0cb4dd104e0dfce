"""Publish totals for external use, with small-cell suppression to guard against visitor re-identification."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, count_distinct, lit, trunc

from footfall.scratch import materialized
from footfall.sources.files import write_table

MIN_ADDRESSES = 5

# Geographic levels and their grouping columns, from finest to coarsest.
_LEVELS = {
    "city": ["country_iso_code", "geoname_id"],
    "country": ["country_iso_code"],
    "world": [],
}
_COLUMNS = [
    "cik",
    "quarter",
    "level",
    "country_iso_code",
    "geoname_id",
    "requests",
    "addresses",
]


def publish_protected_totals(
    counted_requests: DataFrame, output_dir: str, min_addresses: int = MIN_ADDRESSES
) -> DataFrame:
    """Overwrite ``output_dir/release`` with quarterly totals per company and location, then read back and return them.

    Cities with fewer than ``min_addresses`` distinct IP addresses are pooled by country, and country
    pools below the threshold are pooled at world level. Groups that are still too small are suppressed.
    Their total request count is written to ``output_dir/withheld``, which is for internal use only.
    """
    per_city = counted_requests.groupBy(
        "cik", trunc("date", "quarter").alias("quarter"), *_LEVELS["city"]
    ).agg(count("*").alias("requests"), count_distinct("address").alias("addresses"))
    # Each address maps to one city, so distinct address counts are additive.
    agg_exprs = [F.sum(name).alias(name) for name in ("requests", "addresses")]
    meets_threshold = col("addresses") >= min_addresses
    with materialized(per_city) as remainder:
        release = remainder.limit(0)
        for level, geo_keys in _LEVELS.items():
            groups = (
                remainder.groupBy("cik", "quarter", *geo_keys)
                .agg(*agg_exprs)
                .withColumn("level", lit(level))
            )
            release = release.unionByName(
                groups.filter(meets_threshold), allowMissingColumns=True
            )
            remainder = groups.filter(~meets_threshold)
        write_table(
            remainder.agg(coalesce(F.sum("requests"), lit(0)).alias("requests")),
            f"{output_dir}/withheld",
        )
        return write_table(release.select(_COLUMNS), f"{output_dir}/release")
