"""Geographic distribution of requests."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    greatest,
    grouping_id,
    least,
    lit,
)

from footfall.functions.numbers import to_exact_decimal
from footfall.functions.sphere import map_tile
from footfall.operators.ranking import top_per_group
from footfall.plans.dimensions import get_display_names
from footfall.reports.company import city_totals
from footfall.scratch import materialize, collect_scalar

# Geographic hierarchy levels below "world", mapped to the grouping column each one adds.
_LEVELS = {
    "continent": "continent_code",
    "country": "country_iso_code",
    "region": "subdivision_name",
    "city": "geoname_id",
}


def hierarchy_totals(facts: DataFrame, locations: DataFrame) -> DataFrame:
    """Roll up each company's totals at every geographic ``level``, from world to city.

    ``level`` distinguishes subtotal rows from locations with a null continent, country or region.
    """
    geo_cols = list(_LEVELS.values())
    enriched_totals = city_totals(facts).join(locations.select(*geo_cols), "geoname_id")
    grouping_sets = [["cik", *geo_cols[:depth]] for depth in range(len(geo_cols) + 1)]
    level = lit(["world", *_LEVELS])[len(geo_cols) - bit_count(grouping_id())]
    totals = enriched_totals.groupingSets(grouping_sets, "cik", *geo_cols).agg(
        level.alias("level"), F.sum("total").alias("total")
    )
    return totals.select("cik", "level", *geo_cols, "total")


def top_companies(facts: DataFrame, companies: DataFrame, top_n: int = 20) -> DataFrame:
    """Return each city's ``top_n`` most requested companies, with their ``share`` of its requests."""
    totals = materialize(city_totals(facts))
    return (
        top_per_group(totals, ["geoname_id"], [desc("total"), "cik"], top_n)
        .join(_sum_totals_by(totals, "geoname_id", "city_total"), "geoname_id")
        .join(get_display_names(companies), "cik", "left")
        .withColumn("share", col("total") / col("city_total"))
        .select("geoname_id", "cik", "rank", "total", "share", "company_name")
    )


def interest_lift(facts: DataFrame, min_total: int = 5, min_lift: int = 2) -> DataFrame:
    """Return company-city pairs with at least ``min_lift`` times the requests expected from the city's traffic."""
    totals = materialize(city_totals(facts))
    grand_total = lit(collect_scalar(totals, F.sum("total")))
    total = col("total")
    company_total = col("company_total")
    city_total = col("city_total")
    expected = company_total.cast("double") * city_total / grand_total
    return (
        totals.filter(total >= min_total)
        .join(_sum_totals_by(totals, "cik", "company_total"), "cik")
        .join(_sum_totals_by(totals, "geoname_id", "city_total"), "geoname_id")
        .filter(
            to_exact_decimal(total) * grand_total
            >= to_exact_decimal(company_total) * city_total * min_lift
        )
        .select(
            "cik",
            "geoname_id",
            "total",
            expected.alias("expected"),
            (total / expected).alias("lift"),
        )
    )


def concentration(facts: DataFrame) -> DataFrame:
    """Compute each company's top city share, Herfindahl index, and number of cities covering 80% of requests.

    Cities with equal totals are grouped first, so the window sorts at most about sqrt(2n) rows
    for a company with n requests.
    """
    histogram = (
        city_totals(facts).groupBy("cik", "total").agg(count("*").alias("cities"))
    )
    total = col("total")
    cities = col("cities")
    requests = col("requests")
    company_window = Window.partitionBy("cik")
    preceding_window = company_window.orderBy(desc("total")).rowsBetween(
        Window.unboundedPreceding, -1
    )
    histogram = histogram.withColumns(
        {
            "requests": F.sum(total * cities).over(company_window),
            "reached": coalesce(F.sum(total * cities).over(preceding_window), lit(0)),
        }
    )
    # Scale by 5 so that the 80% threshold stays an integer.
    cities_needed = ceil((4 * requests - 5 * col("reached")) / (5 * total))
    sum_of_squares = F.sum(to_exact_decimal(total) * total * cities).cast("double")
    return histogram.groupBy("cik", "requests").agg(
        F.sum(cities).alias("cities"),
        (F.max(total) / requests).alias("top_share"),
        (sum_of_squares / requests / requests).alias("concentration"),
        F.sum(least(greatest(cities_needed, lit(0)), cities)).alias("cities_for_80"),
    )


def tile_totals(
    facts: DataFrame, cities: DataFrame, zooms: Sequence[int] = (2, 5, 8)
) -> DataFrame:
    """Count each company's requests and cities per Web Mercator tile at each zoom level."""
    tiles = (
        cities.withColumn("zoom", explode(lit(list(zooms))))
        .withColumns(map_tile(col("lat"), col("lng"), col("zoom")))
        .select("geoname_id", "zoom", "tile_x", "tile_y")
    )
    return (
        city_totals(facts)
        .join(tiles, "geoname_id")
        .groupBy("cik", "zoom", "tile_x", "tile_y")
        .agg(F.sum("total").alias("total"), count("*").alias("cities"))
    )


def _sum_totals_by(totals: DataFrame, group_col: str, output_col: str) -> DataFrame:
    return totals.groupBy(group_col).agg(F.sum("total").alias(output_col))
