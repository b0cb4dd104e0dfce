"""Audience metrics across nearby cities: catchments, metro areas and roadshow stops."""

from functools import reduce

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    coalesce,
    col,
    count,
    desc,
    explode,
    floor,
    lit,
)

from footfall.functions.numbers import arg_max, bit_mask
from footfall.operators.components import connected_components
from footfall.operators.joins import salted_join
from footfall.operators.nearby import Neighbourhoods, find_neighbourhoods
from footfall.operators.ranking import with_global_rank, top_per_group
from footfall.plans.rollup import total_by
from footfall.reports.company import city_totals
from footfall.scratch import materialize

CATCHMENT_KM = 100.0
METRO_LINK_KM = 30.0

_WORD_BITS = 64


def catchments(
    facts: DataFrame, cities: DataFrame, distance_km: float = CATCHMENT_KM
) -> DataFrame:
    """Count the cities, requests and distinct companies (exactly) within ``distance_km`` of each city."""
    neighbourhoods = find_neighbourhoods(cities, distance_km)
    totals = materialize(city_totals(facts))
    traffic = totals.groupBy("geoname_id").agg(F.sum("total").alias("own_requests"))
    city_requests = neighbourhoods.members.join(traffic, "geoname_id", "left").fillna(
        0, ["own_requests"]
    )
    catchment_totals = (
        _explode_units(city_requests)
        .groupBy("unit")
        .agg(count("*").alias("cities"), F.sum("own_requests").alias("requests"))
        .join(neighbourhoods.reach, "unit")
        .groupBy("centre")
        .agg(F.sum("cities").alias("cities"), F.sum("requests").alias("requests"))
        .join(_count_catchment_companies(totals, neighbourhoods), "centre", "left")
        .fillna(0, ["companies"])
        .withColumnRenamed("centre", "geoname_id")
    )
    return city_requests.join(catchment_totals, "geoname_id").select(
        "geoname_id", "cities", "own_requests", "requests", "companies"
    )


def metro_areas(
    facts: DataFrame, cities: DataFrame, link_km: float = METRO_LINK_KM
) -> DataFrame:
    """Assign each city to a metro area: a connected component of nearby cities, identified by its busiest city."""
    # All cities in a patch are neighbours, so components can be computed on patches instead of cities.
    neighbourhoods = find_neighbourhoods(cities, link_km, patches_per_reach=2)
    centre_patches = neighbourhoods.members.select(
        col("geoname_id").alias("centre"), col("patch").alias("a")
    )
    edges = (
        neighbourhoods.reach.join(centre_patches, "centre")
        .select("a", col("patch").alias("b"))
        .filter(col("a") < col("b"))
    )
    members = materialize(
        neighbourhoods.members.join(
            connected_components(edges.distinct()).withColumnRenamed("node", "patch"),
            "patch",
            "left",
        )
        .join(total_by(facts, "geoname_id", name="requests"), "geoname_id", "left")
        .select("geoname_id", "requests", coalesce("component", "patch").alias("area"))
        .fillna(0, ["requests"])
    )
    areas = members.groupBy("area").agg(
        arg_max("geoname_id", by="requests").alias("metro_id"),
        count("*").alias("metro_cities"),
        F.sum("requests").alias("metro_requests"),
    )
    return members.join(areas, "area").drop("area")


def select_roadshow_stops(
    facts: DataFrame,
    cities: DataFrame,
    max_stops: int = 5,
    distance_km: float = CATCHMENT_KM,
) -> DataFrame:
    """Select each company's stops greedily, always picking the city with the most uncovered requests in range.

    Each iteration selects one stop for every company, without collecting a company's cities into a single task.
    """
    neighbourhoods = find_neighbourhoods(cities, distance_km)
    audience = materialize(
        city_totals(facts).join(neighbourhoods.members, "geoname_id").drop("patch")
    )
    coverage = neighbourhoods.reach.select(col("centre").alias("geoname_id"), "unit")
    company_coverage = salted_join(
        audience.select("cik", "geoname_id"),
        coverage,
        ["geoname_id"],
        spread_by=["cik"],
    )
    candidates = materialize(
        company_coverage.drop("salt").join(
            _explode_units(audience), ["cik", "unit"], "left_semi"
        )
    )
    selected_stops, uncovered = [], audience
    for stop_no in range(1, max_stops + 1):
        best_stops = materialize(_select_best_stops(candidates, uncovered))
        selected_stops.append(
            best_stops.select(
                "cik", lit(stop_no).alias("stop_no"), "geoname_id", "gained"
            )
        )
        uncovered = _filter_uncovered_cities(
            audience,
            reduce(DataFrame.union, selected_stops).join(coverage, "geoname_id"),
        )
    cumulative_gain = F.sum("gained").over(Window.partitionBy("cik").orderBy("stop_no"))
    return (
        reduce(DataFrame.union, selected_stops)
        .join(audience.groupBy("cik").agg(F.sum("total").alias("requests")), "cik")
        .withColumn("reached_share", cumulative_gain / col("requests"))
        .drop("requests")
    )


def _count_catchment_companies(
    totals: DataFrame, neighbourhoods: Neighbourhoods
) -> DataFrame:
    """Count distinct companies per catchment with a bitwise OR of per-unit bitmaps, stored as 64-bit words."""
    # Ranking companies by descending city count packs most of a city's companies into a few words.
    company_ranks = with_global_rank(
        totals.groupBy("cik").count(), [desc("count"), "cik"]
    )
    bitmap_words = (
        _explode_units(
            totals.join(company_ranks, "cik").join(neighbourhoods.members, "geoname_id")
        )
        .groupBy("unit", floor(col("rank") / _WORD_BITS).alias("word"))
        .agg(bit_or(bit_mask(col("rank") % _WORD_BITS)).alias("bits"))
    )
    return (
        salted_join(bitmap_words, neighbourhoods.reach, ["unit"], spread_by=["word"])
        .groupBy("centre", "word")
        .agg(bit_or("bits").alias("bits"))
        .groupBy("centre")
        .agg(F.sum(bit_count("bits")).alias("companies"))
    )


def _select_best_stops(candidates: DataFrame, uncovered: DataFrame) -> DataFrame:
    """Return each company's stop with the most uncovered requests in range. Fully covered companies get no row."""
    unit_totals = (
        _explode_units(uncovered)
        .groupBy("cik", "unit")
        .agg(F.sum("total").alias("total"))
    )
    gains = (
        candidates.join(unit_totals, ["cik", "unit"])
        .groupBy("cik", "geoname_id")
        .agg(F.sum("total").alias("gained"))
    )
    return top_per_group(gains, ["cik"], [desc("gained"), "geoname_id"], 1)


def _filter_uncovered_cities(
    audience: DataFrame, covered_units: DataFrame
) -> DataFrame:
    """Keep the (company, city) rows where neither of the city's two units is covered."""
    for unit_index in (0, 1):
        audience = audience.withColumn("unit", col("units")[unit_index]).join(
            covered_units, ["cik", "unit"], "left_anti"
        )
    return audience


def _explode_units(cities: DataFrame) -> DataFrame:
    return cities.withColumn("unit", explode("units")).drop("units")
