"""Build reports for a single company or for all companies in one batch."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    lit,
    sort_array,
    struct,
)

from footfall.functions.dates import period_label
from footfall.functions.names import title_case
from footfall.operators.ranking import top_per_group
from footfall.period import Period
from footfall.plans.dimensions import get_display_names
from footfall.plans.rollup import total_by
from footfall.scratch import materialize
from footfall.sources.partitioned import PartitionedTable

TOP_CITIES = 20

# Point field names expected by the map page, mapped to their source columns.
_COUNTRY_POINT_FIELDS = {
    "country": "country_iso_code",
    "value": "total",
    "name": "country_iso_code",
}
_CITY_POINT_FIELDS = {
    "value": "total",
    "country": "country_name",
    "region": "region",
    "name": "city",
    "lat": "lat",
    "lon": "lng",
}
_REPORT_COLUMNS = (
    "cik company_name period kind geoname_id country region name value lat lon".split()
)


def country_totals(facts: DataFrame) -> DataFrame:
    """Compute the ``total`` per company and country. Null countries form their own group."""
    return total_by(facts, "cik", "country_iso_code")


def city_totals(facts: DataFrame) -> DataFrame:
    """Compute the ``total`` per company and city."""
    return total_by(facts, "cik", "geoname_id")


def rank_top_cities(
    totals: DataFrame, group_keys: Sequence[str] = ("cik",), keep: int = TOP_CITIES
) -> DataFrame:
    """Return each group's top cities by ``total`` with their ``rank``, breaking ties by ascending ``geoname_id``."""
    ranked = top_per_group(totals, group_keys, [desc("total"), "geoname_id"], keep)
    return ranked.select(*group_keys, "geoname_id", "rank", "total")


def with_coordinates(ranked: DataFrame, cities: DataFrame) -> DataFrame:
    """Add location names and coordinates. Unmatched cities are dropped without re-ranking the rest."""
    city_lookup = cities.withColumnsRenamed(
        {"region_name": "region", "city_name": "city"}
    )
    return ranked.join(city_lookup, "geoname_id").select(
        *ranked.columns, "country_name", "region", "city", "lat", "lng"
    )


def top_cities(
    facts: DataFrame, cities: DataFrame, keep: int = TOP_CITIES
) -> DataFrame:
    """Return each company's top cities, omitting those without coordinates."""
    return with_coordinates(rank_top_cities(city_totals(facts), keep=keep), cities)


def build_company_report(
    store: PartitionedTable,
    companies: DataFrame,
    cities: DataFrame,
    cik: str,
    start: str,
    end: str,
) -> DataFrame:
    """Build one company's map report for a period, with ``kind`` marking each row as a country or city.

    ``cik`` is matched exactly. Malformed dates raise ``ValueError``; a reversed date range returns no rows.
    """
    period = Period.parse(start, end)
    is_company = col("cik") == cik
    facts = store.read(period).filter(is_company)
    country_rows = (
        country_totals(facts)
        .select("cik", *_fields(_COUNTRY_POINT_FIELDS))
        .withColumn("kind", lit("country"))
    )
    city_rows = top_cities(facts, cities).select(
        "cik", "geoname_id", *_fields(_CITY_POINT_FIELDS)
    )
    return (
        country_rows.unionByName(
            city_rows.withColumn("kind", lit("city")), allowMissingColumns=True
        )
        .join(get_display_names(companies.filter(is_company)), "cik", "left")
        .withColumn("period", _format_period(period))
        .select(*_REPORT_COLUMNS)
    )


def build_report_records(
    facts: DataFrame, companies: DataFrame, cities: DataFrame, period: Period
) -> DataFrame:
    """Build one nested report record per company, in the schema expected by the map page."""
    totals = materialize(
        total_by(
            facts.filter(period.holds()),
            "cik",
            "geoname_id",
            "country_iso_code",
            name="count",
        )
    )
    iso_code = col("country_iso_code")
    country_data = _collect_points(
        _COUNTRY_POINT_FIELDS, order=[iso_code.isNull(), iso_code]
    ).alias("country_data")
    city_data = _collect_points(_CITY_POINT_FIELDS, order=[col("rank")]).alias(
        "city_data"
    )
    return (
        country_totals(totals)
        .groupBy("cik")
        .agg(country_data)
        .join(top_cities(totals, cities).groupBy("cik").agg(city_data), "cik", "left")
        .join(get_display_names(companies), "cik", "left")
        .select(
            "cik",
            col("company_name").alias("name"),
            _format_period(period).alias("period"),
            "country_data",
            coalesce("city_data", array()).alias("city_data"),
        )
    )


def build_company_directory(facts: DataFrame, companies: DataFrame) -> DataFrame:
    """List every company in ``companies`` or ``facts``, with its display name and request statistics."""
    # Each city belongs to one country, so aggregating level by level counts both without a distinct.
    per_city = facts.groupBy("cik", "country_iso_code", "geoname_id").agg(
        F.sum("count").alias("requests"),
        F.min("date").alias("first_date"),
        F.max("date").alias("last_date"),
    )
    agg_exprs = [
        F.sum("requests").alias("requests"),
        F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"),
    ]
    per_country = per_city.groupBy("cik", "country_iso_code").agg(
        *agg_exprs, count("*").alias("cities")
    )
    per_company = per_country.groupBy("cik").agg(
        *agg_exprs,
        F.sum("cities").alias("cities"),
        count("country_iso_code").alias("countries")
    )
    names = companies.groupBy("cik").agg(
        title_case(F.min("name")).alias("name"), count("name").alias("names")
    )
    count_columns = ["names", "requests", "cities", "countries"]
    directory = names.join(per_company, "cik", "full").fillna(0, count_columns)
    return directory.select("cik", "name", *count_columns, "first_date", "last_date")


def _fields(field_map: dict[str, str]) -> list[Column]:
    return [col(column).alias(name) for name, column in field_map.items()]


def _collect_points(field_map: dict[str, str], order: list[Column]) -> Column:
    """Collect a group's points into a sorted array, bounded at one point per country or top city."""
    return sort_array(
        collect_list(struct(*order, struct(*_fields(field_map)).alias("point")))
    )["point"]


def _format_period(period: Period) -> Column:
    return period_label(lit(period.start), lit(period.end))
