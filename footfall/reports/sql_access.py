"""Expose the tables as temporary views for Spark SQL queries."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession

from footfall.sources.database import FACT_TABLE

COMPANY_VIEW = "cik_company"
CITY_VIEW = "city_coordinates"

CITY_TOTALS_STATEMENT = f"""
    SELECT cik, geoname_id, sum(count) AS total
    FROM {FACT_TABLE}
    WHERE cik = :cik AND date BETWEEN :start_date AND :end_date
    GROUP BY cik, geoname_id
"""


def register_views(
    facts: DataFrame,
    companies: DataFrame | None = None,
    cities: DataFrame | None = None,
) -> None:
    """Register the given tables as the temp views ``log_geolocation``, ``cik_company`` and ``city_coordinates``."""
    for view_name, df in (
        (FACT_TABLE, facts),
        (COMPANY_VIEW, companies),
        (CITY_VIEW, cities),
    ):
        if df is not None:
            df.createOrReplaceTempView(view_name)


@contextmanager
def fact_view(facts: DataFrame) -> Iterator[None]:
    """Register ``facts`` as ``log_geolocation`` within a ``with`` block, restoring any previous temp view on exit.

    This prevents later queries from treating a subset of the facts as the full table.
    """
    spark = facts.sparkSession
    view_exists = (
        spark.catalog.tableExists(FACT_TABLE)
        and spark.catalog.getTable(FACT_TABLE).isTemporary
    )
    previous_view = spark.table(FACT_TABLE) if view_exists else None
    register_views(facts)
    try:
        yield
    finally:
        spark.catalog.dropTempView(FACT_TABLE)
        if previous_view is not None:
            register_views(previous_view)


def run_statement(
    spark: SparkSession, statement: str, params: Mapping[str, object]
) -> DataFrame:
    """Run a SQL statement with its ``:name`` markers bound to ``params``, which are never interpolated into the SQL."""
    return spark.sql(statement, args=dict(params))
