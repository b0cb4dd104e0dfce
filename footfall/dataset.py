"""Access to a directory's input tables and the derived tables shared by most jobs."""

from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall.operators.blocks import AddressIndex
from footfall.period import Period
from footfall.plans.dimensions import validate_cities, validate_companies
from footfall.plans.rollup import (
    attach_country,
    get_counted_requests,
    locate_hits,
    parse_requests,
    roll_up,
)
from footfall.sources import schemas
from footfall.sources.fact_store import fact_store
from footfall.sources.files import Folder
from footfall.sources.log_files import log_file_name


class MissingFactsError(Exception):
    """Raised when a requested day is missing from the fact store and there is no log to compute it from."""


class Dataset:
    """Lazy DataFrames over a directory that stores each table as a ``<name>.parquet`` file or directory.

    If ``days`` is set, both the log and the facts are filtered to those days. Two precomputed tables
    are reused if present: a saved ``address_index``, and a fact store named ``facts``. Days in the
    store are read from it, and all other days are rolled up from the log. Without a log to fall
    back on, requesting a day missing from the store raises ``MissingFactsError``; an empty partition
    directory such as ``facts/date=2016-03-01`` marks a day with no requests.
    """

    def __init__(
        self, spark: SparkSession, folder: str, days: Period | list[date] | None = None
    ):
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.days = days

    @cached_property
    def log(self) -> DataFrame:
        """The raw access log: each request's ``file_name`` and its 15 string fields."""
        log = self._read("access_log", schemas.ACCESS_LOG_SCHEMA)
        # File names sort chronologically, and filtering on them lets predicate pushdown skip other days.
        if isinstance(self.days, Period):
            return log.filter(
                col("file_name").between(
                    log_file_name(self.days.start), log_file_name(self.days.end)
                )
            )
        return (
            log
            if self.days is None
            else log.filter(col("file_name").isin(*map(log_file_name, self.days)))
        )

    @cached_property
    def archives(self) -> DataFrame:
        """Downloaded zip archives pending ingestion."""
        return self._read("log_archives", schemas.LOG_ARCHIVES_SCHEMA)

    @cached_property
    def reissued_lines(self) -> DataFrame:
        """Raw lines of corrected daily log files, with line numbers."""
        return self._read("reissued_lines", schemas.REISSUED_LINES_SCHEMA)

    @cached_property
    def filers(self) -> DataFrame:
        """Raw company keys (CIKs) and names."""
        return self._read("cik_company", schemas.FILERS_SCHEMA)

    @cached_property
    def report_requests(self) -> DataFrame:
        """Unvalidated report form submissions."""
        return self._read("report_requests", schemas.REPORT_REQUESTS_SCHEMA)

    @cached_property
    def networks(self) -> DataFrame:
        """The IP geolocation table: nested CIDR blocks mapped to cities."""
        return self._read("ip_networks", schemas.IP_NETWORKS_SCHEMA)

    @cached_property
    def network_changes(self) -> DataFrame:
        """The change feed of upserts and deletes for the IP geolocation table."""
        return self._read("network_changes", schemas.NETWORK_CHANGES_SCHEMA)

    @cached_property
    def locations(self) -> DataFrame:
        """Each location's continent, country, region and time zone."""
        return self._read("geo_locations", schemas.LOCATIONS_SCHEMA)

    @cached_property
    def city_coordinates(self) -> DataFrame:
        """Raw city centre coordinates."""
        return self._read("city_coordinates", schemas.CITY_COORDINATES_SCHEMA)

    @cached_property
    def requests(self) -> DataFrame:
        """All rows of the access log after parsing."""
        return parse_requests(self.log)

    @cached_property
    def index(self) -> AddressIndex:
        """The IP lookup index, loaded from storage if available and otherwise built from ``networks``."""
        if self._has("address_index"):
            return AddressIndex.load(self.spark, f"{self.folder}/address_index")
        return AddressIndex(self.networks)

    @cached_property
    def counted(self) -> DataFrame:
        """The parsed requests counted in the facts, enriched with city and country."""
        return get_counted_requests(self.requests, self.index, self.locations)

    @cached_property
    def stored_days(self) -> list[date]:
        """The fact store's partition dates; empty if there is no store."""
        return fact_store(self.spark, f"{self.folder}/facts").partitions()

    @cached_property
    def facts(self) -> DataFrame:
        """Request counts per city, company and day."""
        if not self.stored_days:
            return roll_up(self.requests, self.index, self.locations)
        stored_facts = fact_store(self.spark, f"{self.folder}/facts").read(self.days)
        requested_days = (
            Period(self.stored_days[0], self.stored_days[-1])
            if self.days is None
            else self.days
        )
        available_days = set(self.stored_days)
        missing_day = next(
            (day for day in requested_days if day not in available_days), None
        )
        if self._has("access_log.parquet") and (missing_day or self.days is None):
            unprocessed_log = self.log.filter(
                ~col("file_name").isin(*map(log_file_name, self.stored_days))
            )
            return stored_facts.unionByName(
                roll_up(parse_requests(unprocessed_log), self.index, self.locations)
            )
        if missing_day:
            raise MissingFactsError(
                f"{self.folder} has neither facts nor a log for {missing_day}"
            )
        return stored_facts

    @cached_property
    def hits(self) -> DataFrame:
        """The facts, possibly with multiple rows per key. Avoids a shuffle for jobs that only sum counts."""
        if self.stored_days:
            return self.facts
        return attach_country(locate_hits(self.requests, self.index), self.locations)

    @cached_property
    def companies(self) -> DataFrame:
        """Validated company keys with upper-case names."""
        return validate_companies(self.filers).accepted

    @cached_property
    def cities(self) -> DataFrame:
        """Validated city centres, one row per city."""
        return validate_cities(self.city_coordinates).accepted

    def _has(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(name)

    def _read(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")
