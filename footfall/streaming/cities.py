"""Streaming jobs over geolocated requests. The IP address index and the locations table are static."""

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    datediff,
    floor,
    lag,
    lit,
    trunc,
    unix_date,
)

from footfall.operators.blocks import AddressIndex
from footfall.plans.rollup import get_counted_requests, parse_requests, roll_up
from footfall.reports.company import TOP_CITIES, rank_top_cities
from footfall.scratch import ScratchTables, collect_scalar
from footfall.sources.fact_store import add_facts, fact_store
from footfall.sources.partitioned import PartitionedTable
from footfall.streaming.job import StreamJob

_COMPANY_CITY_KEY = ["cik", "geoname_id"]


@dataclass
class LocatingJob(StreamJob):
    """Base class for jobs that geolocate requests. Build ``index`` with ``reused`` to avoid a rebuild per batch."""

    index: AddressIndex
    locations: DataFrame

    def _counted(self, log_df: DataFrame) -> DataFrame:
        return get_counted_requests(parse_requests(log_df), self.index, self.locations)


class DailyFacts(LocatingJob):
    """Updates a fact store incrementally, without waiting for a day to be complete.

    Each batch's counts are added to the affected date partitions. The job is stateless, so rows
    may arrive out of order and late data is never dropped.
    """

    @property
    def table(self) -> PartitionedTable:
        return fact_store(self.spark, f"{self.folder}/table")

    def transform(self, log_df: DataFrame) -> DataFrame:
        return parse_requests(log_df).select("date", "address", "cik")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        add_facts(
            self.table,
            roll_up(batch_df, self.index, self.locations),
            load_id=f"batch {batch_id}",
        )


@dataclass
class MonthlyTopCities(LocatingJob):
    """Maintains each company's top cities per month, regardless of arrival order.

    The state store holds every city's running total. Totals only increase, so only the previous
    top cities and those updated by the batch need to be reranked.
    """

    keep: int = TOP_CITIES

    @property
    def table(self) -> PartitionedTable:
        return self._table(
            "cik string, month date, geoname_id bigint, rank int, total bigint",
            "month",
            "cik",
            "rank",
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        month = trunc("date", "month").alias("month")
        return (
            self._counted(log_df)
            .groupBy("cik", month, "geoname_id")
            .agg(count("*").alias("total"))
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.merge(batch_df, self._ranked_again)

    def _ranked_again(
        self, top_cities_df: DataFrame, updates_df: DataFrame
    ) -> DataFrame:
        candidates_df = top_cities_df.drop("rank").unionByName(updates_df)
        totals_df = candidates_df.groupBy("cik", "month", "geoname_id").agg(
            F.max("total").alias("total")
        )
        return rank_top_cities(totals_df, ["cik", "month"], self.keep)


@dataclass
class NewCityAlerts(LocatingJob):
    """Emits an alert when a city requests a company for the first time, or after prolonged inactivity.

    Dates are bucketed into slots too short to contain an inactivity gap, and ``folder/visits`` stores
    the first and last date per company-city pair and slot. Each batch recomputes the alerts for its
    pairs, so late-arriving data also corrects or retracts earlier alerts.
    """

    silent_days: int = 90

    @property
    def table(self) -> PartitionedTable:
        schema = "cik string, geoname_id bigint, date date, previous_date date, country_iso_code string"
        return self._table(schema, "date", "cik")

    def transform(self, log_df: DataFrame) -> DataFrame:
        return parse_requests(log_df).select("date", "address", "cik")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        schema = "cik string, geoname_id bigint, slot int, date date, last_date date, country_iso_code string"
        visits_table = self._table(schema, "slot", "cik", name="visits")
        slot = floor(unix_date("date") / (self.silent_days + 1)).cast("int")
        requests_df = get_counted_requests(batch_df, self.index, self.locations)
        with ScratchTables() as scratch:
            new_visits_df = scratch.keep(
                _aggregate_by_slot(
                    requests_df.withColumns({"slot": slot, "last_date": col("date")})
                )
            )
            if slots := visits_table.partitions_of(new_visits_df):
                visits_table.revise(
                    slots,
                    lambda existing_df: _aggregate_by_slot(
                        existing_df.unionByName(new_visits_df)
                    ),
                )
                corrections_df = scratch.keep(
                    self._corrections(visits_table.read(), new_visits_df)
                )
                self.table.revise(
                    self.table.partitions_of(corrections_df),
                    lambda existing_df: _apply_corrections(existing_df, corrections_df),
                )

    def _corrections(self, visits_df: DataFrame, batch_df: DataFrame) -> DataFrame:
        """Diff expected and stored alerts for the batch's pairs; ``is_due`` is true to insert, false to delete."""
        start_date = collect_scalar(batch_df, F.min("date"))
        previous_date = col("previous_date")
        existing_df = self.table.read(
            [day for day in self.table.partitions() if day >= start_date]
        )
        expected_df = (
            visits_df.join(batch_df, _COMPANY_CITY_KEY, "left_semi")
            .withColumn(
                "previous_date",
                lag("last_date").over(
                    Window.partitionBy(*_COMPANY_CITY_KEY).orderBy("slot")
                ),
            )
            .filter(
                (col("date") >= start_date)
                & (
                    previous_date.isNull()
                    | (datediff("date", previous_date) > self.silent_days)
                )
            )
            .select(*existing_df.columns, lit(True).alias("is_due"))
        )
        combined_df = expected_df.union(
            existing_df.join(batch_df, _COMPANY_CITY_KEY, "left_semi").select(
                *existing_df.columns, lit(False)
            )
        )
        comparison_df = combined_df.groupBy(*existing_df.columns).agg(
            F.max("is_due").alias("is_due"), count("*").alias("sides")
        )
        return comparison_df.filter(col("sides") == 1)


def _aggregate_by_slot(visits_df: DataFrame) -> DataFrame:
    return visits_df.groupBy(*_COMPANY_CITY_KEY, "slot").agg(
        F.min("date").alias("date"),
        F.max("last_date").alias("last_date"),
        F.max("country_iso_code").alias("country_iso_code"),
    )


def _apply_corrections(alerts_df: DataFrame, corrections_df: DataFrame) -> DataFrame:
    unchanged_df = alerts_df.join(
        corrections_df, [*_COMPANY_CITY_KEY, "date"], "left_anti"
    )
    return unchanged_df.unionByName(
        corrections_df.filter("is_due").select(*alerts_df.columns)
    )
