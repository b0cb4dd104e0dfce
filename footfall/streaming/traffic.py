"""Event-time streaming jobs that process only on-time rows.

State is stored in the jobs' tables, partitioned by request date. Each batch reads only the affected
partitions, so no watermark is needed and late files are never dropped.
"""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, floor, lit, pmod, sequence, when

from footfall.functions.dates import is_in_dates, from_epoch_seconds
from footfall.operators.filters import with_pushdown_barrier, drop_nulls
from footfall.plans.rollup import parse_requests
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.schemas import LOG_FIELDS, LOG_LINE_SCHEMA
from footfall.streaming.job import StreamJob
from footfall.streaming.log_stream import filter_on_time_rows

_FIRST_ERROR_STATUS = 400
_BURST_KEY = ("address", "window_start")


class HourlyCompanyHits(StreamJob):
    """Counts each company's requests and errors per clock hour."""

    keeps_untimely_rows = True

    @property
    def table(self) -> PartitionedTable:
        schema = "cik string, hour_start timestamp_ntz, requests bigint, errors bigint, date date"
        return self._table(schema, "date", "cik")

    def transform(self, log_df: DataFrame) -> DataFrame:
        return drop_nulls(parse_requests(filter_on_time_rows(log_df)), "cik").select(
            "cik",
            from_epoch_seconds(col("second") - pmod("second", 3600)).alias(
                "hour_start"
            ),
            lit(1).alias("requests"),
            when(col("status") >= _FIRST_ERROR_STATUS, 1).otherwise(0).alias("errors"),
            col("requested_at").cast("date").alias("date"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.add_up(batch_df, ["requests", "errors"], load_id=f"batch {batch_id}")

    def read(self) -> DataFrame:
        return self.table.read().drop("date")


@dataclass
class BurstAlerts(StreamJob):
    """Reports each sliding window (one-minute slide) in which an IP address exceeded ``max_requests``.

    Request counts per address and minute are stored in ``folder/minutes``.
    """

    window_minutes: int = 5
    max_requests: int = 50

    @property
    def table(self) -> PartitionedTable:
        return self._table(
            "address string, window_start timestamp_ntz, requests bigint, date date",
            "date",
            "address",
        )

    def transform(self, log_df: DataFrame) -> DataFrame:
        return drop_nulls(
            parse_requests(filter_on_time_rows(log_df)), "address"
        ).select(
            "address",
            floor(col("second") / 60).alias("minute"),
            lit(1).alias("requests"),
            col("requested_at").cast("date").alias("date"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        minutes_table = self._table(
            "address string, minute bigint, requests bigint, date date",
            "date",
            name="minutes",
        )
        affected_dates = minutes_table.add_up(
            batch_df, ["requests"], load_id=f"batch {batch_id}"
        )
        start_dates = self._widened(affected_dates, -1)
        first_minute = explode(
            sequence(col("minute") - self.window_minutes + 1, "minute")
        )
        bursts_df = (
            minutes_table.read(self._widened(start_dates, 1))
            .withColumn("first_minute", first_minute)
            .groupBy(
                "address",
                from_epoch_seconds(col("first_minute") * 60).alias("window_start"),
            )
            .agg(F.sum("requests").alias("requests"))
            .filter(col("requests") > self.max_requests)
            .withColumn("date", col("window_start").cast("date"))
        )
        self.table.upsert(
            with_pushdown_barrier(bursts_df, "date").filter(
                is_in_dates(col("date"), start_dates)
            ),
            _BURST_KEY,
        )

    def read(self) -> DataFrame:
        return self.table.read().drop("date")

    def _widened(self, days: list[date], direction: int) -> list[date]:
        """Extend ``days`` backward (-1) or forward (1) to include every date a window could overlap."""
        max_offset = timedelta(minutes=self.window_minutes).days + 1
        return sorted(
            {
                day + timedelta(direction * offset)
                for day in days
                for offset in range(max_offset + 1)
            }
        )


class UniqueRequests(StreamJob):
    """Deduplicates requests on all log fields, across files and batches.

    Each batch is compared with the existing rows for its dates, so replaying it is idempotent.
    """

    keeps_untimely_rows = True

    @property
    def table(self) -> PartitionedTable:
        return self._table(f"{LOG_LINE_SCHEMA}, request_date date", "request_date")

    def transform(self, log_df: DataFrame) -> DataFrame:
        return filter_on_time_rows(log_df).select(
            *LOG_FIELDS,
            from_epoch_seconds(col("second")).cast("date").alias("request_date"),
        )

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        self.table.append_missing(batch_df)

    def read(self) -> DataFrame:
        return self.table.read().drop("request_date")
