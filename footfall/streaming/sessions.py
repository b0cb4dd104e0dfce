"""Incremental sessionization of the access log stream."""

from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from footfall.functions.dates import to_epoch_seconds, from_epoch_seconds
from footfall.operators.spans import SESSION_GAP_SECONDS, assign_session_ids, time_slot
from footfall.scratch import materialized
from footfall.sources.partitioned import PartitionedTable
from footfall.streaming.job import StreamJob
from footfall.streaming.log_stream import filter_on_time_rows

_SCHEMA = "ip string, session_start timestamp_ntz, session_end timestamp_ntz, requests bigint, end_date date"
_DAY_SECONDS = 86_400


@dataclass
class VisitorSessions(StreamJob):
    """Maintains a table of sessions built from on-time rows, including open sessions.

    Spark's session windows would not emit a session until the watermark passes it. Instead, the
    table itself serves as the state, partitioned by session end date. Each batch merges its spans
    into only the partitions whose sessions it could extend or merge.
    """

    gap_seconds: int = SESSION_GAP_SECONDS

    @property
    def table(self) -> PartitionedTable:
        return self._table(_SCHEMA, "end_date", "ip")

    def transform(self, log_df: DataFrame) -> DataFrame:
        visits_df = filter_on_time_rows(log_df).filter(col("ip").isNotNull())
        return visits_df.select("ip", "second")

    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        slots_df = batch_df.groupBy("ip", time_slot(self.gap_seconds)).agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            count("*").alias("requests"),
        )
        with materialized(slots_df) as spans_df:
            if affected_dates := self._days_in_reach(spans_df):
                self.table.revise(
                    affected_dates,
                    lambda existing_df: self._merged(existing_df, spans_df),
                    load_id=f"batch {batch_id}",
                )

    def read(self) -> DataFrame:
        return self.table.read().drop("end_date")

    def _days_in_reach(self, spans_df: DataFrame) -> list[date]:
        """Return the spans' end dates, plus existing partitions whose sessions could merge with the spans."""
        end_dates = {
            day
            for (day,) in spans_df.select(
                from_epoch_seconds(col("last_second")).cast("date")
            )
            .distinct()
            .collect()
        }
        if not end_dates:
            return []
        # Look back two gaps: a span lasts at most one gap and can merge with a session ending one gap before it.
        earliest_date = min(end_dates) - timedelta(
            days=2 * self.gap_seconds // _DAY_SECONDS + 1
        )
        return sorted(
            end_dates.union(
                day for day in self.table.partitions() if day >= earliest_date
            )
        )

    def _merged(self, existing_df: DataFrame, spans_df: DataFrame) -> DataFrame:
        existing_spans_df = existing_df.select(
            "ip",
            to_epoch_seconds(col("session_start")).alias("first_second"),
            to_epoch_seconds(col("session_end")).alias("last_second"),
            "requests",
        )
        return (
            assign_session_ids(
                existing_spans_df.union(spans_df.select(*existing_spans_df.columns)),
                self.gap_seconds,
            )
            .groupBy("ip", "session")
            .agg(
                from_epoch_seconds(F.min("first_second")).alias("session_start"),
                from_epoch_seconds(F.max("last_second")).alias("session_end"),
                F.sum("requests").alias("requests"),
            )
            .withColumn("end_date", col("session_end").cast("date"))
        )
