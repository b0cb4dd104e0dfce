"""Sessionize visitor requests by inactivity gap."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, count, count_distinct, lit

from footfall.functions.dates import from_epoch_seconds
from footfall.operators.spans import SESSION_GAP_SECONDS, assign_session_ids, time_slot
from footfall.plans.rollup import filter_timed_requests
from footfall.scratch import materialize


def sessions(requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session: start, end, request count, distinct company and filing counts, and bytes.

    Session IDs are assigned to each visitor's time slots, then joined back to the per-slot filing aggregates.
    """
    slot_activity = materialize(
        filter_timed_requests(requests, "ip")
        .groupBy("ip", time_slot(gap_seconds), "cik", "accession")
        .agg(
            F.min("second").alias("first_second"),
            F.max("second").alias("last_second"),
            count("*").alias("requests"),
            F.sum("bytes").alias("bytes"),
        )
    )
    slot_spans = slot_activity.groupBy("ip", "slot").agg(
        F.min("first_second").alias("first_second"),
        F.max("last_second").alias("last_second"),
    )
    return (
        slot_activity.join(
            assign_session_ids(slot_spans, gap_seconds).select("ip", "slot", "session"),
            ["ip", "slot"],
        )
        .groupBy("ip", "session")
        .agg(
            from_epoch_seconds(F.min("first_second")).alias("session_start"),
            from_epoch_seconds(F.max("last_second")).alias("session_end"),
            F.sum("requests").alias("requests"),
            count_distinct("cik").alias("companies"),
            count_distinct("accession").alias("filings"),
            coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
        )
        .drop("session")
    )
