"""Filing download rankings and index-to-document funnel metrics."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    desc,
    lit,
    when,
)

from footfall.functions.fields import is_flag_set
from footfall.operators.filters import drop_nulls
from footfall.operators.ranking import top_per_group
from footfall.operators.spans import with_time_buckets
from footfall.plans.rollup import filter_timed_requests

_HTTP_OK = 200
# Each time bucket spans N wait windows, so only about 1 in N rows is copied to an adjacent bucket.
_WAIT_WINDOWS_PER_BUCKET = 48


def filter_downloads(requests: DataFrame) -> DataFrame:
    """Return successful document requests with non-null ``ip``, ``cik`` and ``accession``."""
    return drop_nulls(
        requests.filter((col("status") == _HTTP_OK) & ~is_flag_set("is_index")),
        "ip",
        "cik",
        "accession",
    )


def top_filings(requests: DataFrame, top_n: int = 5) -> DataFrame:
    """Return each company's top filings, ranked by distinct visitors with a successful document download."""
    filing_stats = (
        filter_downloads(requests)
        .groupBy("cik", "accession")
        .agg(
            count_distinct("ip").alias("visitors"),
            count("*").alias("downloads"),
            coalesce(F.sum("bytes"), lit(0)).alias("bytes"),
        )
    )
    ranked_filings = top_per_group(
        filing_stats, ["cik"], [desc("visitors"), desc("downloads"), "accession"], top_n
    )
    return ranked_filings.select(
        "cik", "accession", "rank", "visitors", "downloads", "bytes"
    )


def index_funnel(requests: DataFrame, max_wait_seconds: int = 1800) -> DataFrame:
    """Compute per-company conversion rate and mean delay from a filing's index page to one of its documents.

    Requests are aggregated to one row per visitor, filing and second, then windowed by time bucket.
    """
    visitor_filing_keys = ["ip", "cik", "accession"]
    activity_per_second = (
        filter_timed_requests(requests, *visitor_filing_keys, "is_index")
        .groupBy(*visitor_filing_keys, "second")
        .agg(
            F.max("is_index").alias("has_view"),
            F.max(~col("is_index")).alias("has_document"),
        )
    )
    second = col("second")
    lookahead_window = Window.partitionBy(*visitor_filing_keys, "stretch").orderBy(
        desc("second")
    )
    wait_seconds = (
        F.min(when(col("has_document"), second)).over(lookahead_window) - second
    )
    return (
        with_time_buckets(
            activity_per_second,
            width=_WAIT_WINDOWS_PER_BUCKET * max_wait_seconds,
            overlap=max_wait_seconds,
        )
        .withColumn("wait", when(wait_seconds <= max_wait_seconds, wait_seconds))
        .filter(col("has_view") & col("is_own"))
        .groupBy("cik")
        .agg(
            count("*").alias("index_views"),
            count("wait").alias("followed_views"),
            (count("wait") / count("*")).alias("follow_rate"),
            avg("wait").alias("mean_seconds"),
        )
    )
