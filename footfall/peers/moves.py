"""Transitions (``moves``): consecutive requests by one visitor for two different companies."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, lead

from footfall.functions.fields import is_flag_set
from footfall.operators.ranking import top_per_group
from footfall.operators.spans import SESSION_GAP_SECONDS, with_time_buckets
from footfall.plans.rollup import filter_timed_requests
from footfall.reports.company import city_totals, rank_top_cities
from footfall.scratch import materialize

TOP_PEERS = 10

# Short time buckets limit skew from robots, at the cost of duplicating a quarter of the rows.
_GAPS_PER_BUCKET = 4


def count_transitions(
    requests: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Count the transitions (``moves``) from ``cik`` to ``peer_cik``, excluding self-declared crawlers.

    Each visitor's requests are ordered by time, then company, within short time buckets. The result
    is materialized because the other jobs in this package read this graph several times.
    """
    non_crawler_requests = filter_timed_requests(
        requests.filter(~is_flag_set("is_crawler")), "ip", "cik"
    )
    # No shuffle is needed to deduplicate: duplicates sort next to each other and produce no transition.
    events = non_crawler_requests.select("ip", "second", "cik")
    window = Window.partitionBy("ip", "stretch").orderBy("second", "cik")
    lead_cols = {
        "peer_cik": lead("cik").over(window),
        "pause": lead("second").over(window) - col("second"),
    }
    return materialize(
        with_time_buckets(
            events, width=_GAPS_PER_BUCKET * gap_seconds, overlap=gap_seconds
        )
        .withColumns(lead_cols)
        .filter(
            col("is_own")
            & (col("pause") <= gap_seconds)
            & (col("cik") != col("peer_cik"))
        )
        .groupBy("cik", "peer_cik")
        .agg(count("*").alias("moves"))
    )


def top_peers(transitions: DataFrame, k: int = TOP_PEERS) -> DataFrame:
    """Return each company's top ``k`` peers by outgoing transition count, with their ``rank``."""
    return top_per_group(transitions, ["cik"], [desc("moves"), "peer_cik"], k)


def peer_shares(transitions: DataFrame, k: int = TOP_PEERS) -> DataFrame:
    """Return :func:`top_peers` with each peer's ``share`` of the company's outgoing transitions."""
    totals = transitions.groupBy("cik").agg(F.sum("moves").alias("all_moves"))
    share = (col("moves") / col("all_moves")).alias("share")
    return (
        top_peers(transitions, k)
        .join(totals, "cik")
        .select("cik", "peer_cik", "rank", "moves", share)
    )


def find_prospect_cities(
    transitions: DataFrame, facts: DataFrame, k: int = 10
) -> DataFrame:
    """For each company, return its peers' top cities from which it has received no requests itself."""
    totals = materialize(city_totals(facts))
    peer_cities = rank_top_cities(totals).select(
        col("cik").alias("peer_cik"), "geoname_id", "total"
    )
    prospects = (
        top_peers(transitions)
        .join(peer_cities, "peer_cik")
        .groupBy("cik", "geoname_id")
        .agg(count("*").alias("peers"), F.sum("total").alias("peer_requests"))
        .join(totals, ["cik", "geoname_id"], "left_anti")
    )
    top_prospects = top_per_group(
        prospects, ["cik"], [desc("peers"), desc("peer_requests"), "geoname_id"], k
    )
    return top_prospects.select("cik", "geoname_id", "rank", "peers", "peer_requests")
