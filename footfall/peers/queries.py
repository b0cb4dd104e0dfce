"""Predefined peer analysis queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.peers import baskets, graph, moves


def co_viewed_peers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten companies that each company's visitors most often view next."""
    return moves.peer_shares(moves.count_transitions(Dataset(spark, data_dir).requests))


def peer_city_prospects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return cities with high traffic to a company's peers but no requests for its own filings."""
    dataset = Dataset(spark, data_dir)
    return moves.find_prospect_cities(
        moves.count_transitions(dataset.requests), dataset.hits
    )


def frequent_company_sets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the pairs and triples of companies that visitors frequently view on the same day."""
    return baskets.find_frequent_itemsets(Dataset(spark, data_dir).requests)


def company_pagerank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each company's PageRank in the graph of visitor transitions."""
    return graph.pagerank(moves.count_transitions(Dataset(spark, data_dir).requests))


def peer_communities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return communities of companies that visitors browse together as one sector."""
    return graph.detect_communities(
        moves.count_transitions(Dataset(spark, data_dir).requests)
    )
