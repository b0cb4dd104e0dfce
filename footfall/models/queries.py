"""Entry points that run the models on the tables in a data directory."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.models import behaviour, embeddings, forecast, interest, related, segments
from footfall.peers.moves import count_transitions
from footfall.period import Period, parse_date


def crawler_classifier(
    spark: SparkSession, data_dir: str, start: str = "2016-10-01"
) -> DataFrame:
    """Score each visitor-day from ``start`` onwards by its similarity to self-declared crawlers before ``start``."""
    return behaviour.score_crawlers(
        Dataset(spark, data_dir).requests, parse_date(start)
    )


def unusual_visitor_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an anomaly score per visitor to find scrapers that the bot detection rules miss."""
    return behaviour.score_visitor_anomalies(Dataset(spark, data_dir).requests)


def recommend_cities(
    spark: SparkSession, data_dir: str, start: str = "2016-10-01"
) -> DataFrame:
    """Return the ten cities most likely to begin requesting each company from ``start`` onwards."""
    return interest.recommend_cities(Dataset(spark, data_dir).hits, parse_date(start))


def predict_repeat_interest(
    spark: SparkSession, data_dir: str, start: str = "2016-07-01"
) -> DataFrame:
    """Predict how likely each company-city pair active in the quarter from ``start`` is to be active in the next."""
    return interest.repeat_interest(Dataset(spark, data_dir).facts, parse_date(start))


def audience_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster companies into eight segments by their distribution of requests across countries."""
    return segments.cluster_audiences(Dataset(spark, data_dir).hits)


def forecast_country_traffic(
    spark: SparkSession,
    data_dir: str,
    start: str = "2016-12-01",
    end: str = "2016-12-31",
) -> DataFrame:
    """Forecast each country's daily requests for a period from the preceding history."""
    return forecast.forecast_country_requests(
        Dataset(spark, data_dir).hits, Period.parse(start, end)
    )


def company_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute an embedding for each company from visitors' transitions between companies."""
    return embeddings.compute_company_embeddings(
        count_transitions(Dataset(spark, data_dir).requests)
    )


def related_companies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find each company's ten nearest neighbours by embedding similarity."""
    return related.find_related_companies(company_embeddings(spark, data_dir))
