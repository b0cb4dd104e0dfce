"""Segmentation of companies by their distribution of requests across countries."""

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    lit,
    map_from_entries,
    struct,
    to_json,
    transform,
    zip_with,
)

from footfall.functions.numbers import l2_norm
from footfall.reports.company import country_totals
from footfall.scratch import materialize
from footfall.sources.files import empty_dataframe

_RESULT_SCHEMA = "cik string, requests bigint, segment int, distance double"
_MAX_ITERATIONS = 60
# K-means converges when no centroid moves by more than this; features are shares between 0 and 1.
_CONVERGENCE_TOLERANCE = 1e-3


def cluster_audiences(
    facts: DataFrame, num_segments: int = 8, min_requests: int = 20, seed: int = 1
) -> DataFrame:
    """Cluster companies with k-means on their share of requests per country.

    Return each company's ``segment`` and its ``distance`` from that segment's centroid.
    """
    totals = materialize(
        country_totals(facts).withColumn("country", to_json(struct("country_iso_code")))
    )
    # One feature per country, a few hundred at most. JSON encoding makes a null country code a valid map key.
    countries = sorted(
        country for (country,) in totals.select("country").distinct().collect()
    )
    shares = transform(
        lit(countries).cast("array<string>"),
        lambda key: coalesce(col("totals")[key], lit(0)) / col("requests"),
    )
    profiles = materialize(
        totals.groupBy("cik")
        .agg(
            F.sum("total").alias("requests"),
            map_from_entries(collect_list(struct("country", "total"))).alias("totals"),
        )
        .filter(col("requests") >= min_requests)
        .select("cik", "requests", shares.alias("shares"))
    ).withColumn("features", array_to_vector("shares"))
    if profiles.isEmpty():
        return empty_dataframe(facts.sparkSession, _RESULT_SCHEMA)

    model = KMeans(
        k=num_segments,
        seed=seed,
        maxIter=_MAX_ITERATIONS,
        tol=_CONVERGENCE_TOLERANCE,
        predictionCol="segment",
    ).fit(profiles)
    assignments = model.transform(profiles)
    centroids = assignments.groupBy("segment").agg(
        vector_to_array(Summarizer.mean(col("features"))).alias("centre")
    )
    distance = l2_norm(
        zip_with("shares", "centre", lambda share, mean_share: share - mean_share)
    )
    return assignments.join(centroids, "segment").select(
        "cik", "requests", "segment", distance.alias("distance")
    )
