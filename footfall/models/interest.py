"""Models that predict first-time and repeat requests from a city for a company."""

from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    count,
    count_if,
    datediff,
    desc,
    explode,
    floor,
    lit,
    log1p,
    months_between,
    row_number,
    sequence,
    struct,
    trunc,
    try_divide,
    when,
)

from footfall.models.logistic import fit_logistic_regression
from footfall.operators.ranking import with_global_rank, top_per_group
from footfall.scratch import materialize

# Half-life of a request's weight in its city's activity score (the `appetite` column).
_HALF_LIFE_DAYS = 180
# Pseudo-count of cities that smooths a company's country affinity towards the neutral value of 1.
_PRIOR_CITIES = 10


def recommend_cities(facts: DataFrame, cutoff_date: date, top_n: int = 10) -> DataFrame:
    """Return the ``top_n`` cities most likely to start requesting each company.

    ``score`` is the city's activity (a recency-weighted count of the companies it requested) times
    the company's affinity to the city's country, which exceeds 1 where that country is
    overrepresented among the company's cities. The best unseen cities are therefore among the most
    active either globally or in a high-affinity country, so scanning the top of those rankings
    gives the exact result without scoring every pair.
    """
    # Wrap the country in a struct to make it a null-safe join key.
    interactions = materialize(
        facts.filter(col("date") < cutoff_date)
        .groupBy("cik", "geoname_id", struct("country_iso_code").alias("country"))
        .agg(
            F.pow(
                lit(0.5), datediff(lit(cutoff_date), F.max("date")) / _HALF_LIFE_DAYS
            ).alias("recency")
        )
    )
    cities = materialize(_rank_cities(interactions))
    city_counts = interactions.groupBy("cik").agg(count("*").alias("breadth"))
    affinities = materialize(_compute_country_affinities(interactions, city_counts))

    def explode_ranks(seen_count_col: str) -> Column:
        return explode(sequence(lit(1), col(seen_count_col) + top_n))

    global_candidates = city_counts.withColumn("rank", explode_ranks("breadth")).join(
        cities, "rank"
    )
    country_candidates = affinities.withColumn(
        "home_rank", explode_ranks("observed")
    ).join(cities, ["country", "home_rank"])
    columns = ["cik", "geoname_id", "country", "appetite"]
    scored = (
        global_candidates.select(columns)
        .union(country_candidates.select(columns))
        .distinct()
        .join(interactions, ["cik", "geoname_id"], "left_anti")
        .join(affinities, ["cik", "country"], "left")
        .withColumn(
            "score", col("appetite").cast("double") * coalesce("affinity", lit(1.0))
        )
    )
    top_cities = top_per_group(scored, ["cik"], [desc("score"), "geoname_id"], top_n)
    return top_cities.select("cik", "rank", "geoname_id", "score")


def repeat_interest(facts: DataFrame, quarter_start: date) -> DataFrame:
    """Predict the ``probability`` that each company-city pair active in a quarter is active in the next.

    The model is trained on the previous quarter's features, with labels from the given quarter.
    ``returned`` is the actual outcome, included for evaluation and not used in the prediction.
    """
    if quarter_start.day != 1:
        raise ValueError(
            f"a quarter must start on the first of a month, not on {quarter_start}"
        )
    # Each fact is used twice: relative to the scoring quarter (shift 0) and to the training quarter (shift 1).
    quarter = floor(
        months_between(trunc("date", "month"), lit(quarter_start)) / 3
    ) + col("shift")
    quarter_end = add_months(lit(quarter_start), 3 * (1 - col("shift")))
    is_current = col("quarter") == 0
    pairs = materialize(
        facts.withColumn("shift", explode(lit([0, 1])))
        .withColumn("quarter", quarter)
        .filter(col("quarter").between(-1, 1))
        .groupBy("shift", "cik", "geoname_id")
        .agg(
            F.sum(when(is_current, col("count"))).alias("requests"),
            count_if(is_current).alias("days"),
            F.min(when(is_current, datediff(quarter_end, "date"))).alias("days_since"),
            count_if(col("quarter") == -1).alias("earlier_days"),
            F.max(col("quarter") == 1).alias("returned"),
        )
        .filter(col("days") > 0)
    )
    features, examples = ["requests", "days", "days_since", "earlier_days"], pairs
    for key in ("cik", "geoname_id"):
        agg_exprs = {f"{key}_pairs": count("*"), f"{key}_days": F.sum("days")}
        totals = pairs.groupBy("shift", key).agg(
            *(expr.alias(name) for name, expr in agg_exprs.items())
        )
        features, examples = [*features, *agg_exprs], examples.join(
            totals, ["shift", key]
        )
    examples = materialize(examples)
    probability = fit_logistic_regression(
        examples.filter(col("shift") == 1),
        [log1p(name) for name in features],
        "returned",
    )
    scoring_df = examples.filter(col("shift") == 0)
    return scoring_df.select(
        "cik", "geoname_id", "requests", "returned", probability.alias("probability")
    )


def _rank_cities(interactions: DataFrame) -> DataFrame:
    """Rank cities by activity score (``appetite``), globally (``rank``) and within their country (``home_rank``)."""
    # Decimal sums are order-independent, which keeps ties between cities deterministic.
    activity = F.sum(col("recency").cast("decimal(10, 9)")).alias("appetite")
    ranked = with_global_rank(
        interactions.groupBy("geoname_id", "country").agg(activity),
        [desc("appetite"), "geoname_id"],
    )
    return ranked.withColumn(
        "home_rank", row_number().over(Window.partitionBy("country").orderBy("rank"))
    )


def _compute_country_affinities(
    interactions: DataFrame, city_counts: DataFrame
) -> DataFrame:
    """Compute the smoothed lift (``affinity``) of each country overrepresented among a company's cities."""
    baseline = interactions.groupBy("country").agg(
        try_divide(count("*"), lit(interactions.count())).alias("usual_share")
    )
    expected = col("breadth") * col("usual_share")
    affinity = (col("observed") + _PRIOR_CITIES) / (expected + _PRIOR_CITIES)
    return (
        interactions.groupBy("cik", "country")
        .agg(count("*").alias("observed"))
        .join(city_counts, "cik")
        .join(baseline, "country")
        .filter(col("observed") > expected)
        .select("cik", "country", "observed", affinity.alias("affinity"))
    )
