"""Behavioural scoring of visitors. The robot flag and the IP address are never used as features."""

import math
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    count,
    element_at,
    greatest,
    lit,
    ln,
    log1p,
    stddev_pop,
)

from footfall.functions.fields import is_flag_set
from footfall.functions.numbers import l2_norm
from footfall.models.logistic import fit_logistic_regression
from footfall.scratch import materialize
from footfall.visitors.robots import DEFAULT_LIMITS, RobotLimits, aggregate_visitor_days

# Pseudo-count of requests used to shrink each visitor's rates towards the population mean.
_PRIOR_REQUESTS = 5
# The baseline is refitted without visitors whose absolute z-score exceeds this on any feature.
_TRIM_DEVIATIONS = 3.0
_MIN_DEVIATION = 0.01


def _request_features() -> dict[str, Column]:
    """Return per-request indicators whose rates differ between humans and robots."""
    return {
        "without_referrer": is_flag_set("no_referrer"),
        "without_agent": is_flag_set("no_agent"),
        "without_browser": col("browser").isNull(),
        "index_pages": is_flag_set("is_index"),
        "raw_text": col("document").endswith(".txt"),
        "unsuccessful": col("status") != 200,
    }


def score_crawlers(requests: DataFrame, score_from: date) -> DataFrame:
    """Train a classifier for self-declared robots on visitor days before ``score_from`` and ``score`` the rest."""
    indicators = _request_features()
    days = materialize(aggregate_visitor_days(requests, **indicators))
    features = [
        *(
            log1p(count_col)
            for count_col in ("requests", "companies", "peak_minute", "minutes")
        ),
        *(col(name) / col("requests") for name in indicators),
    ]
    score = fit_logistic_regression(
        days.filter(col("date") < score_from), features, "declared"
    )
    return days.filter(col("date") >= score_from).select(
        "ip", "date", "requests", "declared", score.alias("score")
    )


def score_visitor_anomalies(
    requests: DataFrame, limits: RobotLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return each visitor's anomaly score and the feature that contributes most to it.

    ``score`` is the root mean square of the visitor's feature z-scores, about 1 for a typical
    visitor. The baseline is fitted on visitors never flagged by the robot rules, then refitted
    without outliers so that undetected scrapers don't skew it. Visitors worth investigating have a
    high score and are not a ``known_robot``.
    """
    profiles, features = _build_visitor_profiles(requests, limits)
    unflagged = profiles.filter(~col("known_robot"))
    initial_z_scores = _standardise_features(unflagged, features)
    is_inlier = (
        greatest(*(F.abs(value) for value in initial_z_scores.values()))
        <= _TRIM_DEVIATIONS
    )
    z_scores = _standardise_features(unflagged.filter(is_inlier), features)
    distances = col("distances")
    top_feature_index = array_position(distances, array_max(distances)).cast("int")
    return profiles.withColumn(
        "distances", array(*(F.abs(value) for value in z_scores.values()))
    ).select(
        "ip",
        "requests",
        "active_days",
        "known_robot",
        (l2_norm(distances) / math.sqrt(len(features))).alias("score"),
        element_at(lit(list(features)), top_feature_index).alias("main_trait"),
    )


def _build_visitor_profiles(
    requests: DataFrame, limits: RobotLimits
) -> tuple[DataFrame, dict[str, Column]]:
    """Aggregate the full log to one row per visitor and return it with the feature expressions."""
    indicators = _request_features()
    profiles = materialize(
        aggregate_visitor_days(requests, **indicators)
        .groupBy("ip")
        .agg(
            count("*").alias("active_days"),
            F.max(limits.is_robot()).alias("known_robot"),
            *(
                F.sum(name).alias(name)
                for name in ("requests", "companies", "minutes", *indicators)
            ),
        )
    )
    n_requests = col("requests")
    n_days = col("active_days")
    [mean_rates] = (
        profiles.agg(*(avg(col(name) / n_requests).alias(name) for name in indicators))
        .fillna(0)
        .collect()
    )
    return profiles, {
        "active_days": ln(n_days),
        "requests_per_day": ln(n_requests / n_days),
        "companies_per_day": log1p(col("companies") / n_days),
        "requests_per_minute": ln(n_requests / greatest("minutes", lit(1))),
        **{
            name: (col(name) + _PRIOR_REQUESTS * mean_rates[name])
            / (n_requests + _PRIOR_REQUESTS)
            for name in indicators
        },
    }


def _standardise_features(
    baseline: DataFrame, features: dict[str, Column]
) -> dict[str, Column]:
    """Return a z-score expression for each feature, using its mean and standard deviation in ``baseline``."""
    mean_exprs = array(*(coalesce(avg(value), lit(0.0)) for value in features.values()))
    stddev_exprs = array(
        *(
            greatest(stddev_pop(value), lit(_MIN_DEVIATION))
            for value in features.values()
        )
    )
    [(means, stddevs)] = baseline.agg(mean_exprs, stddev_exprs).collect()
    return {
        name: (value - mean) / stddev
        for (name, value), mean, stddev in zip(
            features.items(), means, stddevs, strict=True
        )
    }
