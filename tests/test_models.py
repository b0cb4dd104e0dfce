"""Evaluate the models on held-out data."""

import random
from datetime import date
from itertools import combinations

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, when

from footfall.dataset import Dataset
from footfall.models import behaviour, queries
from footfall.models.embeddings import compute_company_embeddings
from footfall.models.forecast import forecast_country_requests
from footfall.models.interest import recommend_cities, repeat_interest
from footfall.models.segments import cluster_audiences
from footfall.peers.moves import count_transitions
from footfall.period import Period
from footfall.plans.rollup import parse_requests
from footfall.scratch import materialize
from footfall.sources.schemas import ACCESS_LOG_SCHEMA, FACTS_SCHEMA
from tests.support import (
    assert_same_rows,
    request,
    collect_sorted_rows,
    get_sample_folder,
    table,
)

OCTOBER = date(2016, 10, 1)


def area_under_roc(scores, labels) -> float:
    labels = np.asarray(labels)
    positives = labels.sum()
    ranks = pd.Series(scores).rank().to_numpy()
    return (
        (ranks[labels].sum() - positives * (positives + 1) / 2)
        / positives
        / (len(labels) - positives)
    )


@pytest.fixture(scope="module")
def requests(spark):
    return Dataset(spark, get_sample_folder("sf0.01")).requests


@pytest.fixture(scope="module")
def facts(spark):
    return materialize(Dataset(spark, get_sample_folder("sf0.01")).facts)


def test_crawler_scores_detect_declared_crawlers_without_label_leakage(requests, pool):
    masked_df = requests.withColumn(
        "is_crawler", when(col("date") < OCTOBER, col("is_crawler"))
    )
    result, masked_result = pool.map(
        lambda df: behaviour.score_crawlers(df, OCTOBER).toArrow(),
        [requests, masked_df],
    )
    assert area_under_roc(result["score"], result["declared"]) >= 0.85
    assert_same_rows(result.drop("declared"), masked_result.drop("declared"))


def test_low_volume_scraper_has_highest_anomaly_score(spark):
    # Synthetic traffic: occasional visitors, plus a scraper that stays below every detection threshold.
    rng = random.Random(5)

    def make_requests(ip, day, count, **overrides):
        for _ in range(count):
            flags = {
                "idx": rng.choice(["0.0", "1.0"]),
                "norefer": rng.choice(["0.0", "0.0", "1.0"]),
            }
            time_of_day = f"{rng.randrange(24):02}:{rng.randrange(60):02}:00"
            yield request(
                f"2016-03-{day:02}",
                ip=ip,
                time=time_of_day,
                cik=f"{rng.randrange(30)}.0",
                **flags | overrides,
            )

    log_rows = [
        row
        for n in range(600)
        for row in make_requests(f"10.1.{n % 250}.abc", n % 28 + 1, rng.randrange(1, 8))
    ]
    log_rows += [
        row
        for day in range(1, 29)
        for row in make_requests(
            "10.9.9.bot", day, 20, idx="0.0", norefer="1.0", browser=None
        )
    ]
    scores_df = behaviour.score_visitor_anomalies(
        parse_requests(table(spark, log_rows, ACCESS_LOG_SCHEMA))
    )
    first, second = scores_df.orderBy(desc("score")).take(2)
    assert (first.ip, first.known_robot) == ("10.9.9.bot", False)
    assert first.score > 2 * second.score


def test_known_bots_have_high_anomaly_scores(requests):
    scores_pdf = behaviour.score_visitor_anomalies(requests).toPandas()
    assert area_under_roc(scores_pdf.score, scores_pdf.known_robot) >= 0.8


def test_recommendations_exclude_seen_cities_and_predict_future_requests(facts, pool):
    train_df = facts.where(col("date") < OCTOBER)
    result, train_only_result = pool.map(
        lambda df: recommend_cities(df, OCTOBER).toArrow(), [facts, train_df]
    )
    assert_same_rows(result, train_only_result)

    facts_pdf = facts.toPandas()
    train, test = (
        part.groupby("cik").geoname_id.agg(set)
        for _, part in facts_pdf.groupby(facts_pdf.date >= OCTOBER)
    )
    popular_cities = sorted(
        set().union(*train),
        key=lambda city: (-sum(city in seen for seen in train), city),
    )
    recommendations = result.to_pandas().sort_values("rank").groupby("cik").agg(list)
    hits = baseline_hits = 0
    for cik, seen in train.items():
        ranks, cities, scores = recommendations.loc[cik]
        assert ranks == list(range(1, 11)) and scores == sorted(scores, reverse=True)
        assert len(set(cities) - seen) == 10
        hits += len(test.get(cik, set()).intersection(cities))
        baseline_hits += len(
            test.get(cik, set()).intersection(
                [city for city in popular_cities if city not in seen][:10]
            )
        )
    assert hits >= 0.9 * baseline_hits
    ordered_pairs = {
        pair
        for cities in recommendations.geoname_id
        for pair in combinations(cities, 2)
    }
    assert any((second, first) in ordered_pairs for first, second in ordered_pairs)


def test_repeat_interest_outperforms_base_rate(facts, pool):
    train_df = facts.where(col("date") < OCTOBER)
    result, train_only_result = pool.map(
        lambda df: repeat_interest(df, date(2016, 7, 1)).toArrow(), [facts, train_df]
    )
    assert_same_rows(result.drop("returned"), train_only_result.drop("returned"))

    facts_pdf = facts.toPandas()
    quarter = pd.to_datetime(facts_pdf.date).dt.quarter
    quarterly_counts = facts_pdf.pivot_table(
        "count", ["cik", "geoname_id"], quarter, "sum"
    ).dropna(subset=3)
    predictions = result.to_pandas().set_index(["cik", "geoname_id"]).sort_index()
    assert predictions.requests.to_dict() == quarterly_counts[3].to_dict()
    assert predictions.returned.to_dict() == quarterly_counts[4].notna().to_dict()
    assert area_under_roc(predictions.probability, predictions.returned) >= 0.75
    assert (
        (predictions.probability - predictions.returned) ** 2
    ).mean() < predictions.returned.var(ddof=0)


def test_repeat_interest_rejects_mid_month_quarter_start(facts):
    with pytest.raises(ValueError):
        repeat_interest(facts, date(2016, 7, 15))


def test_clusters_are_compact_and_centroid_distances_are_correct(facts):
    assignments = cluster_audiences(facts).toPandas().set_index("cik").sort_index()
    totals = (
        facts.toPandas()
        .fillna("none")
        .pivot_table("count", "cik", "country_iso_code", "sum", fill_value=0)
    )
    totals = totals[totals.sum(axis=1) >= 20]
    profiles = totals.div(totals.sum(axis=1), axis=0)
    centroids = profiles.groupby(assignments.segment).mean()
    centroid_distances = np.linalg.norm(
        profiles.to_numpy()[:, None] - centroids.to_numpy(), axis=2
    )
    expected_distances = np.linalg.norm(
        profiles - centroids.loc[assignments.segment].to_numpy(), axis=1
    )

    assert assignments.requests.to_dict() == totals.sum(axis=1).to_dict()
    np.testing.assert_allclose(assignments.distance, expected_distances)
    assert (
        assignments.distance <= centroid_distances.min(axis=1) + 1e-9
    ).mean() >= 0.98
    assert (assignments.distance**2).sum() <= 0.75 * (
        (profiles - profiles.mean()) ** 2
    ).to_numpy().sum()


def test_identical_profiles_share_a_cluster(spark):
    fact_rows = [(1, str(cik), 20 * cik, date(2016, 1, 1), None) for cik in (1, 2, 3)]
    assert (
        len(
            {
                (row.segment, row.distance)
                for row in cluster_audiences(
                    table(spark, fact_rows, FACTS_SCHEMA)
                ).collect()
            }
        )
        == 1
    )


def test_forecast_outperforms_seasonal_naive_baseline(facts):
    december = Period.parse("2016-12-01", "2016-12-31")
    result = forecast_country_requests(facts, december).toArrow()
    train_only_result = forecast_country_requests(
        facts.where(col("date") < december.start), december
    ).toArrow()
    assert_same_rows(result.drop("actual"), train_only_result.drop("actual"))

    daily_counts = (
        facts.toPandas()
        .fillna("none")
        .groupby(["country_iso_code", "date"])["count"]
        .sum()
    )
    predictions = result.to_pandas().fillna("none")
    keys = list(zip(predictions.country_iso_code, predictions.date, strict=True))
    baseline = [
        daily_counts.get((country, date(2016, 11, 24 + (day.day - 1) % 7)), 0)
        for country, day in keys
    ]
    assert predictions.actual.tolist() == [daily_counts.get(key, 0) for key in keys]
    assert (predictions.forecast >= 0).all()
    assert ((predictions.forecast - predictions.actual) ** 2).sum() < (
        (baseline - predictions.actual) ** 2
    ).sum()


def test_embeddings_predict_transitions_of_held_out_visitors(requests):
    is_held_out = F.hash("ip") % 4 == 0
    vectors = (
        compute_company_embeddings(count_transitions(requests.where(~is_held_out)))
        .toPandas()
        .set_index("cik")
        .embedding
    )
    transitions = count_transitions(requests.where(is_held_out)).toPandas()
    transitions = transitions[
        transitions.cik.isin(vectors.index) & transitions.peer_cik.isin(vectors.index)
    ]
    transitions = transitions.loc[transitions.index.repeat(transitions.moves)]
    sources = np.stack(vectors[transitions.cik].tolist())
    targets = np.stack(vectors[transitions.peer_cik].tolist())
    pos_scores, neg_scores = (
        (sources * dst).sum(axis=1)
        for dst in (targets, np.random.default_rng(0).permutation(targets))
    )

    np.testing.assert_allclose(np.linalg.norm(sources, axis=1), 1, rtol=1e-5)
    assert (
        area_under_roc(
            [*pos_scores, *neg_scores],
            [True] * len(pos_scores) + [False] * len(pos_scores),
        )
        >= 0.7
    )


def test_embedding_smoothing_overrides_session_shuffle_partitions(spark, step_plans):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 997)
    transitions_df = table(
        session,
        [("a", "b", 1), ("b", "c", 2)],
        "cik string, peer_cik string, moves bigint",
    )
    assert collect_sorted_rows(
        compute_company_embeddings(transitions_df, dimensions=2, steps=2),
        "cik",
        "moves",
    ) == [("a", 1), ("b", 3), ("c", 2)]
    assert "ShuffledHashJoin" in step_plans[-1] and ", 997)" not in step_plans[-1]


def test_count_transitions_deduplicates_requests_without_extra_shuffle(
    spark, step_plans
):
    log_rows = [
        request(cik="1.0"),
        request(cik="2.0"),
        request(cik="1.0", time="12:00:05"),
    ] * 3
    assert collect_sorted_rows(
        count_transitions(parse_requests(table(spark, log_rows, ACCESS_LOG_SCHEMA)))
    ) == [("1", "2", 1), ("2", "1", 1)]
    assert step_plans[-1].count("Exchange") == 2


def test_all_models_return_finite_values_on_edge_case_data(spark, awkward_folder, pool):
    models = [
        queries.crawler_classifier,
        queries.unusual_visitor_scores,
        queries.recommend_cities,
        queries.predict_repeat_interest,
        queries.audience_segments,
        queries.forecast_country_traffic,
        queries.company_embeddings,
    ]
    for result in pool.map(
        lambda model: model(spark, awkward_folder).toPandas(), models
    ):
        [output_col] = {
            "score",
            "probability",
            "distance",
            "forecast",
            "embedding",
        }.intersection(result.columns)
        assert len(result) and np.isfinite(result[output_col].tolist()).all()


def test_related_companies_have_high_recall_and_are_often_co_viewed(spark):
    related_pdf = (
        queries.related_companies(spark, get_sample_folder("sf0.01"))
        .toPandas()
        .sort_values(["cik", "rank"])
    )
    top_matches = related_pdf[related_pdf["rank"] == 1]
    index_by_cik = pd.Series(range(len(top_matches)), top_matches.cik)
    vectors = np.stack(top_matches.vector) / np.linalg.norm(
        np.stack(top_matches.vector), axis=1, keepdims=True
    )
    cosines = vectors @ vectors.T - 9 * np.eye(len(vectors))
    query_idx = index_by_cik[related_pdf.cik].to_numpy()
    match_idx = index_by_cik[related_pdf.related_cik].to_numpy()
    assert related_pdf["rank"].tolist() == list(range(1, 11)) * len(
        top_matches
    ) and related_pdf.vector.count() == len(top_matches)
    np.testing.assert_allclose(
        related_pdf.similarity, cosines[query_idx, match_idx], atol=1e-9
    )
    assert (
        cosines[query_idx, match_idx] >= np.sort(cosines, axis=1)[query_idx, -10]
    ).mean() >= 0.95

    adjacency = np.zeros_like(cosines)
    for cik, peer, _ in count_transitions(
        Dataset(spark, get_sample_folder("sf0.01")).requests
    ).collect():
        adjacency[index_by_cik[cik], index_by_cik[peer]] = adjacency[
            index_by_cik[peer], index_by_cik[cik]
        ] = 1
    assert adjacency[query_idx, match_idx].mean() >= 3 * adjacency.mean()
