"""Test sketches and iterative algorithms against exact results, within their stated error bounds."""

from collections import Counter, defaultdict
from datetime import date
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count_distinct,
    date_add,
    floor,
    lit,
    nullif,
    pmod,
    trunc,
    xxhash64,
)

from footfall.dataset import Dataset
from footfall.peers.graph import pagerank
from footfall.peers.moves import count_transitions
from footfall.scratch import materialize
from footfall.sketches import audiences, queries, traffic, visitors
from footfall.sketches.audiences import find_similar_audiences
from footfall.sources.schemas import FACTS_SCHEMA
from tests.support import collect_sorted_rows, get_sample_folder, table


@pytest.fixture(scope="module")
def crowd(spark):
    """Generate synthetic requests with enough distinct visitors to put the sketches in estimation mode."""

    def skewed_column(salt, upper_bound):
        uniform = pmod(xxhash64("id", lit(salt)), lit(10**6)) / 10**6
        return floor(F.pow(uniform, 3) * upper_bound)

    return materialize(
        spark.range(500_000).select(
            date_add(lit(date(2016, 3, 22)), (col("id") % 20).cast("int")).alias(
                "date"
            ),
            skewed_column(1, 400_000).cast("string").alias("ip"),
            skewed_column(1, 400_000).cast("string").alias("address"),
            skewed_column(2, 8).cast("string").alias("cik"),
            nullif(skewed_column(3, 3), lit(1)).alias("status"),
            skewed_column(4, 10**14).alias("bytes"),
        )
    )


def test_visitors_per_period_are_within_five_percent(crowd):
    estimates = visitors.estimate_visitors_per_period(
        visitors.build_daily_summaries(crowd)
    ).collect()
    exact = {
        (cik, grain, start): (requests, distinct_visitors)
        for grain in ("month", "quarter", "year")
        for cik, start, requests, distinct_visitors in crowd.groupBy(
            "cik", trunc("date", grain)
        )
        .agg(F.count("*"), count_distinct("ip"))
        .collect()
    }
    assert len(estimates) == len(exact)
    for *key, requests, estimate in estimates:
        assert (requests, estimate) == (
            exact[*key][0],
            pytest.approx(exact[*key][1], rel=0.05),
        )


def test_stored_summaries_count_small_audiences_exactly(spark, awkward_folder):
    requests_df = Dataset(spark, awkward_folder).requests.dropna(
        subset=["date", "ip", "cik"]
    )
    exact_df = requests_df.groupBy("cik", trunc("date", "year")).agg(
        F.count("*"), count_distinct("ip")
    )
    yearly_df = (
        queries.approx_unique_visitors(spark, awkward_folder)
        .where("grain = 'year'")
        .drop("grain")
    )
    assert collect_sorted_rows(yearly_df) == collect_sorted_rows(exact_df)


def test_audience_overlap_of_top_companies_is_within_tolerance(crowd):
    requests_pdf = crowd.select("cik", "ip").toPandas()
    ips_by_cik = requests_pdf.groupby("cik").ip.agg(set)[
        requests_pdf.cik.value_counts().index[:5]
    ]
    pairs = visitors.estimate_audience_overlap(crowd, companies=5).collect()
    assert {(a, b) for a, b, *_ in pairs} == {
        (a, b) for a in ips_by_cik.index for b in ips_by_cik.index if a < b
    }
    for a, b, union_estimate, intersection_estimate in pairs:
        union_size = len(ips_by_cik[a] | ips_by_cik[b])
        assert union_estimate == pytest.approx(union_size, rel=0.05)
        assert intersection_estimate == pytest.approx(
            len(ips_by_cik[a] & ips_by_cik[b]), abs=0.03 * union_size
        )


def test_heavy_hitters_include_all_frequent_addresses_and_exclude_rare_ones(crowd):
    exact = (
        crowd.groupBy(trunc("date", "month").alias("month"), "address")
        .count()
        .toArrow()
        .to_pydict()
    )
    counts, monthly_totals = {}, Counter()
    for month, address, count in zip(*exact.values(), strict=True):
        counts[month, address] = count
        monthly_totals[month] += count
    heavy_hitters = traffic.find_heavy_hitters(crowd).collect()
    expected_keys = {
        key for key, count in counts.items() if count >= 0.002 * monthly_totals[key[0]]
    }
    assert expected_keys and expected_keys <= {
        (month, address) for month, address, *_ in heavy_hitters
    }
    for month, address, month_rows, requests in heavy_hitters:
        assert month_rows == monthly_totals[month]
        assert counts[month, address] >= 0.001 * month_rows
        assert requests == pytest.approx(counts[month, address], abs=0.001 * month_rows)


def test_size_quantiles_are_observed_values_within_rank_error(crowd):
    groups = (
        crowd.groupBy(trunc("date", "month"), "status")
        .agg(collect_list("bytes"))
        .collect()
    )
    sizes_by_group = {
        (month, status): np.array(values) for month, status, values in groups
    }
    quantile_rows = traffic.estimate_size_quantiles(crowd).collect()
    assert len(quantile_rows) == len(sizes_by_group)
    for month, status, responses, *estimates, max_size in quantile_rows:
        values = sizes_by_group[month, status]
        assert (responses, max_size) == (len(values), values.max())
        for quantile, estimate in zip((0.5, 0.9, 0.99), estimates, strict=True):
            assert estimate in values
            assert (values < estimate).mean() <= quantile + 0.002 and (
                values <= estimate
            ).mean() >= quantile - 0.002


def test_similar_audiences_approximate_exact_search(spark):
    facts_df = materialize(Dataset(spark, get_sample_folder("sf0.01")).facts)
    profiles = facts_df.toPandas().pivot_table(
        "count", "cik", "geoname_id", "sum", fill_value=0
    )
    profiles = profiles[(profiles > 0).sum(axis=1) >= 5]
    profiles = profiles.div(np.linalg.norm(profiles, axis=1), axis=0)
    cosines = profiles @ profiles.T - np.eye(len(profiles))

    scores_by_cik = defaultdict(list)
    for cik, rank, similar_cik, similarity in collect_sorted_rows(
        find_similar_audiences(facts_df)
    ):
        assert similarity == pytest.approx(cosines.at[cik, similar_cik], rel=1e-9)
        assert rank == len(scores_by_cik[cik]) + 1 and similarity <= min(
            scores_by_cik[cik], default=1
        )
        scores_by_cik[cik].append(similarity)
    assert set(scores_by_cik) == set(profiles.index)
    assert (
        sum(map(sum, scores_by_cik.values()))
        >= 0.97 * np.sort(cosines, axis=1)[:, -5:].sum()
    )


def test_audience_comparisons_stay_linear_when_all_companies_share_a_city(
    spark, monkeypatch
):
    def spy_cosines(pairs, weights):
        pair_counts.append(pairs.count())
        return original_cosines(pairs, weights)

    original_cosines = audiences._cosines
    pair_counts = []
    rng = np.random.default_rng(2)
    monkeypatch.setattr(audiences, "_cosines", spy_cosines)
    counts = rng.integers(1, 100, size=(3000, 60)) * rng.permuted(
        np.tile(np.arange(60) < 6, (3000, 1)), axis=1
    )
    counts[:, 0] += rng.integers(1, 100, size=3000)
    fact_rows = [
        (city, str(cik), int(n), date(2016, 1, 1), None)
        for (cik, city), n in np.ndenumerate(counts)
        if n
    ]
    profiles = counts / np.linalg.norm(counts, axis=1, keepdims=True)
    exact_similarity_sum = np.sort(profiles @ profiles.T, axis=1)[:, -6:-1].sum()
    result_df = find_similar_audiences(table(spark, fact_rows, FACTS_SCHEMA))
    assert (
        sum(row.similarity for row in result_df.collect())
        >= 0.97 * exact_similarity_sum
    )
    assert sum(pair_counts) <= 100 * len(counts)


def test_profiles_are_shuffled_once_per_tile_not_per_pair(spark, monkeypatch):
    def echo_tile_profiles(pairs, profiles):
        return (
            profiles.select(["cik", "cik", "tile"])
            .rename_columns(result_schema.names)
            .cast(result_schema)
        )

    weights = (
        np.random.default_rng(3).random((60, 12))
        * (np.random.default_rng(4).random((60, 12)) < 0.3)
        / 4
    )
    rows = [
        (f"{cik:02}", city, weight)
        for (cik, city), weight in np.ndenumerate(weights)
        if weight
    ]
    profiles_df = audiences._to_sparse_vectors(
        table(spark, rows, "cik string, geoname_id bigint, weight double")
    )
    cik_pairs = list(combinations(sorted({cik for cik, *_ in rows}), 2))
    pairs_df = table(spark, cik_pairs, "cik string, similar_cik string")
    dot_products = {
        (left, right): weights[int(left)] @ weights[int(right)]
        for left, right in cik_pairs
    }
    result = audiences._cosines(pairs_df, profiles_df).toArrow()
    assert {
        (row["cik"], row["similar_cik"]): row["similarity"]
        for row in result.to_pylist()
    } == pytest.approx(
        {pair: product for pair, product in dot_products.items() if product}
    )

    result_schema = result.schema
    monkeypatch.setattr(audiences, "_tile_cosines", echo_tile_profiles)
    assert (
        max(
            Counter(
                collect_sorted_rows(audiences._cosines(pairs_df, profiles_df), "cik")
            ).values()
        )
        <= 16
    )


def test_returns_low_similarity_match_when_no_better_match_exists(spark):
    exclusive_city_rows = [
        (10 * cik + city, str(cik), 1000) for cik in (1, 2, 3) for city in range(5)
    ]
    fact_rows = [
        (*row, date(2016, 1, 1), None)
        for row in [*exclusive_city_rows, (99, "1", 1), (99, "2", 1)]
    ]
    assert collect_sorted_rows(
        find_similar_audiences(table(spark, fact_rows, FACTS_SCHEMA)),
        "cik",
        "similar_cik",
    ) == [("1", "2"), ("2", "1")]


@pytest.mark.parametrize("graph", ["sample", "traps and dead ends"])
def test_pagerank_converges_to_stationary_distribution(spark, graph):
    if graph == "sample":
        transitions_df = count_transitions(
            Dataset(spark, get_sample_folder("sf0.001")).requests
        )
    else:
        edges = [
            ("a", "b", 1),
            ("b", "a", 1),
            ("c", "d", 3),
            ("c", "a", 1),
            *((f"fan {n}", "c", 1) for n in range(9)),
        ]
        transitions_df = table(
            spark, edges, "cik string, peer_cik string, moves bigint"
        )
    ciks, in_weights, out_weights, scores = zip(
        *collect_sorted_rows(pagerank(transitions_df)), strict=True
    )

    weights = np.zeros((len(ciks), len(ciks)))
    for cik, peer, count in transitions_df.collect():
        weights[ciks.index(cik), ciks.index(peer)] = count
    transition_matrix = np.where(weights.any(axis=1, keepdims=True), weights, 1)
    transition_matrix /= transition_matrix.sum(axis=1, keepdims=True)
    exact_scores = np.linalg.solve(
        np.eye(len(ciks)) - 0.85 * transition_matrix.T,
        np.full(len(ciks), 0.15 / len(ciks)),
    )

    assert (list(in_weights), list(out_weights)) == (
        weights.sum(axis=0).tolist(),
        weights.sum(axis=1).tolist(),
    )
    np.testing.assert_allclose(scores, exact_scores, rtol=1e-3)
    assert sum(scores) == pytest.approx(1)
