"""Test how PageRank iterations are partitioned."""

import pytest

from footfall.operators import joins
from footfall.peers.graph import pagerank
from tests.support import collect_sorted_rows, table


def test_iterations_avoid_sorting_and_override_session_shuffle_partitions(
    spark, step_plans
):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 997)
    transitions_df = table(
        session,
        [("a", "b", 1), ("b", "a", 2)],
        "cik string, peer_cik string, moves bigint",
    )
    assert dict(
        collect_sorted_rows(pagerank(transitions_df), "cik", "score")
    ) == pytest.approx({"a": 0.5, "b": 0.5})
    assert "Sort" not in step_plans[-1] and ", 997)" not in step_plans[-1]


@pytest.mark.parametrize(
    "nodes, links, shares", [(5, 50, 2), (5, 450, 5), (65, 450, 7)]
)
def test_graph_partition_count_grows_only_to_bound_partition_size(
    spark, monkeypatch, nodes, links, shares
):
    monkeypatch.setattr(joins, "_NODES_PER_TASK", 10)
    monkeypatch.setattr(joins, "_LINKS_PER_TASK", 100)
    with joins.graph_shuffle_settings(spark.range(nodes), spark.range(links), tasks=2):
        assert joins.get_shuffle_partitions(spark) == shares
