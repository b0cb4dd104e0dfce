"""Test the DataFrame operators against brute-force reference implementations."""

import ipaddress
import math
import random
from itertools import pairwise, product

import pytest
from pyspark.sql.functions import (
    col,
    count,
    count_distinct,
    desc,
    explode,
    spark_partition_id,
)

from footfall.operators.blocks import (
    AddressIndex,
    join_containing_blocks,
    parse_valid_blocks,
)
from footfall.operators.components import connected_components
from footfall.operators.edit_distance import edit_distance_join
from footfall.operators.joins import salted_join
from footfall.operators.nearby import find_neighbourhoods
from footfall.operators.ranking import with_global_rank, top_per_group
from tests.support import get_physical_plan, collect_sorted_rows, table


@pytest.mark.parametrize(
    "max_broadcast_blocks", [1000, 0], ids=["broadcast", "shuffled"]
)
def test_address_lookup_uses_longest_prefix_match(spark, max_broadcast_blocks):
    rng = random.Random(1)
    base_addresses = [0, 2**32 - 1, *(rng.getrandbits(32) for _ in range(4))]
    blocks = {
        ipaddress.ip_network(
            (rng.choice(base_addresses) ^ rng.getrandbits(10), length), strict=False
        ): city
        for length, city in product(
            [0, 7, 15, 16, 17, 20, 23, 24, 25, 31, 32], [None, 1, 2, 3]
        )
    }
    boundaries = {
        int(end) + offset
        for block in blocks
        for end in (block[0], block[-1])
        for offset in (-1, 0, 1)
    }
    ips = [
        ipaddress.ip_address(boundary)
        for boundary in boundaries
        if 0 <= boundary < 2**32
    ]
    longest_matches = {
        ip: max((b for b in blocks if ip in b), key=lambda b: b.prefixlen) for ip in ips
    }

    networks_df = table(
        spark,
        [(str(block), city) for block, city in blocks.items()],
        "network string, geoname_id bigint",
    )
    index = AddressIndex(networks_df, max_broadcast_blocks=max_broadcast_blocks)
    result_df = index.look_up(
        table(spark, [(str(ip),) for ip in ips] + [("junk",)], "address string")
    )

    expected = sorted(
        (str(ip), str(block), blocks[block]) for ip, block in longest_matches.items()
    )
    assert collect_sorted_rows(result_df) == [*expected, ("junk", None, None)]
    assert ("BroadcastHashJoin" in get_physical_plan(result_df)) == index.is_broadcast


def test_address_joins_containing_blocks_of_every_prefix_length(spark):
    ips = ["0.0.0.0", "200.100.50.25", "200.100.58.25", "201.0.0.0"]
    blocks = [
        ipaddress.ip_network((ips[1], length), strict=False) for length in range(33)
    ]
    networks_df = table(spark, zip(map(str, blocks)), "network string")
    result_df = join_containing_blocks(
        table(spark, zip(ips), "address string"), parse_valid_blocks(networks_df)
    )
    expected = [
        (ip, str(block))
        for ip in ips
        for block in blocks
        if ipaddress.ip_address(ip) in block
    ]
    assert collect_sorted_rows(result_df, "address", "network") == sorted(expected)


def test_connected_components_of_path_star_and_cycle_graphs(spark):
    edges = [
        *pairwise(range(60)),
        *((999, leaf) for leaf in range(100, 400)),
        (2000, 2001),
        (2001, 2000),
        (3000, 3000),
    ]
    components = {}
    for node, component in connected_components(
        table(spark, edges, "a bigint, b bigint")
    ).collect():
        components.setdefault(component, set()).add(node)
    assert sorted(components.values(), key=min) == [
        set(range(60)),
        {*range(100, 400), 999},
        {2000, 2001},
        {3000},
    ]
    assert all(component in members for component, members in components.items())


def levenshtein(left, right):
    row = list(range(len(right) + 1))
    for i, left_char in enumerate(left, start=1):
        prev_row, row = row, [i]
        for j, right_char in enumerate(right):
            row.append(
                min(
                    prev_row[j + 1] + 1,
                    row[j] + 1,
                    prev_row[j] + (left_char != right_char),
                )
            )
    return row[-1]


@pytest.mark.parametrize(
    ("edits", "longest_short"), [(1, None), (1, 96), (2, None), (2, 24)]
)
def test_edit_distance_join_finds_all_pairs_across_string_lengths(
    spark, edits, longest_short
):
    rng = random.Random(edits)

    def add_typos(text):
        for _ in range(rng.randrange(3)):
            position = rng.randrange(len(text) + 1)
            text = (
                text[:position]
                + rng.choice(["", "A", "😀"])
                + text[position + rng.randrange(2) :]
            )
        return text

    originals = [
        "".join(rng.choices("ABÉ", k=length))
        for length in (1, 3, 7, 23, 24, 25, 26, 96, 97)
    ]
    left, right = ({add_typos(text) for text in originals * 6} for _ in range(2))
    distances = [
        (a, b, levenshtein(a, b))
        for a, b in product(left, right)
        if abs(len(a) - len(b)) <= edits
    ]

    input_dfs = table(spark, zip(left), "a string"), table(
        spark, zip(right), "b string"
    )
    result_df = edit_distance_join(*input_dfs, edits, longest_short)
    assert collect_sorted_rows(result_df) == sorted(
        pair for pair in distances if pair[2] <= edits
    )


def test_neighbourhoods_are_exact_and_compact_in_dense_cluster(spark):
    rng = random.Random(3)
    points = [(50 + rng.random() / 50, 8 + rng.random() / 50) for _ in range(300)]
    points += [(rng.uniform(88.5, 90), rng.uniform(-180, 180)) for _ in range(30)]
    points += [
        (rng.uniform(-1, 1), rng.choice([-1, 1]) * rng.uniform(179, 180))
        for _ in range(30)
    ]

    def haversine_km(p1, p2):
        (lat1, lng1), (lat2, lng2) = map(math.radians, p1), map(math.radians, p2)
        haversine = (
            math.sin((lat1 - lat2) / 2) ** 2
            + math.cos(lat1) * math.cos(lat2) * math.sin((lng1 - lng2) / 2) ** 2
        )
        return 2 * 6371 * math.asin(math.sqrt(haversine))

    expected = [
        (i, j)
        for (i, p1), (j, p2) in product(enumerate(points), repeat=2)
        if haversine_km(p1, p2) <= 100
    ]
    cities_df = table(
        spark,
        [(i, *point) for i, point in enumerate(points)],
        "geoname_id bigint, lat double, lng double",
    )
    neighbourhoods = find_neighbourhoods(cities_df, 100)
    expanded_df = neighbourhoods.reach.join(
        neighbourhoods.members.select("geoname_id", explode("units").alias("unit")),
        "unit",
    )

    assert collect_sorted_rows(expanded_df, "centre", "geoname_id") == expected
    assert neighbourhoods.reach.count() < len(expected) / 20


def test_global_rank_handles_ties_across_range_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    values = [n * n % 37 for n in range(200)]
    ranked_df = with_global_rank(
        table(session, zip(values), "value bigint"), [desc("value")]
    )
    assert collect_sorted_rows(ranked_df) == sorted(
        (value, 1 + sum(other > value for other in values)) for value in values
    )


def test_top_per_group_applies_partial_limit_before_shuffle(spark):
    df = spark.range(100).withColumn("parity", col("id") % 2)
    top_df = top_per_group(df, ["parity"], [desc("id")], 2)
    assert collect_sorted_rows(top_df) == [
        (96, 0, 2),
        (97, 1, 2),
        (98, 0, 1),
        (99, 1, 1),
    ]
    assert any(
        "WindowGroupLimit" in line and "Partial" in line
        for line in get_physical_plan(top_df).splitlines()
    )


def test_salted_join_distributes_skewed_key_across_partitions(spark):
    skewed_df = table(spark, [(1, n) for n in range(1000)], "key bigint, id bigint")
    joined_df = salted_join(
        skewed_df,
        table(spark, [(1, 7), (1, 8), (2, 9)], "key bigint, other bigint"),
        ["key"],
        ["id"],
    )
    partition_sizes = [
        size for _, size in joined_df.groupBy(spark_partition_id()).count().collect()
    ]
    assert sum(partition_sizes) == 2000
    assert max(partition_sizes) < 1000


def test_salt_count_for_skewed_key_scales_with_shuffle_partitions(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.shuffle.partitions", 50)
    skewed_df = table(
        session, [(n // 5000, n) for n in range(5002)], "key bigint, id bigint"
    )
    joined_df = salted_join(
        skewed_df,
        table(session, [(0, 7), (1, 9)], "key bigint, other bigint"),
        ["key"],
        ["id"],
    )
    assert collect_sorted_rows(
        joined_df.groupBy("key").agg(count("*"), count_distinct("salt"))
    ) == [(0, 5000, 200), (1, 2, 1)]
