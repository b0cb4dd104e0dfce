"""Find companies with similar request distributions across cities, using weighted MinHash."""

import math
import sys

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    ln,
    min_by,
    pmod,
    size,
    sort_array,
    sqrt,
    struct,
    when,
    xxhash64,
)

from footfall.operators.joins import spread
from footfall.operators.lsh_forest import (
    top_k_neighbours,
    generate_candidate_pairs,
    generate_two_hop_pairs,
    replicate_per_tree,
    deduplicate_pairs,
)
from footfall.operators.ranking import top_per_group
from footfall.reports.company import city_totals
from footfall.scratch import ScratchTables, materialize, collect_scalar

_HASH_COLUMNS = ("first_draw", "second_draw", "third_draw")
_UNIFORM_STEPS = 2**52
_PAIR_COLUMNS = ("cik", "similar_cik")
# Each task loads the profiles of two company blocks: about 200 MB at this size.
_WEIGHTS_PER_BLOCK = 6_000_000
_MIN_BLOCKS = 6
_LOOKUPS_PER_BATCH = 2**18

# Pickle this module's UDFs by value so that executors don't need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])


def find_similar_audiences(
    facts: DataFrame, keep: int = 5, min_cities: int = 5, num_trees: int = 16
) -> DataFrame:
    """Return up to ``keep`` nearest neighbours by cosine ``similarity`` per company with at least ``min_cities`` cities.

    Similarities are exact, but true neighbours may be missed; recall improves with ``num_trees``.
    Each company is compared with adjacent companies in each LSH tree, then with its two-hop neighbours.
    A company with too few neighbours is also compared with the top-weighted companies in its cities.
    Comparisons per company therefore don't grow with the number of companies, even if all share one city.
    """
    with ScratchTables() as scratch:
        totals = scratch.keep(city_totals(facts))
        weights = scratch.keep(
            _normalise_profiles(totals, min_cities), replacing=totals
        )
        profiles = scratch.keep(_to_sparse_vectors(weights))
        signatures = (
            replicate_per_tree(weights, num_trees)
            .groupBy("cik", "tree")
            .agg(*map(_sample_weighted_city, _HASH_COLUMNS))
        )
        neighbours = scratch.keep(
            top_k_neighbours(
                _cosines(generate_candidate_pairs(signatures, _HASH_COLUMNS), profiles),
                keep,
            )
        )

        underfilled = weights.join(
            neighbours.filter(col("rank") == keep), "cik", "left_anti"
        )
        top_per_city = top_per_group(
            weights, ["geoname_id"], [desc("weight"), "cik"], keep + 1
        )
        fallback_pairs = underfilled.join(
            top_per_city.select("geoname_id", col("cik").alias("similar_cik")),
            "geoname_id",
        )
        extra_pairs = deduplicate_pairs(
            generate_two_hop_pairs(neighbours, keep).union(
                fallback_pairs.select("cik", "similar_cik")
            )
        )
        return materialize(
            top_k_neighbours(_cosines(extra_pairs, profiles), keep, earlier=neighbours)
        )


def _normalise_profiles(totals: DataFrame, min_cities: int) -> DataFrame:
    norms = totals.groupBy("cik").agg(
        sqrt(F.sum(F.pow("total", 2))).alias("length"), count("*").alias("cities")
    )
    profiles = totals.join(norms.filter(col("cities") >= min_cities), "cik")
    return profiles.select(
        "cik", "geoname_id", (col("total") / col("length")).alias("weight")
    )


def _to_sparse_vectors(weights: DataFrame) -> DataFrame:
    """Return one row per company, with its ``cities`` in ascending order and the corresponding ``weights``."""
    entry = when(col("geoname_id").isNotNull(), struct("geoname_id", "weight"))
    profiles = weights.groupBy("cik").agg(
        sort_array(collect_list(entry)).alias("profile")
    )
    return profiles.select("cik", "profile.geoname_id", "profile.weight").toDF(
        "cik", "cities", "weights"
    )


def _sample_weighted_city(draw: str) -> Column:
    """Sample one of a company's cities with probability equal to its squared weight.

    All companies share each city's hash-derived exponential variate, so similar profiles tend to sample the same city.
    """
    uniform = (
        pmod(xxhash64("tree", lit(draw), "geoname_id"), lit(_UNIFORM_STEPS)) + 1
    ) / _UNIFORM_STEPS
    return min_by("geoname_id", -ln(uniform) / (col("weight") * col("weight"))).alias(
        draw
    )


def _cosines(pairs: DataFrame, profiles: DataFrame) -> DataFrame:
    """Compute the cosine ``similarity`` of each pair, dropping pairs with no city in common.

    Companies are hashed into blocks, and the pairs between two blocks form a tile. A profile is shuffled
    once to each tile that needs it, regardless of how many of the tile's pairs reference it.
    """
    num_weights = collect_scalar(profiles, F.sum(size("cities"))) or 0
    parallelism = pairs.sparkSession.sparkContext.defaultParallelism
    num_blocks = max(
        _MIN_BLOCKS,
        math.isqrt(2 * parallelism),
        math.ceil(num_weights / _WEIGHTS_PER_BLOCK),
    )
    block_ids = [pmod(xxhash64(column), lit(num_blocks)) for column in _PAIR_COLUMNS]
    tiled_pairs = spread(
        pairs.select(
            (least(*block_ids) * num_blocks + greatest(*block_ids)).alias("tile"),
            *_PAIR_COLUMNS,
        ),
        "tile",
    )
    tile_ciks = (
        tiled_pairs.select("tile", explode(array(*_PAIR_COLUMNS)))
        .distinct()
        .toDF("tile", "cik")
    )
    cogrouped = tiled_pairs.groupBy("tile").cogroup(
        spread(tile_ciks.join(profiles, "cik"), "tile").groupBy("tile")
    )
    return cogrouped.applyInArrow(
        _tile_cosines, "cik string, similar_cik string, similarity double"
    )


def _tile_cosines(pairs: pa.Table, profiles: pa.Table) -> pa.Table:
    """Compute each pair's sparse dot product by looking up the shorter profile's cities in the longer one."""
    sizes = pc.list_value_length(profiles["cities"]).to_numpy().astype(np.int64)
    cities = pc.list_flatten(profiles["cities"])
    weights = pc.list_flatten(profiles["weights"]).to_numpy()
    unique_cities = pc.unique(cities).sort()
    end_offsets = np.cumsum(sizes)
    keys = np.repeat(np.arange(len(sizes)) * len(unique_cities), sizes)
    keys += pc.index_in(cities, unique_cities).to_numpy()

    ciks = profiles["cik"].combine_chunks()
    left, right = (
        pc.index_in(pairs[column], ciks).to_numpy().astype(np.int64)
        for column in _PAIR_COLUMNS
    )
    shorter, longer = np.where(
        sizes[left] <= sizes[right], (left, right), (right, left)
    )
    order = np.argsort(longer)
    similarity = np.zeros(len(pairs))
    batch_ids = np.cumsum(sizes[shorter[order]]) // _LOOKUPS_PER_BATCH
    for batch in np.split(order, np.flatnonzero(np.diff(batch_ids)) + 1):
        lookup_counts = sizes[shorter[batch]]
        pair_idx = np.repeat(np.arange(len(batch)), lookup_counts)
        probe_idx = (end_offsets[shorter[batch]] - np.cumsum(lookup_counts))[
            pair_idx
        ] + np.arange(len(pair_idx))
        probe_keys = (
            keys[probe_idx]
            + ((longer[batch] - shorter[batch]) * len(unique_cities))[pair_idx]
        )
        match_idx = np.minimum(np.searchsorted(keys, probe_keys), len(keys) - 1)
        similarity[batch] = np.bincount(
            pair_idx,
            weights[probe_idx] * weights[match_idx] * (keys[match_idx] == probe_keys),
            len(batch),
        )
    return (
        pairs.select(_PAIR_COLUMNS)
        .append_column("similarity", pa.array(np.minimum(similarity, 1)))
        .filter(similarity > 0)
    )
