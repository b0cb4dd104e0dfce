"""Set similarity search within blocks, split into tiles of bounded size.

Each block's sets are hash-partitioned into parts, and a tile covers one or two parts. A tile emits
per-set link counts and a spanning forest of its links, never the full edge list.

``shingled`` holds each set's ``number``, ``copies`` and ``shingles``. ``memberships`` has one row
per set and ``block``, with the set's ``number``, ``size`` and ``reach``: an upper bound on its
shingle overlap with any set for which this is the first shared block.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    col,
    collect_list,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    try_mod,
    when,
)

from footfall.llm.arrays import groups
from footfall.llm.columns import prepare_lookup
from footfall.llm.count_tree import CountTree
from footfall.operators.joins import spread
from footfall.scratch import ScratchTables

SETS_PER_PART = 512

_SHINGLES_PER_PART = 400_000
_TILES_PER_BATCH = 500


class TileSearch:
    """Tiled similarity search. Both searches return a set's ``number``, a connected ``root`` and ``n_links``."""

    def __init__(
        self,
        shingled: DataFrame,
        min_percent: int,
        sets_per_part: int,
        scratch: ScratchTables,
    ):
        self._shingled = shingled
        self._min_percent = min_percent
        self._sets_per_part = sets_per_part
        self._scratch = scratch

    def all_links(self, memberships: DataFrame) -> DataFrame:
        """Find every link exactly once, so a set's ``n_links`` sum to the number of documents linked to it."""
        return self._among_parts(memberships.withColumn("settled", lit(False)))

    def connections(self, memberships: DataFrame) -> DataFrame:
        """Find enough links to produce the same connected components as :meth:`all_links`.

        Sets in a large block are first compared only with its pivot, the most representative set. Those
        that match are marked ``settled``: they are already connected and need no pairwise comparison.
        This keeps the cost of a near-duplicate cluster linear in its size.
        """
        pivot = F.max(struct(col("reach") / col("size"), "size", "number"))["number"]
        blocks = memberships.groupBy("block").agg(
            pivot.alias("root"), self._n_parts(lit(True)).alias("parts")
        )
        pivots = prepare_lookup(blocks.filter(col("parts") > 1), self._scratch)
        if pivots.isEmpty():
            return self.all_links(memberships)
        is_pivot = col("number") == col("root")
        assignment = when(is_pivot, _part_assignment(0, 1, col("parts"))).otherwise(
            _part_assignment(1 + _hash_part_id("parts"), 0, 0)
        )
        pivot_links = self._search(
            memberships.join(pivots, "block"), assignment, skip_repeats=False
        )
        matched = pivot_links.select(
            "number", "root", lit(True).alias("settled")
        ).distinct()
        flagged = memberships.join(pivots, "block", "left").join(
            matched, ["number", "root"], "left"
        )
        return pivot_links.union(
            self._among_parts(self._scratch.keep(flagged.fillna(False, ["settled"])))
        )

    def _among_parts(self, memberships: DataFrame) -> DataFrame:
        """Compare all pairs of parts within each block, except pairs where both parts are ``settled``."""
        is_settled = col("settled")
        n_open = col("open_parts")
        blocks = memberships.groupBy("block").agg(
            self._n_parts(~is_settled).alias("open_parts"),
            self._n_parts(is_settled).alias("settled_parts"),
        )
        open_assignment = _part_assignment(
            _hash_part_id("open_parts"), 0, n_open + col("settled_parts") - 1
        )
        assignment = when(
            is_settled,
            _part_assignment(n_open + _hash_part_id("settled_parts"), 0, n_open - 1),
        ).otherwise(open_assignment)
        pending = memberships.join(
            prepare_lookup(blocks.filter(n_open > 0), self._scratch), "block"
        )
        return self._search(pending, assignment, skip_repeats=True)

    def _n_parts(self, condition: Column) -> Column:
        n_sets = count_if(condition)
        n_shingles = F.sum(when(condition, col("size")))
        return least(
            ceil(
                greatest(n_sets / self._sets_per_part, n_shingles / _SHINGLES_PER_PART)
            ),
            n_sets,
        )

    def _search(
        self, memberships: DataFrame, assignment: Column, skip_repeats: bool
    ) -> DataFrame:
        """Build and search the tiles. With ``skip_repeats``, compare each pair only in its first shared block."""
        assignments = memberships.groupBy("number").agg(
            collect_list(assignment).alias("seats")
        )
        tile_key = concat_ws(
            "/", "block", least("part", "other_part"), greatest("part", "other_part")
        )
        tiles = (
            self._shingled.join(assignments, "number")
            .withColumn(
                "blocks",
                col("seats.block") if skip_repeats else array().cast("array<bigint>"),
            )
            .select("*", inline("seats"))
            .withColumn(
                "other_part", explode(sequence("first_partner", "last_partner"))
            )
            .select(
                tile_key.alias("tile"),
                "block",
                "blocks",
                "part",
                "other_part",
                "number",
                "copies",
                "shingles",
            )
        )
        sorted_tiles = spread(tiles, "tile").sortWithinPartitions("tile", "part")
        search = partial(_search_tiles, min_percent=self._min_percent)
        return self._scratch.keep(
            sorted_tiles.mapInArrow(
                search, "number bigint, root bigint, n_links bigint"
            )
        )


def _hash_part_id(n_parts_col: str) -> Column:
    return try_mod(F.abs(F.hash("number").cast("long")), col(n_parts_col))


def _part_assignment(
    part: Column | int, first_partner: Column | int, last_partner: Column | int
) -> Column:
    """Build a struct of a set's ``block``, its ``part`` and the inclusive range of parts to compare it with."""
    fields = {
        "part": part,
        "first_partner": first_partner,
        "last_partner": last_partner,
    }
    return struct(
        "block",
        *(lit(value).cast("long").alias(name) for name, value in fields.items()),
    )


def _search_tiles(
    batches: Iterator[pa.RecordBatch], min_percent: int
) -> Iterator[pa.RecordBatch]:
    results = (_search_tile(tile, min_percent) for tile in groups(batches, "tile"))
    return map(pa.concat_batches, batched(results, _TILES_PER_BATCH))


def _search_tile(tile: pa.RecordBatch, min_percent: int) -> pa.RecordBatch:
    """Return each linked set's ``number``, component ``root`` and linked document count within this tile."""
    part, other_part, set_ids, copies = (
        tile[name].to_numpy() for name in ("part", "other_part", "number", "copies")
    )
    offsets = tile["shingles"].offsets.to_numpy().astype(np.int64)
    tree = CountTree(
        tile["shingles"].flatten().to_numpy(), offsets - offsets[0], min_percent
    )
    earlier_blocks = _earlier_block_bitmaps(tile)
    roots = np.arange(len(tile))
    n_links = np.zeros(len(tile), np.int64)
    for query in (part <= other_part).nonzero()[0]:
        neighbours = tree.candidates(query)
        neighbours = neighbours[
            (neighbours > query) & (part[neighbours] == other_part[query])
        ]
        # A pair that shares several blocks is verified only in the first, to avoid double counting.
        neighbours = tree.verify(
            query,
            neighbours[
                ~(earlier_blocks[neighbours] & earlier_blocks[query]).any(axis=1)
            ],
        )
        n_links[query] += copies[neighbours].sum()
        n_links[neighbours] += copies[query]
        if (roots[neighbours] != roots[query]).any():
            roots[np.isin(roots, roots[neighbours])] = roots[query]
    linked = n_links > 0
    return pa.record_batch(
        {
            "number": set_ids[linked],
            "root": set_ids[roots[linked]],
            "n_links": n_links[linked],
        }
    )


def _earlier_block_bitmaps(tile: pa.RecordBatch) -> np.ndarray:
    """Return one bitmap per set, marking its membership in blocks that precede the tile's block."""
    blocks = tile["blocks"].flatten().to_numpy()
    row_indices = np.arange(len(tile)).repeat(tile["blocks"].value_lengths())
    is_earlier = blocks < tile["block"][0].as_py()
    unique_blocks, block_indices = np.unique(blocks[is_earlier], return_inverse=True)
    is_member = np.zeros((len(tile), len(unique_blocks)), bool)
    is_member[row_indices[is_earlier], block_indices] = True
    return np.packbits(is_member, axis=1)
