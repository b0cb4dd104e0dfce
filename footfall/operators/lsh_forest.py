"""Nearest neighbours among companies from sorted signatures (Bawa, Condie and Ganesan, "LSH Forest", 2005).

Similar companies tend to get the same locality-sensitive hashes, so sorted by a few of them they
stand close together. A hash that most companies share is just a long stretch of that order, not
a bucket whose members would all have to be paired.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    desc,
    explode,
    greatest,
    inline,
    least,
    lit,
    sequence,
    struct,
    xxhash64,
)

from footfall.operators.joins import spread
from footfall.operators.ranking import with_global_rank, top_per_group


def replicate_per_tree(rows: DataFrame, trees: int) -> DataFrame:
    """A copy of each row for every ``tree``, with all rows of a company in one task."""
    return spread(rows, "cik").withColumn("tree", explode(sequence(lit(1), lit(trees))))


def generate_candidate_pairs(
    signatures: DataFrame, hashes: Sequence[str], places_apart: int = 3
) -> DataFrame:
    """The pairs ``cik`` < ``similar_cik`` that share their first hash and stand close together in some tree."""
    stretch = ["tree", hashes[0]]
    order = with_global_rank(
        signatures, ["tree", *hashes, xxhash64("tree", "cik"), "cik"]
    ).select("cik", "rank", *stretch)
    following = explode(sequence(col("rank") + 1, col("rank") + places_apart))
    others = order.withColumnRenamed("cik", "similar_cik")
    return deduplicate_pairs(
        order.withColumn("rank", following).join(others, ["rank", *stretch])
    )


def generate_two_hop_pairs(best: DataFrame, keep: int) -> DataFrame:
    """The pairs to try in a pass of neighbour descent (Dong, Charikar and Li, 2011).

    Each company introduces its neighbours to one another, and to the closest ``keep`` companies that
    list it. However many list it, that makes fewer than ``2 * keep**2`` pairs.
    """
    listed = best.select(col("cik").alias("host"), "similar_cik")
    listing = top_per_group(
        best, ["similar_cik"], [desc("similarity"), "cik"], keep
    ).select("similar_cik", "cik")
    return listed.join(listed.union(listing).toDF("host", "cik"), "host").select(
        "cik", "similar_cik"
    )


def deduplicate_pairs(pairs: DataFrame) -> DataFrame:
    """Each pair of different companies once, with ``cik`` < ``similar_cik``."""
    ends = ("cik", "similar_cik")
    different = pairs.filter(col("cik") != col("similar_cik"))
    return spread(
        different.select(least(*ends), greatest(*ends)).toDF(*ends), *ends
    ).distinct()


def top_k_neighbours(
    pairs: DataFrame, keep: int, earlier: DataFrame | None = None
) -> DataFrame:
    """Each company's ``keep`` partners with the highest ``similarity``, with their ``rank``.

    A pair counts for both of its ends. An ``earlier`` result of this function competes as well.
    """
    forth = struct("cik", "similar_cik")
    back = struct(col("similar_cik").alias("cik"), col("cik").alias("similar_cik"))
    offers = pairs.select(inline(array(forth, back)), "similarity")

    def ranked(rows: DataFrame) -> DataFrame:
        top = top_per_group(rows, ["cik"], [desc("similarity"), "similar_cik"], keep)
        return top.select("cik", "rank", "similar_cik", "similarity")

    if earlier is None:
        return ranked(offers)
    both = ranked(offers).union(earlier).repartition("cik")
    return ranked(
        both.groupBy("cik", "similar_cik").agg(F.max("similarity").alias("similarity"))
    )
