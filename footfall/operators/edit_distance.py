"""An exact edit-distance join built from equi-joins.

Two blocking strategies generate candidates, both without false negatives. Short strings within k edits
become equal after deleting up to k characters from each. Long strings have too many deletion variants, so
they are split into k + 1 segments instead: k edits leave one segment intact and shift it by at most k.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    explode,
    floor,
    levenshtein,
    lit,
    overlay,
    pmod,
    sequence,
    substr,
    transform,
    when,
    xxhash64,
)

from footfall.operators.joins import get_shuffle_partitions, spread

# Maximum string length for deletion-based blocking, by number of edits (about 500 variants per string).
_MAX_SHORT_TEXT_LENGTH = {1: 512, 2: 32}
# Variants this short are shared by many strings, so their keys are salted to avoid skew.
_HOT_KEY_LENGTH = 2
_MAX_SALT_BUCKETS = 256


def edit_distance_join(
    left: DataFrame, right: DataFrame, edits: int, max_short_length: int | None = None
) -> DataFrame:
    """Return all pairs of strings with a Levenshtein distance of at most ``edits`` (1 or 2).

    Each input must be a single column of distinct strings and is scanned more than once. The result has both
    columns plus ``distance``. ``max_short_length`` sets the threshold between the two blocking strategies
    and does not affect the result.
    """
    if edits not in _MAX_SHORT_TEXT_LENGTH:
        raise ValueError(f"edits must be one of {sorted(_MAX_SHORT_TEXT_LENGTH)}")
    [left_col], [right_col] = left.columns, right.columns
    threshold = max_short_length or _MAX_SHORT_TEXT_LENGTH[edits]
    # The right string's length determines the strategy, so left strings near the threshold use both.
    left_keys = _build_blocking_keys(
        left, edits, threshold, slack=edits
    ).withColumnRenamed("id", "left_id")
    right_keys = _build_blocking_keys(
        right, edits, threshold, slack=0
    ).withColumnRenamed("id", "right_id")
    # Size estimates ignore the many keys per string, so force a sort-merge join to prevent a broadcast.
    return (
        left_keys.join(right_keys.hint("merge"), "key")
        .select("left_id", "right_id")
        .distinct()
        .join(left, col("left_id") == xxhash64(left_col))
        .join(right, col("right_id") == xxhash64(right_col))
        .select(
            left_col,
            right_col,
            levenshtein(left_col, right_col, edits).alias("distance"),
        )
        .filter(col("distance") >= 0)
    )


def _build_blocking_keys(
    df: DataFrame, edits: int, threshold: int, slack: int
) -> DataFrame:
    """Return each string's blocking keys, with its hash as ``id``. Hash collisions only add candidates."""
    texts = spread(df.toDF("text"), "text")
    length = F.length("text")
    deletion_keys = _build_deletion_keys(
        texts.filter(length <= threshold + slack), edits, in_all_shares=slack > 0
    )
    segment_keys = _build_segment_keys(
        texts.filter(length > threshold - slack), edits, slack
    )
    return spread(deletion_keys.union(segment_keys).toDF("id", "key"), "key").distinct()


def _build_deletion_keys(
    texts: DataFrame, edits: int, in_all_shares: bool
) -> DataFrame:
    """Build a key for each variant with up to ``edits`` deletions; deleting past the end is a no-op.

    Hot keys are salted: the ``in_all_shares`` side of the join is replicated to every salt bucket,
    while the other side uses one bucket per string.
    """
    variants = texts.withColumns({"variant": col("text"), "position": lit(1)})
    for _ in range(edits):
        variants = variants.withColumn(
            "position", explode(sequence("position", F.length("variant") + 1))
        )
        variants = variants.withColumn(
            "variant", overlay("variant", lit(""), "position", 1)
        )
    hot_key_buckets = min(get_shuffle_partitions(texts.sparkSession), _MAX_SALT_BUCKETS)
    num_buckets = when(
        F.length("variant") <= _HOT_KEY_LENGTH, hot_key_buckets
    ).otherwise(1)
    salt = (
        explode(sequence(lit(0), num_buckets - 1))
        if in_all_shares
        else pmod(F.hash("text"), num_buckets)
    )
    return variants.withColumn("share", salt).select(
        xxhash64("text"), xxhash64("variant", "share")
    )


def _build_segment_keys(texts: DataFrame, edits: int, slack: int) -> DataFrame:
    """Build keys for each segment, varying the string length and segment offset by up to ``slack``."""
    num_segments = edits + 1
    deltas = sequence(lit(-slack), lit(slack))

    def boundary(segment: Column) -> Column:
        return floor(col("length") * segment / num_segments).cast("int")

    segment = col("piece")
    content = substr(
        "text",
        boundary(segment) + col("shift") + 1,
        boundary(segment + 1) - boundary(segment),
    )
    return (
        texts.withColumn(
            "length", explode(transform(deltas, lambda delta: F.length("text") + delta))
        )
        .withColumn("piece", explode(sequence(lit(0), lit(edits))))
        .withColumn("shift", explode(deltas))
        .filter(boundary(segment) + col("shift") >= 0)
        .select(xxhash64("text"), xxhash64("length", "piece", content))
    )
