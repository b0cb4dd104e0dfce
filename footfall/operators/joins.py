"""Join and shuffle tuning for cases where Spark's size estimates are misleading.

Adaptive query execution (AQE) sizes tasks by their input, so it misses stages with a small input and a
large output. It also only detects that a table is small after the log has been shuffled for the join.
"""

import math
from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    count,
    explode,
    least,
    lit,
    pmod,
    sequence,
    xxhash64,
)

from footfall.scratch import materialize, collect_scalar
from footfall.session import session_settings

MAX_BROADCAST_ROWS = 2_000_000
MAX_BROADCAST_BYTES = 32 * 2**20

_SALT_BUCKETS_PER_TASK = 4
# Each task builds a hash table of its nodes and probes it with streamed edges.
_LINKS_PER_TASK = 32_000_000
_NODES_PER_TASK = 1_000_000


def broadcast_if_few_rows(
    df: DataFrame, max_rows: int = MAX_BROADCAST_ROWS
) -> DataFrame:
    """Count a narrow lookup table and mark it for broadcast if it is small. Otherwise it is shuffled."""
    return broadcast(df) if df.count() <= max_rows else df


def broadcast_if_small_in_bytes(
    df: DataFrame, row_bytes: Column, max_bytes: int = MAX_BROADCAST_BYTES
) -> DataFrame:
    """Like :func:`broadcast_if_few_rows`, but sums ``row_bytes`` to support rows of any width."""
    total_bytes = collect_scalar(df, F.sum(row_bytes)) or 0
    return broadcast(df) if total_bytes <= max_bytes else df


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def spread(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition by ``keys`` across all shuffle partitions, using an explicit count so AQE won't coalesce them.

    The keys must differ from those of an immediately preceding aggregation, or Spark removes the
    repartition as redundant.
    """
    return df.repartition(get_shuffle_partitions(df.sparkSession), *keys)


def graph_shuffle_settings(
    nodes: DataFrame, edges: DataFrame, tasks: int
) -> AbstractContextManager[None]:
    """Return a context manager that sets the shuffle partition count for summing values along ``edges``.

    Uses ``tasks`` partitions, or more if they would be too large. Each partition emits a partial sum
    for every node its edges reach. Left to Spark, the partition count would grow with the node count,
    and the shuffle size with the product of the two.
    """
    num_partitions = max(
        tasks,
        math.ceil(edges.count() / _LINKS_PER_TASK),
        math.ceil(nodes.count() / _NODES_PER_TASK),
    )
    return session_settings(
        edges.sparkSession, {"spark.sql.shuffle.partitions": num_partitions}
    )


def join_to_edges(
    values: DataFrame, edges: DataFrame, start: str, end: str
) -> DataFrame:
    """Join node ``values`` to their outgoing edges on ``start``, using a hash join to avoid sorting the edges."""
    # Spark infers this filter for all but a plan's last iteration. Making it explicit lets all reuse one edge shuffle.
    valid_edges = edges.filter(col(start).isNotNull() & col(end).isNotNull())
    return values.hint("shuffle_hash").join(valid_edges, start)


def salted_join(
    left: DataFrame, right: DataFrame, on: Sequence[str], spread_by: Sequence[str]
) -> DataFrame:
    """Inner-join on ``on``, giving each join key salt buckets in proportion to its output row count.

    Each ``left`` row is assigned to one of its key's buckets by a hash of ``spread_by``, and ``right``
    rows are replicated to all of them. Both sides are scanned twice because they are counted first. The
    result keeps the ``salt`` column: grouping by it together with ``on`` needs no further shuffle.
    """
    counts = (
        left.groupBy(*on)
        .agg(count("*").alias("n_dealt"))
        .join(right.groupBy(*on).count(), list(on))
    )
    sizes = materialize(
        counts.withColumn("pairs", col("n_dealt").cast("double") * col("count"))
    )
    total_buckets = _SALT_BUCKETS_PER_TASK * get_shuffle_partitions(left.sparkSession)
    num_buckets = least(
        ceil(
            col("pairs") * total_buckets / (collect_scalar(sizes, F.sum("pairs")) or 1)
        ),
        "n_dealt",
    )
    # Safe to broadcast: fewer than ``total_buckets`` keys can need more than one bucket.
    hot_keys = broadcast(
        sizes.select(*on, num_buckets.alias("salts")).filter(col("salts") > 1)
    )

    def add_salt(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(hot_keys, list(on), "left")
            .fillna(1, ["salts"])
            .withColumn("salt", salt)
            .drop("salts")
        )

    salted_left = add_salt(left, pmod(xxhash64(*spread_by), "salts"))
    replicated_right = add_salt(right, explode(sequence(lit(0), col("salts") - 1)))
    # Size estimates ignore the replicated rows, so the hint keeps the planner from broadcasting them.
    return spread(salted_left, *on, "salt").join(
        replicated_right.hint("merge"), [*on, "salt"]
    )
