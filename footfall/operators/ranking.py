"""Ranking that avoids shuffling a large group into a single partition."""

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, row_number, spark_partition_id

from footfall.scratch import materialize


def top_per_group(
    df: DataFrame, group_by: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top ``k`` rows of each group, with a 1-based ``rank`` column.

    Spark plans this pattern as a window group limit on both sides of the shuffle. Each task therefore
    emits at most ``k`` rows per group, and a skewed group is never shuffled in full to one partition.
    """
    rank = row_number().over(Window.partitionBy(*group_by).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_global_rank(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Add each row's ``rank`` across the whole table; tied rows get the same rank.

    Rows are range-partitioned and ranked within each partition. Each partition's ranks are then
    offset by the row count of the preceding partitions.
    """
    partitioned = materialize(
        df.repartitionByRange(*order_by).withColumn("range", spark_partition_id())
    )
    sizes = dict(partitioned.groupBy("range").count().collect())
    offsets = list(
        accumulate(
            (
                sizes.get(partition_id, 0)
                for partition_id in range(max(sizes, default=0))
            ),
            initial=0,
        )
    )
    offset = lit(offsets).cast("array<bigint>")[col("range")]
    return partitioned.withColumn(
        "rank", offset + F.rank().over(Window.partitionBy("range").orderBy(*order_by))
    ).drop("range")
