"""Approximate distinct visitor counts using HyperLogLog and theta sketches."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    desc,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    least,
    lit,
    pmod,
    struct,
    theta_intersection,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union,
    theta_union_agg,
    trunc,
    xxhash64,
)

from footfall.operators.filters import drop_nulls
from footfall.operators.joins import spread
from footfall.scratch import materialize
from footfall.sources.partitioned import PartitionedTable

# Both sketch types use 2**14 entries, for a standard error of 0.8%. Low-cardinality sketches are much smaller.
_LOG_SKETCH_SIZE = 14
# To limit skew from popular companies, sketches are pre-aggregated in this many buckets before the final merge.
_MERGE_GROUPS = 64
_GRAINS = ("month", "quarter", "year")


def summary_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the date-partitioned table that stores the output of :func:`build_daily_summaries`."""
    schema = "cik string, date date, requests bigint, visitors binary"
    return PartitionedTable(spark, path, schema, partition_by="date", sort_by=("cik",))


def build_daily_summaries(requests: DataFrame) -> DataFrame:
    """Compute the ``requests`` count and a ``visitors`` HLL sketch (at most about 8 kB) per company and day."""
    # Hash the IP first, because the sketch ignores empty strings.
    sketch = hll_sketch_agg(xxhash64("ip"), _LOG_SKETCH_SIZE)
    valid_requests = drop_nulls(requests, "date", "ip", "cik")
    return valid_requests.groupBy("cik", "date").agg(
        count("*").alias("requests"), sketch.alias("visitors")
    )


def estimate_visitors_per_period(summaries: DataFrame) -> DataFrame:
    """Roll up daily summaries to exact requests and estimated visitors per company by month, quarter and year."""
    merge_aggs = [
        F.sum("requests").alias("requests"),
        hll_union_agg("visitors").alias("visitors"),
    ]
    periods = [
        struct(lit(grain), trunc("month", grain).alias("start")) for grain in _GRAINS
    ]
    return (
        summaries.groupBy("cik", trunc("date", "month").alias("month"))
        .agg(*merge_aggs)
        .select("*", inline(array(*periods)).alias("grain", "period_start"))
        .groupBy("cik", "grain", "period_start")
        .agg(*merge_aggs)
        .withColumn("visitors", least(hll_sketch_estimate("visitors"), "requests"))
    )


def estimate_audience_overlap(requests: DataFrame, companies: int = 100) -> DataFrame:
    """Estimate visitor union and intersection sizes for each pair of the most requested ``companies``.

    Only the top companies' sketches are paired, so the pairwise cost doesn't grow with the log size.
    """
    valid_requests = drop_nulls(requests, "ip", "cik")
    top_companies = (
        valid_requests.groupBy("cik")
        .count()
        .orderBy(desc("count"), "cik")
        .limit(companies)
    )
    top_ciks = sorted(row.cik for row in top_companies.collect())
    sketches = materialize(
        valid_requests.filter(col("cik").isin(top_ciks))
        .withColumn("visitor", xxhash64("ip"))
        .groupBy("cik", pmod("visitor", lit(_MERGE_GROUPS)))
        .agg(theta_sketch_agg("visitor", _LOG_SKETCH_SIZE).alias("sketch"))
        .groupBy("cik")
        .agg(theta_union_agg("sketch", _LOG_SKETCH_SIZE).alias("sketch"))
    )
    greater_ciks = F.filter(
        lit(top_ciks).cast("array<string>"), lambda cik: cik > col("cik_a")
    )
    union_size = theta_sketch_estimate(
        theta_union("sketch_a", "sketch_b", _LOG_SKETCH_SIZE)
    )
    intersection_size = theta_sketch_estimate(
        theta_intersection("sketch_a", "sketch_b")
    )
    return (
        spread(sketches.toDF("cik_a", "sketch_a"), "cik_a")
        .withColumn("cik_b", explode(greater_ciks))
        .join(sketches.toDF("cik_b", "sketch_b"), "cik_b")
        .select(
            "cik_a",
            "cik_b",
            union_size.alias("either_visitors"),
            intersection_size.alias("shared_visitors"),
        )
        .withColumn("shared_visitors", least("shared_visitors", "either_visitors"))
    )
