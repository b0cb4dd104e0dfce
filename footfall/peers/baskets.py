"""Apriori-style frequent itemset mining over the companies that a visitor views on the same day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    size,
    sort_array,
)

from footfall.operators.filters import drop_nulls
from footfall.operators.joins import spread
from footfall.scratch import materialize, collect_scalar
from footfall.visitors.robots import DEFAULT_LIMITS, RobotLimits, detect_robot_days


def find_frequent_itemsets(
    requests: DataFrame, min_baskets: int = 5, limits: RobotLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the company pairs and triples found in at least ``min_baskets`` visitor-days, with their support.

    Robot days are excluded, so basket size is bounded by the company limit for human visitors.
    Identical baskets are expanded only once, and triples are generated only from frequent pairs.
    """

    def count_frequent(occurrences: DataFrame, *item_cols: str) -> DataFrame:
        counts = occurrences.groupBy(*item_cols).agg(F.sum("copies").alias("baskets"))
        return counts.filter(col("baskets") >= min_baskets)

    baskets = _build_distinct_baskets(requests, limits)
    basket_pairs = _explode_pairs(spread(baskets, "basket"), "cik_a", "cik_b")
    frequent_pairs = materialize(count_frequent(basket_pairs, "cik_a", "cik_b"))

    prefix_groups = (
        basket_pairs.join(frequent_pairs, ["cik_a", "cik_b"], "left_semi")
        .groupBy("basket", "copies", "cik_a")
        .agg(sort_array(collect_list("cik_b")).alias("members"))
    )
    suffix_pairs = frequent_pairs.select(
        col("cik_a").alias("cik_b"), col("cik_b").alias("cik_c")
    )
    basket_triples = _explode_pairs(prefix_groups, "cik_b", "cik_c").join(
        suffix_pairs, ["cik_b", "cik_c"], "left_semi"
    )
    itemsets = count_frequent(basket_triples, "cik_a", "cik_b", "cik_c").unionByName(
        frequent_pairs, allowMissingColumns=True
    )
    return itemsets.withColumn(
        "support", col("baskets") / lit(collect_scalar(baskets, F.sum("copies")))
    )


def _build_distinct_baskets(requests: DataFrame, limits: RobotLimits) -> DataFrame:
    """Return the distinct company sets (``members``) of human visitor-days, with a count (``copies``) and an ID."""
    visitor_day = ["ip", "date"]
    return materialize(
        drop_nulls(requests, *visitor_day, "cik")
        .select(*visitor_day, "cik")
        .distinct()
        .join(detect_robot_days(requests, limits), visitor_day, "left_anti")
        .groupBy(*visitor_day)
        .agg(sort_array(collect_list("cik")).alias("members"))
        .groupBy("members")
        .agg(count("*").alias("copies"))
        .withColumn("basket", monotonically_increasing_id())
    )


def _explode_pairs(df: DataFrame, first_col: str, second_col: str) -> DataFrame:
    """Explode each short, sorted ``members`` array into rows pairing every element with each later one."""
    later_members = F.slice("members", col("position") + 2, size("members"))
    return (
        df.select("*", posexplode("members").alias("position", first_col))
        .withColumn(second_col, explode(later_members))
        .drop("members", "position")
    )
