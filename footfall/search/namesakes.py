"""Match CIKs with identical or similar names, whose traffic may belong to the same entity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, greatest, least, lit

from footfall.functions.names import name_core
from footfall.operators.components import connected_components
from footfall.operators.edit_distance import edit_distance_join
from footfall.operators.joins import salted_join
from footfall.plans.rollup import total_by
from footfall.scratch import materialize


def find_similar_name_pairs(companies: DataFrame, max_edits: int = 1) -> DataFrame:
    """Return company pairs whose names are within edit distance ``max_edits``, ignoring spaces and punctuation.

    Names are deduplicated before comparison. Matches are expanded to company pairs only when the
    result is written, using a salted join to distribute common names across several tasks.
    """
    company_names = _distinct_core_names(companies)
    names = materialize(company_names.select("core").distinct())
    name_pairs = edit_distance_join(names, names.toDF("other_core"), max_edits).filter(
        col("core") <= col("other_core")
    )
    other_names = company_names.toDF("other_cik", "other_core")
    pair_cols = ("cik", "other_cik")
    return (
        salted_join(
            materialize(company_names.join(name_pairs, "core")),
            other_names,
            ["other_core"],
            spread_by=["cik"],
        )
        .filter(col("cik") != col("other_cik"))
        .groupBy(least(*pair_cols).alias("cik_a"), greatest(*pair_cols).alias("cik_b"))
        .agg(F.min("distance").alias("distance"))
    )


def group_by_shared_names(companies: DataFrame, facts: DataFrame) -> DataFrame:
    """Assign each company to a family: its connected component in the graph of shared names."""
    company_names = _distinct_core_names(companies)
    # Link each company to the smallest CIK with the same name to avoid generating all pairs.
    min_ciks = company_names.groupBy("core").agg(F.min("cik").alias("b"))
    edges = (
        company_names.join(min_ciks, "core")
        .withColumnRenamed("cik", "a")
        .filter(col("a") != col("b"))
    )
    members = materialize(
        companies.select("cik")
        .distinct()
        .join(
            connected_components(edges).withColumnRenamed("node", "cik"), "cik", "left"
        )
        .join(total_by(facts, "cik"), "cik", "left")
        .select(
            "cik",
            coalesce("component", "cik").alias("component"),
            coalesce("total", lit(0)).alias("total"),
        )
    )
    family_stats = members.groupBy("component").agg(
        F.min("cik").alias("family_cik"),
        count("*").alias("members"),
        F.sum("total").alias("family_requests"),
    )
    return members.join(family_stats, "component").select(
        "cik", "family_cik", "members", "family_requests"
    )


def _distinct_core_names(companies: DataFrame) -> DataFrame:
    core_names = companies.select("cik", name_core(col("name")).alias("core"))
    return materialize(core_names.filter(col("core") != "").distinct())
