"""The daily fact table that all reports read."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from footfall.sources.partitioned import PartitionedTable
from footfall.sources.schemas import FACT_KEY, FACTS_SCHEMA


def fact_store(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the fact table, partitioned by date and sorted by company for partition pruning and row group skipping."""
    return PartitionedTable(
        spark, path, FACTS_SCHEMA, partition_by="date", sort_by=("cik", "geoname_id")
    )


def add_facts(store: PartitionedTable, facts: DataFrame, load_id: str) -> None:
    """Upsert facts, summing counts for existing keys and inserting new ones. Idempotent per ``load_id``."""

    def merge_counts(existing: DataFrame, incoming: DataFrame) -> DataFrame:
        aggs = [
            F.sum("count").alias("count"),
            F.max("country_iso_code").alias("country_iso_code"),
        ]
        return existing.unionByName(incoming).groupBy(*FACT_KEY).agg(*aggs)

    store.merge(facts, merge_counts, load_id)
