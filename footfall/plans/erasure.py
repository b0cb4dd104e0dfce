"""Erase a visitor's data from the typed log, quarantine and fact tables."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count_distinct, desc_nulls_last, lit

from footfall.functions.addresses import unmask_ip
from footfall.operators.blocks import AddressIndex
from footfall.operators.filters import drop_nulls
from footfall.plans.rollup import parse_requests, roll_up
from footfall.plans.typed_log import day_number, quarantine_table, typed_table
from footfall.sources.partitioned import PartitionedTable


def erase_visitor(
    visitor: str,
    typed_log_dir: str,
    store: PartitionedTable,
    index: AddressIndex,
    locations: DataFrame,
) -> None:
    """Update all three tables as if the log had never contained a row whose ``ip`` equals ``visitor``.

    Only the affected date partitions are rewritten. Their facts are recomputed first, from the other
    visitors' rows. The visitor's own rows identify the pending partitions until the last step,
    so an interrupted run is safe to retry. An unknown visitor is a no-op.
    """
    typed = typed_table(store.spark, typed_log_dir)
    quarantine = quarantine_table(store.spark, typed_log_dir)
    for table in (typed, quarantine, store):
        table.finish_pending()
    is_visitor = col("ip").eqNullSafe(visitor)
    visitor_rejects = quarantine.read().filter(is_visitor)
    typed_days = typed.partitions_of(typed.read().filter(is_visitor))
    affected_days = sorted(
        {
            *typed_days,
            *store.partitions_of(drop_nulls(parse_requests(visitor_rejects), "date")),
        }
    )

    def exclude_visitor(df: DataFrame) -> DataFrame:
        return df.filter(~is_visitor)

    address = unmask_ip(col("ip")).alias("address")
    valid = typed.read(affected_days).select(
        col("log_date").alias("date"), "ip", address, "cik"
    )
    rejected = parse_requests(
        quarantine.read(set(map(day_number, affected_days)))
    ).select(valid.columns)
    store.revise(
        affected_days,
        lambda _: roll_up(exclude_visitor(valid.union(rejected)), index, locations),
    )
    quarantine.revise(quarantine.partitions_of(visitor_rejects), exclude_visitor)
    typed.revise(typed_days, exclude_visitor)


def summarise_stores(typed_log_dir: str, store: PartitionedTable) -> DataFrame:
    """Union the facts, typed row counts per day and company, and quarantined row counts per day.

    The ``store`` column identifies each row's source table.
    """
    typed = (
        typed_table(store.spark, typed_log_dir)
        .read()
        .groupBy(col("log_date").alias("date"), "cik")
        .count()
    )
    quarantined = (
        parse_requests(quarantine_table(store.spark, typed_log_dir).read())
        .groupBy("date")
        .count()
    )
    summary = store.read().withColumn("store", lit("facts"))
    for name, counts in (("typed", typed), ("quarantine", quarantined)):
        summary = summary.unionByName(
            counts.withColumn("store", lit(name)), allowMissingColumns=True
        )
    return summary.select("store", "date", "cik", "geoname_id", "count")


def find_busiest_occasional_visitor(
    requests: DataFrame, counted_requests: DataFrame, max_days: int = 60
) -> str | None:
    """Return the visitor with the most counted requests among those active on at most ``max_days`` days.

    Ties are broken by ascending ``ip``.
    """
    active_days = (
        requests.filter(col("ip").isNotNull())
        .groupBy("ip")
        .agg(count_distinct("date").alias("days"))
    )
    occasional = active_days.filter(col("days") <= max_days).join(
        counted_requests.groupBy("ip").count(), "ip", "left"
    )
    busiest = occasional.orderBy(desc_nulls_last("count"), "ip").first()
    return busiest and busiest.ip
