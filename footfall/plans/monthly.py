"""Maintain the aggregate table of monthly totals per company and country."""

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bit_count, bit_or, dayofmonth, trunc

from footfall.functions.numbers import bit_mask
from footfall.sources.partitioned import PartitionedTable

_SCHEMA = (
    "month date, cik string, country_iso_code string, total bigint, active_days int"
)


def monthly_table(spark: SparkSession, path: str) -> PartitionedTable:
    """Return the monthly totals table, partitioned by month."""
    return PartitionedTable(
        spark, path, _SCHEMA, partition_by="month", sort_by=("cik",)
    )


def monthly_totals(facts: DataFrame) -> DataFrame:
    """Compute ``total`` requests and the number of ``active_days`` per ``month``, company and country."""
    # A day-of-month bitmask counts distinct days without a second shuffle.
    day_bit = bit_mask(dayofmonth("date"))
    return facts.groupBy(
        trunc("date", "month").alias("month"), "cik", "country_iso_code"
    ).agg(
        F.sum("count").alias("total"), bit_count(bit_or(day_bit)).alias("active_days")
    )


def refresh_months(
    table: PartitionedTable, facts: DataFrame, changed_days: Iterable[date]
) -> None:
    """Recompute the month partitions containing ``changed_days`` from the current ``facts``.

    Changed groups are updated, new ones inserted and obsolete ones deleted. Other months are
    neither read from a fact store nor rewritten.
    """
    months = sorted({day.replace(day=1) for day in changed_days})
    table.replace(
        monthly_totals(facts.filter(trunc("date", "month").isin(months))), months
    )
