"""Identify investor leads: networks with repeated non-robot downloads of a company's filings."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_distinct, desc

from footfall.operators.ranking import top_per_group
from footfall.scratch import materialize
from footfall.visitors.reading import filter_downloads


def investor_leads(
    requests: DataFrame,
    robot_days: DataFrame,
    top_n: int = 20,
    min_days: int = 2,
    min_filings: int = 2,
) -> DataFrame:
    """Return each company's top leads: addresses that downloaded multiple filings on multiple days.

    Requests matching ``robot_days`` are excluded. ``companies_followed`` counts all companies
    for which the address is a lead, including those where it ranks outside ``top_n``.
    """
    downloads = filter_downloads(requests).select(
        "cik", "address", "geoname_id", "country_iso_code", "ip", "date", "accession"
    )
    leads = materialize(
        downloads.distinct()
        .join(robot_days, ["ip", "date"], "left_anti")
        .groupBy("cik", "address", "geoname_id", "country_iso_code")
        .agg(
            count_distinct("date").alias("days"),
            count_distinct("accession").alias("filings"),
            F.max("date").alias("last_date"),
        )
        .filter((col("days") >= min_days) & (col("filings") >= min_filings))
    )
    top_leads = top_per_group(
        leads,
        ["cik"],
        [desc("days"), desc("filings"), desc("last_date"), "address"],
        top_n,
    )
    company_counts = leads.groupBy("address").agg(
        count("*").alias("companies_followed")
    )
    return top_leads.join(company_counts, "address").select(
        "cik",
        "address",
        "rank",
        "days",
        "filings",
        "last_date",
        "geoname_id",
        "country_iso_code",
        "companies_followed",
    )
