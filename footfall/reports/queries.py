"""Predefined report queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall import defaults
from footfall.dataset import Dataset
from footfall.period import Period
from footfall.plans.dimensions import get_display_names
from footfall.reports import company, release, sql_access, submissions
from footfall.scratch import create_scratch_folder
from footfall.sources.fact_store import fact_store
from footfall.sources.json_records import write_json
from footfall.sources.partitioned import PartitionedTable


def company_report(
    spark: SparkSession,
    data_dir: str,
    cik: str = defaults.COMPANY,
    start: str = "2016-10-01",
    end: str = "2016-10-31",
) -> DataFrame:
    """Return one company's name, totals per country and top 20 cities for a period."""
    dataset = Dataset(spark, data_dir, Period.parse(start, end))
    return company.build_company_report(
        _get_populated_store(dataset),
        dataset.companies,
        dataset.cities,
        cik,
        start,
        end,
    )


def country_totals(
    spark: SparkSession,
    data_dir: str,
    start: str = "2016-01-01",
    end: str = "2016-01-31",
) -> DataFrame:
    """Return each company's totals per country for a period."""
    period = Period.parse(start, end)
    return company.country_totals(
        _get_populated_store(Dataset(spark, data_dir, period)).read(period)
    )


def top_cities(
    spark: SparkSession,
    data_dir: str,
    cik: str = defaults.COMPANY,
    start: str = defaults.FIRST_DAY,
    end: str = defaults.LAST_DAY,
) -> DataFrame:
    """Return one company's top 20 cities for a period, with coordinates, computed directly from the log."""
    dataset = Dataset(spark, data_dir, Period.parse(start, end))
    return company.top_cities(dataset.hits.filter(col("cik") == cik), dataset.cities)


def top_cities_per_company(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.FIRST_DAY,
    end: str = defaults.LAST_DAY,
) -> DataFrame:
    """Return each company's top 20 cities for a period, with coordinates."""
    dataset = Dataset(spark, data_dir, Period.parse(start, end))
    return company.top_cities(dataset.hits, dataset.cities)


def sql_city_totals(
    spark: SparkSession,
    data_dir: str,
    cik: str = defaults.COMPANY,
    start: str = "2016-08-01",
    end: str = "2016-08-31",
) -> DataFrame:
    """Return one company's totals per city, using parameterised SQL over a view of the period's facts."""
    period = Period.parse(start, end)
    params = {"cik": cik, "start_date": period.start, "end_date": period.end}
    with sql_access.fact_view(Dataset(spark, data_dir, period).facts):
        return sql_access.run_statement(spark, sql_access.CITY_TOTALS_STATEMENT, params)


def export_reports_json(
    spark: SparkSession,
    data_dir: str,
    start: str = defaults.FIRST_DAY,
    end: str = defaults.LAST_DAY,
) -> DataFrame:
    """Write each company's report as a JSON record, then read back and return the records."""
    period = Period.parse(start, end)
    dataset = Dataset(spark, data_dir, period)
    records = company.build_report_records(
        dataset.hits, dataset.companies, dataset.cities, period
    )
    return write_json(records, create_scratch_folder(spark, "reports"))


def company_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the display name used in each company's report heading."""
    return get_display_names(Dataset(spark, data_dir).companies)


def company_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List every known or requested company, with its display name and request statistics."""
    dataset = Dataset(spark, data_dir)
    return company.build_company_directory(dataset.hits, dataset.companies)


def validate_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resolve each form submission to a company and period, quarantining invalid submissions."""
    dataset = Dataset(spark, data_dir)
    return submissions.validate_submissions(
        dataset.report_requests,
        dataset.companies,
        create_scratch_folder(spark, "quarantine"),
    )


def batch_country_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the totals per country for each valid form submission."""
    dataset = Dataset(spark, data_dir)
    return submissions.country_totals_by_submission(
        dataset.report_requests, dataset.hits
    )


def batch_top_city_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top 20 cities for each valid form submission."""
    dataset = Dataset(spark, data_dir)
    return submissions.top_cities_by_submission(
        dataset.report_requests, dataset.hits, dataset.cities
    )


def release_protected_totals(
    spark: SparkSession, data_dir: str, min_addresses: int = release.MIN_ADDRESSES
) -> DataFrame:
    """Write quarterly totals by location for external release, pooling or suppressing those with few IP addresses."""
    output_dir = create_scratch_folder(spark, "release")
    return release.publish_protected_totals(
        Dataset(spark, data_dir).counted, output_dir, min_addresses
    )


def _get_populated_store(dataset: Dataset) -> PartitionedTable:
    """Return the existing fact store if it covers all of the dataset's days; otherwise build a scratch store."""
    if set(dataset.stored_days).issuperset(dataset.days):
        return fact_store(dataset.spark, f"{dataset.folder}/facts")
    store = fact_store(dataset.spark, create_scratch_folder(dataset.spark, "facts"))
    store.replace(dataset.facts)
    return store
