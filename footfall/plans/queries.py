"""Predefined load jobs over a directory of tables. Output tables are written to scratch directories."""

from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from footfall import defaults
from footfall.dataset import Dataset
from footfall.functions.dates import file_day
from footfall.operators.blocks import AddressIndex
from footfall.operators.filters import drop_nulls
from footfall.period import Period
from footfall.plans import dimensions, erasure, late_rows, monthly, rollup, typed_log
from footfall.scratch import materialize, create_scratch_folder
from footfall.sources.company_files import FACTS_PER_FILE, CompanyFiles
from footfall.sources.fact_store import fact_store
from footfall.sources.log_files import land_issues, read_issues


def scan_access_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land the corrected files as gzip CSV and parse them into the 15 log fields, tolerating malformed data."""
    landing_dir = create_scratch_folder(spark, "issues")
    land_issues(Dataset(spark, data_dir).reissued_lines, landing_dir)
    return read_issues(spark, landing_dir)


def load_ip_networks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write valid IP blocks as numeric ranges and quarantine invalid ones."""
    return dimensions.validate_blocks(Dataset(spark, data_dir).networks).publish(
        create_scratch_folder(spark, "blocks")
    )


def normalise_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the rollup input: each request's date, unmasked IP address and company, dropping rows with nulls."""
    columns = ["date", "address", "cik"]
    return drop_nulls(Dataset(spark, data_dir).requests.select(*columns), *columns)


def hits_by_address(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per day, IP address and company, before geolocation."""
    return rollup.count_by_address(Dataset(spark, data_dir).requests)


def hits_by_city(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests per city, company and day, including cities missing from the locations table."""
    dataset = Dataset(spark, data_dir)
    return rollup.count_by_city(dataset.requests, dataset.index)


def daily_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the facts from an existing log table in a single pass, without writing them."""
    return Dataset(spark, data_dir).facts


def typed_request_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the log as a typed table partitioned by day, and quarantine invalid rows."""
    return typed_log.write_typed_log(
        Dataset(spark, data_dir).log, create_scratch_folder(spark, "typed-log")
    )


def facts_by_request_date(
    spark: SparkSession, data_dir: str, loads: int = 3
) -> DataFrame:
    """Load the daily files in incremental batches, counting late-arriving rows under their request date."""
    dataset = Dataset(spark, data_dir)
    index = AddressIndex(dataset.networks, reused=True)
    store = fact_store(spark, create_scratch_folder(spark, "facts"))
    for first, last in _split_file_ranges(dataset.log, loads):
        requests = rollup.parse_requests(
            dataset.log.filter(col("file_name").between(first, last))
        )
        late_rows.load_by_request_date(
            store, requests, index, dataset.locations, load_id=f"{first} to {last}"
        )
    return store.read()


def erase_visitor(
    spark: SparkSession, data_dir: str, visitor: str | None = None
) -> DataFrame:
    """Write the typed log and facts, erase a visitor, and summarise the remaining data.

    ``visitor`` defaults to the occasional visitor with the most counted requests.
    """
    dataset = Dataset(spark, data_dir)
    scratch_dir = create_scratch_folder(spark, "erasure")
    store = fact_store(spark, f"{scratch_dir}/facts")
    store.replace(dataset.facts)
    typed_log.write_typed_log(dataset.log, scratch_dir)
    if visitor is None:
        visitor = erasure.find_busiest_occasional_visitor(
            dataset.requests, dataset.counted
        )
    if visitor is not None:
        erasure.erase_visitor(
            visitor, scratch_dir, store, dataset.index, dataset.locations
        )
    return erasure.summarise_stores(scratch_dir, store)


def cluster_facts_by_company(
    spark: SparkSession, data_dir: str, facts_per_file: int = FACTS_PER_FILE
) -> DataFrame:
    """Copy the stored facts into evenly sized files sorted by company, and return the file index."""
    store = fact_store(spark, create_scratch_folder(spark, "facts"))
    store.replace(Dataset(spark, data_dir).facts)
    return CompanyFiles(spark, create_scratch_folder(spark, "by-company")).rebuild(
        store.read(), facts_per_file
    )


def _split_file_ranges(log: DataFrame, num_batches: int) -> list[tuple[str, str]]:
    """Split the daily files into roughly equal batches and return each non-empty batch's first and last file name."""
    files = (
        log.select("file_name")
        .distinct()
        .withColumn("date", file_day(col("file_name")))
    )
    file_names = sorted(row.file_name for row in drop_nulls(files, "date").collect())
    boundaries = [
        len(file_names) * batch // num_batches for batch in range(num_batches + 1)
    ]
    return [
        (file_names[start], file_names[end - 1])
        for start, end in pairwise(boundaries)
        if start < end
    ]
