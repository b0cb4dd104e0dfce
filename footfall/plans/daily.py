"""Daily job that rolls up landed log files into the fact store."""

from collections.abc import Collection, Mapping
from datetime import date

from pyspark.sql import DataFrame

from footfall.operators.blocks import AddressIndex
from footfall.period import parse_date
from footfall.plans.rollup import parse_requests, roll_up
from footfall.sources.log_files import list_log_days, read_log_files
from footfall.sources.partitioned import PartitionedTable


def run_daily_rollup(
    store: PartitionedTable,
    log_folder: str,
    index: AddressIndex,
    locations: DataFrame,
    day: str | None = None,
    dialect: Mapping[str, str] | None = None,
) -> DataFrame:
    """Roll up one ``day`` (``yyyy-mm-dd``), or all days in the folder, and return their stored facts.

    A rerun overwrites only the partitions for the days it processes. Requesting a day with no log
    file raises an error, so that a late delivery can't wipe stored facts.
    """
    days = list_log_days(store.spark, log_folder)
    if day is not None:
        if parse_date(day) not in days:
            raise FileNotFoundError(f"{log_folder} holds no log for {day}")
        days = [parse_date(day)]
    roll_up_days(store, log_folder, index, locations, days, dialect)
    return store.read(days)


def roll_up_days(
    store: PartitionedTable,
    log_folder: str,
    index: AddressIndex,
    locations: DataFrame,
    days: Collection[date],
    dialect: Mapping[str, str] | None = None,
) -> None:
    """Roll up the log files for ``days`` and overwrite their fact partitions in one Spark job."""
    raw_logs = read_log_files(store.spark, log_folder, days, dialect)
    store.replace(roll_up(parse_requests(raw_logs), index, locations), days)
