"""Aggregate log rows into facts: request counts per city, company and day."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from footfall.functions.addresses import unmask_ip
from footfall.functions.dates import to_epoch_seconds, file_day, request_time
from footfall.functions.fields import company_key, field_number, flag_value
from footfall.operators.blocks import AddressIndex
from footfall.operators.filters import drop_nulls
from footfall.operators.joins import broadcast_if_few_rows
from footfall.sources.schemas import FACT_COLUMNS, FACT_KEY, LOG_FIELDS


def parse_requests(log: DataFrame) -> DataFrame:
    """Parse the raw log fields into typed columns. No rows are dropped; unparseable values become null.

    ``date`` is the source file's date, never the row's own date field, which is used for
    ``requested_at``. ``ip`` is the visitor's IP as logged and ``address`` is its unmasked form.
    ``cik`` is the company key. Columns that aren't log fields pass through. With column pruning,
    Spark reads and computes only the columns needed downstream.
    """
    return log.select(
        *(column for column in log.columns if column not in LOG_FIELDS),
        file_day(col("file_name")).alias("date"),
        request_time(col("date"), col("time")).alias("requested_at"),
        "ip",
        unmask_ip(col("ip")).alias("address"),
        company_key(col("cik"), col("accession")).alias("cik"),
        "accession",
        col("extention").alias("document"),
        field_number(col("code")).alias("status"),
        field_number(col("size")).alias("bytes"),
        flag_value(col("idx")).alias("is_index"),
        flag_value(col("crawler")).alias("is_crawler"),
        flag_value(col("norefer")).alias("no_referrer"),
        flag_value(col("noagent")).alias("no_agent"),
        "browser",
    )


def filter_timed_requests(requests: DataFrame, *required: str) -> DataFrame:
    """Keep requests whose timestamp and ``required`` columns are non-null, adding the epoch time as ``second``."""
    return drop_nulls(requests, "requested_at", *required).withColumn(
        "second", to_epoch_seconds(col("requested_at"))
    )


def count_by_address(requests: DataFrame, extra_keys: Sequence[str] = ()) -> DataFrame:
    """Count requests per ``date``, ``address`` and ``cik``, ready for lookup in any geolocation database.

    ``extra_keys`` lists additional columns to group by.
    """
    keys = ["date", "address", "cik"]
    return drop_nulls(requests, *keys).groupBy(*keys, *extra_keys).count()


def locate_hits(
    requests: DataFrame, index: AddressIndex, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Geolocate requests into ``geoname_id``, ``cik``, ``date`` and ``count`` rows, possibly several per key.

    A broadcast index needs no shuffle. Otherwise, requests are pre-aggregated by address so that
    high-volume bots don't skew the shuffle for the lookup.
    """
    if index.is_broadcast:
        hits = drop_nulls(requests, "date", "cik").withColumn("count", lit(1))
    else:
        hits = count_by_address(requests, extra_keys)
    return index.keep_located(hits).select(*FACT_KEY, *extra_keys, "count")


def count_by_city(
    requests: DataFrame, index: AddressIndex, extra_keys: Sequence[str] = ()
) -> DataFrame:
    """Count requests per ``geoname_id``, ``cik`` and ``date``, including duplicates, errors and bot traffic."""
    return total_by(
        locate_hits(requests, index, extra_keys), *FACT_KEY, *extra_keys, name="count"
    )


def attach_country(df: DataFrame, locations: DataFrame) -> DataFrame:
    """Add each city's nullable ``country_iso_code``, dropping cities missing from ``locations``."""
    return df.join(
        broadcast_if_few_rows(locations.select("geoname_id", "country_iso_code")),
        "geoname_id",
    )


def roll_up(
    requests: DataFrame,
    index: AddressIndex,
    locations: DataFrame,
    extra_keys: Sequence[str] = (),
) -> DataFrame:
    """Aggregate requests into facts. Days are independent, so any set of days can be processed in one batch."""
    return attach_country(count_by_city(requests, index, extra_keys), locations).select(
        *FACT_COLUMNS, *extra_keys
    )


def get_counted_requests(
    requests: DataFrame, index: AddressIndex, locations: DataFrame
) -> DataFrame:
    """Return the individual requests that contribute to the facts, enriched with city and country."""
    return attach_country(
        index.keep_located(drop_nulls(requests, "date", "cik")), locations
    )


def total_by(facts: DataFrame, *keys: Column | str, name: str = "total") -> DataFrame:
    """Sum ``count`` grouped by ``keys``, which may be column names or expressions."""
    return facts.groupBy(*keys).agg(F.sum("count").alias(name))
