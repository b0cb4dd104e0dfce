"""Data quality checks for the raw log."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    length,
    lit,
    struct,
    trunc,
    when,
)

from footfall.functions.dates import days_late, file_day
from footfall.functions.fields import company_key, strip_leading_zeros
from footfall.operators.filters import drop_nulls
from footfall.plans.rollup import parse_requests
from footfall.sources.schemas import LOG_FIELDS


def profile_fields(log: DataFrame) -> DataFrame:
    """Profile each log field by month: null count, exact distinct count, maximum length and most frequent value.

    All fields are profiled in one scan. Values are pre-aggregated, so a constant field reduces to
    one row per month.
    """
    dated = drop_nulls(
        log.withColumn("month", trunc(file_day(col("file_name")), "month")), "month"
    )
    value_counts = (
        dated.unpivot("month", list(LOG_FIELDS), "field", "value")
        .groupBy("month", "field", "value")
        .count()
    )
    row_count = col("count")
    is_null = col("value").isNull()
    most_frequent = F.min(
        when(~is_null, struct((-row_count).alias("minus_rows"), "value"))
    )
    return value_counts.groupBy("month", "field").agg(
        F.sum(row_count).alias("log_rows"),
        F.sum(when(is_null, row_count).otherwise(0)).alias("null_rows"),
        count("value").alias("distinct_values"),
        F.max(length("value")).alias("max_length"),
        most_frequent["value"].alias("top_value"),
        coalesce(-most_frequent["minus_rows"], lit(0)).alias("top_rows"),
    )


def audit_files(log: DataFrame) -> DataFrame:
    """Count each daily file's rows, and how many lack a timestamp or are late, future-dated or duplicates.

    Among rows that match on all log fields, one from the earliest file date is treated as the original.
    """
    lateness = days_late(col("date"), col("requested_at"))
    timing_stats = (
        drop_nulls(parse_requests(log), "date")
        .select(col("date").alias("log_date"), lateness.alias("lateness"))
        .groupBy("log_date")
        .agg(
            count("*").alias("log_rows"),
            count_if(col("lateness").isNull()).alias("untimed_rows"),
            count_if(col("lateness") > 0).alias("late_rows"),
            count_if(col("lateness") < 0).alias("future_rows"),
        )
    )
    first_seen = log.groupBy(*LOG_FIELDS).agg(
        F.min(file_day(col("file_name"))).alias("log_date")
    )
    originals = first_seen.groupBy("log_date").agg(count("*").alias("originals"))
    duplicate_count = col("log_rows") - coalesce("originals", lit(0))
    return timing_stats.join(originals, "log_date", "left").select(
        *timing_stats.columns, duplicate_count.alias("repeated_rows")
    )


def find_misparsed_keys(log: DataFrame, companies: DataFrame) -> DataFrame:
    """Find known companies whose requests are attributed to the wrong CIK, with request counts.

    The rollup strips the last two characters from every logged CIK. A CIK logged without ``.0`` thus
    loses two digits, and its requests are attributed to ``counted_cik``, which may also be a real company.
    """
    raw_cik = col("cik")
    known_ciks = companies.select("cik").distinct()
    return (
        log.filter(raw_cik.rlike(r"^\d+\z"))
        .select(strip_leading_zeros(raw_cik), company_key(raw_cik, col("accession")))
        .toDF("cik", "counted_cik")
        .filter(col("cik") != col("counted_cik"))
        .groupBy("cik", "counted_cik")
        .agg(count("*").alias("requests"))
        .join(known_ciks, "cik", "left_semi")
        .join(
            known_ciks.toDF("counted_cik").withColumn("is_known", lit(True)),
            "counted_cik",
            "left",
        )
        .select(
            "cik",
            "counted_cik",
            "requests",
            col("is_known").isNotNull().alias("inflates_a_company"),
        )
    )
