"""Validate report form submissions and compute their reports in a single batch."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    ceil,
    col,
    collect_list,
    element_at,
    get,
    lit,
    log2,
    sequence,
    size,
    sort_array,
    struct,
    when,
)

from footfall.functions.dates import period_label, strict_date
from footfall.functions.numbers import bit_mask
from footfall.operators.filters import with_pushdown_barrier
from footfall.operators.joins import salted_join
from footfall.plans.dimensions import get_display_names
from footfall.plans.rollup import total_by
from footfall.reports.company import rank_top_cities, with_coordinates
from footfall.scratch import materialize
from footfall.sources.files import write_table

OK = "ok"

_REPORT_KEY = ["cik", "start_date", "end_date"]


def resolve_submissions(submissions: DataFrame) -> DataFrame:
    """Return each submission's CIK as entered, parsed dates, raw ``form`` and validation ``status``.

    The status is ``no_company``, ``bad_date``, ``reversed`` or, for a valid submission, ``ok``.
    """
    is_cik_search = col("search_method") == "cik"
    resolved = submissions.select(
        "request_id",
        when(is_cik_search, col("keyword"))
        .otherwise(col("company_selector"))
        .alias("cik"),
        strict_date(col("start_date")).alias("start_date"),
        strict_date(col("end_date")).alias("end_date"),
        struct(*submissions.columns).alias("form"),
    )
    cik, start, end = (col(column) for column in _REPORT_KEY)
    status = (
        when(cik.isNull() | (cik == ""), "no_company")
        .when(start.isNull() | end.isNull(), "bad_date")
        .when(start > end, "reversed")
        .otherwise(OK)
    )
    return resolved.withColumn("status", status)


def validate_submissions(
    submissions: DataFrame, companies: DataFrame, quarantine_path: str
) -> DataFrame:
    """Return all resolved submissions with company names and period labels. Invalid ones are also quarantined."""
    resolved = resolve_submissions(submissions)
    is_ok = col("status") == OK
    write_table(resolved.filter(~is_ok).select("form.*", "status"), quarantine_path)
    period = when(is_ok, period_label(col("start_date"), col("end_date")))
    enriched = resolved.join(get_display_names(companies), "cik", "left")
    return enriched.select(
        "request_id", *_REPORT_KEY, "status", "company_name", period.alias("period")
    )


def country_totals_by_submission(submissions: DataFrame, facts: DataFrame) -> DataFrame:
    """Compute the totals per country for each valid submission's company and period."""
    valid_submissions = resolve_submissions(submissions).filter(col("status") == OK)
    totals = _period_totals(valid_submissions, facts, "country_iso_code")
    return valid_submissions.join(totals, _REPORT_KEY).select(
        "request_id", "cik", "country_iso_code", "total"
    )


def top_cities_by_submission(
    submissions: DataFrame, facts: DataFrame, cities: DataFrame
) -> DataFrame:
    """Return the top cities for each valid submission, with coordinates."""
    valid_submissions = resolve_submissions(submissions).filter(col("status") == OK)
    ranked = with_coordinates(
        rank_top_cities(
            _period_totals(valid_submissions, facts, "geoname_id"), _REPORT_KEY
        ),
        cities,
    )
    results = valid_submissions.join(ranked, _REPORT_KEY).withColumnRenamed(
        "lng", "lon"
    )
    return results.select(
        "request_id", "geoname_id", "rank", "total", "city", "lat", "lon"
    )


def _period_totals(
    valid_submissions: DataFrame, facts: DataFrame, geo_key: str
) -> DataFrame:
    """Compute the ``total`` per ``geo_key`` for each distinct requested company and period.

    Popular companies have both the most submissions and the most facts, so a direct join would be
    heavily skewed. Instead, submissions are deduplicated by report key, and each location's facts are
    collapsed into one row of running totals, so a date range needs only a lookup at each end.
    A salted join then spreads a company's locations across tasks in proportion to its share of the work.
    """
    report_keys = materialize(valid_submissions.select(*_REPORT_KEY).distinct())
    daily = total_by(
        facts.join(report_keys.select("cik").distinct(), "cik", "left_semi"),
        "cik",
        geo_key,
        "date",
    )
    cumulative = daily.withColumn(
        "total", F.sum("total").over(Window.partitionBy("cik", geo_key).orderBy("date"))
    )
    entries = sort_array(collect_list(struct("date", "total")))
    series = materialize(
        cumulative.groupBy("cik", geo_key).agg(
            entries["date"].alias("dates"), entries["total"].alias("totals")
        )
    )
    start = col("start_date")
    end = col("end_date")
    total = _look_up_running_total(lambda day: day <= end) - _look_up_running_total(
        lambda day: day < start
    )
    totals = (
        salted_join(series, report_keys, ["cik"], spread_by=[geo_key])
        .filter((element_at("dates", 1) <= end) & (start <= element_at("dates", -1)))
        .select(*_REPORT_KEY, geo_key, total.alias("total"))
    )
    return with_pushdown_barrier(totals, "total").filter(col("total") > 0)


def _look_up_running_total(predicate: Callable[[Column], Column]) -> Column:
    """Binary search the sorted ``dates`` for the last match of ``predicate`` and return its ``totals`` value, or 0."""

    def search_step(position: Column, bit: Column) -> Column:
        candidate = position + bit_mask(bit).cast("int")
        return when(predicate(get("dates", candidate - 1)), candidate).otherwise(
            position
        )

    match_count = aggregate(
        sequence(ceil(log2(size("dates"))), lit(0), lit(-1)), lit(0), search_step
    )
    return (
        when(predicate(element_at("dates", -1)), element_at("totals", -1))
        .when(predicate(element_at("dates", 1)), element_at("totals", match_count))
        .otherwise(0)
    )
