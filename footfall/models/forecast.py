"""Forecasts of daily request counts per country."""

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    datediff,
    explode,
    lit,
    sequence,
    try_divide,
    when,
)

from footfall.period import Period
from footfall.plans.rollup import total_by
from footfall.scratch import materialize
from footfall.sources.files import empty_dataframe

_RESULT_SCHEMA = "country_iso_code string, date date, actual bigint, forecast double"
_WEEKDAYS = range(7)


def forecast_country_requests(
    facts: DataFrame,
    period: Period,
    half_life_days: int = 56,
    prior_requests: int = 1000,
) -> DataFrame:
    """Return the daily ``forecast`` and ``actual`` requests per country, fitted on data before the period.

    The forecast is a level multiplied by a weekday factor. The level is an exponentially weighted
    mean with a half-life of ``half_life_days``. Weekday factors are smoothed towards the global
    weekly seasonality with a prior weight of ``prior_requests``, so low-traffic countries mostly
    follow the global pattern.
    """
    daily = materialize(
        total_by(facts.filter(col("date") <= period.end), "country_iso_code", "date")
    )
    history = daily.filter(col("date") < period.start)
    total = col("total")
    weekday_totals = array(
        *(
            F.sum(when(F.weekday("date") == day, total).otherwise(0))
            for day in _WEEKDAYS
        )
    )
    [(first_day, global_totals)] = history.agg(F.min("date"), weekday_totals).collect()
    if first_day is None or not period.days:
        return empty_dataframe(facts.sparkSession, _RESULT_SCHEMA)

    # Days without requests have no rows but count as zeros, so derive the denominators from the calendar.
    train_period = Period(first_day, period.start - timedelta(days=1))
    decay = 0.5 ** (1 / half_life_days)
    total_weight = (1 - decay**train_period.days) / (1 - decay)
    calendar_shares = [
        sum(day.weekday() == weekday for day in train_period) / train_period.days
        for weekday in _WEEKDAYS
    ]
    prior = [
        prior_requests * requests / sum(global_totals) for requests in global_totals
    ]

    weekday = F.weekday("date")
    request_share = (col("by_weekday")[weekday] + lit(prior)[weekday]) / (
        col("requests") + prior_requests
    )
    weekday_factor = coalesce(
        try_divide(request_share, lit(calendar_shares)[weekday]), lit(1.0)
    )
    forecasts = (
        history.groupBy("country_iso_code")
        .agg(
            (
                F.sum(
                    total * F.pow(lit(decay), datediff(lit(train_period.end), "date"))
                )
                / total_weight
            ).alias("level"),
            weekday_totals.alias("by_weekday"),
            F.sum(total).alias("requests"),
        )
        .withColumn("date", explode(sequence(lit(period.start), lit(period.end))))
        .select(
            "country_iso_code",
            "date",
            (col("level") * weekday_factor).alias("forecast"),
        )
    )
    join_condition = col("country_iso_code").eqNullSafe(col("country")) & (
        col("date") == col("day")
    )
    return forecasts.join(
        daily.toDF("country", "day", "total"), join_condition, "left"
    ).select(
        "country_iso_code", "date", coalesce(total, lit(0)).alias("actual"), "forecast"
    )
