"""Company request trends: weekly series, spikes, quarterly growth and streaks."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    avg,
    coalesce,
    col,
    count,
    date_sub,
    datediff,
    desc,
    expr,
    lag,
    lead,
    lit,
    posexplode,
    row_number,
    sequence,
    sqrt,
    trunc,
    try_divide,
    unix_date,
    when,
)

from footfall.functions.numbers import to_exact_decimal, arg_max
from footfall.operators.ranking import top_per_group
from footfall.plans.rollup import total_by
from footfall.scratch import materialize, collect_scalar

_WEEK_DAYS = 7


def weekly_trend(facts_df: DataFrame) -> DataFrame:
    """Return gap-filled weekly request counts per company, with change, moving average and running total."""
    week_window = Window.partitionBy("cik").orderBy("week")
    active_weeks_df = total_by(facts_df, "cik", trunc("date", "week").alias("week"))
    # Fill gaps by expanding each active week to cover the inactive weeks before the next active one.
    last_covered = coalesce(
        date_sub(lead("week").over(week_window), _WEEK_DAYS), "week"
    )
    covered_weeks = sequence(
        "week", "last_covered", expr(f"INTERVAL {_WEEK_DAYS} DAYS")
    )
    weekly_df = (
        active_weeks_df.withColumn("last_covered", last_covered)
        .select("cik", "total", posexplode(covered_weeks).alias("weeks_since", "week"))
        .withColumn(
            "requests", when(col("weeks_since") == 0, col("total")).otherwise(0)
        )
    )
    return weekly_df.select(
        "cik",
        "week",
        "requests",
        (col("requests") - lag("requests").over(week_window)).alias("change"),
        avg("requests").over(week_window.rowsBetween(-3, 0)).alias("average_4"),
        F.sum("requests")
        .over(week_window.rowsBetween(Window.unboundedPreceding, 0))
        .alias("running_total"),
    )


def detect_spikes(
    facts_df: DataFrame,
    baseline_days: int = 28,
    min_requests: int = 10,
    z_threshold: int = 3,
) -> DataFrame:
    """Return the days when a company's requests spiked above its baseline, with each day's top city.

    The baseline covers the preceding ``baseline_days``, counting inactive days as zero. Days too
    close to the start of the data to have a full baseline are excluded.
    """
    daily_df = materialize(
        facts_df.groupBy("cik", "date").agg(
            F.sum("count").alias("requests"),
            arg_max("geoname_id", by="count").alias("top_geoname_id"),
        )
    )
    first_day = lit(collect_scalar(daily_df, F.min("date")))
    requests = col("requests")
    total = col("total")
    baseline_window = (
        Window.partitionBy("cik")
        .orderBy(unix_date("date"))
        .rangeBetween(-baseline_days, -1)
    )
    baseline_sums = {
        "total": F.sum(requests),
        "squares": F.sum(to_exact_decimal(requests) * requests),
    }
    # For n baseline days, these are n * (requests - mean) and n^2 * variance.
    scaled_deviation = to_exact_decimal(requests * baseline_days - total)
    scaled_variance = col("squares") * baseline_days - to_exact_decimal(total) * total
    return (
        daily_df.withColumns(
            {
                name: coalesce(agg.over(baseline_window), lit(0))
                for name, agg in baseline_sums.items()
            }
        )
        .filter(datediff("date", first_day) >= baseline_days)
        .filter(
            (requests >= min_requests)
            & (scaled_deviation > 0)
            & (scaled_deviation * scaled_deviation > scaled_variance * z_threshold**2)
        )
        .select(
            "cik",
            "date",
            "requests",
            (total / baseline_days).alias("baseline_mean"),
            (sqrt(scaled_variance) / baseline_days).alias("baseline_sd"),
            "top_geoname_id",
        )
    )


def rising_cities(facts_df: DataFrame, top_n: int = 5) -> DataFrame:
    """Return the cities with the largest quarter-over-quarter request increase, per company and quarter."""
    totals_df = materialize(
        total_by(
            facts_df, "cik", "geoname_id", trunc("date", "quarter").alias("quarter")
        )
    )
    first_quarter = lit(collect_scalar(totals_df, F.min("quarter")))
    quarter_window = Window.partitionBy("cik", "geoname_id").orderBy("quarter")
    is_consecutive = lag("quarter").over(quarter_window) == add_months("quarter", -3)
    gains_df = (
        totals_df.withColumn(
            "previous",
            when(is_consecutive, lag("total").over(quarter_window)).otherwise(0),
        )
        .withColumn("gain", col("total") - col("previous"))
        .filter((col("quarter") > first_quarter) & (col("gain") > 0))
    )
    top_cities_df = top_per_group(
        gains_df, ["cik", "quarter"], [desc("gain"), "geoname_id"], top_n
    )
    growth = try_divide("gain", "previous").alias("growth")
    return top_cities_df.select(
        "cik", "quarter", "geoname_id", "rank", "total", "previous", "gain", growth
    )


def find_streaks(facts_df: DataFrame, min_weeks: int = 4) -> DataFrame:
    """Find streaks of at least ``min_weeks`` consecutive weeks in which a city requested a company."""
    key_columns = ["cik", "geoname_id"]
    # Gaps and islands: a week's date minus its row number (in weeks) is constant within a streak.
    streak_id = date_sub(
        "week",
        row_number().over(Window.partitionBy(*key_columns).orderBy("week"))
        * _WEEK_DAYS,
    )
    return (
        total_by(facts_df, *key_columns, trunc("date", "week").alias("week"))
        .withColumn("run", streak_id)
        .groupBy(*key_columns, "run")
        .agg(
            F.min("week").alias("first_week"),
            F.max("week").alias("last_week"),
            count("*").cast("int").alias("weeks"),
            F.sum("total").alias("requests"),
        )
        .filter(col("weeks") >= min_weeks)
        .drop("run")
    )
