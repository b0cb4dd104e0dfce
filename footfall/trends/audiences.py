"""Rolling unique visitor counts and cohort retention."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_min,
    col,
    collect_set,
    count,
    count_if,
    date_add,
    explode,
    inline,
    lead,
    least,
    lit,
    months_between,
    struct,
    trunc,
)

from footfall.operators.filters import drop_nulls


def count_rolling_visitors(
    requests_df: DataFrame, window_days: Sequence[int] = (1, 7, 28)
) -> DataFrame:
    """Compute exact distinct visitor counts over each trailing window, per country and active day.

    Each visit adds 1 on its date and subtracts 1 when it leaves the window or the visitor returns,
    whichever is first. A cumulative sum of these deltas avoids exploding each visit to one row per day.
    """
    next_visit = lead("date").over(
        Window.partitionBy("country_iso_code", "ip").orderBy("date")
    )
    visits_df = (
        requests_df.select("country_iso_code", "ip", "date")
        .distinct()
        .withColumn("next", next_visit)
    )
    entry_event = struct("date", lit(None).cast("int").alias("leaves"))
    exit_events = [
        struct(
            least("next", date_add("date", days)).alias("date"),
            lit(days).alias("leaves"),
        )
        for days in window_days
    ]
    entry_count = count_if(col("leaves").isNull())
    deltas_df = (
        visits_df.select("country_iso_code", inline(array(entry_event, *exit_events)))
        .groupBy("country_iso_code", "date")
        .agg(
            entry_count.alias("entries"),
            *(
                (entry_count - count_if(col("leaves") == days)).alias(
                    f"visitors_{days}"
                )
                for days in window_days
            ),
        )
    )
    cumulative_window = Window.partitionBy("country_iso_code").orderBy("date")
    running_totals = {
        f"visitors_{days}": F.sum(f"visitors_{days}").over(cumulative_window)
        for days in window_days
    }
    return (
        deltas_df.withColumns(running_totals).filter(col("entries") > 0).drop("entries")
    )


def retention(requests_df: DataFrame) -> DataFrame:
    """Compute monthly retention per company, with visitors grouped into cohorts by month of first request."""
    visitor_months_df = (
        drop_nulls(requests_df, "date", "ip", "cik")
        .groupBy("cik", "ip")
        .agg(collect_set(trunc("date", "month")).alias("months"))
        .select(
            "cik", array_min("months").alias("cohort"), explode("months").alias("month")
        )
    )
    months_after = months_between("month", "cohort").cast("int").alias("months_after")
    return (
        visitor_months_df.groupBy("cik", "cohort", "month")
        .agg(count("*").alias("visitors"))
        .select("cik", "cohort", months_after, "visitors")
        .withColumn(
            "cohort_size", F.max("visitors").over(Window.partitionBy("cik", "cohort"))
        )
        .withColumn("retention", col("visitors") / col("cohort_size"))
    )
