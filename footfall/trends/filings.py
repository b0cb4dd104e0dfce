"""Decay of request volume per filing over time."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, datediff, when

from footfall.functions.fields import is_flag_set
from footfall.operators.filters import drop_nulls


def attention_decay(requests_df: DataFrame) -> DataFrame:
    """Return each filing's first request date, first-week request count, and days to reach half its requests.

    Self-identified crawlers are excluded.
    """
    daily_df = (
        drop_nulls(requests_df.filter(~is_flag_set("is_crawler")), "accession", "date")
        .groupBy("accession", "date")
        .count()
    )
    filing_window = Window.partitionBy("accession")
    cumulative_df = daily_df.withColumns(
        {
            "first_date": F.min("date").over(filing_window),
            "requests": F.sum("count").over(filing_window),
            "so_far": F.sum("count").over(filing_window.orderBy("date")),
        }
    )
    age_days = datediff("date", "first_date")
    return cumulative_df.groupBy("accession", "first_date", "requests").agg(
        F.sum(when(age_days < 7, col("count"))).alias("first_week_requests"),
        F.min(when(2 * col("so_far") >= col("requests"), age_days)).alias("half_days"),
        F.max(age_days).alias("last_age"),
    )
