"""Time bucketing and sessionization that scale to visitors with very many requests."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, explode, floor, sequence

SESSION_GAP_SECONDS = 1800


def with_time_buckets(df: DataFrame, width: int, overlap: int) -> DataFrame:
    """Assign each row, by its ``second``, to a time bucket (``stretch``) of ``width`` seconds.

    Rows in the first ``overlap`` seconds of a bucket are copied to the previous one with ``is_own`` set to
    false. A window over one bucket can therefore look ahead ``overlap`` seconds from each of its own rows.
    """
    own_bucket, first_bucket = (
        floor((col("second") - offset) / width) for offset in (0, overlap)
    )
    bucketed = df.withColumn("stretch", explode(sequence(first_bucket, own_bucket)))
    return bucketed.withColumn("is_own", col("stretch") == own_bucket)


def time_slot(gap_seconds: int) -> Column:
    """Bucket ``second`` into a ``slot`` as wide as the session gap, so that a slot never spans two sessions."""
    return floor(col("second") / gap_seconds).alias("slot")


def assign_session_ids(spans: DataFrame, gap_seconds: int) -> DataFrame:
    """Add a ``session`` number, per ``ip``, to spans that run from ``first_second`` to ``last_second``.

    Spans at most ``gap_seconds`` apart share a session. With one span per slot, the date range bounds
    a visitor's row count: at most 17,568 per year with half-hour slots.
    """
    window = Window.partitionBy("ip").orderBy("first_second", "last_second")
    previous_end = F.max("last_second").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    flagged = spans.withColumn(
        "after_pause", col("first_second") - previous_end > gap_seconds
    )
    return flagged.withColumn("session", count_if("after_pause").over(window)).drop(
        "after_pause"
    )
