"""Robot detection based on each visitor's daily activity."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, floor, grouping, lit, when

from footfall.functions.dates import to_epoch_seconds
from footfall.functions.fields import is_flag_set
from footfall.operators.filters import drop_nulls


@dataclass(frozen=True)
class RobotLimits:
    """Daily activity thresholds above which a visitor is classified as a robot."""

    requests: int = 500
    companies: int = 50
    peak_minute: int = 25

    def is_robot(self) -> Column:
        """Return a predicate for :func:`aggregate_visitor_days` rows that have the crawler flag or exceed a limit."""
        return (
            col("declared")
            | (col("requests") > self.requests)
            | (col("companies") > self.companies)
            | (col("peak_minute") > self.peak_minute)
        )


DEFAULT_LIMITS = RobotLimits()


def aggregate_visitor_days(requests: DataFrame, **conditions: Column) -> DataFrame:
    """Aggregate activity per ``ip`` and date, using grouping sets to count by company and by minute in one scan.

    Columns: ``requests``, ``companies``, ``peak_minute``, ``declared`` (crawler flag), ``minutes``
    with at least one request, and a count of matching requests for each entry in ``conditions``.
    """
    day_keys = ["ip", "date"]
    valid_requests = drop_nulls(requests, *day_keys).withColumn(
        "minute", floor(to_epoch_seconds(col("requested_at")) / 60)
    )
    counts = valid_requests.groupingSets(
        [[*day_keys, "cik"], [*day_keys, "minute"]], *day_keys, "cik", "minute"
    ).agg(
        (grouping("cik") == 0).alias("by_company"),
        count("*").alias("requests"),
        F.max(is_flag_set("is_crawler")).alias("declared"),
        *(count_if(condition).alias(name) for name, condition in conditions.items()),
    )

    def sum_company_counts(name: str) -> Column:
        return F.sum(when(col("by_company"), col(name))).alias(name)

    return counts.groupBy(*day_keys).agg(
        sum_company_counts("requests"),
        count("cik").alias("companies"),
        F.max(when(col("minute").isNotNull(), col("requests")).otherwise(0)).alias(
            "peak_minute"
        ),
        F.max("declared").alias("declared"),
        count("minute").alias("minutes"),
        *(sum_company_counts(name) for name in conditions),
    )


def detect_robot_days(
    requests: DataFrame, limits: RobotLimits = DEFAULT_LIMITS
) -> DataFrame:
    """Return the visitor-days classified as robot traffic, with the metrics used to classify them."""
    return aggregate_visitor_days(requests).filter(limits.is_robot()).drop("minutes")


def human_country_totals(requests: DataFrame, robot_days: DataFrame) -> DataFrame:
    """Count requests per company and country, split into robot and human traffic using ``robot_days``."""
    is_robot = col("is_robot").isNotNull()
    visitor_totals = (
        requests.groupBy("ip", "date", "cik", "country_iso_code")
        .count()
        .join(
            robot_days.select("ip", "date", lit(True).alias("is_robot")),
            ["ip", "date"],
            "left",
        )
        .groupBy("cik", "country_iso_code", "ip")
        .agg(
            F.sum("count").alias("total"),
            F.sum(when(is_robot, 0).otherwise(col("count"))).alias("human"),
        )
    )
    return visitor_totals.groupBy("cik", "country_iso_code").agg(
        F.sum("total").alias("total"),
        F.sum(col("total") - col("human")).alias("robot_requests"),
        F.sum("human").alias("human_requests"),
        count_if(col("human") > 0).alias("human_visitors"),
    )
