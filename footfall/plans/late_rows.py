"""Handle late-arriving rows by partitioning facts by request date instead of source file date."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, when

from footfall.functions.dates import days_late
from footfall.operators.blocks import AddressIndex
from footfall.plans.rollup import roll_up
from footfall.sources.fact_store import add_facts
from footfall.sources.partitioned import PartitionedTable

MAX_DAYS_LATE = 30


def redate_late_rows(
    requests: DataFrame, max_days_late: int = MAX_DAYS_LATE
) -> DataFrame:
    """Set ``date`` to the request date for late-arriving rows.

    Beyond ``max_days_late``, the timestamp is considered unreliable and the row keeps its file date.
    """
    is_late = days_late(col("date"), col("requested_at")).between(1, max_days_late)
    return requests.withColumn(
        "date", when(is_late, col("requested_at").cast("date")).otherwise(col("date"))
    )


def load_by_request_date(
    store: PartitionedTable,
    requests: DataFrame,
    index: AddressIndex,
    locations: DataFrame,
    load_id: str,
) -> None:
    """Add a batch's counts to the affected date partitions. Idempotent for a given ``load_id``."""
    add_facts(store, roll_up(redate_late_rows(requests), index, locations), load_id)
