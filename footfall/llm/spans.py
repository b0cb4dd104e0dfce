"""Utilities for half-open ``[start, stop)`` spans within documents."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    collect_list,
    concat,
    count_if,
    lit,
    sort_array,
    struct,
    zip_with,
)

# Estimated size of one span in an array, used when sizing a broadcast.
SPAN_BYTES = 32


def merge_spans(spans: DataFrame, *aggregates: Column) -> DataFrame:
    """Merge overlapping or adjacent spans per document ``key``, computing ``aggregates`` over each merged group.

    Rows are deduplicated first, so a heavily duplicated document doesn't cause partition skew.
    """
    window = Window.partitionBy("key").orderBy("start", "stop")
    prev_max_stop = F.max("stop").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans.distinct()
        .withColumn("follows_gap", col("start") > prev_max_stop)
        .withColumn("gaps_before", count_if("follows_gap").over(window))
        .groupBy("key", "gaps_before")
        .agg(F.min("start").alias("start"), F.max("stop").alias("stop"), *aggregates)
        .drop("gaps_before")
    )


def collect_spans() -> Column:
    """Return an aggregate expression that collects a document's spans into a sorted array."""
    return sort_array(collect_list(struct("start", "stop")))


def map_span_gaps(
    spans: Column, total_length: Column, func: Callable[[Column, Column], Column]
) -> Column:
    """Apply ``func(pos, length)`` to each gap before, between and after the sorted spans; ``pos`` is 1-based."""
    starts = concat(array(lit(0)), spans["stop"])
    stops = concat(spans["start"], array(total_length))
    return zip_with(starts, stops, lambda start, stop: func(start + 1, stop - start))
