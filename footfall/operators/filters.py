"""Filters on columns that are expensive to compute."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, inline, struct


def with_pushdown_barrier(df: DataFrame, *columns: str) -> DataFrame:
    """Block predicate pushdown on ``columns`` so that downstream filters reuse their computed values.

    Spark pushes a filter below a projection by inlining the projected expression, so a parsed
    column would be re-parsed for every predicate on it. Filters on a generator's output can't be
    pushed below it, and this generator emits exactly one row per input row, leaving the data unchanged.
    """
    other_cols = [column for column in df.columns if column not in columns]
    return df.select(*other_cols, inline(array(struct(*columns)))).select(*df.columns)


def drop_nulls(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``."""
    return with_pushdown_barrier(df, *columns).dropna(subset=list(columns))
