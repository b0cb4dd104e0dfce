"""Numeric column expressions shared across jobs."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import aggregate, call_function, col, lit, sqrt, struct


def to_exact_decimal(count: Column) -> Column:
    """Cast a count to decimal so that multiplication avoids long overflow and floating-point precision loss."""
    return count.cast("decimal(19, 0)")


def arg_max(column: str, by: str) -> Column:
    """Aggregate to the ``column`` value of the row with the largest ``by``, breaking ties by smallest value."""
    return F.min(struct(-col(by), column))[column]


def bit_mask(position: Column) -> Column:
    """Return a long with only the bit at ``position`` (0 to 63) set."""
    return call_function("shiftleft", lit(1).cast("long"), position.cast("int"))


def l2_norm(values: Column) -> Column:
    """Return the Euclidean norm of an array of doubles."""
    return sqrt(aggregate(values, lit(0.0), lambda acc, x: acc + x * x))
