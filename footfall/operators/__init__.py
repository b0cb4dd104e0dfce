"""Distributed operators that Spark does not provide, built from joins, aggregations and window functions."""
