"""Footfall: Spark analytics of company filing access logs by visitor, company and location."""

__version__ = "0.1.0"
