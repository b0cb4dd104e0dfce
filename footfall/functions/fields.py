"""Parsers for the access log's string fields."""

from pyspark.sql import Column
from pyspark.sql.functions import col, left, length, lit, ltrim, substring_index, when

MAX_KEY_LENGTH = 7

# The log formats keys, numbers and flags as floats.
_FLOAT_SUFFIX = ".0"
_FLAG_ON = "1.0"
_FLAG_OFF = "0.0"


def strip_leading_zeros(text: Column) -> Column:
    """Strip leading zeros. An all-zero value becomes an empty string."""
    return ltrim(text, lit("0"))


def accession_filer(accession: Column) -> Column:
    """The key of whoever sent a filing: ``0000004242-16-000001`` gives ``4242``."""
    return strip_leading_zeros(substring_index(accession, "-", 1))


def company_key(cik: Column, accession: Column) -> Column:
    """Return the company key: ``cik`` without its last two characters, or the filer's CIK if that is too long."""
    key_length = length(cik) - len(_FLOAT_SUFFIX)
    return when(key_length > MAX_KEY_LENGTH, accession_filer(accession)).otherwise(
        left(cik, key_length)
    )


def field_number(field: Column) -> Column:
    """Parse 1 to 15 digits with an optional ``.0`` suffix as a long; return null for anything else."""
    return when(
        field.rlike(r"^\d{1,15}(?:\.0)?\z"), substring_index(field, ".", 1).cast("long")
    )


def flag_value(field: Column) -> Column:
    """Parse a boolean flag: true for ``1.0``, false for ``0.0`` and null for anything else."""
    return when(field.isin(_FLAG_ON, _FLAG_OFF), field == _FLAG_ON)


def is_flag_set(flag_col: str) -> Column:
    """Check whether a parsed flag column is true, treating null as false."""
    return col(flag_col).eqNullSafe(True)
