"""JSON records for the web page, which expects every field to be present."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import struct, to_json

_KEEP_NULLS_OPTIONS = {"ignoreNullFields": "false"}


def as_json(df: DataFrame) -> DataFrame:
    """Serialize each row to a JSON string in a single ``record`` column."""
    return df.select(to_json(struct("*"), _KEEP_NULLS_OPTIONS).alias("record"))


def write_json(df: DataFrame, folder: str) -> DataFrame:
    """Overwrite ``folder`` with JSON Lines records and return a DataFrame that reads from it."""
    df.write.mode("overwrite").options(**_KEEP_NULLS_OPTIONS).json(folder)
    return df.sparkSession.read.json(folder, df.schema, mode="FAILFAST")
