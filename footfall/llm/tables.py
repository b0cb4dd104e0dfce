"""Read corpus tables, each stored as a Parquet file or directory named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

_BYTES_PER_CORE = 4 * 2**20


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from a corpus folder. The first column must be the table's ID."""
    return repartition_if_small(
        spark.read.parquet(f"{str(folder).rstrip('/')}/{name}.parquet")
    )


def repartition_if_small(df: DataFrame) -> DataFrame:
    """Repartition a small single-file table by its first column, since one row group would run as a single task."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        _estimated_bytes(df) < cores * _BYTES_PER_CORE and len(df.inputFiles()) == 1
    )
    return df.repartition(cores, df[0]) if is_small else df


def ensure_deterministic_order(df: DataFrame) -> DataFrame:
    """Make row order deterministic across task retries. Unshuffled data already is, so it is not sorted."""
    is_shuffled = re.search(
        r"\bExchange\b|RDD", df._jdf.queryExecution().executedPlan().toString()
    )
    return df.sortWithinPartitions(xxhash64(*df.columns)) if is_shuffled else df


def _estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate in bytes, which for file sources is the size on disk."""
    return int(str(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()))
