"""Streaming file sources for the access log, and filters for on-time and out-of-window rows."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, regexp_extract, when

from footfall.functions.dates import days_late, to_epoch_seconds, file_day, request_time
from footfall.operators.filters import with_pushdown_barrier
from footfall.sources.log_files import (
    read_daily_file_lines,
    read_part_lines,
    split_lines,
)
from footfall.sources.schemas import ACCESS_LOG_SCHEMA

# By default, Spark ignores files modified more than a week before the newest file it has read.
_MAX_FILE_AGE_OPTIONS = {"maxFileAge": "36500d"}


def stream_log_files(
    spark: SparkSession, log_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream a directory of gzip CSV logs (daily files or landed part files) in arrival order."""
    file_name = regexp_extract(
        "_metadata.file_path", r"[/=](log\d{8}\.csv\.gz)(?:/|$)", 1
    ).alias("file_name")
    source_options = {
        **_MAX_FILE_AGE_OPTIONS,
        "recursiveFileLookup": "true",
        "maxFilesPerTrigger": files_per_batch,
    }
    daily_lines_df = read_daily_file_lines(
        spark.readStream.options(**source_options, pathGlobFilter="log*.csv.gz"),
        log_dir,
    )
    part_lines_df = read_part_lines(
        spark.readStream.options(**source_options, pathGlobFilter="part-*"), log_dir
    )
    return split_lines(
        daily_lines_df.select(file_name, "line").union(
            part_lines_df.select(file_name, "line")
        )
    )


def stream_log_table(
    spark: SparkSession, table_dir: str, files_per_batch: int
) -> DataFrame:
    """Stream a directory of Parquet files containing ``file_name`` and the log fields."""
    return (
        spark.readStream.schema(ACCESS_LOG_SCHEMA)
        .options(**_MAX_FILE_AGE_OPTIONS, maxFilesPerTrigger=files_per_batch)
        .parquet(table_dir)
    )


def filter_on_time_rows(log_df: DataFrame) -> DataFrame:
    """Return requests made on their file's date or the day before, adding the epoch time as ``second``."""
    return _with_epoch_second(log_df).filter(col("second").isNotNull())


def filter_out_of_window_rows(log_df: DataFrame) -> DataFrame:
    """Return the rows excluded by :func:`filter_on_time_rows`, unchanged."""
    return _with_epoch_second(log_df).filter(col("second").isNull()).drop("second")


def _with_epoch_second(log_df: DataFrame) -> DataFrame:
    requested_at = request_time(col("date"), col("time"))
    is_on_time = days_late(file_day(col("file_name")), col("requested_at")).isin(0, 1)
    epoch_second = when(is_on_time, to_epoch_seconds(col("requested_at")))
    timestamped_df = log_df.withColumn("requested_at", requested_at).select(
        *log_df.columns, epoch_second.alias("second")
    )
    return with_pushdown_barrier(timestamped_df, "second")
