"""Read and write the access log as gzip CSV with 15 string fields, mapped by position.

In a log directory, each day is either a single file ``logYYYYMMDD.csv.gz`` with a header, or a
landed partition ``file_name=logYYYYMMDD.csv.gz`` of headerless part files. Gzip is not
splittable, so part files are needed to read a large day in parallel.
"""

import re
import uuid
from collections.abc import Container, Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import (
    col,
    get,
    lit,
    nullif,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    split,
    when,
)
from pyspark.sql.streaming import DataStreamReader

from footfall.functions.dates import LOG_FILE_SUFFIX
from footfall.operators.filters import with_pushdown_barrier
from footfall.sources.files import Folder, small_file_settings, empty_dataframe
from footfall.sources.schemas import ACCESS_LOG_SCHEMA, LOG_FIELDS, LOG_LINE_SCHEMA

ISSUE_KEY = ("file_name", "issued_at")

# Match up to the next comma, ignoring commas inside a leading quoted section.
_FIELD_PATTERN = '(?:"(?:[^"]++|"")*+"?+)?+[^,]*+'
# Only Spark's CSV reader can skip per-file headers. A separator that never occurs makes it read whole lines.
_RAW_LINE_OPTIONS = {"header": "true", "quote": "", "sep": f"\x1f{uuid.uuid4().hex}"}

_LANDED_PREFIX = "file_name="


def log_file_name(day: date, suffix: str = LOG_FILE_SUFFIX) -> str:
    """The name of a day's file, like ``log20160401.csv.gz``."""
    return f"log{day.isoformat().replace('-', '')}{suffix}"


def list_log_days(spark: SparkSession, log_dir: str) -> list[date]:
    """List the days that have a log file or a landed partition, including empty ones."""
    return sorted(set(_list_day_entries(spark, log_dir).values()))


def read_log_files(
    spark: SparkSession,
    log_dir: str,
    days: Container[date] | None = None,
    csv_options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Read ``file_name`` and the log fields for ``days`` (default: all), without opening other days' files.

    For files written by other tools, which may have multiline fields, pass ``csv_options`` to parse
    them with Spark's CSV reader. It must contain all reader options, including ``header``.
    """
    names = [
        name
        for name, day in _list_day_entries(spark, log_dir).items()
        if days is None or day in days
    ]
    file_paths = [
        f"{log_dir}/{name}" for name in names if not name.startswith(_LANDED_PREFIX)
    ]
    landed_dirs = [
        f"{log_dir}/{name}" for name in names if name.startswith(_LANDED_PREFIX)
    ]
    log_df = empty_dataframe(
        spark, ACCESS_LOG_SCHEMA if csv_options else "file_name string, line string"
    )
    _, *data_columns = log_df.columns
    with small_file_settings(spark):
        if file_paths:
            df = (
                spark.read.options(**csv_options).csv(file_paths, LOG_LINE_SCHEMA)
                if csv_options
                else read_daily_file_lines(spark.read, file_paths)
            )
            log_df = log_df.union(df.select("_metadata.file_name", *data_columns))
        if landed_dirs:
            reader = spark.read.options(**(csv_options or {}), basePath=log_dir)
            df = (
                reader.csv(landed_dirs, ACCESS_LOG_SCHEMA)
                if csv_options
                else read_part_lines(reader, landed_dirs)
            )
            # Partition discovery only adds this column if the directories contain a file.
            if "file_name" in df.columns:
                log_df = log_df.union(df.select("file_name", *data_columns))
    return log_df if csv_options else split_lines(log_df)


def read_daily_file_lines(
    reader: DataFrameReader | DataStreamReader, paths: str | list[str]
) -> DataFrame:
    """Read daily log files into a ``line`` column, skipping their headers."""
    return reader.options(**_RAW_LINE_OPTIONS).csv(paths, "line string")


def read_part_lines(
    reader: DataFrameReader | DataStreamReader,
    paths: str | list[str],
    *partition_columns: str,
) -> DataFrame:
    """Read landed part files into a ``line`` column, along with their partition columns."""
    return reader.schema(", ".join(["line string", *partition_columns])).text(
        paths, lineSep="\n"
    )


def split_lines(lines_df: DataFrame) -> DataFrame:
    """Replace ``line`` with the parsed log fields and drop empty lines.

    Empty and missing fields become null. Any extra fields are ignored without being parsed.
    """
    line, num_fields = col("line"), len(LOG_FIELDS)
    truncated_line = regexp_extract(
        line, f"^(?:{_FIELD_PATTERN},){{0,{num_fields - 1}}}+{_FIELD_PATTERN}", 0
    )
    quoted_fields = regexp_extract_all(
        truncated_line, lit(rf"({_FIELD_PATTERN})(?:,|\z)"), 1
    )
    fields = when(line.contains('"'), quoted_fields).otherwise(
        split(line, ",", num_fields + 1)
    )

    def parse_field(field: Column) -> Column:
        unquoted = replace(regexp_replace(field, r'^"|"\z', ""), lit('""'), lit('"'))
        return when(field.startswith('"'), nullif(unquoted, lit(""))).when(
            field != "", field
        )

    other_columns = [column for column in lines_df.columns if column != "line"]
    split_df = with_pushdown_barrier(
        lines_df.filter(line != "").select(*other_columns, fields.alias("fields")),
        "fields",
    )
    return split_df.select(
        *other_columns,
        *(
            parse_field(get("fields", i)).alias(name)
            for i, name in enumerate(LOG_FIELDS)
        ),
    )


def parse_issue_lines(lines_df: DataFrame) -> DataFrame:
    """Parse the numbered lines of reissued files into ``file_name``, ``issued_at`` and the log fields."""
    return split_lines(_filter_data_lines(lines_df).select(*ISSUE_KEY, "line"))


def write_parts(
    lines_df: DataFrame,
    output_dir: str,
    partition_by: Sequence[str],
    max_records_per_file: int = 0,
) -> None:
    """Write a text column as gzip part files, using dynamic partition overwrite.

    The text writer preserves raw lines byte for byte, whereas the CSV writer would quote them again.
    """
    writer = lines_df.write.mode("overwrite").options(
        partitionOverwriteMode="dynamic", maxRecordsPerFile=max_records_per_file
    )
    with small_file_settings(lines_df.sparkSession):
        writer.partitionBy(*partition_by).text(output_dir, compression="gzip")


def land_issues(lines_df: DataFrame, output_dir: str) -> None:
    """Write the data lines of reissued files as gzip CSV, partitioned by ``file_name`` and ``issued_at``."""
    write_parts(
        _filter_data_lines(lines_df)
        .select(*ISSUE_KEY, "line")
        .hint("rebalance", *ISSUE_KEY),
        output_dir,
        ISSUE_KEY,
    )


def read_issues(spark: SparkSession, issues_dir: str) -> DataFrame:
    """Read ``file_name``, ``issued_at`` and the log fields from files written by :func:`land_issues`."""
    partition_schema = "file_name string, issued_at timestamp_ntz"
    has_issues = any(
        name.startswith(_LANDED_PREFIX) for name in Folder(spark, issues_dir).names()
    )
    with small_file_settings(spark):
        lines_df = (
            read_part_lines(spark.read, issues_dir, partition_schema)
            if has_issues
            else empty_dataframe(spark, f"{partition_schema}, line string")
        )
    return split_lines(lines_df.select(*ISSUE_KEY, "line"))


def _filter_data_lines(lines_df: DataFrame) -> DataFrame:
    return lines_df.filter((col("line_no") != 1) & (col("line") != ""))


def _list_day_entries(spark: SparkSession, log_dir: str) -> dict[str, date]:
    day_by_name = {
        name: _parse_file_date(name.removeprefix(_LANDED_PREFIX))
        for name in Folder(spark, log_dir).names()
    }
    return {name: day for name, day in day_by_name.items() if day is not None}


def _parse_file_date(file_name: str) -> date | None:
    match = re.fullmatch(r"log([0-9]{8})\.csv\.gz", file_name)
    try:
        return date.fromisoformat(match[1]) if match else None
    except ValueError:
        return None
