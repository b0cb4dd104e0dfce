"""Store the log as a typed table partitioned by day, with a quarantine table for invalid rows."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, lit, struct, when
from pyspark.sql.types import StructType

from footfall.functions.dates import compact_date, file_day
from footfall.operators.filters import with_pushdown_barrier
from footfall.plans.rollup import parse_requests
from footfall.sources.files import ValidationResult
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.schemas import ACCESS_LOG_SCHEMA

_SCHEMA = (
    "log_date date, requested_at timestamp_ntz, ip string, cik string, accession string, document string, "
    "status bigint, bytes bigint, is_index boolean, is_crawler boolean"
)

# Maps each required column to the rejection reason used when it is null.
_REQUIRED_COLUMN_REASONS = {
    "date": "no_day",
    "ip": "no_visitor",
    "cik": "no_company",
    "requested_at": "no_request_time",
}


def typed_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    """Return the typed log table that :func:`write_typed_log` writes under ``base_dir``."""
    return PartitionedTable(
        spark, f"{base_dir}/table", _SCHEMA, partition_by="log_date", sort_by=("cik",)
    )


def quarantine_table(spark: SparkSession, base_dir: str) -> PartitionedTable:
    """Return the table of rejected rows and their rejection ``reason``.

    It is partitioned by the :func:`day_number` of the source file, or 0 if the file has no date.
    """
    return PartitionedTable(
        spark,
        f"{base_dir}/rejected",
        f"{ACCESS_LOG_SCHEMA}, reason string, day int",
        partition_by="day",
    )


def day_number(day: date) -> int:
    """Convert a date to a ``yyyymmdd`` integer."""
    return int(day.isoformat().replace("-", ""))


def validate_log(log: DataFrame) -> ValidationResult:
    """Split the log into valid typed rows and rejected raw rows, each tagged with its first failed check."""
    requests = with_pushdown_barrier(
        parse_requests(log.withColumn("raw", struct(*log.columns))),
        *_REQUIRED_COLUMN_REASONS,
    )
    reason = coalesce(
        *(
            when(col(column).isNull(), code)
            for column, code in _REQUIRED_COLUMN_REASONS.items()
        )
    )
    typed = (
        requests.filter(reason.isNull())
        .withColumnRenamed("date", "log_date")
        .to(StructType.fromDDL(_SCHEMA))
    )
    return ValidationResult(
        typed,
        requests.filter(reason.isNotNull()).select("raw.*", reason.alias("reason")),
    )


def write_typed_log(log: DataFrame, base_dir: str) -> DataFrame:
    """Overwrite ``base_dir/table`` and ``base_dir/rejected``, then read back and return the typed table."""
    result = validate_log(log)
    table = typed_table(log.sparkSession, base_dir)
    table.overwrite(result.accepted)
    day = coalesce(compact_date(file_day(col("file_name"))).cast("int"), lit(0))
    quarantine_table(log.sparkSession, base_dir).overwrite(
        result.rejected.withColumn("day", day)
    )
    return table.read()
