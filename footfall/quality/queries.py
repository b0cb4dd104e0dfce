"""Predefined data quality queries over a directory of tables."""

from pyspark.sql import DataFrame, SparkSession

from footfall.dataset import Dataset
from footfall.plans.rollup import locate_hits, parse_requests, roll_up
from footfall.quality import log_audit
from footfall.sources.log_files import parse_issue_lines


def log_field_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each log field by month to reveal changes in the source format."""
    return log_audit.profile_fields(Dataset(spark, data_dir).log)


def daily_file_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the late, misdated and duplicate rows in each daily file."""
    return log_audit.audit_files(Dataset(spark, data_dir).log)


def misread_company_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find companies whose requests are misattributed because their CIK was logged without the ``.0`` suffix."""
    dataset = Dataset(spark, data_dir)
    return log_audit.find_misparsed_keys(dataset.log, dataset.companies)
