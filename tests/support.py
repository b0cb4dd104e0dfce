"""Helpers for building small inputs and comparing results."""

import os
from collections.abc import Iterable
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from footfall.sources.schemas import LOG_FIELDS
from tests.awkward import arrow_table

HEADER = ",".join(LOG_FIELDS)


def get_sample_folder(scale: str) -> str:
    """Return the folder of sample tables for a scale factor, such as ``sf0.01``."""
    if "TEST_DATA_DIR" not in os.environ:
        raise RuntimeError(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1"
        )
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale)


def run_sql(folder: str, statement: str) -> pa.Table:
    """Run a SQL statement in DuckDB, with each Parquet table in ``folder`` registered as a view."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.execute(
                f"CREATE VIEW {path.stem} AS SELECT * FROM read_parquet('{files}')"
            )
        return connection.sql(statement).to_arrow_table()


def collect_sorted_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the rows as tuples, sorted in ascending order with nulls first."""
    rows = [tuple(row) for row in df.select(*(columns or df.columns)).collect()]
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def get_physical_plan(df: DataFrame) -> str:
    """Return the physical plan as ``explain`` prints it."""
    return df._jdf.queryExecution().executedPlan().toString()


def assert_same_rows(actual: pa.Table, expected: pa.Table) -> None:
    """Assert that columns and rows match, ignoring row order and comparing floats within a tolerance."""
    assert actual.column_names == expected.column_names
    assert (
        actual.num_rows == expected.num_rows
    ), f"{actual.num_rows} rows instead of {expected.num_rows}"
    scalar_fields = [
        field for field in expected.schema if not pa.types.is_nested(field.type)
    ]
    sort_keys = [
        (field.name, "ascending")
        for field in sorted(
            scalar_fields, key=lambda field: pa.types.is_floating(field.type)
        )
    ]
    actual, expected = actual.sort_by(sort_keys), expected.sort_by(sort_keys)
    for field in expected.schema:
        actual_col = actual[field.name]
        expected_col = expected[field.name]
        assert (
            pa.types.is_nested(field.type) or actual_col.type == field.type
        ), f"{field.name} is {actual_col.type}"
        if pa.types.is_floating(field.type):
            assert actual_col.is_null().equals(
                expected_col.is_null()
            ), f"{field.name} has other nulls"
            np.testing.assert_allclose(
                actual_col.to_numpy(),
                expected_col.to_numpy(),
                rtol=1e-9,
                atol=1e-12,
                err_msg=field.name,
            )
        elif not actual_col.equals(expected_col):
            for row_index, (actual_value, expected_value) in enumerate(
                zip(actual_col.to_pylist(), expected_col.to_pylist(), strict=True)
            ):
                assert (
                    actual_value == expected_value
                ), f"{field.name} in {actual.slice(row_index, 1).to_pylist()} is not {expected_value!r}"


def table(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    """Create a small DataFrame via Arrow, so its data lives in the JVM and reading it starts no Python workers."""
    return spark.createDataFrame(arrow_table(rows, schema), schema)


def request(day: str = "2016-03-01", **fields: str | None) -> tuple:
    """Build an access log row from the log file for ``day``, with ``fields`` overriding the defaults."""
    default_line = f"10.1.2.abc,{day},12:00:00,0.0,42.0,0000000042-16-000001,a.htm,200.0,10.0,0.0,0.0,0.0,0.0,0.0,win"
    values = dict(zip(LOG_FIELDS, default_line.split(","), strict=True)) | fields
    return (f"log{day.replace('-', '')}.csv.gz", *values.values())


def to_csv_line(row: tuple) -> str:
    """Format a row from :func:`request` as a CSV line of a daily log file."""
    return ",".join(value or "" for value in row[1:])
