"""Intermediate results, stored in the cluster's shared folder so that they survive executor loss."""

import re
import tempfile
from collections.abc import Iterator
from contextlib import contextmanager
from typing import Any, Self

from pyspark.sql import Column, DataFrame, SparkSession

from footfall.session import session_settings
from footfall.sources.files import TemporaryFolder, write_table

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_MATERIALIZE_SETTINGS = {
    # Shuffle files are no longer needed once the intermediate table is written.
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true",
    # Keep Arrow batches small: Python workers run outside the JVM heap, where executor memory is limited.
    "spark.sql.execution.arrow.maxBytesPerBatch": "8m",
}


def get_shared_folder(spark: SparkSession) -> str:
    """Return the folder set by ``spark.checkpoint.dir``, which must be accessible to all executors.

    The setting is optional only in local mode, which falls back to a temporary folder.
    """
    sc = spark.sparkContext
    folder = spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    if not folder:
        if not re.fullmatch(r"local(\[.*])?", sc.master):
            raise RuntimeError(
                f"set {SHARED_FOLDER_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="footfall-"))
        folder = sc.getCheckpointDir()
    return folder.rstrip("/")


def create_scratch_folder(spark: SparkSession, label: str) -> str:
    """Create a subfolder of the shared folder and return its path. It is deleted on application exit."""
    return TemporaryFolder(spark, get_shared_folder(spark), label).path


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch table and return a DataFrame that reads from it.

    This truncates the lineage, avoids rescanning the log for each consumer, and lets the planner
    choose join strategies from the table's actual size instead of an estimate. The table is retained
    until application exit so that lazy results can read it; otherwise use :class:`ScratchTables`.
    """
    return _write_intermediate(rows, create_scratch_folder(rows.sparkSession, "step"))


class ScratchTables:
    """Manage a job's intermediate tables, deleting them on release or when the ``with`` block exits.

    When not used as a context manager, unreleased tables remain until application exit.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, TemporaryFolder] = {}

    def __enter__(self) -> Self:
        return self

    def __exit__(self, *_: object) -> None:
        self.release(*self._folders)

    def keep(self, rows: DataFrame, replacing: DataFrame | None = None) -> DataFrame:
        """Materialize ``rows`` as a tracked table, then release ``replacing``, which ``rows`` may depend on."""
        folder = TemporaryFolder(
            rows.sparkSession, get_shared_folder(rows.sparkSession), "step"
        )
        try:
            table = _write_intermediate(rows, folder.path)
        except BaseException:
            folder.close()
            raise
        self._folders[table] = folder
        self.release(replacing)
        return table

    def release(self, *tables: DataFrame | None) -> None:
        """Delete tables returned by :meth:`keep`. Untracked tables are ignored."""
        for table in tables:
            if table in self._folders:
                self._folders.pop(table).close()


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block, so long-running jobs don't leak scratch tables."""
    with ScratchTables() as scratch:
        yield scratch.keep(rows)


def collect_scalar(rows: DataFrame, agg_expr: Column) -> Any:
    """Compute one aggregate over all rows and return it as a Python value."""
    return rows.agg(agg_expr).collect()[0][0]


def _write_intermediate(rows: DataFrame, folder: str) -> DataFrame:
    with session_settings(rows.sparkSession, _MATERIALIZE_SETTINGS):
        return write_table(rows, f"{folder}/rows")
