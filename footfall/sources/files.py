"""Helpers for folders and plain Parquet tables on any Hadoop file system."""

import uuid
from contextlib import AbstractContextManager
from dataclasses import dataclass

from py4j.java_gateway import JavaObject
from pyspark.sql import DataFrame, SparkSession

from footfall.session import session_settings


class Folder:
    """Hadoop file system wrapper for directory listings and small marker files. Not used for table data."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path.rstrip("/")
        self._jvm = spark._jvm
        self._path_type = self._jvm.org.apache.hadoop.fs.Path
        self._location = self._path_type(self.path)
        self._system = self._location.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The folder's fully qualified, percent-encoded URI, as it appears in file paths reported by Spark."""
        return self._system.makeQualified(self._location).toUri().toString()

    def names(self) -> list[str]:
        """Return the sorted file and subfolder names, or an empty list if the folder doesn't exist."""
        if not self._system.exists(self._location):
            return []
        return sorted(
            entry.getPath().getName()
            for entry in self._system.listStatus(self._location)
        )

    def has(self, name: str) -> bool:
        """Return whether a file or subfolder exists at the given relative path."""
        return self._system.exists(self._child(name))

    def read_text(self, name: str) -> str:
        """Read a small UTF-8 text file."""
        stream = self._system.open(self._child(name))
        try:
            return self._jvm.org.apache.commons.io.IOUtils.toString(stream, "UTF-8")
        finally:
            stream.close()

    def write_text(self, name: str, text: str) -> None:
        """Write a small UTF-8 text file."""
        stream = self._system.create(self._child(name))
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def _child(self, name: str) -> JavaObject:
        return self._path_type(f"{self.path}/{name}")


class TemporaryFolder(Folder):
    """A uniquely named folder created under ``parent`` and deleted on :meth:`close` or application exit."""

    def __init__(self, spark: SparkSession, parent: str, label: str):
        super().__init__(spark, f"{parent}/{label}-{uuid.uuid4().hex}")
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def close(self) -> None:
        """Delete the folder and its contents immediately."""
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)


def small_file_settings(spark: SparkSession) -> AbstractContextManager[None]:
    """Return a context manager that tunes Spark for listing, reading or writing many potentially small files.

    By default, Spark runs one listing task per folder, reads only 32 files per task, and coalesces
    a small load into a single task regardless of how many files it writes.
    """
    settings = {
        "spark.sql.sources.parallelPartitionDiscovery.parallelism": spark.sparkContext.defaultParallelism,
        "spark.sql.files.openCostInBytes": "256k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "8k",
    }
    return session_settings(spark, settings)


def empty_dataframe(spark: SparkSession, schema: str) -> DataFrame:
    """Return an empty DataFrame that the optimizer can treat as an empty relation."""
    return spark.createDataFrame([], schema).limit(0)


def write_table(rows: DataFrame, path: str) -> DataFrame:
    """Overwrite the Parquet table at ``path`` and return a DataFrame that reads from it."""
    rows.write.mode("overwrite").parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


@dataclass(frozen=True)
class ValidationResult:
    """The result of validating a table: accepted rows, and rejected rows with a ``reason`` column."""

    accepted: DataFrame
    rejected: DataFrame

    def publish(self, folder: str) -> DataFrame:
        """Overwrite ``folder/table`` and ``folder/rejected``, and return the accepted rows read back from storage."""
        write_table(self.rejected, f"{folder}/rejected")
        return write_table(self.accepted, f"{folder}/table")


def read_published(spark: SparkSession, folder: str) -> DataFrame:
    """Read the accepted rows that :meth:`ValidationResult.publish` wrote to ``folder``."""
    return spark.read.parquet(f"{folder}/table")
