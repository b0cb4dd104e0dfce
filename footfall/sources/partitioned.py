"""Parquet tables with partition-level rewrites, for use in idempotent jobs."""

import hashlib
import json
import math
from collections.abc import Callable, Container, Iterable, Sequence
from dataclasses import dataclass
from datetime import date
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, map_from_arrays, pmod, xxhash64
from pyspark.sql.types import DateType, StructType

from footfall.operators.joins import get_shuffle_partitions
from footfall.operators.ranking import top_per_group
from footfall.scratch import materialized
from footfall.sources.files import Folder, small_file_settings, empty_dataframe

Partition = date | int

# Spark's readers ignore directories whose names start with an underscore.
_STAGING_DIR = "_pending/rows"
_COMMIT_MARKER = f"{_STAGING_DIR}/_ticket"
_APPLIED_DIR = "_applied"


@dataclass(frozen=True)
class PartitionedTable:
    """A Parquet table partitioned by a date or integer column.

    The directory is compatible with any Parquet reader. Concurrent writers are not supported.
    """

    spark: SparkSession
    path: str
    schema: str
    partition_by: str
    sort_by: Sequence[str] = ()

    def partitions(self) -> list[Partition]:
        """List the partition values that have a directory, in ascending order."""
        prefix = f"{self.partition_by}="
        names = Folder(self.spark, self.path).names()
        return sorted(
            self._parse(
                name.removeprefix(prefix) for name in names if name.startswith(prefix)
            )
        )

    def partitions_of(self, df: DataFrame) -> list[Partition]:
        """Return the distinct partition values in ``df``, in ascending order."""
        return sorted(
            value for (value,) in df.select(self.partition_by).distinct().collect()
        )

    def read(self, partitions: Container[Partition] | None = None) -> DataFrame:
        """Read the given partitions (default: all), without listing files in other partitions."""
        partition_dirs = [
            self._folder_of(value)
            for value in self.partitions()
            if partitions is None or value in partitions
        ]
        if not partition_dirs:
            return empty_dataframe(self.spark, self.schema)
        with small_file_settings(self.spark):
            df = (
                self.spark.read.schema(self.schema)
                .option("basePath", self.path)
                .parquet(*partition_dirs)
            )
        return df.select(*self._fields.names)

    def overwrite(self, df: DataFrame) -> None:
        """Overwrite the entire table."""
        self._write(df, "overwrite", partitionOverwriteMode="static")

    def append(self, df: DataFrame) -> None:
        """Append rows as new files. Unlike the other writes, this is not idempotent."""
        self._write(df, "append")

    def append_missing(self, df: DataFrame) -> None:
        """Append the distinct rows not already in the table, using null-safe equality.

        A single shuffle handles both deduplication and file layout; large partitions are salted across
        several tasks. ``df`` is evaluated twice rather than materialized, so it should be cheap to compute.
        """
        row_counts = dict(df.groupBy(self.partition_by).count().collect())
        if not row_counts:
            return
        columns = self._fields.names
        rows_per_task = sum(row_counts.values()) / get_shuffle_partitions(self.spark)
        salt_counts = map_from_arrays(
            lit(list(row_counts)),
            lit([math.ceil(count / rows_per_task) for count in row_counts.values()]),
        )
        combined_df = (
            df.to(self._fields)
            .withColumn("is_new", lit(True))
            .unionByName(self.read(row_counts).withColumn("is_new", lit(False)))
            .withColumn(
                "share", pmod(xxhash64(*columns), salt_counts[col(self.partition_by)])
            )
            .repartition(self.partition_by, "share")
        )
        dedup_key = list(
            dict.fromkeys([self.partition_by, *self.sort_by, *columns, "share"])
        )
        self._write_arranged(
            top_per_group(combined_df, dedup_key, ["is_new"], 1)
            .filter("is_new")
            .select(*columns),
            "append",
        )

    def replace(self, df: DataFrame, partitions: Container[Partition] = ()) -> None:
        """Overwrite the partitions present in ``df`` and truncate any others listed in ``partitions``."""
        self.finish_pending()
        if any(value in partitions for value in self.partitions()):
            with materialized(df) as new_df:
                self._swap_in(new_df, partitions)
        else:
            self._swap_in(df, ())

    def put(self, partition: Partition, df: DataFrame) -> None:
        """Overwrite a single partition with ``df``, without shuffling or sorting."""
        df.drop(self.partition_by).write.mode("overwrite").parquet(
            self._folder_of(partition)
        )

    def revise(
        self,
        partitions: Sequence[Partition],
        transform: Callable[[DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> None:
        """Rewrite ``partitions`` by applying ``transform`` to their rows, only once per ``load_id``.

        New rows are staged before any existing rows are removed. If a run is interrupted during
        the commit, the next run completes it without reapplying ``transform``.
        """
        self.finish_pending()
        folder = Folder(self.spark, self.path)
        applied_marker = (
            load_id and f"{_APPLIED_DIR}/{hashlib.sha256(load_id.encode()).hexdigest()}"
        )
        if not partitions or (applied_marker and folder.has(applied_marker)):
            return
        transform(self.read(partitions)).to(self._fields).write.mode(
            "overwrite"
        ).parquet(f"{self.path}/{_STAGING_DIR}")
        folder.write_text(
            _COMMIT_MARKER,
            json.dumps(
                {"marker": applied_marker, "partitions": list(map(str, partitions))}
            ),
        )
        self.finish_pending()

    def merge(
        self,
        df: DataFrame,
        combine: Callable[[DataFrame, DataFrame], DataFrame],
        load_id: str | None = None,
    ) -> list[Partition]:
        """Rewrite the partitions present in ``df`` as ``combine(existing_df, df)`` and return their values."""
        with materialized(df) as new_df:
            affected_partitions = self.partitions_of(new_df)
            self.revise(
                affected_partitions,
                lambda existing_df: combine(existing_df, new_df),
                load_id,
            )
        return affected_partitions

    def add_up(
        self, df: DataFrame, count_columns: Sequence[str], load_id: str
    ) -> list[Partition]:
        """:meth:`merge` new and existing rows by summing ``count_columns``, grouped by all other columns."""

        def sum_counts(partial_df: DataFrame) -> DataFrame:
            key_columns = [
                name for name in self._fields.names if name not in count_columns
            ]
            return partial_df.groupBy(*key_columns).agg(
                *(F.sum(name).alias(name) for name in count_columns)
            )

        return self.merge(
            sum_counts(df),
            lambda existing_df, new_df: sum_counts(existing_df.unionByName(new_df)),
            load_id,
        )

    def upsert(self, df: DataFrame, key_columns: Sequence[str]) -> None:
        """Upsert rows on ``key_columns``, which must not contain nulls."""
        self.merge(
            df,
            lambda existing_df, new_df: existing_df.join(
                new_df, list(key_columns), "left_anti"
            ).unionByName(new_df),
        )

    def finish_pending(self) -> None:
        """Complete a pending or interrupted commit, if there is one."""
        folder = Folder(self.spark, self.path)
        if not folder.has(_COMMIT_MARKER):
            return
        try:
            manifest = json.loads(folder.read_text(_COMMIT_MARKER))
        except json.JSONDecodeError:
            # The commit marker is either empty (the commit finished) or truncated (it never started).
            return
        staged_df = self.spark.read.schema(self.schema).parquet(
            f"{self.path}/{_STAGING_DIR}"
        )
        self._swap_in(staged_df, self._parse(manifest["partitions"]))
        if manifest["marker"]:
            folder.write_text(manifest["marker"], "")
        folder.write_text(_COMMIT_MARKER, "")

    def _swap_in(self, df: DataFrame, partitions: Container[Partition]) -> None:
        existing_partitions = [
            value for value in self.partitions() if value in partitions
        ]
        self._write(df, "overwrite", partitionOverwriteMode="dynamic")
        # Dynamic overwrite only replaces partitions that receive rows, so truncate the rest explicitly.
        for value in set(existing_partitions).difference(
            self.partitions_of(df) if existing_partitions else ()
        ):
            self.put(value, empty_dataframe(self.spark, self.schema))

    def _write(self, df: DataFrame, mode: str, **options: str) -> None:
        # Rebalancing writes one file per small partition and splits large partitions across tasks.
        sorted_df = (
            df.to(self._fields)
            .hint("rebalance", self.partition_by)
            .sortWithinPartitions(self.partition_by, *self.sort_by)
        )
        self._write_arranged(sorted_df, mode, **options)

    def _write_arranged(self, df: DataFrame, mode: str, **options: str) -> None:
        with small_file_settings(df.sparkSession):
            df.write.mode(mode).options(**options).partitionBy(
                self.partition_by
            ).parquet(self.path)

    @cached_property
    def _fields(self) -> StructType:
        return StructType.fromDDL(self.schema)

    def _folder_of(self, value: Partition) -> str:
        return f"{self.path}/{self.partition_by}={value}"

    def _parse(self, raw_values: Iterable[str]) -> list[Partition]:
        parse = (
            date.fromisoformat
            if self._fields[self.partition_by].dataType == DateType()
            else int
        )
        return [parse(value) for value in raw_values]
