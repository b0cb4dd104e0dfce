"""Base class for streaming jobs: output directory, checkpointing and query lifecycle."""

from abc import ABC, abstractmethod
from dataclasses import dataclass
from typing import ClassVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from footfall.sources.partitioned import PartitionedTable
from footfall.streaming.log_stream import filter_out_of_window_rows

_POLL_INTERVAL_SECONDS = 10


@dataclass
class StreamJob(ABC):
    """A streaming job that writes to ``folder/table`` and checkpoints to ``folder/checkpoints``.

    On restart, Spark replays the uncommitted batch, so :meth:`write_batch` must be idempotent.
    Files may arrive in any order.
    """

    spark: SparkSession
    folder: str

    # Whether to write out-of-window rows to a side output in ``folder/untimely``.
    keeps_untimely_rows: ClassVar[bool] = False

    @property
    @abstractmethod
    def table(self) -> PartitionedTable:
        """The output table."""

    @abstractmethod
    def transform(self, log_df: DataFrame) -> DataFrame:
        """Build the streaming DataFrame whose micro-batches are passed to :meth:`write_batch`."""

    @abstractmethod
    def write_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        """Apply one micro-batch to the output table."""

    def read(self) -> DataFrame:
        """Read the current contents of the output table."""
        return self.table.read()

    def start(
        self, log_df: DataFrame, trigger_interval: str | None = None
    ) -> list[StreamingQuery]:
        """Start the queries with a trigger interval such as ``"5 minutes"``, or with ``availableNow`` if omitted."""
        self.table.finish_pending()
        writers = {
            "table": self.transform(log_df)
            .writeStream.outputMode("update")
            .foreachBatch(self.write_batch)
        }
        if self.keeps_untimely_rows:
            side_output = filter_out_of_window_rows(log_df).writeStream.format(
                "parquet"
            )
            writers["untimely"] = side_output.option("path", f"{self.folder}/untimely")
        trigger = (
            {"processingTime": trigger_interval}
            if trigger_interval
            else {"availableNow": True}
        )
        return [
            writer.trigger(**trigger).start(
                checkpointLocation=f"{self.folder}/checkpoints/{name}"
            )
            for name, writer in writers.items()
        ]

    def run(self, log_df: DataFrame, trigger_interval: str | None = None) -> DataFrame:
        """:meth:`start` the job, await termination, and return the result."""
        queries = self.start(log_df, trigger_interval)
        try:
            active_queries = queries
            while active_queries:
                active_queries = [
                    query
                    for query in active_queries
                    if not query.awaitTermination(_POLL_INTERVAL_SECONDS)
                ]
        finally:
            for query in queries:
                query.stop()
        return self.read()

    def _table(
        self, schema: str, partition_by: str, *sort_by: str, name: str = "table"
    ) -> PartitionedTable:
        return PartitionedTable(
            self.spark, f"{self.folder}/{name}", schema, partition_by, sort_by
        )
