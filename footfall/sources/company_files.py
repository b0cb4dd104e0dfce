"""A copy of the facts in evenly sized files sorted by company, so single-company reports can skip most files."""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, struct

from footfall.operators.joins import spread
from footfall.operators.ranking import with_global_rank
from footfall.period import Period
from footfall.sources.files import write_table
from footfall.sources.partitioned import PartitionedTable
from footfall.sources.schemas import FACT_COLUMNS, FACTS_SCHEMA

FACTS_PER_FILE = 50_000

_SORT_COLUMNS = ("cik", "date", "geoname_id")


@dataclass(frozen=True)
class CompanyFiles:
    """Numbered data files in ``folder/files``, with each file's min/max sort keys in ``folder/index``."""

    spark: SparkSession
    folder: str

    def rebuild(
        self, facts: DataFrame, facts_per_file: int = FACTS_PER_FILE
    ) -> DataFrame:
        """Overwrite the data files and the index, and return the index. A large company may span several files."""
        if facts_per_file < 1:
            raise ValueError("facts_per_file must be positive")
        file_no = expr(f"CAST((rank - 1) DIV {facts_per_file:d} + 1 AS int)").alias(
            "file_no"
        )
        numbered_facts = with_global_rank(facts, _SORT_COLUMNS).select(
            *FACT_COLUMNS, file_no
        )
        writer = (
            spread(numbered_facts, "file_no")
            .sortWithinPartitions("file_no", *_SORT_COLUMNS)
            .write.partitionBy("file_no")
        )
        writer.options(partitionOverwriteMode="static", maxRecordsPerFile=0).parquet(
            self._files.path, "overwrite"
        )
        bounds = {
            "first": F.min(struct(*_SORT_COLUMNS)),
            "last": F.max(struct(*_SORT_COLUMNS)),
        }
        index = (
            self._files.read()
            .groupBy("file_no")
            .agg(
                *(
                    key[column].alias(f"{prefix}_{column}")
                    for prefix, key in bounds.items()
                    for column in _SORT_COLUMNS
                ),
                count("*").alias("facts"),
                F.sum("count").alias("requests"),
            )
        )
        return write_table(index, f"{self.folder}/index")

    def read(self, cik: str, period: Period) -> DataFrame:
        """Read one company's facts for a period, skipping files whose key range cannot match."""

        def sort_key(cik_col: Column, date_col: Column) -> Column:
            return struct(cik_col.alias("cik"), date_col.alias("date"))

        starts_before_end = sort_key(col("first_cik"), col("first_date")) <= sort_key(
            lit(cik), lit(period.end)
        )
        ends_after_start = sort_key(col("last_cik"), col("last_date")) >= sort_key(
            lit(cik), lit(period.start)
        )
        index = self.spark.read.parquet(f"{self.folder}/index").filter(
            starts_before_end & ends_after_start
        )
        facts = self._files.read(
            set(self._files.partitions_of(index)) if period.days else ()
        )
        return facts.filter((col("cik") == cik) & period.holds()).drop("file_no")

    @property
    def _files(self) -> PartitionedTable:
        return PartitionedTable(
            self.spark,
            f"{self.folder}/files",
            f"{FACTS_SCHEMA}, file_no int",
            "file_no",
        )
