"""Restartable backfill that ingests and rolls up a date range, tolerating invalid archives."""

import logging
from dataclasses import dataclass
from datetime import date
from itertools import batched
from time import sleep

import pyarrow as pa
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat_ws, max_by, struct, when

from footfall.operators.blocks import AddressIndex
from footfall.period import Period
from footfall.plans.daily import roll_up_days
from footfall.sources.archives import STORED, Unpacked, unpack_archives
from footfall.sources.files import Folder, empty_dataframe
from footfall.sources.partitioned import PartitionedTable

DONE = "done"
FAILED = "failed"
MISSING = "missing"

_LEDGER_SCHEMA = (
    "log_date date, attempts int, entry bigint, status string, problem string"
)

_log = logging.getLogger(__name__)


class BackfillError(Exception):
    """Raised when days with valid archives still fail to load after all retries."""


@dataclass(frozen=True)
class _Outcome:
    status: str
    problem: str | None = None
    job_broke: bool = False


@dataclass(frozen=True)
class Backfill:
    """Extracts daily zip archives to the log landing folder and loads them into the fact store.

    Days are processed in batches of ``days_per_step``, each as a few Spark jobs over the whole batch.
    A batch's outcome is appended to the ledger once its facts are written, and later runs skip days
    marked as done. Reprocessing an unrecorded batch is idempotent.
    """

    archive_folder: str
    log_folder: str
    ledger_path: str
    store: PartitionedTable
    index: AddressIndex
    locations: DataFrame
    retries: int = 2
    retry_seconds: float = 60
    days_per_step: int = 92

    def run(self, first_date: str, last_date: str) -> DataFrame:
        """Process the pending days from ``first_date`` to ``last_date`` and return the range's facts.

        A day produces no facts if it has no archive or if any of its archives is invalid. It is retried
        up to ``retries`` times, ``retry_seconds`` apart, and then left for a later run; see :meth:`ledger`.
        Days that fail for any other reason raise ``BackfillError`` once the rest have been processed.
        """
        period = Period.parse(first_date, last_date)
        completed_days = {
            day
            for (day,) in self.ledger()
            .filter(col("status") == DONE)
            .select("log_date")
            .collect()
        }
        failed_days = []
        for days in batched(
            (day for day in period if day not in completed_days), self.days_per_step
        ):
            failed_days += [
                str(day)
                for day, outcome in self._step(list(days)).items()
                if outcome.job_broke
            ]
        if failed_days:
            raise BackfillError(
                f"could not load {', '.join(failed_days)}; the ledger holds the errors"
            )
        return self.store.read(period)

    def ledger(self) -> DataFrame:
        """Return each attempted day's latest ``status`` (done, failed or missing), ``attempts`` and ``problem``."""
        spark = self.store.spark
        has_entries = Folder(spark, self.ledger_path).names()
        entries = (
            spark.read.schema(_LEDGER_SCHEMA).parquet(self.ledger_path)
            if has_entries
            else empty_dataframe(spark, _LEDGER_SCHEMA)
        )
        latest = max_by(struct("status", "attempts", "problem"), "entry")
        return (
            entries.groupBy("log_date")
            .agg(latest.alias("latest"))
            .select("log_date", "latest.*")
        )

    def _step(self, days: list[date]) -> dict[date, _Outcome]:
        """Process a batch until all days are done or retries are exhausted; return the last attempt's outcomes."""
        for attempt in range(1, self.retries + 2):
            if attempt > 1:
                sleep(self.retry_seconds)
            is_last_retry = attempt > max(self.retries, 1)
            outcomes = self._attempt(days, one_by_one=is_last_retry)
            self._record(outcomes, attempt)
            days = [day for day in days if outcomes[day].status != DONE]
            if not days:
                break
        return outcomes

    def _attempt(self, days: list[date], one_by_one: bool) -> dict[date, _Outcome]:
        """Validate the archives for ``days`` and load the days that pass.

        Each attempt lists the folder again in case a download has finished. The last retry loads
        days individually, so that a Spark job failure is isolated to the day that caused it.
        """
        with unpack_archives(
            self.store.spark, self.archive_folder, self.log_folder, days
        ) as archives:
            error_message = when(
                col("status") != STORED, concat_ws(": ", "status", "archive_path")
            )
            errors_by_day = dict(
                archives.findings.groupBy("log_date")
                .agg(F.min(error_message))
                .collect()
            )
            outcomes = dict.fromkeys(days, _Outcome(MISSING))
            outcomes |= {
                day: _Outcome(FAILED, error)
                for day, error in errors_by_day.items()
                if error
            }
            valid_days = sorted(
                day for day, error in errors_by_day.items() if not error
            )
            for batch in batched(valid_days, 1 if one_by_one else len(days)):
                outcomes |= dict.fromkeys(batch, self._load(archives, list(batch)))
        return outcomes

    def _load(self, archives: Unpacked, days: list[date]) -> _Outcome:
        try:
            archives.land(days)
            roll_up_days(self.store, self.log_folder, self.index, self.locations, days)
        except (Py4JJavaError, PySparkException) as error:
            _log.exception("Loading the days from %s to %s failed", days[0], days[-1])
            return _Outcome(FAILED, str(error), job_broke=True)
        return _Outcome(DONE)

    def _record(self, outcomes: dict[date, _Outcome], attempt: int) -> None:
        spark = self.store.spark
        # The ledger is append-only, so its file count orders the entries without relying on a clock.
        entry_id = sum(
            name.endswith(".parquet")
            for name in Folder(spark, self.ledger_path).names()
        )
        rows = [
            {
                "log_date": day,
                "attempts": attempt,
                "entry": entry_id,
                "status": outcome.status,
                "problem": outcome.problem,
            }
            for day, outcome in outcomes.items()
        ]
        entries = spark.createDataFrame(pa.Table.from_pylist(rows), _LEDGER_SCHEMA)
        entries.coalesce(1).write.mode("append").parquet(self.ledger_path)
