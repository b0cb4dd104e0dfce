"""Compare streaming jobs with brute-force reference implementations.

Each job is restarted after failing between writing a micro-batch and committing it.
"""

import gzip
import os
import zipfile
from collections import Counter, defaultdict
from datetime import date, timedelta
from itertools import pairwise

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import struct

from footfall.dataset import Dataset
from footfall.operators.blocks import AddressIndex
from footfall.plans.rollup import parse_requests
from footfall.sources.schemas import ACCESS_LOG_SCHEMA
from footfall.streaming.cities import (
    DailyFacts,
    LocatingJob,
    MonthlyTopCities,
    NewCityAlerts,
)
from footfall.streaming.log_stream import stream_log_files, stream_log_table
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.traffic import BurstAlerts, HourlyCompanyHits, UniqueRequests
from tests.awkward import arrow_table
from tests.support import HEADER, to_csv_line, request, collect_sorted_rows, table


def is_timely(row):
    return (
        row.date
        and row.requested_at
        and (row.date - row.requested_at.date()).days in (0, 1)
    )


def daily_facts(facts, timely):
    return facts


def monthly_top_cities(facts, timely):
    totals_by_company_month = defaultdict(Counter)
    for city, cik, count, day, _ in facts:
        totals_by_company_month[cik, day.replace(day=1)][city] += count
    for company_month, city_totals in totals_by_company_month.items():
        top_cities = sorted((-total, city) for city, total in city_totals.items())[:20]
        yield from (
            (*company_month, city, rank, -negated_total)
            for rank, (negated_total, city) in enumerate(top_cities, start=1)
        )


def new_city_alerts(facts, timely):
    last_seen = {}
    for city, cik, _, day, country in sorted(facts, key=lambda fact: fact.date):
        previous_date = last_seen.get((cik, city))
        if previous_date is None or (day - previous_date).days > 90:
            yield cik, city, day, previous_date, country
        last_seen[cik, city] = day


def hourly_company_hits(facts, timely):
    error_flags_by_company_hour = defaultdict(list)
    for row in timely:
        error_flags_by_company_hour[
            row.cik, row.requested_at.replace(minute=0, second=0)
        ].append((row.status or 0) >= 400)
    return [
        (cik, hour, len(flags), sum(flags))
        for (cik, hour), flags in error_flags_by_company_hour.items()
        if cik is not None
    ]


def burst_alerts(facts, timely):
    request_minutes = [
        (row.address, row.requested_at.replace(second=0)) for row in timely
    ]
    window_counts = Counter(
        (address, minute - timedelta(minutes=offset))
        for address, minute in request_minutes
        for offset in range(5)
    )
    return [
        (address, start, count)
        for (address, start), count in window_counts.items()
        if address and count > 50
    ]


def unique_requests(facts, timely):
    return {row.raw[1:] for row in timely}


def visitor_sessions(facts, timely):
    sessions = []
    for ip, event_time in sorted(
        (row.ip, row.requested_at) for row in timely if row.ip is not None
    ):
        if (
            sessions
            and sessions[-1][0] == ip
            and event_time - sessions[-1][2] <= timedelta(seconds=1800)
        ):
            sessions[-1] = (ip, sessions[-1][1], event_time, sessions[-1][3] + 1)
        else:
            sessions.append((ip, event_time, event_time, 1))
    return sessions


REFERENCE_IMPLEMENTATIONS = {
    DailyFacts: daily_facts,
    MonthlyTopCities: monthly_top_cities,
    NewCityAlerts: new_city_alerts,
    HourlyCompanyHits: hourly_company_hits,
    BurstAlerts: burst_alerts,
    UniqueRequests: unique_requests,
    VisitorSessions: visitor_sessions,
}


@pytest.fixture(scope="module")
def inbox(awkward_folder, tmp_path_factory):
    """Write the log in date order as three Parquet files, split midway through two high-volume days."""
    folder = tmp_path_factory.mktemp("inbox")
    log = pq.read_table(f"{awkward_folder}/access_log.parquet").sort_by("file_name")
    file_names = log["file_name"].to_pylist()
    split_offsets = [
        file_names.index(name) + file_names.count(name) // 2
        for name in ("log20160313.csv.gz", "log20161002.csv.gz")
    ]
    for file_number, (start, end) in enumerate(
        pairwise([0, *split_offsets, len(file_names)]), start=1
    ):
        pq.write_table(log[start:end], folder / f"{file_number}.parquet")
        os.utime(folder / f"{file_number}.parquet", (file_number, file_number))
    return str(folder)


@pytest.fixture(scope="module")
def truth(spark, awkward_folder):
    """Collect the batch facts and all parsed requests, each with its source row in ``raw``."""
    dataset = Dataset(spark, awkward_folder)
    return (
        dataset.facts.collect(),
        parse_requests(dataset.log.withColumn("raw", struct("*"))).collect(),
    )


def run_with_a_stop(job_type, spark, folder, lookups, stream):
    class FailingJob(job_type):
        def write_batch(self, batch_df, batch_id):
            super().write_batch(batch_df, batch_id)
            if batch_id == 1:
                raise RuntimeError("stopped on purpose")

    job_args = (spark, folder, *(lookups if issubclass(job_type, LocatingJob) else ()))
    with pytest.raises(StreamingQueryException, match="stopped on purpose"):
        FailingJob(*job_args).run(stream())
    job = job_type(*job_args)
    job.run(stream())
    return job


def start_streaming_jobs(pool, spark, folder, lookups, stream):
    futures = {}
    for job_type in REFERENCE_IMPLEMENTATIONS:
        futures[job_type] = pool.submit(
            run_with_a_stop,
            job_type,
            spark,
            f"{folder}/{job_type.__name__}",
            lookups,
            stream,
        )
        # Wait for the first stream: it initializes the process's Python callback connection, which is not thread-safe.
        futures[DailyFacts].exception()
    return futures


@pytest.fixture(scope="module")
def finished_jobs(spark, awkward_folder, inbox, tmp_path_factory, pool):
    dataset = Dataset(spark, awkward_folder)
    lookups = AddressIndex(dataset.networks, reused=True), dataset.locations
    return start_streaming_jobs(
        pool,
        spark,
        tmp_path_factory.mktemp("jobs"),
        lookups,
        lambda: stream_log_table(spark, inbox, 1),
    )


@pytest.mark.parametrize("job_type", REFERENCE_IMPLEMENTATIONS)
def test_restart_preserves_exactly_once_output(finished_jobs, truth, job_type):
    facts, requests = truth
    expected = Counter(
        map(
            tuple,
            REFERENCE_IMPLEMENTATIONS[job_type](
                facts, list(filter(is_timely, requests))
            ),
        )
    )
    assert expected
    assert (
        Counter(collect_sorted_rows(finished_jobs[job_type].result().read()))
        == expected
    )


@pytest.mark.parametrize("job_type", [HourlyCompanyHits, UniqueRequests])
def test_rows_with_invalid_event_times_are_quarantined_unchanged(
    spark, finished_jobs, truth, job_type
):
    quarantine_df = spark.read.parquet(
        f"{finished_jobs[job_type].result().folder}/untimely"
    )
    assert Counter(collect_sorted_rows(quarantine_df)) == Counter(
        tuple(row.raw) for row in truth[1] if not is_timely(row)
    )


def test_late_row_in_next_day_file_merges_two_sessions(spark, tmp_path):
    def ingest_log_file(file_name, *times, header=()):
        lines = [
            *header,
            *(to_csv_line(request("2016-03-01", time=time)) for time in times),
        ]
        path = tmp_path / "logs" / file_name
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(gzip.compress("\n".join(lines).encode()))
        job = VisitorSessions(spark, str(tmp_path / "job"))
        sessions_df = job.run(
            stream_log_files(spark, str(tmp_path / "logs"), files_per_batch=5)
        )
        return [
            (f"{start:%H:%M}", f"{end:%H:%M}", count)
            for _, start, end, count in collect_sorted_rows(sessions_df)
        ]

    initial_sessions = ingest_log_file(
        "log20160301.csv.gz", "22:00:00", "23:00:00", header=[HEADER]
    )
    assert initial_sessions == [("22:00", "22:00", 1), ("23:00", "23:00", 1)]
    assert ingest_log_file(
        "file_name=log20160302.csv.gz/delivery=1/part-0.txt.gz", "22:30:00"
    ) == [("22:00", "23:00", 3)]


def test_late_arriving_data_corrects_existing_alerts(spark, index, locations, tmp_path):
    def ingest_days(*days, file_times=None):
        path = tmp_path / "inbox" / f"{days[0]}.parquet"
        pq.write_table(arrow_table(map(request, days), ACCESS_LOG_SCHEMA), path)
        os.utime(path, file_times)
        job = NewCityAlerts(spark, str(tmp_path / "job"), index, locations)
        alerts_df = job.run(stream_log_table(spark, str(tmp_path / "inbox"), 1))
        return [
            (str(day), str(previous_date))
            for day, previous_date in collect_sorted_rows(
                alerts_df, "date", "previous_date"
            )
        ]

    (tmp_path / "inbox").mkdir()
    assert ingest_days("2016-04-01", "2016-12-01") == [
        ("2016-04-01", "None"),
        ("2016-12-01", "2016-04-01"),
    ]
    # The late rows fall 90 days before the first alert and 91 before the second, in a file with an old mtime.
    corrected_alerts = ingest_days("2016-01-02", "2016-09-01", file_times=(1, 1))
    assert corrected_alerts == [
        ("2016-01-02", "None"),
        ("2016-09-01", "2016-04-01"),
        ("2016-12-01", "2016-09-01"),
    ]
