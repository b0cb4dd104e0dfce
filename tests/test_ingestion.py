"""Test ingestion from zip archives through landed logs to stored facts. The corrupt archives are synthetic."""

import gzip
import io
import zipfile
from dataclasses import replace
from datetime import date, datetime

import pytest

from footfall.plans import backfill
from footfall.plans.backfill import Backfill, BackfillError
from footfall.plans.daily import run_daily_rollup
from footfall.sources.fact_store import fact_store
from footfall.sources.log_files import (
    land_issues,
    parse_issue_lines,
    read_issues,
    read_log_files,
)
from footfall.sources.schemas import LOG_FIELDS, REISSUED_LINES_SCHEMA
from footfall.streaming.log_stream import stream_log_files
from tests.support import HEADER, to_csv_line, request, collect_sorted_rows, table

SAMPLE_CSV_LINE = to_csv_line(request())


def archive(day: str, text: str) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as zip_file:
        zip_file.writestr("README.txt", "not a log line")
        zip_file.writestr(f"log{day}.csv", text)
    return buffer.getvalue()


def save(folder, files: dict[str, bytes]) -> str:
    for name, content in files.items():
        (folder / name).parent.mkdir(parents=True, exist_ok=True)
        (folder / name).write_bytes(content)
    return str(folder)


def read_landed_parts(folder) -> list[list[str]]:
    return [
        gzip.decompress(part.read_bytes()).decode().split("\n")[:-1]
        for part in sorted(folder.rglob("part-*.gz"))
    ]


def test_all_readers_truncate_million_field_line_to_15_fields(spark, tmp_path):
    wide_line = ",".join(map(str, range(1_000_000)))
    lines = [HEADER, wide_line, f'"a,""b""",{wide_line}']
    expected = [tuple(map(str, range(15))), ('a,"b"', *map(str, range(14)))]
    files = {
        "log20160301.csv.gz": lines[:2],
        "file_name=log20160302.csv.gz/delivery=1/part-0.txt.gz": lines[2:],
    }
    log_dir = save(
        tmp_path / "logs",
        {name: gzip.compress("\n".join(text).encode()) for name, text in files.items()},
    )
    issue_rows = [
        ("log20160301.csv.gz", datetime(2017, 1, 1), *entry)
        for entry in enumerate(lines, start=1)
    ]
    land_issues(
        table(spark, issue_rows, REISSUED_LINES_SCHEMA), str(tmp_path / "issues")
    )
    writer = stream_log_files(spark, log_dir, 9).writeStream.trigger(availableNow=True)
    writer.start(
        str(tmp_path / "streamed"), checkpointLocation=str(tmp_path / "progress")
    ).awaitTermination()

    for log_df in (
        read_log_files(spark, log_dir),
        read_issues(spark, str(tmp_path / "issues")),
        parse_issue_lines(table(spark, issue_rows, REISSUED_LINES_SCHEMA)),
        spark.read.parquet(str(tmp_path / "streamed")),
    ):
        assert collect_sorted_rows(log_df, *LOG_FIELDS) == expected


def test_malformed_daily_files_are_parsed_by_column_position(spark, tmp_path):
    lines = [
        "other,header",
        'a,"b,c",,""',
        "",
        " a ",
        HEADER + ",extra",
        "x" + "," * 30_000,
        'un"closed,"quote',
    ]
    log_dir = save(
        tmp_path,
        {
            "log20160301.csv.gz": gzip.compress("\r\n".join(lines).encode()),
            "notes.txt": b"a\nb",
        },
    )
    assert collect_sorted_rows(
        read_log_files(spark, log_dir), "ip", "date", "zone", "browser"
    ) == [
        (" a ", None, None, None),
        ("a", "b,c", None, None),
        ("ip", "date", "zone", "browser"),
        ('un"closed', "quote", None, None),
        ("x", None, None, None),
    ]


def test_landed_partition_without_part_files_has_no_rows(spark, tmp_path):
    (tmp_path / "file_name=log20160301.csv.gz").mkdir()
    assert read_log_files(spark, str(tmp_path)).collect() == []


def test_single_day_rollup_overwrites_only_that_day(spark, tmp_path, index, locations):
    def write_log(day, *lines):
        return save(
            tmp_path / "logs",
            {f"log{day}.csv.gz": gzip.compress("\n".join([HEADER, *lines]).encode())},
        )

    write_log("20160301", SAMPLE_CSV_LINE)
    log_dir = write_log("20160302", SAMPLE_CSV_LINE, SAMPLE_CSV_LINE)
    store = fact_store(spark, str(tmp_path / "facts"))
    assert collect_sorted_rows(
        run_daily_rollup(store, log_dir, index, locations), "count"
    ) == [(1,), (2,)]

    write_log("20160301")
    assert run_daily_rollup(
        store, log_dir, index, locations, day="2016-03-01"
    ).isEmpty()
    assert collect_sorted_rows(store.read()) == [(1, "42", 2, date(2016, 3, 2), "NA")]
    with pytest.raises(FileNotFoundError):
        run_daily_rollup(store, log_dir, index, locations, day="2016-03-03")
    with pytest.raises(ValueError):
        run_daily_rollup(store, log_dir, index, locations, day="20160302")


@pytest.fixture
def job(spark, tmp_path, index, locations):
    text = f"{HEADER}\n{SAMPLE_CSV_LINE}\n"
    files = {
        f"a/log{day}.zip": archive(day, text)
        for day in ("20160229", "20160301", "20160302", "20160304")
    }
    files |= {
        "b/log20160301.zip": archive("20160301", text),
        "b/log20160302.zip": b"no zip",
    }
    folders = (
        save(tmp_path / "zips", files),
        str(tmp_path / "logs"),
        str(tmp_path / "ledger"),
    )
    store = fact_store(spark, str(tmp_path / "facts"))
    return Backfill(*folders, store, index, locations, retry_seconds=0, days_per_step=2)


def test_interrupted_backfill_resumes_and_reprocesses_only_incomplete_days(
    job, tmp_path, monkeypatch
):
    def interrupt_on_last_day(store, logs, index, locations, days):
        if date(2016, 3, 4) in days:
            raise KeyboardInterrupt
        original_roll_up_days(store, logs, index, locations, days)

    original_roll_up_days = backfill.roll_up_days
    with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
        patch.setattr(backfill, "roll_up_days", interrupt_on_last_day)
        job.run("2016-03-01", "2016-03-04")
    first_day_files = job.store.read([date(2016, 3, 1)]).inputFiles()

    facts_df = job.run("2016-03-01", "2016-03-04")
    assert [
        (day.day, count)
        for day, count in collect_sorted_rows(facts_df, "date", "count")
    ] == [(1, 2), (4, 1)]
    assert [row[1:] for row in collect_sorted_rows(job.ledger())] == [
        ("done", 1, None),
        ("failed", 3, "corrupt: b/log20160302.zip"),
        ("missing", 3, None),
        ("done", 1, None),
    ]

    save(
        tmp_path / "zips",
        {
            "b/log20160302.zip": archive(
                "20160302", f"{HEADER}\n{SAMPLE_CSV_LINE}\n{SAMPLE_CSV_LINE}"
            )
        },
    )
    facts_df = job.run("2016-03-01", "2016-03-02")
    assert [
        (day.day, count)
        for day, count in collect_sorted_rows(facts_df, "date", "count")
    ] == [(1, 2), (2, 3)]
    assert [
        status for _, status in collect_sorted_rows(job.ledger(), "log_date", "status")
    ] == ["done", "done", "missing", "done"]
    assert job.store.read([date(2016, 3, 1)]).inputFiles() == first_day_files


def test_rollup_error_fails_only_the_affected_day(job, tmp_path):
    corrupt_files = {
        "file_name=log20160229.csv.gz/delivery=0/part-0.txt.gz": b"no gzip"
    }
    save(tmp_path / "logs", corrupt_files)
    with pytest.raises(BackfillError, match="2016-02-29"):
        job.run("2016-02-29", "2016-03-01")
    assert collect_sorted_rows(job.store.read(), "date", "count") == [
        (date(2016, 3, 1), 2)
    ]
    assert [row[1:3] for row in collect_sorted_rows(job.ledger())] == [
        ("failed", 3),
        ("done", 3),
    ]


def test_unreadable_archive_fails_only_the_affected_day(job, tmp_path):
    # Reading from the end of /proc/self/mem fails even for the file's owner.
    (tmp_path / "zips" / "b" / "log20160229.zip").symlink_to("/proc/self/mem")
    facts_df = replace(job, retries=0).run("2016-02-29", "2016-03-01")
    assert collect_sorted_rows(facts_df, "date", "count") == [(date(2016, 3, 1), 2)]
    assert collect_sorted_rows(job.ledger(), "status", "problem") == [
        ("done", None),
        ("failed", "corrupt: b/log20160229.zip"),
    ]


def test_archive_arriving_during_retry_delay_is_ingested(job, tmp_path, monkeypatch):
    def fake_sleep(seconds):
        sleep_calls.append(seconds)
        save(
            tmp_path / "zips",
            {"a/log20160303.zip": archive("20160303", f"{HEADER}\n{SAMPLE_CSV_LINE}")},
        )

    sleep_calls = []
    monkeypatch.setattr(backfill, "sleep", fake_sleep)
    assert collect_sorted_rows(
        replace(job, retry_seconds=45).run("2016-03-03", "2016-03-03"), "count"
    ) == [(1,)]
    assert sleep_calls == [45]


def test_backfill_validates_date_range(job):
    assert job.run("2016-03-04", "2016-03-01").isEmpty()
    with pytest.raises(ValueError):
        job.run("2016-03-01", "soon")
