"""End-to-end CLI tests, from ingesting a downloaded archive to generating a report."""

import gzip
import json
import zipfile
from datetime import date

import pytest

from footfall.cli import main
from tests.support import HEADER, to_csv_line, request, collect_sorted_rows


@pytest.fixture
def run(spark, tmp_path, capsys):
    """Provide a CLI runner that expands ``@`` to the test's temp folder and returns the printed JSON records."""

    def run_command(command, *extra_args):
        main([*command.replace("@", f"{tmp_path}/").split(), *extra_args], spark)
        return [json.loads(line) for line in capsys.readouterr().out.splitlines()]

    return run_command


def test_archive_to_report_end_to_end(run, tmp_path):
    (tmp_path / "zips").mkdir()
    with zipfile.ZipFile(tmp_path / "zips" / "log20160301.zip", "w") as archive:
        archive.writestr(
            "log20160301.csv",
            "\n".join([HEADER, to_csv_line(request()), to_csv_line(request())]),
        )
    (tmp_path / "networks.csv").write_text("network,geoname_id\n10.1.0.0/16,1\n")
    (tmp_path / "locations.csv").write_text("geoname_id,country_iso_code\n1,NA\n")
    (tmp_path / "filers.csv").write_text("cik,name\n0000000042,Acme Inc\n")
    (tmp_path / "centres.csv").write_text("header\n1,NA,Land,,Town,1.5,2.5\n")
    lookup_args = "--networks @networks.csv --locations @locations.csv"
    table_args = "--store @facts --companies @companies --cities @cities"
    date_args = "--start 2016-03-01 --end 2016-03-01"

    run("build-index --source @networks.csv --target @index")
    index_lookup_args = "--index @index --locations @locations.csv"
    [backfill_result] = run(
        f"backfill --archives @zips --logs @logs --ledger @ledger --store @facts {index_lookup_args} {date_args}"
    )
    assert backfill_result["status"] == "done"
    run("load-companies --source @filers.csv --target @companies")
    run("load-cities --source @centres.csv --target @cities")
    assert run("search --companies @companies acme") == [
        {"cik": "42", "name": "Acme Inc"}
    ]

    report = run(f"report {table_args} {date_args} 42")
    assert {(row["kind"], row["name"], row["value"]) for row in report} == {
        ("country", "NA", 2),
        ("city", "Town", 2),
    }

    statement = "SELECT name, count FROM log_geolocation JOIN cik_company USING (cik) WHERE cik = :key"
    assert run(f"sql {table_args}", statement, "key=42") == [
        {"name": "ACME INC", "count": 2}
    ]

    run(f"stream daily-facts --logs @logs --target @live {lookup_args}")
    assert (
        run(f"report {table_args.replace('@facts', '@live/table')} {date_args} 42")
        == report
    )


def test_derived_tables_stay_consistent_with_access_log(run, spark, tmp_path):
    (tmp_path / "logs").mkdir()
    lines = [HEADER, to_csv_line(request()), to_csv_line(request(date="2016-02-28"))]
    (tmp_path / "logs" / "log20160301.csv.gz").write_bytes(
        gzip.compress("\n".join(lines).encode())
    )
    (tmp_path / "snapshot.csv").write_text("network,geoname_id\n10.1.0.0/16,1\n")
    (tmp_path / "changes.csv").write_text("header\n1,2016-01-01,10.1.2.0/24,upsert,2\n")
    (tmp_path / "locations.csv").write_text("geoname_id,country_iso_code\n1,NA\n2,XB\n")
    lookup_args = "--networks @blocks/current --locations @locations.csv"
    date_args = "--start 2016-02-01 --end 2016-03-31"

    run(
        "merge-networks --snapshot @snapshot.csv --changes @changes.csv --target @blocks"
    )
    run(
        f"load-by-request-date --logs @logs --store @facts {lookup_args} --day 2016-03-01"
    )
    run(f"refresh-months --store @facts --target @months {date_args}")
    run(f"summarise-visitors --logs @logs --target @summaries {date_args}")
    run("type-log --logs @logs --target @typed")

    def read_rows(folder, *columns):
        return collect_sorted_rows(spark.read.parquet(str(tmp_path / folder)), *columns)

    months = read_rows("months", "month", "country_iso_code", "total")
    assert months == [(date(2016, 2, 1), "XB", 1), (date(2016, 3, 1), "XB", 1)]
    assert read_rows("summaries", "cik", "requests") == [("42", 2)]
    assert read_rows("typed/table", "status") == [(200,), (200,)]

    run(f"rollup --logs @logs --store @daily {lookup_args}")
    run("cluster --store @daily --target @clustered")
    run(f"release --logs @logs {lookup_args} --target @public")
    assert (
        read_rows("clustered/index", "requests")
        == read_rows("public/withheld")
        == [(2,)]
    )
    run(f"erase --typed @typed --store @daily {lookup_args} 10.1.2.abc")
    assert read_rows("daily") == read_rows("typed/table") == []


def test_predefined_query_accepts_parameters(run, awkward_folder):
    matches = run(f"query search_companies --data {awkward_folder} --keyword o'zed")
    assert {match["name"] for match in matches} == {"O'Zed'S 3Rd L.P. Capital"}


def test_rejects_malformed_date_before_running_command(run):
    with pytest.raises(SystemExit):
        run("rollup --logs a --networks b --locations c --store d --day 1/3/2016")
