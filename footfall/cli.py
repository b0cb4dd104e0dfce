"""Command-line interface with one subcommand per scheduled or ad hoc job."""

import argparse
import inspect
import json
from argparse import Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from footfall.catalogue import discover_queries
from footfall.networks.changes import BlockTable
from footfall.operators.blocks import AddressIndex
from footfall.period import Period, parse_date
from footfall.plans import (
    daily,
    dimensions,
    erasure,
    ingest,
    late_rows,
    monthly,
    typed_log,
)
from footfall.plans.backfill import Backfill
from footfall.plans.database_sync import DatabaseSync
from footfall.plans.restatement import Restatement
from footfall.plans.rollup import get_counted_requests, parse_requests
from footfall.reports import company, release, sql_access
from footfall.search import keywords
from footfall.session import build_session
from footfall.sketches import visitors
from footfall.sources import schemas
from footfall.sources.company_files import FACTS_PER_FILE, CompanyFiles
from footfall.sources.database import FACT_TABLE, Database, append_facts
from footfall.sources.delimited import (
    read_delimited,
    read_locations,
    read_networks,
    write_delimited,
)
from footfall.sources.fact_store import fact_store
from footfall.sources.files import read_published
from footfall.sources.json_records import as_json, write_json
from footfall.sources.log_files import read_log_files
from footfall.streaming.cities import DailyFacts, MonthlyTopCities, NewCityAlerts
from footfall.streaming.log_stream import stream_log_files
from footfall.streaming.sessions import VisitorSessions
from footfall.streaming.traffic import BurstAlerts, HourlyCompanyHits, UniqueRequests

_GEOLOCATION_STREAMS = {
    "daily-facts": DailyFacts,
    "top-cities": MonthlyTopCities,
    "new-city-alerts": NewCityAlerts,
}
_PLAIN_STREAMS = {
    "hourly-hits": HourlyCompanyHits,
    "unique-requests": UniqueRequests,
    "sessions": VisitorSessions,
    "burst-alerts": BurstAlerts,
}

_PATHS = {
    "archives": "folder of downloaded zip archives",
    "logs": "folder of gzip CSV logs",
    "networks": "CSV of address blocks, with the columns network and geoname_id",
    "index": "folder written by build-index, in place of --networks",
    "typed": "folder written by type-log",
    "locations": "CSV of places, with the columns geoname_id and country_iso_code",
    "store": "folder of the fact store",
    "ledger": "folder in which each day's outcome is recorded",
    "lines": "Parquet table with the numbered lines of corrected files",
    "changes": "CSV of upserts and deletes to the address database",
    "companies": "folder written by load-companies",
    "cities": "folder written by load-cities",
    "source": "delimited file with a header",
    "target": "folder to write to",
    "data": "folder of Parquet tables",
}


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    """Run a subcommand. Any result rows are printed as JSON Lines or written to ``--out``."""
    args = _build_parser().parse_args(argv)
    result_df = args.command(spark or build_session(args.master), args)
    if result_df is None:
        return
    if args.out:
        result_df.write.parquet(args.out)
    else:
        for (record,) in as_json(result_df).toLocalIterator():
            print(record)


def _ingest(spark: SparkSession, args: Namespace) -> DataFrame:
    """Extract logs from zip archives to gzip CSV, and record each archive's status in the target."""
    return (
        ingest.ingest_archives(spark, args.archives, args.logs, args.target)
        .groupBy("status")
        .count()
    )


def _rollup(spark: SparkSession, args: Namespace) -> None:
    """Aggregate the logs for one day, or all days, into the fact store."""
    daily.run_daily_rollup(
        fact_store(spark, args.store),
        args.logs,
        *_load_lookups(spark, args),
        day=args.day,
    )


def _backfill(spark: SparkSession, args: Namespace) -> DataFrame:
    """Ingest and roll up the days in a date range that have not been completed."""
    store = fact_store(spark, args.store)
    lookups = _load_lookups(spark, args, reused=True)
    job = Backfill(
        args.archives,
        args.logs,
        args.ledger,
        store,
        *lookups,
        retry_seconds=args.retry_seconds,
    )
    job.run(args.start, args.end)
    return (
        job.ledger()
        .filter(Period.parse(args.start, args.end).holds("log_date"))
        .orderBy("log_date")
    )


def _restate(spark: SparkSession, args: Namespace) -> DataFrame | None:
    """Overwrite the daily partitions whose log files were corrected."""
    store = fact_store(spark, args.store)
    lines = spark.read.schema(schemas.REISSUED_LINES_SCHEMA).parquet(args.lines)
    restatement = Restatement.from_issues(lines, *_load_lookups(spark, args))
    if args.preview:
        return restatement.differences(store.read(restatement.days))
    restatement.publish(store)
    return None


def _load_by_request_date(spark: SparkSession, args: Namespace) -> None:
    """Load one day's log into a fact store partitioned by request date. Reloading a day is idempotent."""
    requests = parse_requests(read_log_files(spark, args.logs, Period.parse(args.day)))
    late_rows.load_by_request_date(
        fact_store(spark, args.store),
        requests,
        *_load_lookups(spark, args),
        load_id=args.day,
    )


def _refresh_monthly_totals(spark: SparkSession, args: Namespace) -> None:
    """Refresh monthly totals from the fact store for the months that overlap a period."""
    table = monthly.monthly_table(spark, args.target)
    monthly.refresh_months(
        table, fact_store(spark, args.store).read(), Period.parse(args.start, args.end)
    )


def _build_typed_log(spark: SparkSession, args: Namespace) -> None:
    """Convert the log into a typed table partitioned by day, quarantining invalid rows."""
    typed_log.write_typed_log(read_log_files(spark, args.logs), args.target)


def _build_visitor_sketches(spark: SparkSession, args: Namespace) -> None:
    """Store a sketch of each company's visitors for every day of a period."""
    requests = parse_requests(
        read_log_files(spark, args.logs, Period.parse(args.start, args.end))
    )
    visitors.summary_store(spark, args.target).replace(
        visitors.build_daily_summaries(requests)
    )


def _merge_networks(spark: SparkSession, args: Namespace) -> None:
    """Merge changes into the IP geolocation table, and export its CIDR blocks to <target>/current as CSV."""
    table = BlockTable(spark, f"{args.target}/table")
    if args.snapshot:
        table.start_from(read_networks(spark, args.snapshot))
    table.merge(
        read_delimited(spark, args.changes, schemas.NETWORK_CHANGES_SCHEMA),
        f"{args.target}/rejected",
    )
    write_delimited(table.read(), f"{args.target}/current")


def _build_index(spark: SparkSession, args: Namespace) -> None:
    """Flatten CIDR blocks into a reusable lookup index, which other commands accept as --index."""
    AddressIndex(read_networks(spark, args.source)).save(args.target)


def _erase_visitor(spark: SparkSession, args: Namespace) -> None:
    """Delete a visitor's data from the typed log, its quarantine table and the fact store."""
    erasure.erase_visitor(
        args.visitor,
        args.typed,
        fact_store(spark, args.store),
        *_load_lookups(spark, args),
    )


def _cluster_facts(spark: SparkSession, args: Namespace) -> None:
    """Copy the stored facts into evenly sized files clustered by company, with an index."""
    CompanyFiles(spark, args.target).rebuild(
        fact_store(spark, args.store).read(), args.facts_per_file
    )


def _write_release(spark: SparkSession, args: Namespace) -> None:
    """Write quarterly totals for external use to <target>/release, pooling locations with few IP addresses."""
    counted_requests = get_counted_requests(
        parse_requests(read_log_files(spark, args.logs)), *_load_lookups(spark, args)
    )
    release.publish_protected_totals(counted_requests, args.target, args.min_addresses)


def _load_companies(spark: SparkSession, args: Namespace) -> None:
    """Build the company dimension table from a list of CIKs and names."""
    dimensions.load_companies(spark, args.source, args.target, sep=args.separator)


def _load_cities(spark: SparkSession, args: Namespace) -> None:
    """Build the city dimension table from a list of city centres."""
    dimensions.load_cities(spark, args.source, args.target, sep=args.separator)


def _append_to_database(spark: SparkSession, args: Namespace) -> None:
    """Append a period's stored facts to a database table."""
    facts = fact_store(spark, args.store).read(Period.parse(args.start, args.end))
    append_facts(_get_database(spark, args), facts, args.table)


def _sync_database(spark: SparkSession, args: Namespace) -> DataFrame:
    """Reconcile a database table with the fact store, repairing the days that differ."""
    store = fact_store(spark, args.store)
    if not store.partitions():
        raise SystemExit(f"{args.store} holds no facts; the table is left as it is")
    report = DatabaseSync(
        _get_database(spark, args), store, args.table, retry_seconds=args.retry_seconds
    ).run()
    if failed_days := store.partitions_of(report.filter("action = 'failed'")):
        raise SystemExit(f"all days are in step but {', '.join(map(str, failed_days))}")
    return report.orderBy("date")


def _search(spark: SparkSession, args: Namespace) -> DataFrame:
    """Find the companies whose name contains a keyword."""
    return keywords.search(read_published(spark, args.companies), args.keyword)


def _report(spark: SparkSession, args: Namespace) -> DataFrame:
    """Report a company's requests by country and city."""
    return company.build_company_report(
        fact_store(spark, args.store),
        *_load_dimensions(spark, args),
        args.cik,
        args.start,
        args.end,
    )


def _export(spark: SparkSession, args: Namespace) -> None:
    """Write every company's report as a JSON record."""
    period = Period.parse(args.start, args.end)
    facts = fact_store(spark, args.store).read(period)
    write_json(
        company.build_report_records(facts, *_load_dimensions(spark, args), period),
        args.target,
    )


def _sql(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a SQL statement against the log_geolocation, cik_company and city_coordinates views."""
    sql_access.register_views(
        fact_store(spark, args.store).read(), *_load_dimensions(spark, args)
    )
    return sql_access.run_statement(spark, args.statement, dict(args.values))


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Run a streaming job on the log directory."""
    if args.job in _GEOLOCATION_STREAMS:
        if not ((args.networks or args.index) and args.locations):
            raise SystemExit(f"{args.job} needs --locations, and --networks or --index")
        job = _GEOLOCATION_STREAMS[args.job](
            spark, args.target, *_load_lookups(spark, args, reused=True)
        )
    else:
        job = _PLAIN_STREAMS[args.job](spark, args.target)
    job.run(stream_log_files(spark, args.logs, args.files_per_batch), args.every)


def _query(spark: SparkSession, args: Namespace) -> DataFrame:
    """Run a built-in query against a directory of tables."""
    return args.query(
        spark,
        args.data,
        **{name: getattr(args, name) for name in _get_query_parameters(args.query)},
    )


def _load_lookups(
    spark: SparkSession, args: Namespace, reused: bool = False
) -> tuple[AddressIndex, DataFrame]:
    locations = read_locations(spark, args.locations)
    if args.index:
        return AddressIndex.load(spark, args.index), locations
    return AddressIndex(read_networks(spark, args.networks), reused), locations


def _get_database(spark: SparkSession, args: Namespace) -> Database:
    properties = (
        json.loads(Path(args.properties).read_text(encoding="utf-8"))
        if args.properties
        else {}
    )
    return Database(spark, args.url, properties)


def _load_dimensions(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    return read_published(spark, args.companies), read_published(spark, args.cities)


def _get_query_parameters(query: Callable) -> dict[str, object]:
    """Return a built-in query's optional parameters and their defaults."""
    parameters = inspect.signature(query).parameters.values()
    return {
        parameter.name: parameter.default
        for parameter in parameters
        if parameter.default is not parameter.empty
    }


def _parse_date_arg(text: str) -> str:
    try:
        return parse_date(text).isoformat()
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _parse_binding(text: str) -> tuple[str, str]:
    name, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return name, value


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="footfall", description="Analytics of the access log of company filings."
    )
    parser.add_argument(
        "--master", help="Spark master; by default, spark-submit decides"
    )
    parser.add_argument(
        "--out",
        help="write the resulting rows to this new Parquet folder instead of printing them",
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, command: Callable, *paths: str, period: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        for path in paths:
            if path == "networks":
                exclusive_group = subparser.add_mutually_exclusive_group(required=True)
                exclusive_group.add_argument("--networks", help=_PATHS["networks"])
                exclusive_group.add_argument("--index", help=_PATHS["index"])
            else:
                subparser.add_argument(f"--{path}", required=True, help=_PATHS[path])
        if period:
            subparser.add_argument(
                "--start",
                required=True,
                type=_parse_date_arg,
                help="first day, as yyyy-mm-dd",
            )
            subparser.add_argument(
                "--end", required=True, type=_parse_date_arg, help="last day, included"
            )
        return subparser

    add_command("ingest", _ingest, "archives", "logs", "target")

    rollup_parser = add_command(
        "rollup", _rollup, "logs", "networks", "locations", "store"
    )
    rollup_parser.add_argument(
        "--day",
        type=_parse_date_arg,
        help="the day, as yyyy-mm-dd; by default, all days",
    )

    backfill_parser = add_command(
        "backfill",
        _backfill,
        "archives",
        "logs",
        "ledger",
        "networks",
        "locations",
        "store",
        period=True,
    )
    backfill_parser.add_argument(
        "--retry-seconds",
        type=float,
        default=60,
        help="pause before a day is tried again",
    )

    add_command("build-index", _build_index, "source", "target")
    add_command(
        "erase", _erase_visitor, "typed", "store", "networks", "locations"
    ).add_argument("visitor", help="the ip as logged")
    add_command("cluster", _cluster_facts, "store", "target").add_argument(
        "--facts-per-file", type=int, default=FACTS_PER_FILE
    )

    release_parser = add_command(
        "release", _write_release, "logs", "networks", "locations", "target"
    )
    release_parser.add_argument(
        "--min-addresses", type=int, default=release.MIN_ADDRESSES
    )

    restate_parser = add_command(
        "restate", _restate, "lines", "networks", "locations", "store"
    )
    restate_parser.add_argument(
        "--preview", action="store_true", help="only show the facts that would change"
    )

    load_parser = add_command(
        "load-by-request-date",
        _load_by_request_date,
        "logs",
        "networks",
        "locations",
        "store",
    )
    load_parser.add_argument(
        "--day",
        required=True,
        type=_parse_date_arg,
        help="the file's day, as yyyy-mm-dd",
    )

    add_command(
        "refresh-months", _refresh_monthly_totals, "store", "target", period=True
    )
    add_command("type-log", _build_typed_log, "logs", "target")
    add_command(
        "summarise-visitors", _build_visitor_sketches, "logs", "target", period=True
    )

    merge_parser = add_command("merge-networks", _merge_networks, "changes", "target")
    merge_parser.add_argument(
        "--snapshot", help="start the table anew from this CSV of address blocks"
    )

    for name, command in (
        ("load-companies", _load_companies),
        ("load-cities", _load_cities),
    ):
        add_command(name, command, "source", "target").add_argument(
            "--separator", default=","
        )

    sync_parser = add_command("sync-database", _sync_database, "store")
    sync_parser.add_argument(
        "--retry-seconds",
        type=float,
        default=60,
        help="pause before a day is tried again",
    )
    for db_parser in (
        add_command("to-database", _append_to_database, "store", period=True),
        sync_parser,
    ):
        db_parser.add_argument("--url", required=True, help="JDBC address")
        db_parser.add_argument(
            "--properties",
            help="JSON file of connection properties, such as user and password",
        )
        db_parser.add_argument("--table", default=FACT_TABLE)

    add_command("search", _search, "companies").add_argument("keyword")
    add_command(
        "report", _report, "store", "companies", "cities", period=True
    ).add_argument("cik")
    add_command(
        "export", _export, "store", "companies", "cities", "target", period=True
    )

    sql_parser = add_command("sql", _sql, "store", "companies", "cities")
    sql_parser.add_argument("statement")
    sql_parser.add_argument(
        "values",
        nargs="*",
        type=_parse_binding,
        metavar="NAME=VALUE",
        help="the values of :NAME markers",
    )

    stream_parser = add_command("stream", _stream, "logs", "target")
    stream_parser.add_argument("job", choices=[*_GEOLOCATION_STREAMS, *_PLAIN_STREAMS])
    for path in ("networks", "index", "locations"):
        stream_parser.add_argument(f"--{path}", help=_PATHS[path])
    stream_parser.add_argument("--files-per-batch", type=int, default=1000)
    stream_parser.add_argument(
        "--every", help="keep running at this interval, such as '5 minutes'"
    )

    _add_query_subparsers(add_command("query", _query))
    return parser


def _add_query_subparsers(parser: argparse.ArgumentParser) -> None:
    subparsers = parser.add_subparsers(required=True, metavar="name")
    for name, query in discover_queries().items():
        summary = inspect.getdoc(query)
        subparser = subparsers.add_parser(
            name, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(query=query)
        subparser.add_argument("--data", required=True, help=_PATHS["data"])
        for parameter, default in _get_query_parameters(query).items():
            arg_type = str if default is None else type(default)
            subparser.add_argument(
                f"--{parameter}",
                type=arg_type,
                default=default,
                help="default: %(default)s",
            )
