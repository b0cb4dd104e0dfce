"""Test queries on small synthetic datasets against hand-computed results. Most cases cover boundary values."""

from datetime import date, datetime
from typing import NamedTuple

import pytest

from footfall.catalogue import discover_queries
from tests.awkward import SCHEMAS, write_tables
from tests.support import request, collect_sorted_rows

QUERIES = discover_queries()


def make_date(month_day: str) -> date:
    return date.fromisoformat(f"2016-{month_day}")


def at(time: str) -> datetime:
    return datetime.fromisoformat(f"2016-03-01 {time}")


def hits(
    count: int = 1,
    city: int = 1,
    cik: int = 1,
    day: str = "03-01",
    **overrides: str | None,
) -> list[tuple]:
    """Build ``count`` identical requests from a city for a company, at noon unless ``time`` is given."""
    return [
        request(
            f"2016-{day}", **{"ip": f"10.{city}.0.abc", "cik": f"{cik}.0", **overrides}
        )
    ] * count


def make_visitor_requests(ip: str, *ciks: int) -> list[tuple]:
    """Build a request from ``ip`` for each CIK, at one-minute intervals."""
    return [
        row
        for minute, cik in enumerate(ciks)
        for row in hits(cik=cik, ip=ip, time=f"12:{minute:02}:00")
    ]


def make_round_robin_requests(count: int, ip: str, companies: int = 1) -> list[tuple]:
    """Build ``count`` requests at one-minute intervals, cycling through CIKs 1 to ``companies``."""
    return [
        hits(cik=n % companies + 1, ip=ip, time=f"{n // 60:02}:{n % 60:02}:00")[0]
        for n in range(count)
    ]


def form(
    request_id: int, method: str, keyword: str, start: str = "03-01", end: str = "03-31"
) -> tuple:
    return (
        request_id,
        datetime(2017, 1, 1),
        method,
        keyword,
        None,
        f"2016-{start}",
        f"2016-{end}",
    )


# IP addresses in 10.N.x.x map to city N. Cities 2 and 3 are 22 and 111 km east of city 1 along the equator.
# City 4 has no country or coordinates, and city 5 appears only in ip_networks.
LOOKUP_TABLES = {
    "ip_networks": [(f"10.{city}.0.0/16", city, 10.0, 179.0) for city in range(1, 6)],
    "geo_locations": [
        (1, "EU", "Europe", "AA", "A-land", "North", "One", "Europe/Berlin"),
        (2, "EU", "Europe", "AA", "A-land", "South", "Two", "Europe/Berlin"),
        (3, "NA", "America", "NA", "N-land", "North", "Three", "America/Los_Angeles"),
        (4, None, None, None, None, None, "Four", None),
    ],
    "city_coordinates": [
        (city, None, None, None, f"C{city}", 0.0, lng)
        for city, lng in ((1, 0.0), (2, 0.2), (3, 1.0))
    ],
}
CITY_1_START_IP = 10 * 2**24 + 2**16
NETWORK_CHANGES = [
    (1, make_date("03-02"), "10.1.0.0/24", "upsert", 2),
    (2, make_date("03-04"), "10.1.0.0/24", "delete", None),
]
FILER_NAMES = [
    ("1", "Acme Capital"),
    ("2", "ACME-CAPITAL"),
    ("2", "Zed"),
    ("3", "Z.E.D."),
    ("4", "Acme Capitol"),
]
ROBOT_REQUESTS = [
    *make_round_robin_requests(500, "10.1.0.aaa"),
    *make_round_robin_requests(501, "10.1.0.bbb"),
    *make_round_robin_requests(50, "10.5.0.ccc", companies=50),
    *make_round_robin_requests(51, "10.5.0.ddd", companies=51),
    *hits(25, ip="10.1.0.eee"),
    *hits(26, ip="10.1.0.fff"),
    *hits(ip="10.1.0.ggg", crawler="1.0"),
]
VISITOR_REQUESTS = [
    *make_visitor_requests("10.1.0.aaa", 1, 2, 1, 2),
    *make_visitor_requests("10.2.0.bbb", 1, 3),
    *make_visitor_requests("10.3.0.ccc", 2),
]
FORM_TABLES = {
    "access_log": [
        *hits(2, day="02-29"),
        *hits(3),
        *hits(4, city=3, day="03-31"),
        *hits(9, city=4, day="04-01"),
    ],
    "report_requests": [
        form(1, "cik", "1"),
        form(2, "cik", "1", "03-02", "03-30"),
        form(3, "cik", "1", "03-31", "04-01"),
    ],
}


class Example(NamedTuple):
    query: str
    tables: dict[str, list[tuple]]
    expected: list[tuple]


def example(
    query: str, log_rows: list[tuple], expected: list[tuple], **tables: list[tuple]
) -> Example:
    return Example(query, {"access_log": log_rows, **tables}, expected)


EXAMPLES = [
    example(
        "daily_facts",
        [
            *hits(3, ip="10.1.38.abc"),
            *hits(2, cik=2, ip="10.1.38.abc"),
            *hits(2, ip="10.1.20.abc"),
        ],
        [(1, "1", 5, make_date("03-01"), "AA"), (1, "2", 2, make_date("03-01"), "AA")],
    ),
    Example(
        "batch_country_reports",
        FORM_TABLES,
        [(1, "1", "AA", 3), (1, "1", "NA", 4), (3, "1", None, 9), (3, "1", "NA", 4)],
    ),
    Example(
        "batch_top_city_reports",
        FORM_TABLES,
        [
            (1, 1, 2, 3, "C1", 0.0, 0.0),
            (1, 3, 1, 4, "C3", 0.0, 1.0),
            (3, 3, 2, 4, "C3", 0.0, 1.0),
        ],
    ),
    example(
        "release_protected_totals",
        [
            row
            for cik, city, address_count in [
                (1, 1, 5),
                (1, 2, 4),
                (2, 1, 3),
                (2, 2, 2),
                (2, 3, 4),
                (2, 4, 1),
            ]
            for subnet in range(address_count)
            for row in hits(2, cik=cik, ip=f"10.{city}.{subnet}.abc")
        ],
        [
            ("1", make_date("01-01"), "city", "AA", 1, 10, 5),
            ("2", make_date("01-01"), "country", "AA", None, 10, 5),
            ("2", make_date("01-01"), "world", None, None, 10, 5),
        ],
    ),
    example(
        "visitor_sessions",
        [*hits(2), *hits(cik=2, time="12:30:00"), *hits(time="13:00:01")],
        [
            ("10.1.0.abc", at("12:00:00"), at("12:30:00"), 3, 2, 1, 30),
            ("10.1.0.abc", at("13:00:01"), at("13:00:01"), 1, 1, 1, 10),
        ],
    ),
    example(
        "robot_visitor_days",
        ROBOT_REQUESTS,
        [
            ("10.1.0.bbb", make_date("03-01"), 501, 1, 1, False),
            ("10.1.0.fff", make_date("03-01"), 26, 1, 26, False),
            ("10.1.0.ggg", make_date("03-01"), 1, 1, 1, True),
            ("10.5.0.ddd", make_date("03-01"), 51, 51, 1, False),
        ],
    ),
    example("human_country_totals", ROBOT_REQUESTS, [("1", "AA", 1053, 528, 525, 2)]),
    example(
        "index_to_document_funnel",
        [
            *hits(2, idx="1.0"),
            *hits(time="12:30:00"),
            *hits(city=2, idx="1.0"),
            *hits(city=2, time="12:30:01"),
        ],
        [("1", 2, 1, 0.5, 1800.0)],
    ),
    example(
        "top_filings",
        [
            *hits(3, accession="a"),
            *hits(accession="b"),
            *hits(city=2, accession="b"),
            *hits(accession="c", code="404.0"),
        ],
        [("1", "a", 2, 1, 3, 30), ("1", "b", 1, 2, 2, 20)],
    ),
    example(
        "investor_leads",
        [
            *hits(accession="a"),
            *hits(day="03-02", accession="b", ip="10.1.0.xyz"),
            *hits(city=2, accession="a"),
            *hits(city=2, day="03-02", accession="b", crawler="1.0"),
            *hits(city=3, accession="a"),
            *hits(city=3, day="03-02", accession="a"),
        ],
        [("1", "10.1.0.0", 1, 2, 2, make_date("03-02"), 1, "AA", 1)],
    ),
    example(
        "city_interest_lift",
        [*hits(5), *hits(4, city=2, cik=2), *hits(city=3, cik=2)],
        [("1", 1, 5, 2.5, 2.0)],
    ),
    example(
        "audience_concentration",
        [*hits(4), *hits(city=2), *hits(3, cik=2), *hits(city=2, cik=2)],
        [("1", 5, 2, 0.8, 0.68, 1), ("2", 4, 2, 0.75, 0.625, 2)],
    ),
    example(
        "geo_hierarchy_totals",
        [*hits(2), *hits(3, city=2)],
        [
            ("1", "city", "EU", "AA", "North", 1, 2),
            ("1", "city", "EU", "AA", "South", 2, 3),
            ("1", "continent", "EU", None, None, None, 5),
            ("1", "country", "EU", "AA", None, None, 5),
            ("1", "region", "EU", "AA", "North", None, 2),
            ("1", "region", "EU", "AA", "South", None, 3),
            ("1", "world", None, None, None, None, 5),
        ],
    ),
    example(
        "top_companies_per_city",
        [*hits(2), *hits(cik=9), *hits(cik=10)],
        [
            (1, "1", 1, 2, 0.5, "Acme Capital"),
            (1, "10", 2, 1, 0.25, None),
            (1, "9", 3, 1, 0.25, None),
        ],
        cik_company=FILER_NAMES,
    ),
    example(
        "map_tiles",
        [*hits(2), *hits(3, city=2)],
        [
            ("1", 2, 3, 0, 5, 2),
            ("1", 5, 24, 0, 2, 1),
            ("1", 5, 31, 0, 3, 1),
            ("1", 8, 192, 0, 2, 1),
            ("1", 8, 255, 0, 3, 1),
        ],
        city_coordinates=[
            (1, None, None, None, "C1", 89.0, 90.0),
            (2, None, None, None, "C2", 90.0, 180.0),
        ],
    ),
    example(
        "local_hour_profile",
        [
            *hits(3, day="03-26"),
            *hits(day="03-27"),
            *hits(city=3, time="07:59:59"),
            *hits(city=4),
        ],
        [("AA", 6, 13, 3, 0.75), ("AA", 7, 14, 1, 0.25), ("NA", 1, 23, 1, 1.0)],
    ),
    example(
        "fill_city_centres",
        [],
        [(4, 2, 0.0, -175.0)],
        ip_networks=[
            ("10.1.0.0/16", 1, 5.0, 5.0),
            ("10.4.0.0/16", 4, 0.0, 170.0),
            ("10.4.0.0/24", 4, 0.0, -160.0),
        ],
    ),
    example(
        "city_catchment",
        [*hits(2), *hits(5, city=3, cik=2), *hits(9, city=4)],
        [(1, 2, 2, 2, 1), (2, 3, 0, 7, 2), (3, 2, 5, 5, 1)],
    ),
    example(
        "metro_areas",
        [*hits(2), *hits(5, city=2)],
        [(1, 2, 2, 2, 7), (2, 5, 2, 2, 7), (3, 0, 3, 1, 0)],
    ),
    example(
        "roadshow_cities",
        [
            *hits(5),
            *hits(city=2),
            *hits(2, city=3),
            *hits(cik=2),
            *hits(3, city=3, cik=2),
        ],
        [("1", 1, 2, 8, 1.0), ("2", 1, 3, 3, 0.75), ("2", 2, 1, 1, 1.0)],
    ),
    example(
        "attention_spikes",
        [
            # Six requests every other day give a mean and standard deviation of 3, so only counts above 12 are spikes.
            *(
                row
                for day in range(2, 30, 2)
                for cik in (1, 2)
                for row in hits(6, cik=cik, day=f"02-{day:02}")
            ),
            *hits(12),
            *hits(6, cik=2),
            *hits(7, city=2, cik=2),
        ],
        [("2", make_date("03-01"), 13, 3.0, 3.0, 2)],
    ),
    example(
        "interest_streaks",
        [
            hits(day=day)[0]
            for day in ("03-06", "03-07", "03-20", "03-21", "04-04", "04-11", "04-18")
        ],
        [("1", 1, make_date("02-29"), make_date("03-21"), 4, 4)],
    ),
    example(
        "company_weekly_trend",
        [*hits(4, day="03-06"), *hits(2, day="03-14")],
        [
            ("1", make_date("02-29"), 4, None, 4.0, 4),
            ("1", make_date("03-07"), 0, -4, 2.0, 4),
            ("1", make_date("03-14"), 2, 2, 2.0, 6),
        ],
    ),
    example(
        "rising_cities",
        [*hits(2, day="03-31"), *hits(3, day="04-01"), *hits(day="10-01")],
        [
            ("1", make_date("04-01"), 1, 1, 3, 2, 1, 0.5),
            ("1", make_date("10-01"), 1, 1, 1, 0, 1, None),
        ],
    ),
    example(
        "rolling_unique_visitors",
        [
            hits(day=f"03-{day}", ip=f"10.1.0.a{day}")[0]
            for day in ("01", "07", "08", "29")
        ],
        [
            ("AA", make_date("03-01"), 1, 1, 1),
            ("AA", make_date("03-07"), 1, 2, 2),
            ("AA", make_date("03-08"), 1, 2, 3),
            ("AA", make_date("03-29"), 1, 1, 3),
        ],
    ),
    example(
        "visitor_retention",
        [*hits(2), *hits(city=2, day="03-31"), *hits(day="05-01")],
        [
            ("1", make_date("03-01"), 0, 2, 2, 1.0),
            ("1", make_date("03-01"), 2, 1, 2, 0.5),
        ],
    ),
    example(
        "filing_attention_decay",
        [
            *hits(day="02-01", crawler="1.0"),
            *hits(),
            *hits(day="03-07"),
            *hits(2, day="03-08"),
        ],
        [("0000000042-16-000001", make_date("03-01"), 4, 2, 6, 7)],
    ),
    example(
        "facts_as_of_day",
        [hits(day=f"03-0{day}")[0] for day in range(1, 5)],
        [
            (city, "1", 1, make_date(day), "AA")
            for city, day in ((1, "03-01"), (1, "03-04"), (2, "03-02"), (2, "03-03"))
        ],
        network_changes=NETWORK_CHANGES,
    ),
    example(
        "network_history",
        [],
        [
            ("10.1.0.0/16", None, None, 1),
            ("10.1.0.0/24", make_date("03-02"), make_date("03-04"), 2),
        ],
        ip_networks=LOOKUP_TABLES["ip_networks"][:1],
        network_changes=[
            *NETWORK_CHANGES,
            (3, make_date("03-03"), "10.1.0.0/24", "upsert", 2),
        ],
    ),
    example(
        "merge_network_changes",
        [],
        [("10.1.0.0/16", None, 4)],
        ip_networks=LOOKUP_TABLES["ip_networks"][:1],
        network_changes=[
            *NETWORK_CHANGES,
            (4, make_date("05-01"), "10.1.0.0/16", "upsert", None),
            (5, make_date("04-01"), "10.1.0.0/16", "delete", 1),
        ],
    ),
    example(
        "relocation_impact",
        [*hits(3), *hits(ip="10.1.1.abc")],
        [(1, 2, 1, 3)],
        network_changes=NETWORK_CHANGES[:1],
    ),
    example(
        "flatten_ip_ranges",
        [],
        [
            (CITY_1_START_IP, CITY_1_START_IP + 255, 1),
            (CITY_1_START_IP + 512, CITY_1_START_IP + 2**17 - 1, 1),
        ],
        ip_networks=[
            (cidr, city, None, None)
            for cidr, city in (
                ("10.1.0.0/16", 1),
                ("10.1.1.0/24", None),
                ("10.2.0.0/16", 1),
            )
        ],
    ),
    example(
        "geolocate_addresses",
        [*hits(2), *hits(ip="10.5.255.255"), *hits(city=6), *hits(ip="junk")],
        [
            ("10.1.0.abc", "10.1.0.0", "10.1.0.0/16", 1, "located", 2),
            ("10.5.255.255", "10.5.255.255", "10.5.0.0/16", 5, "located", 1),
            ("10.6.0.abc", "10.6.0.0", None, None, "no_block", 1),
            ("junk", ".0", None, None, "bad_address", 1),
        ],
    ),
    example(
        "unlocated_networks",
        [*hits(6), *hits(2, ip="10.1.1.abc"), *hits(2, city=6), *hits(city=7)],
        [
            ("10.1.0.0/16", 8, 2, 1, 0.25, 1),
            ("10.6.0.0/16", 2, 2, 1, 1.0, 1),
            ("10.7.0.0/16", 1, 1, 1, 1.0, 3),
        ],
        ip_networks=[("10.1.0.0/24", 1, None, None)],
    ),
    example(
        "daily_file_audit",
        [
            *hits(2),
            *hits(time="noon"),
            *hits(day="03-02", date="2016-03-01"),
            *hits(day="03-02", date="2016-03-03"),
        ],
        [(make_date("03-01"), 3, 1, 0, 0, 1), (make_date("03-02"), 2, 0, 1, 1, 1)],
    ),
    example(
        "misread_company_keys",
        [request(cik="123")] * 2,
        [("123", "1", 2, True)],
        cik_company=[*FILER_NAMES, ("123", "X")],
    ),
    example(
        "co_viewed_peers",
        [
            *VISITOR_REQUESTS,
            *hits(cik=7),
            *hits(cik=8, time="12:30:00"),
            *hits(cik=9, time="13:00:01"),
        ],
        [
            ("1", "2", 1, 2, 2 / 3),
            ("1", "3", 2, 1, 1 / 3),
            ("2", "1", 1, 1, 1.0),
            ("7", "8", 1, 1, 1.0),
        ],
    ),
    example(
        "peer_city_prospects", VISITOR_REQUESTS, [("1", 3, 1, 1, 1), ("2", 2, 1, 1, 1)]
    ),
    example("peer_communities", VISITOR_REQUESTS, [("1", "1", 2), ("2", "1", 2)]),
    example(
        "frequent_company_sets",
        [
            row
            for subnet, ciks in enumerate([(1, 2, 3)] * 4 + [(1, 2)] + [(3,)] * 5)
            for row in make_visitor_requests(f"10.1.{subnet}.abc", *ciks)
        ],
        [("1", "2", None, 5, 0.5)],
    ),
    example(
        "batch_company_search",
        [],
        [
            ("E_CAPITAL", 2, 2, 2, "ACME CAPITAL"),
            ("NONE", 1, 0, 0, None),
            ("Z%D", 1, 2, 2, "Z.E.D."),
        ],
        cik_company=FILER_NAMES,
        report_requests=[
            form(i, "name", keyword)
            for i, keyword in enumerate(["e_capital", "E_Capital", "z%d", "none"])
        ],
    ),
    example(
        "keyword_country_totals",
        [*hits(2), *hits(3, cik=2), *hits(cik=4)],
        [("AA", 5, 2, "2")],
        cik_company=FILER_NAMES,
    ),
    example(
        "fuzzy_company_suggestions",
        [],
        [("CAPITEL", "1", 1, 1), ("CAPITEL", "4", 1, 2), ("CAPITEL", "5", 2, 3)],
        cik_company=[*FILER_NAMES, ("5", "Capitols"), ("6", "Kapitols")],
        report_requests=[form(1, "name", "capitel")],
    ),
    example(
        "search_autocomplete",
        hits(2, cik=2),
        [("ACM", "1", 2, 0), ("ACM", "2", 1, 2), ("ACME", "1", 1, 0)],
        cik_company=[("1", "Acme Co"), ("2", "An ACM")],
    ),
    example(
        "log_field_profile",
        [
            *hits(2, day="03-01", extention="b.htm", code=None, browser=None),
            *hits(
                1,
                day="03-31",
                extention="B.htm",
                code=None,
                browser=None,
                zone="😀😀😀😀",
            ),
            *hits(1, day="03-31", extention="B.htm", cik=2, browser=None),
            request("2016-02-30"),
        ],
        [
            (make_date("03-01"), field, 4, *profile)
            for field, *profile in [
                ("accession", 0, 1, 20, "0000000042-16-000001", 4),
                ("browser", 4, 0, None, None, 0),
                ("cik", 0, 2, 3, "1.0", 3),
                ("code", 3, 1, 5, "200.0", 1),
                ("crawler", 0, 1, 3, "0.0", 4),
                ("date", 0, 2, 10, "2016-03-01", 2),
                ("extention", 0, 2, 5, "B.htm", 2),
                ("find", 0, 1, 3, "0.0", 4),
                ("idx", 0, 1, 3, "0.0", 4),
                ("ip", 0, 1, 10, "10.1.0.abc", 4),
                ("noagent", 0, 1, 3, "0.0", 4),
                ("norefer", 0, 1, 3, "0.0", 4),
                ("size", 0, 1, 4, "10.0", 4),
                ("time", 0, 1, 8, "12:00:00", 4),
                ("zone", 0, 2, 4, "0.0", 3),
            ]
        ],
    ),
    example(
        "similar_company_names",
        [],
        [("1", "2", 0), ("1", "4", 1), ("2", "3", 0), ("2", "4", 1)],
        cik_company=FILER_NAMES,
    ),
    example(
        "company_families",
        [*hits(2), *hits(cik=3)],
        [("1", "1", 3, 3), ("2", "1", 3, 3), ("3", "1", 3, 3), ("4", "4", 1, 0)],
        cik_company=FILER_NAMES,
    ),
]


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory, pool):
    """Submit the queries for all selected tests and return their futures, keyed by query name."""

    def run_query(case, folder):
        tables = dict.fromkeys(SCHEMAS, []) | LOOKUP_TABLES | case.tables
        return collect_sorted_rows(
            QUERIES[case.query](spark.newSession(), write_tables(folder, tables))
        )

    cases = [
        item.callspec.params["case"]
        for item in request.session.items
        if item.module is request.module
    ]
    return {
        case.query: pool.submit(run_query, case, tmp_path_factory.mktemp("example"))
        for case in cases
    }


@pytest.mark.parametrize("case", EXAMPLES, ids=lambda case: case.query)
def test_query_returns_expected_rows(results, case):
    def round_floats(rows):
        return [
            tuple(
                round(value, 9) if isinstance(value, float) else value for value in row
            )
            for row in rows
        ]

    assert round_floats(results[case.query].result()) == round_floats(case.expected)
