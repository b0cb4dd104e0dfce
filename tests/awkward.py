"""Small test tables with a high density of edge-case values and combinations that tend to break queries.

All data, including the corrupted text, is synthetic.
"""

import random
from collections.abc import Iterable
from datetime import date, datetime, timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq

from footfall import defaults
from footfall.sources import schemas

SCHEMAS = {
    "access_log": schemas.ACCESS_LOG_SCHEMA,
    "log_archives": schemas.LOG_ARCHIVES_SCHEMA,
    "reissued_lines": schemas.REISSUED_LINES_SCHEMA,
    "cik_company": schemas.FILERS_SCHEMA,
    "report_requests": schemas.REPORT_REQUESTS_SCHEMA,
    "ip_networks": schemas.IP_NETWORKS_SCHEMA,
    "network_changes": schemas.NETWORK_CHANGES_SCHEMA,
    "geo_locations": schemas.LOCATIONS_SCHEMA,
    "city_coordinates": schemas.CITY_COORDINATES_SCHEMA,
}

_ARROW_TYPES = {
    "string": pa.string(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
}
_CITIES = range(1, 61)
_COMPANIES = [defaults.COMPANY] * 8 + [
    str(cik) for cik in (9, 10, 11, 1000, *range(2000, 2022))
]
_NAN = float("nan")

_EDGE_CASE_FIELDS = {
    "file_name": [
        "log20160230.csv.gz",
        "LOG20160301.csv.gz",
        "log20160301.csv",
        "log20160301xcsv.gz",
        "notes",
    ],
    "ip": [
        None,
        "",
        "ab",
        "10.1.2.4",
        "10.1.2.200",
        "10.01.2.abc",
        "256.1.2.abc",
        " 10.1.2.abc",
        "2001:db8::1",
        "10.1.2.3\n",
        "10.1.٢.abc",
        "10.1.2.é😀x",
        "0.0.0.abc",
        "255.255.255.255",
        "99.9.9.abc",
    ],
    "date": [
        None,
        "03/01/2016",
        "2016-3-1",
        "2016-02-30",
        "2046-01-01",
        "1969-12-31",
        "2016-03-01 ",
    ],
    "time": [
        None,
        "12:00",
        "24:00:00",
        "12:00:60",
        "12:00:00.5",
        "12:00:00\n",
        "02:30:00",
    ],
    "cik": [
        None,
        "",
        "0",
        "4242",
        "2001",
        "1000",
        " 9.0",
        "12345678.0",
        "1234567.0",
        "n/a",
        "é😀.0",
        "�.0",
    ],
    "accession": [None, "", "0000000000-16-000001", "00120", "-1"],
    "extention": [
        None,
        "a,b.htm",
        'say "a"',
        "résumé 😀.pdf",
        "A.HTM",
        " a.htm ",
        "x" * 3000,
    ],
    "code": [None, "200", "404.0", "400", "399.0", "OK", "-1.0", "200.00", "200.0\n"],
    "size": [
        None,
        "0.0",
        "999999999999999",
        "1000000000000000",
        "1.2e7",
        "NaN",
        "-5.0",
        "007",
    ],
    "idx": [None, "1", "2.0"],
    "crawler": [None, "1.0", "1"],
    "browser": [None, "WIN"],
}
_NAMES = [
    *(None, "", "  ", "&.", "A", "B", "AB"),
    *(
        "ACME CAPITAL",
        "acme capital",
        " Acme Capital\t",
        "ACME-CAPITAL",
        "ACME CAPITOL",
        "ACM CAPITAL",
    ),
    *(
        "O'ZED'S 3RD L.P. CAPITAL",
        "STRAßE CAPITAL",
        "CAFÉ É",
        "CAFE E",
        "TWO\nLINES CAPITAL",
    ),
    *("100% SURE_CO", "BACK\\SLASH (A+B) [X]", 'SAY "A", LTD'),
    *("LONG" * 40, "LONG" * 40 + "X", "LONG" * 20 + "GONG" + "LONG" * 19, "W" * 25),
]
_KEYWORDS = [
    *(None, "", "a", "ß", "capital", "CAPITAL ", "capitl", "e e", "zzz"),
    *("%", "_", "__%__", "a%l", "c_fé", "two_lines", "%a%c%m%e%", "l%n%g%l%x", "100%"),
    *("\\", "k\\s", "(a+b)", "[x]", "'", "."),
    *("long" * 39 + "lo", "w" * 23, "w" * 27),
]
_DATES = [
    None,
    "",
    "2016-1-1",
    "2016-02-30",
    "0001-01-01",
    "9999-12-31",
    "2016-01-01",
    "2016-03-01",
    "2016-03-14",
    "2016-03-31",
    "2016-08-15",
    "2016-10-01",
    "2016-10-31",
    "2016-12-31",
]


def arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    """Build an Arrow table from tuples and a flat Spark DDL schema string."""
    fields = [
        (name, _ARROW_TYPES[type_name])
        for name, type_name in map(str.split, schema.split(","))
    ]
    return pa.Table.from_struct_array(pa.array(list(rows), pa.struct(fields)))


def write_tables(output_dir: Path, rows_by_table: dict[str, list[tuple]]) -> str:
    """Write each table as a Parquet file and return the output directory."""
    for name, rows in rows_by_table.items():
        pq.write_table(arrow_table(rows, SCHEMAS[name]), output_dir / f"{name}.parquet")
    return str(output_dir)


def tables(seed: int = 7) -> dict[str, list[tuple]]:
    """Generate the rows of every table, keyed by table name."""
    rng = random.Random(seed)
    access_log = _generate_access_log(rng)
    networks = _generate_networks(rng)
    paths = [
        "2016/Qtr1/log20160301.zip",
        "a/b/2016/Qtr1/log20160301.zip",
        "x2016/Qtr1/log20160301.zip",
        "a/2016/Qtr2/log20160301.zip",
        "a/2016/qtr1/log20160302.zip",
    ]
    return {
        "access_log": access_log,
        "log_archives": [(path, b"no zip") for path in paths],
        "reissued_lines": _generate_issues(rng, access_log),
        "cik_company": _generate_filers(rng),
        "report_requests": _generate_submissions(rng),
        "ip_networks": networks,
        "network_changes": _generate_network_changes(rng, networks),
        "geo_locations": _generate_locations(rng),
        "city_coordinates": _generate_coordinates(rng),
    }


def _generate_access_log(rng: random.Random) -> list[tuple]:
    visitor_ips = [
        f"10.{rng.choice(_CITIES)}.{rng.randrange(4)}.{rng.choice(['abc', 'xyz'])}"
        for _ in range(90)
    ]
    # Cover year boundaries, a daylight saving transition and month boundaries.
    boundary_days = [
        date(2015, 12, 31),
        date(2016, 3, 13),
        date(2016, 10, 1),
        date(2016, 10, 31),
        date(2017, 1, 1),
    ]
    regular_days = [date(2016, 1, 1) + timedelta(days) for days in range(0, 366, 6)]
    rows = []
    for visit in range(500):
        ip = visitor_ips[0] if visit % 3 == 0 else rng.choice(visitor_ips)
        day = rng.choice(boundary_days if visit % 4 == 0 else regular_days)
        requested_at = datetime(
            day.year,
            day.month,
            day.day,
            rng.choice([0, 1, 12, 23]),
            rng.choice([0, 29, 59]),
            59,
        )
        is_burst = visit % 100 == 0
        company = rng.choice(_COMPANIES)
        for _ in range(120 if is_burst else rng.randrange(1, 10)):
            requested_at += timedelta(
                seconds=rng.choice(
                    [0, 1, 4] if is_burst else [0, 1, 60, 1799, 1800, 1801]
                )
            )
            company = company if rng.random() < 0.5 else rng.choice(_COMPANIES)
            file_date = requested_at + timedelta(
                days=rng.choice([0] * 30 + [1, 1, 2, 30, 31, -1])
            )
            fields = dict.fromkeys(("file_name", *schemas.LOG_FIELDS), "0.0") | {
                "file_name": f"log{file_date:%Y%m%d}.csv.gz",
                "ip": ip,
                "date": f"{requested_at:%Y-%m-%d}",
                "time": f"{requested_at:%H:%M:%S}",
                "cik": f"{company}.0",
                "accession": f"{company:0>10}-16-{min(rng.randrange(8), rng.randrange(8)):06}",
                "code": "200.0",
                "size": f"{rng.randrange(500)}.0",
                "idx": rng.choice(["0.0", "1.0"]),
                "zone": None,
            }
            fields |= {
                name: rng.choice(values)
                for name, values in _EDGE_CASE_FIELDS.items()
                if rng.random() < 0.03
            }
            row = tuple(fields.values())
            redelivered = (
                f"log{file_date + timedelta(days=1):%Y%m%d}.csv.gz",
                *row[1:],
            )
            rows += [
                row,
                *rng.choices([[], [row], [redelivered]], weights=[20, 1, 1])[0],
            ]
    rng.shuffle(rows)
    return rows


def _generate_issues(rng: random.Random, access_log: list[tuple]) -> list[tuple]:
    csv_safe_rows = [
        row[1:]
        for row in access_log
        if not any(char in (value or "") for value in row for char in '"\n')
    ]
    malformed_lines = [
        "",
        "junk",
        ",,,",
        "#10.1.2.abc,,,,9.0",
        ",".join(schemas.LOG_FIELDS),
        '10.1.2.abc,"",,"a\\","9.0"',
    ]

    def generate_line() -> str:
        fields = [
            f'"{value}"' if "," in (value or "") else value or ""
            for value in rng.choice(csv_safe_rows)
        ]
        return ",".join([*fields, "extra", "1.0"][: rng.choice([15, 15, 15, 4, 5, 17])])

    file_versions = [
        ("log20160313.csv.gz", datetime(2016, 3, 13, 2, 30), 80),
        ("log20160313.csv.gz", datetime(2016, 3, 13, 2, 30, 0, 1), 200),
        ("log20161001.csv.gz", datetime(2016, 11, 1), 50),
        ("log20161001.csv.gz", datetime(2016, 11, 2), 0),
        ("log20140505.csv.gz", datetime(2016, 5, 5), 30),
        ("log20160231.csv.gz", datetime(2016, 5, 5), 10),
    ]
    rows = []
    for file_name, issued_at, n_lines in file_versions:
        lines = [
            rng.choice(["", generate_line()]),
            *(generate_line() for _ in range(n_lines)),
            *(malformed_lines if n_lines else []),
        ]
        rows += [
            (file_name, issued_at, 1 + 2 * position, text)
            for position, text in enumerate(lines)
        ]
    return rows


def _generate_filers(rng: random.Random) -> list[tuple]:
    ciks = [*_COMPANIES, *map(str, range(3000, 3030))]
    rows = [(rng.choice(ciks).zfill(rng.choice([0, 10])), name) for name in _NAMES * 2]
    rows += [(str(cik), "COMMON CAPITAL") for cik in range(3020, 3035)]
    return (
        rows
        + rows[:5]
        + [
            (cik, "BAD KEY CAPITAL")
            for cik in (None, "", "000", "12a", " 9", "9\n", "٢")
        ]
    )


def _generate_submissions(rng: random.Random) -> list[tuple]:
    ciks = [*_COMPANIES, None, "", "0009", " 9", "77"]
    forms = [
        ("name", keyword, selector)
        for keyword in _KEYWORDS
        for selector in (None, rng.choice(ciks))
    ]
    forms += [
        (rng.choice(["cik", "cik", "CIK", None]), *rng.choices(ciks, k=2))
        for _ in range(200)
    ]
    return [
        (request_id, datetime(2017, 1, 1), *form, *rng.choices(_DATES, k=2))
        for request_id, form in enumerate(forms)
    ]


def _generate_networks(rng: random.Random) -> list[tuple]:
    city_by_cidr = {f"10.{city}.0.0/16": city for city in _CITIES if city % 17}
    for city in _CITIES:
        subnet = rng.choice(
            ["0.0/23", "1.0/24", "2.0/32", "2.128/25", "3.0/24", "255.0/24", "0.0/17"]
        )
        city_by_cidr[f"10.{city}.{subnet}"] = rng.choice(
            [None, city, city + 1, rng.choice(_CITIES)]
        )
    city_by_cidr |= {
        "10.0.0.0/11": 5,
        "0.0.0.0/8": 6,
        "1.0.0.0/8": 6,
        "255.255.255.255/32": 7,
        "255.255.0.0/16": 99,
    }
    invalid_cidrs = [
        "10.1.2.1/24",
        "10.01.0.0/16",
        "10.1.0.0/016",
        "10.1.0.0/33",
        "10.1.2.0/24\n",
        "10.1.0.0",
        "::/0",
    ]
    city_by_cidr |= dict.fromkeys(invalid_cidrs, 8)
    coordinates = [
        (10.0, 179.5),
        (12.0, -179.0),
        (90.0, 20.0),
        (None, 1.0),
        (_NAN, 1.0),
        (91.0, 1.0),
    ]
    return [
        (network, city, *rng.choice(coordinates))
        for network, city in city_by_cidr.items()
    ]


def _generate_network_changes(rng: random.Random, networks: list[tuple]) -> list[tuple]:
    cidrs = [row[0] for row in networks[::3]] + ["10.2.0.0/15", "99.0.0.0/8", "junk"]
    dates = [date(2015, 1, 1), date(2016, 3, 13), date(2016, 7, 1), date(2016, 10, 1)]
    operations = ["upsert"] * 6 + ["delete"] * 3 + [None, "UPSERT"]
    rows = [
        (
            change_id,
            rng.choice(dates),
            rng.choice(cidrs),
            rng.choice(operations),
            rng.choice([None, 1, 2, 3]),
        )
        for change_id in range(150)
    ]
    return rows + rows[:10]


def _generate_locations(rng: random.Random) -> list[tuple]:
    time_zones = [
        "America/New_York",
        "Asia/Kolkata",
        "Pacific/Auckland",
        "UTC",
        "EST",
        "No/Where",
        "+02:00",
        "utc",
        None,
    ]
    return [
        (
            city,
            rng.choice(["NA", "EU", None]),
            "Land",
            rng.choice(["NA", "XB", "xb", None]),
            'A, "B"',
            rng.choice(["North", "", None]),
            f"Città {city}",
            rng.choice(time_zones),
        )
        for city in _CITIES
        if city % 19
    ]


def _generate_coordinates(rng: random.Random) -> list[tuple]:
    def generate_lat_lon(city: int) -> tuple[float, float]:
        """Return coordinates near the North Pole, near the antimeridian, along a meridian or at a fixed point."""
        return [
            (90 - rng.random() * 0.8, rng.uniform(-180, 180)),
            (rng.uniform(-0.4, 0.4), rng.choice([-1, 1]) * (180 - rng.random() * 0.7)),
            (40 + city * 0.06, 10.3),
            (-33.5, 70.25),
        ][city % 4]

    rows = [
        (
            city,
            "NA",
            'Land, "The"',
            rng.choice(["North ", "", None]),
            f"Città {city}",
            *generate_lat_lon(city),
        )
        for city in _CITIES
        if city % 7
    ]
    conflicting_rows = [(*rows[4][:5], 1.0, 1.0), (*rows[5][:4], None, *rows[5][5:])]
    invalid_rows = [
        (*rows[6][:5], _NAN, 1.0),
        (7, *rows[7][1:5], 90.5, 1.0),
        (None, *rows[8][1:]),
        (14, *rows[9][1:6], None),
    ]
    return [
        *rows,
        *rows[:3],
        *conflicting_rows,
        *invalid_rows,
        (21, None, None, None, None, -90.0, 180.0),
    ]
