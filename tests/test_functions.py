"""Test column expressions against fixed cases and Python's standard library."""

import ipaddress
import re
from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, struct

from footfall.functions import addresses, dates, fields, names
from footfall.period import Period
from tests.support import table

# Each example is a whole table, so a few of them cover many values.
hypothesis_settings = settings(
    max_examples=8, deadline=None, derandomize=True, database=None
)


def evaluate(spark, function, inputs):
    """Apply a column function to each input (a string or tuple of strings) and collect the results."""
    rows = [value if isinstance(value, tuple) else (value,) for value in inputs]
    df = table(
        spark,
        rows,
        ", ".join(f"c{position} string" for position in range(len(rows[0]))),
    )
    return [value for (value,) in df.select(function(*map(col, df.columns))).collect()]


CASES = {
    addresses.unmask_ip: {
        "10.1.2.abc": "10.1.2.0",
        "10.1.2.4": "10.1.0",
        "ab": ".0",
        "": ".0",
        None: None,
    },
    addresses.address_number: {
        "0.0.0.0": 0,
        "255.255.255.255": 2**32 - 1,
        "256.1.1.0": None,
        "10.01.1.0": None,
        "10.9..0": None,
        "10.1.1.0\n": None,
    },
    addresses.prefix_length: {
        "0.0.0.0/0": 0,
        "1.2.3.4/32": 32,
        "1.2.3.4/33": None,
        "1.0.0.0/08": None,
        "::/0": None,
    },
    fields.accession_filer: {
        "0000004242-16-000001": "4242",
        "0000000000-16-1": "",
        "00120": "120",
        None: None,
    },
    fields.company_key: {
        ("1234567.0", None): "1234567",
        ("1111111", None): "11111",
        ("0", None): "",
        ("12345678.0", "0000004242-16-000001"): "4242",
        ("12345678.0", None): None,
        (None, "0000004242-16-000001"): None,
    },
    fields.field_number: {
        "200.0": 200,
        "007": 7,
        "9" * 15: 10**15 - 1,
        "9" * 16: None,
        "-1.0": None,
        "1.2e7": None,
    },
    fields.flag_value: {"1.0": True, "0.0": False, "1": None, None: None},
    dates.strict_date: {
        "2016-02-29": date(2016, 2, 29),
        "2015-02-29": None,
        "2016-2-9": None,
        "2016-02-09T": None,
    },
    dates.file_day: {
        "log20160401.csv.gz": date(2016, 4, 1),
        "log20160431.csv.gz": None,
        "log20160401.zip": None,
    },
    dates.request_time: {
        ("2016-03-13", "02:30:00"): datetime(2016, 3, 13, 2, 30),
        ("2016-03-13", "24:00:00"): None,
        ("2016-03-13", "02:30"): None,
        (None, "02:30:00"): None,
    },
    names.title_case: {
        "O'ZED'S 3RD L.P. FUND": "O'Zed'S 3Rd L.P. Fund",
        "ÉCOLE-ØST": "École-Øst",
        "": "",
        None: None,
    },
    names.upper_case: {"straße é i": "STRASSE É I"},
    names.name_core: {"A.B-É 3&": "ABÉ3", " .": ""},
}


@pytest.mark.parametrize("function", CASES, ids=lambda function: function.__name__)
def test_fixed_cases(spark, function):
    assert evaluate(spark, function, CASES[function]) == list(CASES[function].values())


def test_archive_location_uses_calendar_quarter(spark):
    actual = evaluate(
        spark,
        lambda day: dates.archive_location(day.cast("date")),
        ["2016-03-31", "2016-04-01"],
    )
    assert actual == ["2016/Qtr1/log20160331.zip", "2016/Qtr2/log20160401.zip"]


def test_epoch_seconds_ignore_session_daylight_saving_time(spark):
    timestamps = ["1969-12-31 23:59:59", "2016-03-13 02:30:00", "2016-11-06 01:30:00"]

    def round_trip(text):
        epoch_seconds = dates.to_epoch_seconds(text.cast("timestamp_ntz"))
        return struct(
            epoch_seconds, dates.from_epoch_seconds(epoch_seconds).cast("string")
        )

    expected = [
        ((datetime.fromisoformat(text) - datetime(1970, 1, 1)).total_seconds(), text)
        for text in timestamps
    ]
    assert evaluate(spark, round_trip, timestamps) == expected


@hypothesis_settings
@given(st.lists(st.text("AbZéÖ3'.&- \t\n\xa0", max_size=12), min_size=40, max_size=40))
def test_name_normalization_matches_python_strip_and_title(spark, raw_names):
    actual = evaluate(
        spark, lambda name: names.title_case(names.strip_name(name)), raw_names
    )
    assert actual == [text.strip().title() for text in raw_names]


@hypothesis_settings
@given(
    st.lists(
        st.lists(st.integers(0, 270) | st.just("01"), min_size=4, max_size=5),
        min_size=40,
        max_size=40,
    )
)
def test_address_parsing_matches_python_ipaddress(spark, octets):
    def parse_ipv4(text):
        try:
            return int(ipaddress.IPv4Address(text))
        except ValueError:
            return None

    raw_ips = [".".join(map(str, parts)) for parts in octets]
    assert evaluate(spark, addresses.address_number, raw_ips) == [
        parse_ipv4(text) for text in raw_ips
    ]


@hypothesis_settings
@given(
    st.lists(
        st.tuples(st.text("AE\\.(\n😀", max_size=6), st.text("AE\\.(%_", max_size=3)),
        min_size=40,
        max_size=40,
    )
)
def test_keywords_support_like_wildcards_without_escaping(spark, pairs):
    def matches(name, keyword):
        pattern = "".join(
            {"%": ".*", "_": "."}.get(char, re.escape(char)) for char in keyword
        )
        return re.search(pattern, name, re.DOTALL) is not None

    assert evaluate(spark, names.contains_keyword, pairs) == [
        matches(*pair) for pair in pairs
    ]


def test_keyword_with_many_wildcards_avoids_catastrophic_backtracking(spark):
    assert evaluate(spark, names.contains_keyword, [("A" * 400, "A%" * 60 + "B")]) == [
        False
    ]


@pytest.mark.parametrize(
    "text", ["2016-1-1", "20160101", "2016-02-30", "2016-01-01 ", "", "2016-W01-1"]
)
def test_malformed_dates_are_rejected(text):
    with pytest.raises(ValueError):
        Period.parse("2016-01-01", text)


def test_period_includes_both_bounds_and_is_empty_when_reversed():
    assert list(Period.parse("2016-02-28", "2016-03-01")) == [
        date(2016, 2, 28),
        date(2016, 2, 29),
        date(2016, 3, 1),
    ]
    assert list(Period.parse("2016-03-01", "2016-02-28")) == []
