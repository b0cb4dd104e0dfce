"""Tests for edge cases in the map report."""

import json
import random
from collections import Counter
from datetime import date, datetime

import pytest

from footfall.period import Period
from footfall.reports import company, sql_access, submissions
from footfall.search.keywords import search
from footfall.sources import schemas
from footfall.sources.fact_store import fact_store
from footfall.sources.files import write_table
from footfall.sources.json_records import write_json
from tests.support import get_physical_plan, collect_sorted_rows, table

MARCH = ("2016-03-01", "2016-03-31")


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """Return a fact store, a companies DataFrame and a city coordinates DataFrame.

    In March, city 1 ranks first but has no coordinates, and cities 2 to 22 are tied.
    The April row is outside the report period.
    """
    facts = [(city, "42", 1, date(2016, 3, 1), "NA") for city in range(2, 23)]
    facts += [
        (1, "42", 9, date(2016, 3, 31), None),
        (22, "42", 99, date(2016, 4, 1), "NA"),
    ]
    store = fact_store(spark, str(tmp_path_factory.mktemp("facts")))
    store.replace(table(spark, facts, schemas.FACTS_SCHEMA))
    companies_df = table(
        spark, [("42", "ZED"), ("42", " ACME'S"), ("42", None)], schemas.FILERS_SCHEMA
    )
    city_rows = [
        (city, "NA", "Land", None, f"City {city}", 1.0, 2.0) for city in range(2, 23)
    ]
    return store, companies_df, table(spark, city_rows, schemas.CITY_COORDINATES_SCHEMA)


def test_top_20_limit_applies_before_dropping_cities_without_coordinates(tables):
    report_df = company.build_company_report(*tables, "42", *MARCH)
    assert collect_sorted_rows(report_df, "kind", "geoname_id", "country", "value") == [
        *(("city", city, "Land", 1) for city in range(2, 21)),
        ("country", None, None, 9),
        ("country", None, "NA", 21),
    ]
    assert set(collect_sorted_rows(report_df, "company_name", "period")) == {
        (" Acme'S", "From 2016-03-01 to 2016-03-31")
    }
    assert "EqualTo(cik,42)" in get_physical_plan(report_df)


def test_report_does_not_normalize_cik_or_period(tables):
    assert company.build_company_report(*tables, "0000000042", *MARCH).isEmpty()
    assert company.build_company_report(*tables, "42", *reversed(MARCH)).isEmpty()
    with pytest.raises(ValueError):
        company.build_company_report(*tables, "42", "03/01/2016", "2016-03-31")


def test_json_export_preserves_null_fields(tables, tmp_path):
    store, companies_df, cities_df = tables
    write_json(
        company.build_report_records(
            store.read(), companies_df, cities_df, Period.parse(*MARCH)
        ),
        str(tmp_path),
    )
    [record] = [
        json.loads(line)
        for part_file in tmp_path.glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert record["country_data"][-1] == {"country": None, "value": 9, "name": None}
    first_city = record["city_data"][0]
    assert first_city == {
        "value": 1,
        "country": "Land",
        "region": None,
        "name": "City 2",
        "lat": 1,
        "lon": 2,
    }


@pytest.mark.parametrize(("cik", "cities"), [("42", 22), ("42' OR '1' = '1", 0)])
def test_bound_parameters_prevent_sql_injection(spark, tables, cik, cities):
    sql_access.register_views(tables[0].read())
    params = {"cik": cik, "start_date": MARCH[0], "end_date": MARCH[1]}
    assert (
        sql_access.run_statement(
            spark, sql_access.CITY_TOTALS_STATEMENT, params
        ).count()
        == cities
    )


@pytest.mark.parametrize(
    ("keyword", "names"),
    [
        ("acme", ["Acme'S"]),
        ("a_m%s", ["Acme'S"]),
        ("", ["Acme'S", "Zed"]),
        ("a\\cme", []),
    ],
)
def test_search_by_keyword(tables, keyword, names):
    assert collect_sorted_rows(search(tables[1], keyword)) == [
        ("42", name) for name in names
    ]


def test_literal_keyword_filter_is_pushed_down(tables, tmp_path):
    assert "StringContains(name,ACME)" in get_physical_plan(
        search(write_table(tables[1], str(tmp_path)), "acme")
    )


def test_invalid_submissions_are_quarantined_unchanged(spark, tables, tmp_path):
    forms = [
        ("cik", "42", None, *MARCH),
        ("name", "42", "", *MARCH),
        ("cik", "42", None, "soon", MARCH[1]),
    ]
    rows = [
        (request_id, datetime(2017, 1, 1), *form)
        for request_id, form in enumerate(forms)
    ]
    submissions.validate_submissions(
        table(spark, rows, schemas.REPORT_REQUESTS_SCHEMA), tables[1], str(tmp_path)
    )
    assert collect_sorted_rows(spark.read.parquet(str(tmp_path))) == [
        (*rows[1], "no_company"),
        (*rows[2], "bad_date"),
    ]


def test_reports_for_many_periods_of_one_company_match_brute_force(spark):
    rng = random.Random(3)
    days = list(Period.parse("2015-12-01", "2017-01-31"))
    active_city_days = [
        (city, day)
        for city in range(1, 31)
        for day in rng.sample(days, city**2 // 3 + 1)
    ]
    facts = [
        (city, "42", rng.randint(1, 9), day, "NA") for city, day in active_city_days
    ]
    periods = [sorted(rng.choices(days, k=2)) for _ in range(3000)]
    submission_rows = [
        (i, datetime(2017, 2, 1), "cik", "42", None, *map(str, bounds))
        for i, bounds in enumerate(periods)
    ]
    city_rows = [(city, "NA", "Land", None, "City", 1.0, 2.0) for city in range(1, 31)]
    cities_df = table(spark, city_rows, schemas.CITY_COORDINATES_SCHEMA)
    submissions_df = table(spark, submission_rows, schemas.REPORT_REQUESTS_SCHEMA)
    facts_df = table(spark, facts, schemas.FACTS_SCHEMA)

    expected_top_cities, expected_totals = [], []
    for request_id, (start, end) in enumerate(periods):
        totals = Counter()
        for city, _, count, day, _ in facts:
            if start <= day <= end:
                totals[city] += count
        top_cities = sorted(totals, key=lambda city: (-totals[city], city))[:20]
        expected_top_cities += [
            (request_id, rank, city, totals[city])
            for rank, city in enumerate(top_cities, start=1)
        ]
        expected_totals += [(request_id, totals.total())] * bool(totals)
    assert (
        collect_sorted_rows(
            submissions.top_cities_by_submission(submissions_df, facts_df, cities_df),
            "request_id",
            "rank",
            "geoname_id",
            "total",
        )
        == expected_top_cities
    )
    assert (
        collect_sorted_rows(
            submissions.country_totals_by_submission(submissions_df, facts_df),
            "request_id",
            "total",
        )
        == expected_totals
    )
