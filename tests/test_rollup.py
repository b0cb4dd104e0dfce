"""Tests for the rollup's aggregation results and physical plan."""

from datetime import date

import pytest

from footfall.dataset import Dataset, MissingFactsError
from footfall.geography.queries import audience_concentration
from footfall.networks import changes
from footfall.operators.blocks import AddressIndex
from footfall.period import Period
from footfall.plans.rollup import parse_requests, roll_up
from footfall.plans.typed_log import write_typed_log
from footfall.reports.queries import country_totals, sql_city_totals
from footfall.sources.fact_store import fact_store
from footfall.sources.schemas import ACCESS_LOG_SCHEMA, FACTS_SCHEMA
from tests.awkward import write_tables
from tests.support import (
    assert_same_rows,
    get_physical_plan,
    request,
    collect_sorted_rows,
    table,
)

DAY = date(2016, 3, 1)


def test_requests_are_aggregated_by_city_and_company(spark, index, locations):
    log_rows = [
        *[request(ip="10.1.38.abc", cik="111.0")] * 3,
        *[request(ip="10.1.38.abc", cik="222.0")] * 2,
        request(ip="10.1.20.xyz", cik="111.0", code="404.0", crawler="1.0"),
        request(ip="10.1.20.xyz", cik="111.0", date="2015-01-01"),
        request(ip="10.3.0.abc", cik="0"),
        request(ip="10.4.0.abc"),
        request(ip="99.0.0.abc"),
        request(cik=None),
    ]
    facts_df = roll_up(
        parse_requests(table(spark, log_rows, ACCESS_LOG_SCHEMA)), index, locations
    )
    assert collect_sorted_rows(facts_df) == [
        (1, "111", 5, DAY, "NA"),
        (1, "222", 2, DAY, "NA"),
        (3, "", 1, DAY, None),
    ]


def test_index_too_large_to_broadcast_produces_same_facts(spark, awkward_folder):
    dataset = Dataset(spark, awkward_folder)
    shuffle_join_df = roll_up(
        dataset.requests,
        AddressIndex(dataset.networks, max_broadcast_blocks=0),
        dataset.locations,
    )
    assert_same_rows(shuffle_join_df.toArrow(), dataset.facts.toArrow())


def test_rollup_reads_four_columns_and_shuffles_once(
    spark, awkward_folder, index, locations
):
    plan = get_physical_plan(
        roll_up(Dataset(spark, awkward_folder).requests, index, locations)
    )
    assert "struct<file_name:string,ip:string,cik:string,accession:string>" in plan
    assert plan.count("Exchange hashpartitioning") == 1
    assert "Python" not in plan and "NestedLoop" not in plan


def test_period_filter_is_pushed_down_to_log_scan(spark, awkward_folder):
    plan = get_physical_plan(
        Dataset(spark, awkward_folder, Period.parse("2016-10-01", "2016-10-31")).facts
    )
    assert "GreaterThanOrEqual(file_name,log20161001.csv.gz)" in plan


def test_sql_report_date_parameters_are_pushed_down(spark, awkward_folder):
    session = spark.newSession()
    session.conf.set("spark.sql.maxMetadataStringLength", 1000)
    plan = get_physical_plan(sql_city_totals(session, awkward_folder))
    assert (
        "GreaterThanOrEqual(file_name,log20160801.csv.gz), LessThanOrEqual(file_name,log20160831.csv.gz)"
        in plan
    )
    assert not session.catalog.tableExists("log_geolocation")


def test_queries_without_log_use_stored_facts_and_raise_on_missing_days(
    spark, tmp_path
):
    facts = [(1, "42", 5, DAY, "NA"), (1, "42", 7, date(2016, 3, 2), "NA")]
    store = fact_store(spark, str(tmp_path / "facts"))
    store.replace(table(spark, facts, FACTS_SCHEMA))
    assert collect_sorted_rows(
        country_totals(spark, str(tmp_path), "2016-03-01", "2016-03-01")
    ) == [("42", "NA", 5)]
    assert collect_sorted_rows(
        audience_concentration(spark, str(tmp_path)), "requests", "cities"
    ) == [(12, 1)]

    with pytest.raises(MissingFactsError, match="2016-03-03"):
        country_totals(spark, str(tmp_path), "2016-03-01", "2016-03-31")
    store.replace(table(spark, [(1, "42", 1, date(2016, 3, 4), "NA")], FACTS_SCHEMA))
    with pytest.raises(MissingFactsError, match="2016-03-03"):
        audience_concentration(spark, str(tmp_path))


def test_missing_facts_are_computed_from_log_with_stored_index(spark, tmp_path, index):
    location_rows = [(1, None, None, "NA", None, None, None, None)]
    folder = write_tables(
        tmp_path,
        {
            "access_log": [request(), request("2016-03-02")],
            "geo_locations": location_rows,
        },
    )
    fact_store(spark, f"{folder}/facts").replace(
        table(spark, [(1, "42", 5, DAY, "NA")], FACTS_SCHEMA)
    )
    index.save(f"{folder}/address_index")
    assert collect_sorted_rows(
        country_totals(spark, folder, "2016-03-01", "2016-03-31")
    ) == [("42", "NA", 6)]
    assert collect_sorted_rows(audience_concentration(spark, folder), "requests") == [
        (6,)
    ]
    assert "Window" not in get_physical_plan(Dataset(spark, folder).facts)


def test_log_is_split_into_typed_and_quarantined_rows(spark, tmp_path):
    invalid_cases = [
        (request(ip=None, cik=None), "no_visitor"),
        (request(time="noon"), "no_request_time"),
    ]
    write_typed_log(
        table(spark, [request("2016-01-01")], ACCESS_LOG_SCHEMA), str(tmp_path)
    )
    log_rows = [
        request(size="-1.0"),
        request(size="-1.0"),
        *(row for row, _ in invalid_cases),
    ]

    typed_df = write_typed_log(table(spark, log_rows, ACCESS_LOG_SCHEMA), str(tmp_path))

    quarantine_df = spark.read.parquet(f"{tmp_path}/rejected").drop("day")
    assert (
        collect_sorted_rows(typed_df, "log_date", "status", "bytes")
        == [(DAY, 200, None)] * 2
    )
    assert collect_sorted_rows(quarantine_df) == [
        (*row, reason) for row, reason in invalid_cases
    ]


@pytest.mark.parametrize("is_small", [True, False])
def test_as_of_join_matches_blocks_by_date_and_aggregates_once_when_broadcast(
    spark, locations, monkeypatch, is_small
):
    days = [date(2016, 3, day) for day in (1, 2, 3, 4)]
    validity_intervals = [
        ("10.0.0.0/8", None, None, 1),
        ("10.0.0.0/24", days[1], days[2], 2),
        ("10.0.0.0/24", days[2], days[3], None),
    ]
    history_df = table(
        spark,
        validity_intervals,
        "network string, valid_from date, valid_to date, geoname_id bigint",
    )
    log_rows = [
        request(str(day), ip=ip)
        for day in days
        for ip in ("10.0.0.abc", "10.0.0.abc", "10.0.1.abc", "11.0.0.abc")
    ]
    if not is_small:
        monkeypatch.setattr(changes, "MAX_BROADCAST_ROWS", 0)
    facts_df = changes.roll_up_as_of(
        parse_requests(table(spark, log_rows, ACCESS_LOG_SCHEMA)), history_df, locations
    )
    expected = [
        (days[0], 1, 3),
        (days[1], 1, 1),
        (days[1], 2, 2),
        (days[2], 1, 1),
        (days[3], 1, 3),
    ]
    assert collect_sorted_rows(facts_df, "date", "geoname_id", "count") == expected
    assert get_physical_plan(facts_df).count("HashAggregate") == (2 if is_small else 4)
