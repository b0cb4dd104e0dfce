"""Test loading delimited lookup files into validated tables and rejected records."""

import pytest

from footfall.crosscheck import statement
from footfall.dataset import Dataset
from footfall.plans.dimensions import load_cities, load_companies
from footfall.sources import schemas
from footfall.sources.delimited import read_delimited, read_locations, write_delimited
from tests.support import assert_same_rows, collect_sorted_rows, run_sql, table


def test_delimited_round_trip_preserves_nulls_and_special_characters(spark, tmp_path):
    values = [
        None,
        "",
        " a ",
        "\t",
        "NA",
        "null",
        'a "b", c',
        '"',
        "a\\",
        '\\"',
        "two\nlines",
        "a\r\nb",
        "a\rb",
        "#é😀",
    ]
    df = table(
        spark, [(cik, name) for cik in values for name in values], schemas.FILERS_SCHEMA
    )
    write_delimited(df, str(tmp_path))
    assert collect_sorted_rows(
        read_delimited(spark, str(tmp_path), schemas.FILERS_SCHEMA, lineSep="\n")
    ) == collect_sorted_rows(df)


def test_locations_are_read_by_header_name(spark, tmp_path):
    path = tmp_path / "places.csv"
    path.write_bytes(
        b"country_iso_code,other,geoname_id\r\nNA,x,1\r\n,x,2\r\nXB,x,junk\r\n"
    )
    locations_df = read_locations(spark, str(path))
    assert collect_sorted_rows(
        locations_df, "geoname_id", "country_iso_code", "time_zone"
    ) == [(1, "NA", None), (2, None, None)]

    path.write_text("geoname_id\n1\n")
    with pytest.raises(ValueError, match="country_iso_code"):
        read_locations(spark, str(path))


def test_company_keys_are_normalized_to_match_fact_keys(spark, tmp_path):
    (tmp_path / "list.txt").write_text(
        'cik|name\n0000000042|Acme, Inc \n42|ACME, INC \n7|\n7|""\n000|A\n4x|B\n|C\n'
    )
    companies_df = load_companies(
        spark, str(tmp_path / "list.txt"), str(tmp_path / "first"), sep="|"
    )
    assert collect_sorted_rows(companies_df) == [
        ("42", "ACME, INC "),
        ("7", None),
        ("7", ""),
    ]
    assert collect_sorted_rows(spark.read.parquet(f"{tmp_path}/first/rejected")) == [
        (None, "C", "no_key"),
        ("000", "A", "empty_key"),
        ("4x", "B", "key_not_digits"),
    ]

    write_delimited(companies_df, str(tmp_path / "again"))
    assert collect_sorted_rows(
        load_companies(spark, str(tmp_path / "again"), str(tmp_path / "second"))
    ) == collect_sorted_rows(companies_df)


def test_all_conflicting_city_records_are_rejected(spark, tmp_path):
    lines = [
        "header",
        *["1,NA,,,A,90,-180"] * 2,
        "1,NA,,,A,NaN,0",
        "2,,,,B,1,1",
        "2,,,R,B,1,1",
        ",,,,C,1,1",
    ]
    (tmp_path / "list.csv").write_text("\n".join(lines))
    cities_df = load_cities(spark, str(tmp_path / "list.csv"), str(tmp_path))
    assert collect_sorted_rows(cities_df) == [(1, "NA", None, None, "A", 90.0, -180.0)]
    rejected_rows = collect_sorted_rows(
        spark.read.parquet(f"{tmp_path}/rejected"), "geoname_id", "reason"
    )
    assert rejected_rows == [
        (None, "no_id"),
        (1, "bad_position"),
        (2, "conflict"),
        (2, "conflict"),
    ]


@pytest.mark.parametrize("name", ["companies", "cities"])
def test_validated_lookup_tables_match_reference_sql(spark, awkward_folder, name):
    validated_df = getattr(Dataset(spark, awkward_folder), name)
    assert_same_rows(
        validated_df.toArrow(), run_sql(awkward_folder, statement(f"checked_{name}"))
    )
