"""Explicit schemas for all inputs, so that no job relies on schema inference."""

# Log fields in file order, using the publisher's original spelling.
LOG_FIELDS = (
    "ip",
    "date",
    "time",
    "zone",
    "cik",
    "accession",
    "extention",
    "code",
    "size",
    "idx",
    "norefer",
    "noagent",
    "find",
    "crawler",
    "browser",
)

LOG_LINE_SCHEMA = ", ".join(f"{field} string" for field in LOG_FIELDS)
ACCESS_LOG_SCHEMA = f"file_name string, {LOG_LINE_SCHEMA}"
LOG_ARCHIVES_SCHEMA = "archive_path string, content binary"
REISSUED_LINES_SCHEMA = (
    "file_name string, issued_at timestamp_ntz, line_no bigint, line string"
)
FILERS_SCHEMA = "cik string, name string"
REPORT_REQUESTS_SCHEMA = (
    "request_id bigint, submitted_at timestamp_ntz, search_method string, keyword string, "
    "company_selector string, start_date string, end_date string"
)
IP_NETWORKS_SCHEMA = (
    "network string, geoname_id bigint, latitude double, longitude double"
)
NETWORK_CHANGES_SCHEMA = "change_id bigint, effective_date date, network string, change_type string, geoname_id bigint"
LOCATIONS_SCHEMA = (
    "geoname_id bigint, continent_code string, continent_name string, country_iso_code string, "
    "country_name string, subdivision_name string, city_name string, time_zone string"
)
CITY_COORDINATES_SCHEMA = (
    "geoname_id bigint, country_code string, country_name string, region_name string, "
    "city_name string, lat double, lng double"
)
FACTS_SCHEMA = (
    "geoname_id bigint, cik string, count bigint, date date, country_iso_code string"
)

FACT_KEY = ("geoname_id", "cik", "date")
FACT_COLUMNS = ("geoname_id", "cik", "count", "date", "country_iso_code")
