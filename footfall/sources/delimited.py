"""Read and write lookup tables as delimited files with a header."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructType

from footfall.sources import schemas

# Standard CSV: quotes are escaped by doubling and quoted fields may span lines. An unquoted empty
# field is null and "" is an empty string; Spark distinguishes them only if ``nullValue`` is
# non-empty. Ordinary values, such as the country code NA, are never parsed as null.
READ_DIALECT = {
    "header": "true",
    "escape": '"',
    "multiLine": "true",
    "nullValue": "\x00",
}
WRITE_DIALECT = {
    "header": "true",
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


def read_delimited(
    spark: SparkSession, path: str, schema: str, **options: str
) -> DataFrame:
    """Read columns by position. Unparseable numbers become null. ``options`` are passed to Spark's reader."""
    return spark.read.options(**(READ_DIALECT | options)).csv(path, schema)


def read_by_header(
    spark: SparkSession, path: str, schema: str, required: set[str], **options: str
) -> DataFrame:
    """Read the columns of ``schema`` by header name, ignoring any extra columns.

    Missing ``required`` columns raise ``ValueError``; other missing columns are filled with nulls.
    """
    raw_df = spark.read.options(**(READ_DIALECT | options)).csv(path)
    if missing := required - set(raw_df.columns):
        raise ValueError(f"{path} lacks the columns {sorted(missing)}")
    fields = StructType.fromDDL(schema)
    padded_df = raw_df.withColumns(
        {name: lit(None) for name in fields.names if name not in raw_df.columns}
    )
    return padded_df.select(
        *(
            col(field.name).try_cast(field.dataType).alias(field.name)
            for field in fields
        )
    )


def read_locations(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the locations table, dropping rows without a valid ``geoname_id`` because they cannot be joined."""
    locations = read_by_header(
        spark,
        path,
        schemas.LOCATIONS_SCHEMA,
        {"geoname_id", "country_iso_code"},
        **options,
    )
    return locations.filter(col("geoname_id").isNotNull())


def read_networks(spark: SparkSession, path: str, **options: str) -> DataFrame:
    """Read the IP geolocation database, which has one network block per line."""
    read_options = {"multiLine": "false"} | options
    return read_by_header(
        spark,
        path,
        schemas.IP_NETWORKS_SCHEMA,
        {"network", "geoname_id"},
        **read_options,
    )


def write_delimited(df: DataFrame, path: str, **options: str) -> None:
    """Overwrite ``path`` with delimited files that round-trip without loss."""
    df.write.mode("overwrite").options(**(WRITE_DIALECT | options)).csv(path)
