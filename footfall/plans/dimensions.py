"""Validate and load the dimension tables: companies, city coordinates and IP blocks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct, when

from footfall.functions.fields import strip_leading_zeros
from footfall.functions.names import title_case, upper_case
from footfall.functions.sphere import is_valid_position
from footfall.operators.blocks import parse_blocks
from footfall.sources import schemas
from footfall.sources.delimited import read_delimited
from footfall.sources.files import ValidationResult


def validate_companies(filers: DataFrame) -> ValidationResult:
    """Validate and deduplicate (CIK, name) pairs.

    CIKs are normalised to match the fact table, and names are upper-cased for search. A CIK must
    contain only digits and not be all zeros. A company may have several names, or a null name.
    """
    cik = col("cik")
    reason = (
        when(cik.isNull(), "no_key")
        .when(cik.rlike(r"\D"), "key_not_digits")
        .when(strip_leading_zeros(cik) == "", "empty_key")
    )
    valid, rejected = _split_by_validity(filers.withColumn("reason", reason))
    companies = valid.select(
        strip_leading_zeros(cik).alias("cik"), upper_case(col("name")).alias("name")
    )
    return ValidationResult(companies.distinct(), rejected)


def validate_cities(coordinates: DataFrame) -> ValidationResult:
    """Validate coordinates and deduplicate to one row per city. If a city's rows conflict, all are rejected."""
    has_valid_position = is_valid_position(col("lat"), col("lng"))
    reason = when(col("geoname_id").isNull(), "no_id").when(
        ~has_valid_position, "bad_position"
    )
    valid, rejected = _split_by_validity(coordinates.withColumn("reason", reason))
    # A city's rows are identical if min equals max, which avoids collecting them into a list.
    row = struct(*coordinates.columns)
    min_max = valid.groupBy("geoname_id").agg(
        F.min(row).alias("least"), F.max(row).alias("greatest")
    )
    rows_match = col("least") == col("greatest")
    conflicts = valid.join(
        min_max.filter(~rows_match), "geoname_id", "left_semi"
    ).withColumn("reason", lit("conflict"))
    return ValidationResult(
        min_max.filter(rows_match).select("least.*"), rejected.unionByName(conflicts)
    )


def validate_blocks(networks: DataFrame) -> ValidationResult:
    """Validate IPv4 blocks and convert them to numeric ranges.

    A block without a city is kept because it overrides the city of any enclosing block.
    """
    valid, rejected = _split_by_validity(parse_blocks(networks))
    blocks = valid.select(
        "network", "prefix_len", "first_address", "last_address", "geoname_id"
    )
    return ValidationResult(blocks, rejected.select(*networks.columns, "reason"))


def load_companies(
    spark: SparkSession, source_path: str, output_dir: str, **options: str
) -> DataFrame:
    """Overwrite the company table in ``output_dir`` from a delimited file of CIKs and names."""
    return validate_companies(
        read_delimited(spark, source_path, schemas.FILERS_SCHEMA, **options)
    ).publish(output_dir)


def load_cities(
    spark: SparkSession, source_path: str, output_dir: str, **options: str
) -> DataFrame:
    """Overwrite the city table in ``output_dir`` from a delimited file of city coordinates."""
    return validate_cities(
        read_delimited(spark, source_path, schemas.CITY_COORDINATES_SCHEMA, **options)
    ).publish(output_dir)


def get_display_names(companies: DataFrame) -> DataFrame:
    """Return one ``company_name`` per ``cik``: the first name in sort order, title-cased, or null."""
    return companies.groupBy("cik").agg(title_case(F.min("name")).alias("company_name"))


def _split_by_validity(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    is_valid = col("reason").isNull()
    return df.filter(is_valid).drop("reason"), df.filter(~is_valid)
