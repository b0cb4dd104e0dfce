"""Column expressions and joins shared by the document operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    lit,
    sequence,
    struct,
    transform,
    translate,
    when,
    xxhash64,
)

from footfall.operators.joins import broadcast_if_small_in_bytes
from footfall.scratch import ScratchTables

_KEY_BYTES = 64


def document_key() -> Column:
    """Return a struct of ``id`` and ``text_hash`` that identifies documents even when IDs are null or duplicated."""
    return struct(col("doc_id").alias("id"), xxhash64("text").alias("text_hash"))


def document_sort_key(key_col: str) -> Column:
    """Return a struct that sorts by ID (nulls last), then text hash. Its ``key`` field holds the document key."""
    return struct(
        col(key_col)["id"].isNull().alias("lacks_id"), col(key_col).alias("key")
    )


def join_by_document_key(
    docs: DataFrame, annotations: DataFrame, extra_bytes: Column | int = 0
) -> DataFrame:
    """Left join ``annotations`` to ``docs``, matching its ``key`` column against :func:`document_key`.

    Unmatched documents get nulls. The size estimate for ``annotations`` includes ``extra_bytes`` per row
    for strings and arrays. If it is small enough, it is broadcast to avoid shuffling the text.
    """
    temp_col = unique_column_name(docs, "finding")
    lookup = broadcast_if_small_in_bytes(
        annotations, lit(_KEY_BYTES + 8 * len(annotations.columns)) + extra_bytes
    )
    joined = docs.join(
        lookup.select(struct("*").alias(temp_col)),
        document_key() == col(temp_col)["key"],
        "left",
    )
    return unpack_struct(
        joined, temp_col, [column for column in annotations.columns if column != "key"]
    )


def exclude_documents(docs: DataFrame, keys: DataFrame) -> DataFrame:
    """Drop documents whose :func:`document_key` appears in the ``key`` column of ``keys``."""
    temp_col = unique_column_name(docs, "key")
    excluded_keys = broadcast_if_small_in_bytes(
        keys.select(col("key").alias(temp_col)), lit(_KEY_BYTES)
    )
    return docs.join(excluded_keys, document_key() == col(temp_col), "left_anti")


def prepare_lookup(totals: DataFrame, scratch: ScratchTables) -> DataFrame:
    """Prepare fixed-width aggregates for joining back to their source rows.

    Spark can't split a skewed key across tasks if the other side of the join is aggregated in the same
    stage, so the totals are materialized first. If small enough, they are broadcast to avoid a shuffle.
    """
    return broadcast_if_small_in_bytes(
        scratch.keep(totals), lit(_KEY_BYTES + 8 * len(totals.columns))
    )


def with_struct_fields(df: DataFrame, struct_expr: Column) -> DataFrame:
    """Add a struct's fields as top-level columns, evaluating the struct only once."""
    temp_col = unique_column_name(df, "record")
    df = df.withColumn(temp_col, struct_expr)
    return unpack_struct(df, temp_col, df.schema[temp_col].dataType.names)


def unpack_struct(df: DataFrame, struct_col: str, fields: list[str]) -> DataFrame:
    """Replace ``struct_col`` with the given ``fields`` as top-level columns."""
    return df.withColumns({field: col(struct_col)[field] for field in fields}).drop(
        struct_col
    )


def unique_column_name(df: DataFrame, name: str) -> str:
    """Append underscores to the lowercase ``name`` until it matches no column of ``df``, ignoring case."""
    existing_names = {column.lower() for column in df.columns}
    while name in existing_names:
        name += "_"
    return name


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(array(value), lambda x: body(x))[0]


def indices(count: Column) -> Column:
    """Return the array ``[0, ..., count - 1]``, or an empty array if ``count`` is not positive."""
    return when(count > 0, sequence(lit(0), count - 1)).otherwise(array())


def text_or_empty(column: str = "text") -> Column:
    """Return the column with nulls replaced by empty strings."""
    return coalesce(column, lit(""))


def lower_ascii(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return translate(text, ascii_uppercase, ascii_lowercase)
