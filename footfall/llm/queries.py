"""Predefined queries over a directory containing the ``documents``, ``benchmark``, ``labels`` and ``pages`` tables."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    array_join,
    coalesce,
    col,
    crc32,
    length,
    lit,
    map_values,
    octet_length,
    sha2,
    size,
    sort_array,
)

from footfall.llm import bpe
from footfall.llm.decontamination import find_contamination
from footfall.llm.html_text import extract_text
from footfall.llm.jaccard_join import find_near_duplicates
from footfall.llm.pseudonyms import pseudonymise
from footfall.llm.quality_ranking import classify
from footfall.llm.quality_rules import assess_quality
from footfall.llm.repeats import remove_repeats
from footfall.llm.settings import load_default_ranks, get_pseudonym_key
from footfall.llm.tables import read_table
from footfall.llm.warc import archive_pages, page_index
from footfall.llm.warc_files import read_chunks
from footfall.scratch import create_scratch_folder


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document, returning its token count and digests of its token ids and decoded text."""
    return bpe.round_trip(
        read_table(spark, data_dir, "documents"), load_default_ranks(tokenizer_dir)
    ).select(
        "doc_id",
        size("token_ids").cast("long").alias("n_tokens"),
        _list_digest(col("token_ids").cast("array<string>")).alias("ids_sha256"),
        sha2("decoded", 256).alias("decoded_sha256"),
    )


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words in each document that overlap benchmark items, and summarise the matching items."""
    contamination = find_contamination(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("long").alias("n_items"),
        _list_digest(sort_array(col("item_ids").cast("array<string>"))).alias(
            "items_sha256"
        ),
        "contaminated",
    )


def pseudonymised_documents(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's text with PII replaced by pseudonyms, and the number of replacements."""
    n_replaced = aggregate(
        map_values("replaced"), lit(0).cast("long"), lambda acc, count: acc + count
    )
    docs = pseudonymise(
        read_table(spark, data_dir, "documents"), get_pseudonym_key(spark)
    )
    return docs.select("doc_id", "text", n_replaced.alias("n_replaced"))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of duplicate bytes removed from each document and a digest of the remaining text."""
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("long")
    return remove_repeats(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        n_bytes.alias("n_bytes"),
        (n_bytes - length("kept")).alias("n_removed"),
        size("removed_spans").cast("long").alias("n_spans"),
        sha2("kept", 256).alias("kept_sha256"),
    )


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document with the quality classifier, holding out the labels of a third of the ids for evaluation."""
    is_held_out = coalesce(crc32(col("doc_id").cast("string")) % 3 == 1, lit(False))
    train_labels = read_table(spark, data_dir, "labels").filter(~is_held_out)
    scored = classify(read_table(spark, data_dir, "documents"), train_labels)
    return scored.select("doc_id", is_held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the visible text of each page, preserving its layout."""
    pages = extract_text(read_table(spark, data_dir, "pages"))
    return pages.select(
        "page_id", "url", "text", length("text").cast("long").alias("n_chars")
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's basic text statistics and whether it passes the rule-based quality filter."""
    count_cols = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    return assess_quality(read_table(spark, data_dir, "documents")).select(
        "doc_id", *count_cols, "base_failed", "kept", "p_good"
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a cluster of exact and near duplicates."""
    return find_near_duplicates(read_table(spark, data_dir, "documents")).select(
        "doc_id", "n_shingles", "component_id"
    )


def archived_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write all pages to WARC archives, then read them back and return each page's record metadata."""
    archive_dir = create_scratch_folder(spark, "warc")
    archive_pages(read_table(spark, data_dir, "pages"), archive_dir)
    index = page_index(read_chunks(spark, archive_dir))
    return index.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
    )


def _list_digest(strings: Column) -> Column:
    return sha2(array_join(strings, ","), 256)
