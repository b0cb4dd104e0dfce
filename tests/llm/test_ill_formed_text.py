"""Tests for invalid UTF-8, since Spark strings can hold arbitrary bytes. The texts and IP address are synthetic."""

import hashlib

import pytest
from pyspark.sql.functions import col, concat, lit

from footfall.llm import bpe
from footfall.llm.decontamination import find_contamination
from footfall.llm.html_text import extract_text
from footfall.llm.jaccard_join import find_near_duplicates
from footfall.llm.pseudonyms import Pseudonymiser, pseudonymise
from footfall.llm.quality_ranking import classify
from footfall.llm.quality_rules import assess_quality
from footfall.llm.repeats import remove_repeats
from footfall.llm.warc import archive_pages, page_index
from footfall.llm.warc_files import read_chunks
from tests.llm.support import generate_text
from tests.support import collect_sorted_rows, table

KEY = b"made-up key"
INVALID_UTF8 = generate_text(1, 60).encode() + b" cut\xe2\x82 192.0.2.44 \xff"


@pytest.fixture(scope="module")
def docs(spark):
    binary_docs = table(
        spark, [(1, INVALID_UTF8), (2, INVALID_UTF8)], "doc_id bigint, text binary"
    )
    return binary_docs.withColumn("text", col("text").cast("string"))


@pytest.fixture(scope="module")
def pages(docs):
    return docs.toDF("page_id", "html").withColumn("url", lit("http://example.org/"))


def test_pseudonymise_preserves_surrounding_bytes(docs):
    expected = INVALID_UTF8.replace(
        b"192.0.2.44", Pseudonymiser(KEY).rewrite("192.0.2.44")[0].encode()
    )
    assert (
        collect_sorted_rows(pseudonymise(docs, KEY).select(col("text").cast("binary")))
        == [(expected,)] * 2
    )


def test_bpe_and_text_extraction_emit_replacement_characters(docs, pages):
    expected = [(INVALID_UTF8.decode(errors="replace"),)] * 2
    assert (
        collect_sorted_rows(
            bpe.round_trip(docs, {bytes([byte]): byte for byte in range(256)}),
            "decoded",
        )
        == expected
    )
    assert collect_sorted_rows(extract_text(pages), "text") == expected


def test_detects_duplicates_and_contamination(docs):
    assert collect_sorted_rows(remove_repeats(docs), "doc_id", "kept") == [
        (1, INVALID_UTF8),
        (2, b""),
    ]
    assert collect_sorted_rows(
        find_near_duplicates(docs), "doc_id", "component_id"
    ) == [(1, 1), (2, 1)]
    assert (
        collect_sorted_rows(
            find_contamination(docs, docs.toDF("item_id", "text")), "n_words", "n_hit"
        )
        == [(66, 66)] * 2
    )


def test_quality_rules_and_classifier_handle_invalid_utf8(spark, docs):
    assert (
        collect_sorted_rows(assess_quality(docs), "n_words", "kept") == [(63, True)] * 2
    )
    assert (
        collect_sorted_rows(
            classify(docs, table(spark, [(1, 1)], "doc_id bigint, quality bigint")),
            "predicted",
        )
        == [(1,)] * 2
    )


def test_archive_preserves_payload_and_replaces_invalid_url_bytes(
    spark, pages, tmp_path
):
    archive_pages(
        pages.withColumn("url", concat("url", lit(b"\xff").cast("string"))),
        str(tmp_path),
    )
    expected = (
        "http://example.org/\N{REPLACEMENT CHARACTER}",
        hashlib.sha256(INVALID_UTF8).hexdigest(),
    )
    assert (
        collect_sorted_rows(
            page_index(read_chunks(spark, str(tmp_path))), "url", "payload_digest"
        )
        == [expected] * 2
    )
