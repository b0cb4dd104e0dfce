"""Archive pages as WARC records, deduplicating payloads with revisit records."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    concat,
    concat_ws,
    count,
    explode,
    format_string,
    greatest,
    least,
    length,
    lit,
    lower,
    make_valid_utf8,
    map_filter,
    map_from_arrays,
    md5,
    nullif,
    regexp_replace,
    replace,
    sequence,
    sha2,
    struct,
    substring,
    to_json,
    transform_keys,
    when,
)

from footfall.llm.columns import indices, text_or_empty
from footfall.llm.tables import ensure_deterministic_order
from footfall.llm.warc_files import ARCHIVE_BYTES, CHUNK_BYTES, write_ordered_chunks
from footfall.operators.joins import broadcast_if_small_in_bytes, spread
from footfall.scratch import ScratchTables, materialize

MIN_REVISIT_BYTES = 100
UNKNOWN_DATE = "1970-01-01T00:00:00Z"
PAGE_ID_HEADER = "X-Page-ID"

# Profile URI defined by the WARC standard for identical-payload revisits.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_BYTES = 192
_REPEATS_PER_BLOCK = 1000


def archive_pages(
    pages: DataFrame,
    folder: str,
    date: str = UNKNOWN_DATE,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    chunk_bytes: int = CHUNK_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
) -> DataFrame:
    """Write one record per (``page_id``, ``url``, ``html``) row to an empty folder and return the files written.

    The payload is the UTF-8 HTML, or empty if null. Among pages sharing a payload of at least
    ``min_revisit_bytes``, the lowest ID becomes the response and the rest become revisits; null IDs
    sort last, and a hash breaks ties. Duplicate rows each get their own record. A missing URL is
    written as ``about:blank``. Payloads of any size are passed to the writer in chunks of ``chunk_bytes``.
    Other columns are ignored, and empty input produces no files.

    Pages are written by the tasks that read them. They go through a single, evenly distributed shuffle
    only if the duplicate lookup table is too large to broadcast.
    """
    payload = text_or_empty("html").cast("binary")
    hashed = pages.select(
        "page_id", "url", payload.alias("payload"), sha2(payload, 256).alias("digest")
    )
    identity = md5(to_json(struct("page_id", "url", "digest")))
    hashed = hashed.withColumns({"identity": identity, "length": length("payload")})
    with ScratchTables() as scratch:
        duplicate_lookup = _find_duplicate_pages(hashed, min_revisit_bytes, scratch)
        joined = hashed.join(
            broadcast_if_small_in_bytes(duplicate_lookup, lit(_ENTRY_BYTES)),
            "identity",
            "left",
        )
        unique_rows = joined.filter(coalesce("copies", lit(1)) == 1).withColumn(
            "repeat", lit(1)
        )
        numbered = ensure_deterministic_order(
            unique_rows.withColumn("payload", _written_payload())
        )
        duplicate_rows = duplicate_lookup.filter(col("copies") > 1)
        if not duplicate_rows.isEmpty():
            numbered = numbered.unionByName(_number_duplicates(hashed, duplicate_rows))
        return write_ordered_chunks(
            to_chunks(_build_records(numbered, date), chunk_bytes),
            folder,
            archive_bytes,
        )


def to_chunks(records: DataFrame, chunk_bytes: int = CHUNK_BYTES) -> DataFrame:
    """Split each ``payload`` into numbered chunks, retaining ``record_id``, ``headers`` and ``http_head``."""
    n_chunks = greatest(ceil(length("payload") / chunk_bytes), lit(1)).cast("int")
    data = substring("payload", col("chunk_no") * chunk_bytes + 1, chunk_bytes)
    numbered = records.withColumn("chunk_no", explode(indices(n_chunks)))
    return numbered.select(
        "record_id", "chunk_no", "headers", "http_head", data.alias("data")
    )


def page_index(chunks: DataFrame) -> DataFrame:
    """Build an index with one row per response or revisit from chunks read from archives.

    The columns are ``record_id``, ``record_type``, ``page_id``, ``url``, ``payload_bytes``,
    ``payload_digest`` and ``refers_to``. Length and digest are computed from the bytes read. A revisit
    inherits them from the response it refers to; they are null if that response is missing.
    """
    headers = transform_keys("headers", lambda name, _: lower(name))
    records = chunks.filter("is_last").select(
        "record_id",
        headers["warc-type"].alias("record_type"),
        headers[PAGE_ID_HEADER.lower()].try_cast("long").alias("page_id"),
        headers["warc-target-uri"].alias("url"),
        col("bytes_so_far").alias("payload_bytes"),
        col("sha256_so_far").alias("payload_digest"),
        headers["warc-refers-to"].alias("original"),
    )
    records = materialize(records)
    responses = records.filter(col("record_type") == "response")
    originals = responses.select(
        col("record_id").alias("original"),
        "payload_bytes",
        "payload_digest",
        col("page_id").alias("refers_to"),
    )
    revisits = records.filter(col("record_type") == "revisit").drop(
        "payload_bytes", "payload_digest"
    )
    resolved = revisits.join(originals, "original", "left")
    return responses.unionByName(resolved, allowMissingColumns=True).drop("original")


def _find_duplicate_pages(
    pages: DataFrame, min_revisit_bytes: int, scratch: ScratchTables
) -> DataFrame:
    """Return each ``identity`` that has multiple ``copies`` or whose payload is deduplicated to an ``original``."""
    row_counts = scratch.keep(
        pages.groupBy("identity", "page_id", "digest", "length").agg(
            count("*").alias("copies")
        )
    )
    precedence = struct(col("page_id").isNull(), "page_id", "identity")
    by_digest = row_counts.filter(col("length") >= min_revisit_bytes).groupBy("digest")
    originals = by_digest.agg(
        F.min(precedence)["identity"].alias("original"), F.sum("copies").alias("pages")
    )
    originals = scratch.keep(originals.filter(col("pages") > 1).drop("pages"))
    joined = row_counts.join(
        broadcast_if_small_in_bytes(originals, lit(_ENTRY_BYTES)), "digest", "left"
    )
    duplicates = joined.filter(col("original").isNotNull() | (col("copies") > 1))
    return scratch.keep(
        duplicates.select("identity", "original", "copies"), replacing=row_counts
    )


def _number_duplicates(pages: DataFrame, duplicate_rows: DataFrame) -> DataFrame:
    """Assign duplicate rows a 1-based ``repeat`` by deduplicating them and then exploding the copies in blocks."""
    deduplicated = pages.join(
        broadcast_if_small_in_bytes(duplicate_rows, lit(_ENTRY_BYTES)), "identity"
    ).dropDuplicates(["identity"])
    blocks = deduplicated.withColumn(
        "repeat", explode(sequence(lit(1), "copies", lit(_REPEATS_PER_BLOCK)))
    )
    blocks = spread(
        blocks.withColumn("payload", _written_payload()), "identity", "repeat"
    )
    block_end = least(col("repeat") + _REPEATS_PER_BLOCK - 1, "copies")
    return blocks.sortWithinPartitions("identity", "repeat").withColumn(
        "repeat", explode(sequence("repeat", block_end))
    )


def _is_revisit() -> Column:
    return col("original").isNotNull() & (
        (col("original") != col("identity")) | (col("repeat") > 1)
    )


def _written_payload() -> Column:
    return when(_is_revisit(), lit(b"")).otherwise(col("payload"))


def _build_records(pages: DataFrame, date: str) -> DataFrame:
    is_revisit = _is_revisit()
    http_head = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    columns = {
        "record_id": _record_id("identity", col("repeat")),
        "http_head": format_string(http_head, "length").cast("binary"),
        "payload": _written_payload(),
    }
    headers = {
        "WARC-Type": when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": col("record_id"),
        "WARC-Date": lit(date),
        "WARC-Target-URI": _target_uri(col("url")),
        "WARC-Payload-Digest": concat(lit("sha256:"), "digest"),
        "WARC-Profile": when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": when(is_revisit, _record_id("original", lit(1))),
        PAGE_ID_HEADER: col("page_id").cast("string"),
        "Content-Type": lit("application/http; msgtype=response"),
        "Content-Length": (length("http_head") + length("payload").cast("long")).cast(
            "string"
        ),
    }
    header_map = map_from_arrays(lit(list(headers)), array(*headers.values()))
    return pages.withColumns(columns).withColumn(
        "headers", map_filter(header_map, lambda _, value: value.isNotNull())
    )


def _record_id(identity: str, repeat: Column) -> Column:
    """Build a deterministic, name-based UUID for a record."""
    hex_digest = md5(concat_ws(":", identity, repeat))
    return regexp_replace(
        hex_digest, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )


def _target_uri(url: Column) -> Column:
    """Sanitise a URL for a single header line: percent-encode whitespace and replace invalid UTF-8 with U+FFFD."""
    url = make_valid_utf8(url)
    for character in " \t\r\n":
        url = replace(url, lit(character), lit(f"%{ord(character):02X}"))
    return coalesce(nullif(url, lit("")), lit("about:blank"))
