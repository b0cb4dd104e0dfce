"""Read and write WARC 1.1 files as a table of chunks, so no task has to hold a whole record in memory.

A chunk row has the ``record_id``, a 0-based ``chunk_no``, the record's WARC ``headers``, its
``http_head`` (empty for non-HTTP records) and a slice of the payload as ``data``. Tasks
stream the files through Arrow's filesystems, so folders may be local, HDFS or object stores.
"""

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterable, Iterator
from functools import partial
from itertools import chain, count, groupby
from operator import itemgetter
from typing import BinaryIO

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from footfall.operators.joins import spread
from footfall.scratch import materialize
from footfall.sources.files import Folder, empty_dataframe

CHUNK_BYTES = 2**20
ARCHIVE_BYTES = 2**30

_MAX_HEAD_BYTES = 16 * 2**20
_BATCH_BYTES = 4 * 2**20
_GZIP_LEVEL = 3
_CHUNK = (
    "archive string, record_id string, chunk_no bigint, headers map<string, string>, http_head binary, data binary, "
    "bytes_so_far bigint, sha256_so_far string, is_last boolean"
)
_CHUNK_TYPE = pa.struct(
    {
        "archive": pa.string(),
        "record_id": pa.string(),
        "chunk_no": pa.int64(),
        "headers": pa.map_(pa.string(), pa.string()),
        "http_head": pa.binary(),
        "data": pa.binary(),
        "bytes_so_far": pa.int64(),
        "sha256_so_far": pa.string(),
        "is_last": pa.bool_(),
    }
)


def read_chunks(
    spark: SparkSession, folder: str, chunk_bytes: int = CHUNK_BYTES
) -> DataFrame:
    """Read all ``.warc`` and ``.warc.gz`` files under ``folder`` as chunks; an empty payload yields one empty chunk.

    Each row also has ``archive``, ``is_last``, and the running payload length and digest in ``bytes_so_far``
    and ``sha256_so_far``. The read fails on a truncated file or a payload digest mismatch.
    """
    if not Folder(spark, folder).names():
        return empty_dataframe(spark, _CHUNK)
    reader = spark.read.format("binaryFile").options(
        recursiveFileLookup="true", pathGlobFilter="*.{warc,warc.gz}"
    )
    uris = reader.load(folder).select("_metadata.file_path")
    return uris.mapInArrow(partial(_read_archives, chunk_bytes=chunk_bytes), _CHUNK)


def write_chunks(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Repartition and sort chunks, then write them with :func:`write_ordered_chunks`. Record IDs must be unique."""
    ordered = spread(chunks, "record_id").sortWithinPartitions("record_id", "chunk_no")
    return write_ordered_chunks(ordered, folder, archive_bytes)


def write_ordered_chunks(
    chunks: DataFrame, folder: str, archive_bytes: int = ARCHIVE_BYTES
) -> DataFrame:
    """Write archives to an empty folder, one gzip member per record; return each ``archive`` and its ``records`` count.

    A record's chunks must be contiguous and in order, and a retried task must receive the same rows. Files
    get their final name only when complete, so a retry overwrites the output of a lost executor.
    """
    target = Folder(chunks.sparkSession, folder)
    if target.names():
        raise FileExistsError(f"{folder} isn't empty")
    write = partial(_write_archives, folder_uri=target.uri, archive_bytes=archive_bytes)
    projected = chunks.select("record_id", "headers", "http_head", "data")
    return materialize(projected.mapInArrow(write, "archive string, records bigint"))


def _write_archives(
    batches: Iterator[pa.RecordBatch], folder_uri: str, archive_bytes: int
) -> Iterator[pa.RecordBatch]:
    fs, folder = FileSystem.from_uri(folder_uri)
    rows = (row for batch in batches for row in batch.to_pylist())
    records = (chunks for _, chunks in groupby(rows, itemgetter("record_id")))
    for file_index, first_record in enumerate(records):
        fs.create_dir(folder)
        name = f"part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=CHUNK_BYTES
        ) as file:
            n_bytes = n_records = 0
            for chunks in chain([first_record], records):
                n_bytes += sum(map(file.write, _gzip_member(_record_bytes(chunks))))
                n_records += 1
                if n_bytes >= archive_bytes:
                    break
        fs.move(temp_path, f"{folder}/{name}")
        yield pa.record_batch({"archive": [name], "records": [n_records]})


def _record_bytes(chunks: Iterator[dict]) -> Iterator[bytes]:
    first_chunk = next(chunks)
    header_lines = "".join(
        f"{name}: {value}\r\n" for name, value in first_chunk["headers"]
    )
    yield f"WARC/1.1\r\n{header_lines}\r\n".encode() + first_chunk["http_head"]
    length = len(first_chunk["http_head"])
    for chunk in chain([first_chunk], chunks):
        length += len(chunk["data"])
        yield chunk["data"]
    if length != int(_lowercase_header_names(first_chunk["headers"])["content-length"]):
        raise ValueError(
            f"the chunks of {first_chunk['record_id']} don't add up to its Content-Length"
        )
    yield b"\r\n\r\n"


def _gzip_member(buffers: Iterable[bytes]) -> Iterator[bytes]:
    compressor = zlib.compressobj(_GZIP_LEVEL, wbits=31)
    yield from map(compressor.compress, buffers)
    yield compressor.flush()


def _read_archives(
    batches: Iterator[pa.RecordBatch], chunk_bytes: int
) -> Iterator[pa.RecordBatch]:
    rows, n_bytes = [], 0
    for uri in (uri for (uris,) in batches for uri in uris.to_pylist()):
        for chunk in _read_archive(uri, chunk_bytes):
            rows.append(chunk)
            n_bytes += len(chunk["data"]) + 1024
            if n_bytes >= _BATCH_BYTES:
                yield pa.RecordBatch.from_struct_array(pa.array(rows, _CHUNK_TYPE))
                rows, n_bytes = [], 0
    yield pa.RecordBatch.from_struct_array(pa.array(rows, _CHUNK_TYPE))


def _read_archive(uri: str, chunk_bytes: int) -> Iterator[dict]:
    fs, path = FileSystem.from_uri(uri)
    with fs.open_input_stream(path, compression=None) as file:
        stream = (
            gzip.GzipFile(fileobj=file, mode="rb")
            if path.endswith(".gz")
            else io.BufferedReader(file)
        )
        try:
            while version := stream.readline(_MAX_HEAD_BYTES):
                if version.startswith(b"WARC/"):
                    yield from (
                        {"archive": uri, **chunk}
                        for chunk in _read_record(stream, chunk_bytes)
                    )
                elif version.strip():
                    raise ValueError("a record doesn't begin with a version line")
        except (EOFError, KeyError, ValueError, gzip.BadGzipFile, zlib.error) as error:
            raise ValueError(f"{uri} is damaged: {error!r}") from error


def _read_record(stream: BinaryIO, chunk_bytes: int) -> Iterator[dict]:
    headers = _parse_headers(_read_header_block(stream, _MAX_HEAD_BYTES))
    fields = _lowercase_header_names(headers)
    length = int(fields["content-length"])
    is_http = fields.get("content-type", "").startswith("application/http")
    http_head = (
        _read_header_block(stream, min(length, _MAX_HEAD_BYTES)) if is_http else b""
    )
    record = {
        "record_id": fields["warc-record-id"],
        "headers": headers,
        "http_head": http_head,
    }

    # Revisit, truncated and segmented records lack the full payload, so their digest cannot be verified.
    is_complete = fields["warc-type"] != "revisit" and not fields.keys() & {
        "warc-truncated",
        "warc-segment-number",
    }
    algorithm, _, expected_digest = (
        fields.get("warc-payload-digest", "").lower().partition(":")
    )
    should_verify = is_complete and algorithm in ("md5", "sha1", "sha256", "sha512")
    hashers = {
        name: hashlib.new(name)
        for name in {"sha256", algorithm if should_verify else "sha256"}
    }
    payload_bytes = length - len(http_head)
    bytes_read = 0
    for chunk_no in count():
        read_size = min(chunk_bytes, payload_bytes - bytes_read)
        data = stream.read(max(read_size, 0))
        if len(data) != read_size:
            raise EOFError(f"{record['record_id']} is cut off")
        bytes_read += read_size
        for hasher in hashers.values():
            hasher.update(data)
        progress = {
            "bytes_so_far": bytes_read,
            "sha256_so_far": hashers["sha256"].hexdigest(),
        }
        yield {
            **record,
            "chunk_no": chunk_no,
            "data": data,
            **progress,
            "is_last": bytes_read == payload_bytes,
        }
        if bytes_read == payload_bytes:
            break
    if should_verify and expected_digest.rstrip("=") not in _spellings(
        hashers[algorithm].digest()
    ):
        raise ValueError(f"{record['record_id']} contradicts its payload digest")


def _read_header_block(stream: BinaryIO, max_bytes: int) -> bytes:
    """Read up to and including the first empty line, limited to ``max_bytes``."""
    header_block = bytearray()
    while line := stream.readline(max_bytes - len(header_block)):
        header_block += line
        if line in (b"\r\n", b"\n"):
            break
    return bytes(header_block)


def _parse_headers(header_block: bytes) -> list[tuple[str, str]]:
    """Parse headers, joining folded lines with a space and the values of repeated headers with a comma."""
    headers: dict[str, str] = {}
    name = ""
    for line in header_block.decode(errors="replace").split("\n"):
        if line.startswith((" ", "\t")):
            headers[name] += f" {line.strip()}"
        elif line.strip():
            name, value = (part.strip() for part in line.split(":", 1))
            headers[name] = f"{headers[name]}, {value}" if name in headers else value
    return list(headers.items())


def _lowercase_header_names(headers: list[tuple[str, str]]) -> dict[str, str]:
    return {name.lower(): value for name, value in headers}


def _spellings(digest: bytes) -> tuple[str, str]:
    return digest.hex(), base64.b32encode(digest).decode().lower().rstrip("=")
