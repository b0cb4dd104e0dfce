"""Build word shingle sets and count how many of each set's shingles occur in other sets.

Text is split into words on ASCII whitespace, and only A to Z are lowercased. A shingle is identified
by a 64-bit hash, and a shingle set by a 128-bit digest. A shingle's owners are the sets that contain it.
"""

from collections.abc import Iterator
from functools import partial
from itertools import batched

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf
from xxhash import xxh3_64_intdigest, xxh3_128_digest

from footfall.llm.arrays import (
    changes,
    groups,
    mix,
    lengths_to_offsets,
    find_runs,
    split_batches,
)
from footfall.llm.tables import ensure_deterministic_order
from footfall.operators.joins import get_shuffle_partitions, spread

_CHUNK_BYTES = 4 * 2**20
_SHINGLES_PER_BUCKET = 1_000_000
_BUCKETS_PER_TASK = 4
_FINGERPRINT_TYPE = pa.struct(
    {"high": pa.int64(), "low": pa.int64(), "size": pa.int64()}
)


def compute_shingles(text: bytes | None, n_words: int) -> np.ndarray:
    """Return the sorted, distinct hashes of ``n_words``-word shingles. A shorter text is one shingle if it has words."""
    words = (text or b"").lower().split()
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes
    for offset in range(1, min(n_words, len(words))):
        shingles = mix(shingles[:-1], hashes[offset:])
    shingles = np.sort(shingles.view(np.int64))
    return shingles[changes(shingles)]


def shingle_fingerprint(text_col: str, n_words: int) -> Column:
    """Fingerprint each text's shingle set as the ``high`` and ``low`` halves of its digest, plus its ``size``."""

    @arrow_udf("high bigint, low bigint, size bigint")
    def fingerprint_udf(texts: pa.Array) -> pa.Array:
        return pa.array(
            [
                (*_digest(shingles), len(shingles))
                for shingles in _iter_shingle_sets(texts, n_words)
            ],
            _FINGERPRINT_TYPE,
        )

    return fingerprint_udf(text_col)


def shingle_list(text_col: str, n_words: int) -> Column:
    """Apply :func:`compute_shingles` to a text column."""

    @arrow_udf("array<bigint>")
    def shingles_udf(texts: pa.Array) -> pa.Array:
        return pa.array(list(_iter_shingle_sets(texts, n_words)), pa.list_(pa.int64()))

    return shingles_udf(text_col)


def count_shared_shingles(
    docs: DataFrame, n_words: int, total_shingles: int
) -> DataFrame:
    """Return ``n_shared`` for each set: an upper bound on the number of its shingles that occur in other sets.

    Sets are keyed by the ``high`` half of their digest, and those with no shared shingles are omitted.
    Shingles and counts are packed into arrays and shuffled to buckets of bounded size. Shingles are
    deduplicated within each batch before the shuffle.
    """
    buckets = max(
        total_shingles // _SHINGLES_PER_BUCKET,
        _BUCKETS_PER_TASK * get_shuffle_partitions(docs.sparkSession),
    )

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for texts in split_batches((batch["text"] for batch in batches), _CHUNK_BYTES):
            sets = {
                _digest(shingles): shingles
                for shingles in _iter_shingle_sets(texts, n_words)
            }
            owners = np.array([high for high, _ in sets]).repeat(
                [len(shingles) for shingles in sets.values()]
            )
            yield _build_bucket_batch(
                np.concatenate(list(sets.values())), owners, buckets
            )

    bucket_schema = "bucket bigint, shingles array<bigint>, holders array<bigint>, settled array<bigint>"
    # Pre-aggregation depends on which rows share a batch, so a retried task must produce the same batches.
    texts = ensure_deterministic_order(docs.select("text"))
    bucketed = _partition_by_bucket(texts.mapInArrow(bucket_shingles, bucket_schema))
    count_by_owner = partial(
        _compute_partial_counts, buckets=buckets // _BUCKETS_PER_TASK
    )
    partial_counts = _partition_by_bucket(
        bucketed.mapInArrow(
            count_by_owner, "bucket bigint, holders array<bigint>, counts array<bigint>"
        )
    )
    return partial_counts.mapInArrow(
        _merge_partial_counts, "high bigint, n_shared bigint"
    )


def _partition_by_bucket(df: DataFrame) -> DataFrame:
    return spread(df, "bucket").sortWithinPartitions("bucket")


def _iter_shingle_sets(texts: pa.Array, n_words: int) -> Iterator[np.ndarray]:
    return (
        compute_shingles(text.as_py(), n_words)
        for text in texts.cast(pa.large_binary())
    )


def _digest(shingles: np.ndarray) -> tuple[int, int]:
    return tuple(np.frombuffer(xxh3_128_digest(shingles), np.int64).tolist())


def _build_bucket_batch(
    shingles: np.ndarray, owners: np.ndarray, buckets: int
) -> pa.RecordBatch:
    """Build one row per bucket. A shingle shared within the batch is emitted once, with its owners in ``settled``."""
    order = shingles.argsort()
    starts, lengths = find_runs(changes(shingles[order]))
    is_emitted, is_shared = np.zeros((2, len(shingles)), bool)
    is_emitted[order[starts]] = True
    is_shared[order] = (lengths > 1).repeat(lengths)
    shingles, owners, matched_owners = (
        shingles[is_emitted],
        owners[is_emitted],
        owners[is_shared],
    )
    bucket_ids = np.union1d(shingles % buckets, matched_owners % buckets)
    columns = [
        pa.array(bucket_ids),
        *_pack_by_bucket(buckets, bucket_ids, shingles, owners),
        *_pack_by_bucket(buckets, bucket_ids, matched_owners),
    ]
    return pa.record_batch(columns, names=["bucket", "shingles", "holders", "settled"])


def _pack_by_bucket(
    buckets: int, bucket_ids: np.ndarray, *columns: np.ndarray
) -> list[pa.Array]:
    """Pack each column into one list per bucket in ``bucket_ids``, using the first column as the bucketing key."""
    target_buckets = (columns[0] % buckets).astype(np.min_scalar_type(buckets))
    # A stable sort keeps each owner's entries contiguous, which improves compression.
    order = target_buckets.argsort(kind="stable")
    offsets = lengths_to_offsets(
        np.bincount(target_buckets, minlength=buckets)[bucket_ids]
    ).astype(np.int32)
    return [pa.ListArray.from_arrays(offsets, column[order]) for column in columns]


def _compute_partial_counts(
    batches: Iterator[pa.RecordBatch], buckets: int
) -> Iterator[pa.RecordBatch]:
    """Count shared shingles per owner, a few buckets at a time, and rebucket the partial counts by owner."""
    for owner_arrays in batched(
        map(_find_shared_shingle_owners, groups(batches, "bucket")), _BUCKETS_PER_TASK
    ):
        owners, counts = np.unique(np.concatenate(owner_arrays), return_counts=True)
        bucket_ids = np.unique(owners % buckets)
        columns = [
            pa.array(bucket_ids),
            *_pack_by_bucket(buckets, bucket_ids, owners, counts),
        ]
        yield pa.record_batch(columns, names=["bucket", "holders", "counts"])


def _find_shared_shingle_owners(bucket: pa.RecordBatch) -> np.ndarray:
    """Return the bucket's owners, each repeated once per shingle it shares."""
    shingles, owners, matched_owners = (
        bucket[name].flatten().to_numpy() for name in ("shingles", "holders", "settled")
    )
    order = shingles.argsort()
    owners = owners[order]
    starts, lengths = find_runs(changes(shingles[order]))
    is_shared = np.minimum.reduceat(owners, starts) != np.maximum.reduceat(
        owners, starts
    )
    return np.concatenate([owners[is_shared.repeat(lengths)], matched_owners])


def _merge_partial_counts(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for bucket in groups(batches, "bucket"):
        owners, owner_indices = np.unique(
            bucket["holders"].flatten().to_numpy(), return_inverse=True
        )
        n_shared = np.bincount(
            owner_indices, bucket["counts"].flatten().to_numpy()
        ).astype(np.int64)
        yield pa.record_batch({"high": owners, "n_shared": n_shared})
