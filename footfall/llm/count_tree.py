"""An R-tree over count vectors for finding similar pairs of sets within a single task.

Tokens are hashed into buckets, and each set is represented by its vector of bucket counts. The overlap of two sets
is at most the sum of their element-wise minimums. The same sum against a bounding box's upper corner bounds
the overlap with every set inside the box (Zhang, Wu, Wang and Xing, 2020).
"""

import numpy as np

_FAN_OUT = 16
# With about this many tokens per bucket, unrelated sets fall well below any useful threshold.
_TOKENS_PER_GROUP = 2
_MAX_GROUPS = 4096


class CountTree:
    """A similarity index over non-empty sets of distinct 64-bit hashes, given as ``tokens[offsets[i]:offsets[i + 1]]``."""

    def __init__(self, tokens: np.ndarray, offsets: np.ndarray, min_percent: int):
        self._min_percent = min_percent
        self._sizes = np.diff(offsets)
        n_sets = len(self._sizes)
        set_ids = np.arange(n_sets).repeat(self._sizes)
        n_buckets = min(len(tokens) // (n_sets * _TOKENS_PER_GROUP) + 1, _MAX_GROUPS)
        counts = np.bincount(
            set_ids * n_buckets + tokens % n_buckets, minlength=n_sets * n_buckets
        )
        self._points = counts.astype(np.min_scalar_type(counts.max())).reshape(
            n_sets, n_buckets
        )
        self._bits = _shared_token_bitmaps(tokens, set_ids, n_sets)

        # Similar sets tend to share their minimum hash, so sorting the leaves by it keeps bounding boxes tight.
        self._leaves = np.lexsort(
            (self._sizes, np.minimum.reduceat(tokens, offsets[:-1]))
        )
        upper_corners = self._points[self._leaves]
        min_sizes = self._sizes[self._leaves]
        self._levels = [(upper_corners, min_sizes)]
        while len(upper_corners) > _FAN_OUT:
            node_starts = np.arange(0, len(upper_corners), _FAN_OUT)
            upper_corners = np.maximum.reduceat(upper_corners, node_starts)
            min_sizes = np.minimum.reduceat(min_sizes, node_starts)
            self._levels.append((upper_corners, min_sizes))

    def candidates(self, query_id: int) -> np.ndarray:
        """Return the IDs of sets not pruned by the overlap bound with set ``query_id``, including the query itself."""
        point = self._points[query_id]
        size = self._sizes[query_id]
        nodes = np.zeros(1, np.int64)
        for upper_corners, min_sizes in reversed(self._levels):
            nodes = (nodes[:, None] * _FAN_OUT + np.arange(_FAN_OUT)).ravel()
            nodes = nodes[nodes < len(upper_corners)]
            max_overlap = np.minimum(upper_corners[nodes], point).sum(
                axis=1, dtype=np.int64
            )
            nodes = nodes[self._is_enough(max_overlap, size + min_sizes[nodes])]
        return self._leaves[nodes]

    def verify(self, query_id: int, candidate_ids: np.ndarray) -> np.ndarray:
        """Return the candidates whose exact Jaccard similarity with set ``query_id`` meets the threshold.

        ``candidate_ids`` should not include the query itself.
        """
        overlap = np.bitwise_count(
            self._bits[candidate_ids] & self._bits[query_id]
        ).sum(axis=1, dtype=np.int64)
        return candidate_ids[
            self._is_enough(overlap, self._sizes[query_id] + self._sizes[candidate_ids])
        ]

    def _is_enough(self, overlap: np.ndarray, size_sum: np.ndarray) -> np.ndarray:
        return 100 * overlap >= self._min_percent * (size_sum - overlap)


def _shared_token_bitmaps(
    tokens: np.ndarray, set_ids: np.ndarray, n_sets: int
) -> np.ndarray:
    """Build one bitmap per set, with a bit for each token that appears in more than one set."""
    _, token_indices, set_counts = np.unique(
        tokens, return_inverse=True, return_counts=True
    )
    is_shared = set_counts > 1
    shared_mask = is_shared[token_indices]
    bit_positions = (is_shared.cumsum() - 1)[token_indices[shared_mask]]
    bitmaps = np.zeros((n_sets, is_shared.sum() // 64 + 1), np.uint64)
    np.bitwise_or.at(
        bitmaps,
        (set_ids[shared_mask], bit_positions // 64),
        np.uint64(1) << (bit_positions % 64).astype(np.uint64),
    )
    return bitmaps
