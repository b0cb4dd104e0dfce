"""Text features for the quality ranker, computed solely from each document's full text."""

import string

import numpy as np
from xxhash import xxh3_64_intdigest

from footfall.llm.arrays import changes, mix, find_runs

# Bytes not listed here, mostly parts of non-ASCII letters, default to the first class.
_BYTE_CLASSES = (
    string.ascii_lowercase,
    string.ascii_uppercase,
    string.digits,
    " \t\r\v\f",
    "\n",
    ".",
    ",;:",
    "!?",
    "\"'()-",
    "#*$%&^~",
    "|<>[]{}\\",
    "+/=@_`",
)
_BYTE_TO_CLASS = np.zeros(256, np.intp)
for _kind, _characters in enumerate(_BYTE_CLASSES):
    _BYTE_TO_CLASS[list(_characters.encode())] = _kind

# Each statistic is encoded as one ramp per pair of adjacent knots, so its effect can be piecewise linear.
_KNOTS = np.array([0, 0.01, 0.03, 0.08, 0.15, 0.3, 0.5, 0.75, 1])


def extract_text_features(text: bytes | None) -> np.ndarray:
    """Return features in [0, 1] describing byte classes, word lengths, and word and line repetition."""
    return np.clip(
        (_compute_text_stats(text or b"")[:, None] - _KNOTS[:-1]) / np.diff(_KNOTS),
        0,
        1,
    ).ravel()


def _compute_text_stats(text: bytes) -> np.ndarray:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    hashes = np.fromiter(map(xxh3_64_intdigest, words), np.uint64, len(words))
    lengths = np.fromiter(map(len, words), np.intp, len(words))
    word_counts = _value_counts(hashes)
    trigram_counts = _value_counts(mix(mix(hashes[:-2], hashes[1:-1]), hashes[2:]))
    byte_class_counts = np.bincount(
        _BYTE_TO_CLASS, np.bincount(np.frombuffer(text, np.uint8), minlength=256)
    )
    word_stats = [
        *np.add.reduceat(
            np.bincount(np.minimum(lengths, 20), minlength=21), [1, 2, 4, 8, 13, 20]
        ),
        len(word_counts),
        np.count_nonzero(word_counts == 1),
        word_counts.max(initial=1) - 1,
        np.count_nonzero(hashes[1:] == hashes[:-1]),
        trigram_counts[trigram_counts > 1].sum(),
    ]
    # Smoothing constants in the denominators prevent extreme values for very short texts.
    doc_stats = [
        (len(lines) - len(set(lines))) / (len(lines) + 1),
        10 / (len(words) + 10),
    ]
    return np.concatenate(
        [
            byte_class_counts / (len(text) + 10),
            np.divide(word_stats, len(words) + 2),
            doc_stats,
        ]
    )


def _value_counts(hashes: np.ndarray) -> np.ndarray:
    return find_runs(changes(np.sort(hashes)))[1]


N_FEATURES = len(extract_text_features(None))
