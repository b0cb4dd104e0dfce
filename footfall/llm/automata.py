"""State machines for the tokenizer: a BPE transducer and a streaming UTF-8 decoder."""

import marshal
from itertools import pairwise
from os.path import commonprefix

Tokens = tuple[int, ...]
# A candidate tokenization of the input not yet emitted: complete tokens, then a prefix of the next token.
Tokenization = tuple[Tokens, bytes]

MAX_ARCS = 400_000

# The last marshal version without back references, so equal values serialize to identical bytes.
_MARSHAL_VERSION = 2


class Transducer:
    """A lazily determinised finite-state transducer for byte-pair encoding.

    A token sequence is the encoding of its bytes if and only if every adjacent pair is unchanged
    when re-encoded in isolation (Berglund, Martens and van der Merwe, 2024). This defines a
    nondeterministic transducer that guesses token boundaries. Each deterministic state is the set of
    remaining candidate tokenizations, and each arc emits their common prefix. The vocabulary
    bounds the lookahead, so a piece of any length takes one lookup per byte.

    Arcs are built on first use and cached. The cache is cleared at ``max_arcs`` to bound memory usage.
    """

    def __init__(self, ranks: dict[bytes, int], max_arcs: int = MAX_ARCS):
        self._ranks = ranks
        self._spellings = {rank: token for token, rank in ranks.items()}
        self._unfinished = {
            token[:end] for token in ranks for end in range(1, len(token))
        }
        self._max_arcs = max_arcs
        self._arcs: dict[int, tuple[int, Tokens]] = {}
        self._forget()

    def encode(self, piece: bytes) -> list[int]:
        """Encode one piece as token IDs. A piece in the vocabulary maps directly to its token, regardless of merges."""
        if piece in self._ranks:
            return [self._ranks[piece]]
        arcs, state, ids = self._arcs, 0, []
        for byte in piece:
            state, emitted = arcs.get(state + byte) or self._build_arc(state, byte)
            ids += emitted
        ids += self._readings(state)[-1][0]
        return ids

    @property
    def lookahead(self) -> int:
        """The maximum number of bytes buffered by any state built so far."""
        pending_tokens = (
            marshal.loads(serialized)[-1][0] for serialized in self._states
        )
        return max(
            sum(len(self._spellings[token]) for token in tokens)
            for tokens in pending_tokens
        )

    def _forget(self) -> None:
        self._arcs.clear()
        self._stable: dict[Tokens, bool] = {}
        self._states: list[bytes] = []
        self._numbers: dict[bytes, int] = {}
        self._number((((), b""),))

    def _number(self, candidates: tuple[Tokenization, ...]) -> int:
        """Get or assign the state ID for ``candidates``.

        IDs are multiples of 256, so ``state + byte`` identifies an arc. States are serialized to save memory.
        """
        serialized = marshal.dumps(candidates, _MARSHAL_VERSION)
        if serialized not in self._numbers:
            self._numbers[serialized] = len(self._states) << 8
            self._states.append(serialized)
        return self._numbers[serialized]

    def _readings(self, state: int) -> tuple[Tokenization, ...]:
        return marshal.loads(self._states[state >> 8])

    def _build_arc(self, state: int, byte: int) -> tuple[int, Tokens]:
        """Run one step of the subset construction. A state's last candidate is the one used if the piece ends there."""
        candidates = self._readings(state)
        if len(self._arcs) >= self._max_arcs:
            self._forget()
            state = self._number(candidates)
        extended = [(tokens, prefix + bytes([byte])) for tokens, prefix in candidates]
        completed = (
            (*tokens, self._ranks[prefix])
            for tokens, prefix in extended
            if prefix in self._ranks
        )
        next_candidates = [
            candidate for candidate in extended if candidate[1] in self._unfinished
        ]
        next_candidates.append(
            (next(tokens for tokens in completed if self._is_stable(tokens[-2:])), b"")
        )
        emitted = commonprefix([tokens for tokens, _ in next_candidates])
        next_state = self._number(
            tuple(
                (tokens[len(emitted) :], prefix) for tokens, prefix in next_candidates
            )
        )
        arc = self._arcs[state + byte] = (next_state, emitted)
        return arc

    def _is_stable(self, tokens: Tokens) -> bool:
        """Check whether merging the bytes of one or two tokens, lowest rank first, reproduces those tokens."""
        if tokens not in self._stable:
            ranks = self._ranks
            parts = [
                bytes([byte]) for token in tokens for byte in self._spellings[token]
            ]
            while merges := [
                (ranks[a + b], i)
                for i, (a, b) in enumerate(pairwise(parts))
                if a + b in ranks
            ]:
                _, i = min(merges)
                parts[i : i + 2] = [parts[i] + parts[i + 1]]
            self._stable[tokens] = tuple(ranks[part] for part in parts) == tokens
        return self._stable[tokens]


# Well-formed UTF-8 per the Unicode standard: lead byte ranges and their allowed continuation byte ranges.
_CONTINUATION_BYTES = range(0x80, 0xC0)
_VALID_UTF8_SEQUENCES = (
    (range(0xC2, 0xE0), (_CONTINUATION_BYTES,)),
    (range(0xE0, 0xE1), (range(0xA0, 0xC0), _CONTINUATION_BYTES)),
    (range(0xE1, 0xED), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xED, 0xEE), (range(0x80, 0xA0), _CONTINUATION_BYTES)),
    (range(0xEE, 0xF0), (_CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (range(0xF0, 0xF1), (range(0x90, 0xC0), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
    (
        range(0xF1, 0xF4),
        (_CONTINUATION_BYTES, _CONTINUATION_BYTES, _CONTINUATION_BYTES),
    ),
    (range(0xF4, 0xF5), (range(0x80, 0x90), _CONTINUATION_BYTES, _CONTINUATION_BYTES)),
)
_CONTINUATIONS_BY_LEAD_BYTE = {
    lead_byte: ranges
    for lead_bytes, ranges in _VALID_UTF8_SEQUENCES
    for lead_byte in lead_bytes
}


class Utf8StreamDecoder:
    """An incremental UTF-8 decoder that handles characters split across token boundaries.

    The state is the ranges of the continuation bytes still expected. Invalid bytes are replaced with
    U+FFFD, and the output is the same regardless of how the input is chunked.
    """

    def __init__(self) -> None:
        self._held = b""

    def feed(self, chunk: bytes) -> str:
        """Return the characters completed by ``chunk``, buffering any trailing incomplete character."""
        data = self._held + chunk
        expected_ranges, n_pending = (), 0
        # An incomplete character has at most three bytes, so earlier bytes can't affect the state.
        for byte in data[-3:]:
            if expected_ranges and byte in expected_ranges[0]:
                expected_ranges = expected_ranges[1:]
                n_pending = n_pending + 1
            else:
                expected_ranges = _CONTINUATIONS_BY_LEAD_BYTE.get(byte, ())
                n_pending = 1
        n_complete = len(data) - n_pending if expected_ranges else len(data)
        self._held = data[n_complete:]
        return data[:n_complete].decode(errors="replace")

    def finish(self) -> str:
        """Flush the buffer, replacing any incomplete character with U+FFFD."""
        pending, self._held = self._held, b""
        return pending.decode(errors="replace")
