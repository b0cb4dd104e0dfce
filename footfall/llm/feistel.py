"""Keyed, format-preserving permutations of integer ranges and strings."""

import hashlib
import math
from collections.abc import Callable, Sequence

_ROUNDS = 10
# Converting a string to a single integer takes quadratic time, so longer strings are permuted in blocks.
_BLOCK_CHARS = 512


class Feistel:
    """A balanced Feistel network with cycle walking (Black and Rogaway, 2002).

    Each ``domain`` derives an independent permutation from the same key.
    """

    def __init__(self, key: bytes):
        if not key:
            raise ValueError("the key must not be empty")
        self._key = hashlib.sha256(key).digest()

    def number(self, value: int, size: int, domain: str) -> int:
        """Permute ``value`` within ``range(size)``. There are no fixed points unless ``size`` is 1.

        Each value maps to its successor in the keyed order, so the permutation is a single cycle.
        """
        half_bits = max(1, ((size - 1).bit_length() + 1) // 2)
        keyed_hash = hashlib.shake_256(self._key + f"{domain}:{size:x}:".encode())
        mask = (1 << half_bits) - 1
        half_bytes = (half_bits + 7) // 8

        def cycle_walk(state: int, rounds: Sequence[int]) -> int:
            while True:
                left, right = state >> half_bits, state & mask
                for round_index in rounds:
                    round_hash = keyed_hash.copy()
                    round_hash.update(bytes([round_index]) + right.to_bytes(half_bytes))
                    left, right = (
                        right,
                        left ^ int.from_bytes(round_hash.digest(half_bytes)) & mask,
                    )
                state = right << half_bits | left
                if state < size:
                    return state

        # Running the rounds in reverse order inverts the network.
        return cycle_walk(
            (cycle_walk(value, range(_ROUNDS)) + 1) % size, range(_ROUNDS)[::-1]
        )

    def text(
        self,
        value: str,
        alphabets: Sequence[str],
        domain: str,
        is_valid: Callable[[str], object] = lambda _: True,
    ) -> str:
        """Permute a string, keeping each character within its alphabet. Characters in no alphabet are unchanged.

        ``is_valid`` restricts the permutation to the strings it accepts, which must include ``value``.
        """
        char_alphabets = [
            next((alphabet for alphabet in alphabets if char in alphabet), char)
            for char in value
        ]
        permuted = value
        while True:
            blocks: list[str] = []
            for start in range(0, len(value), _BLOCK_CHARS):
                block_slice = slice(start, start + _BLOCK_CHARS)
                # Chain each block to the previous output block so identical blocks produce unrelated outputs.
                blocks.append(
                    self._block(
                        permuted[block_slice],
                        char_alphabets[block_slice],
                        ":".join([domain, *blocks[-1:]]),
                    )
                )
            permuted = "".join(blocks)
            if is_valid(permuted):
                return permuted

    def _block(self, value: str, char_alphabets: Sequence[str], domain: str) -> str:
        number = 0
        for char, alphabet in zip(value, char_alphabets, strict=True):
            number = number * len(alphabet) + alphabet.index(char)
        permuted = self.number(number, math.prod(map(len, char_alphabets)), domain)
        chars = []
        for alphabet in reversed(char_alphabets):
            permuted, digit = divmod(permuted, len(alphabet))
            chars.append(alphabet[digit])
        return "".join(reversed(chars))
