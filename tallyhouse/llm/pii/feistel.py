"""Keyed permutations of arbitrary integer ranges, using a Feistel network with cycle walking (Black and Rogaway, 2002)."""

import hashlib
from collections.abc import Sequence
from math import prod

_ROUNDS = 10
_MAX_BITS = 2 * 8 * hashlib.blake2b.MAX_DIGEST_SIZE


class FeistelPermutation:
    """A keyed permutation for each domain size and tweak. Set `backward` to get the inverse for the same secret."""

    def __init__(self, secret: bytes, backward: bool = False):
        if not secret:
            raise ValueError("Pseudonyms need a secret.")
        self._key = hashlib.blake2b(secret).digest()
        self._step = -1 if backward else 1

    def number(self, value: int, domain_size: int, tweak: str) -> int:
        """Permute `value` within `range(domain_size)`.

        The cipher defines a secret ordering of the domain, and each value maps to its successor. As a result, no value
        maps to itself unless the domain has only one element.
        """
        if not 0 <= value < domain_size <= 2**_MAX_BITS:
            raise ValueError(f"{value} is not in a range of up to {_MAX_BITS} bits.")
        position = self._walk(value, domain_size, tweak, range(_ROUNDS))
        return self._walk(
            (position + self._step) % domain_size,
            domain_size,
            tweak,
            range(_ROUNDS)[::-1],
        )

    def symbols(
        self, symbols: Sequence, alphabets: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute a sequence as a single mixed-radix number, keeping each symbol within its alphabet."""
        value = 0
        for symbol, alphabet in zip(symbols, alphabets, strict=True):
            value = value * len(alphabet) + alphabet.index(symbol)
        value = self.number(value, prod(map(len, alphabets)), tweak)
        permuted = []
        for alphabet in reversed(alphabets):
            value, index = divmod(value, len(alphabet))
            permuted.append(alphabet[index])
        return permuted[::-1]

    def _walk(self, value: int, domain_size: int, tweak: str, rounds: range) -> int:
        """Encrypt repeatedly until the result is within the domain (cycle walking). Reverse `rounds` to decrypt."""
        half_bits = max(1, ((domain_size - 1).bit_length() + 1) // 2)
        mask = 2**half_bits - 1
        keyed_hash = hashlib.blake2b(f"{tweak}:{domain_size}:".encode(), key=self._key)
        while True:
            left, right = value >> half_bits, value & mask
            for round_index in rounds:
                round_hash = keyed_hash.copy()
                round_hash.update(b"%d:%d" % (round_index, right))
                left, right = right, left ^ (int.from_bytes(round_hash.digest()) & mask)
            value = right << half_bits | left
            if value < domain_size:
                return value
