"""Keyed permutations of finite sets: a Feistel network with cycle walking (Black and Rogaway, 2002)."""

from __future__ import annotations

import hashlib
import math
from collections.abc import Sequence

N_ROUNDS = 10


class FeistelCipher:
    """A keyed permutation for each domain size and ``tweak``. Mixing is uniform for sizes up to 2 ** 800."""

    def __init__(self, secret: str, shift: int = 1):
        """Derive the key from ``secret``. Use ``shift=-1`` for the inverse permutations."""
        self._key = hashlib.blake2b(secret.encode()).digest()
        self._shift = shift

    def permute(self, value: int, domain_size: int, tweak: str) -> int:
        """Return the successor of ``value`` in a keyed cycle over ``range(domain_size)``, avoiding fixed points."""
        keyed_hasher = hashlib.blake2b(
            f"{domain_size}|{tweak}|".encode(errors="surrogateescape"), key=self._key
        )
        modulus = math.isqrt(domain_size - 1) + 1

        def round_function(round_index: int, half: int) -> int:
            hasher = keyed_hasher.copy()
            hasher.update(b"%d|%d" % (round_index, half))
            return int.from_bytes(hasher.digest())

        def encrypt(block: int) -> int:
            left, right = divmod(block, modulus)
            for round_index in range(N_ROUNDS):
                left, right = (
                    right,
                    (left + round_function(round_index, right)) % modulus,
                )
            block = left * modulus + right
            return block if block < domain_size else encrypt(block)

        def decrypt(block: int) -> int:
            left, right = divmod(block, modulus)
            for round_index in reversed(range(N_ROUNDS)):
                left, right = (
                    right - round_function(round_index, left)
                ) % modulus, left
            block = left * modulus + right
            return block if block < domain_size else decrypt(block)

        return decrypt((encrypt(value) + self._shift) % domain_size)

    def permute_parts(
        self, parts: Sequence, domains: Sequence[Sequence], tweak: str
    ) -> list:
        """Permute ``parts`` as a single mixed-radix number, keeping each part within its domain."""
        rank = 0
        for part, domain in zip(parts, domains, strict=True):
            rank = rank * len(domain) + domain.index(part)
        rank = self.permute(rank, math.prod(map(len, domains)), tweak)
        permuted = []
        for domain in reversed(domains):
            rank, index = divmod(rank, len(domain))
            permuted.append(domain[index])
        return permuted[::-1]
