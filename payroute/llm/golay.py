"""Fuzzy hashing with the binary Golay code.

The code is perfect: every 23-bit word is within Hamming distance 3 of exactly one of its 4,096 codewords.
That codeword's index is the word's hash bucket. A query at distance ``e`` finds the bucket by probing all
codewords within distance ``3 + e``, which takes one or six probes for ``e = 1``.
"""

from __future__ import annotations

from itertools import combinations

import numpy as np

LENGTH = 23
CHECK_BITS = 11
COVERING_RADIUS = 3
# The generator polynomial x^11 + x^10 + x^6 + x^5 + x^4 + x^2 + 1.
GENERATOR_POLYNOMIAL = 0b110001110101


class GolayDecoder:
    """List decoder that finds the hash buckets of all words within Hamming distance ``tolerance`` of a query."""

    def __init__(self, tolerance: int):
        error_patterns = np.array(bit_patterns(LENGTH, COVERING_RADIUS + tolerance))
        self._errors = error_patterns[
            np.argsort(syndromes(error_patterns), kind="stable")
        ]
        self._bounds = np.searchsorted(
            syndromes(self._errors), np.arange(2**CHECK_BITS + 1)
        )

    def indices(self, words: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return parallel arrays of indices into ``words`` and the 12-bit indices of their nearby codewords."""
        cosets = syndromes(words)
        counts = np.diff(self._bounds)[cosets]
        word_indices = np.repeat(np.arange(len(words)), counts)
        error_patterns = self._errors[
            np.arange(len(word_indices))
            + (self._bounds[cosets + 1] - np.cumsum(counts))[word_indices]
        ]
        return word_indices, (words[word_indices] ^ error_patterns) >> CHECK_BITS


def syndromes(words: np.ndarray) -> np.ndarray:
    """Return each word's remainder modulo the generator polynomial, which is zero for codewords."""
    for shift in reversed(range(LENGTH - CHECK_BITS)):
        words = words ^ (words >> shift + CHECK_BITS & 1) * (
            GENERATOR_POLYNOMIAL << shift
        )
    return words


def bit_patterns(n_bits: int, max_weight: int) -> list[int]:
    """Return all ``n_bits``-bit integers with Hamming weight at most ``max_weight``."""
    masks = [1 << position for position in range(n_bits)]
    return [
        sum(subset)
        for weight in range(max_weight + 1)
        for subset in combinations(masks, weight)
    ]
