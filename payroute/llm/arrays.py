"""NumPy helpers for the work within a task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Odd multipliers with well-mixed bits: the golden ratio and the two of SplitMix64.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
MIX_MULTIPLIERS = (np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB))


def mix64(values: np.ndarray) -> np.ndarray:
    """A one-to-one map of 64-bit integers after which every bit depends on all others."""
    bits = values.view(np.uint64) + GOLDEN_GAMMA
    bits = (bits ^ bits >> 30) * MIX_MULTIPLIERS[0]
    bits = (bits ^ bits >> 27) * MIX_MULTIPLIERS[1]
    return bits ^ bits >> 31


def distinct(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct values in ascending order, and each value's place among them. Quick if many repeat."""
    encoded = pa.array(values).dictionary_encode()
    ordered, places = np.unique(encoded.dictionary.to_numpy(), return_inverse=True)
    return ordered, places[encoded.indices.to_numpy()]


def lookup_indices(
    keys: np.ndarray, wanted: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """The indices of those ``wanted`` that are among ``keys``, and where each first stands there."""
    places = pc.index_in(pa.array(wanted), pa.array(keys)).fill_null(-1).to_numpy()
    found = np.flatnonzero(places >= 0)
    return found, places[found]


def sum_by_group(groups: np.ndarray, values: np.ndarray, n_groups: int) -> np.ndarray:
    """The exact sum of the whole numbers in each group."""
    sums = np.zeros(n_groups, np.int64)
    np.add.at(sums, groups, values)
    return sums


def sizes_to_offsets(sizes) -> np.ndarray:
    """Where consecutive stretches of these sizes start, followed by the end of the last."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])
