"""Utilities for hashing and counting arrays of 64-bit keys within a task."""

import numpy as np

from dealwright.llm.tasks import find_run_bounds

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = 0x9E3779B97F4A7C15
_MULTIPLIERS = (0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def hash_keys(keys: np.ndarray, seed: int = 0) -> np.ndarray:
    """Hash each unsigned key with SplitMix64. Different seeds give independent hashes."""
    mixed = keys + np.uint64((seed + 1) * GOLDEN_GAMMA % 2**64)
    for shift, multiplier in zip((30, 27), _MULTIPLIERS):
        mixed ^= mixed >> shift
        mixed *= multiplier
    return mixed ^ (mixed >> 31)


def bloom_position(
    hashes: np.ndarray, probe: int, size: int | np.ndarray
) -> np.ndarray:
    """Return each hash's table index for ``probe``, by double hashing its 32-bit halves. Requires ``size < 2**32``."""
    # The product's upper half is the hash's upper half plus ``probe`` times its lower half.
    position = hashes * (1 + (probe << 32))
    position >>= 32
    position *= size
    position >>= 32
    return position.view(np.int64)


class KeyCounter:
    """Running counts of unsigned keys, using memory proportional to the number of distinct keys."""

    def __init__(self) -> None:
        self._parts = [(np.empty(0, np.uint64), np.empty(0, np.int64))]
        self.entries = 0

    def add(self, keys: np.ndarray, counts: np.ndarray | None = None) -> None:
        """Increment each key's count by one per occurrence, or by ``counts`` if given."""
        self._parts.append(
            np.unique(keys, return_counts=True) if counts is None else (keys, counts)
        )
        self.entries += len(self._parts[-1][0])
        if self.entries > 4 * len(self._parts[0][0]) + 2**18:
            self.totals()

    def totals(self) -> tuple[np.ndarray, np.ndarray]:
        """Merge the partial counts and return the distinct keys in ascending order, with their counts."""
        keys, counts = map(np.concatenate, zip(*self._parts))
        order = np.argsort(keys, kind="stable")
        keys = keys[order]
        starts = find_run_bounds(keys)[:-1]
        self._parts = [(keys[starts], np.add.reduceat(counts[order], starts))]
        self.entries = len(starts)
        return self._parts[0]
