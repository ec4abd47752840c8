"""A log-frequency Bloom filter: approximate counts of 64-bit keys in a few bits each.

From Talbot and Osborne, "Smoothed Bloom Filter Language Models" (2007). A count is quantised to its bit length, and
the key is inserted once for each level up to that length. A lookup probes successive levels until the first miss.
Levels are never underestimated, and the probability of an overestimate shrinks by a factor of the false positive
rate per extra level. Most queried keys were never inserted, so levels start at 0: an absent key must pass two probes
to get a non-zero count.

All bits of one entry lie in one 64-bit block (Putze, Sanders and Singler, 2007), so a probe is one memory access.
"""

import numpy as np

from dealwright.llm.keys import bloom_position, hash_keys

# With six bits set per entry, about one probe in 55 is a false positive. An absent key needs two to get a count.
BITS_PER_ENTRY = 10
FALSE_POSITIVE_RATE = 55.0**-2
_MAX_LEVEL = 63

# Lookup table from a 12-bit value (two 6-bit positions) to the 64-bit mask with those bits set.
_BIT_PAIRS = np.array([1 << i % 64 | 1 << i // 64 for i in range(64 * 64)], np.uint64)

# The midpoint of each level's count range: 0, 1, 2-3, 4-7, ...
_COUNT_BY_LEVEL = np.concatenate([[0], (3 * 2.0 ** np.arange(_MAX_LEVEL) - 1) / 2])


def quantise_counts(counts: np.ndarray) -> np.ndarray:
    """Quantise each count to a one-byte level. Dequantised counts round-trip to the same level."""
    return np.frexp(counts)[1].astype(np.uint8)


def dequantise_counts(levels: np.ndarray) -> np.ndarray:
    """Return the estimated count for each level."""
    return _COUNT_BY_LEVEL[levels]


def build_filter(keys: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """Build a filter sized for the given distinct keys and positive counts, and return its blocks."""
    levels = quantise_counts(counts)
    blocks = np.zeros(
        (int(levels.sum()) + len(keys)) * BITS_PER_ENTRY // 64 + 64, np.uint64
    )
    for level in range(int(levels.max(initial=0)) + 1):
        keys = keys[levels >= level]
        levels = levels[levels >= level]
        hashes = hash_keys(keys, level)
        np.bitwise_or.at(
            blocks, bloom_position(hashes, 0, len(blocks)), _entry_bitmask(hashes)
        )
    return blocks


def estimate_counts(
    filters: np.ndarray, offsets: np.ndarray, sizes: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Estimate each key's count from its filter, the ``sizes`` blocks of ``filters`` starting at ``offsets``."""
    levels = np.zeros(len(keys), np.uint8)
    active_indices = np.arange(len(keys))
    sizes = sizes.astype(np.uint64)
    for level in range(_MAX_LEVEL + 1):
        hashes = hash_keys(keys, level)
        masks = _entry_bitmask(hashes)
        hits = np.flatnonzero(
            filters.take(offsets + bloom_position(hashes, 0, sizes)) & masks == masks
        )
        if not len(hits):
            break
        active_indices = active_indices[hits]
        keys = keys[hits]
        offsets = offsets[hits]
        sizes = sizes[hits]
        levels[active_indices] = level
    return dequantise_counts(levels)


def _entry_bitmask(hashes: np.ndarray) -> np.ndarray:
    """Return each entry's bitmask within its block, rehashing because the first hash already selected the block."""
    secondary_hashes = hash_keys(hashes).view(np.int64)
    return np.bitwise_or.reduce(
        [_BIT_PAIRS.take(secondary_hashes >> shift & 4095) for shift in (0, 12, 24)]
    )
