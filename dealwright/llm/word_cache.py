"""Per-word memoisation backed by flat arrays, which use a third of the memory of a dict."""

from array import array
from collections.abc import Callable
from itertools import accumulate

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

MAX_BYTES = 80 * 2**20

_SLOTS = 2**22


def binary_array(content: bytes | bytearray, offsets: np.ndarray | array) -> pa.Array:
    """Build a zero-copy Arrow binary array from ``content`` and its 64-bit ``offsets``."""
    return pa.Array.from_buffers(
        pa.large_binary(),
        len(offsets) - 1,
        [None, *map(pa.py_buffer, (offsets, content))],
    )


class WordCache:
    """A cache that calls ``compute`` roughly once per distinct word and is cleared when it exceeds ``MAX_BYTES``.

    Each word hashes to a slot that points to the entry most recently stored there. Words are compared in full, so a
    hash collision only causes a cache miss.
    """

    def __init__(self, compute: Callable[[bytes], bytes]) -> None:
        self._compute = compute
        self._forget()

    def look_up(self, words: pa.Array) -> pa.Array:
        """Return the value for each word, computing and storing it on a cache miss."""
        if self._words.n_bytes + self._values.n_bytes > MAX_BYTES:
            self._forget()
        words_np = words.to_numpy(zero_copy_only=False)
        slots = np.fromiter(map(hash, words_np), np.int64, len(words_np)) % _SLOTS
        entries = self._entry_of_slot[slots]
        misses = pc.indices_nonzero(
            pc.not_equal(self._words.take(entries), words)
        ).to_numpy()
        entries[misses] = self._entry_of_slot[slots[misses]] = self._store(
            words_np[misses].tolist()
        )
        return self._values.take(entries)

    def _store(self, words: list[bytes]) -> np.ndarray:
        self._values.extend(list(map(self._compute, words)))
        return self._words.extend(words)

    def _forget(self) -> None:
        """Reset the cache. Unused slots point to entry 0, which holds the empty word."""
        self._entry_of_slot = np.zeros(_SLOTS, np.int32)
        self._words, self._values = _BinaryList(), _BinaryList()
        self._store([b""])


class _BinaryList:
    def __init__(self) -> None:
        self._content = bytearray()
        self._bounds = array("q", [0])

    @property
    def n_bytes(self) -> int:
        return len(self._content) + self._bounds.itemsize * len(self._bounds)

    def extend(self, values: list[bytes]) -> np.ndarray:
        """Append the values and return their indices."""
        start_index = len(self._bounds) - 1
        self._bounds.extend(accumulate(map(len, values), initial=self._bounds.pop()))
        self._content += b"".join(values)
        return np.arange(start_index, start_index + len(values))

    def take(self, indices: np.ndarray) -> pa.Array:
        return binary_array(self._content, self._bounds).take(indices)
