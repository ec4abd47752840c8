"""Simple tree matching (Yang, "Identifying Syntactic Differences Between Two Programs", 1991), with no depth limit."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache, wraps
from itertools import accumulate, islice
from math import isqrt

import numpy as np

# A tree encoded as one (label, subtree size) pair per node, in preorder.
Shape = tuple[tuple[str, int], ...]

_MAX_CACHED_NODES = 200_000

# Subtrees with up to this many nodes are matched recursively. Larger ones are matched bottom-up using a stack.
_SMALL_TREE_THRESHOLD = 24


def weighted_cache(weight_fn: Callable, capacity: int) -> Callable:
    """Memoize a function, clearing the cache when the total weight of cached arguments exceeds ``capacity``."""

    def decorator(function: Callable) -> Callable:
        cache, total_weight = {}, 0

        @wraps(function)
        def wrapper(*args):
            nonlocal total_weight
            if (result := cache.get(args)) is None:
                result = function(*args)
                if total_weight > capacity:
                    cache.clear()
                    total_weight = 0
                cache[args] = result
                total_weight += sum(map(weight_fn, args))
            return result

        return wrapper

    return decorator


@weighted_cache(len, _MAX_CACHED_NODES)
def align(tree: Shape, other: Shape) -> dict[int, int]:
    """Return the maximum top-down, order-preserving matching of two trees, as a mapping of preorder node indices."""
    if tree[0][0] != other[0][0]:
        return {}
    matcher = _TreeMatcher()
    roots = matcher.subtree(tree), matcher.subtree(other)
    matcher.prepare(*roots)
    matches, stack = {}, [(0, 0, *roots)]
    while stack:
        left_idx, right_idx, left, right = stack.pop()
        matches[left_idx] = right_idx
        left_offsets = list(
            accumulate((child.size for child in left.children), initial=left_idx + 1)
        )
        right_offsets = list(
            accumulate((child.size for child in right.children), initial=right_idx + 1)
        )
        for i, j in matcher.matched_children(left, right):
            stack.append(
                (left_offsets[i], right_offsets[j], left.children[i], right.children[j])
            )
    return matches


@dataclass(slots=True, eq=False)
class _Subtree:
    """An interned subtree. Equal subtrees share one instance, so comparison and hashing take constant time."""

    label: str
    size: int
    children: tuple["_Subtree", ...]


class _TreeMatcher:
    def __init__(self) -> None:
        self._subtrees: dict[tuple, _Subtree] = {}
        self._large_counts: dict[tuple[_Subtree, _Subtree], int] = {}

    def subtree(self, shape: Shape) -> _Subtree:
        """Build the interned subtrees of a shape and return the root."""
        stack: list[tuple[int, _Subtree]] = []
        for idx in reversed(range(len(shape))):
            (label, size), children = shape[idx], []
            while stack and stack[-1][0] < idx + size:
                children.append(stack.pop()[1])
            node = _Subtree(label, size, tuple(children))
            stack.append((idx, self._subtrees.setdefault((label, node.children), node)))
        return stack[0][1]

    def prepare(self, left: _Subtree, right: _Subtree) -> None:
        """Precompute match counts for all pairs of large subtrees needed to match ``left`` and ``right``."""
        stack = [(left, right)]
        while stack:
            pair = stack[-1]
            prefix_len = _common_prefix_length(*pair)
            left_large, right_large = (
                {
                    child
                    for child in tree.children[prefix_len:]
                    if child.size > _SMALL_TREE_THRESHOLD
                }
                for tree in pair
            )
            uncached_pairs = [
                (a, b)
                for a in left_large
                for b in right_large
                if a.label == b.label and (a, b) not in self._large_counts
            ]
            stack += uncached_pairs
            if not uncached_pairs:
                self._large_counts[pair] = self._count(*stack.pop())

    def matched_children(
        self, left: _Subtree, right: _Subtree
    ) -> Iterator[tuple[int, int]]:
        """Yield the child index pairs of a maximum matching. The common prefix is matched without a search."""
        prefix_len = _common_prefix_length(left, right)
        yield from zip(range(prefix_len), range(prefix_len))
        left_children = left.children[prefix_len:]
        right_children = right.children[prefix_len:]
        if left_children and right_children:
            right_idx = len(right_children)
            for left_idx, prev_row, row in self._matching_rows(
                left_children, right_children
            ):
                if row[right_idx] > prev_row[right_idx]:
                    right_idx = int(row.searchsorted(row[right_idx])) - 1
                    yield prefix_len + left_idx, prefix_len + right_idx

    def _count(self, left: _Subtree, right: _Subtree) -> int:
        if left is right:
            return left.size
        if left.label != right.label:
            return 0
        if (left, right) in self._large_counts:
            return self._large_counts[left, right]
        prefix_len = _common_prefix_length(left, right)
        count = 1 + sum(child.size for child in left.children[:prefix_len])
        if (left_children := left.children[prefix_len:]) and (
            right_children := right.children[prefix_len:]
        ):
            _, _, last_row = next(self._matching_rows(left_children, right_children))
            count += int(last_row[-1])
        return count

    def _matching_rows(
        self, left_children: tuple, right_children: tuple
    ) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """Yield each left child's index with the dynamic programming rows before and after it, last child first.

        A row holds the maximum number of nodes matched against each prefix of ``right_children``. Only evenly spaced
        checkpoint rows are stored and the rest are recomputed, so nodes with many children need little memory.
        """
        subtree_codes = {
            subtree: code for code, subtree in enumerate(dict.fromkeys(right_children))
        }
        right_codes = np.array([subtree_codes[subtree] for subtree in right_children])
        step = max(64, isqrt(len(left_children)))

        @lru_cache(maxsize=step)
        def count_matches(child: _Subtree) -> np.ndarray:
            return np.array(
                [self._count(child, subtree) for subtree in subtree_codes], np.int32
            )[right_codes]

        def compute_next_row(prev_row: np.ndarray, child: _Subtree) -> np.ndarray:
            row = np.zeros_like(prev_row)
            np.maximum.accumulate(
                np.maximum(prev_row[1:], prev_row[:-1] + count_matches(child)),
                out=row[1:],
            )
            return row

        starts = range(0, len(left_children), step)
        all_rows = accumulate(
            left_children[: starts[-1]],
            compute_next_row,
            initial=np.zeros(len(right_children) + 1, np.int32),
        )
        checkpoints = list(islice(all_rows, 0, None, step))
        for start in reversed(starts):
            rows = list(
                accumulate(
                    left_children[start : start + step],
                    compute_next_row,
                    initial=checkpoints.pop(),
                )
            )
            for offset in reversed(range(len(rows) - 1)):
                yield start + offset, rows[offset], rows[offset + 1]


def _common_prefix_length(left: _Subtree, right: _Subtree) -> int:
    mismatches = (
        idx
        for idx, (a, b) in enumerate(zip(left.children, right.children))
        if a is not b
    )
    return next(mismatches, min(len(left.children), len(right.children)))
