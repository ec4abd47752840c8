"""Top-k search over one block of integer vectors using the threshold algorithm.

From Fagin, Lotem and Naor, "Optimal Aggregation Algorithms for Middleware" (2003). Each dimension has a list of the
block's rows, sorted by that component. An anchor scans a list in descending order if its own component is positive,
in ascending order if it is negative, and skips it if it is zero. Each row encountered is fully scored by random
access. No unseen row can score above the *threshold*: the anchor's inner product with the values at the scan depth.
"""

from dataclasses import dataclass

import numpy as np

MAX_SCORE = 2**63 - 1

# Rows are scored in batches of this size to bound the size of the score matrix.
_ROWS_PER_STEP = 2048
_SENTINEL_ROW = 2**31 - 1
_FLOAT64_EXACT_LIMIT = 2.0**52


@dataclass(frozen=True)
class Vectors:
    """Labelled integer vectors, one per row of ``values``."""

    ids: np.ndarray
    labels: np.ndarray
    values: np.ndarray

    def __getitem__(self, rows: np.ndarray) -> "Vectors":
        return Vectors(self.ids[rows], self.labels[rows], self.values[rows])


class TopKScoreWindows:
    """The running top ``k`` rows in each score window. The bounds ``low`` and ``high`` have one row per anchor.

    Empty slots hold the window's lower bound, so the last slot is always the minimum score needed to qualify.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, k: int) -> None:
        self._high, self._possible = high, low <= high
        self._scores = np.repeat(low[:, :, None], k, axis=2)
        self._rows = np.full(self._scores.shape, _SENTINEL_ROW)

    def within_reach(self, anchors: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
        """Check per anchor whether an unseen row could still enter a window. Ties count, since the smaller id wins."""
        return (
            self._possible[anchors]
            & (thresholds[:, None] >= self._scores[anchors, :, -1])
        ).any(axis=1)

    def offer(
        self,
        anchors: np.ndarray,
        rows: np.ndarray,
        scores: np.ndarray,
        is_eligible: np.ndarray,
    ) -> None:
        """Update each window's top k with the eligible entries of an anchors-by-rows score matrix."""
        min_scores = np.where(
            self._possible[anchors], self._scores[anchors, :, -1], MAX_SCORE
        ).min(axis=1)
        anchor_idx, row_idx = np.nonzero(is_eligible & (scores >= min_scores[:, None]))
        anchors = anchors[anchor_idx]
        rows = rows[row_idx]
        scores = scores[anchor_idx, row_idx]
        for window in range(self._high.shape[1]):
            kth_score = self._scores[anchors, window, -1]
            kth_row = self._rows[anchors, window, -1]
            qualifies = (scores > kth_score) | (
                (scores == kth_score) & (rows < kth_row)
            )
            qualifies &= scores <= self._high[anchors, window]
            self._admit(window, anchors[qualifies], rows[qualifies], scores[qualifies])

    def entries(self) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Return the anchor, window, row and score of every occupied slot."""
        occupied = np.nonzero(self._rows != _SENTINEL_ROW)
        return occupied[0], occupied[1], self._rows[occupied], self._scores[occupied]

    def _admit(
        self, window: int, anchors: np.ndarray, rows: np.ndarray, scores: np.ndarray
    ) -> None:
        affected = np.unique(anchors)
        k = self._rows.shape[2]
        anchors = np.concatenate([np.repeat(affected, k), anchors])
        rows = np.concatenate([self._rows[affected, window].ravel(), rows])
        scores = np.concatenate([self._scores[affected, window].ravel(), scores])
        order = np.lexsort((rows, -scores, anchors))
        top_k = order[np.searchsorted(anchors[order], affected)[:, None] + np.arange(k)]
        self._rows[affected, window], self._scores[affected, window] = (
            rows[top_k],
            scores[top_k],
        )


class SortedLists:
    """Per-dimension sorted lists for a block of candidates. The candidates must be sorted by id."""

    def __init__(self, candidates: Vectors) -> None:
        self._candidates = candidates
        self._ascending = np.argsort(candidates.values.T, axis=1).astype(np.int32)

    def search(
        self, anchors: Vectors, windows: TopKScoreWindows, same_label: bool
    ) -> int:
        """Fill each anchor's windows with other rows of its label if ``same_label``, else with rows of other labels.

        All anchors scan together, doubling the depth each round, and each fetched row is scored against all active
        anchors. An anchor stops once its threshold is strictly below the k-th score of every one of its windows.
        Returns the number of rows fetched.
        """
        n_rows = len(self._candidates.ids)
        seen = np.zeros(n_rows, bool)
        active_idx = np.arange(len(anchors.ids))
        depth = 0
        while not seen.all():
            active_idx = active_idx[
                windows.within_reach(
                    active_idx, self._thresholds(anchors.values[active_idx], depth)
                )
            ]
            if not len(active_idx):
                break
            active = anchors[active_idx]
            next_depth = min(2 * depth + 1, n_rows)
            new_rows = np.flatnonzero(
                self._sorted_access(active.values, depth, next_depth) & ~seen
            )
            for start in range(0, len(new_rows), _ROWS_PER_STEP):
                rows = new_rows[start : start + _ROWS_PER_STEP]
                fetched = self._candidates[rows]
                labels_match = active.labels[:, None] == fetched.labels
                is_eligible = (
                    labels_match & (active.ids[:, None] != fetched.ids)
                    if same_label
                    else ~labels_match
                )
                windows.offer(
                    active_idx,
                    rows,
                    inner_products(active.values, fetched.values),
                    is_eligible,
                )
            seen[new_rows], depth = True, next_depth
        return int(seen.sum())

    def _sorted_access(self, anchors: np.ndarray, start: int, end: int) -> np.ndarray:
        """Return a mask of the rows between two depths, scanning in the directions given by the anchors' signs."""
        scan_desc = (anchors > 0).any(axis=0)
        scan_asc = (anchors < 0).any(axis=0)
        # All rows tie for an all-zero anchor, so at least one list must be scanned to visit them.
        scan_desc[0] |= not anchors.any(axis=1).all()
        visited = np.zeros(len(self._candidates.ids), bool)
        visited[self._ascending[:, ::-1][scan_desc, start:end]] = True
        visited[self._ascending[scan_asc, start:end]] = True
        return visited

    def _thresholds(self, anchors: np.ndarray, depth: int) -> np.ndarray:
        dimensions = np.arange(len(self._ascending))
        frontier = [
            self._candidates.values[self._ascending[:, idx], dimensions]
            for idx in (-1 - depth, depth)
        ]
        by_sign = np.hstack([np.maximum(anchors, 0), np.minimum(anchors, 0)])
        return inner_products(by_sign, np.concatenate(frontier)[None])[:, 0]


def inner_products(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Return the exact inner product of each ``left`` row with each ``right`` row, saturating on 64-bit overflow.

    Float64 multiplication is fastest and is exact for small sums. The rest are recomputed with arbitrary precision.
    """
    left_float = left.astype(np.float64)
    right_float = right.astype(np.float64)
    products = left_float @ right_float.T
    left_norms = np.linalg.norm(left_float, axis=1)
    right_norms = np.linalg.norm(right_float, axis=1)
    if left_norms.max(initial=0) * right_norms.max(initial=0) < _FLOAT64_EXACT_LIMIT:
        return products.astype(np.int64)
    exceeds_limit = np.outer(left_norms, right_norms) >= _FLOAT64_EXACT_LIMIT
    exact = np.where(exceeds_limit, 0, products).astype(np.int64)
    for row in np.flatnonzero(exceeds_limit.any(axis=1)):
        unclipped = right[exceeds_limit[row]].astype(object) @ left[row].astype(object)
        exact[row, exceeds_limit[row]] = np.clip(unclipped, -MAX_SCORE, MAX_SCORE)
    return exact
