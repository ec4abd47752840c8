"""Tests for hard negative mining against all-pairs scoring, and for the threshold algorithm's stopping rule."""

import random
from math import floor, inf, isfinite, nan

import numpy as np
import pytest
from pyspark.sql import functions as F

from dealwright.llm import hard_negatives
from dealwright.llm.hard_negatives import mine_hard_negatives
from dealwright.llm.tasks import create_local_dataframe
from dealwright.llm.threshold_search import (
    MAX_SCORE,
    SortedLists,
    Vectors,
    TopKScoreWindows,
    inner_products,
)
from tests.support import read_rows, collect_tuples

SCHEMA = "vec_id long, embedding array<double>, label int"


def brute_force(
    rows: list[tuple], anchor_stride: int, n_positives: int = 5, n_negatives: int = 10
) -> list[tuple]:
    quantized = {
        vec_id: (label, [floor(256 * x) for x in vector])
        for vec_id, vector, label in rows
        if None not in (vec_id, vector, label)
        and all(x is not None and isfinite(x) for x in vector)
    }
    triplets = []
    for anchor in (vec_id for vec_id in quantized if vec_id % anchor_stride == 0):
        label, vector = quantized[anchor]
        scores = {
            vec_id: sum(a * b for a, b in zip(vector, quantized[vec_id][1]))
            for vec_id in quantized
            if vec_id != anchor
        }
        ranked = sorted(scores, key=lambda vec_id: (-scores[vec_id], vec_id))
        for positive in [vec_id for vec_id in ranked if quantized[vec_id][0] == label][
            :n_positives
        ]:
            low, high = 30 * scores[positive], 90 * scores[positive]
            negatives = [
                vec_id
                for vec_id in ranked
                if quantized[vec_id][0] != label and low <= 100 * scores[vec_id] <= high
            ]
            for rank, negative in enumerate(negatives[:n_negatives], 1):
                triplets.append(
                    (
                        anchor,
                        positive,
                        rank,
                        negative,
                        scores[positive],
                        scores[negative],
                    )
                )
    return sorted(triplets)


def collect_hard_negatives(
    spark, rows: list[tuple], anchor_stride: int, **options
) -> list[tuple]:
    conflicting_columns = dict.fromkeys(
        ("vector", "is_anchor", "row", "tile", "windows", "score", "x"), F.lit("extra")
    )
    embeddings = create_local_dataframe(spark, rows, SCHEMA).withColumns(
        conflicting_columns
    )
    return collect_tuples(
        mine_hard_negatives(embeddings, F.col("vec_id") % anchor_stride == 0, **options)
    )


def search_anchor(
    vectors: np.ndarray, anchor: list[int], score_ranges: list[tuple], k: int
) -> tuple[list, int]:
    """Return the sorted (window, row) matches for one anchor and the number of rows fetched."""
    sorted_lists = SortedLists(
        Vectors(np.arange(len(vectors)), np.zeros(len(vectors), int), vectors)
    )
    windows = TopKScoreWindows(*np.array(score_ranges).T[:, None], k)
    n_fetched = sorted_lists.search(
        Vectors(np.array([-1]), np.array([1]), np.array([anchor])),
        windows,
        same_label=False,
    )
    return sorted(zip(*windows.entries()[1:3])), n_fetched


def test_sample_matches_brute_force(spark, sample_folder):
    rows = [
        (row["vec_id"], row["embedding"], row["label"])
        for row in read_rows(sample_folder, "embeddings")
    ]
    assert collect_hard_negatives(spark, rows, 25) == brute_force(rows, 25) != []


@pytest.mark.usefixtures("no_broadcast")
def test_ties_and_duplicate_vectors_match_brute_force_across_blocks(spark, monkeypatch):
    monkeypatch.setattr(hard_negatives, "BLOCK_VALUES", 150)
    rng = random.Random(2)
    rows = [
        (
            vec_id,
            (
                [0.5, -0.25, 0.25]
                if vec_id % 3 == 0
                else [rng.randint(-3, 3) / 4 for _ in range(3)]
            ),
            vec_id % 11 // 8,
        )
        for vec_id in range(-200, 200)
    ]
    actual = collect_hard_negatives(spark, rows, 2, n_positives=3, n_negatives=4)
    assert actual == brute_force(rows, 2, 3, 4) and len(actual) > 2000


def test_handles_edge_case_embeddings(spark):
    rng = random.Random(3)
    rows = [
        (vec_id, [rng.uniform(-1, 1) for _ in range(vec_id % 5)], vec_id % 3)
        for vec_id in range(60)
    ]
    rows += [
        (100, None, 1),
        (102, [1.0], None),
        (None, [1.0], 1),
        (104, [1.0, None], 1),
        (106, [nan], 1),
    ]
    rows += [
        (108, [-inf], 1),
        (110, [0.0, 0.0], 1),
        (112, [0.3], 77),
        (115, [1e11 + 0.3, 0.7], 1),
    ]
    rows += [(114, [0.01] * 20_000, 2), *rows[:10]]
    assert (
        collect_hard_negatives(spark, [*rows, (1, [9.0], 2)], 2)
        == brute_force(rows, 2)
        != []
    )
    assert (
        collect_hard_negatives(spark, [], 2)
        == collect_hard_negatives(spark, rows[1:2], 2)
        == collect_hard_negatives(spark, rows[2:3], 2)
        == []
    )


def test_score_window_bounds_are_inclusive(spark):
    rows = [(0, [1 / 256], 0), (1, [100 / 256], 0)] + [
        (n, [n / 256], 1) for n in (29, 30, 90, 91)
    ]
    assert collect_hard_negatives(spark, rows, 1000) == [
        (0, 1, 1, 90, 100, 90),
        (0, 1, 2, 30, 100, 30),
    ]


def test_search_stops_early_and_returns_top_k_per_window():
    vectors = np.random.default_rng(0).integers(-1000, 1000, (50_000, 3))
    anchor = [5, -3, 0]
    scores = vectors @ anchor
    score_ranges = [(0, 8000), (0, 7500), (7990, 7995), (1, 0)]
    ranked = np.lexsort((np.arange(len(vectors)), -scores))
    expected = [
        (window, row)
        for window, (low, high) in enumerate(score_ranges)
        for row in ranked[(low <= scores[ranked]) & (scores[ranked] <= high)][:10]
    ]
    actual, n_fetched = search_anchor(vectors, anchor, score_ranges, 10)
    assert actual == sorted(expected) and n_fetched < len(vectors) / 10


def test_anchor_signs_determine_scan_direction():
    vectors = np.array([[-n, n * 7 % 100] for n in range(100)])
    assert search_anchor(vectors, [-1, 0], [(0, 1000)], 1) == ([(0, 99)], 1)


def test_search_continues_when_threshold_equals_kth_score():
    actual, n_fetched = search_anchor(
        np.array([[5]] * 40 + [[4]] * 1000), [1], [(0, 10)], 2
    )
    assert actual == [(0, 0), (0, 1)] and 40 <= n_fetched < 100


def test_inner_products_are_exact_beyond_double_precision():
    left = np.array([[2**31 + 1, 1], [-(2**62), 0], [1, 1]])
    right = np.array([[2**31 + 3, 1], [1, 0]])
    expected = [
        [(2**31 + 1) * (2**31 + 3) + 1, 2**31 + 1],
        [-MAX_SCORE, -(2**62)],
        [2**31 + 4, 1],
    ]
    assert inner_products(left, right).tolist() == expected


def test_rejects_invalid_options(spark):
    with pytest.raises(ValueError):
        collect_hard_negatives(spark, [], 1, min_percent=95)
