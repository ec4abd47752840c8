"""Tests for window SimHash fingerprints and benchmark passage detection. The benchmark items are synthetic."""

import random
from collections import Counter
from math import log1p

import numpy as np
import pytest
import xxhash

from dealwright.llm import decontamination, queries
from dealwright.llm.tasks import create_local_dataframe
from dealwright.llm.window_simhash import with_window_simhash
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import sort_rows, read_rows, tokenize_texts, collect_tuples


def bitwise_majority(values: list[int]) -> int:
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in values) > len(values)
    )


def make_items(texts: list) -> list[dict]:
    return [{"item_id": n, "text": text} for n, text in enumerate(texts)]


def collect_passages(
    spark, texts: list[str], items: list[str], **options
) -> list[tuple]:
    docs = make_df(spark, [make_document(n, text) for n, text in enumerate(texts)])
    passages = decontamination.find_benchmark_passages(
        docs, make_df(spark, make_items(items), "benchmark"), **options
    )
    return collect_tuples(
        passages, "key.doc_id", "item_id", "first_word", "n_words", "similarity"
    )


@pytest.mark.parametrize("longest", [1, 5, 63])
def test_window_simhash_matches_bitwise_majority(spark, longest):
    rng = np.random.default_rng(longest)
    windows = [
        rng.integers(-(2**63), 2**63, size).tolist()
        for size in range(1, longest + 1, 2)
        for _ in range(4)
    ]
    actual = with_window_simhash(
        create_local_dataframe(spark, zip(windows), "hashes array<long>"),
        "hashes",
        longest,
    ).collect()
    assert [row.fingerprint % 2**64 for row in actual] == [
        bitwise_majority(row.hashes) for row in actual
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_large_index_finds_copies_of_any_length_and_offset_in_one_pass(
    spark, monkeypatch, written_plans
):
    monkeypatch.setattr(decontamination, "MAX_BROADCAST_ENTRIES", 12_000)
    lengths = [1, 2, 4, 5, 8, 12, 13, 17, 18, 27, 28, 37, 38, 57, 58, 77, 78, 200]
    items = [
        " ".join(f"item{length}word{n}" for n in range(length)) for length in lengths
    ]
    cases = [(item_id, offset) for item_id in range(len(items)) for offset in range(17)]
    texts = [
        f"{random_text(n, offset)} {items[item_id]} {random_text(-n, n % 3)}"
        for n, (item_id, offset) in enumerate(cases)
    ]
    expected = [
        (n, item_id, offset, lengths[item_id], 1.0)
        for n, (item_id, offset) in enumerate(cases)
    ]
    assert collect_passages(spark, texts, items) == expected
    assert sum("stride#" in plan for plan in written_plans) == 1


def test_empty_hamming_index_yields_no_matches(spark, monkeypatch):
    original_item_windows = decontamination._item_windows
    monkeypatch.setattr(
        decontamination,
        "_item_windows",
        lambda *args: original_item_windows(*args).limit(0),
    )
    assert collect_passages(spark, [random_text(1, 40)], [random_text(1, 40)]) == []


def test_hamming_radius_tolerates_scattered_edits_within_similarity_threshold(spark):
    rng, texts = random.Random(9), []
    items = [random_text(length, length, "bb").split() for length in range(54, 254, 4)]
    for n, item in enumerate(items * 4):
        edit_positions = rng.sample(range(len(item)), (len(item) - 4) // 25)
        edited = (
            rng.choice(["", "new", f"{word} new"]) if k in edit_positions else word
            for k, word in enumerate(item)
        )
        texts.append(f"{random_text(n, n % 23)} {' '.join(edited)} {random_text(n, 9)}")
    n_found, n_exact = (
        len(collect_passages(spark, texts, list(map(" ".join, items)), radius=radius))
        for radius in (7, 0)
    )
    assert n_found >= 0.97 * len(texts) and n_exact < 0.8 * len(texts)


@pytest.mark.parametrize("radius", [3, 7])
def test_block_lookup_finds_exactly_the_windows_within_hamming_radius(spark, radius):
    item = random_text(1, 18).split()
    rng = random.Random(radius)
    texts = [
        [word if rng.random() < 0.92 else f"new{n}" for word in item[n % 4 :][:15]]
        for n in range(200)
    ]

    def simhash(words: list[str]) -> int:
        return bitwise_majority(
            [xxhash.xxh64_intdigest(word.encode(), seed=42) for word in words]
        )

    fingerprints = [simhash(item[offset : offset + 15]) for offset in range(4)]
    distances = [
        min((simhash(words) ^ fingerprint).bit_count() for fingerprint in fingerprints)
        for words in texts
    ]
    assert {radius, radius + 1} <= set(distances)
    actual = collect_passages(
        spark,
        list(map(" ".join, texts)),
        [" ".join(item)],
        radius=radius,
        min_similarity=0,
    )
    assert [row[0] for row in actual] == [
        n for n, distance in enumerate(distances) if distance <= radius
    ]


def test_similarity_weights_shingles_by_idf(spark):
    instruction = random_text(1, 50).split()
    answer = random_text(2, 60).split()
    items = [
        " ".join([*instruction, *random_text(10 + n, 8).split()]) for n in range(9)
    ] + [" ".join(answer)]
    texts = [
        " ".join([*answer[:-1], "changed"]).upper(),
        ", ".join([*answer[:56], "inserted", *answer[56:]]),
        " ".join(answer[::-1]),
        " ".join([*instruction, *random_text(99, 8).split()]),
    ]
    expected = [
        (0, 9, 0, 60, pytest.approx(55 / 56)),
        (1, 9, 0, 60, pytest.approx(52 / 56)),
    ]
    assert collect_passages(spark, texts, items) == expected
    shared_weight = 46 * log1p(10 / 9)
    unique_weight = 8 * log1p(10)
    instruction_only_match = collect_passages(
        spark, texts[3:], items, min_similarity=0
    )[0]
    assert instruction_only_match == (
        0,
        0,
        0,
        58,
        pytest.approx(shared_weight / (shared_weight + unique_weight)),
    )


def test_high_recall_for_edited_copies_above_similarity_threshold(spark):
    rng = random.Random(3)
    items = [random_text(length, length, "bb").split() for length in range(20, 120)]

    def get_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    texts = []
    for n, item in enumerate(items * 3):
        position, (n_removed, n_added) = rng.randrange(len(item)), rng.choice(
            [(1, 0), (0, 1), (1, 1)]
        )
        edited = item[:position] + [f"new{n}"] * n_added + item[position + n_removed :]
        if len(get_shingles(edited) & get_shingles(item)) >= 0.8 * len(
            get_shingles(item)
        ):
            texts.append(
                f"{random_text(n, n % 23)} {' '.join(edited)} {random_text(n, 9)}"
            )
    assert (
        len(collect_passages(spark, texts, list(map(" ".join, items))))
        >= 0.97 * len(texts)
        > 200
    )


@pytest.mark.parametrize("min_similarity", [0.5, 0.8])
def test_detection_of_copies_with_edited_phrases_matches_brute_force(
    spark, min_similarity
):
    rng = random.Random(5)
    instruction = random_text(0, 12, "bb").split()
    items = [
        random_text(length, length, "bb").split()
        for length in (9, 14, 24, 28, 39, 44, 58, 59, 78, 120)
    ]
    items += [instruction + random_text(n, 30, "bb").split() for n in range(1, 4)] + [
        random_text(4, 15, "bb").split() * 3
    ]

    def get_shingles(words: list[str]) -> set[tuple]:
        return {tuple(words[start : start + 5]) for start in range(len(words) - 4)}

    # Apply synthetic edits: replace, remove or insert one phrase per copy.
    texts = []
    for n, item in enumerate(items * 30):
        position = rng.randrange(len(item))
        n_removed, n_added = rng.choice(
            [(1, 1), (3, 3), (5, 5), (4, 0), (0, 3), (0, len(item) // 4), (0, 40)]
        )
        edited = (
            item[:position]
            + [f"new{n}x{k}" for k in range(n_added)]
            + item[position + n_removed :]
        )
        texts.append(
            random_text(n, n % 97).split() + edited + random_text(-n, n % 11).split()
        )

    expected = []
    shingle_counts = Counter(
        shingle for item in items for shingle in get_shingles(item)
    )
    for item_id, item in enumerate(items):
        weights = {
            shingle: log1p(len(items) / shingle_counts[shingle])
            for shingle in get_shingles(item)
        }
        window_size = len(item) + 2 * (len(item) // 8)
        for n, words in enumerate(texts):
            if get_shingles(words) & weights.keys():
                overlaps = (
                    get_shingles(words[start : start + window_size]) & weights.keys()
                    for start in range(len(words))
                )
                best_score = round(
                    max(sum(map(weights.get, overlap)) for overlap in overlaps)
                    / sum(weights.values()),
                    12,
                )
                expected += [(n, item_id, pytest.approx(best_score))] * (
                    best_score >= min_similarity
                )
    actual = collect_passages(
        spark,
        list(map(" ".join, texts)),
        list(map(" ".join, items)),
        min_similarity=min_similarity,
    )
    assert len(actual) == len(expected) > 150
    assert [
        (n, item_id, similarity) for n, item_id, _, _, similarity in actual
    ] == sorted(expected)


def test_handles_edge_cases_in_documents_and_benchmark(spark, tmp_path):
    item = random_text(7, 30, "cc")
    contaminated_docs = [
        make_document(902, item),
        make_document(None, item),
        make_document(None, item),
        make_document(5, f"{random_text(5, 60_000)} {item}"),
    ]
    benchmark = make_items([None, "", "?!", item, item]) + [
        {"item_id": 3, "text": item}
    ]
    folder = write_folder(
        tmp_path, documents=EDGE_CASE_DOCUMENTS + contaminated_docs, benchmark=benchmark
    )
    expected = [(row["doc_id"], False, 0, None, 0.0) for row in EDGE_CASE_DOCUMENTS]
    expected += [(row["doc_id"], True, 2, 3, 1.0) for row in contaminated_docs]
    assert collect_tuples(queries.benchmark_contamination(spark, folder)) == sort_rows(
        expected
    )

    docs = make_df(spark, EDGE_CASE_DOCUMENTS + contaminated_docs)
    items = make_df(spark, benchmark, "benchmark")
    assert collect_tuples(
        decontamination.drop_contaminated(docs, items)
    ) == collect_tuples(make_df(spark, EDGE_CASE_DOCUMENTS))
    assert (
        decontamination.drop_contaminated(docs, items.limit(0)).count() == docs.count()
    )


def test_flags_all_copies_and_no_unrelated_documents_in_sample(spark, sample_folder):
    items = [
        tokenize_texts(row["text"]) for row in read_rows(sample_folder, "benchmark")
    ]
    texts = {
        row["doc_id"]: f" {' '.join(tokenize_texts(row['text']))} "
        for row in read_rows(sample_folder, "documents")
    }

    def find_docs_containing(passages: list[list[str]]) -> set[int]:
        return {
            doc_id
            for doc_id, text in texts.items()
            if any(f" {' '.join(words)} " in text for words in passages)
        }

    flagged_ids = {
        row.doc_id
        for row in queries.benchmark_contamination(spark, sample_folder).collect()
        if row.contaminated
    }
    assert (
        set()
        < find_docs_containing(items)
        <= flagged_ids
        <= find_docs_containing(
            [part for words in items for part in (words[:8], words[-8:])]
        )
    )
