"""Tests for SimHash fingerprints and near-duplicate groups against a brute-force reference."""

import random
import re

import pytest
import xxhash
from hypothesis import given
from hypothesis import strategies as st

from dealwright.llm import queries, simhash
from dealwright.llm.tasks import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import sort_rows, collect_tuples


def reference_fingerprint(text: str | None) -> int:
    words = re.findall(
        r"[^\x20\x09-\x0D]+",
        re.sub("[A-Z]", lambda match: match[0].lower(), text or ""),
    )
    shingles = [
        " ".join(words[start : start + 3])
        for start in range(max(len(words) - 2, min(len(words), 1)))
    ]
    hashes = [xxhash.xxh64_intdigest(shingle.encode(), seed=42) for shingle in shingles]
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * sum(value >> bit & 1 for value in hashes) > len(hashes)
    )


def hamming_distance(left: int, right: int) -> int:
    return ((left ^ right) % 2**64).bit_count()


def reference_components(nodes, edges) -> dict[int, frozenset]:
    components = {node: frozenset([node]) for node in nodes}
    for src, dst in edges:
        if dst not in components[src]:
            merged = components[src] | components[dst]
            components |= dict.fromkeys(merged, merged)
    return components


def brute_force_groups(fingerprints, max_distance: int) -> dict[int, frozenset]:
    return reference_components(
        fingerprints,
        [
            (a, b)
            for a in fingerprints
            for b in fingerprints
            if a < b and hamming_distance(a, b) <= max_distance
        ],
    )


@given(st.text(alphabet="aAbZÄİK🙂 \t\n\x0b\x1c\x85\xa0", max_size=30))
def test_fingerprint_matches_reference(text):
    assert simhash.fingerprint(text.encode()) % 2**64 == reference_fingerprint(text)


def test_groups_match_brute_force_on_near_duplicates_and_edge_cases(spark, tmp_path):
    rows = [
        make_document(
            n, f"{random_text(n % 4, 400)} {random_text(100 + n, n // 8)}".upper()
        )
        for n in range(48)
    ] + EDGE_CASE_DOCUMENTS
    fingerprints = [reference_fingerprint(row["text"]) for row in rows]
    groups = brute_force_groups(set(fingerprints), 2)
    assert max(map(len, groups.values())) > 2

    def get_min_doc_id(fingerprint: int) -> int | None:
        ids = [
            row["doc_id"]
            for row, other in zip(rows, fingerprints)
            if other in groups[fingerprint]
        ]
        return min((doc_id for doc_id in ids if doc_id is not None), default=None)

    expected = [
        (row["doc_id"], f"{fingerprint:016x}", get_min_doc_id(fingerprint))
        for row, fingerprint in zip(rows, fingerprints)
    ]
    assert collect_tuples(
        queries.simhash_groups(spark, write_folder(tmp_path, documents=rows))
    ) == sort_rows(expected)


@pytest.mark.parametrize(
    ("max_distance", "crowded"), [(0, 64), (1, 1), (2, 64), (2, 2), (3, 3), (4, 10**6)]
)
def test_edges_preserve_connected_components_with_skewed_buckets(
    spark, monkeypatch, max_distance, crowded
):
    monkeypatch.setattr(simhash, "CROWDED_BUCKET", crowded)
    rng = random.Random(max_distance)
    unsigned_hashes = [rng.getrandbits(64) for _ in range(6)] + [0, 2**64 - 1]
    for _ in range(500):
        bits_to_flip = rng.sample(range(64), rng.randint(1, 5))
        unsigned_hashes.append(
            rng.choice(unsigned_hashes) ^ sum(1 << bit for bit in bits_to_flip)
        )
    fingerprints = {value - 2**63 for value in unsigned_hashes}
    edges = simhash.find_hamming_edges(
        create_local_dataframe(spark, zip(fingerprints), "fingerprint long"),
        max_distance,
    ).collect()
    assert all(0 < hamming_distance(*edge) <= max_distance for edge in edges)
    assert reference_components(fingerprints, edges) == brute_force_groups(
        fingerprints, max_distance
    )


@pytest.mark.usefixtures("no_broadcast")
def test_deduplication_keeps_one_row_per_group(spark):
    docs_df = make_df(
        spark,
        [make_document(n, random_text(0 if n % 3 else n, 30)) for n in range(1, 60)]
        + EDGE_CASE_DOCUMENTS,
    )
    deduplicated_df = simhash.drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == sort_rows(
        zip([1, *range(3, 60, 3), -5, -2, -1, None, 902, 902, 2**62])
    )
