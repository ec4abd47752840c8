"""Tests for tokenization, packing plans and the lossless round trip between documents and sequences."""

import random
import zlib
from collections import Counter, defaultdict
from math import ceil
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from dealwright.llm import queries, word_cache
from dealwright.llm.packing import assemble_sequences, pack_pieces
from dealwright.llm.packing_plan import plan_packing
from dealwright.llm.tokenization import CachingEncoder, tokenize_into_chunks
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import sort_rows

FRAGMENTS = [
    "a",
    " Word",
    "'s",
    "<|endoftext|>",
    *"'1.,é語🙂  \n\t\r\x1c\x85\xa0\N{EM SPACE}\N{IDEOGRAPHIC SPACE}",
]


@pytest.fixture(scope="module")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file(queries.get_default_tokenizer_path())


@pytest.fixture(scope="module")
def encoder() -> CachingEncoder:
    return CachingEncoder(
        Path(queries.get_default_tokenizer_path()).read_text(encoding="utf-8")
    )


def count_packed_sequences(histogram: dict[int, int], capacity: int) -> int:
    plan = plan_packing(histogram, capacity)
    packed_counts = Counter()
    for configuration, count in plan.items():
        assert (
            count > 0
            and 0
            < sum(length * multiplicity for length, multiplicity in configuration)
            <= capacity
        )
        packed_counts.update(
            {length: multiplicity * count for length, multiplicity in configuration}
        )
    assert packed_counts == Counter(histogram)
    return plan.total()


@settings(max_examples=500, deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join),
        min_size=1,
        max_size=4,
    )
)
@example(["a \xa0 ", "b.", "\nc", "", "."])
def test_per_word_encoding_matches_full_text_encoding(tokenizer, encoder, texts):
    actual = [
        np.frombuffer(ids, "<u4").tolist()
        for ids in encoder.encode([text.encode() for text in texts])
    ]
    assert actual == [
        tokenizer.encode(text, add_special_tokens=False).ids for text in texts
    ]


def test_word_cache_handles_hash_collisions_and_overflow(monkeypatch):
    monkeypatch.setattr(word_cache, "_SLOTS", 4)
    monkeypatch.setattr(word_cache, "MAX_BYTES", 3000)
    cache = word_cache.WordCache(bytes.upper)
    for seed in range(20):
        words = random_text(seed % 3, seed).encode().split(b" ")
        assert cache.look_up(pa.array(words, pa.large_binary())).to_pylist() == [
            word.upper() for word in words
        ]


@settings(max_examples=40, deadline=None)
@given(st.dictionaries(st.integers(1, 30), st.integers(1, 10**10), max_size=8))
def test_any_histogram_is_packed_exactly(histogram):
    count_packed_sequences(histogram, 30)


def test_small_plans_are_within_one_sequence_of_brute_force_optimum():
    def find_min_bins(lengths: list[int], loads: tuple = ()) -> int:
        if not lengths:
            return len(loads)
        first, *rest = lengths
        placements = (
            (*loads[:n], load + first, *loads[n + 1 :])
            for n, load in enumerate((*loads, 0))
        )
        return min(
            find_min_bins(rest, next_loads)
            for next_loads in {
                tuple(sorted(placement))
                for placement in placements
                if max(placement) <= 30
            }
        )

    rng = random.Random(2)
    cases = [sorted(rng.choices(range(5, 21), k=9), reverse=True) for _ in range(40)]
    optimality_gaps = [
        count_packed_sequences(dict(Counter(lengths)), 30) - find_min_bins(lengths)
        for lengths in cases
    ]
    assert set(optimality_gaps) <= {0, 1} and sum(optimality_gaps) <= 6


def test_linear_program_is_near_optimal_on_best_fit_worst_case():
    # Johnson's example: 51+26+23 and 27+27+23+23 fill 9,000 sequences, whereas best-fit decreasing needs 11,000.
    assert (
        count_packed_sequences({51: 6000, 27: 6000, 26: 6000, 23: 12_000}, 100)
        <= 9000 * 1.01
    )


def test_short_chunks_fill_capacity_left_by_long_chunks():
    assert count_packed_sequences({60: 5000, 25: 5000}, 100) <= 5000 * 1.01


def test_many_distinct_lengths_pack_close_to_lower_bound():
    lengths = np.random.default_rng(1).lognormal(4, 0.8, 200_000).astype(int) % 256 + 1
    assert (
        count_packed_sequences(Counter(lengths.tolist()), 256)
        <= ceil(lengths.sum() / 256) * 1.001
    )


def test_chunk_boundaries_and_offsets_on_edge_cases(spark, tmp_path, tokenizer):
    rng = random.Random(0)
    rows = [
        make_document(n, random_text(n, rng.randint(1, 900))) for n in range(60)
    ] + EDGE_CASE_DOCUMENTS
    rows += [
        make_document(size, " a" * (size - 1)) for size in (2047, 2048, 2049, 4096)
    ]
    expected = []
    for row in rows:
        ids = [*tokenizer.encode(row["text"] or "", add_special_tokens=False).ids, 0]
        starts = [0, *range(len(ids) % 2048 or 2048, len(ids), 2048)]
        for chunk_index, (start, stop) in enumerate(
            zip(starts, [*starts[1:], len(ids)])
        ):
            expected.append(
                (
                    row["doc_id"],
                    chunk_index,
                    start,
                    stop - start,
                    zlib.crc32(np.array(ids[start:stop], "<u4")),
                )
            )

    packed_rows = queries.packed_pieces(
        spark, write_folder(tmp_path, documents=rows)
    ).collect()
    assert sort_rows(row[:5] for row in packed_rows) == sort_rows(expected)
    sequence_lengths = defaultdict(int)
    for row in sorted(packed_rows, key=lambda row: row.offset):
        assert row.offset == sequence_lengths[row.sequence_id]
        sequence_lengths[row.sequence_id] += row.length
    assert (
        max(sequence_lengths.values()) <= 2048
        and len(sequence_lengths) <= ceil(sum(sequence_lengths.values()) / 2048) * 1.03
    )


def test_sequences_decode_to_original_documents(spark, tokenizer):
    texts = {n: random_text(n, n % 20, "bb") for n in range(200)}
    chunks_df = tokenize_into_chunks(
        make_df(spark, [make_document(*item) for item in texts.items()]),
        queries.get_default_tokenizer_path(),
        128,
        50256,
    )
    decoded = {}
    for row in assemble_sequences(pack_pieces(chunks_df, 128)).collect():
        chunks = np.split(np.frombuffer(row.ids, "<u4"), row.offsets[1:])
        decoded |= {
            doc_id: tokenizer.decode(ids[:-1].tolist())
            for doc_id, ids in zip(row.doc_ids, chunks)
        }
    assert decoded == texts


@pytest.mark.parametrize("length", ["NULL", "0", "9"])
def test_rejects_invalid_chunk_lengths(spark, length):
    with pytest.raises(ValueError, match="from 1 to 8"):
        pack_pieces(
            spark.sql(f"SELECT 1L AS doc_id, 0 AS piece, bigint({length}) AS length"), 8
        )
