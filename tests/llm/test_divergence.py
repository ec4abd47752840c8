"""Tests for the source divergence audit against Python and SQL references that tokenize every document."""

import random
import re
from collections import Counter, defaultdict

import pyarrow as pa
import pytest

from dealwright.llm import divergence, queries, term_counts
from dealwright.llm.divergence import audit_sources
from dealwright.llm.term_counts import count_terms
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    make_document,
    make_df,
    write_folder,
)
from tests.support import collect_tuples


def brute_force(rows: list[dict], min_documents: int) -> list[tuple]:
    counts = defaultdict(lambda: defaultdict(Counter))
    docs_by_term = defaultdict(lambda: defaultdict(set))
    for row in rows:
        lang, text = row["lang"] or "", (row["text"] or "").encode().lower().decode()
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", text)
        counts[lang][row["source"] or ""].update(terms)
        for term in terms:
            docs_by_term[lang][term].add(
                row["text"] if row["doc_id"] is None else row["doc_id"]
            )

    def compute_distribution(frequencies: Counter) -> dict[str, int]:
        smoothed_total = sum(frequencies[term] + 2 for term in vocabulary)
        return {
            term: 1 + 10**9 * (frequencies[term] + 2) // smoothed_total
            for term in vocabulary
        }

    def term_divergence(p: int, q: int) -> int:
        return (p - q) ** 2 // (p + q)

    expected = []
    for lang, sources in counts.items():
        vocabulary = [
            term
            for term, documents in docs_by_term[lang].items()
            if len(documents) >= min_documents
        ]
        q = compute_distribution(sum(sources.values(), Counter()))
        distributions = {
            source: compute_distribution(frequencies)
            for source, frequencies in sources.items()
        }
        for source, p in distributions.items():
            pairs = {
                other: sum(
                    term_divergence(p[t], distributions[other][t]) for t in vocabulary
                )
                for other in sources
                if other != source
            }
            overrepresented = {
                term: term_divergence(p[term], q[term])
                for term in vocabulary
                if sources[source][term] and p[term] > q[term]
            }
            for part, scores, limit in (
                ("pair", pairs, None),
                ("term", overrepresented, 10),
            ):
                ranked = sorted(
                    scores, key=lambda item: (-scores[item], item.encode())
                )[:limit]
                expected += [
                    (lang, source, part, item, scores[item], rank)
                    for rank, item in enumerate(ranked, 1)
                ]
    return sorted(expected)


def make_overlapping_documents(n_documents: int, n_sources: int) -> list[dict]:
    """Generate documents whose terms and chunks map many-to-many, with a third of them from a single source."""
    rng = random.Random(4)
    fragments = [*"abABÄäｚ𝒛   ,-'7\n\t\x1c\xa0", "the", "The"]
    return [
        make_document(
            1000 + n,
            "".join(rng.choices(fragments, k=rng.randrange(60))),
            rng.choice(["aa", "aa", "bb", None, ""]),
            "web" if n % 3 == 0 else f"site {rng.randrange(n_sources)}",
        )
        for n in range(n_documents)
    ]


def test_sample_audit_matches_sql(spark, sample_folder):
    assert_agrees_with_sql(
        queries.source_divergence(spark, sample_folder),
        "source_divergence",
        sample_folder,
    )


def test_edge_cases_match_brute_force_and_sql(spark, tmp_path):
    out_of_vocab_docs = [
        make_document(1, "1 2", "aa", "numbers"),
        make_document(2, "rare", "cc", "x"),
        make_document(3, None, "cc", "y"),
    ]
    rows = make_overlapping_documents(400, 4) + EDGE_CASE_DOCUMENTS + out_of_vocab_docs
    folder = write_folder(tmp_path, documents=rows)
    audit = queries.source_divergence(spark, folder)
    actual = collect_tuples(audit)
    assert actual == brute_force(rows, 10) and ("cc", "x", "pair", "y", 0, 1) in actual
    assert_agrees_with_sql(audit, "source_divergence", folder)


@pytest.mark.usefixtures("no_broadcast")
def test_audit_with_small_tiles_matches_brute_force(spark, monkeypatch):
    monkeypatch.setattr(divergence, "TILE_TERMS", 20)
    monkeypatch.setattr(divergence, "TILE_SOURCES", 4)
    rows = make_overlapping_documents(300, 14)
    assert collect_tuples(
        audit_sources(make_df(spark, rows), min_documents=3)
    ) == brute_force(rows, 3)


def test_document_frequency_counts_each_document_once_across_chunks(spark):
    templates = ["{}", "{},", "({})", "{0}-{0}"]
    rows = [
        make_document(
            n,
            " ".join(template.format("nine") for template in templates),
            source=f"s{n % 2}",
        )
        for n in range(9)
    ]
    rows += [
        make_document(n, templates[n % 4].format("Ten")) for n in range(10, 20)
    ] + rows[:1]
    assert collect_tuples(count_terms(make_df(spark, rows).repartition(3), 10)) == [
        ("aa", "ten", ["web"], [13])
    ]


def test_chunk_is_tokenized_once_when_its_counts_span_batches(monkeypatch):
    monkeypatch.setattr(term_counts, "_MERGE_BYTES", 1)
    original_tokenize = term_counts._tokenized
    tokenized_keys = []
    monkeypatch.setattr(
        term_counts,
        "_tokenized",
        lambda keys: tokenized_keys.extend(keys.to_pylist()) or original_tokenize(keys),
    )
    chunk_counts = pa.Table.from_pylist(
        [
            {
                "key": key,
                "lang": "ab"[n % 2],
                "sources": ["web"],
                "counts": [2],
                "documents": [n],
            }
            for n, key in enumerate(["a", *["b,c"] * 20, "d", "d"])
        ]
    )
    merged = term_counts._merge_sorted_batches(iter(chunk_counts.to_batches(3)), 4)
    terms = pa.Table.from_batches(
        map(term_counts._explode_term_counts, merged)
    ).to_pylist()
    assert tokenized_keys == ["a", "b,c", "d"]
    assert [
        (row["counts"], len(row["documents"])) for row in terms if row["key"] == "c"
    ] == [([20], 4)] * 2


def test_empty_input_returns_empty_audit(spark):
    assert audit_sources(make_df(spark, [])).isEmpty()
