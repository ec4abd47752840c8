"""Tests for language identification: held-out accuracy, false positive correction and edge cases."""

import random
import zlib
from collections import Counter, defaultdict
from statistics import fmean

import numpy as np
import pytest

from dealwright.llm import language, queries
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import collect_by_key, read_rows, collect_tuples

LABELLED_DOCUMENTS = [
    make_document(n, random_text(n, 150, lang), lang)
    for n, lang in enumerate([*SYLLABLES] * 12)
]


def random_script_text(first_code_point: int, seed: int, length: int = 3000) -> str:
    """Generate random text from a synthetic alphabet of 12 consecutive code points."""
    return "".join(
        chr(first_code_point + offset)
        for offset in random.Random(seed).choices(range(12), k=length)
    )


@pytest.fixture(scope="module")
def filters(spark) -> language.LanguageFilters:
    return language.train_language_filters(make_df(spark, LABELLED_DOCUMENTS))


def test_held_out_accuracy_on_sample(spark, sample_folder):
    predictions = collect_by_key(queries.language_id(spark, sample_folder), "doc_id")
    labels = {
        row["doc_id"]: row["lang"] for row in read_rows(sample_folder, "documents")
    }
    held_out = {
        doc_id for doc_id in labels if zlib.crc32(str(doc_id).encode()) % 4 == 2
    }
    assert {doc_id for doc_id, row in predictions.items() if row.held_out} == held_out
    assert (
        fmean(predictions[doc_id].lang_pred == labels[doc_id] for doc_id in held_out)
        > 0.98
    )


def test_held_out_labels_do_not_leak_and_edge_cases_get_predictions(spark, tmp_path):
    rows = [
        (
            row | {"lang": "leak"}
            if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
            else row
        )
        for row in LABELLED_DOCUMENTS
    ]
    rows += [
        *EDGE_CASE_DOCUMENTS,
        make_document(100, "123 ... ́"),
        make_document(101, "語"),
    ]
    predictions = queries.language_id(
        spark, write_folder(tmp_path, documents=rows)
    ).collect()
    assert len(predictions) == len(rows) and all(
        0 <= row.score <= 1 and row.held_out is not None for row in predictions
    )
    assert {row.doc_id for row in predictions if row.lang_pred == "und"} == {
        -5,
        -4,
        -3,
        None,
        100,
    }
    assert {row.lang_pred for row in predictions} <= {*SYLLABLES, "", "und"}


def test_scores_match_exact_ngram_sets(filters):
    def extract_ngrams(text: str) -> list[str]:
        padded = f" {' '.join(text.split())} "
        return [
            padded[start : start + n]
            for n in (2, 4)
            for start in range(len(padded) - n + 1)
        ]

    counts = defaultdict(Counter)
    for row in LABELLED_DOCUMENTS:
        counts[row["lang"]].update(extract_ngrams(row["text"]))
    freqs_by_lang = {
        lang: {ngram: n / lang_counts.total() for ngram, n in lang_counts.items()}
        for lang, lang_counts in counts.items()
    }
    profiles = {
        lang: {
            ngram
            for ngram in freqs
            if all(
                4 * freqs[ngram] >= other_freqs.get(ngram, 0)
                for other_freqs in freqs_by_lang.values()
            )
        }
        for lang, freqs in freqs_by_lang.items()
    }
    for seed, (main_lang, other_lang) in enumerate(
        [("aa", "bb"), ("bb", "cc"), ("cc", "aa")] * 5
    ):
        text = f"{random_text(500 + seed, 80, main_lang)} {random_text(seed, 2 * seed, other_lang)}"
        hit_rates = {
            lang: fmean(ngram in profiles[lang] for ngram in extract_ngrams(text))
            for lang in profiles
        }
        assert filters.predict(text.encode()) == (
            max(hit_rates, key=hit_rates.get),
            pytest.approx(hit_rates[main_lang], abs=0.02),
        )


def test_rejects_too_many_distinct_labels(spark):
    with pytest.raises(ValueError, match="distinct"):
        language.train_language_filters(
            make_df(spark, LABELLED_DOCUMENTS), max_languages=2
        )


def test_prediction_uses_full_text(filters):
    assert (
        filters.predict(
            f"{random_text(1, 45_000, 'aa')} {random_text(2, 60_000, 'cc')}".encode()
        )[0]
        == "cc"
    )


def test_filters_do_not_depend_on_partitioning(spark, filters):
    reordered = make_df(spark, LABELLED_DOCUMENTS[::-1]).repartition(7)
    assert np.array_equal(
        language.train_language_filters(reordered).masks, filters.masks
    )


def test_false_positive_correction_compensates_for_saturated_filter(spark):
    rows = [
        make_document(
            n, random_script_text(0x4E00 + 20 * n, n, 200 if n else 12_000), f"l{n:02}"
        )
        for n in range(11)
    ]
    saturated_filters = language.train_language_filters(
        make_df(spark, rows), max_filter_bytes=2 * 8000
    )
    assert (
        saturated_filters.masks.nbytes <= 2 * 8000
        and saturated_filters.false_positive_rates[0] > 0.7
    )
    assert [
        saturated_filters.predict(random_script_text(0x4E00 + 20 * n, 50).encode())[0]
        for n in range(11)
    ] == saturated_filters.languages
    assert saturated_filters.predict(random_script_text(0x5E00, 0).encode())[1] < 0.2


def test_ties_resolve_to_first_language_in_sort_order(spark):
    tied_filters = language.train_language_filters(
        make_df(
            spark,
            [make_document(1, "same words", "y"), make_document(2, "same words", "x")],
        )
    )
    assert tied_filters.predict(b"Same, words!") == ("x", 1.0)


def test_drops_unknown_and_unwanted_languages(spark, filters):
    docs = make_df(
        spark,
        [
            make_document(1, random_text(70, 30)),
            make_document(2, random_text(71, 30, "bb")),
            make_document(3, random_script_text(0x4E00, 0)),
            make_document(4, None),
        ],
    )
    filtered_docs = language.filter_by_language(docs, filters)
    assert filtered_docs.columns == docs.columns and collect_tuples(
        filtered_docs, "doc_id"
    ) == [(1,), (2,)]
    assert collect_tuples(
        language.filter_by_language(docs, filters, wanted={"bb"}), "doc_id"
    ) == [(2,)]
    untrained_filters = language.train_language_filters(docs.limit(0))
    assert collect_tuples(
        language.filter_by_language(docs, untrained_filters), "doc_id"
    ) == [(1,), (2,), (3,)]
