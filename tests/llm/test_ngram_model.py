"""Tests for the log-frequency Bloom filter and n-gram model scores, validated against exact counts."""

import random
from collections import Counter
from math import log10

import numpy as np
import pytest

from dealwright.llm import ngram_model, queries
from dealwright.llm.frequency_filter import (
    FALSE_POSITIVE_RATE,
    build_filter,
    dequantise_counts,
    estimate_counts,
    quantise_counts,
)
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import read_rows, collect_tuples


def quantised(count: int) -> float:
    return count and (3 * 2 ** (count.bit_length() - 1) - 1) / 2


def markov_text(seed: int, n_words: int = 200) -> str:
    """Generate text from a Markov chain in which each word has three possible successors."""
    rng, state, words = random.Random(seed), 0, []
    for _ in range(n_words):
        state = (7 * state + rng.randint(1, 3)) % 50
        words.append(f"W{state}")
    return " ".join(words)


def test_filter_never_underestimates_and_rarely_overestimates():
    rng = np.random.default_rng(0)
    keys = rng.integers(0, 2**64, 40_000, np.uint64)
    counts = np.concatenate(
        [rng.zipf(1.5, 19_999).clip(max=2**30), [2**45], np.zeros(20_000, int)]
    )
    bloom_filter = build_filter(keys[:20_000], counts[:20_000])
    estimates = estimate_counts(
        bloom_filter,
        np.zeros(len(keys), int),
        np.full(len(keys), len(bloom_filter)),
        keys,
    )
    expected = np.array([quantised(int(count)) for count in counts])
    assert (estimates >= expected).all() and (estimates > expected).mean() < 0.012


def test_mean_estimate_for_absent_keys_matches_false_positive_rate():
    keys = np.random.default_rng(1).integers(0, 2**64, 2_100_000, np.uint64)
    bloom_filter = build_filter(keys[:100_000], np.ones(100_000, int))
    absent_keys = keys[100_000:]
    estimates = estimate_counts(
        bloom_filter,
        np.zeros(len(absent_keys), int),
        np.full(len(absent_keys), len(bloom_filter)),
        absent_keys,
    )
    assert estimates.mean() == pytest.approx(FALSE_POSITIVE_RATE, rel=0.15)


def test_quantisation_levels_round_trip():
    levels = np.arange(64, dtype=np.uint8)
    assert (quantise_counts(dequantise_counts(levels)) == levels).all()


def test_large_vocabulary_probabilities_sum_to_one_for_rare_and_frequent_contexts(
    spark, sample_folder
):
    rows = read_rows(sample_folder, "documents")
    word_counts = Counter(
        word for row in rows for word in row["text"].encode().lower().split()
    )
    model = ngram_model.train_ngram_model(
        queries.read_table(spark, sample_folder, "documents")
    )
    shard_index = ngram_model._ShardIndex(
        (row.asDict() for row in model.shards.collect()), model.totals.n_shards
    )
    contexts = [word for word, _ in word_counts.most_common(30)] + [b"never-seen"]
    contexts += [
        word
        for count in (1, 5, 50)
        for word in [word for word in word_counts if word_counts[word] == count][:3]
    ]
    assert len(word_counts) > 50_000
    for context in contexts:
        # Place the context before every vocabulary word and before the end-of-text token.
        text = b" ".join(context + b" " + word for word in [*word_counts, b""])
        probabilities, *_ = ngram_model._compute_token_probabilities(
            [text], shard_index.look_up, model.totals, ngram_model.PRIOR_WEIGHT
        )
        assert probabilities[1::2].sum() == pytest.approx(1, abs=0.1)


def test_exact_columns_match_sql_on_edge_cases(spark, tmp_path):
    folder = write_folder(
        tmp_path,
        documents=[make_document(n, random_text(n % 20, 50).title()) for n in range(40)]
        + EDGE_CASE_DOCUMENTS,
    )
    scores_df = queries.language_model_scores(spark, folder)
    assert_agrees_with_sql(scores_df, "add_one_word_scores", folder)
    assert all(-np.inf < row.score < 0 for row in scores_df.collect())


def test_model_outperforms_baseline_on_held_out_sample_documents(spark, sample_folder):
    scores_df = queries.language_model_scores(spark, sample_folder)
    assert_agrees_with_sql(scores_df, "add_one_word_scores", sample_folder)
    assert (
        scores_df.filter("held_out")
        .selectExpr("sum(score) > sum(base_score)")
        .first()[0]
    )


@pytest.mark.parametrize("order", [1, 2, 3])
def test_scores_match_smoothing_formula_with_and_without_broadcast(
    spark, monkeypatch, order
):
    monkeypatch.setattr(ngram_model, "TEXT_BYTES_PER_SHARD", 100)
    training_texts = [markov_text(seed) for seed in range(60)]
    texts = [
        markov_text(100),
        " ".join(markov_text(100).split()[::-1]),
        "never seen",
        "",
    ]

    def extract_ngrams(text: str):
        tokens = [None, *text.lower().split(), None]
        return [
            [tuple(tokens[end - n : end]) for n in range(1, min(order, end) + 1)]
            for end in range(2, len(tokens) + 1)
        ]

    ngram_counts = Counter(
        ngram
        for text in training_texts
        for token_ngrams in extract_ngrams(text)
        for ngram in token_ngrams
    )
    unigram_counts = [count for ngram, count in ngram_counts.items() if len(ngram) == 1]
    unigram_mass = sum(map(quantised, unigram_counts))
    false_positive_mass = FALSE_POSITIVE_RATE * len(unigram_counts)

    def log_probability(unigram: tuple, *higher_order_ngrams: tuple) -> float:
        probability = (quantised(ngram_counts[unigram]) + 1) / (
            unigram_mass + len(unigram_counts) + 1
        )
        for ngram in higher_order_ngrams:
            context_count = (
                ngram_counts[ngram[:-1]] * unigram_mass / sum(unigram_counts)
                if len(ngram) == 2
                else quantised(ngram_counts[ngram[:-1]])
            )
            probability = (quantised(ngram_counts[ngram]) + 5 * probability) / (
                context_count + false_positive_mass + 5
            )
        return log10(probability)

    model = ngram_model.train_ngram_model(
        make_df(spark, [make_document(None, text) for text in training_texts]), order
    )
    docs_df = make_df(spark, [make_document(n, text) for n, text in enumerate(texts)])
    scores = collect_tuples(ngram_model.score_texts(docs_df, model, prior_weight=5))
    assert [row[-1] for row in scores] == pytest.approx(
        [sum(log_probability(*g) for g in extract_ngrams(t)) for t in texts]
    )
    assert (
        collect_tuples(
            ngram_model.score_texts(
                docs_df, model, prior_weight=5, max_broadcast_bytes=0
            )
        )
        == scores
    )
    assert order == 1 or scores[0][-1] > scores[1][-1] / 2


def test_scores_match_broadcast_with_many_bundles_and_sections_in_small_batches(
    spark, monkeypatch, request
):
    for name, size in {
        "TEXT_BYTES_PER_SHARD": 2000,
        "_BUNDLE_BYTES": 1000,
        "_SECTION_BYTES": 20_000,
    }.items():
        monkeypatch.setattr(ngram_model, name, size)
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", 3)
    request.addfinalizer(
        lambda: spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")
    )
    docs_df = make_df(
        spark,
        [make_document(n, random_text(n % 70, n)) for n in range(100)]
        + EDGE_CASE_DOCUMENTS,
    )
    model = ngram_model.train_ngram_model(docs_df.filter("doc_id > 30"))
    scores = collect_tuples(ngram_model.score_texts(docs_df, model))
    assert (
        len(scores) == docs_df.count()
        and collect_tuples(
            ngram_model.score_texts(docs_df, model, max_broadcast_bytes=0)
        )
        == scores
    )


@pytest.mark.parametrize("max_broadcast_bytes", [2**20, -1])
def test_model_trained_on_empty_input_scores_zero(spark, max_broadcast_bytes):
    docs_df = make_df(spark, EDGE_CASE_DOCUMENTS)
    scores_df = ngram_model.score_texts(
        docs_df, ngram_model.train_ngram_model(docs_df.limit(0)), 1, max_broadcast_bytes
    )
    assert collect_tuples(scores_df, "n_known", "base_score", "score") == [
        (0, 0.0, 0.0)
    ] * len(EDGE_CASE_DOCUMENTS)
