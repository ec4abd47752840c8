"""Tests for quality metrics, quantile sketches and adaptive thresholds. The low-quality texts are synthetic."""

import random

import numpy as np
import pytest

from dealwright.llm import quality, queries, sketches
from dealwright.llm.tasks import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import (
    collect_by_key,
    sort_rows,
    get_executed_plan,
    read_rows,
    collect_tuples,
)


def text_with_symbols(seed: int) -> str:
    return random_text(seed, 60).replace(" ", "* ")


def test_counts_match_sql_on_repetitive_text_and_edge_cases(spark, tmp_path):
    rng = random.Random(2)
    texts = [
        "".join(rng.choices(["a ", "b ", "#é\n", "\r\n", "\t"], [8, 3, 1, 1, 1], k=n))
        for n in range(120)
    ]
    passage = random_text(1, 15).replace("\n", " ")
    texts += [
        f"{passage} {random_text(2, 70 - delta)} {passage}" for delta in (0, 1)
    ] + [random_text(3, 19), random_text(3, 20)]
    folder = write_folder(
        tmp_path,
        documents=[make_document(n, text) for n, text in enumerate(texts)]
        + EDGE_CASE_DOCUMENTS,
    )
    results_df = queries.quality_verdicts(spark, folder)
    assert_agrees_with_sql(results_df, "base_quality_counts", folder)
    boundary_results = collect_tuples(
        results_df.filter("doc_id BETWEEN 120 AND 123"), "doc_id", "base_failed"
    )
    assert boundary_results == [(120, False), (121, True), (122, True), (123, False)]
    assert results_df.filter("kept IS NULL OR (kept AND base_failed)").isEmpty()


def test_merged_sketches_estimate_quantiles_within_relative_error(spark):
    values = np.concatenate(
        [np.zeros(500), np.random.default_rng(0).lognormal(0, 3, 2500)]
    )
    values_df = create_local_dataframe(
        spark,
        [(n % 7, value) for n, value in enumerate([*values, None])],
        "part int, value double",
    )
    merged_df = sketches.merge_sketches(
        sketches.build_sketches(values_df, ["part"], "value"), []
    )
    assert collect_tuples(merged_df) == collect_tuples(
        sketches.build_sketches(values_df, [], "value")
    )
    probabilities = {f"q{n}": n / 8 for n in range(9)}
    count, *estimates = sketches.estimate_quantiles(
        merged_df, [], probabilities
    ).first()
    expected = np.quantile(values, list(probabilities.values()), method="lower")
    assert count == len(values) and estimates == pytest.approx(
        expected, rel=sketches.RELATIVE_ERROR
    )


@pytest.mark.usefixtures("no_broadcast")
def test_thresholds_adapt_per_source(spark):
    rows = [make_document(n, random_text(n, 60), source=None) for n in range(300)]
    rows += [
        make_document(n, text_with_symbols(n), source="code") for n in range(300, 360)
    ]
    rows += [
        make_document(n, text_with_symbols(n), "marked", f"small {n}")
        for n in range(400, 460)
    ]
    rows += [
        make_document(1000, text_with_symbols(1), source=None),
        make_document(1001, text_with_symbols(1), source="small"),
    ]
    results = collect_by_key(quality.evaluate_quality(make_df(spark, rows)), "doc_id")
    failures = {n: row.failed_rules for n, row in results.items() if not row.kept}
    assert failures == {
        1000: ["symbols", "non_letters"],
        1001: ["symbols", "non_letters"],
    }


def test_thresholds_match_exact_quantile_reference_and_widen_for_short_documents(spark):
    lengths = {"notes": range(30, 90), "reports": range(600, 1800, 20)}
    rows = [
        make_document(n, random_text(n, n), source=source)
        for source in lengths
        for n in lengths[source]
    ]
    metrics_df = quality.compute_text_metrics(make_df(spark, rows)).drop("row")
    thresholds = collect_by_key(
        quality.compute_adaptive_thresholds(quality.build_signal_sketches(metrics_df)),
        "source",
    )
    ratio_exprs = [f"{rule.ratio} AS {name}" for name, rule in quality.SIGNALS.items()]
    metric_rows = metrics_df.selectExpr("*", *ratio_exprs).collect()

    def exact_quantile(source: str, column: str, probability: float) -> float:
        return np.quantile(
            [row[column] for row in metric_rows if row.source == source],
            probability,
            method="lower",
        )

    for source in lengths:
        for name, rule in quality.SIGNALS.items():
            q1 = exact_quantile(source, name, 0.25)
            q3 = exact_quantile(source, name, 0.75)
            n = exact_quantile(
                source, rule.sample, quality.SAMPLE_SIZE_QUANTILES[rule.sample]
            )
            margin = 3 * max(q3 - q1, 1.349 * max(q3 * n, 1) ** 0.5 / n)
            expected = pytest.approx(
                (q1 - margin, q3 + margin), rel=2 * sketches.RELATIVE_ERROR
            )
            assert tuple(thresholds[source].fences[name]) == expected
    assert (
        thresholds["notes"].fences["symbols"].high
        > 15 * thresholds["reports"].fences["symbols"].high
    )


def test_minor_noise_passes_and_heavy_noise_fails_in_clean_corpus(spark):
    lines = random_text(1, 300).split("\n")
    low_noise_texts = [
        "\n".join([*lines, "More", "More"]),
        random_text(2, 300) + " 5% & 7%",
    ]
    high_noise_texts = [
        "\nRead more\n".join(lines),
        random_text(3, 300).replace("\n", " <p>\n"),
    ]
    texts = (
        low_noise_texts
        + high_noise_texts
        + [random_text(n, 200 + n) for n in range(10, 210)]
    )
    results_df = quality.evaluate_quality(
        make_df(spark, [make_document(n, text) for n, text in enumerate(texts)])
    )
    failures = {
        row.doc_id: row.failed_rules for row in results_df.filter("NOT kept").collect()
    }
    assert (
        failures.keys() == {2, 3}
        and "duplicate_lines" in failures[2]
        and "symbols" in failures[3]
    )


def test_results_match_exact_quartile_reference_outside_sketch_error_margin(spark):
    rng = np.random.default_rng(1)
    symbol_counts = {
        source: rng.lognormal(mean, 1.2, 150).astype(int)
        for source, mean in (("few", 2), ("many", 5))
    }
    texts = [
        (source, f"{random_text(n, 50)}{'*' * count}")
        for source in symbol_counts
        for n, count in enumerate(symbol_counts[source])
    ]
    docs_df = make_df(
        spark,
        [
            make_document(n, text, source=source)
            for n, (source, text) in enumerate(texts)
        ],
    )
    results = quality.evaluate_quality(docs_df).collect()
    for source, counts in symbol_counts.items():
        q1, q3 = np.quantile(counts / 50, [0.25, 0.75], method="lower")
        threshold, tolerance = q3 + 3 * (q3 - q1), sketches.RELATIVE_ERROR * (
            4 * q3 + 3 * q1
        )
        unambiguous_rows = [
            row
            for row in results
            if row.source == source and abs(row.n_symbols / 50 - threshold) > tolerance
        ]
        failed = ["symbols" in row.failed_rules for row in unambiguous_rows]
        assert (
            failed == [row.n_symbols / 50 > threshold for row in unambiguous_rows]
            and any(failed)
            and len(unambiguous_rows) > 140
        )


def test_value_equal_to_threshold_passes(spark):
    metrics_df = quality.compute_text_metrics(
        make_df(
            spark, [make_document(n, random_text(1, 40) + "*" * n) for n in (20, 21)]
        )
    )
    thresholds_expr = "map('symbols', named_struct('low', 0D, 'high', 0.5D)) AS fences"
    results_df = quality.apply_thresholds(
        metrics_df,
        spark.sql(f"SELECT 'aa' AS lang, 'web' AS source, {thresholds_expr}"),
    )
    assert collect_tuples(results_df, "doc_id", "kept") == [(20, True), (21, False)]


def test_sketching_unmaterialized_metrics_splits_each_text_once(spark, sample_folder):
    metrics_df = quality.compute_text_metrics(
        queries.read_table(spark, sample_folder, "documents")
    )
    assert (
        get_executed_plan(quality.build_signal_sketches(metrics_df)).count(
            "regexp_extract_all(coalesce(text"
        )
        == 1
    )


def test_results_agree_with_sample_labels(spark, sample_folder):
    results = collect_by_key(queries.quality_verdicts(spark, sample_folder), "doc_id")
    labelled = [
        (row["quality"], results[row["doc_id"]])
        for row in read_rows(sample_folder, "labels")
    ]
    assert (
        np.mean(
            [
                row.kept
                for is_high_quality, row in labelled
                if is_high_quality and not row.base_failed
            ]
        )
        > 0.99
    )
    assert (
        np.mean([row.kept for is_high_quality, row in labelled if not is_high_quality])
        < 0.05
    )


def test_filter_preserves_input_columns_and_values(spark):
    docs_df = make_df(spark, EDGE_CASE_DOCUMENTS)
    filtered_df = quality.filter_by_quality(docs_df)
    assert filtered_df.columns == docs_df.columns
    assert collect_tuples(filtered_df) == sort_rows(
        row for row in docs_df.collect() if len(row.text or "") > 100
    )
