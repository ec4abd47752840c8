"""Tests for the five-stage pipeline and for behaviour shared by all corpus queries."""

import re

import pytest

import corpus_pipeline
from dealwright.llm import queries
from dealwright.sources import files
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    random_text,
    write_folder,
)

NATIVE_QUERIES = [
    queries.license_scan,
    queries.quality_verdicts,
    queries.benchmark_contamination,
    queries.personal_data_spans,
]
NON_NATIVE_QUERIES = [
    queries.simhash_groups,
    queries.main_texts,
    queries.warc_round_trip,
    queries.language_id,
    queries.kd_tree_shards,
    queries.language_model_scores,
    queries.packed_pieces,
    queries.source_divergence,
    corpus_pipeline.run,
]


def test_each_stage_drops_only_expected_documents(spark, tmp_path):
    benchmark_text = random_text(500, 30)
    clean_rows = [make_document(n, random_text(n, 200)) for n in range(60)]
    # Synthetic cases: symbol-heavy text, unknown language, exact duplicate, near-duplicate and benchmark contamination.
    bad_rows = [
        make_document(101, random_text(101, 200).replace(" ", " | ")),
        make_document(102, random_text(102, 200, "cc"), None),
        make_document(103, random_text(3, 200)),
        make_document(2**62 + 1, EDGE_CASE_DOCUMENTS[-1]["text"] + " kalo"),
        make_document(
            105, f"{random_text(105, 100)} {benchmark_text} {random_text(106, 100)}"
        ),
    ]
    folder = write_folder(
        tmp_path,
        documents=clean_rows + bad_rows + EDGE_CASE_DOCUMENTS,
        benchmark=[{"item_id": 1, "text": benchmark_text}],
    )
    docs_df = queries.read_table(spark, folder, "documents")
    dropped_ids = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = files.materialize(stage(spark, docs_df, folder))
        input_rows, output_rows = set(docs_df.collect()), set(filtered_df.collect())
        assert filtered_df.dtypes == docs_df.dtypes and output_rows <= input_rows
        dropped_ids[name], docs_df = {
            row.doc_id for row in input_rows - output_rows
        }, filtered_df

    assert dropped_ids == {
        "quality_rules": {101, -5, -4, -3, -2, -1, None},
        "language_id": {102},
        "simhash_near_dedup": {103, 2**62 + 1},
        "benchmark_decontamination": {105},
    }
    packed_doc_ids = [
        row.doc_id
        for row in corpus_pipeline.run(spark, folder).collect()
        if row.piece == 0
    ]
    assert sorted(packed_doc_ids, key=str) == sorted(
        [*range(60), None, 902, 902, 2**62], key=str
    )


@pytest.mark.parametrize(
    "query", NATIVE_QUERIES + NON_NATIVE_QUERIES, ids=lambda query: query.__name__
)
def test_empty_input_returns_no_rows(spark, tmp_path, query):
    assert query(spark, write_folder(tmp_path)).collect() == []


@pytest.mark.parametrize("query", NATIVE_QUERIES, ids=lambda query: query.__name__)
def test_native_query_plans_have_no_python_operators_or_cross_joins(
    spark, tmp_path, written_plans, query
):
    folder = write_folder(
        tmp_path,
        documents=[make_document(1, random_text(1, 40))],
        benchmark=[{"item_id": 1, "text": random_text(1, 20)}],
    )
    files.materialize(query(spark, folder))
    assert not re.search(
        "Python|Pandas|Arrow|ExistingRDD|CartesianProduct|NestedLoop",
        "\n".join(written_plans),
    )
