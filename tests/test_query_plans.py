"""Tests for the physical plan properties that determine job performance at scale."""

import re

import pytest

from dealwright import Warehouse
from dealwright.catalog import QUERIES
from dealwright.metrics.complete import compute_complete_patterns
from dealwright.reports.views import register_views
from dealwright.sources.entities import parse_entity_pages
from dealwright.sources.pages import filter_pages_by_entity
from dealwright.sources.warehouse import read_tables
from tests.support import make_page, get_executed_plan


@pytest.fixture(autouse=True)
def full_plan_texts(spark):
    spark.conf.set("spark.sql.maxMetadataStringLength", "10000")
    yield
    spark.conf.unset("spark.sql.maxMetadataStringLength")


@pytest.mark.usefixtures("no_broadcast")
@pytest.mark.parametrize(
    "name",
    [
        "approx_frequent_terms",
        "audit_page_runs",
        "deal_signal_flags",
        "deals_analytics",
        "objection_frequency",
        "response_times",
        "search_activities_stemmed",
        "stage_transitions",
        "top_managers",
        "winning_activity_sequences",
    ],
)
def test_plans_have_no_python_udfs_or_cross_joins(spark, sample_folder, name):
    assert not re.search(
        "Python|InPandas|CartesianProduct|NestedLoop",
        get_executed_plan(QUERIES[name](spark, sample_folder)),
    )


def test_report_prunes_unused_columns(spark, sample_folder):
    plan = get_executed_plan(QUERIES["win_rate_by_touches"](spark, sample_folder))
    assert set(re.findall(r"ReadSchema: (\S+)", plan)) == {
        "struct<id:bigint,stage_semantic_id:string>",
        "struct<owner_type_id:int,owner_id:bigint,created:timestamp_ntz>",
    }
    assert "EqualTo(owner_type_id,2)" in plan


@pytest.mark.usefixtures("no_broadcast")
def test_growing_tables_have_no_broadcast_hints(spark, sample_folder):
    assert "Broadcast" not in get_executed_plan(
        QUERIES["manager_leaderboard"](spark, sample_folder)
    )


def test_filters_do_not_reparse_json(spark, sample_folder):
    deals_df = parse_entity_pages(
        filter_pages_by_entity(
            *read_tables(spark, sample_folder, "api_pages"), "deals"
        ),
        "deals",
    )
    filtered_plan = get_executed_plan(
        deals_df.where("id > 0 AND modified_utc IS NOT NULL AND opportunity > 0")
    )
    assert filtered_plan.count("from_json") == get_executed_plan(deals_df).count(
        "from_json"
    )
    assert "EqualTo(entity,deals)" in filtered_plan


def test_text_is_lowercased_once_not_per_rule(spark, sample_folder):
    plan = get_executed_plan(QUERIES["manager_sentiment_trend"](spark, sample_folder))
    (lowercase_node,) = [line for line in plan.splitlines() if "lower(" in line]
    assert "lambdafunction" not in lowercase_node


def test_deal_metrics_pushes_id_filter_down_to_both_scans(spark, sample_folder):
    register_views(Warehouse(spark, sample_folder))
    plan = get_executed_plan(spark.sql("SELECT * FROM deal_metrics(7)"))
    assert "EqualTo(id,7)" in plan and "EqualTo(owner_id,7)" in plan


def test_complete_patterns_scan_description_column_twice(spark, sample_folder):
    plan = get_executed_plan(
        compute_complete_patterns(
            *read_tables(spark, sample_folder, "deals", "activities", "phrase_rules")
        )
    )
    assert len(re.findall(r"ReadSchema: \S*description:", plan)) == 2


@pytest.mark.parametrize(
    "name", ["full_sync", "incremental_sync", "validate_landed_records"]
)
def test_page_bodies_are_parsed_before_any_shuffle(
    spark, make_folder, written_plans, name
):
    QUERIES[name](spark, make_folder(api_pages=[make_page(1, "deals", [{"ID": 1}])]))
    downstream_fragments = [
        fragment
        for plan in written_plans
        for fragment in re.split(r"FileScan [^\n]*body#", plan)[:-1]
    ]
    assert downstream_fragments and all(
        re.findall("Exchange|Generate", fragment)[-1] == "Generate"
        for fragment in downstream_fragments
    )
