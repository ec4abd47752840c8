"""Tests for the CLI, run in the shared test Spark session."""

import json

import pytest

from dealwright import Warehouse
from dealwright.cli import main
from dealwright.plans import sync
from tests.support import make_activity, make_page, collect_tuples, write_rows

pytestmark = pytest.mark.usefixtures("spark")


@pytest.mark.parametrize(
    "arguments",
    [
        ["sync"],
        ["sync", "--folder", "x", "--mode", "weekly"],
        ["sync", "--folder", "x", "--hours-back", "0"],
        ["sync", "--folder", "/no/such/folder"],
        ["run", "no_such_query", "--folder", "x"],
        [
            "run",
            "transcribe_calls",
            "--folder",
            "x",
            "--speech-model",
            "no_such_module:load",
        ],
    ],
)
def test_rejects_invalid_or_missing_arguments(arguments):
    with pytest.raises(SystemExit) as exc_info:
        main(arguments)
    assert exc_info.value.code == 2


def test_sync_then_report(spark, make_folder, tmp_path):
    folder = make_folder()
    pages_path = tmp_path / "pages.jsonl"
    deal = {
        "ID": 1,
        "ASSIGNED_BY_ID": 4,
        "STAGE_SEMANTIC_ID": "S",
        "DATE_MODIFY": "2025-10-31T10:00",
    }
    pages_path.write_text(
        json.dumps(
            make_page(1, "deals", [deal, {"ID": 2}], fetched_at="2025-10-31T11:00:00")
        )
    )

    sync_options = [
        "--pages",
        str(pages_path),
        "--entities",
        "deals",
        "--as-of",
        "2025-11-01",
    ]
    assert main(["sync", "--folder", folder, *sync_options]) == 0
    assert main(["compact", "--folder", folder, "deals"]) == 0
    assert (
        main(
            [
                "run",
                "top_managers",
                "--folder",
                folder,
                "--size",
                "1",
                "--save",
                f"{tmp_path}/top",
            ]
        )
        == 0
    )
    assert (
        main(
            [
                "sql",
                "--folder",
                folder,
                "--save",
                f"{tmp_path}/ids",
                "SELECT id FROM v_deals_analytics",
            ]
        )
        == 0
    )

    assert collect_tuples(spark.read.parquet(f"{tmp_path}/top"), "id", "won_deals") == [
        (4, 1)
    ]
    assert collect_tuples(spark.read.parquet(f"{tmp_path}/ids")) == [(1,)]


def test_sync_skips_old_pages_and_refreshes_metrics(spark, make_folder):
    pages = [make_page(1, "deals", [{"ID": 2}]), make_page(9, "deals", [{"ID": 3}])]
    folder = make_folder(
        api_pages=pages,
        deals=[{"id": 1}],
        activities=[make_activity(1, 1), make_activity(2, 3)],
    )
    warehouse = Warehouse(spark, folder)
    warehouse.upsert(
        "deal_patterns", spark.sql("SELECT 1 AS deal_id, 0.5 AS sentiment_score")
    )
    options = [
        "--mode",
        "full",
        "--entities",
        "deals",
        "--no-dictionaries",
        "--fetched-after",
        "2025-10-31T00:05",
    ]
    assert main(["sync", "--folder", folder, *options]) == 0
    stored_rows = collect_tuples(
        warehouse.read("deal_patterns"), "deal_id", "calls_count", "sentiment_score"
    )
    assert stored_rows == [(1, 1, 0.5), (3, 1, None)]


def test_land_writes_raw_records(spark, tmp_path):
    pages_path = tmp_path / "pages.jsonl"
    pages_path.write_text(
        json.dumps(make_page(1, "leads", [{"ID": 5}], fetched_at="2025-10-31T11:00:00"))
    )
    assert main(["land", "--folder", str(tmp_path), "--pages", str(pages_path)]) == 0
    (records_path,) = tmp_path.glob("raw/*/records")
    assert collect_tuples(spark.read.parquet(str(records_path)), "entity", "id") == [
        ("leads", 5)
    ]


def test_failed_sync_returns_nonzero_exit_code(make_folder, monkeypatch):
    monkeypatch.setattr(
        sync, "stage_entity", lambda warehouse, *_: warehouse.require("run_log")
    )
    assert (
        main(
            ["sync", "--folder", make_folder(), "--mode", "full", "--entities", "deals"]
        )
        == 1
    )


def test_stream_writes_weekly_manager_report(spark, make_folder, tmp_path):
    folder = make_folder()
    source_dir = tmp_path / "inbox"
    source_dir.mkdir()
    write_rows(
        source_dir / "new.parquet", "activities", [make_activity(1, 1, "2025-01-06")]
    )
    options = [
        "--folder",
        folder,
        "--source",
        str(source_dir),
        "--checkpoint",
        str(tmp_path / "checkpoint"),
    ]
    assert main(["stream", "weekly_manager_report", *options]) == 0
    assert collect_tuples(
        Warehouse(spark, folder).read("weekly_manager_report"), "calls_count"
    ) == [(1,)]


def test_initial_sync_into_empty_folder_writes_metrics(spark, tmp_path):
    call = {"ID": 1, "OWNER_TYPE_ID": 2, "OWNER_ID": 7, "TYPE_ID": 2}
    pages = [make_page(1, "deals", [{"ID": 7}]), make_page(2, "activities", [call])]
    write_rows(tmp_path / "api_pages.parquet", "api_pages", pages)
    options = [
        "--mode",
        "full",
        "--no-dictionaries",
        "--entities",
        "deals",
        "activities",
    ]
    assert main(["sync", "--folder", str(tmp_path), *options]) == 0
    assert collect_tuples(
        Warehouse(spark, str(tmp_path)).read("deal_patterns"), "deal_id", "calls_count"
    ) == [(7, 1)]


def test_run_stores_metrics_for_single_deal(spark, make_folder):
    folder = make_folder(
        deals=[{"id": 1}, {"id": 2}],
        activities=[make_activity(1, 1), make_activity(2, 2)],
    )
    assert (
        main(["run", "update_deal_patterns", "--folder", folder, "--deal-id", "2"]) == 0
    )
    assert collect_tuples(
        Warehouse(spark, folder).read("deal_patterns"), "deal_id", "calls_count"
    ) == [(2, 1)]


def test_run_loads_custom_models_from_arguments(spark, make_folder, tmp_path):
    # Stubs for a speech-to-text service, a sentiment scorer and a language model.
    (tmp_path / "own_models.py").write_text(
        "def hear(): return str.upper\n"
        "def score(): return lambda text: len(text) / 10\n"
        """def coach(): return lambda prompt: '{"findings": "few", "advice": "more"}'\n"""
    )
    spark.sparkContext.addPyFile(str(tmp_path / "own_models.py"))
    folder = make_folder(
        managers=[{"id": 1}],
        deals=[{"id": 1, "assigned_by_id": 1, "stage_semantic_id": "S"}],
        activities=[make_activity(1, 1, description="", call_recording_url="abc")],
    )
    for arguments in (
        ["transcribe_calls", "--speech-model", "own_models:hear"],
        ["score_activity_sentiment", "--scorer", "own_models:score", "--only-unscored"],
        ["manager_coaching_insights", "--load-model", "own_models:coach"],
    ):
        assert main(["run", *arguments, "--folder", folder]) == 0
    warehouse = Warehouse(spark, folder)
    assert collect_tuples(
        warehouse.read("activities"), "call_transcript", "sentiment"
    ) == [("ABC", 0.3)]
    assert collect_tuples(
        warehouse.read("manager_insights"), "advice", "written_by"
    ) == [("more", "model")]
