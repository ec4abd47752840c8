"""Tests for incremental refresh of derived tables from warehouse changes. All pages, texts and crashes are synthetic."""

import random
import shutil
from pathlib import Path

import pytest

from dealwright import Warehouse
from dealwright.catalog import QUERIES
from dealwright.metrics.complete import (
    compute_complete_patterns,
    refresh_complete_patterns,
)
from dealwright.metrics.upkeep import refresh_counters
from dealwright.sources import warehouse as warehouse_module
from dealwright.sources.upkeep import Derivation, catching_up
from dealwright.streaming.pages import upsert_pages
from dealwright.streaming.runner import StreamSettings, read_file_stream
from dealwright.text.sentiment import store_deal_sentiment
from tests.support import (
    CrashingWarehouse,
    make_activity,
    at,
    make_page,
    make_phrase_rule,
    collect_tuples,
    write_rows,
)

NOW = at("2025-11-01")
REASSIGNED_ACTIVITY = {
    "ID": 1,
    "OWNER_TYPE_ID": 2,
    "OWNER_ID": 2,
    "LAST_UPDATED": "2025-10-31T10:00",
}


@pytest.fixture
def warehouse(spark, make_folder) -> Warehouse:
    folder = make_folder(
        deals=[
            {
                "id": n,
                "stage_semantic_id": "PPPS"[n - 1],
                "date_create": at("2025-01-01"),
            }
            for n in (1, 2, 3, 4)
        ],
        activities=[
            make_activity(1, 1, "2025-01-02", description="дорого"),
            make_activity(2, 3, description="рад"),
        ],
        phrase_rules=[
            make_phrase_rule("objection", "price", "дорого"),
            make_phrase_rule("sentiment", "positive", "рад"),
        ],
        api_pages=[make_page(1, "activities", [REASSIGNED_ACTIVITY])],
    )
    return Warehouse(spark, folder, as_of=NOW)


def totals(warehouse: Warehouse) -> dict[int, int]:
    return dict(
        collect_tuples(warehouse.read("deal_patterns"), "deal_id", "total_activities")
    )


def collect_deal_ids(df) -> list[int]:
    return [deal_id for (deal_id,) in collect_tuples(df, "deal_id")]


def assert_equals_recomputation(warehouse: Warehouse) -> None:
    recomputed_df = compute_complete_patterns(
        *map(warehouse.read, ("deals", "activities", "phrase_rules"))
    )
    assert collect_tuples(
        warehouse.read("deal_patterns"), *recomputed_df.columns
    ) == collect_tuples(recomputed_df)


@pytest.mark.parametrize(
    "job",
    [
        "full_sync",
        "incremental_sync",
        "load_activities",
        "refresh_changed_sentiment",
        "stream",
    ],
)
def test_catch_up_sync_detects_activity_reassigned_by_any_job(
    spark, warehouse, tmp_path, job
):
    folder = warehouse.folder
    refresh_counters(warehouse)
    if job == "stream":
        (tmp_path / "inbox").mkdir()
        write_rows(
            tmp_path / "inbox/0.parquet",
            "api_pages",
            [make_page(1, "activities", [REASSIGNED_ACTIVITY])],
        )
        pages_df = read_file_stream(spark, tmp_path / "inbox", "api_pages")
        upsert_pages(
            pages_df, warehouse, StreamSettings(tmp_path / "checkpoint")
        ).awaitTermination()
    else:
        QUERIES[job](spark, folder, folder)
    written_df = QUERIES["catch_up_sync"](spark, folder, folder)
    assert collect_tuples(written_df.filter("action = 'refreshed'"), "id") == [
        (1,),
        (2,),
    ]
    assert totals(warehouse) == {1: 0, 2: 1, 3: 1, 4: 0}


def test_counters_and_sentiment_stay_correct_after_random_writes(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 3)
    rng = random.Random(7)
    deal_ids = {1, 2, 3, 4}
    activities_by_id = {1: (1, None), 2: (3, None)}
    for step in range(20):
        activity_id, owner_id, score = (
            rng.randint(1, 4),
            rng.randint(1, 5),
            rng.randint(-4, 4) / 4,
        )
        operation = ("upsert", "put", "delete", "deal", "upsert", "compact", "deal")[
            step % 7
        ]
        activity_df = spark.sql(
            f"SELECT {activity_id} AS id, 2 AS owner_type_id, {owner_id} AS owner_id, {score} AS sentiment"
        )
        if operation == "deal":
            (warehouse.delete if owner_id in deal_ids else warehouse.insert)(
                "deals", spark.sql(f"SELECT {owner_id} AS id")
            )
            deal_ids ^= {owner_id}
        elif operation == "delete":
            warehouse.delete("activities", activity_df.select("id"))
            activities_by_id.pop(activity_id, None)
        elif operation == "compact":
            warehouse.compact("activities")
        else:
            getattr(warehouse, operation)("activities", activity_df)
            activities_by_id[activity_id] = owner_id, score
        if step in (0, 6, 13, 19):
            refresh_counters(warehouse)
            store_deal_sentiment(warehouse)
            expected = []
            for deal_id in sorted(deal_ids):
                scores = [
                    score
                    for owner_id, score in activities_by_id.values()
                    if owner_id == deal_id
                ]
                non_null_scores = [score for score in scores if score is not None]
                expected.append(
                    (
                        deal_id,
                        len(scores),
                        (
                            sum(non_null_scores) / len(non_null_scores)
                            if non_null_scores
                            else None
                        ),
                    )
                )
            assert (
                collect_tuples(
                    warehouse.read("deal_patterns"),
                    "deal_id",
                    "total_activities",
                    "sentiment_score",
                )
                == expected
            )


def test_refresh_recomputes_only_deals_with_changed_inputs(spark, warehouse):
    assert (
        collect_deal_ids(refresh_complete_patterns(warehouse))
        == collect_deal_ids(refresh_counters(warehouse))
        == [1, 2, 3, 4]
    )
    warehouse.update(
        "activities", spark.sql("SELECT 2 AS id, 'слишком дорого' AS call_transcript")
    )
    warehouse.update(
        "deals",
        spark.sql("SELECT 4 AS id, 'F' AS stage_semantic_id, 'Renamed' AS title"),
    )
    assert collect_deal_ids(refresh_counters(warehouse)) == []
    assert collect_deal_ids(refresh_complete_patterns(warehouse)) == [3]
    assert_equals_recomputation(warehouse)
    assert collect_tuples(
        warehouse.read("deal_patterns").filter("deal_id = 2"), "win_probability"
    ) == [(1 / 3,)]

    version = warehouse.version("deal_patterns")
    assert (
        collect_deal_ids(refresh_complete_patterns(warehouse)) == []
        and warehouse.version("deal_patterns") == version
    )


def test_changed_phrase_rules_trigger_full_refresh(warehouse):
    refresh_complete_patterns(warehouse)
    rules_path = Path(warehouse.folder.removeprefix("file:")) / "phrase_rules.parquet"
    write_rows(
        rules_path, "phrase_rules", [make_phrase_rule("pain_point", "mood", "рад")]
    )
    assert collect_deal_ids(refresh_complete_patterns(warehouse)) == [1, 2, 3, 4]
    assert_equals_recomputation(warehouse)


def test_refresh_recovers_from_crash_after_each_write(spark, warehouse):
    refresh_complete_patterns(warehouse)
    warehouse.update("activities", spark.sql("SELECT 1 AS id, 2 AS owner_id"))
    warehouse.delete("deals", spark.sql("SELECT 4 AS id"))
    # Attempt 1 crashes after deleting a deal's row, attempt 2 after writing metrics, attempt 3 after writing forecasts.
    for allowed_writes in (0, 0, 1):
        crashing_warehouse = CrashingWarehouse(spark, warehouse.folder, as_of=NOW)
        crashing_warehouse.table, crashing_warehouse.survives = (
            "deal_patterns",
            allowed_writes,
        )
        with pytest.raises(KeyboardInterrupt):
            refresh_complete_patterns(crashing_warehouse)
    refresh_complete_patterns(warehouse)
    assert totals(warehouse) == {1: 0, 2: 1, 3: 1}
    assert_equals_recomputation(warehouse)


def test_replaced_tables_and_expired_changes_trigger_full_refresh(spark, warehouse):
    refresh_counters(warehouse)
    warehouse.replace("deals", warehouse.read("deals").filter("id < 4"))
    assert (
        collect_deal_ids(refresh_counters(warehouse))
        == [1, 2, 3]
        == list(totals(warehouse))
    )

    warehouse.update("activities", spark.sql("SELECT 1 AS id, 2 AS owner_id"))
    warehouse.compact("activities")
    (expired_path,) = warehouse.superseded("activities")
    shutil.rmtree(expired_path.removeprefix("file:"))
    assert collect_deal_ids(refresh_counters(warehouse)) == [1, 2, 3] and totals(
        warehouse
    ) == {1: 0, 2: 1, 3: 1}


def test_next_refresh_sees_concurrent_write_and_dry_run_does_not_advance_checkpoint(
    spark, warehouse
):
    derivation = Derivation("titles", "deals", {"deals": ["title"]})
    with catching_up(warehouse, derivation) as changes:
        assert changes is None
        warehouse.update("deals", spark.sql("SELECT 1 AS id, 'meanwhile' AS title"))
    dry_run_warehouse = Warehouse.for_query(spark, warehouse.folder)
    dry_run_warehouse.update("deals", spark.sql("SELECT 2 AS id, 'on trial' AS title"))
    for target_warehouse, expected in (
        (dry_run_warehouse, [(1,), (2,)]),
        (warehouse, [(1,)]),
    ):
        with catching_up(target_warehouse, derivation) as changes:
            assert collect_tuples(changes["deals"], "id") == expected
    with pytest.raises(KeyboardInterrupt), catching_up(
        warehouse, derivation, "other settings"
    ):
        raise KeyboardInterrupt
    with catching_up(warehouse, derivation) as changes:
        assert changes is None
