"""Tests for job sequences on a shared folder and recovery after simulated crashes."""

from decimal import Decimal

import pytest

from dealwright import Warehouse
from dealwright.catalog import QUERIES
from dealwright.metrics.patterns import deal_patterns
from dealwright.metrics.upkeep import refresh_counters
from dealwright.plans.changes import sync_and_refresh
from dealwright.plans.sync import FULL, SyncSettings, run_sync
from dealwright.quality.integrity import PrimaryKeyViolationError
from dealwright.reports.views import register_views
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
RECENT = "2025-10-31T10:00"


def run_query(spark, folder: str, name: str, **options):
    return QUERIES[name](spark, folder, folder, **options)


def land(folder: str, *pages: dict) -> None:
    write_rows(f"{folder}/api_pages.parquet", "api_pages", list(pages))


@pytest.mark.parametrize("run_key", [None, "night"])
@pytest.mark.parametrize(
    "stop",
    [("deal_patterns", 0), ("activities", 0), ("sync_log", 1), ("deal_patterns", 1)],
)
def test_reassigned_activity_metrics_are_correct_after_restart(
    spark, make_folder, stop, run_key
):
    reassigned = {"ID": 1, "OWNER_TYPE_ID": 2, "OWNER_ID": 2, "LAST_UPDATED": RECENT}
    folder = make_folder(
        deals=[{"id": 1}, {"id": 2}],
        activities=[make_activity(1, 1)],
        api_pages=[make_page(1, "activities", [reassigned])],
    )
    settings = SyncSettings(
        entities=["activities"], dictionaries=False, run_key=run_key
    )
    crashing_warehouse = CrashingWarehouse(spark, folder, as_of=NOW)
    crashing_warehouse.table, crashing_warehouse.survives = stop
    with pytest.raises(KeyboardInterrupt):
        sync_and_refresh(crashing_warehouse, settings)

    warehouse = Warehouse(spark, folder, as_of=NOW)
    sync_and_refresh(warehouse, settings)
    recomputed_df = deal_patterns(warehouse.read("deals"), warehouse.read("activities"))
    stored = collect_tuples(warehouse.read("deal_patterns"), *recomputed_df.columns)
    assert stored == collect_tuples(recomputed_df) and [row[:2] for row in stored] == [
        (1, 0),
        (2, 1),
    ]
    assert refresh_counters(warehouse).isEmpty()


def test_load_promote_tag_delete_and_reload_end_to_end(spark, make_folder):
    folder = make_folder(
        activities=[
            make_activity(1, 1, "2025-01-01", description="дорого"),
            make_activity(2, 1, "2025-01-02"),
        ],
        phrase_rules=[make_phrase_rule("objection", "price", "дорого")],
    )
    first_page = make_page(
        1, "deals", [{"ID": 1, "LEAD_ID": 7, "ASSIGNED_BY_ID": 4}, {"ID": 2}, {"ID": 3}]
    )
    not_found_pages = [
        make_page(n, "deal_detail", body='{"error":"NOT_FOUND"}', entity_filter=str(n))
        for n in (2, 3)
    ]
    land(folder, first_page, *not_found_pages)
    for name in ("load_deals", "promote_raw_deal_fields", "tag_deal_phrases"):
        run_query(spark, folder, name)
    register_views(Warehouse(spark, folder))
    assert collect_tuples(spark.sql("SELECT id, avg_touches FROM v_top_managers")) == [
        (4, 2.0)
    ]

    run_query(spark, folder, "delete_deals_cascade")
    land(
        folder, first_page, make_page(9, "deals", [{"ID": 1, "LEAD_ID": 8}, {"ID": 3}])
    )
    run_query(spark, folder, "load_deals")
    register_views(Warehouse(spark, folder))
    assert collect_tuples(spark.sql("SELECT id, lead_id FROM deals")) == [
        (1, 8),
        (3, None),
    ]
    assert collect_tuples(
        spark.sql("SELECT id, touches_count FROM v_deals_analytics")
    ) == [(1, 2), (3, 0)]


@pytest.mark.parametrize(
    "name",
    ["update_deal_patterns", "calculate_basic_patterns", "complete_deal_patterns"],
)
def test_missing_input_table_raises(spark, tmp_path, name):
    write_rows(tmp_path / "deals.parquet", "deals", [{"id": 1}])
    with pytest.raises(FileNotFoundError, match="activities"):
        QUERIES[name](spark, str(tmp_path))


def test_catch_up_sync_backfills_outage_and_parses_each_page_once(spark, make_folder):
    def make_deal_record(deal_id: int, modified_date: str) -> dict:
        return {"ID": deal_id, "DATE_MODIFY": modified_date}

    sync_runs = [
        ("completed", "2025-10-28"),
        ("failed", "2025-10-31"),
        ("running", "2025-10-31"),
    ]
    folder = make_folder(
        sync_log=[
            {"id": n, "entity_type": "deals", "status": s, "started_at": at(day)}
            for n, (s, day) in enumerate(sync_runs)
        ]
    )
    land(
        folder,
        make_page(
            1,
            "deals",
            [
                make_deal_record(1, "2025-10-28"),
                make_deal_record(2, "2025-10-29"),
                make_deal_record(3, "2025-11-02"),
            ],
        ),
    )
    changes_df = run_query(spark, folder, "catch_up_sync")
    assert collect_tuples(changes_df, "id", "action") == [
        (n, action) for n in (2, 3) for action in ("inserted", "refreshed")
    ]
    assert run_query(spark, folder, "catch_up_sync").isEmpty()

    # Corrupt the first page's body to verify that it is not parsed again.
    land(
        folder,
        make_page(1, "deals", body="spoiled"),
        make_page(2, "deals", [make_deal_record(4, "2025-11-03")]),
    )
    changes_df = run_query(
        spark, folder, "catch_up_sync", as_of=at("2025-11-09")
    ).filter("table_name = 'deals'")
    assert collect_tuples(changes_df, "id", "action") == [
        (3, "updated"),
        (4, "inserted"),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_history_tracks_reverted_values_and_appends_versions_across_loads(
    spark, make_folder
):
    def make_deal_page(page_id: int, *stages: str) -> dict:
        return make_page(
            page_id, "deals", [{"ID": 1, "STAGE_ID": stage} for stage in stages]
        )

    def build_history() -> list[tuple]:
        history_df = run_query(spark, folder, "build_deal_history")
        return collect_tuples(
            history_df,
            "deal_id",
            "version_no",
            "stage_id",
            "valid_from",
            "valid_to",
            "is_current",
        )

    folder = make_folder(deals=[{"id": 1, "stage_id": "A", "currency_id": "RUB"}])
    land(
        folder,
        make_deal_page(1, "A", "B", "A"),
        make_deal_page(1, "A", "B", "A"),
        make_deal_page(90, "A", ""),
        make_page(2, "deals", [{"ID": 2}]),
    )
    first_ts = at("2025-10-31 00:01")
    second_ts = at("2025-10-31 01:30")
    third_ts = at("2025-10-31 01:31")
    expected = [
        (1, 1, "A", None, first_ts, False),
        (1, 2, "B", first_ts, first_ts, False),
        (1, 3, "A", first_ts, second_ts, False),
        (1, 4, None, second_ts, None, True),
        (2, 1, None, at("2025-10-31 00:02"), None, True),
    ]
    assert build_history() == expected
    run_query(spark, folder, "load_deals")
    assert build_history() == expected
    land(folder, make_deal_page(91, "C"))
    assert build_history() == [
        *expected[:3],
        (1, 4, None, second_ts, third_ts, False),
        (1, 5, "C", third_ts, None, True),
        expected[4],
    ]


@pytest.mark.parametrize("first_job", ["build_deal_history", "load_deals", "sync"])
def test_history_is_independent_of_job_order_and_page_arrival_order(
    spark, make_folder, first_job
):
    pages = {
        stage: make_page(n, "deals", [{"ID": 1, "STAGE_ID": stage}])
        for n, stage in enumerate("BCD", 1)
    }
    folder = make_folder(
        deals=[{"id": 1, "stage_id": "A"}], api_pages=[pages["B"], pages["D"]]
    )
    warehouse = Warehouse(spark, folder)
    if first_job == "sync":
        run_sync(
            warehouse,
            SyncSettings(FULL, entities=["deals"], dictionaries=False, history=True),
        )
    else:
        run_query(spark, folder, first_job)
    # Pages already processed into the history table can safely expire.
    land(folder, *(pages.values() if first_job == "load_deals" else [pages["C"]]))
    timestamps = [None, *(page["fetched_at"] for page in pages.values()), None]
    expected = [
        (n + 1, stage, timestamps[n], timestamps[n + 1], stage == "D")
        for n, stage in enumerate("ABCD")
    ]
    columns = ("version_no", "stage_id", "valid_from", "valid_to", "is_current")
    assert (
        collect_tuples(run_query(spark, folder, "build_deal_history"), *columns)
        == expected
    )

    version = warehouse.version("deal_history")
    assert (
        collect_tuples(run_query(spark, folder, "build_deal_history"), *columns)
        == expected
    )
    assert warehouse.changes("deal_history", version).isEmpty()


def test_load_managers_replaces_stubs_created_by_load_leads(spark, make_folder):
    users = [
        {"ID": "1", "EMAIL": "a@example.com", "ACTIVE": "Y"},
        {"ID": "5", "NAME": "Olga", "TIME_ZONE": ""},
        {},
    ]
    folder = make_folder(
        managers=[{"id": 1, "name": "Old", "is_admin": True}],
        deals=[
            {
                "id": n,
                "stage_semantic_id": "SF"[n],
                "opportunity": Decimal(5),
                "raw_data": '{"LEAD_ID":"3"}',
            }
            for n in (0, 1)
        ],
        api_pages=[
            make_page(
                1,
                "leads",
                [{"ID": 3, "ASSIGNED_BY_ID": 5}, {"ID": 4, "CREATED_BY_ID": 6}],
            )
        ],
        user_pages=[make_page(1, "users", users)],
    )
    leads_df = run_query(spark, folder, "load_leads")
    assert collect_tuples(leads_df, "id", "deals_count", "won_deals", "won_amount") == [
        (3, 2, 1, 5),
        (4, 0, 0, None),
    ]
    columns = (
        "id",
        "name",
        "email",
        "active",
        "is_admin",
        "time_zone",
        "created_at",
        "is_stub",
    )
    assert collect_tuples(run_query(spark, folder, "load_managers"), *columns) == [
        (1, None, "a@example.com", True, True, None, None, False),
        (5, "Olga", None, False, False, None, NOW, False),
        (6, "User 6", None, True, False, None, NOW, True),
    ]
    log_entries = collect_tuples(
        Warehouse(spark, folder).read("sync_log"),
        "entity_type",
        "status",
        "records_failed",
    )
    assert log_entries == [("leads", "completed", 0), ("managers", "completed", 1)]


def test_detects_lead_and_dictionary_constraint_violations(spark, make_folder):
    folder = make_folder(
        managers=[{"id": 1}],
        deals=[{"id": n, "raw_data": f'{{"LEAD_ID":{n}}}'} for n in (0, 3, 4)],
        deal_stages=[
            {"id": "NEW", "name": "", "category_id": 0},
            {"id": "WON", "status_id": "WON", "category_id": 2},
        ],
        dictionary_pages=[make_page(1, "categories", [{"id": 2}])],
        api_pages=[
            make_page(1, "leads", [{"ID": 3, "ASSIGNED_BY_ID": 1, "CREATED_BY_ID": 6}])
        ],
    )
    assert collect_tuples(QUERIES["check_lead_and_dictionary_keys"](spark, folder)) == [
        ("deal_stages", "NEW", "category_id", "foreign_key", "deal_categories", 0),
        ("deal_stages", "NEW", "status_id", "not_null", None, None),
        ("deal_stages", "WON", "name", "not_null", None, None),
        ("deals", "4", "lead_id", "foreign_key", "leads", 4),
        ("leads", "3", "created_by_id", "foreign_key", "managers", 6),
    ]
    with pytest.raises(PrimaryKeyViolationError, match="deal_stages"):
        QUERIES["check_lead_and_dictionary_keys"](
            spark, make_folder(deal_stages=[{"id": "NEW"}] * 2)
        )
