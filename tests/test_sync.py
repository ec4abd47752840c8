"""Tests for full, incremental and resumed loads. Malformed pages and failures are synthetic."""

import json
from decimal import Decimal

import pytest

from dealwright import Warehouse
from dealwright.plans import summaries, sync
from dealwright.plans.sync import FULL, INCREMENTAL, SyncSettings, run_sync
from dealwright.schemas import ENTITY_TABLES
from tests.support import make_activity, at, collect_by_key, make_page, collect_tuples

NOW = at("2025-11-01")
RECENT = "2025-10-31T12:00:00+03:00"

DEAL = {
    "ID": "1",
    "TITLE": "",
    "OPPORTUNITY": " 10.5 ",
    "COMPANY_ID": "0",
    "CONTACT_ID": 21,
    "CATEGORY_ID": "0",
}
CALL = {
    "ID": "1",
    "PROVIDER_ID": "VOXIMPLANT",
    "RESULT_VALUE": "61.9",
    "COMPLETED": "Y",
    "EDITOR_ID": "6",
}

TABLES = {
    "managers": [{"id": 1, "name": "Anna", "last_name": "Ivanova"}],
    "companies": [
        {
            "id": 10,
            "title": "Company 10",
            "industry": "RETAIL",
            "raw_data": '{"note":"stub"}',
        }
    ],
    "deals": [
        {"id": 1, "title": "Stored", "company_id": 10, "created_at": at("2025-01-01")},
        {"id": 2},
    ],
    "activities": [make_activity(1, 1, call_transcript="Kept", subject="Stored")],
    "api_pages": [
        make_page(
            1,
            "companies",
            [
                {
                    "ID": "10",
                    "TITLE": "Real",
                    "ASSIGNED_BY_ID": "1",
                    "note": "a custom field",
                }
            ],
        ),
        make_page(2, "contacts", [{"ID": "20", "NAME": "Oleg", "COMPANY_ID": "11"}]),
        make_page(
            3,
            "deals",
            [
                {
                    "ID": "1",
                    "TITLE": "Superseded",
                    "MODIFY_BY_ID": "5",
                    "CONTACT_ID": "20",
                }
            ],
        ),
        make_page(
            4, "deals", [DEAL, {"TITLE": "Keyless", "COMPANY_ID": "99"}, {"ID": "3"}]
        ),
        make_page(
            4, "deals", [DEAL, {"TITLE": "Keyless", "COMPANY_ID": "99"}, {"ID": "3"}]
        ),
        make_page(5, "deals", body='{"result":[{"ID":"1"'),
        make_page(
            6,
            "activities",
            [CALL, {"ID": "2", "RESULT_VALUE": "5", "TYPE_ID": "99999999999"}],
        ),
    ],
}

EXPECTED_INVENTORY = [
    ("activities", 1, False, None),
    ("activities", 2, False, None),
    ("companies", 10, False, "Real"),
    ("companies", 11, True, "Company 11"),
    ("contacts", 20, False, "Oleg"),
    ("contacts", 21, True, "Contact 21"),
    ("deals", 1, False, None),
    ("deals", 2, False, None),
    ("deals", 3, False, None),
    ("managers", 1, False, "Anna"),
    ("managers", 5, True, "User 5"),
    ("managers", 6, True, "User 6"),
]


@pytest.fixture
def warehouse(spark, make_folder) -> Warehouse:
    return Warehouse(spark, make_folder(**TABLES), as_of=NOW)


def collect_inventory(warehouse: Warehouse) -> list[tuple]:
    return collect_tuples(
        summaries.build_inventory(warehouse), "table_name", "id", "is_stub", "label"
    )


def inject_upsert_failure(monkeypatch, entity: str, error: BaseException) -> None:
    original_upsert = sync.upsert_records

    def failing_upsert(warehouse, name, records):
        if name == entity:
            raise error
        return original_upsert(warehouse, name, records)

    monkeypatch.setattr(sync, "upsert_records", failing_upsert)


def test_full_load(spark, warehouse):
    result = run_sync(warehouse, SyncSettings(FULL))

    assert not result.errors
    assert collect_inventory(warehouse) == EXPECTED_INVENTORY
    deal = collect_by_key(warehouse.read("deals"))[1]
    assert (deal.opportunity, deal.currency_id, deal.closed) == (
        Decimal("10.5"),
        "RUB",
        False,
    )
    assert (deal.company_id, deal.category_id, deal.created_at) == (
        None,
        0,
        at("2025-01-01"),
    )
    assert json.loads(deal.raw_data) == DEAL
    assert collect_by_key(warehouse.read("companies"))[10].industry == "RETAIL"
    columns = (
        "id",
        "call_duration",
        "call_transcript",
        "completed",
        "type_id",
        "created_at",
    )
    assert collect_tuples(warehouse.read("activities"), *columns) == [
        (1, 61, "Kept", None, None, None),
        (2, None, None, None, None, NOW),
    ]

    assert collect_by_key(
        summaries.compute_load_totals(warehouse, result), "table_name"
    )["deals"][1:] == (3, 1, 1, 1, 0, 3)
    log_by_entity = collect_by_key(warehouse.read("sync_log"), "entity_type")
    assert {(row.status, row.sync_type) for row in log_by_entity.values()} == {
        ("completed", "full")
    }
    assert (
        log_by_entity["deals"].records_processed == 3
        and log_by_entity["deals"].finished_at > log_by_entity["deals"].started_at
    )
    rejected_rows = {
        verdict: spark.read.parquet(
            f"{warehouse.output}/rejected/deals/*/verdict={verdict}"
        ).collect()
        for verdict in ("keyless", "failed_page")
    }
    assert [row.title for row in rejected_rows["keyless"]] == ["Keyless"]
    assert [row.failed_body for row in rejected_rows["failed_page"]] == [
        '{"result":[{"ID":"1"'
    ]


def test_full_load_is_idempotent_and_ignores_stale_pages(warehouse):
    settings = SyncSettings(FULL, dictionaries=False)
    run_sync(warehouse, settings)
    snapshot = {table: collect_tuples(warehouse.read(table)) for table in ENTITY_TABLES}
    run_sync(warehouse, settings)
    stale_page_df = warehouse.read("api_pages").filter("page_id = 3")
    run_sync(
        warehouse,
        SyncSettings(FULL, entities=["deals"], dictionaries=False),
        stale_page_df,
    )
    assert {
        table: collect_tuples(warehouse.read(table)) for table in ENTITY_TABLES
    } == snapshot


def test_failed_step_does_not_block_other_steps(spark, make_folder, monkeypatch):
    pages = [
        make_page(1, "companies", [{"ID": "11", "TITLE": "Lost"}]),
        TABLES["api_pages"][1],
    ]
    warehouse = Warehouse(spark, make_folder(api_pages=pages), as_of=NOW)
    inject_upsert_failure(monkeypatch, "companies", OSError("disk full"))
    monkeypatch.setattr(
        sync,
        "refresh_dictionaries",
        lambda warehouse: warehouse.require("lead_statuses"),
    )

    result = run_sync(warehouse, SyncSettings(FULL, entities=["contacts", "companies"]))

    assert set(result.errors) == {"dictionaries", "companies"}
    assert collect_tuples(
        warehouse.read("sync_log"), "entity_type", "status", "error_message"
    ) == [
        ("companies", "failed", "OSError: disk full"),
        ("contacts", "completed", None),
    ]
    assert collect_inventory(warehouse) == [
        ("companies", 11, True, "Company 11"),
        ("contacts", 20, False, "Oleg"),
    ]
    with pytest.raises(RuntimeError, match="companies"):
        result.raise_failed_loads()


def test_interrupted_load_resumes_from_unfinished_entities(warehouse, monkeypatch):
    settings = SyncSettings(FULL, dictionaries=False, run_key="night")
    with monkeypatch.context() as patches, pytest.raises(KeyboardInterrupt):
        inject_upsert_failure(patches, "deals", KeyboardInterrupt())
        run_sync(warehouse, settings)
    assert (
        collect_by_key(warehouse.read("sync_log"), "entity_type")["deals"].status
        == "running"
    )

    restarted_warehouse = Warehouse(warehouse.spark, warehouse.folder, as_of=NOW)
    assert list(run_sync(restarted_warehouse, settings).loaded) == [
        "deals",
        "activities",
    ]

    assert collect_inventory(restarted_warehouse) == EXPECTED_INVENTORY
    assert collect_tuples(
        restarted_warehouse.read("sync_log"), "attempt", "entity_type", "status"
    ) == [
        (1, "activities", "failed"),
        (1, "companies", "completed"),
        (1, "contacts", "completed"),
        (1, "deals", "failed"),
        (2, "activities", "completed"),
        (2, "deals", "completed"),
    ]


def test_incremental_load_applies_recent_changes_after_backfill(spark, make_folder):
    deals = [
        {"ID": "1", "TYPE_ID": "RECENT", "DATE_MODIFY": RECENT, "COMPANY_ID": "10"},
        {
            "ID": "1",
            "TYPE_ID": "FETCHED LATER BUT OLD",
            "DATE_MODIFY": "2025-01-01",
            "COMPANY_ID": "12",
        },
        {"ID": "3", "DATE_MODIFY": "2025-10-31T03:00:00+03:00"},
        {"ID": "4", "DATE_MODIFY": "2025-10-30T19:00:01-05:00"},
        {"ID": "5"},
    ]
    pages = [
        make_page(1, "companies", [{"ID": "10", "DATE_MODIFY": RECENT}]),
        make_page(2, "deals", deals),
        make_page(3, "deal_detail", {"ID": "1", "TYPE_ID": "LOOKED UP"}),
        make_page(4, "deal_detail", {"ID": "2", "TYPE_ID": "", "CATEGORY_ID": "0"}),
    ]
    warehouse = Warehouse(
        spark,
        make_folder(api_pages=pages, deals=[{"id": 1}, {"id": 2, "type_id": "X"}]),
        as_of=NOW,
    )
    written_df = summaries.summarise_written_rows(
        run_sync(warehouse, SyncSettings(INCREMENTAL, dictionaries=False))
    )
    assert collect_tuples(written_df.drop("modified")) == [
        ("companies", 10, "stub", None, None),
        ("deals", 1, "updated", "RECENT", None),
        ("deals", 2, "backfilled", None, 0),
        ("deals", 4, "inserted", None, None),
    ]


def test_row_counts_are_observed_during_write(spark, make_folder, monkeypatch):
    deals = [{"ID": n, "DATE_MODIFY": RECENT} for n in (1, 2, 2)]
    pages = [make_page(1, "deals", [*deals, {}])] * 3 + [
        make_page(2, "deals", body=None)
    ] * 2
    folder = make_folder(api_pages=pages, deals=[{"id": 1}])
    collected_input_files = []
    dataframe_cls = type(spark.range(1))
    original_collect = dataframe_cls.collect
    monkeypatch.setattr(
        dataframe_cls,
        "collect",
        lambda df: collected_input_files.append(" ".join(df.inputFiles()))
        or original_collect(df),
    )
    counters = (
        "records_processed",
        "records_failed",
        "pages_failed",
        "records_inserted",
        "records_updated",
    )
    for mode, expected_recounts in ((INCREMENTAL, 0), (FULL, 1)):
        result = run_sync(
            Warehouse.for_query(spark, folder), SyncSettings(mode, dictionaries=False)
        )
        assert [result.log.entries["deals"][name] for name in counters] == [
            3,
            1,
            1,
            1,
            1,
        ]
        assert (
            sum(
                "/staged/" in files or "/deals/" in files
                for files in collected_input_files
            )
            == expected_recounts
        )


@pytest.mark.parametrize(
    "wrong",
    [{"mode": "weekly"}, {"mode": None}, {"hours_back": 0}, {"entities": ["calls"]}],
)
def test_rejects_invalid_settings(wrong):
    with pytest.raises(ValueError):
        SyncSettings(**wrong)
