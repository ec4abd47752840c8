"""Tests for audits and data quality checks. Malformed pages, email addresses and phone numbers are synthetic."""

import json
from collections import Counter

import pytest

from dealwright import Warehouse
from dealwright.plans.queries import full_sync
from dealwright.quality import queries
from dealwright.quality.integrity import PrimaryKeyViolationError
from tests.support import (
    make_activity,
    at,
    collect_by_key,
    make_page,
    read_rows,
    collect_tuples,
)


def listing(record_count: int, total: object) -> str:
    return json.dumps(
        {"result": [{"ID": n} for n in range(record_count)], "total": total}
    )


def test_audit_detects_missing_pages_and_accepts_successful_retry(spark, make_folder):
    pages = [
        make_page(1, "deals", body='{"error":"RATE_LIMIT"}'),
        make_page(2, "deals", body=listing(50, 60)),
        make_page(3, "deals", body=listing(10, "60"), page_start=50),
        make_page(4, "contacts", body=listing(49, 151)),
        make_page(5, "contacts", body=listing(50, None), page_start=100),
        make_page(6, "leads", body=listing(3, 2)),
        make_page(7, "telephony", body=None, page_start=50),
        make_page(7, "telephony", body=None, page_start=50),
    ]
    assert collect_tuples(
        queries.audit_page_runs(spark, make_folder(api_pages=pages)).drop("run_id")
    ) == [
        ("contacts", 2, 0, True, None, 151, 99, 2, True, False, False),
        ("deals", 3, 1, True, "RATE_LIMIT", 60, 60, 0, False, True, False),
        ("leads", 1, 0, True, None, 2, 3, 0, False, True, True),
        ("telephony", 1, 1, False, "unreadable", 0, 0, 2, False, False, False),
    ]


def test_build_run_log_is_idempotent(spark, make_folder):
    pages = [
        make_page(1, "deals", [{"ID": 1}, {"ID": 2}, {"ID": 2}, {}]),
        make_page(2, "deals", [{"ID": 2}, {"ID": 3}], run_id=2, page_start=50),
    ]
    folder = make_folder(api_pages=pages, deals=[{"id": 1}])
    for _ in range(2):
        queries.build_run_log(spark, folder, folder)
    run_log_df = (
        Warehouse(spark, folder).read("run_log").drop("started_at", "finished_at")
    )
    assert collect_tuples(run_log_df) == [
        (1, "deals", "completed", 3, 1, 2, 1),
        (2, "deals", "failed", 2, 1, 1, 0),
    ]


def test_profile_export_includes_error_messages_and_preview(
    spark, make_folder, tmp_path
):
    deal = {
        "ID": "1",
        "TITLE": "я" * 61,
        "STAGE_ID": None,
        "SECRET": "x",
        "DATE_CREATE": "2024-01-01T00:30+03:00",
    }
    pages = [
        make_page(1, "deals", [deal]),
        make_page(
            2, "telephony", body='{"error":"DENIED","error_description":"Нет прав"}'
        ),
    ]
    profile = collect_by_key(
        queries.profile_source(spark, make_folder(api_pages=pages), str(tmp_path)),
        "item",
    )
    assert len(profile) == 15 and profile["2024"].records == 1
    assert [item for item, row in profile.items() if row.available] == ["deals"]

    def read_export(section: str) -> str:
        return "".join(
            path.read_text("utf-8")
            for path in tmp_path.glob(f"exports/source_profile/*/{section}/*.json")
        )

    assert '"error_text":"Нет прав"' in read_export("counts")
    preview = {
        record["field"]: record["value"]
        for record in map(json.loads, read_export("deal_preview").splitlines())
    }
    assert preview == {
        "ID": "1",
        "TITLE": "я" * 60 + "...",
        "STAGE_ID": None,
        "DATE_CREATE": deal["DATE_CREATE"],
    }


def test_preview_returns_first_deal_with_id_in_fetch_order(spark, make_folder):
    pages = [
        make_page(1, "deals", [{"ID": 1}]),
        make_page(
            2,
            "deals",
            [{"TITLE": "keyless"}, {"ID": 9, "TITLE": "x" * 60}, {"ID": 2}],
            fetched_at=at("2025-01-01"),
        ),
    ]
    preview_df = queries.preview_records(spark, make_folder(api_pages=pages))
    assert collect_tuples(preview_df) == [(9, "ID", "9"), (9, "TITLE", "x" * 60)]


def test_invalid_records_are_quarantined(spark, make_folder, tmp_path):
    deals = [
        {"COMPANY_ID": 9},
        {"ID": 1, "COMPANY_ID": 0, "CONTACT_ID": 3},
        {"ID": 1, "COMPANY_ID": 9},
    ]
    folder = make_folder(
        api_pages=[make_page(1, "deals", deals), make_page(2, "contacts", [{"ID": 3}])]
    )
    queries.validate_landed_records(spark, folder, str(tmp_path))
    quarantined_df = spark.read.parquet(f"{tmp_path}/quarantine/*")
    assert collect_tuples(
        quarantined_df,
        "record_position",
        "field_name",
        "violation",
        "parent_id",
        "raw_data",
    ) == [
        (0, "ID", "missing_key", None, '{"COMPANY_ID":9}'),
        (2, "COMPANY_ID", "unknown_parent", 9, '{"ID":1,"COMPANY_ID":9}'),
        (2, "ID", "duplicate_key", None, '{"ID":1,"COMPANY_ID":9}'),
    ]


def test_owner_id_is_validated_against_parent_table_for_owner_type(spark, make_folder):
    activities = [
        make_activity(owner_type, 5, owner_type_id=owner_type)
        for owner_type in (1, 2, 3)
    ]
    folder = make_folder(deals=[{"id": 5, "company_id": 0}], activities=activities)
    assert collect_tuples(queries.constraint_violations(spark, folder)) == [
        ("activities", 3, "owner_id", "orphan_owner", "contacts", 5),
        ("deals", 5, "company_id", "foreign_key", "companies", 0),
    ]


@pytest.mark.parametrize("ids", [[1, 1], [None]])
def test_duplicate_or_null_primary_keys_raise(spark, make_folder, ids):
    with pytest.raises(PrimaryKeyViolationError, match="contacts"):
        queries.constraint_violations(
            spark, make_folder(contacts=[{"id": key} for key in ids])
        )


def test_reconciliation_writes_reload_list(spark, make_folder, tmp_path):
    modified_dates = {2: "2025-01-01", 3: "2025-01-02", 4: "2025-01-03"}
    companies = [
        {"id": key, "date_modify": at(date)} for key, date in modified_dates.items()
    ]
    companies += [{"id": 5}, {"id": 6, "raw_data": '{"note":""}'}, {"id": 7}]
    records = [
        {"ID": key, "DATE_MODIFY": "2025-01-02T00:00+03:00"} for key in range(1, 7)
    ]
    folder = make_folder(
        companies=companies, api_pages=[make_page(1, "companies", records)]
    )
    counts_df = queries.reconcile_source_and_warehouse(spark, folder, str(tmp_path))
    states = [
        "ahead",
        "current",
        "missing",
        "not_listed",
        "outdated",
        "stub",
        "unknown",
    ]
    assert collect_tuples(counts_df) == [("companies", state, 1) for state in states]
    reload_df = spark.read.parquet(f"{tmp_path}/reload_list/*")
    assert collect_tuples(reload_df, "id", "state") == [
        (1, "missing"),
        (2, "outdated"),
        (6, "stub"),
    ]


def test_drift_is_reported_only_for_values_edited_after_load(
    spark, make_folder, sample_folder
):
    folder = make_folder(api_pages=read_rows(sample_folder, "api_pages"))
    full_sync(spark, folder, folder)
    warehouse = Warehouse(spark, folder)
    title_update_df = warehouse.read("deals").selectExpr(
        "min(id) AS id", "'edited by hand' AS title"
    )
    deal_id = warehouse.update("deals", title_update_df).first().id
    answered_calls_df = warehouse.read("activities").filter("call_duration > 0")
    duration_update_df = answered_calls_df.selectExpr(
        "min(id) AS id", "0 AS call_duration"
    )
    call_id = warehouse.update("activities", duration_update_df).first().id
    drift_rows = queries.stored_value_drift(spark, folder).collect()
    assert all(row.checked_rows > 0 for row in drift_rows)
    mismatches = [
        (row.table_name, row.column_name, row.first_id)
        for row in drift_rows
        if row.differing_rows
    ]
    assert sorted(mismatches) == [
        ("activities", "call_duration", call_id),
        ("deals", "title", deal_id),
    ]


def test_contacts_are_grouped_transitively_by_shared_keys(spark, make_folder):
    contacts = [
        (5, " A@Example.com ", None),
        (4, "a@example.com", "+0 (100) 000-01"),
        (9, "b@example.com", "010000001"),
        (2, "b@example.com", "нет"),
        (6, "none", "123456"),
        (7, "none", "123456"),
        (8, None, None),
    ]
    folder = make_folder(
        contacts=[dict(zip(("id", "email", "phone"), contact)) for contact in contacts]
    )
    expected = [
        (2, 2, 4),
        (4, 2, 4),
        (5, 2, 4),
        (6, 6, 1),
        (7, 7, 1),
        (8, 8, 1),
        (9, 2, 4),
    ]
    assert collect_tuples(queries.duplicate_contact_groups(spark, folder)) == expected


@pytest.mark.usefixtures("no_broadcast")
def test_contact_groups_match_union_find(spark, sample_folder):
    contacts = read_rows(sample_folder, "contacts")
    parent = {row["id"]: row["id"] for row in contacts}
    first_id_by_key = {}

    def find_root(node: int) -> int:
        return node if parent[node] == node else find_root(parent[node])

    for row in contacts:
        email = (row["email"] or "").lower().strip(" ")
        digits = "".join(char for char in row["phone"] or "" if char in "0123456789")
        for key in [email] * ("@" in email) + [digits] * (len(digits) >= 7):
            min_root, max_root = sorted(
                (
                    find_root(row["id"]),
                    find_root(first_id_by_key.setdefault(key, row["id"])),
                )
            )
            parent[max_root] = min_root
    group_sizes = Counter(map(find_root, parent))
    expected = sorted(
        (node, find_root(node), group_sizes[find_root(node)]) for node in parent
    )
    assert (
        collect_tuples(queries.duplicate_contact_groups(spark, sample_folder))
        == expected
    )
