"""Tests that data repair jobs write the expected changes and leave other data untouched."""

from dealwright import Warehouse
from dealwright.metrics.patterns import STORED_METRICS, deal_patterns
from dealwright.plans import queries
from tests.support import make_activity, at, collect_by_key, make_page, collect_tuples

STUB = '{"ID":1,"note":null}'
NOT_FOUND = '{"error":"NOT_FOUND"}'


def test_backfill_updates_only_type_and_category_of_incomplete_deals(
    spark, make_folder
):
    folder = make_folder(
        deals=[
            {"id": 1, "title": "Kept", "type_id": "SALE"},
            {"id": 2, "type_id": "A", "category_id": 1},
            {"id": 3},
        ],
        api_pages=[
            make_page(1, "deal_detail", {"ID": "1", "TYPE_ID": "", "CATEGORY_ID": "3"}),
            make_page(
                2, "deal_detail", body='{"error":"RATE_LIMIT"}', entity_filter="1"
            ),
            make_page(3, "deal_detail", {"ID": "2", "TYPE_ID": "B"}),
            make_page(4, "deal_detail", {"ID": "9", "TYPE_ID": "B"}),
        ],
    )
    assert collect_tuples(queries.backfill_deal_fields(spark, folder, folder)) == [
        (1, None, 3, True),
        (3, None, None, False),
    ]
    stored_rows = collect_tuples(
        Warehouse(spark, folder).read("deals"), "id", "title", "type_id", "category_id"
    )
    assert stored_rows == [
        (1, "Kept", None, 3),
        (2, None, "A", 1),
        (3, None, None, None),
    ]


def test_create_parent_stubs_is_idempotent(spark, make_folder):
    deals = [
        {
            "ID": "1",
            "COMPANY_ID": "7",
            "ASSIGNED_BY_ID": "5",
            "CREATED_BY_ID": "5",
            "CONTACT_ID": "3",
        }
    ]
    folder = make_folder(
        companies=[{"id": 7, "title": "Real"}],
        api_pages=[
            make_page(1, "deals", deals),
            make_page(1, "deals", deals),
            make_page(2, "contacts", [{"ID": 3, "COMPANY_ID": 8}]),
        ],
    )
    assert collect_tuples(queries.create_parent_stubs(spark, folder, folder)) == [
        ("companies", 8, "Company 8", 1, None, None),
        ("managers", 5, "User 5", 2, True, False),
    ]
    assert queries.create_parent_stubs(spark, folder, folder).isEmpty()
    assert collect_tuples(
        Warehouse(spark, folder).read("companies"), "id", "title"
    ) == [(7, "Real"), (8, "Company 8")]


def test_only_marked_stubs_are_resolved(spark, make_folder):
    folder = make_folder(
        companies=[
            {"id": 1, "title": "Company 1", "raw_data": STUB},
            {"id": 2, "title": "Company 2", "raw_data": STUB},
            {
                "id": 3,
                "title": "Company 3",
                "raw_data": '{"TITLE":"note","EXTRA":{"note":1}}',
            },
        ],
        deals=[{"id": 1, "company_id": 2}],
        api_pages=[
            make_page(
                1,
                "companies",
                [{"ID": "1", "TITLE": "Listed"}, {"ID": "3", "TITLE": "Not a stub"}],
            ),
            make_page(
                2,
                "company_detail",
                {"ID": "1", "TITLE": "Looked up", "ASSIGNED_BY_ID": "4"},
            ),
        ],
    )
    resolved_df = queries.resolve_company_stubs(spark, folder, folder)
    expected = [(1, True, "Looked up", 0), (2, False, "Company 2", 1)]
    assert (
        collect_tuples(resolved_df, "id", "resolved", "title", "deals_count")
        == expected
    )
    assert collect_tuples(
        queries.resolve_company_stubs(spark, folder, folder), "id"
    ) == [(2,)]
    warehouse = Warehouse(spark, folder)
    assert collect_by_key(warehouse.read("companies"))[3].title == "Company 3"
    assert collect_tuples(warehouse.read("managers"), "name") == [("User 4",)]


def test_cascade_deletes_deal_and_metrics_only_if_latest_response_is_not_found(
    spark, make_folder
):
    folder = make_folder(
        deals=[{"id": n} for n in (1, 2, 3, 4)],
        activities=[make_activity(1, 1)],
        api_pages=[
            make_page(1, "deal_detail", body=NOT_FOUND, entity_filter="1"),
            make_page(2, "deal_detail", body=NOT_FOUND, entity_filter="2"),
            make_page(3, "deal_detail", body=None, entity_filter="2"),
            make_page(4, "deal_detail", body=NOT_FOUND, entity_filter="03"),
            make_page(5, "company_detail", body=NOT_FOUND, entity_filter="4"),
        ],
    )
    assert collect_tuples(queries.delete_deals_cascade(spark, folder, folder))[:2] == [
        (1, False, False, 1),
        (2, True, True, 0),
    ]
    warehouse = Warehouse(spark, folder)
    assert collect_tuples(warehouse.read("deals"), "id") == [(2,), (3,), (4,)]
    assert collect_tuples(warehouse.read("deal_patterns"), "deal_id") == [
        (2,),
        (3,),
        (4,),
    ]


def test_promoting_raw_fields_adds_columns_and_preserves_existing_data(
    spark, make_folder
):
    raw_json = '{"IS_NEW":2,"IS_RECURRING":"2","is_return_customer":"Y","LEAD_ID":"7.5","UF_DELIVERY":{"KIND":"rail"}}'
    # The last two records are intentionally malformed JSON.
    records = [
        raw_json,
        '{"LEAD_ID":0,"LOCATION_ID":"","UF_DELIVERY":[{"KIND":"x"}]}',
        None,
        raw_json[:-1],
        raw_json + "!",
    ]
    folder = make_folder(
        deals=[
            {"id": n, "title": "Kept", "raw_data": text}
            for n, text in enumerate(records)
        ]
    )
    default_values = (False, False, False, False, None, None, None, None)
    assert collect_tuples(queries.promote_raw_deal_fields(spark, folder, folder)) == [
        (0, True, False, False, False, 7, None, None, "rail"),
        *[(n, *default_values) for n in range(1, 5)],
    ]
    deals_df = Warehouse(spark, folder).read("deals")
    assert collect_tuples(deals_df, "id", "title", "raw_data") == [
        (n, "Kept", text) for n, text in enumerate(records)
    ]


def test_reassigned_activity_refreshes_only_old_and_new_deal(spark, make_folder):
    reassigned_activity = {
        "ID": 1,
        "OWNER_TYPE_ID": 2,
        "OWNER_ID": 2,
        "CREATED": "2025-02-01",
        "LAST_UPDATED": "2025-10-31T10:00",
    }
    folder = make_folder(
        deals=[{"id": n, "date_create": at("2025-01-01")} for n in (1, 2, 3)],
        activities=[
            make_activity(1, 1, "2025-02-01"),
            make_activity(2, 2, "2025-02-02"),
            make_activity(3, 3, "2025-02-03"),
        ],
        api_pages=[make_page(1, "activities", [reassigned_activity])],
    )
    refreshed_df = queries.refresh_changed_patterns(spark, folder, folder)
    assert collect_tuples(refreshed_df, "deal_id", "refreshed", "touches_count") == [
        (1, True, 0),
        (2, True, 2),
        (3, False, 1),
    ]
    warehouse = Warehouse(spark, folder)
    recomputed_df = deal_patterns(warehouse.read("deals"), warehouse.read("activities"))
    assert collect_tuples(
        warehouse.read("deal_patterns"), "deal_id", *STORED_METRICS
    ) == collect_tuples(recomputed_df)
