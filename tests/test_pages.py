"""Tests for parsing landed API pages. The malformed response bodies are synthetic."""

import json
from datetime import date
from decimal import Decimal

import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException

from dealwright.plans.landing import land_records
from dealwright.plans.queries import load_deals, load_dictionaries
from dealwright.sources.json_lines import read_page_lines
from dealwright.sources.pages import parse_page_bodies, parse_page_records
from dealwright.sources.warehouse import read_tables
from tests.support import at, collect_by_key, make_page, collect_tuples


def test_flags_failed_pages_with_error_text(spark, make_folder):
    expected_errors = {
        None: "unreadable",
        "": "unreadable",
        "<html>Bad gateway</html>": "unreadable",
        '{"result":[{"ID":"1"}],"tot': "unreadable",
        '{"result":[{"ID":"1"}]} trailing': "unreadable",
        '{"result":[]}{"result":[]}': "unreadable",
        "{'result':[]}": "unreadable",
        '[{"result":[]}]': "unreadable",
        '{"error":null}': "unreadable",
        '{"error":"DENIED","error_description":""}': "DENIED",
        '{"result":[{"ID":"1"}],"error":"X","error_description":"Нет прав"}': "Нет прав",
        "{}": None,
        ' {"result":7} \n': None,
        '{"result":[],"total":1,"total":1}': None,
    }
    folder = make_folder(
        api_pages=[
            make_page(n, "deals", body=body) for n, body in enumerate(expected_errors)
        ]
    )
    parsed_pages = parse_page_bodies(*read_tables(spark, folder, "api_pages")).collect()
    assert {row.body: row.error_text for row in parsed_pages} == expected_errors
    assert all(
        row.failed == (row.error_text is not None) and not row.elements
        for row in parsed_pages
    )


def test_parses_only_json_objects_as_records_and_preserves_position(spark, make_folder):
    pages = [
        make_page(
            1,
            "deals",
            [
                "x",
                {"ID": "7.9"},
                None,
                3,
                [{"ID": 1}],
                '{"ID":"8"}',
                {},
                {"id": 9},
                {"ID": 10},
            ],
        ),
        make_page(2, "deals", {"ID": "11"}),
        make_page(3, "deal_detail", {"ID": "12"}),
        make_page(4, "deal_detail", {}),
        make_page(5, "deal_detail", [{"ID": "13"}]),
        make_page(6, "deal_detail", '{"ID":"14"}'),
        make_page(7, "invoices", [{"ID": "15"}]),
    ]
    parsed_df = parse_page_records(
        *read_tables(spark, make_folder(api_pages=pages), "api_pages")
    )
    records_df = parsed_df.filter("raw_data IS NOT NULL")
    expected = [(1, 1, 7), (1, 6, None), (1, 7, None), (1, 8, 10), (3, 0, 12)]
    assert collect_tuples(records_df, "page_id", "record_position", "id") == expected


def test_landing_preserves_raw_records_and_quarantines_failed_pages(spark, tmp_path):
    record = {
        "ID": "1",
        "TITLE": "Сделка 🙂",
        "DATE_MODIFY": "2025-10-30T01:00:00+03:00",
        "EXTRA": {"b": 1, "a": None},
    }
    pages = [
        make_page(1, "deals", [record, {"TITLE": None}]),
        make_page(1, "deals", [record, {"TITLE": None}]),
        make_page(
            2, "deals", [{"ID": "1"}], fetched_at=at("2025-10-30 23:59:59.000001")
        ),
        make_page(3, "contacts", [{"ID": "1"}]),
        make_page(4, "deals", body="<html>"),
    ]
    lines = [
        json.dumps({**row, "fetched_at": row["fetched_at"].isoformat()})
        for row in pages
    ]
    (tmp_path / "pages.jsonl").write_text("\n".join(lines))

    landed_df = land_records(
        read_page_lines(spark, str(tmp_path / "pages.jsonl")), str(tmp_path / "raw")
    )

    assert collect_tuples(
        landed_df,
        "page_id",
        "record_position",
        "id",
        "field_count",
        "is_latest",
        "fetch_date",
    ) == [
        (1, 0, 1, 4, True, date(2025, 10, 31)),
        (1, 1, None, 1, False, date(2025, 10, 31)),
        (2, 0, 1, 1, False, date(2025, 10, 30)),
        (3, 0, 1, 1, True, date(2025, 10, 31)),
    ]
    first_record_by_page = collect_by_key(
        landed_df.filter("record_position = 0"), "page_id"
    )
    assert json.loads(first_record_by_page[1].raw_data) == record
    assert first_record_by_page[1].modified_utc == at("2025-10-29 22:00")
    assert first_record_by_page[2].fetched_at == at("2025-10-30 23:59:59.000001")
    assert (tmp_path / "raw/records/entity=deals/fetch_date=2025-10-30").is_dir()
    assert collect_tuples(
        spark.read.parquet(str(tmp_path / "raw/failed_pages")), "page_id", "body"
    ) == [(4, "<html>")]


def test_malformed_json_line_raises(spark, tmp_path):
    (tmp_path / "pages.jsonl").write_text('{"page_id": 1, "entity": "dea')
    with pytest.raises((PySparkException, Py4JJavaError)):
        read_page_lines(spark, str(tmp_path / "pages.jsonl")).collect()


def test_load_dictionaries_handles_all_result_formats(spark, make_folder):
    pages = [
        make_page(
            1,
            "categories",
            [
                {"id": 0, "name": "Old", "sort": 0, "isDefault": "Y"},
                "x",
                {"name": "No id"},
            ],
        ),
        make_page(
            2,
            "categories",
            {"categories": [{"id": "2", "name": "", "sort": "20.5", "isDefault": "y"}]},
        ),
        make_page(3, "categories", {"categories": {"id": 3, "sort": "junk"}}),
        make_page(
            4,
            "categories",
            {
                "9": {"id": 0, "name": "Between"},
                "10": {"id": 0, "name": "Main", "isDefault": "Y"},
            },
        ),
        make_page(5, "categories", body='{"error":"DENIED"}'),
        make_page(
            6,
            "statuses",
            [{"STATUS_ID": "NEW", "NAME": "", "COLOR": ""}, {}],
            entity_filter="DEAL_STAGE_2",
        ),
        make_page(
            7,
            "statuses",
            [{"STATUS_ID": "NEW", "NAME": "Unlisted funnel"}],
            entity_filter="DEAL_STAGE_8",
        ),
        make_page(
            8,
            "statuses",
            [{"STATUS_ID": "NEW", "NAME": "Lead", "SORT": 10}],
            entity_filter="STATUS",
        ),
        make_page(9, "statuses", [{"STATUS_ID": "WEB"}], entity_filter="SOURCE"),
    ]
    existing_stages = [
        {"id": "KEPT", "name": "Kept", "status_id": "KEPT"},
        {"id": "NEW", "name": "Stale", "status_id": "NEW"},
    ]
    assert collect_tuples(
        load_dictionaries(
            spark, make_folder(dictionary_pages=pages, deal_stages=existing_stages)
        )
    ) == [
        ("category", "0", "Main", None, 500, None, None, True),
        ("category", "2", "Category 2", None, 20, None, None, False),
        ("category", "3", "Category 3", None, 500, None, None, False),
        ("lead_status", "NEW", "Lead", None, 10, None, None, None),
        ("stage", "KEPT", "Kept", None, None, None, None, None),
        ("stage", "NEW", "NEW", 2, 500, "", None, None),
    ]


def test_json_encoded_strings_are_not_parsed_as_records_in_any_result_format(
    spark, make_folder
):
    json_string = '{"id":5}'
    record = {"id": 1, "name": '{"a":"["}'}
    results = [
        [json_string],
        json_string,
        {"0": json_string},
        *[
            {"categories": value}
            for value in (json_string, f"[{json_string}]", [json_string, record])
        ],
    ]
    pages = [make_page(n, "categories", result) for n, result in enumerate(results)]
    pages.append(
        make_page(
            9, "categories", body=r'{"result":{"categories":["\u007b\"id\":5}"]}}'
        )
    )
    assert collect_tuples(
        load_dictionaries(spark, make_folder(dictionary_pages=pages)), "id", "name"
    ) == [("1", record["name"])]


def test_preserves_numeric_precision_in_columns_and_raw_data(spark, make_folder):
    record = (
        '{"ID":9007199254740993.0,"OPPORTUNITY":1234567890123456.7891,"TAX_VALUE":-1.2345678901234567891e15,'
        r'"TITLE":"a\\\", 1234567890123456.7891","TYPE_ID":[0.12345678901234567891,1e400],"CLOSED":0.00000000000000001,'
        f'"PADDING":{json.dumps(list(range(20_000)), separators=(",", ":"))}}}'
    )
    folder = make_folder(
        api_pages=[
            make_page(1, "deals", body=f'{{"result": [{record}], "total": 1.0}}')
        ]
    )
    (deal,) = load_deals(spark, folder, folder).collect()
    amount = Decimal("1234567890123456.7891")
    assert (deal.id, deal.opportunity, deal.tax_value, deal.closed) == (
        9007199254740993,
        amount,
        -amount,
        True,
    )
    assert (deal.title, deal.type_id) == (
        'a\\", 1234567890123456.7891',
        "[0.12345678901234567891,1e400]",
    )
    assert collect_tuples(*read_tables(spark, folder, "deals"), "raw_data") == [
        (record,)
    ]
