"""Report tests on small synthetic datasets, with hand-computed results for ties, nulls and boundary values."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from dealwright.catalog import QUERIES
from tests.support import (
    make_activity,
    at,
    collect_by_key,
    make_page,
    make_phrase_rule,
    collect_tuples,
)

MONDAY = at("2025-01-06")
ONE_MICROSECOND = timedelta(microseconds=1)


@pytest.fixture
def report(spark, make_folder):
    """Return a callable, ``report(name, table=[rows], ...)``, that runs the named query on only the given rows."""
    return lambda name, **tables: QUERIES[name](spark, make_folder(**tables))


def deal(deal_id: int, outcome: str | None, **columns) -> dict:
    return {"id": deal_id, "stage_semantic_id": outcome, **columns}


def load(load_id: int, entity: str, status: str, started_at=None, **columns) -> dict:
    return {
        "id": load_id,
        "entity_type": entity,
        "status": status,
        "started_at": started_at,
        **columns,
    }


def date_at_offset(days: float):
    return MONDAY + timedelta(days=days)


def test_changes_since_last_run(report):
    timestamps = ["2025-01-06T03:00+03:00", "2025-01-06T00:00:01", "2025-01-07", None]
    deals = make_page(
        1,
        "deals",
        [{"ID": 1, "DATE_MODIFY": ts} for ts in timestamps]
        + [{"ID": 2, "DATE_MODIFY": timestamps[0]}],
    )
    log = [
        load(1, "deals", "completed", MONDAY),
        load(2, "deals", "failed", date_at_offset(9)),
        load(3, "leads", "completed"),
    ]
    result = report(
        "changes_since_last_run",
        api_pages=[deals, deals, make_page(2, "leads", [{"ID": 1}])],
        sync_log=log,
    )
    assert collect_tuples(result) == [
        ("deals", 1, 2, date_at_offset(1), MONDAY),
        ("leads", 1, 1, None, None),
    ]


def test_referenced_managers(report):
    deals = make_page(
        1,
        "deals",
        [
            {"ID": 1, "ASSIGNED_BY_ID": 1, "CREATED_BY_ID": 1, "MODIFY_BY_ID": 0},
            {"MODIFY_BY_ID": 9},
        ],
    )
    activities = make_page(2, "activities", [{"ID": 1, "AUTHOR_ID": 2, "EDITOR_ID": 3}])
    managers = [{"id": 1}, {"id": 2, "raw_data": '{"note":""}'}, {"id": 4}]
    result = report(
        "referenced_managers", api_pages=[deals, deals, activities], managers=managers
    )
    assert collect_tuples(result) == [
        (1, 2, "stored"),
        (2, 1, "stub"),
        (3, 1, "unknown"),
    ]


def test_field_parse_report(report):
    records = [
        {},
        *[
            {"OPPORTUNITY": value}
            for value in (None, "", "null", " 1.5 ", 2, "1,5", "NaN", True, "1e30")
        ],
    ]
    result = report(
        "field_parse_report", api_pages=[make_page(1, "deals", records)] * 2
    )
    assert collect_tuples(
        result.filter("field_name = 'OPPORTUNITY' AND entity = 'deals'")
    )[0][3:] == (1, 3, 2, 4)


def test_profile_source_counts_activity_types(report):
    records = [
        {"ID": n, "TYPE_ID": code} for n, code in enumerate(["2", 2, "4", "6", None])
    ]
    result = report(
        "profile_source", api_pages=[make_page(1, "activities", records)] * 2
    ).filter("section = 'activity_type'")
    assert dict(collect_tuples(result, "item", "records")) == {
        "call": 2,
        "email": 1,
        "meeting": 0,
        "task": 0,
    }


def test_deal_contradictions(report):
    deals = [
        deal(
            1,
            "S",
            stage_id="WON",
            category_id=1,
            closed=True,
            date_create=MONDAY,
            closedate=MONDAY,
        ),
        deal(2, "s", stage_id="GONE"),
        deal(3, "P", stage_id="WON", category_id=2, closed=True),
        deal(4, "F", closed=False),
        deal(
            5,
            "P",
            stage_id="NEW",
            date_create=MONDAY,
            closedate=MONDAY - ONE_MICROSECOND,
        ),
    ]
    stages = [
        {"id": "WON", "category_id": 1, "semantics": "S"},
        {"id": "NEW", "semantics": ""},
    ]
    assert collect_tuples(
        report("deal_contradictions", deals=deals, deal_stages=stages), "id", "problem"
    ) == [
        (2, "no_valid_outcome"),
        (2, "unknown_stage"),
        (3, "closed_flag_differs"),
        (3, "outcome_differs_from_stage"),
        (3, "stage_of_other_funnel"),
        (4, "closed_flag_differs"),
        (4, "no_close_date"),
        (5, "closed_before_created"),
    ]


def test_table_counts(report):
    result = report(
        "table_counts",
        deals=[{"id": 1}, {"id": 2}],
        managers=[{"id": 1, "raw_data": '{"note":""}'}],
    )
    assert collect_tuples(result) == [
        ("activities", 0),
        ("contacts", 0),
        ("deals", 2),
        ("managers", 1),
    ]


def test_field_completeness(report):
    deals = [
        {"id": n, "title": title, "closed": False, "category_id": 0}
        for n, title in enumerate([None, "", " ", "null"])
    ]
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(report("field_completeness", deals=deals))
    }
    assert result["deals", "title"] == (4, 2, 0.5) and result["deals", "utm_term"] == (
        4,
        0,
        0.0,
    )
    assert result["deals", "closed"] == result["deals", "category_id"] == (4, 4, 1.0)
    assert (
        result["contacts", "name"] == (0, 0, None)
        and ("deals", "raw_data") not in result
    )


def test_recent_sync_runs(report):
    log = [
        load(
            n, "deals", "completed", MONDAY, finished_at=MONDAY + timedelta(seconds=1.5)
        )
        for n in range(1, 23)
    ]
    result = report(
        "recent_sync_runs",
        sync_log=[
            load(0, "deals", "running"),
            load(99, "deals", "failed", date_at_offset(-1)),
            *log,
        ],
    )
    expected = [(0, None), *[(n, 1.5) for n in range(22, 3, -1)]]
    assert [(row.id, row.duration_seconds) for row in result.collect()] == expected


def test_sync_health(report):
    yesterday = at("2025-10-29")
    six_hours_ago = at("2025-10-29 18:00")
    log = [
        load(
            1,
            "deals",
            "completed",
            yesterday - timedelta(seconds=2.5),
            finished_at=yesterday,
            records_processed=10,
        ),
        load(
            2,
            "deals",
            "completed",
            yesterday,
            finished_at=yesterday,
            records_processed=99,
        ),
        load(3, "deals", "running", six_hours_ago),
        load(4, "deals", "running", six_hours_ago - ONE_MICROSECOND),
        load(
            5, "contacts", "completed", MONDAY, finished_at=yesterday - ONE_MICROSECOND
        ),
        load(6, "leads", "failed"),
    ]
    assert collect_tuples(report("sync_health", sync_log=log)) == [
        ("contacts", 1, 1, 0, 0, None, yesterday - ONE_MICROSECOND, False),
        ("deals", 4, 2, 0, 1, 4.0, yesterday, True),
        ("leads", 1, 0, 1, 0, None, None, False),
    ]


def test_complete_deal_patterns(report):
    deals = [
        deal(1, "P", date_create=MONDAY),
        deal(2, "S", date_create=MONDAY, closedate=date_at_offset(3.9)),
    ]
    activities = [
        make_activity(
            1,
            1,
            date_at_offset(0.5),
            direction=2,
            call_duration=1,
            description="дорого дорого долго",
        ),
        make_activity(
            2,
            1,
            date_at_offset(1),
            call_duration=2,
            description="",
            call_transcript="рад",
        ),
        make_activity(3, 1, date_at_offset(3.5), type_id=1, direction=0),
    ]
    rules = [
        make_phrase_rule("objection", "price", "дорого"),
        make_phrase_rule("pain_point", "slow", "долго"),
        make_phrase_rule("sentiment", "positive", "рад"),
    ]
    result = collect_by_key(
        report(
            "complete_deal_patterns",
            deals=deals,
            activities=activities,
            phrase_rules=rules,
        ),
        "deal_id",
    )
    assert {name: value for name, value in result[1].asDict().items() if value} == {
        "deal_id": 1,
        "total_activities": 3,
        "calls_count": 2,
        "calls_incoming": 1,
        "calls_outgoing": 1,
        "meetings_count": 1,
        "avg_response_seconds": 43_200,
        "first_contact_seconds": 43_200,
        "total_call_duration": 3,
        "avg_call_duration": 2,
        "max_call_duration": 2,
        "touches_count": 3,
        "last_activity_date": date_at_offset(3.5),
        "longest_silence_days": 2,
        "sentiment_score": 0.5,
        "positive_ratio": 0.5,
        "win_probability": 0.5,
        "predicted_close_date": date(2025, 1, 9),
        "risk_score": 0.5,
        "top_keywords": ["дорого", "долго", "рад"],
        "detected_objections": ["price"],
        "detected_pain_points": ["slow"],
    }
    no_activity_row = result[2]
    assert (
        no_activity_row.touches_count,
        no_activity_row.days_to_close,
        no_activity_row.top_keywords,
        no_activity_row.detected_objections,
    ) == (0, 3, [], [])
    assert (
        no_activity_row.win_probability
        is no_activity_row.sentiment_score
        is no_activity_row.longest_silence_days
        is None
    )


def test_deal_extra_counters(report):
    activities = [
        make_activity(1, 1, call_duration=0),
        make_activity(2, 1, type_id=6, call_duration=9),
    ]
    activities.append(make_activity(3, 2, type_id=6, owner_type_id=3))
    result = report(
        "deal_extra_counters", deals=[{"id": 1}, {"id": 2}], activities=activities
    )
    assert collect_tuples(result) == [(1, 1, 0), (2, 0, None)]


def test_closed_deal_features(report):
    deals = [
        deal(
            1, "S", assigned_by_id=1, date_create=MONDAY, closedate=date_at_offset(-1.5)
        ),
        deal(2, "F", assigned_by_id=2),
        deal(3, "s"),
    ]
    activities = [
        make_activity(1, 1, MONDAY),
        make_activity(2, 1, date_at_offset(0.9), type_id=4),
        make_activity(3, 1),
    ]
    managers = [{"id": 1, "name": "A", "last_name": "B"}, {"id": 2, "name": "C"}]
    assert collect_tuples(
        report(
            "closed_deal_features",
            deals=deals,
            activities=activities,
            managers=managers,
        )
    ) == [
        (1, None, "S", None, 1, 2, 1, -1, "A B"),
        (2, None, "F", None, 0, 0, 0, None, None),
    ]


def test_manager_quality_scorecard(report):
    populated_fields = {
        "title": "",
        "opportunity": Decimal(0),
        "contact_id": 1,
        "company_id": 1,
        "source_id": "",
    }
    deals = [deal(n, "P", assigned_by_id=1, date_create=MONDAY) for n in (1, 2, 3)] + [
        deal(4, None, **populated_fields)
    ]
    activities = [
        make_activity(1, 1, MONDAY),
        make_activity(2, 1, date_at_offset(7)),
        make_activity(3, 2, MONDAY + timedelta(hours=2)),
    ]
    activities += [
        make_activity(4, 3, MONDAY - ONE_MICROSECOND),
        make_activity(5, 3, date_at_offset(7), type_id=4),
    ]
    result = report("manager_quality_scorecard", deals=deals, activities=activities)
    assert collect_tuples(result) == [
        (1, 3, 2, 1, 3600.0, 1, 0),
        (None, 1, 0, 0, None, 0, 1),
    ]


def test_win_rate_by_touches_and_touch_distribution(report):
    deals = [deal(1, "S"), deal(2, "P"), deal(3, None), deal(4, None)]
    activities = [make_activity(n, n, MONDAY) for n in (1, 2, 3, 9)] + [
        make_activity(10, 1, date_at_offset(1) - ONE_MICROSECOND),
        make_activity(11, 4),
    ]
    win_rates_df = report("win_rate_by_touches", deals=deals, activities=activities)
    assert collect_tuples(win_rates_df) == [(0, 1, 0.0), (1, 3, pytest.approx(100 / 3))]
    assert collect_tuples(
        report("touch_distribution", deals=deals, activities=activities)
    ) == [(1, 3, 1)]


def test_weekly_trend(report):
    deals = [
        deal(1, "S", date_create=MONDAY, opportunity=Decimal(5)),
        deal(
            2,
            "F",
            date_create=date_at_offset(7) - ONE_MICROSECOND,
            opportunity=Decimal(7),
        ),
        deal(3, "S", date_create=date_at_offset(7)),
        deal(4, "P", date_create=date_at_offset(21)),
        deal(5, None),
    ]
    assert collect_tuples(report("weekly_trend", deals=deals)) == [
        (date(2025, 1, 6), 2, 1, 1, 5, 2),
        (date(2025, 1, 13), 1, 1, 0, None, -1),
        (date(2025, 1, 27), 1, 0, 0, None, 1),
        (None, 1, 0, 0, None, None),
    ]


def test_win_rate_by_segment(report):
    deals = [
        deal(n, "F" if n else "S", assigned_by_id=7, utm_source="ad", company_id=1)
        for n in range(32)
    ]
    deals.append(deal(99, "P", utm_source="Ad", company_id=2))
    closed_metrics = (32, 1, 31, Decimal("3.13"), None)
    open_metrics = (1, 0, 0, None, None)
    assert collect_tuples(
        report(
            "win_rate_by_segment",
            deals=deals,
            companies=[{"id": 1, "company_type": "SHOP"}],
        )
    ) == [
        ("company_type", "SHOP", *closed_metrics),
        ("company_type", None, *open_metrics),
        ("manager", "7", *closed_metrics),
        ("manager", None, *open_metrics),
        ("overall", None, 33, *closed_metrics[1:]),
        ("utm_source", "Ad", *open_metrics),
        ("utm_source", "ad", *closed_metrics),
    ]


def test_winning_activity_sequences(report):
    types_by_deal = {1: [2, 2, None, 2, 2, 9], 2: [2, 2, 2], 3: [2, 2, 2], 4: [9, 9]}
    activities = [
        make_activity(10 * deal_id + n, deal_id, MONDAY, type_id=code)
        for deal_id in types_by_deal
        for n, code in enumerate(types_by_deal[deal_id])
    ]
    deals = [deal(1, "S"), deal(2, "F"), deal(3, "P"), deal(4, "S")]
    result = report(
        "winning_activity_sequences",
        deals=deals,
        activities=[*activities[::-1], make_activity(99, 4)],
    )
    assert collect_tuples(result) == [
        (2, 2, 2, 3, 1, 1, 50.0),
        (2, 2, 9, 1, 1, 0, 100.0),
    ]


def test_loss_reasons(report):
    records = [
        '{"ADDITIONAL_INFO":" Дорого "}',
        '{"ADDITIONAL_INFO":"дорого"}',
        '{"ADDITIONAL_INFO":" "}',
        "[]",
    ]
    deals = [
        deal(n, "F", raw_data=raw_json, currency_id="RUB", opportunity=Decimal(n))
        for n, raw_json in enumerate(records)
    ]
    deals += [
        deal(8, "F", raw_data=records[0]),
        deal(9, "S", raw_data=records[0], currency_id="RUB"),
    ]
    assert collect_tuples(report("loss_reasons", deals=deals)) == [
        ("дорого", "RUB", 2, 1, 0.5),
        ("дорого", None, 1, None, 1.0),
        (None, "RUB", 2, 5, 0.5),
    ]


def test_manager_sentiment_trend(report):
    texts = [
        ("2024-12-31 23:59", "рад"),
        ("2025-01-01", "рад, но зол"),
        ("2025-01-31", "ЗОЛ"),
    ]
    texts += [("2025-03-01", ""), (None, "рад")]
    activities = [
        make_activity(n, 1, created, description=text)
        for n, (created, text) in enumerate(texts)
    ]
    rules = [
        make_phrase_rule("sentiment", "positive", "рад"),
        make_phrase_rule("sentiment", "negative", "зол"),
    ]
    assert collect_tuples(
        report("manager_sentiment_trend", activities=activities, phrase_rules=rules)
    ) == [
        (None, date(2024, 12, 1), 1, 1.0, 1.0, None),
        (None, date(2025, 1, 1), 2, -0.5, 0.0, -1.5),
        (None, date(2025, 3, 1), 1, 0.0, 0.0, None),
    ]


def test_objection_frequency(report):
    activities = [
        make_activity(n, owner_id, description="Дорого, цена!")
        for n, owner_id in enumerate([1, 1, 2, 3, 9])
    ]
    activities += [
        make_activity(8, 4, call_transcript="дорого"),
        make_activity(9, 4, description="цена", owner_type_id=3),
    ]
    rules = [
        make_phrase_rule("objection", "price", "дорого"),
        make_phrase_rule("objection", "price", "ЦЕНА"),
        make_phrase_rule("objection", "unused", ""),
    ]
    deals = [deal(1, "S"), deal(2, "F"), deal(3, "F"), deal(4, "S")]
    result = report(
        "objection_frequency", deals=deals, activities=activities, phrase_rules=rules
    )
    assert collect_tuples(result) == [
        ("price", 6, 3, 1, 2, Decimal("33.33")),
        ("unused", 0, 0, 0, 0, None),
    ]


def test_stage_transitions(report):
    first_page = make_page(
        2,
        "deals",
        [{"ID": 1, "STAGE_ID": stage} for stage in ("A", "B", "", "A", "B")],
        fetched_at=MONDAY,
    )
    second_page = make_page(
        1, "deals", [{"ID": 1, "STAGE_ID": "b"}, {"ID": 2, "STAGE_ID": "B"}]
    )
    result = report(
        "stage_transitions",
        deals=[{"id": 1, "stage_id": "A"}],
        api_pages=[first_page, first_page, second_page],
    )
    assert collect_tuples(result) == [
        ("A", "B", 2, 1, 1.0),
        ("B", "A", 1, 1, 0.5),
        ("B", "b", 1, 1, 0.5),
    ]


def test_won_lost_contrast(report):
    amounts = [("S", 1), ("S", 3), ("F", 1), ("F", None), ("P", 100)]
    deals = [
        deal(n, outcome, opportunity=amount and Decimal(amount))
        for n, (outcome, amount) in enumerate(amounts)
    ]
    result = collect_by_key(
        report(
            "won_lost_contrast",
            deals=deals,
            activities=[make_activity(n, n) for n in (2, 3)],
        ),
        "metric",
    )
    assert result["calls_count"][1:] == pytest.approx((2, 2, 0, 1, -1, -1, 1))
    assert result["total_activities"].strength_rank == 2
    assert result["opportunity"][1:] == pytest.approx((2, 1, 2, 1, 1, 0.5, 3))
    assert result["days_to_close"][1:] == (0, 0, None, None, None, None, 4)
    assert result["emails_count"][1:] == (2, 2, 0, 0, 0, None, 5)


def test_sales_hypothesis_check(report):
    closures = [
        ("F", date_at_offset(14) - ONE_MICROSECOND),
        ("S", date_at_offset(14)),
        ("F", date_at_offset(22) - ONE_MICROSECOND),
        ("S", date_at_offset(22)),
        ("S", None),
    ]
    deals = [
        deal(n, outcome, date_create=MONDAY, closedate=closed_at)
        for n, (outcome, closed_at) in enumerate(closures)
    ]
    calls = [
        make_activity(100 * owner_id + n, owner_id)
        for owner_id, count in enumerate([7, 8, 12, 13])
        for n in range(count)
    ]
    result = {
        row[:2]: row[2:]
        for row in collect_tuples(
            report("sales_hypothesis_check", deals=deals, activities=calls)
        )
    }
    bands = ("below", "within", "above")
    assert [result["cycle_days", band] for band in bands] == [
        (1, 0, 0, 0),
        (2, 1, 50, 1),
        (1, 1, 100, 2),
    ]
    assert [result["calls", band][:2] for band in bands] == [(2, 1), (2, 1), (1, 1)]
    assert [result["meetings", band] for band in bands] == [
        (5, 3, 60, 1),
        (0, 0, None, None),
        (0, 0, None, None),
    ]
