"""Tests for per-deal metrics against hand-calculated expected values."""

import pytest

from dealwright import Warehouse
from dealwright.metrics import queries
from tests.support import make_activity, at, collect_by_key, collect_tuples


def test_pattern_upsert_preserves_unrelated_columns_and_calculated_at(
    spark, make_folder
):
    folder = make_folder(deals=[{"id": 1}], activities=[make_activity(1, 1)])
    warehouse = Warehouse(spark, folder, as_of=at("2025-01-01"))
    warehouse.upsert(
        "deal_patterns", spark.sql("SELECT 1 AS deal_id, 0.5 AS sentiment_score")
    )
    queries.update_deal_patterns(spark, folder, folder, as_of=at("2025-02-01"))
    stored = collect_tuples(
        warehouse.read("deal_patterns"),
        "calls_count",
        "sentiment_score",
        "calculated_at",
        "updated_at",
    )
    assert stored == [(1, 0.5, at("2025-01-01"), at("2025-02-01"))]


def test_first_contact_ignores_calls_before_deal_creation_and_other_activity_types(
    spark, make_folder
):
    folder = make_folder(
        deals=[
            {"id": 1, "date_create": at("2025-01-01 10:00")},
            {"id": 2, "date_create": at("2025-01-01")},
            {"id": 3},
        ],
        activities=[
            make_activity(1, 1, "2025-01-01 09:59"),
            make_activity(2, 1, "2025-01-01 10:01", type_id=4),
            make_activity(3, 1, "2025-01-01 10:02:00.9"),
            make_activity(4, 2, "2025-01-01"),
            make_activity(5, 3, "2025-01-01"),
        ],
    )
    expected = [
        (1, at("2025-01-01 10:02:00.9"), 120),
        (2, at("2025-01-01"), 0),
        (3, None, None),
    ]
    assert collect_tuples(queries.first_contact_time(spark, folder)) == expected


def test_response_times_match_multiple_incoming_activities_to_one_strictly_later_reply(
    spark, make_folder
):
    incoming = [
        "2024-03-08 10:00",
        "2024-03-08 12:00",
        "2024-03-08 12:00",
        "2024-03-09 23:00",
        "2024-03-12",
        None,
    ]
    outgoing = ["2024-03-08 12:00", "2024-03-11 12:00"]
    activities = [make_activity(n, 1, ts, direction=2) for n, ts in enumerate(incoming)]
    activities += [make_activity(10 + n, 1, ts) for n, ts in enumerate(outgoing)]
    activities += [
        make_activity(20, 2, "2024-01-01", direction=2),
        make_activity(21, 3, "2024-01-01"),
    ]
    folder = make_folder(deals=[{"id": n} for n in (1, 2, 3)], activities=activities)
    mean_response_seconds = pytest.approx((2 + 72 + 72 + 37) * 3600 / 4)
    assert collect_tuples(queries.response_times(spark, folder)) == [
        (1, 5, 4, mean_response_seconds),
        (2, 1, 0, None),
    ]


def test_longest_silence_handles_intraday_multiday_and_tied_gaps(spark, make_folder):
    timestamps = {
        1: ["2025-01-01 01:00", "2025-01-01 23:00", "2025-01-02 01:00"],
        2: ["2025-01-01", "2025-01-03 12:00", "2025-01-06"],
        3: ["2025-01-01", "2025-01-01"],
        4: ["2025-01-01", None],
    }
    activities = [
        make_activity(10 * deal_id + n, deal_id, ts)
        for deal_id in timestamps
        for n, ts in enumerate(timestamps[deal_id])
    ]
    folder = make_folder(
        deals=[{"id": deal_id} for deal_id in timestamps], activities=activities
    )
    assert collect_tuples(queries.longest_silence(spark, folder)) == [
        (1, 0, at("2025-01-01 01:00"), at("2025-01-01 23:00")),
        (2, 2, at("2025-01-01"), at("2025-01-03 12:00")),
        (3, 0, at("2025-01-01"), at("2025-01-01")),
        (4, None, None, None),
    ]


def test_signal_flags_at_threshold_boundaries(spark, make_folder):
    folder = make_folder(
        deals=[{"id": n, "date_create": at("2025-01-01")} for n in range(1, 5)],
        activities=[
            make_activity(1, 1, "2025-01-01 02:00", call_duration=300),
            make_activity(2, 1, "2025-01-04 02:00", type_id=1),
            make_activity(3, 2, "2025-01-01 01:59:59.9", call_duration=300),
            make_activity(4, 2, "2025-01-08 01:59:59.9", call_duration=300),
            make_activity(5, 2, None, call_duration=301),
            make_activity(6, 3, "2025-01-01", type_id=4),
            make_activity(7, 3, "2025-01-08 00:00:00.1", type_id=4),
        ],
    )
    flags = collect_by_key(queries.deal_signal_flags(spark, folder), "deal_id")
    assert {
        deal_id: {name for name, value in row.asDict().items() if value is True}
        for deal_id, row in flags.items()
    } == {
        1: {"regular_touches", "had_meeting", "few_touches"},
        2: {"fast_first_contact", "long_calls", "few_touches", "no_meeting"},
        3: {"long_pause", "email_only", "few_touches", "no_meeting"},
        4: {"few_touches", "no_meeting"},
    }
