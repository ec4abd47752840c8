"""Tests for attributing customer activities to active deals."""

import random
from datetime import timedelta

import pytest

from dealwright.metrics.queries import attribute_activities_to_deals
from dealwright.sql_checks import get_reference_sql
from tests.support import make_activity, assert_matches_sql, at, collect_tuples


def test_deal_is_active_from_creation_through_end_of_close_date(spark, make_folder):
    def make_deal(
        deal_id: int, stage_semantic_id: str, created: str | None, closed: str | None
    ) -> dict:
        timestamps = {
            "date_create": created and at(created),
            "closedate": closed and at(closed),
        }
        return {
            "id": deal_id,
            "company_id": 7,
            "stage_semantic_id": stage_semantic_id,
            **timestamps,
        }

    deals = [
        make_deal(1, "P", "2025-01-01 10:00", "2024-01-01")
        | {"raw_data": '{"LEAD_ID":"7"}'},
        *[make_deal(n, "S", "2025-01-05 10:00", "2025-01-07 00:00") for n in (2, 3)],
        make_deal(4, "F", "2025-01-06 10:00", "2025-01-06 09:00"),
        make_deal(5, "F", "2025-01-02", None),
        make_deal(6, "s", "2025-01-02", "2026-01-01"),
        make_deal(7, "P", None, None),
    ]
    expected = {
        "2025-01-01 09:59:59": (0, None),
        "2025-01-01 10:00:00": (1, 1),
        "2025-01-06 09:30:00": (3, 3),
        "2025-01-06 23:00:00": (4, 4),
        "2025-01-07 23:59:59": (3, 3),
        "2025-01-08 00:00:00": (1, 1),
        None: (0, None),
    }
    activities = [
        make_activity(n, 7, created, owner_type_id=4)
        for n, created in enumerate(expected)
    ]
    activities += [
        make_activity(10 + owner_type, 7, "2025-01-06", owner_type_id=owner_type)
        for owner_type in (1, 2, 3)
    ]
    attributed_df = attribute_activities_to_deals(
        spark, make_folder(deals=deals, activities=activities)
    )
    expected_company_rows = [
        (n, *attribution) for n, attribution in enumerate(expected.values())
    ]
    assert collect_tuples(attributed_df, "activity_id", "candidates", "deal_id") == [
        *expected_company_rows,
        (11, 1, 1),
        (13, 0, None),
    ]
    assert attribute_activities_to_deals(spark, make_folder()).isEmpty()


@pytest.mark.usefixtures("no_broadcast")
def test_attribution_matches_reference_sql_with_skewed_customer(spark, make_folder):
    rng = random.Random(1)

    def random_timestamp():
        return at("1969-12-01") + timedelta(hours=8 * rng.randrange(200))

    deals = [
        {"id": n, "company_id": n // 1400, "stage_semantic_id": "PSSF"[n % 4]}
        for n in range(1500)
    ]
    deals = [
        deal | {"date_create": random_timestamp(), "closedate": random_timestamp()}
        for deal in deals
    ]
    activities = [
        make_activity(
            n, n // 1400, random_timestamp() if n % 3 else "1970-01-05", owner_type_id=4
        )
        for n in range(1500)
    ]
    activities += [
        make_activity(-n, 0, f"{n:04d}-06-01", owner_type_id=4) for n in (1, 9999)
    ]
    folder = make_folder(deals=deals, activities=activities)
    attributed_df = attribute_activities_to_deals(spark, folder)
    assert_matches_sql(
        attributed_df, get_reference_sql(attribute_activities_to_deals), folder
    )
