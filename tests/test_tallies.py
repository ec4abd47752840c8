"""Check counters and sentiment from per-range aggregates against plain Python. All rows and crashes are synthetic."""

import random
from datetime import timedelta
from pathlib import Path
from statistics import fmean

import pyarrow as pa
import pytest

from dealwright import Warehouse
from dealwright.metrics.patterns import deal_patterns
from dealwright.metrics.upkeep import refresh_counters
from dealwright.sources import layout
from dealwright.text.sentiment import store_deal_sentiment
from tests.support import CrashingWarehouse, make_activity, at, spoiled, collect_tuples

N_ROWS, CATCH_ALL, LONER = 3000, 0, 31
NOW = at("2025-11-01")
LONGEST_CALL = {"type_id": 2, "call_duration": 9999, "created": at("2025-10-30")}
COMPARED_COLUMNS = (
    "deal_id",
    "total_activities",
    "calls_count",
    "avg_call_duration",
    "max_call_duration",
    "touches_count",
    "last_activity_date",
    "sentiment_score",
    "positive_ratio",
)


@pytest.fixture
def activities() -> dict[int, dict]:
    """Build skewed data: one deal owns a third of the rows in every range. Its longest and latest call has a low ID."""
    rng = random.Random(3)

    def make_random_activity(activity_id: int) -> dict:
        return make_activity(
            activity_id,
            1 + activity_id // 100 if activity_id % 3 else CATCH_ALL,
            rng.choice([None, at("2025-03-01") + timedelta(hours=rng.randrange(2000))]),
            type_id=rng.choice([None, 1, 2, 2, 4]),
            direction=rng.choice([None, 1, 2]),
            call_duration=rng.choice([None, 0, rng.randrange(600)]),
            sentiment=rng.choice([None, rng.randint(-4, 4) / 4]),
        )

    rows = {
        activity_id: make_random_activity(activity_id)
        for activity_id in range(1, N_ROWS)
    }
    return rows | {3: rows[3] | LONGEST_CALL, 4: rows[4] | {"owner_id": LONER}}


@pytest.fixture
def warehouse(spark, make_folder, activities, monkeypatch) -> Warehouse:
    monkeypatch.setattr(layout, "MIN_RANGED_BYTES", 20_000)
    monkeypatch.setattr(layout, "BYTES_PER_RANGE", 5000)
    source_rows = [
        {name: value for name, value in row.items() if name != "sentiment"}
        for row in activities.values()
    ]
    folder = make_folder(
        deals=[{"id": deal_id} for deal_id in range(LONER + 1)], activities=source_rows
    )
    seeded_warehouse = Warehouse(spark, folder, as_of=NOW)
    scores = pa.Table.from_pylist(list(activities.values())).select(["id", "sentiment"])
    seeded_warehouse.update("activities", spark.createDataFrame(scores))
    seeded_warehouse.compact("activities")
    return seeded_warehouse


def brute_force(activities: dict[int, dict]) -> list[tuple]:
    def compute_deal_metrics(deal_id: int) -> tuple:
        deal_activities = [
            row
            for row in activities.values()
            if (row["owner_type_id"], row["owner_id"]) == (2, deal_id)
        ]
        calls = [row for row in deal_activities if row["type_id"] == 2]
        durations, timestamps, scores = (
            [row[column] for row in rows if row[column] is not None]
            for rows, column in (
                (calls, "call_duration"),
                (deal_activities, "created"),
                (deal_activities, "sentiment"),
            )
        )
        return (
            deal_id,
            len(deal_activities),
            len(calls),
            int(fmean(durations) + 0.5) if durations else None,
            max(durations, default=None),
            len({timestamp.date() for timestamp in timestamps}),
            max(timestamps, default=None),
            fmean(scores) if scores else None,
            fmean(score > 0 for score in scores) if scores else None,
        )

    return [compute_deal_metrics(deal_id) for deal_id in range(LONER + 1)]


def refresh_and_collect_patterns(warehouse: Warehouse) -> list[tuple]:
    refresh_counters(warehouse)
    store_deal_sentiment(warehouse)
    return collect_tuples(warehouse.read("deal_patterns"), *COMPARED_COLUMNS)


def test_skewed_deal_refresh_reads_only_changed_partition(spark, warehouse, activities):
    assert refresh_and_collect_patterns(warehouse) == brute_force(activities)
    files = warehouse.read("activities").inputFiles()
    other_partition_files = [
        Path(file.removeprefix("file:")) for file in files if "/id_range=0/" not in file
    ]
    assert len(other_partition_files) >= 5
    with spoiled(other_partition_files):
        warehouse.delete("activities", spark.sql("VALUES 3L, 4L AS gone(id)"))
        reassignments_sql = "VALUES (6, 2, 7, 1D), (7, 2, 0, NULL), (9, 3, 0, -1D) AS moved(id, owner_type_id, owner_id, sentiment)"
        warehouse.update("activities", spark.sql(reassignments_sql))
        del activities[3], activities[4]
        for row in spark.sql(reassignments_sql).collect():
            activities[row.id] |= row.asDict()
        assert refresh_and_collect_patterns(warehouse) == brute_force(activities)
    assert warehouse.read("counter_tallies").filter(f"deal_id = {LONER}").isEmpty()


def test_counters_stay_correct_after_crash_out_of_range_ids_and_repartitioning(
    spark, warehouse, monkeypatch
):
    def upsert_calls(*activity_ids: int) -> None:
        ids_df = spark.sql(
            f"VALUES {', '.join(f'({key}L)' for key in activity_ids)} AS added(id)"
        )
        activities_df = ids_df.selectExpr(
            "id", "2 AS owner_type_id", f"{CATCH_ALL} AS owner_id"
        )
        warehouse.upsert(
            "activities",
            activities_df.selectExpr("*", "2 AS type_id", "7 AS call_duration"),
        )

    def assert_refresh_equals_recomputation() -> None:
        refresh_counters(warehouse)
        recomputed_df = deal_patterns(
            warehouse.read("deals"), warehouse.read("activities")
        )
        assert collect_tuples(
            warehouse.read("deal_patterns"), *recomputed_df.columns
        ) == collect_tuples(recomputed_df)

    refresh_counters(warehouse)
    initial_range_bits = warehouse.layout("activities").range_bits
    upsert_calls(-1, 1, 2**63 - 1, -(2**63), layout.MAX_RANGES << initial_range_bits)
    crashing_warehouse = CrashingWarehouse(spark, warehouse.folder, as_of=NOW)
    crashing_warehouse.table = "counter_tallies"
    with pytest.raises(KeyboardInterrupt):
        refresh_counters(crashing_warehouse)
    assert_refresh_equals_recomputation()

    monkeypatch.setattr(layout, "BYTES_PER_RANGE", 100_000)
    warehouse.compact("activities")
    assert warehouse.layout("activities").range_bits != initial_range_bits
    upsert_calls(2)
    assert_refresh_equals_recomputation()
