"""Tests for ID range partitioning of large tables. Size thresholds are lowered so a few thousand rows count as large."""

import random
import re
from pathlib import Path

import pytest

from dealwright import Warehouse
from dealwright.metrics.owner_ranges import read_deal_activities
from dealwright.metrics.patterns import deal_patterns
from dealwright.metrics.upkeep import refresh_counters
from dealwright.plans.sync import FULL, SyncSettings, run_sync
from dealwright.sources import layout
from dealwright.sources import warehouse as warehouse_module
from dealwright.streaming.pages import upsert_pages
from dealwright.streaming.runner import StreamSettings, read_file_stream
from tests.support import (
    make_activity,
    at,
    make_page,
    get_executed_plan,
    spoiled,
    collect_tuples,
    write_rows,
)

N_ROWS = 4000


@pytest.fixture(autouse=True)
def small_ranges(monkeypatch):
    monkeypatch.setattr(layout, "MIN_RANGED_BYTES", 20_000)
    monkeypatch.setattr(layout, "BYTES_PER_RANGE", 3000)


@pytest.fixture
def warehouse(spark, make_folder) -> Warehouse:
    rows = [{"id": n, "title": "stored"} for n in range(1, N_ROWS)]
    return Warehouse(
        spark, make_folder(deals=rows, companies=rows), as_of=at("2025-11-01")
    )


@pytest.fixture
def busy_warehouse(spark, make_folder) -> Warehouse:
    """Build a warehouse with range-partitioned activities, assigned to deals in blocks of 100 consecutive IDs."""
    activities = [make_activity(n, n // 100) for n in range(1, N_ROWS)]
    folder = make_folder(
        deals=[{"id": n} for n in range(N_ROWS // 100)], activities=activities
    )
    activity_warehouse = Warehouse(spark, folder, as_of=at("2025-11-01"))
    activity_warehouse.compact("activities")
    return activity_warehouse


def make_deal_activities(spark, deal_id: int, *ids: int):
    return make_titled_rows(spark, "", *ids).selectExpr(
        "id", "2 AS owner_type_id", f"{deal_id} AS owner_id"
    )


def make_titled_rows(spark, title: str, *ids: int):
    return spark.sql(
        f"SELECT explode(array({', '.join(f'{key}L' for key in ids)})) AS id, '{title}' AS title"
    )


def files_by_range(warehouse: Warehouse, table: str) -> list[list[Path]]:
    """Return the table's data files grouped by ID range, in ascending range order."""
    range_files = {}
    for file in warehouse.read(table).inputFiles():
        range_files.setdefault(int(re.search(r"id_range=(\d+)", file)[1]), []).append(
            Path(file.removeprefix("file:"))
        )
    return [range_files[range_id] for range_id in sorted(range_files)]


def interior_range_files(warehouse: Warehouse, *tables: str) -> list[Path]:
    """Return each table's data files, excluding those in its first and last ID ranges."""
    interior_ranges = [files_by_range(warehouse, table)[1:-1] for table in tables]
    assert all(len(ranges) >= 5 for ranges in interior_ranges)
    return [file for ranges in interior_ranges for files in ranges for file in files]


def test_batch_with_one_existing_and_one_new_id_reads_only_two_ranges(spark, warehouse):
    warehouse.compact("deals")
    warehouse.update(
        "deals", make_titled_rows(spark, "changed", *range(100, N_ROWS, 100))
    )
    with spoiled(interior_range_files(warehouse, "deals")):
        changes_df = warehouse.upsert(
            "deals", make_titled_rows(spark, "batch", 1, N_ROWS)
        )
        assert collect_tuples(changes_df, "id", "change_action") == [
            (1, "updated"),
            (N_ROWS, "inserted"),
        ]
        assert collect_tuples(
            warehouse.insert("deals", make_titled_rows(spark, "stub", 2, N_ROWS + 1)),
            "id",
        ) == [(N_ROWS + 1,)]
        assert collect_tuples(
            warehouse.update("deals", make_titled_rows(spark, "patch", 3, N_ROWS + 2)),
            "id",
        ) == [(3,)]
        matched_df = warehouse.lookup(
            "deals", make_titled_rows(spark, "", 1, 2, 100, N_ROWS + 1).select("id")
        )
        assert collect_tuples(matched_df, "title") == [
            ("batch",),
            ("changed",),
            ("stored",),
            ("stub",),
        ]
        with pytest.raises(Exception, match="FAILED_READ_FILE"):
            warehouse.read("deals").collect()
    assert warehouse.read("deals").count() == N_ROWS + 1


def test_sync_and_streaming_prune_ranges_without_incoming_rows_or_stubs(
    spark, warehouse, tmp_path
):
    def make_deal_pages(page_id: int, new_id: int) -> list[dict]:
        return [
            make_page(
                page_id,
                "deals",
                [{"ID": 1, "COMPANY_ID": new_id}, {"ID": new_id, "COMPANY_ID": 1}],
            )
        ]

    for table in ("deals", "companies"):
        warehouse.compact(table)
    (tmp_path / "inbox").mkdir()
    write_rows(
        tmp_path / "inbox/0.parquet", "api_pages", make_deal_pages(2, N_ROWS + 1)
    )
    write_rows(
        f"{warehouse.folder.removeprefix('file:')}/api_pages.parquet",
        "api_pages",
        make_deal_pages(1, N_ROWS),
    )
    with spoiled(interior_range_files(warehouse, "deals", "companies")):
        run_sync(
            warehouse, SyncSettings(FULL, entities=["deals"], dictionaries=False)
        ).raise_failed_loads()
        stream_df = read_file_stream(spark, tmp_path / "inbox", "api_pages")
        upsert_pages(
            stream_df, warehouse, StreamSettings(tmp_path / "checkpoint")
        ).awaitTermination()
    deals_with_company_df = warehouse.read("deals").filter("company_id IS NOT NULL")
    assert collect_tuples(deals_with_company_df, "id", "company_id") == [
        (1, N_ROWS + 1),
        (N_ROWS, 1),
        (N_ROWS + 1, 1),
    ]
    assert warehouse.read("companies").count() == N_ROWS + 1


def test_random_writes_with_outlier_ids_match_reference_dict(
    spark, warehouse, monkeypatch
):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 3)
    rng, expected = random.Random(1), dict.fromkeys(range(1, N_ROWS), "stored")
    candidate_ids = [1, 2, 2000, N_ROWS, -1, 2**21 + 1, 2**63 - 1, -(2**63)]
    warehouse.compact("deals")
    for step in range(8):
        ids = rng.sample(candidate_ids, 4)
        if step % 3 == 1:
            warehouse.delete("deals", make_titled_rows(spark, "", *ids))
            expected = {key: title for key, title in expected.items() if key not in ids}
        else:
            warehouse.upsert("deals", make_titled_rows(spark, f"step {step}", *ids))
            expected |= dict.fromkeys(ids, f"step {step}")
        if step == 5:
            warehouse.compact("deals")
        assert collect_tuples(warehouse.read("deals"), "id", "title") == sorted(
            expected.items()
        )
    assert warehouse.upsert("deals", make_titled_rows(spark, "", 1).limit(0)).isEmpty()
    assert warehouse.changes("deals", 0).count() == 8 * 4


def test_metrics_refresh_reads_only_activity_ranges_of_affected_deals(
    spark, busy_warehouse
):
    warehouse = busy_warehouse
    last_deal_id = N_ROWS // 100 - 1
    refresh_counters(warehouse)
    assert (
        read_deal_activities(warehouse, spark.sql("SELECT 20L AS deal_id")).count()
        == 100
    )
    with spoiled(interior_range_files(warehouse, "activities")):
        warehouse.upsert(
            "activities", make_deal_activities(spark, last_deal_id, 1, N_ROWS)
        )
        assert collect_tuples(
            refresh_counters(warehouse), "deal_id", "total_activities"
        ) == [(0, 98), (last_deal_id, 102)]
        assert (
            read_deal_activities(
                warehouse, spark.sql(f"SELECT {last_deal_id}L AS deal_id")
            ).count()
            == 102
        )
    recomputed_df = deal_patterns(warehouse.read("deals"), warehouse.read("activities"))
    assert collect_tuples(
        warehouse.read("deal_patterns"), *recomputed_df.columns
    ) == collect_tuples(recomputed_df)


def test_deal_activity_lookup_handles_reassignment_outlier_ids_and_repartitioning(
    spark, busy_warehouse, monkeypatch
):
    warehouse = busy_warehouse
    added_ids = {3000, -1, 2**63 - 1, -(2**63)}

    def collect_activity_ids() -> list[int]:
        return [
            key
            for (key,) in collect_tuples(
                read_deal_activities(warehouse, spark.sql("SELECT 5L AS deal_id")), "id"
            )
        ]

    assert collect_activity_ids() == list(range(500, 600))
    warehouse.upsert(
        "activities",
        make_deal_activities(spark, 5, *added_ids).union(
            make_deal_activities(spark, 6, 500)
        ),
    )
    warehouse.delete("activities", spark.sql("SELECT 599L AS id"))
    expected = sorted(added_ids.union(range(501, 599)))
    original_layout = warehouse.layout("activities")
    assert collect_activity_ids() == expected
    monkeypatch.setattr(layout, "BYTES_PER_RANGE", 30_000)
    warehouse.compact("activities")
    assert (
        warehouse.layout("activities") != original_layout
        and collect_activity_ids() == expected
    )


@pytest.mark.usefixtures("no_broadcast")
def test_unchanged_ranges_are_read_without_shuffle(spark, warehouse):
    warehouse.compact("deals")
    warehouse.upsert("deals", make_titled_rows(spark, "changed", 1))
    before_first_scan, remaining_plan = get_executed_plan(
        warehouse.read("deals")
    ).split("FileScan", 1)
    assert "Exchange" not in before_first_scan and re.search(
        r"NOT \(id_range#\d+ = 0\)", remaining_plan.partition("\n")[0]
    )


def test_large_initial_write_is_range_partitioned_and_export_lookup_pushes_down_filter(
    spark, warehouse
):
    warehouse.upsert(
        "leads", spark.range(5 * N_ROWS).selectExpr("id", "'new' AS title")
    )
    assert (
        len(files_by_range(warehouse, "leads")) >= 5
        and warehouse.changes("leads", 0).count() == 5 * N_ROWS
    )
    matched_df = warehouse.lookup(
        "deals", make_titled_rows(spark, "", 7, 2**30).select("id")
    )
    assert "Or(And(GreaterThanOrEqual(id," in get_executed_plan(
        matched_df
    ) and collect_tuples(matched_df, "id") == [(7,)]
