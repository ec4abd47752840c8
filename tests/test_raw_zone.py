"""Tests that incremental load cost scales with new pages only. Pages, corruption and crashes are simulated."""

import json
from datetime import timedelta
from pathlib import Path

import pytest

from dealwright import Warehouse
from dealwright.cli import main
from dealwright.operators import skew
from dealwright.plans.queries import scheduled_sync
from dealwright.plans.raw_zone import PageFiles, RawZone
from dealwright.plans.sync import FULL, SyncSettings, run_sync
from tests.support import (
    CrashingWarehouse,
    at,
    make_page,
    spoiled,
    collect_tuples,
    write_rows,
)

NOW = at("2025-11-01")
DEALS_ONLY_SETTINGS = SyncSettings(entities=["deals"], dictionaries=False)


def make_deals_page(page_id: int, fetched_at: str, *records: tuple) -> dict:
    """Build a deals page from ``(ID, TITLE[, DATE_MODIFY])`` tuples. ``DATE_MODIFY`` defaults to ``fetched_at``."""
    deals = [
        {"DATE_MODIFY": fetched_at, **dict(zip(("ID", "TITLE", "DATE_MODIFY"), record))}
        for record in records
    ]
    return make_page(page_id, "deals", deals, fetched_at=at(fetched_at))


@pytest.fixture
def land(tmp_path):
    """Return a function that writes the given pages as one new ``api_pages`` file in the test's directory."""
    landing_dir = tmp_path / "api_pages.parquet"
    landing_dir.mkdir()
    write_rows(tmp_path / "dictionary_pages.parquet", "dictionary_pages", [])
    return lambda *pages: write_rows(
        landing_dir / f"poll {len(list(landing_dir.iterdir()))}.parquet",
        "api_pages",
        list(pages),
    )


def data_files(folder: Path, *subdirs: str) -> list[Path]:
    return [file for subdir in subdirs for file in (folder / subdir).rglob("*.parquet")]


def test_single_entity_pages_are_partitioned_across_all_cores(
    spark, tmp_path, land, monkeypatch
):
    monkeypatch.setattr(skew, "_SMALLEST_SHARE_BYTES", 1)
    land(
        *[
            make_deals_page(page_id, "2025-10-31", (page_id, "new"))
            for page_id in range(1, 41)
        ]
    )
    warehouse = Warehouse(spark, str(tmp_path), as_of=NOW)
    raw_zone = RawZone(warehouse)
    raw_zone.land(PageFiles(warehouse.locations("api_pages")))
    files = [file for file in data_files(tmp_path, "landed") if "records" in file.parts]
    assert (len(files), raw_zone.records("deals").count()) == (
        spark.sparkContext.defaultParallelism,
        40,
    )


@pytest.mark.parametrize("n_earlier", [1, 10])
def test_incremental_sync_does_not_read_historical_files(
    spark, tmp_path, land, n_earlier
):
    warehouse = Warehouse(spark, str(tmp_path), as_of=NOW)
    for day in range(1, n_earlier + 1):
        land(make_deals_page(day, f"2025-10-{day:02d}", (1, "old"), (None, "keyless")))
        RawZone(warehouse).land(PageFiles(warehouse.locations("api_pages")))
    land(
        make_page(
            20,
            "deal_detail",
            {"ID": 2, "TYPE_ID": "LOOKED UP"},
            fetched_at=at("2025-10-20"),
        )
    )
    assert not run_sync(warehouse, DEALS_ONLY_SETTINGS).errors
    warehouse.insert("deals", spark.sql("SELECT 2 AS id"))

    with spoiled(data_files(tmp_path, "api_pages.parquet", "landed")):
        land(
            make_deals_page(
                31, "2025-10-31 12:00", (1, "new"), (3, "stale", "2025-10-01")
            )
        )
        result = run_sync(warehouse, DEALS_ONLY_SETTINGS)
    assert not result.errors
    assert collect_tuples(warehouse.read("deals"), "id", "title", "type_id") == [
        (1, "new", None),
        (2, None, "LOOKED UP"),
    ]
    counters = (
        "pages_read",
        "records_processed",
        "records_failed",
        "records_inserted",
        "last_delivery",
    )
    assert [result.log.entries["deals"][name] for name in counters] == [
        1,
        1,
        0,
        1,
        n_earlier + 2,
    ]


def test_time_window_read_prunes_entity_and_date_partitions(spark, tmp_path, land):
    old_records = [(n, "old", f"{2000 + n}-01-01") for n in range(1, 20)]
    recent_records = [
        (20, "undated", None),
        (21, "day before", "2025-10-30"),
        (22, "today"),
        (23, "future", "2099-01-01"),
    ]
    land(
        make_deals_page(1, "2025-10-31 12:00", *old_records, *recent_records),
        make_page(2, "contacts", [{"ID": 1, "DATE_MODIFY": "2025-11-01"}]),
    )
    raw_zone = RawZone(Warehouse(spark, str(tmp_path), as_of=NOW))
    raw_zone.land(PageFiles([f"{tmp_path}/api_pages.parquet"]))
    files = data_files(tmp_path, "landed")
    required_files = [
        f
        for f in files
        if "entity=deals" in f.parts and f.parent.name >= "modified_by=2025-10-31"
    ]
    assert (
        len(required_files) == 2
        and len(files) < 8
        and raw_zone.records("deals").count() == 23
    )
    with spoiled(set(files) - set(required_files)):
        records = raw_zone.records("deals", at("2025-10-31")).collect()
    assert sorted(json.loads(record.raw_data)["ID"] for record in records) == [22, 23]


def test_scheduled_sync_processes_pages_and_rejects_once_and_ignores_stale_updates(
    spark, tmp_path, land
):
    def run_scheduled_sync(hour: int) -> tuple:
        counts_df = scheduled_sync(
            spark,
            str(tmp_path),
            str(tmp_path),
            at("2025-10-31") + timedelta(hours=hour),
        )
        return collect_tuples(counts_df.filter("table_name = 'deals'"))[0][2:]

    first_page = make_deals_page(
        5, "2025-10-31 05:00", (1, "newest"), (None, "keyless")
    )
    land(first_page, first_page, make_page(6, "deals", body="<html>"))
    assert run_scheduled_sync(6) == (2, 1, 1, 1, 1, 0, 1)
    land(
        first_page,
        make_deals_page(4, "2025-10-31 04:00", (1, "overtaken"), (2, "late")),
    )
    assert run_scheduled_sync(6) == (2, 1, 1, 1, 1, 0, 1)
    assert run_scheduled_sync(12) == (1, 0, 2, 0, 1, 0, 2)
    land(first_page)
    assert run_scheduled_sync(24 * 30) == (0, 0, 0, 0, 0, 0, 2)

    warehouse = Warehouse(spark, str(tmp_path))
    assert collect_tuples(warehouse.read("deals"), "id", "title") == [
        (1, "newest"),
        (2, "late"),
    ]
    verdict_files = [
        str(file) for file in data_files(tmp_path, "landed") if "verdict=" in str(file)
    ]
    assert (
        spark.read.parquet(
            *[file for file in verdict_files if "verdict=accepted" not in file]
        ).count()
        == 2
    )
    assert not (tmp_path / "rejected").exists()

    run_sync(warehouse, SyncSettings(FULL, entities=["deals"], dictionaries=False))
    assert (
        main(["rejects", "--folder", str(tmp_path), "--save", f"{tmp_path}/listed"])
        == 0
    )
    rejects_df = spark.read.parquet(f"{tmp_path}/listed")
    assert collect_tuples(rejects_df, "page_id", "verdict") == [
        (5, "keyless"),
        (6, "failed_page"),
    ]


def test_sync_recovers_from_crash_after_each_step_without_loss_or_duplicates(
    spark, tmp_path, land
):
    settings = SyncSettings(entities=["deals"], dictionaries=False, only_new_pages=True)
    land(make_deals_page(1, "2025-10-31 05:00", (1, "first"), (None, "keyless")))
    for table in ("deliveries", "landed_files", "managers"):
        crashing_warehouse = CrashingWarehouse(spark, str(tmp_path), as_of=NOW)
        crashing_warehouse.table = table
        with pytest.raises(KeyboardInterrupt):
            run_sync(crashing_warehouse, settings)
    land(make_deals_page(2, "2025-10-31 06:00", (2, "second")))
    warehouse = Warehouse(spark, str(tmp_path), as_of=NOW)
    log_entry = run_sync(warehouse, settings).log.entries["deals"]
    assert (
        log_entry["pages_read"],
        log_entry["records_processed"],
        log_entry["records_failed"],
    ) == (2, 2, 1)
    assert collect_tuples(warehouse.read("deals"), "title") == [("first",), ("second",)]


def test_full_sync_of_new_pages_loads_records_skipped_by_incremental_sync(
    spark, tmp_path, land
):
    land(
        make_deals_page(1, "2025-10-31 05:00", (1, "recent"), (2, "old", "2020-01-01"))
    )
    warehouse = Warehouse(spark, str(tmp_path), as_of=NOW)
    full_settings = SyncSettings(
        FULL, entities=["deals"], dictionaries=False, only_new_pages=True
    )
    loaded_ids = [
        collect_tuples(run_sync(warehouse, settings).loaded["deals"], "id")
        for settings in (DEALS_ONLY_SETTINGS, full_settings, full_settings)
    ]
    assert loaded_ids == [[(1,)], [(1,), (2,)], []]


def test_sync_reads_pages_from_partitioned_jsonl(spark, tmp_path):
    partition_dir = tmp_path / "inbox/entity=deals"
    partition_dir.mkdir(parents=True)
    warehouse = Warehouse(spark, str(tmp_path), as_of=NOW)
    for page_id in (1, 2):
        page = {
            **make_deals_page(page_id, "2025-10-31 05:00", (page_id, "landed")),
            "fetched_at": "2025-10-31T05:00:00",
        }
        del page["entity"]
        with spoiled(list(partition_dir.iterdir())):
            (partition_dir / f"{page_id}.jsonl").write_text(json.dumps(page))
            assert not run_sync(
                warehouse,
                DEALS_ONLY_SETTINGS,
                PageFiles([str(partition_dir.parent)], "json"),
            ).errors
    assert collect_tuples(warehouse.read("deals"), "id") == [(1,), (2,)]
