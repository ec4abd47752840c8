"""Upserts, deletes and atomic writes on Parquet tables."""

import random
import re
import shutil
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException

from dealwright import Warehouse
from dealwright.operators.merge import compute_merge_changes
from dealwright.schemas import TABLES
from dealwright.sources import buckets
from dealwright.sources import warehouse as warehouse_module
from dealwright.sources.files import scratch_path
from tests.support import at, get_executed_plan, collect_tuples

NOW = at("2025-11-01")
STORED_AT = at("2025-01-01")


@pytest.fixture
def warehouse(spark, make_folder) -> Warehouse:
    managers = [
        {
            "id": 1,
            "name": "A",
            "last_name": "B",
            "active": False,
            "created_at": STORED_AT,
        },
        {"id": 2, "name": "C", "last_name": "D"},
    ]
    return Warehouse(spark, make_folder(managers=managers), as_of=NOW)


def names(spark, *rows: tuple):
    values_sql = ", ".join(
        f"({key}, {'NULL' if name is None else repr(name)})" for key, name in rows
    )
    return spark.sql(f"VALUES {values_sql} AS t(id, name)")


def test_upsert_overwrites_only_supplied_columns(spark, warehouse):
    changes_df = warehouse.upsert("managers", names(spark, (1, None), (3, "E")))
    assert collect_tuples(changes_df, "id", "change_action") == [
        (1, "updated"),
        (3, "inserted"),
    ]
    assert collect_tuples(
        warehouse.read("managers"),
        "id",
        "name",
        "last_name",
        "active",
        "created_at",
        "updated_at",
    ) == [
        (1, None, "B", False, STORED_AT, NOW),
        (2, "C", "D", None, None, None),
        (3, "E", None, True, NOW, NOW),
    ]


def test_update_skips_new_keys_and_insert_skips_existing_keys(spark, warehouse):
    warehouse.update("managers", names(spark, (1, "updated"), (3, "ignored")))
    warehouse.insert("managers", names(spark, (2, "ignored"), (4, "inserted")))
    assert collect_tuples(warehouse.read("managers"), "id", "name") == [
        (1, "updated"),
        (2, "C"),
        (4, "inserted"),
    ]


def test_upsert_rejects_unknown_columns_and_missing_keys(spark, warehouse):
    with pytest.raises(ValueError, match="nickname"):
        warehouse.upsert("managers", spark.sql("SELECT 1 AS id, 'x' AS nickname"))
    with pytest.raises(ValueError, match="missing keys"):
        warehouse.upsert("managers", spark.sql("SELECT 'x' AS name"))


def test_upsert_key_matching_is_null_safe(spark, warehouse):
    for count in (1, 2):
        row_sql = f"SELECT bigint(NULL) AS responsible_id, DATE '2025-01-06' AS week_start, {count} AS calls_count"
        warehouse.upsert("weekly_manager_report", spark.sql(row_sql))
    assert collect_tuples(
        warehouse.read("weekly_manager_report"), "responsible_id", "calls_count"
    ) == [(None, 2)]


def test_failed_write_is_not_visible_to_readers(spark, warehouse):
    rows_before = collect_tuples(warehouse.read("managers"))
    failing_df = spark.range(100, numPartitions=4).selectExpr(
        "id", "if(id = 99, raise_error('lost'), 'x') AS name"
    )
    with pytest.raises(PySparkException):
        warehouse.put("managers", failing_df)
    assert collect_tuples(warehouse.read("managers")) == rows_before
    warehouse.put("managers", names(spark, (5, "later")))
    assert collect_tuples(warehouse.read("managers"), "id") == [(1,), (2,), (5,)]


def test_write_is_rejected_after_concurrent_commit(spark, warehouse, monkeypatch):
    def simulate_concurrent_write():
        Warehouse(spark, warehouse.folder).put(
            "managers", names(spark, (3, "the other job"))
        )
        return NOW

    # now() is called after the table's files are listed and before the rows are written.
    monkeypatch.setattr(warehouse, "now", simulate_concurrent_write)
    with pytest.raises(warehouse_module.ConcurrentWriteError):
        warehouse.replace("managers", warehouse.read("managers"))
    assert collect_tuples(warehouse.read("managers"), "id") == [(1,), (2,), (3,)]


def test_reads_have_snapshot_isolation(spark, warehouse):
    before_df = warehouse.read("managers")
    warehouse.delete("managers", spark.sql("SELECT 1 AS id"))
    warehouse.compact("managers")
    assert collect_tuples(before_df, "id") == [(1,), (2,)]
    assert collect_tuples(warehouse.read("managers"), "id") == [(2,)]


def test_dry_run_does_not_modify_warehouse_folder(spark, warehouse):
    warehouse.put("managers", names(spark, (3, "in place")))
    folder = Path(warehouse.folder.removeprefix("file:"))
    files_before = set(folder.rglob("*"))
    dry_run_warehouse = Warehouse.for_query(spark, warehouse.folder)
    dry_run_warehouse.put("managers", names(spark, (3, "trial")))
    assert collect_tuples(dry_run_warehouse.read("managers"), "id", "name") == [
        (1, "A"),
        (2, "C"),
        (3, "trial"),
    ]
    assert files_before and set(folder.rglob("*")) == files_before


def test_random_upserts_and_deletes_match_dict_model(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 3)
    rng, expected = random.Random(3), {1: "A", 2: "C"}
    for step in range(8):
        rows = {key: f"step {step}" for key in rng.sample(range(6), 2)}
        if step % 3 == 1:
            warehouse.delete("managers", names(spark, *rows.items()).select("id"))
            expected = {key: name for key, name in expected.items() if key not in rows}
        else:
            warehouse.upsert("managers", names(spark, *rows.items()))
            expected |= rows
        assert (
            dict(collect_tuples(warehouse.read("managers"), "id", "name")) == expected
        )
    assert (
        len({Path(file).parent for file in warehouse.read("managers").inputFiles()})
        <= 3
    )


def test_small_batches_do_not_rewrite_a_large_change_set(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_SETS", 3)
    large_changes_df = warehouse.put(
        "managers", spark.range(50_000).selectExpr("id", "'many' AS name")
    )
    for key in range(4):
        warehouse.put("managers", names(spark, (key, "few")), delete_if="id = 0")
    stored_df = warehouse.read("managers")
    assert set(large_changes_df.inputFiles()) < set(stored_df.inputFiles())
    assert collect_tuples(stored_df.groupBy("name").count()) == [
        ("few", 3),
        ("many", 49_996),
    ]


def test_large_changes_are_compacted_into_snapshot(spark, warehouse, monkeypatch):
    monkeypatch.setattr(warehouse_module, "MAX_CHANGE_BYTES", 0)
    warehouse.upsert("managers", names(spark, (3, "E")))
    assert all("snapshot" in file for file in warehouse.read("managers").inputFiles())
    assert collect_tuples(warehouse.read("managers"), "id", "updated_at") == [
        (1, None),
        (2, None),
        (3, NOW),
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_large_snapshot_is_bucketed_and_not_shuffled(
    spark, warehouse, monkeypatch, tmp_path
):
    monkeypatch.setattr(buckets, "MIN_BUCKETED_BYTES", 1)
    monkeypatch.setattr(buckets, "BYTES_PER_BUCKET", 500)
    warehouse.compact("managers")
    # The copy is not registered in the catalog, which simulates opening the table in another session.
    warehouse_copy = Warehouse(
        spark,
        shutil.copytree(
            warehouse.folder.removeprefix("file:"), tmp_path / "it's a copy"
        ),
    )
    batch_df = spark.range(2, 5, numPartitions=2).selectExpr("id", "'new' AS name")
    warehouse_copy.upsert("managers", batch_df)
    stored_df = warehouse_copy.read("managers")
    expected = [(1, "A", "B"), (2, "new", "D"), (3, "new", None), (4, "new", None)]
    assert collect_tuples(stored_df, "id", "name", "last_name") == expected

    for df in (
        stored_df,
        compute_merge_changes(stored_df, batch_df, TABLES["managers"], NOW),
    ):
        plan_above_scan = get_executed_plan(df).partition("Bucketed: true")[0]
        assert re.findall("Exchange|Join", plan_above_scan)[-1] == "Join"

    warehouse_copy.replace("managers", stored_df)
    assert (
        collect_tuples(warehouse_copy.read("managers"), "id", "name", "last_name")
        == expected
    )
    assert "Exchange" not in get_executed_plan(
        warehouse_copy.read("managers").groupBy("id").count()
    )


def test_missing_required_inputs_raise_file_not_found(spark, warehouse, tmp_path):
    assert warehouse.read("deal_patterns").isEmpty()
    with pytest.raises(FileNotFoundError, match="deal_patterns"):
        warehouse.require("deal_patterns")
    with pytest.raises(FileNotFoundError):
        Warehouse.for_query(spark, str(tmp_path / "nowhere"))


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    context = SimpleNamespace(
        master="yarn", applicationId="app", getCheckpointDir=lambda: None
    )
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        scratch_path(SimpleNamespace(conf={}, sparkContext=context), "step")
    configured_session = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared/"}, sparkContext=context
    )
    assert scratch_path(configured_session, "step").startswith(
        "hdfs:///shared/dealwright-app/step-"
    )


def test_opening_table_reads_only_latest_commit_record(spark, warehouse):
    warehouse.put("managers", names(spark, (3, "E")))
    commits_dir = Path(warehouse.folder.removeprefix("file:")) / "managers/_commits"
    latest_commit = (commits_dir / "1").read_text()
    for version in range(2, 3001):
        (commits_dir / str(version)).write_text(
            latest_commit
            if version == 3000
            else "a made-up record that must not be read"
        )
    warehouse.put("managers", names(spark, (4, "F")))
    assert (commits_dir / "3001").exists() and collect_tuples(
        warehouse.read("managers"), "id"
    ) == [(1,), (2,), (3,), (4,)]


def test_compacted_change_sets_are_listed_as_superseded(spark, warehouse):
    (change_dir,) = {
        file.rpartition("/")[0]
        for file in warehouse.put("managers", names(spark, (3, "E"))).inputFiles()
    }
    assert warehouse.superseded("managers") == []
    warehouse.compact("managers")
    assert [Path(path).name for path in warehouse.superseded("managers")] == [
        Path(change_dir).name
    ]


def test_folders_with_legacy_commit_markers_are_still_read(spark, warehouse):
    table_dir = Path(warehouse.folder.removeprefix("file:")) / "managers"
    names(spark, (7, "G")).selectExpr("bigint(id) AS id", "name").write.parquet(
        f"{table_dir}/0000000001-snapshot-0"
    )
    (table_dir / "0000000001-snapshot-0/_COMMITTED").touch()
    warehouse.put("managers", names(spark, (8, "H")))
    assert collect_tuples(warehouse.read("managers"), "id") == [(7,), (8,)]
