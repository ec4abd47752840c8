"""Tests for large change sets, with size thresholds lowered so that any change counts as large."""

import re

import pytest

from dealwright import Warehouse
from dealwright.operators import id_sets
from dealwright.sources import layout
from dealwright.sources import warehouse as warehouse_module
from tests.support import at, get_executed_plan, collect_tuples

IDS = [-(2**63), -65, -64, -1, *range(200), 2**40, 2**63 - 1]

pytestmark = pytest.mark.usefixtures("no_broadcast")


@pytest.fixture
def warehouse(spark, make_folder, monkeypatch) -> Warehouse:
    monkeypatch.setattr(warehouse_module, "MIN_PACKED_BYTES", 1)
    return Warehouse(
        spark,
        make_folder(deals=[{"id": n, "title": "stored"} for n in IDS]),
        as_of=at("2025-11-01"),
    )


def make_titled_rows(spark, title: str, ids):
    return spark.sql(
        f"SELECT explode(array({', '.join(f'{key}L' for key in ids)})) AS id, '{title}' AS title"
    )


@pytest.mark.parametrize("max_words", [id_sets.MAX_WORDS, 1])
def test_last_write_wins_with_packed_and_unpacked_ids(
    spark, warehouse, monkeypatch, max_words
):
    monkeypatch.setattr(id_sets, "MAX_WORDS", max_words)
    warehouse.upsert("deals", make_titled_rows(spark, "upserted", [*IDS[::2], 500]))
    warehouse.delete("deals", make_titled_rows(spark, "", IDS[::3]).select("id"))
    warehouse.update("deals", make_titled_rows(spark, "updated", IDS[::5]))
    warehouse.insert("deals", make_titled_rows(spark, "inserted", IDS[::7]))

    titles = dict.fromkeys(IDS, "stored") | dict.fromkeys([*IDS[::2], 500], "upserted")
    titles = {
        key: "updated" if key in IDS[::5] else title
        for key, title in titles.items()
        if key not in IDS[::3]
    }
    expected = sorted((dict.fromkeys(IDS[::7], "inserted") | titles).items())
    assert collect_tuples(warehouse.read("deals"), "id", "title") == expected
    matched_df = warehouse.lookup(
        "deals", make_titled_rows(spark, "", IDS[::4]).select("id")
    )
    assert collect_tuples(matched_df, "id", "title") == [
        row for row in expected if row[0] in IDS[::4]
    ]
    warehouse.compact("deals")
    assert collect_tuples(warehouse.read("deals"), "id", "title") == expected


def test_read_shuffles_only_changed_ids(spark, warehouse):
    warehouse.put("deals", make_titled_rows(spark, "first", IDS[::2]))
    warehouse.put("deals", make_titled_rows(spark, "second", IDS[::3]))
    shuffles = re.findall(
        r"Exchange hashpartitioning.*", get_executed_plan(warehouse.read("deals"))
    )
    assert shuffles and all("_word#" in shuffle for shuffle in shuffles)


def test_update_filters_unmatched_rows_before_any_shuffle(
    spark, warehouse, written_plans
):
    warehouse.update("deals", make_titled_rows(spark, "updated", IDS[::5]))
    plan_above_scan, _ = written_plans[-1].split("FileScan")
    assert (
        re.findall("Exchange|BroadcastHashJoin", plan_above_scan)[-1]
        == "BroadcastHashJoin"
    )


@pytest.mark.parametrize("scattered", [False, True])
def test_compaction_shuffles_only_unclustered_rows(
    spark, warehouse, monkeypatch, written_plans, scattered
):
    warehouse.replace(
        "deals", spark.range(0, 40_000, 1, 4).selectExpr("id", "'stored' AS title")
    )
    changes_df = spark.range(0, 40_000, 8, 4).selectExpr("id", "'changed' AS title")
    warehouse.put("deals", changes_df.repartition(4, "id") if scattered else changes_df)
    monkeypatch.setattr(layout, "MIN_RANGED_BYTES", 1)
    monkeypatch.setattr(layout, "BYTES_PER_RANGE", 60_000)
    warehouse.compact("deals")
    assert warehouse.layout("deals").is_ranged
    assert written_plans[-1].count("Exchange hashpartitioning(id") == scattered
    expected = [(n, "stored" if n % 8 else "changed") for n in range(40_000)]
    assert collect_tuples(warehouse.read("deals"), "id", "title") == expected
