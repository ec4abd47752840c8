"""Partition pruning for reading the activities of a few deals without a full table scan.

A large activities table is range-partitioned by activity id, and most deals span only a few partitions. The
``owner_ranges`` table indexes the ranges in which each deal has had an activity. It holds one row per deal and range
regardless of activity count, so a catch-all deal does not become a hot key. The table is append-only: a stale row
causes an unnecessary read but never changes a result.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.codes import OWNER_DEAL
from dealwright.metrics.patterns import filter_activities_by_deals, deal_activities
from dealwright.sources.layout import Layout
from dealwright.sources.upkeep import Derivation, catching_up
from dealwright.sources.warehouse import Warehouse

OWNER_COLUMNS = ("owner_type_id", "owner_id")
OWNER_RANGES = Derivation("owner_ranges", "owner_ranges", {"activities": OWNER_COLUMNS})


def read_deal_activities(warehouse: Warehouse, deal_ids: DataFrame) -> DataFrame:
    """Read the stored activities of the distinct deals in the ``deal_id`` column.

    If activities are range-partitioned, ``owner_ranges`` is refreshed incrementally and only these deals' ranges are
    read. The first call, and the first after the range width changes, scans all activity ids and owners once.
    """
    layout = warehouse.layout("activities")
    if not layout.is_ranged:
        return filter_activities_by_deals(warehouse.require("activities"), deal_ids)
    _catch_up(warehouse, layout.range_bits)
    ranges = warehouse.lookup(OWNER_RANGES.table, deal_ids.select("deal_id"))
    return filter_activities_by_deals(read_ranges(warehouse, ranges, layout), deal_ids)


def read_ranges(warehouse: Warehouse, ranges: DataFrame, layout: Layout) -> DataFrame:
    """Read a superset of the activities in the range partitions starting at each ``first_id``."""
    boundary_ids = ranges.selectExpr(
        f"stack(2, first_id, first_id + {2**layout.range_bits - 1}L) AS id"
    )
    pruned = warehouse.read_around("activities", boundary_ids)
    # Fall back to a full scan if a concurrent compaction changed the ranges, as the boundary ids may not cover them.
    return (
        pruned
        if warehouse.layout("activities") == layout
        else warehouse.require("activities")
    )


def range_start(range_bits: int) -> Column:
    """Return the ``first_id`` of the range containing ``id``."""
    return F.shiftleft(F.shiftright("id", range_bits), range_bits).alias("first_id")


def get_changed_owners(changes: DataFrame) -> DataFrame:
    """Return ``(id, deal_id)`` for both the current and the previous owning deal of each changed activity."""
    owners = ", ".join(
        f"if({prefix}owner_type_id = {OWNER_DEAL}, {prefix}owner_id, NULL)"
        for prefix in ("", "previous_")
    )
    return changes.selectExpr("id", f"stack(2, {owners}) AS deal_id").filter(
        "deal_id IS NOT NULL"
    )


def _catch_up(warehouse: Warehouse, range_bits: int) -> None:
    def compute_ranges(activities: DataFrame) -> DataFrame:
        return (
            deal_activities(activities)
            .select("deal_id", range_start(range_bits))
            .distinct()
        )

    with catching_up(warehouse, OWNER_RANGES, str(range_bits)) as changes:
        if changes is None:
            warehouse.replace(
                OWNER_RANGES.table,
                compute_ranges(OWNER_RANGES.read(warehouse, "activities")),
            )
        elif changes:
            warehouse.insert(OWNER_RANGES.table, compute_ranges(changes["activities"]))
