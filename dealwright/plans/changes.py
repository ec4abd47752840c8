"""Detect source changes and incrementally refresh the affected metrics."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.metrics.upkeep import COUNTERS, refresh_counters
from dealwright.plans.raw_zone import PageFiles
from dealwright.plans.sync import SyncResult, SyncSettings, run_sync
from dealwright.plans.sync_log import get_last_completed_starts
from dealwright.schemas import LOADED_ENTITIES
from dealwright.sources.entities import modified_after
from dealwright.sources.pages import (
    LIST_ENTITIES,
    records_with_id,
    filter_pages_by_entity,
)
from dealwright.sources.upkeep import read_checkpoint
from dealwright.sources.warehouse import Warehouse


def get_recent_changes(
    pages_df: DataFrame, as_of: datetime, hours_back: float
) -> DataFrame:
    """Return the loaded entities' records that have an id and were modified after ``as_of`` minus ``hours_back``."""
    recent_df = records_with_id(
        filter_pages_by_entity(pages_df, *LOADED_ENTITIES)
    ).filter(modified_after(as_of - timedelta(hours=hours_back)))
    return recent_df.select(
        "page_id", "record_position", "entity", "id", "modified_utc"
    ).distinct()


def get_changes_after_cutoffs(pages_df: DataFrame, sync_log_df: DataFrame) -> DataFrame:
    """Aggregate, by entity and id, the records modified after the start of the entity's last completed load.

    An entity that was never loaded has no cutoff, so all its records are included.
    """
    cutoffs_df = get_last_completed_starts(sync_log_df, LIST_ENTITIES)
    return (
        records_with_id(filter_pages_by_entity(pages_df, *LIST_ENTITIES))
        .select("entity", "id", "modified_utc", "page_id", "record_position")
        # Safe to broadcast: there is at most one cutoff per list entity.
        .join(F.broadcast(cutoffs_df), "entity", "left")
        .filter("cutoff IS NULL OR modified_utc > cutoff")
        .groupBy("entity", "id")
        .agg(
            F.expr("count(DISTINCT page_id, record_position) AS records"),
            F.expr("max(modified_utc) AS modified_utc"),
            F.expr("max(cutoff) AS cutoff"),
        )
    )


def sync_and_refresh(
    warehouse: Warehouse,
    settings: SyncSettings,
    pages: PageFiles | DataFrame | None = None,
) -> tuple[SyncResult, DataFrame]:
    """Run a sync, then recompute metrics for the deals affected by it or by any job since the last refresh.

    Returns the sync result and the metric rows written. The first run starts by computing baseline metrics for the
    stored deals. Metrics are skipped until both the deals and activities tables exist.
    """

    def has_metric_inputs() -> bool:
        return warehouse.exists("deals") and warehouse.exists("activities")

    if has_metric_inputs() and not read_checkpoint(warehouse, COUNTERS.name):
        refresh_counters(warehouse)
    result = run_sync(warehouse, settings, pages)
    return result, (
        refresh_counters(warehouse)
        if has_metric_inputs()
        else warehouse.read("deal_patterns").limit(0)
    )
