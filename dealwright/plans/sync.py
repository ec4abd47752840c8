"""Full and incremental loads of landed pages into the warehouse."""

import logging
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass, field
from datetime import datetime, timedelta

from pyspark.sql import DataFrame

from dealwright.operators.skew import repartition_small_input
from dealwright.plans.dictionaries import refresh_dictionaries
from dealwright.plans.history import extend_history
from dealwright.plans.raw_zone import PageFiles, RawZone
from dealwright.plans.repairs import backfill_from_deliveries
from dealwright.plans.staging import (
    WriteResult,
    count_without_repeats,
    stage_entity,
    upsert_records,
)
from dealwright.plans.stubs import get_parent_tables, write_stubs
from dealwright.plans.sync_log import SyncLog, get_last_completed_starts
from dealwright.schemas import LOADABLE_TABLES, LOADED_ENTITIES
from dealwright.session import background_jobs, map_concurrently
from dealwright.sources.entities import source_entity_name
from dealwright.sources.pages import filter_pages_by_entity, explode_raw_records
from dealwright.sources.warehouse import Warehouse

logger = logging.getLogger(__name__)

FULL = "full"
INCREMENTAL = "incremental"
_DEFAULT_ENTITIES = {
    FULL: LOADED_ENTITIES,
    INCREMENTAL: ("contacts", "deals", "activities"),
}


@dataclass(frozen=True)
class SyncSettings:
    """Configuration for a sync run.

    A full run loads every landed record. An incremental run first backfills incomplete deals, then loads the
    records modified in the last ``hours_back`` hours, skipping companies unless they are listed in ``entities``.
    With ``since_last_run`` it loads records modified since the start of the entity's last completed load, so that
    an outage of any length causes no data loss. Managers have no modification time and are always loaded in full.

    With ``only_new_pages``, both modes skip pages that an earlier load of the entity read from the raw
    zone. ``history`` also adds the loaded deal records to ``deal_history``. Restarting a run with the same
    ``run_key`` skips the entities that it has already completed.
    """

    mode: str = INCREMENTAL
    hours_back: float = 24
    entities: Sequence[str] | None = None
    dictionaries: bool = True
    backfill: bool = True
    run_key: str | None = None
    since_last_run: bool = False
    only_new_pages: bool = False
    history: bool = False

    def __post_init__(self) -> None:
        if self.mode not in _DEFAULT_ENTITIES:
            raise ValueError(
                f"mode must be {FULL!r} or {INCREMENTAL!r}, not {self.mode!r}"
            )
        if self.hours_back is None or self.hours_back <= 0:
            raise ValueError("hours_back must be a positive number")
        if unknown := set(self.entities or ()) - set(LOADABLE_TABLES):
            raise ValueError(
                f"cannot load {sorted(unknown)}; the entities are {LOADABLE_TABLES}"
            )

    @property
    def load_order(self) -> list[str]:
        """The entities to load, parent tables first."""
        requested = self.entities or _DEFAULT_ENTITIES[self.mode]
        return [entity for entity in LOADABLE_TABLES if entity in requested]


@dataclass
class SyncResult:
    """The outcome of a run, by table or step. The DataFrames are scans of the rows written."""

    log: SyncLog
    loaded: dict[str, DataFrame] = field(default_factory=dict)
    stubs: dict[str, DataFrame] = field(default_factory=dict)
    backfilled: DataFrame | None = None
    errors: dict[str, Exception] = field(default_factory=dict)

    def raise_failed_loads(self) -> None:
        """Raise if any entity failed to load. The dictionary refresh and the backfill are best effort."""
        failed = [step for step in self.errors if step in LOADABLE_TABLES]
        if failed:
            raise RuntimeError(f"could not load {', '.join(failed)}") from self.errors[
                failed[0]
            ]


def run_sync(
    warehouse: Warehouse,
    settings: SyncSettings,
    pages: PageFiles | DataFrame | None = None,
) -> SyncResult:
    """Load ``pages`` (by default from :func:`get_stored_pages`) and log each entity in ``sync_log``.

    A plain full load parses the pages directly. Other loads ingest new pages into the raw zone and read records from
    there. The latest record per id in fetch order is kept, including across runs, so loads are idempotent and
    order-independent. A failed step is reported in the result and does not stop the other steps.
    """
    pages = get_stored_pages(warehouse, settings) if pages is None else pages
    result = SyncResult(SyncLog(warehouse, settings.mode, settings.run_key))
    pending = [
        entity
        for entity in settings.load_order
        if entity not in result.log.completed_before
    ]
    cutoffs = _get_cutoffs(
        warehouse, settings, [entity for entity in pending if entity != "managers"]
    )

    def ingest_pages() -> RawZone:
        raw_zone = RawZone(warehouse)
        raw_zone.land(pages)
        return raw_zone

    def stage(entity: str) -> WriteResult:
        if entity not in cutoffs:
            input_pages = (
                pages if isinstance(pages, DataFrame) else pages.read(warehouse.spark)
            )
            entity_pages = repartition_small_input(
                filter_pages_by_entity(input_pages, source_entity_name(entity)),
                "page_id",
            )
            return stage_entity(warehouse, explode_raw_records(entity_pages), entity)
        raw_zone = ingest_future.result()
        checkpoint = result.log.last_deliveries[entity]
        raw_records = raw_zone.records(
            entity, cutoffs[entity], checkpoint if settings.only_new_pages else 0
        )
        write_result = stage_entity(warehouse, raw_records, entity)
        page_metrics = raw_zone.page_counts(entity, checkpoint) | {
            "last_delivery": raw_zone.last_delivery
        }
        return WriteResult(write_result.rows, write_result.counts | page_metrics)

    def backfill() -> None:
        if settings.mode == INCREMENTAL and settings.backfill and "deals" in pending:
            with _isolate_step_failure(result, "backfill"):
                result.backfilled = backfill_from_deliveries(
                    warehouse, ingest_future.result()
                )

    with background_jobs(warehouse.spark) as submit:
        # Parsing is most of the work and touches no entity table, so it runs ahead of the ordered writes.
        if cutoffs:
            ingest_future = submit(ingest_pages)
        staging_futures = {entity: submit(stage, entity) for entity in pending}
        result.log.start(pending)
        if settings.dictionaries:
            with _isolate_step_failure(result, "dictionaries"):
                refresh_dictionaries(warehouse)
        backfill_future, staged = submit(backfill), {}
        for entity, future in staging_futures.items():
            with _isolate_step_failure(result, entity):
                staged[entity] = future.result()

        records = {entity: write_result.rows for entity, write_result in staged.items()}
        # Raw zone pages are already deduplicated, so only directly parsed entities need a recount.
        recount_future = submit(
            count_without_repeats,
            {name: records[name] for name in records if name not in cutoffs},
        )
        for entity in staged:
            with _isolate_step_failure(result, entity):
                if entity == "deals":
                    backfill_future.result()
                counts = staged[entity].counts | _store(
                    result, settings, entity, records
                )
                if entity not in cutoffs:
                    counts["records_processed"] = recount_future.result()[entity]
                result.log.complete(entity, counts)
    return result


def get_stored_pages(warehouse: Warehouse, settings: SyncSettings) -> PageFiles:
    """Return the run's input page files: ``user_pages`` for managers and ``api_pages`` for all other entities."""
    tables = {
        "user_pages" if entity == "managers" else "api_pages"
        for entity in settings.load_order
    }
    return PageFiles(
        [
            location
            for table in sorted(tables)
            for location in warehouse.locations(table)
        ]
    )


def _get_cutoffs(
    warehouse: Warehouse, settings: SyncSettings, entities: list[str]
) -> dict[str, datetime | None]:
    """Return the modification time cutoff for each entity loaded from the raw zone. None means all records."""
    if settings.mode == FULL:
        return dict.fromkeys(entities if settings.only_new_pages else ())
    if not settings.since_last_run:
        return dict.fromkeys(
            entities, warehouse.now() - timedelta(hours=settings.hours_back)
        )
    return dict.fromkeys(entities) | dict(
        get_last_completed_starts(warehouse.read("sync_log"), entities).collect()
    )


def _store(
    result: SyncResult,
    settings: SyncSettings,
    entity: str,
    records: dict[str, DataFrame],
) -> dict[str, int]:
    """Write stubs for the entity's missing parents, then upsert its records. Return the insert and update counts."""
    warehouse = result.log.warehouse

    def write_parent_stubs(table: str) -> DataFrame:
        return write_stubs(
            warehouse,
            table,
            {name: df for name, df in records.items() if name != table},
        )

    # Stubs are written once per parent table, for all entities. The parent's own load has finished by then, so the
    # stubs also keep foreign keys valid if that load failed.
    pending_parents = [
        table for table in get_parent_tables(entity) if table not in result.stubs
    ]
    result.stubs |= map_concurrently(
        warehouse.spark, write_parent_stubs, pending_parents
    )
    if entity == "deals" and settings.history:
        extend_history(warehouse, records[entity])
    write_result = upsert_records(warehouse, entity, records[entity])
    result.loaded[entity] = write_result.rows
    return write_result.counts


@contextmanager
def _isolate_step_failure(result: SyncResult, step: str) -> Iterator[None]:
    try:
        yield
    except Exception as error:
        logger.exception("step %s failed; the run goes on", step)
        result.errors[step] = error
        if step in result.log.entries:
            result.log.fail(step, error)
