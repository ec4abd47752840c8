"""Staging: parse an entity's pages once and quarantine rows that cannot be loaded."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F

from dealwright.operators.evaluation import observe_metrics
from dealwright.operators.merge import union_all
from dealwright.schemas import LOADED_ENTITIES, TABLES
from dealwright.session import map_concurrently
from dealwright.sources.entities import (
    get_latest_records,
    source_entity_name,
    parse_entity_pages,
    parse_entity_records,
)
from dealwright.sources.files import materialize, write_and_read
from dealwright.sources.pages import filter_pages_by_entity
from dealwright.sources.warehouse import Warehouse

ACCEPTED = "accepted"
KEYLESS = "keyless"
FAILED_PAGE = "failed_page"
VERDICT_SQL = f"CASE WHEN failed THEN '{FAILED_PAGE}' WHEN id IS NULL THEN '{KEYLESS}' ELSE '{ACCEPTED}' END AS verdict"

REJECTS = "rejected"


@dataclass(frozen=True)
class WriteResult:
    """A scan of the rows written by a step, and the ``sync_log`` counters observed during the write."""

    rows: DataFrame
    counts: dict[str, int]


def stage_entity(warehouse: Warehouse, texts: DataFrame, entity: str) -> WriteResult:
    """Parse the entity's :func:`explode_raw_records` rows into ``staged/<entity>/`` and return the accepted ones.

    A single shuffle-free pass writes one partition per ``verdict``: accepted records, keyless records, and
    failed pages with their bodies. Downstream steps then read only the columns they need instead of reparsing
    JSON. Duplicate pages are staged and counted twice, which does not affect the latest record per id. Their rejects
    are deduplicated before being counted and quarantined in ``rejected/<entity>/``.
    """
    entries, observation = observe_metrics(
        parse_entity_records(
            filter_pages_by_entity(texts, source_entity_name(entity)), entity
        )
        .filter("failed OR raw_data IS NOT NULL")
        .selectExpr("* EXCEPT (modified, modified_utc)", VERDICT_SQL),
        accepted=f"count_if(verdict = '{ACCEPTED}')",
        rejected=f"count_if(verdict != '{ACCEPTED}')",
    )
    staged = write_and_read(entries, warehouse.new_path(f"staged/{entity}"), "verdict")
    counts = {
        "records_processed": observation.get["accepted"],
        "records_failed": 0,
        "pages_failed": 0,
    }
    if observation.get["rejected"]:
        rejects, observation = observe_metrics(
            staged.filter(f"verdict != '{ACCEPTED}'").distinct(),
            records_failed=f"count_if(verdict = '{KEYLESS}')",
            pages_failed=f"count_if(verdict = '{FAILED_PAGE}')",
        )
        rejects.write.partitionBy("verdict").parquet(
            warehouse.new_path(f"{REJECTS}/{entity}")
        )
        counts |= observation.get
    return WriteResult(staged.filter(f"verdict = '{ACCEPTED}'"), counts)


def count_without_repeats(records: Mapping[str, DataFrame]) -> dict[str, int]:
    """Count staged records per entity, counting duplicate pages only once.

    Observed metrics do not support distinct aggregates, so this runs one query over two narrow columns of all entities.
    """
    if not records:
        return {}
    positions = (
        df.selectExpr(f"'{name}' AS entity", "page_id", "record_position")
        for name, df in records.items()
    )
    return dict.fromkeys(records, 0) | dict(
        union_all(positions).distinct().groupBy("entity").count().collect()
    )


def upsert_records(
    warehouse: Warehouse, entity: str, records: DataFrame
) -> WriteResult:
    """Upsert the latest accepted record per id, unless a later fetch already wrote or deleted the row."""
    latest_records = get_latest_records(records, entity)
    observation = Observation()
    if entity == "deals" and warehouse.exists("deleted_deals"):
        tombstones = warehouse.read("deleted_deals").toDF("deleted_id", "deleted_by")
        latest_records = latest_records.join(
            tombstones,
            F.expr("id = deleted_id AND fetch_order < deleted_by"),
            "left_anti",
        )
    written = warehouse.upsert(
        entity, latest_records, version="fetch_order", counts=observation
    )
    return WriteResult(
        written,
        {f"records_{action}": count for action, count in observation.get.items()},
    )


def parse_landed_foreign_keys(pages: DataFrame) -> dict[str, DataFrame]:
    """Parse and materialize only the ids and foreign keys of each entity's keyed records."""

    def parse_keys(entity: str) -> DataFrame:
        fk_columns = list(TABLES[entity].parents)
        entries = parse_entity_pages(
            filter_pages_by_entity(pages, entity), entity, fk_columns
        ).filter("id IS NOT NULL")
        return materialize(
            entries.select("page_id", "record_position", "id", *fk_columns).distinct()
        )

    return map_concurrently(pages.sparkSession, parse_keys, LOADED_ENTITIES)
