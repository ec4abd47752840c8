"""Streaming jobs for API pages in the landing zone."""

from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealwright.functions.times import hour_start
from dealwright.operators.evaluation import cached
from dealwright.plans.staging import stage_entity, upsert_records
from dealwright.plans.stubs import get_parent_tables, write_stubs
from dealwright.schemas import LOADED_ENTITIES, TABLES
from dealwright.session import map_concurrently
from dealwright.sources.pages import (
    RAW_RECORDS_SQL,
    records_with_id,
    parse_page_bodies,
    filter_pages_by_entity,
    explode_raw_records,
)
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming.deduplication import first_sightings, deduplicate_within_ttl
from dealwright.streaming.runner import (
    StreamSettings,
    for_each_batch,
    start_upsert_stream,
)

# Polls use a one-day lookback, so nearly all duplicates of a version arrive within this time of its first occurrence.
DEDUPLICATION_TTL = "30 hours"

_CHANGE_FEED_TABLE = TABLES["record_versions"]


def upsert_pages(
    pages: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the entity tables: stage each batch, write its parent stubs, then upsert its records.

    Rows track the fetch they came from, so a late page never overwrites newer data and the final tables
    match the result of a full load. Any error fails the batch, which is then retried.
    """

    def load_batch(batch: DataFrame) -> None:
        spark = warehouse.spark
        with cached(batch):
            staged = map_concurrently(
                spark,
                partial(stage_entity, warehouse, explode_raw_records(batch)),
                LOADED_ENTITIES,
            )
        records = {
            entity: result.rows
            for entity, result in staged.items()
            if result.counts["records_processed"] or not warehouse.exists(entity)
        }
        parent_tables = {
            table for entity in records for table in get_parent_tables(entity)
        }
        map_concurrently(
            spark, lambda table: write_stubs(warehouse, table, records), parent_tables
        )
        map_concurrently(
            spark,
            lambda entity: upsert_records(warehouse, entity, records[entity]),
            records,
        )

    return for_each_batch(
        filter_pages_by_entity(pages, *LOADED_ENTITIES), load_batch, settings
    )


def append_new_versions(
    pages: DataFrame,
    warehouse: Warehouse,
    settings: StreamSettings,
    memory: str = DEDUPLICATION_TTL,
) -> StreamingQuery:
    """Deduplicate overlapping polls into the ``record_versions`` change feed, with one row per record version.

    A version is identified by entity, ID and modification timestamp. Deduplication has two stages. Streaming state
    drops duplicates within the ``memory`` TTL, which covers most of them. The remaining rows are checked against the
    feed itself, pruned to the batch's ID ranges; this handles replayed batches and versions redelivered years later.
    """

    def append_batch(batch: DataFrame) -> None:
        with cached(batch):
            if not batch.isEmpty():
                warehouse.insert(_CHANGE_FEED_TABLE.name, batch)

    versions = records_with_id(filter_pages_by_entity(pages, *LOADED_ENTITIES)).select(
        *_CHANGE_FEED_TABLE.columns
    )
    return for_each_batch(
        deduplicate_within_ttl(versions, _CHANGE_FEED_TABLE.key, memory),
        append_batch,
        settings,
    )


def read_change_feed(warehouse: Warehouse) -> DataFrame:
    """Read the versions committed by :func:`append_new_versions`, including their record payloads."""
    return warehouse.read(_CHANGE_FEED_TABLE.name)


def monitor_loads(
    pages: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``load_monitor``: page, failure and record counts per entity and fetch hour."""
    record_count_expr = (
        f"coalesce(array_size(array_compact({RAW_RECORDS_SQL})), 0) AS records"
    )
    totals = (
        parse_page_bodies(pages)
        .selectExpr("page_id", "entity", "fetched_at", "failed", record_count_expr)
        .transform(first_sightings, ["page_id"])
        .groupBy("entity", hour_start("fetched_at").alias("hour_start"))
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count_if(failed) AS failed_pages"),
            F.expr("sum(records) AS records"),
            F.expr("max(fetched_at) AS last_fetched_at"),
        )
    )
    return start_upsert_stream(totals, warehouse, "load_monitor", settings)
