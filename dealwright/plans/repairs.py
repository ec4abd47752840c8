"""Jobs that repair stored rows from single-record lookups or from their stored source records."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.operators.merge import latest_per_key
from dealwright.plans.raw_zone import RawZone
from dealwright.plans.stubs import is_stub, write_stubs
from dealwright.schemas import UPDATE_TIMESTAMP_COLUMN
from dealwright.sources.entities import (
    PROMOTED_COLUMNS,
    get_latest_records,
    reparse_raw_data,
    parse_entity_pages,
    parse_entity_records,
)
from dealwright.sources.files import materialize
from dealwright.sources.pages import (
    COMPANY_LOOKUP,
    DEAL_LOOKUP,
    parse_page_bodies,
    filter_pages_by_entity,
    explode_raw_records,
)
from dealwright.sources.upkeep import read_checkpoint, write_checkpoint
from dealwright.sources.warehouse import Warehouse

_DELETED_ERROR = "NOT_FOUND"


def find_incomplete_deals(deals: DataFrame) -> DataFrame:
    """Return deals that need a lookup because their type or category is missing."""
    return deals.filter("type_id IS NULL OR category_id IS NULL").select(
        "id", "type_id", "category_id"
    )


def backfill_deals(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Overwrite the type and category of incomplete deals from their latest lookup. Return the rows written."""
    return _patch_incomplete_deals(
        warehouse,
        _get_latest_lookups(
            explode_raw_records(filter_pages_by_entity(pages, DEAL_LOOKUP))
        ),
    )


def backfill_from_deliveries(warehouse: Warehouse, raw_zone: RawZone) -> DataFrame:
    """Like :func:`backfill_deals`, using all raw zone lookups. Lookups are persisted so only new ones are parsed."""
    checkpoint = read_checkpoint(warehouse, "deal_lookups") or 0
    if raw_zone.page_counts(DEAL_LOOKUP, checkpoint)["pages_read"]:
        warehouse.upsert(
            "deal_lookups",
            _get_latest_lookups(raw_zone.records(DEAL_LOOKUP, after=checkpoint)),
            "fetch_order",
        )
        write_checkpoint(warehouse, "deal_lookups", raw_zone.last_delivery)
    return _patch_incomplete_deals(warehouse, warehouse.read("deal_lookups"))


def _get_latest_lookups(raw_records: DataFrame) -> DataFrame:
    columns = ["type_id", "category_id"]
    lookups = parse_entity_records(raw_records, "deals", columns).filter(
        "id IS NOT NULL"
    )
    return latest_per_key(
        lookups.select("id", *columns, "fetch_order"), ["id"], "fetch_order"
    )


def _patch_incomplete_deals(warehouse: Warehouse, lookups: DataFrame) -> DataFrame:
    incomplete_ids = find_incomplete_deals(warehouse.read("deals")).select("id")
    return warehouse.update(
        "deals", materialize(lookups.join(incomplete_ids, "id").drop("fetch_order"))
    )


def resolve_stub_companies(warehouse: Warehouse, pages: DataFrame) -> DataFrame:
    """Replace stub companies with matching records from list or lookup pages. Return the rows written."""
    stub_ids = warehouse.require("companies").filter(is_stub("companies")).select("id")
    latest_records = get_latest_records(
        parse_entity_pages(
            filter_pages_by_entity(pages, "companies", COMPANY_LOOKUP), "companies"
        ),
        "companies",
    )
    resolved = materialize(latest_records.join(stub_ids, "id"))
    write_stubs(warehouse, "managers", {"companies": resolved})
    return warehouse.update("companies", resolved)


def find_deleted_deal_ids(pages: DataFrame) -> DataFrame:
    """Return ids whose latest lookup was "not found", with its ``fetch_order``. No other error proves a deletion."""
    responses = parse_page_bodies(
        filter_pages_by_entity(pages, DEAL_LOOKUP)
    ).selectExpr(
        "try_cast(entity_filter AS bigint) AS id",
        "entity_filter",
        "fetched_at",
        "page_id",
        "error",
    )
    return (
        responses.filter("entity_filter = string(id)")
        .groupBy("id")
        .agg(F.expr("max(struct(fetched_at, page_id, error)) AS last"))
        .filter(f"last.error = '{_DELETED_ERROR}'")
        .selectExpr(
            "id",
            "struct(last.fetched_at, last.page_id, 0 AS record_position) AS fetch_order",
        )
    )


def delete_deals(warehouse: Warehouse, ids: DataFrame) -> None:
    """Delete deals and their metric rows, keeping their activities.

    ``ids`` come from :func:`find_deleted_deal_ids` and are stored as tombstones so that older pages cannot reinsert
    a deal. Metrics are deleted before deals so that an interruption leaves no orphaned metric rows.
    """
    ids = warehouse.put("deleted_deals", ids).select("id")
    for table in ("deal_patterns", "basic_deal_patterns"):
        if warehouse.exists(table):
            warehouse.delete(table, ids.selectExpr("id AS deal_id"))
    warehouse.delete("deals", ids)


def promote_deal_fields(warehouse: Warehouse) -> None:
    """Backfill columns missing from an export using each deal's ``raw_data``. Later loads keep them up to date.

    Every row changes, so the table is rewritten without a join.
    """
    promoted = reparse_raw_data(warehouse.require("deals"), "deals", PROMOTED_COLUMNS)
    warehouse.replace("deals", promoted.drop(UPDATE_TIMESTAMP_COLUMN))
