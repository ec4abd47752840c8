"""Audits of paginated extractions, so that a partial extraction is never reported as complete."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import COMPLETED, FAILED, PAGE_SIZE
from dealwright.operators.merge import union_all
from dealwright.sources.files import materialize
from dealwright.sources.pages import (
    LIST_ENTITIES,
    parse_page_bodies,
    parse_page_records,
    filter_pages_by_entity,
)

_IS_PAGE_ALIGNED = f"page_start >= 0 AND page_start % {PAGE_SIZE} = 0"


def get_stored_ids(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the ids of the given tables as ``(entity, id)`` rows."""
    return union_all(
        df.selectExpr(f"'{name}' AS entity", "id") for name, df in tables.items()
    )


def audit_runs(pages: DataFrame) -> DataFrame:
    """Report failures, missing offsets, short pages, and declared versus actual totals per run and entity.

    The latest successful page is used for each offset, so a successful retry fills a gap.
    """
    last_offset = "greatest(greatest(declared_total, 0) - 1, highest_start)"
    return (
        _summarise_offsets(pages)
        .groupBy("run_id", "entity")
        .agg(
            F.expr("sum(pages) AS pages"),
            F.expr("sum(failed_pages) AS failed_pages"),
            F.expr("count(kept) > 0 AS available"),
            F.expr("max(failure).error_text AS error_text"),
            F.expr("coalesce(max(kept.total), 0) AS declared_total"),
            F.expr("coalesce(sum(kept.size), 0) AS returned"),
            F.expr("max(page_start) AS highest_start"),
            F.expr(f"count(kept) FILTER (WHERE {_IS_PAGE_ALIGNED}) AS offsets_kept"),
            F.expr(
                f"min(page_start) FILTER (WHERE kept.size < {PAGE_SIZE}) AS first_short"
            ),
            F.expr("max(page_start) FILTER (WHERE kept IS NOT NULL) AS last_kept"),
        )
        .selectExpr(
            "* EXCEPT (highest_start, offsets_kept, first_short, last_kept)",
            f"{_offset_count_sql(last_offset)} - offsets_kept AS missing_pages",
            "(first_short < last_kept) IS TRUE AS short_page",
            "declared_total > 0 AND returned >= declared_total AS total_reached",
            "returned > declared_total AS total_invalid",
        )
    )


def run_log(pages: DataFrame, tables: Mapping[str, DataFrame]) -> DataFrame:
    """Compute the actual status and expected insert, update and reject counts per run and entity in ``tables``.

    A run is completed only if every offset up to its highest has a successful page. A record counts as an
    insert if it is the first occurrence of its id across all runs and the id is not already stored.
    """
    records = materialize(
        parse_page_records(filter_pages_by_entity(pages, *tables))
        .selectExpr(
            "run_id",
            "entity",
            "page_start",
            "fetch_order",
            "failed",
            "id",
            "raw_data IS NOT NULL AS is_record",
        )
        .distinct()
    )
    insert_counts = (
        records.filter("id IS NOT NULL")
        .groupBy("entity", "id")
        .agg(F.expr("min_by(run_id, fetch_order) AS run_id"))
        .join(
            get_stored_ids(tables).withColumn("stored", F.lit(True)),
            ["entity", "id"],
            "left",
        )
        .groupBy("run_id", "entity")
        .agg(F.expr("count_if(stored IS NULL) AS inserted"))
    )
    successful_offset_count = (
        f"count(DISTINCT if(NOT failed AND {_IS_PAGE_ALIGNED}, page_start, NULL))"
    )
    return (
        records.groupBy("run_id", "entity")
        .agg(
            F.expr("min(fetch_order.fetched_at) AS started_at"),
            F.expr("max(fetch_order.fetched_at) AS finished_at"),
            F.expr(
                f"{successful_offset_count} = {_offset_count_sql('max(page_start)')} AS whole"
            ),
            F.expr("count(id) AS records_processed"),
            F.expr("count_if(is_record AND id IS NULL) AS records_failed"),
        )
        .join(insert_counts, ["run_id", "entity"], "left")
        .selectExpr(
            "run_id",
            "entity AS entity_type",
            "started_at",
            "finished_at",
            f"if(whole, '{COMPLETED}', '{FAILED}') AS status",
            "records_processed",
            "coalesce(inserted, 0) AS records_inserted",
            "records_processed - coalesce(inserted, 0) AS records_updated",
            "records_failed",
        )
    )


def _summarise_offsets(pages: DataFrame) -> DataFrame:
    """Return page counts, the latest ``failure`` and the latest success (``kept``) per run, entity and offset."""
    summaries = parse_page_bodies(
        filter_pages_by_entity(pages, *LIST_ENTITIES)
    ).selectExpr(
        "run_id",
        "entity",
        "page_start",
        "fetched_at",
        "page_id",
        "failed",
        "total",
        "coalesce(array_size(elements), 0) AS size",
        "error_text",
    )
    return (
        summaries.distinct()
        .groupBy("run_id", "entity", "page_start")
        .agg(
            F.expr("count(*) AS pages"),
            F.expr("count_if(failed) AS failed_pages"),
            F.expr(
                "max(struct(fetched_at, page_id, error_text)) FILTER (WHERE failed) AS failure"
            ),
            F.expr(
                "max(struct(fetched_at, page_id, total, size)) FILTER (WHERE NOT failed) AS kept"
            ),
        )
    )


def _offset_count_sql(last_offset: str) -> str:
    """Build a SQL expression for the number of page offsets from 0 to ``last_offset``, inclusive."""
    return f"if({last_offset} < 0, 0, {last_offset} div {PAGE_SIZE} + 1)"
