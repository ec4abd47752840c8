"""Reconciliation of landed source records against the warehouse."""

from collections.abc import Mapping

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.operators.merge import union_all
from dealwright.plans.stubs import is_stub
from dealwright.sources.pages import records_with_id, filter_pages_by_entity

NEEDS_RELOAD = "state IN ('missing', 'stub', 'outdated')"


def classify_source_records(
    pages: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Return the ``state`` of the stored row for each entity and id that has a landed record.

    A row is ``missing``, a ``stub``, or classified by comparing its modification time with that of the latest
    landed record: ``outdated``, ``current``, ``ahead``, or ``unknown`` if either time is null.
    """
    landed = (
        records_with_id(filter_pages_by_entity(pages, *tables))
        .groupBy("entity", "id")
        .agg(F.expr("max_by(modified, fetch_order) AS landed_time"))
    )
    stored = union_all(
        df.withColumn("is_stub", is_stub(entity)).selectExpr(
            f"'{entity}' AS entity",
            "id",
            "is_stub",
            f"{'last_updated' if entity == 'activities' else 'date_modify'} AS stored_time",
        )
        for entity, df in tables.items()
    )
    state_sql = """CASE
        WHEN is_stub IS NULL THEN 'missing'
        WHEN is_stub THEN 'stub'
        WHEN stored_time < landed_time THEN 'outdated'
        WHEN stored_time > landed_time THEN 'ahead'
        WHEN stored_time = landed_time THEN 'current'
        ELSE 'unknown'
    END AS state"""
    return landed.join(stored, ["entity", "id"], "left").selectExpr(
        "entity", "id", state_sql
    )


def count_by_state(
    record_states: DataFrame, tables: Mapping[str, DataFrame]
) -> DataFrame:
    """Count ids per entity and state. Stored rows absent from ``record_states`` count as ``not_listed``."""
    state_counts = record_states.groupBy("entity", "state").agg(
        F.expr("count(*) AS ids")
    )
    stored_counts = [
        df.selectExpr(f"'{entity}' AS entity", "count(*) AS ids")
        for entity, df in tables.items()
    ]
    negated_match_counts = state_counts.filter("state != 'missing'").selectExpr(
        "entity", "-ids AS ids"
    )
    unmatched_counts = (
        union_all([*stored_counts, negated_match_counts])
        .groupBy("entity")
        .agg(F.expr("sum(ids) AS ids"))
    )
    return state_counts.unionByName(
        unmatched_counts.filter("ids > 0").withColumn("state", F.lit("not_listed"))
    )
