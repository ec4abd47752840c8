"""Sales funnel reports: deals by stage and transitions between stages."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import DEFAULT_SORT, LOST
from dealwright.operators.ordered import with_previous
from dealwright.sources.entities import parse_entity_pages
from dealwright.sources.pages import FETCH_SLICES, filter_pages_by_entity


def stage_funnel(deals: DataFrame, stages: DataFrame) -> DataFrame:
    """Return each stage's deal count, total amount, and the share of the funnel's non-lost deals that reached it."""
    totals = deals.groupBy("stage_id").agg(
        F.expr("count(*) AS deals_count"), F.expr("sum(opportunity) AS amount")
    )
    non_lost_count_sql = "sum(if(is_lost, 0, deals_count))"
    reached_count_sql = f"{non_lost_count_sql} OVER (PARTITION BY category_id ORDER BY coalesce(sort_order, {DEFAULT_SORT}) DESC)"
    return (
        stages.selectExpr("id AS stage_id", "*", f"semantics <=> '{LOST}' AS is_lost")
        .join(totals, "stage_id", "left")
        .fillna(0, ["deals_count"])
        .selectExpr("*", f"if(is_lost, NULL, {reached_count_sql}) AS reached_deals")
        .selectExpr(
            "stage_id",
            "category_id",
            "name AS stage_name",
            "deals_count",
            "amount",
            "reached_deals",
            f"try_divide(reached_deals, {non_lost_count_sql} OVER (PARTITION BY category_id)) AS reached_share",
        )
    )


def stage_moves(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Return stage transitions as ``(id, from_stage, to_stage, moves)`` rows; callers must sum ``moves``.

    The warehouse keeps no history, so it is reconstructed from each deal's stored stage followed by the
    stages in its polled records, in fetch order.
    """
    stage_snapshots = (
        parse_entity_pages(
            filter_pages_by_entity(pages, "deals"), "deals", ["stage_id"]
        )
        .filter("id IS NOT NULL AND stage_id IS NOT NULL")
        .select("id", "stage_id", "fetched_at", "page_id", "record_position")
        .distinct()
    )
    order_by = ["fetched_at", "page_id", "record_position"]
    history = with_previous(stage_snapshots, "id", order_by, "stage_id", FETCH_SLICES)
    # Most snapshots have an unchanged stage. Filter and pre-aggregate so only a few rows per deal reach the join.
    return (
        history.filter("previous_1 IS DISTINCT FROM stage_id")
        .groupBy("id", "previous_1", F.col("stage_id").alias("to_stage"))
        .agg(F.expr("count(*) AS moves"))
        .join(deals.select("id", "stage_id"), "id", "left")
        .selectExpr(
            "id", "coalesce(previous_1, stage_id) AS from_stage", "to_stage", "moves"
        )
        .filter("from_stage != to_stage")
    )


def stage_transitions(deals: DataFrame, pages: DataFrame) -> DataFrame:
    """Count transitions and distinct deals per stage pair, with the pair's share of transitions from ``from_stage``."""
    return (
        stage_moves(deals, pages)
        .groupBy("from_stage", "to_stage")
        .agg(F.expr("sum(moves) AS moves"), F.expr("count(DISTINCT id) AS deals_count"))
        .selectExpr(
            "*", "moves / sum(moves) OVER (PARTITION BY from_stage) AS move_share"
        )
    )
