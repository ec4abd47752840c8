"""Per-deal activity counts and duration metrics.

Activities are always aggregated per deal before the join to deals, so a catch-all deal with a large share of the
activities contributes one row and cannot skew the join. Metrics that a report does not select are pruned from its plan.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.codes import (
    CALL,
    EMAIL,
    INCOMING,
    MEETING,
    OUTGOING,
    OWNER_DEAL,
    SMS,
    TASK,
)
from dealwright.functions.times import (
    time_literal,
    whole_days_between,
    whole_seconds_between,
)
from dealwright.operators.skew import skew_safe_join
from dealwright.schemas import ACTIVITY_COUNTERS
from dealwright.sources.files import materialize
from dealwright.sources.warehouse import Warehouse

_CALL_FILTER = f"FILTER (WHERE type_id = {CALL})"

# Metric name -> SQL aggregate over a deal's activities. A touch is a calendar day with any activity.
ACTIVITY_METRICS = {
    "total_activities": "count(*)",
    "calls_count": f"count_if(type_id = {CALL})",
    "calls_incoming": f"count_if(type_id = {CALL} AND direction = {INCOMING})",
    "calls_outgoing": f"count_if(type_id = {CALL} AND direction = {OUTGOING})",
    "emails_count": f"count_if(type_id = {EMAIL})",
    "emails_incoming": f"count_if(type_id = {EMAIL} AND direction = {INCOMING})",
    "emails_outgoing": f"count_if(type_id = {EMAIL} AND direction = {OUTGOING})",
    "meetings_count": f"count_if(type_id = {MEETING})",
    "messages_count": f"count_if(type_id = {SMS})",
    "tasks_count": f"count_if(type_id = {TASK})",
    "total_call_duration": f"sum(call_duration) {_CALL_FILTER}",
    "avg_call_duration": f"cast(round(avg(call_duration) {_CALL_FILTER}) AS int)",
    "max_call_duration": f"max(call_duration) {_CALL_FILTER}",
    "touches_count": "count(DISTINCT cast(created AS date))",
    "last_activity_date": "max(created)",
}

STORED_METRICS = (*ACTIVITY_METRICS, "deal_duration_seconds", "days_to_close")


def build_metric_aggregates(*names: str) -> list[Column]:
    """Build aggregate columns for the named metrics, usable with any grouping of activities."""
    return [F.expr(f"{ACTIVITY_METRICS[name]} AS {name}") for name in names]


def deal_activities(activities: DataFrame) -> DataFrame:
    """Return deal-owned activities with a ``deal_id`` column. IDs of other owner types overlap with deal IDs."""
    deal_owned_activities = activities.filter(
        f"owner_type_id = {OWNER_DEAL} AND owner_id IS NOT NULL"
    )
    return deal_owned_activities.withColumnRenamed("owner_id", "deal_id")


def filter_activities_by_deals(activities: DataFrame, deal_ids: DataFrame) -> DataFrame:
    """Filter activities to the deals listed in the ``deal_id`` column of ``deal_ids``."""
    deal_owned_activities = activities.filter(f"owner_type_id = {OWNER_DEAL}")
    owner_ids = deal_ids.selectExpr("deal_id AS owner_id")
    return skew_safe_join(
        deal_owned_activities, owner_ids, ["owner_id"], "left_semi", spread_by=["id"]
    )


def activity_metrics(activities: DataFrame) -> DataFrame:
    """Compute all counters and call statistics for each ``deal_id`` that has activities."""
    mean_call_seconds = F.expr(
        f"avg(call_duration) {_CALL_FILTER} AS mean_call_seconds"
    )
    return (
        deal_activities(activities)
        .groupBy("deal_id")
        .agg(*build_metric_aggregates(*ACTIVITY_METRICS), mean_call_seconds)
    )


def with_durations(deals: DataFrame) -> DataFrame:
    """Add the duration from creation to close date, regardless of stage. The duration may be negative."""
    return deals.withColumns(
        {
            "deal_duration_seconds": whole_seconds_between("date_create", "closedate"),
            "days_to_close": whole_days_between("date_create", "closedate"),
        }
    )


def with_metrics(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Add ``deal_id`` and all metrics to each deal. Counters are 0 for deals without activities."""
    return with_precomputed_metrics(deals, activity_metrics(activities))


def with_precomputed_metrics(deals: DataFrame, metrics: DataFrame) -> DataFrame:
    """Like :func:`with_metrics`, but takes the precomputed output of :func:`activity_metrics`."""
    deals_with_durations = with_durations(deals).selectExpr("*", "id AS deal_id")
    return deals_with_durations.join(metrics, "deal_id", "left").fillna(
        0, ACTIVITY_COUNTERS
    )


def deal_patterns(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Return one row of metrics per deal."""
    return with_metrics(deals, activities).selectExpr("deal_id", *STORED_METRICS)


def compute_basic_patterns(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute a basic set of metrics for deals that have activities.

    Every activity counts as a touch, and the mean duration includes any activity with a non-zero duration.
    """
    metrics = (
        deal_activities(activities)
        .groupBy("deal_id")
        .agg(
            F.expr("count(*) AS touches_count"),
            *build_metric_aggregates("calls_count", "emails_count", "meetings_count"),
            F.expr(
                "avg(call_duration) FILTER (WHERE call_duration != 0) AS avg_call_duration"
            ),
            F.expr("min(created) AS first_activity_date"),
            *build_metric_aggregates("last_activity_date"),
        )
    )
    return filter_to_stored_deals(metrics, deals)


def filter_to_stored_deals(per_deal_df: DataFrame, deals: DataFrame) -> DataFrame:
    """Keep rows whose deal exists in ``deals``. Unlike a semi join, an inner join can broadcast either side."""
    return per_deal_df.join(deals.selectExpr("id AS deal_id"), "deal_id")


def left_join_to_deals(per_deal_df: DataFrame, deals: DataFrame) -> DataFrame:
    """Return one row per stored deal, with nulls where ``per_deal_df`` has no match."""
    return deals.selectExpr("id AS deal_id").join(per_deal_df, "deal_id", "left")


def fill_null_arrays(df: DataFrame) -> DataFrame:
    """Replace nulls with empty arrays in every array column, for deals with no matches."""
    array_columns = [
        name for name, sql_type in df.dtypes if sql_type.startswith("array")
    ]
    return df.withColumns(
        {name: F.expr(f"coalesce({name}, array())") for name in array_columns}
    )


def refresh_patterns(
    warehouse: Warehouse, deal_ids: DataFrame | None = None
) -> DataFrame:
    """Recompute and upsert metrics for the given deals (all by default) and return the rows written.

    Columns populated by other jobs, such as sentiment, are preserved.
    """
    deals = warehouse.require("deals")
    activities = warehouse.require("activities")
    if deal_ids is not None:
        deals = deals.join(deal_ids.selectExpr("deal_id AS id"), "id", "left_semi")
        activities = filter_activities_by_deals(activities, deal_ids)
    return upsert_patterns(warehouse, deal_patterns(deals, activities))


def fill_missing_patterns(warehouse: Warehouse) -> None:
    """Backfill metrics for deals that have none yet."""
    if not warehouse.exists("deal_patterns"):
        refresh_patterns(warehouse)
        return
    computed_patterns = warehouse.read("deal_patterns").filter("counted_at IS NOT NULL")
    deal_ids = warehouse.require("deals").selectExpr("id AS deal_id")
    missing_ids = materialize(deal_ids.join(computed_patterns, "deal_id", "left_anti"))
    if not missing_ids.isEmpty():
        refresh_patterns(warehouse, missing_ids)


def with_missing_metrics_filled(
    stored_patterns: DataFrame, deals: DataFrame, activities: DataFrame
) -> DataFrame:
    """Return the stored ``deal_patterns``, computing metrics on the fly for deals that have none yet."""
    computed_patterns = stored_patterns.filter("counted_at IS NOT NULL")
    deals_without_metrics = deals.join(
        computed_patterns.selectExpr("deal_id AS id"), "id", "left_anti"
    )
    if deals_without_metrics.isEmpty():
        return computed_patterns
    non_metric_df = stored_patterns.drop(*STORED_METRICS)
    return computed_patterns.unionByName(
        deal_patterns(deals_without_metrics, activities).join(
            non_metric_df, "deal_id", "left"
        )
    )


def upsert_patterns(warehouse: Warehouse, patterns: DataFrame) -> DataFrame:
    """Upsert rows containing all of a deal's metrics and return the rows written."""
    return warehouse.upsert("deal_patterns", with_counted_at(patterns, warehouse.now()))


def with_counted_at(patterns: DataFrame, now: datetime) -> DataFrame:
    """Add the ``counted_at`` timestamp, which distinguishes computed counters from default values."""
    return patterns.withColumn("counted_at", F.expr(time_literal(now)))
