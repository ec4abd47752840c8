"""Streaming jobs for activities. The source must deliver each activity exactly once, including historical ones."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from dealwright.functions.outcomes import IS_OPEN
from dealwright.functions.times import time_literal, week_start, whole_days_between
from dealwright.metrics.patterns import (
    ACTIVITY_METRICS,
    STORED_METRICS,
    build_metric_aggregates,
    deal_activities,
    filter_to_stored_deals,
    upsert_patterns,
    with_durations,
)
from dealwright.metrics.signals import LONG_PAUSE
from dealwright.metrics.timing import aggregate_contact_days
from dealwright.operators.evaluation import cached
from dealwright.schemas import TABLES
from dealwright.sources.warehouse import Warehouse
from dealwright.streaming.deduplication import first_sightings
from dealwright.streaming.runner import (
    StreamSettings,
    for_each_batch,
    start_upsert_stream,
)


def track_deal_patterns(
    activities: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain the metrics in ``deal_patterns``, upserting only the deals affected by each batch.

    The state per deal is its counters and its set of contact dates, which grows by at most one entry per calendar day.
    """
    totals = (
        deal_activities(activities)
        .groupBy("deal_id")
        .agg(
            *build_metric_aggregates(
                *[name for name in ACTIVITY_METRICS if name != "touches_count"]
            ),
            F.expr("size(collect_set(cast(created AS date))) AS touches_count"),
        )
    )

    def upsert_batch(batch: DataFrame) -> None:
        deals = with_durations(warehouse.require("deals")).withColumnRenamed(
            "id", "deal_id"
        )
        with cached(batch):
            upsert_patterns(
                warehouse,
                batch.join(deals, "deal_id").selectExpr("deal_id", *STORED_METRICS),
            )

    return for_each_batch(totals, upsert_batch, settings)


def track_weekly_report(
    activities: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``weekly_manager_report``, updating past weeks when late data arrives.

    Distinct deals are counted by deduplicating on manager, week and deal. This distributes them across the
    state store, whereas a set per report row would grow unbounded under a single key.
    """
    with_week = activities.filter("created IS NOT NULL").withColumn(
        "week_start", week_start("created")
    )
    key = TABLES["weekly_manager_report"].key
    distinct_deals = first_sightings(
        deal_activities(with_week).select(*key, "deal_id"), [*key, "deal_id"]
    )
    totals = (
        with_week.select(*key, "type_id", "call_duration")
        .unionByName(distinct_deals, allowMissingColumns=True)
        .groupBy(*key)
        .agg(
            F.expr("count_if(deal_id IS NULL) AS total_activities"),
            *build_metric_aggregates(
                "calls_count", "emails_count", "meetings_count", "total_call_duration"
            ),
            F.expr("count(deal_id) AS deals_touched"),
        )
        .selectExpr(
            "* EXCEPT (total_call_duration)",
            "coalesce(total_call_duration, 0) AS call_seconds",
        )
    )
    return start_upsert_stream(totals, warehouse, "weekly_manager_report", settings)


def track_silences(
    activities: DataFrame, warehouse: Warehouse, settings: StreamSettings
) -> StreamingQuery:
    """Maintain ``silence_alerts``: inactivity gaps longer than seven days on open deals.

    A late activity can split or retract an alert, so each batch recomputes its deals' alerts from the first and last
    contact of each day. Elapsed time alone can also trigger alerts, so the first batch after startup and the first
    batch of each day refresh all deals. Call :func:`refresh_alerts` while the stream is idle.
    """
    last_full_refresh = None

    def process_batch(changed_days: DataFrame) -> None:
        nonlocal last_full_refresh
        now = warehouse.now()
        written_days = warehouse.put("deal_contact_days", changed_days)
        refresh_alerts(
            warehouse, now, written_days if last_full_refresh == now.date() else None
        )
        last_full_refresh = now.date()

    return for_each_batch(aggregate_contact_days(activities), process_batch, settings)


def refresh_alerts(
    warehouse: Warehouse, as_of: datetime, deal_ids: DataFrame | None = None
) -> None:
    """Recompute alerts for the given deals (all deals by default) and apply the changes in a single write."""
    contact_days, existing = warehouse.read("deal_contact_days"), warehouse.read(
        "silence_alerts"
    )
    if deal_ids is not None:
        contact_days, existing = (
            df.join(deal_ids, "deal_id", "left_semi") for df in (contact_days, existing)
        )
    alerts = find_inactivity_gaps(contact_days, warehouse.require("deals"), as_of)
    # Write only new, changed or retracted alerts. Most alerts are unchanged historical gaps and can be skipped.
    previous_alerts = existing.toDF(
        "deal_id", "silent_since", "was_resumed_at", "was_silent_days"
    )
    changes = (
        alerts.join(previous_alerts, ["deal_id", "silent_since"], "full")
        .filter(
            "NOT (resumed_at <=> was_resumed_at AND silent_days <=> was_silent_days)"
        )
        .select(*alerts.columns)
    )
    warehouse.put("silence_alerts", changes, delete_if="silent_days IS NULL")


def find_inactivity_gaps(
    contact_days: DataFrame, deals: DataFrame, as_of: datetime
) -> DataFrame:
    """Find long inactivity gaps on open deals up to ``as_of``, based on their contact days.

    ``resumed_at`` is null for ongoing gaps.
    """
    now = time_literal(as_of)
    return (
        filter_to_stored_deals(
            contact_days.filter(f"first_at <= {now}"), deals.filter(IS_OPEN)
        )
        .selectExpr(
            "deal_id",
            "last_at AS silent_since",
            "lead(first_at) OVER (PARTITION BY deal_id ORDER BY day) AS resumed_at",
        )
        .filter(f"coalesce(resumed_at, {now}) - silent_since > {LONG_PAUSE}")
        .withColumn(
            "silent_days",
            whole_days_between("silent_since", f"coalesce(resumed_at, {now})"),
        )
    )
