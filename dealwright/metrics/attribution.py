"""Attribute activities owned by a lead, contact or company to that customer's active deal at the time.

A catch-all company can own a third of all deals and activities, so the two are never joined directly. Deals created
on an earlier day are looked up per customer and day, and same-day deals come from a running total within that day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import OWNER_COMPANY, OWNER_CONTACT, OWNER_LEAD
from dealwright.functions.outcomes import IS_CLOSED, IS_OPEN
from dealwright.operators.intervals import with_covering_intervals
from dealwright.operators.merge import union_all
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.entities import reparse_raw_data
from dealwright.sources.files import materialize

# Foreign key column in the deals table for each owner type.
_CUSTOMER_ID_COLUMNS = {
    OWNER_LEAD: "lead_id",
    OWNER_CONTACT: "contact_id",
    OWNER_COMPANY: "company_id",
}
_OWNER_KEY = ["owner_type_id", "owner_id"]


def attribute_activities(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Return ``(activity_id, owner_type_id, owner_id, candidates, deal_id)`` for each customer-owned activity.

    A customer's deal is a candidate if it was created at or before the activity, and is either open or was won or
    lost on or after the activity's date. ``deal_id`` is the most recently created candidate, with ties broken by
    highest id. A null in any required field prevents a match.
    """
    customer_activities = activities.filter(
        f"owner_type_id IN {tuple(_CUSTOMER_ID_COLUMNS)}"
    )
    events = customer_activities.selectExpr("id AS activity_id", *_OWNER_KEY, "created")
    event_times = materialize(
        events.drop("activity_id")
        .dropna()
        .distinct()
        .selectExpr("*", f"{_epoch_day_sql('created')} AS day")
    )
    active_deals = materialize(
        _find_active_deals(event_times, materialize(_build_deal_intervals(deals)))
    )
    attributed = skew_safe_join(
        events,
        active_deals,
        [*_OWNER_KEY, "created"],
        "left",
        spread_by=["activity_id"],
    )
    return attributed.selectExpr(
        "activity_id", *_OWNER_KEY, "coalesce(candidates, 0) AS candidates", "deal_id"
    )


def _epoch_day_sql(timestamp_col: str) -> str:
    return f"unix_date(date({timestamp_col}))"


def _build_deal_intervals(deals: DataFrame) -> DataFrame:
    """Return one interval per customer of each deal that was ever active: ``created`` to ``last_day`` (null if open)."""
    was_active = f"date_create IS NOT NULL AND ({IS_OPEN} OR ({IS_CLOSED} AND date(closedate) >= date(date_create)))"
    stack_args = ", ".join(
        f"{owner_type}, {column}" for owner_type, column in _CUSTOMER_ID_COLUMNS.items()
    )
    return (
        reparse_raw_data(deals.filter(was_active), "deals", ["lead_id"])
        .selectExpr(
            f"stack({len(_CUSTOMER_ID_COLUMNS)}, {stack_args}) AS ({', '.join(_OWNER_KEY)})",
            "date_create AS created",
            f"{_epoch_day_sql('date_create')} AS day",
            f"if({IS_OPEN}, NULL, {_epoch_day_sql('closedate')}) AS last_day",
            "struct(date_create, id) AS deal",
        )
        .filter("owner_id IS NOT NULL")
    )


def _find_active_deals(event_times: DataFrame, deal_intervals: DataFrame) -> DataFrame:
    """Compute ``candidates`` and ``deal_id`` for each distinct customer and activity timestamp."""
    day_key = [*_OWNER_KEY, "day"]
    day_intervals = deal_intervals.selectExpr(
        *_OWNER_KEY, "day + 1 AS first", "last_day AS last", "deal AS value"
    )
    event_days = event_times.selectExpr(*_OWNER_KEY, "day AS point").distinct()
    prior_deals = with_covering_intervals(
        event_days, day_intervals, _OWNER_KEY
    ).withColumnRenamed("point", "day")
    window = f"OVER (PARTITION BY {', '.join(day_key)} ORDER BY created)"
    return (
        union_all([event_times, deal_intervals])
        .groupBy(*day_key, "created")
        .agg(
            F.expr("count(deal) AS begun"),
            F.expr("max(deal) AS deal"),
            F.expr("any(deal IS NULL) AS is_asked"),
        )
        .selectExpr(
            *day_key,
            "created",
            "is_asked",
            f"sum(begun) {window} AS begun",
            f"max(deal) {window} AS deal",
        )
        .filter("is_asked")
        .join(prior_deals, day_key)
        .selectExpr(
            *_OWNER_KEY,
            "created",
            "covering + begun AS candidates",
            "coalesce(deal.id, best.id) AS deal_id",
        )
    )
