"""Recommend the next action for open deals, based on actions taken in the same situation on won deals.

Recommendations reflect correlation with winning and do not establish causation.
"""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import ACTIVITY_NAMES, INCOMING
from dealwright.functions.outcomes import IS_OPEN, IS_WON
from dealwright.functions.times import seconds_between, time_literal
from dealwright.metrics.patterns import deal_activities
from dealwright.reports.outcomes import closed_deal_steps
from dealwright.sources.files import materialize

# Inclusive bucket upper bounds for the days between an action and the previous activity (or deal creation).
# Beyond the last value, the upper bound doubles with each bucket.
_DEADLINE_DAYS = (1, 3, 7, 30)
_NO_CONTACT = "no contact"
_ANY_SITUATION = "any"

_TYPE_NAME_CASES = " ".join(
    f"WHEN {code} THEN '{name}'" for code, name in ACTIVITY_NAMES.items()
)
_TYPE_NAME_SQL = f"CASE type_id {_TYPE_NAME_CASES} END"
_SITUATION_SQL = f"if(direction = {INCOMING}, 'incoming ', '') || coalesce({_TYPE_NAME_SQL}, 'other')"


def recommend_actions(
    deals: DataFrame, activities: DataFrame, as_of: datetime, min_deals: int = 10
) -> DataFrame:
    """Return the recommended action, due time and supporting closed-deal statistics for each open deal.

    A deal's ``situation`` is the type of its latest activity. The recommendation is specific to that situation if
    one of its actions is supported by at least ``min_deals`` closed deals (``basis`` is ``situation``). Otherwise it
    falls back to all situations combined (``overall``) or, with no history, to a call within one day (``default``).
    ``within_days`` is measured from the latest activity, or from deal creation if there is none. It is null, and the
    action is due immediately, if the recommendation is based on first contacts of deals with no creation time.
    """
    best_actions = materialize(_select_best_actions(deals, activities, min_deals))
    overall_best_action = (
        best_actions.filter(f"situation = '{_ANY_SITUATION}'").select("best").scalar()
    )
    latest_activities = (
        deal_activities(activities)
        .filter(f"created <= {time_literal(as_of)} AND type_id IS NOT NULL")
        .groupBy("deal_id")
        .agg(F.expr("max(struct(created, id, type_id, direction)) AS last"))
        .select("deal_id", "last.*")
        .selectExpr(
            "deal_id", "created AS last_activity_date", f"{_SITUATION_SQL} AS situation"
        )
    )
    reference_time_sql = "coalesce(last_activity_date, date_create)"
    return (
        deals.filter(IS_OPEN)
        .selectExpr("id AS deal_id", "assigned_by_id", "date_create")
        .join(latest_activities, "deal_id", "left")
        .fillna(_NO_CONTACT, ["situation"])
        # Safe to broadcast: there is one row per situation, and the set of situations is fixed.
        .join(F.broadcast(best_actions), "situation", "left")
        .withColumn("advice", F.coalesce("best", overall_best_action))
        .selectExpr(
            "deal_id",
            "assigned_by_id",
            "situation",
            "last_activity_date",
            "coalesce(advice.action, 'call') AS next_action",
            "if(advice IS NULL, 1, advice.within_days) AS within_days",
            f"greatest({reference_time_sql} + make_dt_interval(within_days), {time_literal(as_of)}) AS due_at",
            "advice.won_deals / advice.closed_deals AS win_rate",
            "coalesce(advice.closed_deals, 0) AS evidence_deals",
            "CASE WHEN best IS NOT NULL THEN 'situation' WHEN advice IS NOT NULL THEN 'overall' "
            "ELSE 'default' END AS basis",
        )
    )


def _select_best_actions(
    deals: DataFrame, activities: DataFrame, min_deals: int
) -> DataFrame:
    """For each situation, select the action and timing with the highest lower confidence bound on win rate."""
    deadline_cases = " ".join(
        f"WHEN days <= {days} THEN {days}" for days in _DEADLINE_DAYS
    )
    exponential_bucket_sql = (
        f"int({_DEADLINE_DAYS[-1]} * pow(2, ceil(log2(days / {_DEADLINE_DAYS[-1]}))))"
    )
    # The 95% Wilson score lower bound penalizes small samples, so 3 wins out of 3 does not outrank 90 out of 100.
    lower_bound_sql = """(won_deals + 1.92 - 1.96 * sqrt(won_deals * (1 - won_deals / closed_deals) + 0.96))
        / (closed_deals + 3.84)"""
    return (
        closed_deal_steps(
            deals,
            activities,
            f"struct(created, {_SITUATION_SQL} AS situation)",
            depth=1,
        )
        .filter(f"direction IS DISTINCT FROM {INCOMING}")
        .withColumn(
            "days",
            seconds_between("coalesce(previous_1.created, date_create)", "created")
            / 86_400,
        )
        .selectExpr(
            "deal_id",
            "stage_semantic_id",
            f"stack(2, coalesce(previous_1.situation, '{_NO_CONTACT}'), '{_ANY_SITUATION}') AS situation",
            f"{_TYPE_NAME_SQL} AS action",
            f"CASE {deadline_cases} ELSE {exponential_bucket_sql} END AS within_days",
        )
        .filter("action IS NOT NULL")
        .distinct()
        .groupBy("situation", "action", "within_days")
        .agg(
            F.expr("count(*) AS closed_deals"),
            F.expr(f"count_if({IS_WON}) AS won_deals"),
        )
        .filter(f"closed_deals >= {min_deals} OR situation = '{_ANY_SITUATION}'")
        .groupBy("situation")
        .agg(
            F.expr(
                f"max(struct({lower_bound_sql} AS bound, closed_deals, won_deals, action, within_days)) AS best"
            )
        )
    )
