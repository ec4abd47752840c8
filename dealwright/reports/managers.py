"""Manager performance reports."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dealwright.functions.outcomes import (
    closed_win_rate,
    outcome_counts,
    percent,
    won_amount,
)
from dealwright.metrics.signals import SIGNALS, with_timing
from dealwright.operators.medians import compute_median_bounds
from dealwright.reports.deals import MANAGER_NAME
from dealwright.sources.files import materialize

_ESSENTIAL_FIELDS = ("title", "opportunity", "contact_id", "company_id", "source_id")


def leaderboard(managers: DataFrame, deals_with_metrics: DataFrame) -> DataFrame:
    """Return each manager's deal counts, revenue, average touches and average days to close, most wins first.

    The win rate counts closed deals only; the averages cover all the manager's deals.
    """
    totals = deals_with_metrics.groupBy(F.col("assigned_by_id").alias("id")).agg(
        F.expr("count(*) AS total_deals"),
        *outcome_counts(),
        won_amount().alias("total_revenue"),
        F.expr("avg(touches_count) AS avg_touches"),
        F.expr("avg(days_to_close) AS avg_days_to_close"),
    )
    count_columns = ("total_deals", "won_deals", "lost_deals")
    return (
        managers.selectExpr("id", f"{MANAGER_NAME} AS manager_name")
        .join(totals, "id", "left")
        .fillna(0, count_columns)
        .withColumn("win_rate", closed_win_rate())
        .select(
            "id",
            "manager_name",
            *count_columns,
            "win_rate",
            "total_revenue",
            "avg_touches",
            "avg_days_to_close",
        )
        .orderBy(F.desc("won_deals"), "id")
    )


def top_by_win_rate(
    leaderboard_df: DataFrame, limit: int = 10, nulls_first: bool = True
) -> DataFrame:
    """Return the top managers of a :func:`leaderboard` by win rate, with their rank in ``place``.

    Managers without a closed deal have a null win rate and sort first unless ``nulls_first`` is false.
    """
    order_by = [
        (F.desc_nulls_first if nulls_first else F.desc_nulls_last)("win_rate"),
        "id",
    ]
    rank = F.row_number().over(Window.orderBy(*order_by)).alias("place")
    return leaderboard_df.orderBy(*order_by).limit(limit).select(rank, "*")


def win_share(deals: DataFrame) -> DataFrame:
    """Compute each assignee's wins as a percentage of all their deals, including open ones."""
    return (
        deals.groupBy("assigned_by_id")
        .agg(F.expr("count(*) AS total_deals"), *outcome_counts())
        .withColumn("win_rate", percent("won_deals", "total_deals"))
    )


def quality_scorecard(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Report time to first call and counts of deals with long activity gaps and with complete fields, per assignee."""
    is_complete = " AND ".join(f"{column} IS NOT NULL" for column in _ESSENTIAL_FIELDS)
    deal_assignments = deals.selectExpr(
        "id AS deal_id", "assigned_by_id", f"{is_complete} AS complete"
    )
    # Pre-aggregate by assignee and wait time, then reuse the result for both the totals and the median.
    counts_by_wait = materialize(
        with_timing(deal_assignments, deals, activities)
        .groupBy("assigned_by_id", "first_contact_wait")
        .agg(
            F.expr("count(*) AS total_deals"),
            F.expr("count(first_contact_wait) AS called_deals"),
            F.expr(f"count_if({SIGNALS['fast_first_contact']}) AS fast_deals"),
            F.expr(f"count_if({SIGNALS['long_pause']}) AS paused_deals"),
            F.expr("count_if(complete) AS complete_deals"),
        )
    )
    totals = counts_by_wait.groupBy("assigned_by_id").agg(
        *[F.sum(name).alias(name) for name in counts_by_wait.columns[2:]]
    )
    medians = compute_median_bounds(
        counts_by_wait, ["assigned_by_id"], "first_contact_wait", "total_deals"
    ).selectExpr(
        "assigned_by_id AS assignee",
        "(lower_middle + upper_middle) / 2 AS median_wait_seconds",
    )
    return totals.join(medians, F.expr("assigned_by_id <=> assignee"), "left").select(
        "assigned_by_id",
        "total_deals",
        "called_deals",
        "fast_deals",
        "median_wait_seconds",
        "paused_deals",
        "complete_deals",
    )
