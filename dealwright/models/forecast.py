"""An interpretable forecast based on the outcomes of closed deals with the same profile."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_CLOSED, IS_OPEN, IS_WON
from dealwright.metrics.signals import MIN_TOUCHES
from dealwright.operators.medians import compute_median_bounds

FORECAST_INPUTS = (
    "deal_id",
    "stage_semantic_id",
    "date_create",
    "touches_count",
    "calls_count",
    "meetings_count",
    "days_to_close",
)

_PROFILE_FEATURES = {
    "enough_touches": f"touches_count >= {MIN_TOUCHES}",
    "has_call": "calls_count > 0",
    "has_meeting": "meetings_count > 0",
}


def forecast_open_deals(deal_metrics: DataFrame) -> DataFrame:
    """Estimate the win probability, risk score and close date of each open deal.

    The probability is the win rate of closed deals with the same profile, with Laplace (add-one) smoothing
    to keep rare profiles near 0.5. The close date is the creation date plus the median duration of won deals.
    ``deal_metrics`` is read several times, so materialize it first.
    """
    deal_profiles = deal_metrics.selectExpr(
        "*",
        *[f"{condition} AS {name}" for name, condition in _PROFILE_FEATURES.items()],
    )
    # Safe to broadcast: three boolean features produce at most eight rows.
    profile_stats = F.broadcast(
        deal_profiles.filter(IS_CLOSED)
        .groupBy(*_PROFILE_FEATURES)
        .agg(
            F.expr("count(*) AS similar_deals"),
            F.expr(f"count_if({IS_WON}) AS similar_won"),
        )
    )
    duration_counts = (
        deal_metrics.filter(f"{IS_WON} AND days_to_close >= 0")
        .groupBy("days_to_close")
        .count()
    )
    median_days = (
        compute_median_bounds(duration_counts, [], "days_to_close", "count")
        .select("lower_middle")
        .scalar()
    )
    return (
        deal_profiles.filter(IS_OPEN)
        .join(profile_stats, list(_PROFILE_FEATURES), "left")
        .fillna(0, ["similar_deals", "similar_won"])
        .withColumn("median_days", median_days)
        .selectExpr(
            "deal_id",
            "similar_deals",
            "(similar_won + 1) / (similar_deals + 2) AS win_probability",
            "1 - win_probability AS risk_score",
            "date_add(cast(date_create AS date), median_days) AS predicted_close_date",
        )
    )
