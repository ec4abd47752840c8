"""Reports on communication volume and deal wins. A touch is a calendar day with any activity."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_WON, percent, rounded_ratio


def won_averages(deal_metrics: DataFrame) -> DataFrame:
    """Return a single row of average metrics for won deals. Nulls are ignored per column."""
    return deal_metrics.filter(IS_WON).selectExpr(
        "avg(touches_count) AS avg_touches",
        "avg(calls_count) AS avg_calls",
        "avg(emails_count) AS avg_emails",
        "avg(days_to_close) AS avg_days",
        "avg(total_call_duration) / 60 AS avg_call_minutes",
    )


def won_by_touches(deal_metrics: DataFrame) -> DataFrame:
    """Compute the count and average amount of won deals by touch count."""
    return (
        deal_metrics.filter(IS_WON)
        .groupBy("touches_count")
        .agg(
            F.expr("count(*) AS deals_count"),
            rounded_ratio("sum(opportunity)", "count(opportunity)").alias(
                "avg_deal_size"
            ),
        )
        .orderBy("touches_count")
    )


def win_rates(deal_metrics: DataFrame) -> DataFrame:
    """Compute the percentage of deals won by touch count, highest first. The denominator includes open deals."""
    return (
        deal_metrics.groupBy("touches_count")
        .agg(
            F.expr("count(*) AS deals_count"),
            percent(f"count_if({IS_WON})", "count(*)").alias("win_rate"),
        )
        .orderBy(F.desc("win_rate"), "touches_count")
    )


def distribution(deal_metrics: DataFrame) -> DataFrame:
    """Count total and won deals by touch count, for deals with at least one touch."""
    return (
        deal_metrics.filter("touches_count > 0")
        .groupBy("touches_count")
        .agg(
            F.expr("count(*) AS deals_count"),
            F.expr(f"count_if({IS_WON}) AS won_count"),
        )
        .orderBy("touches_count")
    )
