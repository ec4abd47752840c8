"""Call timing and duration reports. Hours and weekdays are in the CRM's local time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import CALL, OUTGOING
from dealwright.functions.outcomes import IS_WON, percent
from dealwright.metrics.patterns import deal_activities

_ANSWERED_CALL = f"type_id = {CALL} AND call_duration > 0"

# Accuracy for percentile_approx: the relative rank error is at most 1 / accuracy.
_QUANTILE_ACCURACY = 2000


def success_by_hour(activities: DataFrame, deals: DataFrame) -> DataFrame:
    """Return hourly call counts for stored deals and the percentage made on won deals, highest rate first."""
    calls_by_deal_hour = (
        deal_activities(activities)
        .filter(f"type_id = {CALL}")
        .groupBy("deal_id", F.hour("created").alias("call_hour"))
        .count()
    )
    return (
        calls_by_deal_hour.join(
            deals.selectExpr("id AS deal_id", f"{IS_WON} AS won"), "deal_id"
        )
        .groupBy("call_hour")
        .agg(
            F.expr("sum(count) AS calls_count"),
            percent("sum(if(won, count, 0))", "sum(count)").alias("success_rate"),
        )
        .orderBy(F.desc("success_rate"), "call_hour")
    )


def duration_by_hour(activities: DataFrame) -> DataFrame:
    """Return the count and average duration in minutes of answered calls for each hour of the day."""
    return (
        activities.filter(_ANSWERED_CALL)
        .groupBy(F.hour("created").alias("call_hour"))
        .agg(
            F.expr("count(*) AS calls_count"),
            F.expr("avg(call_duration) / 60 AS avg_minutes"),
        )
        .orderBy("call_hour")
    )


def reach_by_weekday_hour(activities: DataFrame) -> DataFrame:
    """Return the percentage of outgoing calls answered for all 168 hours of the week, with Monday as day 1."""
    is_outgoing_call = f"type_id = {CALL} AND direction = {OUTGOING} AND created IS NOT NULL AND call_duration IS NOT NULL"
    counts = (
        activities.filter(is_outgoing_call)
        .groupBy(
            F.expr(
                "weekday(cast(created AS date)) * 24L + hour(created) AS hour_of_week"
            )
        )
        .agg(
            F.expr("count(*) AS calls_count"),
            F.expr("count_if(call_duration > 0) AS answered_count"),
        )
    )
    return (
        activities.sparkSession.range(7 * 24, numPartitions=1)
        .toDF("hour_of_week")
        .join(counts, "hour_of_week", "left")
        .fillna(0)
        .selectExpr(
            "int(hour_of_week div 24) + 1 AS call_weekday",
            "int(hour_of_week % 24) AS call_hour",
            "calls_count",
            "answered_count",
        )
        .withColumn("reach_rate", percent("answered_count", "calls_count"))
    )


def duration_quantiles(activities: DataFrame) -> DataFrame:
    """Compute approximate p50, p90 and p99 durations of answered calls per manager and direction.

    The sketches are partially aggregated before the shuffle, so a manager with most of the calls causes no skew.
    """
    quantiles_sql = f"percentile_approx(call_duration, array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}) AS quantiles"
    return (
        activities.filter(_ANSWERED_CALL)
        .groupBy("responsible_id", "direction")
        .agg(F.expr("count(*) AS calls_count"), F.expr(quantiles_sql))
        .selectExpr(
            "* EXCEPT (quantiles)",
            "quantiles[0] AS p50_seconds",
            "quantiles[1] AS p90_seconds",
            "quantiles[2] AS p99_seconds",
        )
    )
