"""Per-deal timing metrics: time to first call, reply times and gaps between activities.

These metrics depend on activity order. To avoid sorting all of a deal's activities in one task, rows with the
same timestamp are aggregated first and each calendar day is processed independently, so the final window
sees only one row per deal and day.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import CALL, INCOMING, OUTGOING
from dealwright.functions.times import (
    seconds_between,
    whole_days_between,
    whole_seconds_between,
)
from dealwright.metrics.patterns import deal_activities
from dealwright.operators.skew import skew_safe_join

_END_OF_DAY = "cast(date_add(day, 1) AS timestamp_ntz)"
_PAUSE_SQL = """coalesce(
    lag(first_at) OVER (PARTITION BY deal_id ORDER BY day DESC) - last_at, if(activities > 1, make_dt_interval(0), NULL)
)"""


def find_first_calls(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Return each deal's first call at or after creation and the time until it, omitting deals with no such call.

    ``first_contact_seconds`` is the elapsed time in whole seconds; ``first_contact_wait`` keeps fractional seconds.
    """
    calls = (
        _get_dated_activities(activities)
        .filter(f"type_id = {CALL}")
        .select("id", "deal_id", "created")
    )
    deal_creation_times = deals.selectExpr("id AS deal_id", "date_create")
    return (
        skew_safe_join(
            calls, deal_creation_times, ["deal_id"], "inner", spread_by=["id"]
        )
        .filter("created >= date_create")
        .groupBy("deal_id")
        .agg(
            F.min("created").alias("first_call_at"),
            F.min("date_create").alias("opened_at"),
        )
        .select(
            "deal_id",
            "first_call_at",
            whole_seconds_between("opened_at", "first_call_at").alias(
                "first_contact_seconds"
            ),
            seconds_between("opened_at", "first_call_at").alias("first_contact_wait"),
        )
    )


def aggregate_contact_days(activities: DataFrame) -> DataFrame:
    """Compute the first and last timestamps and activity count per deal and day. Supports streaming input."""
    return (
        _get_dated_activities(activities)
        .groupBy("deal_id", "day")
        .agg(
            F.expr("min(created) AS first_at"),
            F.expr("max(created) AS last_at"),
            F.expr("count(*) AS activities"),
        )
    )


def compute_longest_pauses(activities: DataFrame) -> DataFrame:
    """Compute ``longest_pause``, the longest interval between consecutive contact days, for each deal.

    Intraday gaps count as zero, and a deal with a single activity gets null. The result is exact at whole-day
    granularity and cheaper than :func:`find_longest_activity_gaps`.
    """
    return (
        aggregate_contact_days(activities)
        .selectExpr("deal_id", f"{_PAUSE_SQL} AS pause")
        .groupBy("deal_id")
        .agg(F.max("pause").alias("longest_pause"))
    )


def find_longest_activity_gaps(activities: DataFrame) -> DataFrame:
    """Find the longest gap between consecutive activities for each deal. Ties resolve to the earliest gap."""

    def build_gap_sql(start: str, end: str) -> str:
        # Negate the duration so that the minimum struct is the longest gap, with ties broken by earliest start.
        gap_struct = f"named_struct('shortness', {start} - {end}, 'start', {start}, 'end', {end})"
        return f"if({start} IS NULL, NULL, {gap_struct})"

    daily_stats = (
        _get_dated_activities(activities)
        .groupBy("deal_id", "day", "created")
        .count()
        .selectExpr(
            "*",
            "lag(created) OVER (PARTITION BY deal_id, day ORDER BY created) AS before",
        )
        .groupBy("deal_id", "day")
        .agg(
            F.expr("min(created) AS first_at"),
            F.expr("max(created) AS last_at"),
            F.expr(
                f"min({build_gap_sql('coalesce(before, if(count > 1, created, NULL))', 'created')}) AS within_day"
            ),
        )
    )
    return (
        daily_stats.selectExpr(
            "*", "lag(last_at) OVER (PARTITION BY deal_id ORDER BY day) AS before"
        )
        .groupBy("deal_id")
        .agg(
            F.expr(
                f"min(least(within_day, {build_gap_sql('before', 'first_at')})) AS gap"
            )
        )
        .select(
            "deal_id",
            whole_days_between("gap.start", "gap.end").alias("longest_silence_days"),
            F.expr("gap.start AS silence_start"),
            F.expr("gap.end AS silence_end"),
        )
    )


def compute_reply_times(activities: DataFrame) -> DataFrame:
    """Compute reply times for deals with incoming activities. A reply is the first strictly later outgoing activity."""
    directed_activities = activities.filter(f"direction IN ({INCOMING}, {OUTGOING})")
    return (
        compute_reply_times_and_pauses(directed_activities)
        .filter("incoming_count > 0")
        .drop("longest_pause")
    )


def compute_reply_times_and_pauses(activities: DataFrame) -> DataFrame:
    """Compute reply times and the longest pause for every deal with a timestamped activity.

    Returns the columns of both :func:`compute_reply_times` and :func:`compute_longest_pauses`.
    """
    # Most incoming activities are answered the same day. For the rest, sum the wait up to midnight, then add
    # the time until the first reply on a later day, which is the same for all of them.
    daily_stats = (
        _get_dated_activities(activities)
        .groupBy("deal_id", "day", "created")
        .agg(
            F.expr("count(*) AS activities"),
            F.expr(f"count_if(direction = {INCOMING}) AS incoming"),
            F.expr(f"min(created) FILTER (WHERE direction = {OUTGOING}) AS sent_at"),
        )
        .selectExpr("*", f"{_next_sent_at_sql('deal_id, day', 'created')} AS reply_at")
        .withColumn(
            "wait", seconds_between("created", f"coalesce(reply_at, {_END_OF_DAY})")
        )
        .groupBy("deal_id", "day")
        .agg(
            F.expr("min(created) AS first_at"),
            F.expr("max(created) AS last_at"),
            F.expr("sum(activities) AS activities"),
            F.expr("min(sent_at) AS sent_at"),
            F.expr("sum(if(reply_at IS NULL, 0, incoming)) AS answered"),
            F.expr("sum(if(reply_at IS NULL, 0, incoming * wait)) AS answered_seconds"),
            F.expr("sum(if(reply_at IS NULL, incoming, 0)) AS waiting"),
            F.expr("sum(if(reply_at IS NULL, incoming * wait, 0)) AS waiting_seconds"),
        )
    )
    return (
        daily_stats.selectExpr(
            "*",
            f"{_next_sent_at_sql('deal_id', 'day')} AS reply_at",
            f"{_PAUSE_SQL} AS pause",
        )
        .withColumn("rest", seconds_between(_END_OF_DAY, "reply_at"))
        .groupBy("deal_id")
        .agg(
            F.expr("sum(answered + waiting) AS incoming_count"),
            F.expr(
                "sum(answered + if(reply_at IS NULL, 0, waiting)) AS answered_count"
            ),
            F.expr(
                "sum(answered_seconds + coalesce(waiting_seconds + waiting * rest, 0)) AS seconds"
            ),
            F.expr("max(pause) AS longest_pause"),
        )
        .selectExpr(
            "* EXCEPT (seconds)",
            "try_divide(seconds, answered_count) AS avg_response_seconds",
        )
    )


def _next_sent_at_sql(partition: str, order: str) -> str:
    """Build SQL for the earliest ``sent_at`` among later rows. Sorting descending makes it a running minimum."""
    frame = "ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING"
    return f"min(sent_at) OVER (PARTITION BY {partition} ORDER BY {order} DESC {frame})"


def _get_dated_activities(activities: DataFrame) -> DataFrame:
    return (
        deal_activities(activities)
        .filter("created IS NOT NULL")
        .selectExpr("*", "cast(created AS date) AS day")
    )
