"""Sales and workload trends over time."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import outcome_counts, won_amount
from dealwright.functions.times import month_start, week_start
from dealwright.metrics.patterns import deal_activities

# 2^13 HyperLogLog registers give a standard error of about 1.2%.
_SKETCH_BITS = 13


def by_year(deals: DataFrame, by_currency: bool = False) -> DataFrame:
    """Aggregate deal count and total amount by creation year, newest first, including open and lost deals.

    Amounts are summed across currencies unless ``by_currency`` is set.
    """
    currency_columns = ["currency_id"] if by_currency else []
    return (
        deals.groupBy(
            F.expr("year(cast(date_create AS date)) AS deal_year"), *currency_columns
        )
        .agg(
            F.expr("count(*) AS deals_count"),
            F.expr("sum(opportunity) AS total_revenue"),
        )
        .orderBy(F.desc_nulls_first("deal_year"), *currency_columns)
    )


def by_week(deals: DataFrame) -> DataFrame:
    """Aggregate deals and their current outcomes by creation week, with the week-over-week change in deal count."""
    # The window is not partitioned, but it runs over only one row per calendar week.
    previous_week_expr = "sum(created_deals) OVER (ORDER BY week_start RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    change_expr = f"if(week_start IS NULL, NULL, created_deals - coalesce({previous_week_expr}, 0)) AS created_change"
    return (
        deals.groupBy(week_start("date_create").alias("week_start"))
        .agg(
            F.expr("count(*) AS created_deals"),
            *outcome_counts(),
            won_amount().alias("won_amount"),
        )
        .selectExpr("*", change_expr)
    )


def deals_touched(activities: DataFrame) -> DataFrame:
    """Estimate the distinct count of deals with activity per manager and month, with all subtotals.

    Activities are scanned once into one HyperLogLog sketch per manager and month. Subtotals are unions of
    those sketches and are marked by nulls in the grouping columns.
    """
    return (
        deal_activities(activities)
        .filter("responsible_id IS NOT NULL AND created IS NOT NULL")
        .groupBy("responsible_id", month_start("created").alias("month_start"))
        .agg(
            F.expr("count(*) AS activities"),
            F.hll_sketch_agg("deal_id", _SKETCH_BITS).alias("sketch"),
        )
        .cube("responsible_id", "month_start")
        .agg(
            F.expr("sum(activities) AS activities_count"),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS deals_estimate"),
        )
    )
