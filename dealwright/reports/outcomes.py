"""Win/loss analysis reports for deals."""

from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import (
    IS_CLOSED,
    IS_LOST,
    IS_WON,
    closed_win_rate,
    outcome_counts,
    percent,
    won_amount,
)
from dealwright.metrics.patterns import deal_activities
from dealwright.operators.ordered import with_previous
from dealwright.operators.skew import skew_safe_join, split_hot_keys
from dealwright.sources.pages import with_fields

COMPARISON_METRICS = (
    "total_activities",
    "meetings_count",
    "calls_count",
    "tasks_count",
    "emails_count",
    "messages_count",
    "touches_count",
    "total_call_duration",
    "days_to_close",
    "opportunity",
)

# Hypothesized ideal deal profile: hypothesis name -> (metric, lower bound, upper bound).
IDEAL_DEAL_RANGES = {
    "calls": ("calls_count", 8, 12),
    "meetings": ("meetings_count", 2, 3),
    "cycle_days": ("days_to_close", 14, 21),
}


def win_rate_by_segment(deals: DataFrame, companies: DataFrame) -> DataFrame:
    """Compute the win rate overall and by manager, UTM source and company type in one pass over the deals."""
    company_types = companies.selectExpr("id AS company_id", "company_type")
    segments_expr = """stack(4,
        'overall', NULL, 'manager', string(assigned_by_id), 'utm_source', utm_source, 'company_type', company_type
    ) AS (dimension, segment)"""
    return (
        skew_safe_join(deals, company_types, ["company_id"], "left", spread_by=["id"])
        .selectExpr(segments_expr, "stage_semantic_id", "opportunity")
        .groupBy("dimension", "segment")
        .agg(
            F.expr("count(*) AS total_deals"),
            *outcome_counts(),
            won_amount().alias("won_amount"),
        )
        .select(
            F.expr("* EXCEPT (won_amount)"),
            closed_win_rate().alias("win_rate"),
            "won_amount",
        )
    )


def compare_metrics_by_outcome(
    deal_metrics: DataFrame,
    metrics: Sequence[str] = COMPARISON_METRICS,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute each metric's mean for won and for lost deals, and its correlation with winning.

    ``strength_rank`` ranks the metrics by absolute correlation within each ``by`` group.
    """
    stack_args = ", ".join(f"'{metric}', double({metric})" for metric in metrics)
    has_variance = "min(value) < max(value) AND min(won) < max(won)"
    pearson_expr = (
        "try_divide(covar_pop(value, won), stddev_pop(value) * stddev_pop(won))"
    )
    partition_clause = f"PARTITION BY {', '.join(by)}" if by else ""
    rank_order = "round(abs(correlation), 9) DESC NULLS LAST, metric"
    return (
        deal_metrics.filter(IS_CLOSED)
        .selectExpr(
            *by,
            f"int({IS_WON}) AS won",
            f"stack({len(metrics)}, {stack_args}) AS (metric, value)",
        )
        .selectExpr(*by, "metric", "value", "if(value IS NULL, NULL, won) AS won")
        .unionByName(
            _placeholder_rows(deal_metrics, "metric", () if by else metrics),
            allowMissingColumns=True,
        )
        .groupBy(*by, "metric")
        .agg(
            F.expr("count_if(won = 1) AS won_deals"),
            F.expr("count_if(won = 0) AS lost_deals"),
            F.expr("avg(value) FILTER (WHERE won = 1) AS won_mean"),
            F.expr("avg(value) FILTER (WHERE won = 0) AS lost_mean"),
            F.expr(f"if({has_variance}, {pearson_expr}, NULL) AS correlation"),
        )
        .selectExpr(
            "* EXCEPT (correlation)",
            "won_mean - lost_mean AS difference",
            "correlation",
            f"row_number() OVER ({partition_clause} ORDER BY {rank_order}) AS strength_rank",
        )
    )


def check_hypotheses(
    deal_metrics: DataFrame,
    ideal_ranges: Mapping[str, tuple[str, int, int]] = IDEAL_DEAL_RANGES,
) -> DataFrame:
    """Compute the win rate and lift of closed deals below, within and above each hypothesized ideal range."""
    stack_args = ", ".join(
        f"'{name}', CASE WHEN {metric} < {lower_bound} THEN 'below' WHEN {metric} <= {upper_bound} THEN 'within' "
        f"WHEN {metric} > {upper_bound} THEN 'above' END"
        for name, (metric, lower_bound, upper_bound) in ideal_ranges.items()
    )
    band_placeholders = _placeholder_rows(
        deal_metrics, "hypothesis", ideal_ranges
    ).selectExpr("*", "explode(array('below', 'within', 'above')) AS band")
    hypothesis_window = "OVER (PARTITION BY hypothesis)"
    return (
        deal_metrics.filter(IS_CLOSED)
        .selectExpr(
            f"{IS_WON} AS won",
            f"stack({len(ideal_ranges)}, {stack_args}) AS (hypothesis, band)",
        )
        .filter("band IS NOT NULL")
        .unionByName(band_placeholders, allowMissingColumns=True)
        .groupBy("hypothesis", "band")
        .agg(F.expr("count(won) AS closed_deals"), F.expr("count_if(won) AS won_deals"))
        .withColumn("win_rate", percent("won_deals", "closed_deals"))
        .withColumn(
            "overall",
            percent(
                f"sum(won_deals) {hypothesis_window}",
                f"sum(closed_deals) {hypothesis_window}",
            ),
        )
        .selectExpr("* EXCEPT (overall)", "try_divide(win_rate, overall) AS lift")
    )


def closed_deal_steps(
    deals: DataFrame, activities: DataFrame, step_expr: str, depth: int
) -> DataFrame:
    """Return the activities of closed deals with ``depth`` lagged values of the SQL expression ``step_expr``.

    Activities without a creation time or type are excluded.
    """
    steps = (
        deal_activities(activities)
        .filter("created IS NOT NULL AND type_id IS NOT NULL")
        .select("id", "deal_id", "created", "type_id", "direction")
    )
    closed_deals = deals.filter(IS_CLOSED).selectExpr(
        "id AS deal_id", "stage_semantic_id", "date_create"
    )
    regular_df, hot_df = split_hot_keys(steps, "deal_id")
    regular_df = regular_df.join(closed_deals, "deal_id")
    hot_df = skew_safe_join(
        hot_df, closed_deals, ["deal_id"], "inner", spread_by=["id"], key_source=steps
    )
    # A bulk import can give many activities the same timestamp, so the finer slice also partitions by id range.
    slices = ["cast(created AS date)", "struct(created, shiftright(id, 12))"]
    add_lag_columns = partial(
        with_previous,
        key="deal_id",
        order=["created", "id"],
        value=step_expr,
        depth=depth,
    )
    return add_lag_columns(regular_df).unionByName(
        add_lag_columns(hot_df, slices=slices)
    )


def activity_sequences(deals: DataFrame, activities: DataFrame) -> DataFrame:
    """Compute occurrences, deal outcomes and win rate for each sequence of three consecutive activity types."""
    sequence_columns = ("first_type", "second_type", "third_type")
    return (
        closed_deal_steps(deals, activities, "type_id", depth=2)
        .filter("previous_2 IS NOT NULL")
        .withColumnsRenamed(
            dict(zip(("previous_2", "previous_1", "type_id"), sequence_columns))
        )
        .groupBy(*sequence_columns, "deal_id", "stage_semantic_id")
        .count()
        .groupBy(*sequence_columns)
        .agg(F.expr("sum(count) AS occurrences"), *outcome_counts())
        .withColumn("win_rate", percent("won_deals", "(won_deals + lost_deals)"))
    )


def loss_reasons(deals: DataFrame) -> DataFrame:
    """Aggregate lost deal count and amount by recorded reason and currency, most frequent first."""
    # Wrap the currency in a struct to make the join key null-safe.
    lost_deals = deals.filter(IS_LOST).selectExpr(
        "*", "struct(currency_id) AS currency"
    )
    reasons = (
        with_fields(lost_deals, ["ADDITIONAL_INFO"])
        .groupBy(
            F.expr("nullif(trim(lower(fields.ADDITIONAL_INFO)), '') AS reason"),
            "currency",
        )
        .agg(
            F.expr("count(*) AS lost_deals"), F.expr("sum(opportunity) AS lost_amount")
        )
    )
    # Reasons are free text and may have high cardinality, so join the totals instead of using a window.
    currency_totals = lost_deals.groupBy("currency").count()
    return (
        skew_safe_join(
            reasons,
            currency_totals,
            ["currency"],
            "inner",
            spread_by=["reason"],
            key_source=lost_deals,
        )
        .selectExpr(
            "reason",
            "currency.currency_id",
            "lost_deals",
            "lost_amount",
            "lost_deals / count AS deal_share",
        )
        .orderBy(F.desc("lost_deals"), F.desc("lost_amount"), "reason", "currency_id")
    )


def _placeholder_rows(df: DataFrame, column: str, names: Sequence[str]) -> DataFrame:
    """Build one row per name, to union into an aggregation's input so that names without data still get a group."""
    names_array = F.lit(list(names)).cast("array<string>")
    return df.sparkSession.range(1, numPartitions=1).select(
        F.explode(names_array).alias(column)
    )
