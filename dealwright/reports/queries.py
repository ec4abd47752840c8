"""Sales reports over a warehouse folder. Metrics are computed on demand, so no other job has to run first."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealwright.codes import DEFAULT_AS_OF
from dealwright.metrics.patterns import (
    filter_activities_by_deals,
    deal_patterns,
    with_metrics,
)
from dealwright.reports import calls, deals, funnel, managers, outcomes, touches, trends
from dealwright.reports.views import (
    ANALYTICS_VIEW,
    LEADERBOARD_VIEW,
    register_temp_view,
)
from dealwright.schemas import PARENT_TABLES
from dealwright.sources.files import materialize
from dealwright.sources.json_lines import export_json
from dealwright.sources.warehouse import Warehouse, read_tables, read_tables_by_name


def deals_analytics(spark: SparkSession, folder: str) -> DataFrame:
    """Return all deals with their metrics and manager, contact and company names, and register a temp view."""
    deals_df, activities_df = read_tables(spark, folder, "deals", "activities")
    scores_df = (
        Warehouse(spark, folder)
        .read("deal_patterns")
        .select("deal_id", "sentiment_score", "win_probability")
    )
    patterns_df = deal_patterns(deals_df, activities_df).join(
        scores_df, "deal_id", "left"
    )
    return register_temp_view(
        deals.build_analytics_view(
            deals_df, patterns_df, **read_tables_by_name(spark, folder, *PARENT_TABLES)
        ),
        ANALYTICS_VIEW,
    )


def closed_deal_features(spark: SparkSession, folder: str) -> DataFrame:
    """Return each won or lost deal with its amount, communication metrics and manager."""
    deals_df, activities_df = read_tables(spark, folder, "deals", "activities")
    return deals.closed_features(
        with_metrics(
            _with_parent_names(spark, folder, deals_df, "managers"), activities_df
        )
    )


def stale_deals(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Return open deals with fewer than five touches and no activity for more than seven days."""
    return deals.find_stale_deals(_read_deals_with_metrics(spark, folder), as_of)


def export_outcome_samples(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    size: int = 100,
) -> DataFrame:
    """Export samples of won and lost deals as JSON, one folder per outcome, then read back and return the export."""
    deals_df, activities_df = read_tables(spark, folder, "deals", "activities")
    sample_df = materialize(deals.sample_by_outcome(deals_df.drop("raw_data"), size))
    sample_activities_df = filter_activities_by_deals(
        activities_df, sample_df.selectExpr("id AS deal_id")
    )
    export_df = deals.select_export_features(
        with_metrics(
            _with_parent_names(spark, folder, sample_df, *PARENT_TABLES),
            sample_activities_df,
        )
    )
    path = Warehouse.for_query(spark, folder, output, as_of).new_path(
        "exports/outcome_samples"
    )
    return export_json(export_df, path, "outcome")


def manager_leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each manager's deal count, wins, win rate, revenue and mean effort, and register a temp view."""
    return register_temp_view(_leaderboard(spark, folder), LEADERBOARD_VIEW)


def top_managers(
    spark: SparkSession, folder: str, size: int = 10, unrated_first: bool = True
) -> DataFrame:
    """Return the managers with the highest win rate."""
    return managers.top_by_win_rate(_leaderboard(spark, folder), size, unrated_first)


def manager_win_share(spark: SparkSession, folder: str) -> DataFrame:
    """Return each assignee's wins as a share of all their deals, including open deals."""
    return managers.win_share(*read_tables(spark, folder, "deals"))


def manager_quality_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Return each assignee's time to first contact, communication regularity and data completeness."""
    return managers.quality_scorecard(
        *read_tables(spark, folder, "deals", "activities")
    )


def won_deal_averages(spark: SparkSession, folder: str) -> DataFrame:
    """Return the average touches, calls, emails, days to close and call minutes of won deals."""
    return touches.won_averages(_read_deals_with_metrics(spark, folder))


def won_deals_by_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and average amount of won deals by touch count."""
    return touches.won_by_touches(_read_deals_with_metrics(spark, folder))


def win_rate_by_touches(spark: SparkSession, folder: str) -> DataFrame:
    """Return the win rate by touch count."""
    return touches.win_rates(_read_deals_with_metrics(spark, folder))


def touch_distribution(spark: SparkSession, folder: str) -> DataFrame:
    """Return total and won deal counts by touch count, for deals with at least one touch."""
    return touches.distribution(_read_deals_with_metrics(spark, folder))


def call_hour_success(spark: SparkSession, folder: str) -> DataFrame:
    """Return the hours of the day whose calls most often belong to won deals."""
    return calls.success_by_hour(*read_tables(spark, folder, "activities", "deals"))


def call_hour_duration(spark: SparkSession, folder: str) -> DataFrame:
    """Return the count and average duration of answered calls by hour of day."""
    return calls.duration_by_hour(*read_tables(spark, folder, "activities"))


def call_reach_by_weekday_hour(spark: SparkSession, folder: str) -> DataFrame:
    """Return the connect rate of outgoing calls by weekday and hour."""
    return calls.reach_by_weekday_hour(*read_tables(spark, folder, "activities"))


def approx_call_duration_quantiles(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate median and upper quantiles of call duration per manager and direction."""
    return calls.duration_quantiles(*read_tables(spark, folder, "activities"))


def deals_by_year(
    spark: SparkSession, folder: str, by_currency: bool = False
) -> DataFrame:
    """Return the deal count and total amount by creation year."""
    return trends.by_year(*read_tables(spark, folder, "deals"), by_currency)


def weekly_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return created, won and lost deal counts and the amount won by creation week."""
    return trends.by_week(*read_tables(spark, folder, "deals"))


def approx_deals_touched(spark: SparkSession, folder: str) -> DataFrame:
    """Return the approximate distinct count of deals with activity per manager and month, with totals."""
    return trends.deals_touched(*read_tables(spark, folder, "activities"))


def win_rate_by_segment(spark: SparkSession, folder: str) -> DataFrame:
    """Return the win rate overall and by manager, UTM source and company type."""
    return outcomes.win_rate_by_segment(
        *read_tables(spark, folder, "deals", "companies")
    )


def won_lost_contrast(spark: SparkSession, folder: str) -> DataFrame:
    """Compare won and lost deals on ten metrics, including each metric's correlation with winning."""
    return outcomes.compare_metrics_by_outcome(_read_deals_with_metrics(spark, folder))


def sales_hypothesis_check(spark: SparkSession, folder: str) -> DataFrame:
    """Check the hypothesized ideal deal (8-12 calls, 2-3 meetings, 14-21 days) against actual outcomes."""
    return outcomes.check_hypotheses(_read_deals_with_metrics(spark, folder))


def winning_activity_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Return sequences of three consecutive activity types with the win rate of the deals that contain them."""
    return outcomes.activity_sequences(
        *read_tables(spark, folder, "deals", "activities")
    )


def loss_reasons(spark: SparkSession, folder: str) -> DataFrame:
    """Return the lost deal count and amount by recorded reason and currency."""
    return outcomes.loss_reasons(*read_tables(spark, folder, "deals"))


def stage_funnel(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deal count and amount per stage of each funnel, and the share of deals at or past that stage."""
    return funnel.stage_funnel(*read_tables(spark, folder, "deals", "deal_stages"))


def stage_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Return stage transitions reconstructed from successive API polls."""
    return funnel.stage_transitions(*read_tables(spark, folder, "deals", "api_pages"))


def _read_deals_with_metrics(spark: SparkSession, folder: str) -> DataFrame:
    return with_metrics(*read_tables(spark, folder, "deals", "activities"))


def _leaderboard(spark: SparkSession, folder: str) -> DataFrame:
    return managers.leaderboard(
        *read_tables(spark, folder, "managers"), _read_deals_with_metrics(spark, folder)
    )


def _with_parent_names(
    spark: SparkSession, folder: str, rows: DataFrame, *parents: str
) -> DataFrame:
    return deals.with_parent_names(rows, **read_tables_by_name(spark, folder, *parents))
