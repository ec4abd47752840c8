"""Model jobs over a folder of tables. Jobs that persist results write to ``output``, or to a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealwright.codes import DEFAULT_AS_OF
from dealwright.metrics.patterns import with_metrics
from dealwright.models import DEFAULT_TRAIN_BEFORE
from dealwright.models.close_date import (
    evaluate_duration_predictions,
    predict_durations,
)
from dealwright.models.coaching import generate_coaching_insights
from dealwright.models.coaching_replies import parse_latest_findings
from dealwright.models.forecast import FORECAST_INPUTS, forecast_open_deals
from dealwright.models.next_action import recommend_actions
from dealwright.models.segments import cluster_companies, describe_segments
from dealwright.models.stage_chances import compute_win_probabilities
from dealwright.models.text_classes import predict_email_classes, predict_sentiment
from dealwright.models.win_probability import evaluate_win_predictions, predict_wins
from dealwright.operators.enrichment import ModelLoader
from dealwright.reports.funnel import stage_transitions
from dealwright.sources.files import materialize
from dealwright.sources.json_lines import export_json
from dealwright.sources.warehouse import Warehouse, read_tables


def deal_forecast(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Forecast each open deal's win probability, risk and close date from similar closed deals.

    Results are upserted into ``deal_patterns``.
    """
    deal_metrics = with_metrics(
        *read_tables(spark, folder, "deals", "activities")
    ).select(*FORECAST_INPUTS)
    forecast = materialize(forecast_open_deals(materialize(deal_metrics)))
    Warehouse.for_query(spark, folder, output, as_of).upsert(
        "deal_patterns", forecast.drop("similar_deals")
    )
    return forecast


def predict_win_probability(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train the win classifier, export test metrics and upsert open deals' scores into ``deal_patterns``."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    predictions = predict_wins(
        *read_tables(spark, folder, "deals", "activities", "companies"), train_before
    )
    export_json(
        evaluate_win_predictions(predictions),
        warehouse.new_path("exports/win_probability_metrics"),
    )
    warehouse.upsert(
        "deal_patterns", predictions.filter("cohort = 'open'").drop("cohort", "label")
    )
    return predictions.drop("label")


def predict_close_date(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    train_before: datetime = DEFAULT_TRAIN_BEFORE,
) -> DataFrame:
    """Train the duration model, export test metrics and upsert open deals' close dates into ``deal_patterns``."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    predictions = predict_durations(
        *read_tables(spark, folder, "deals", "companies"), train_before
    )
    export_json(
        evaluate_duration_predictions(predictions),
        warehouse.new_path("exports/close_date_metrics"),
    )
    warehouse.upsert(
        "deal_patterns",
        predictions.filter("cohort = 'open'").select("deal_id", "predicted_close_date"),
    )
    return predictions.drop("length")


def learn_sentiment(
    spark: SparkSession, folder: str, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train a sentiment classifier on manual labels and score every activity text."""
    return predict_sentiment(
        *read_tables(spark, folder, "activities", "activity_labels"), train_before
    )


def learn_email_classes(
    spark: SparkSession, folder: str, train_before: datetime = DEFAULT_TRAIN_BEFORE
) -> DataFrame:
    """Train an e-mail classifier on manual labels and classify every e-mail."""
    return predict_email_classes(
        *read_tables(spark, folder, "activities", "activity_labels"), train_before
    )


def segment_companies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    count: int = 5,
) -> DataFrame:
    """Cluster customer companies into segments, and export each segment's size and win rate."""
    company_segments = cluster_companies(
        *read_tables(spark, folder, "companies", "deals", "activities"), count
    )
    path = Warehouse.for_query(spark, folder, output, as_of).new_path(
        "exports/company_segments"
    )
    export_json(describe_segments(company_segments), path)
    return company_segments.drop("lost_deals")


def stage_win_chances(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the probability that a deal in each stage is eventually won, from observed stage transitions."""
    deals, pages, stages = read_tables(
        spark, folder, "deals", "api_pages", "deal_stages"
    )
    return compute_win_probabilities(stage_transitions(deals, pages), stages)


def recommend_deal_actions(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_AS_OF
) -> DataFrame:
    """Recommend the next action and its deadline for each open deal, based on activities that preceded wins."""
    return recommend_actions(*read_tables(spark, folder, "deals", "activities"), as_of)


def manager_coaching_insights(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    load_model: ModelLoader | None = None,
) -> DataFrame:
    """Compare each manager's won and lost deals, optionally with an LLM, and upsert findings and advice."""
    managers, deals, activities = read_tables(
        spark, folder, "managers", "deals", "activities"
    )
    # Materialize because the upsert reads its input twice and the model must only be invoked once.
    insights = materialize(
        generate_coaching_insights(managers, deals, activities, load_model)
    )
    Warehouse.for_query(spark, folder, output, as_of).upsert(
        "manager_insights", insights
    )
    return insights


def load_coaching_findings(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Overwrite ``manager_findings`` with the findings from the latest complete LLM response for each manager."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    warehouse.replace(
        "manager_findings",
        parse_latest_findings(
            *map(warehouse.require, ("coaching_responses", "managers"))
        ),
    )
    return warehouse.read("manager_findings")
