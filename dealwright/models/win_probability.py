"""Win probability prediction using logistic regression on deal and communication features."""

from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_CLOSED, IS_OPEN, IS_WON
from dealwright.functions.times import time_literal
from dealwright.metrics.patterns import with_metrics
from dealwright.metrics.signals import SIGNALS, with_timing
from dealwright.models.features import with_deal_features
from dealwright.sources.files import materialize, scratch_path

# Strength of the coefficient prior as an equivalent number of deals; regularisation weakens as training data grows.
_PRIOR_STRENGTH = 8.0
_MAX_ITERATIONS = 40

_COMMUNICATION_FEATURES = {
    **{name: f"int({condition})" for name, condition in SIGNALS.items()},
    **{
        name: f"log1p({name})"
        for name in ("calls_count", "emails_count", "meetings_count", "touches_count")
    },
    "call_share": "try_divide(calls_count, total_activities)",
    "email_share": "try_divide(emails_count, total_activities)",
    "incoming_share": "try_divide(calls_incoming + emails_incoming, total_activities)",
    "call_minutes": "log1p(greatest(mean_call_seconds, 0) / 60)",
    "hours_to_first_call": "log10(1 + first_contact_seconds / 3600)",
}


def predict_wins(
    deals: DataFrame,
    activities: DataFrame,
    companies: DataFrame,
    train_before: datetime,
) -> DataFrame:
    """Score open deals and the ``test`` cohort: closed deals created at or after ``train_before``.

    The model is trained only on closed deals created earlier. If they do not include both outcomes, every deal
    gets their Laplace-smoothed win rate. ``label`` is 1 for a won deal.
    """
    cutoff = time_literal(train_before)
    cohort_sql = f"""CASE
        WHEN {IS_OPEN} THEN 'open'
        WHEN {IS_CLOSED} AND date_create < {cutoff} THEN 'train'
        WHEN {IS_CLOSED} AND date_create >= {cutoff} THEN 'test'
    END AS cohort"""
    deal_metrics = with_timing(with_metrics(deals, activities), deals, activities)
    dataset = materialize(
        with_deal_features(deal_metrics, companies, _COMMUNICATION_FEATURES)
        .selectExpr("deal_id", cohort_sql, f"double({IS_WON}) AS label", "features")
        .filter("cohort IS NOT NULL")
    )
    training = dataset.filter("cohort = 'train'")
    deals_to_score = dataset.filter("cohort != 'train'")
    n_train, n_won = training.selectExpr("count(*)", "count_if(label = 1)").first()
    if 0 < n_won < n_train:
        estimator = LogisticRegression(
            regParam=_PRIOR_STRENGTH / n_train,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        predictions = _fit_without_summary(estimator, training).transform(
            deals_to_score
        )
        predictions = predictions.withColumn(
            "win_probability", vector_to_array("probability")[1]
        )
    else:
        predictions = deals_to_score.withColumn(
            "win_probability", F.lit((n_won + 1) / (n_train + 2))
        )
    return predictions.selectExpr(
        "deal_id",
        "cohort",
        "win_probability",
        "1 - win_probability AS risk_score",
        "label",
    )


def _fit_without_summary(
    estimator: LogisticRegression, training: DataFrame
) -> LogisticRegressionModel:
    """Fit the model, then save and reload it to drop its training summary.

    The summary references the SparkSession, which cannot be serialized to executors once any of its jobs has
    observed metrics.
    """
    path = scratch_path(training.sparkSession, "model")
    estimator.fit(training).save(path)
    return LogisticRegressionModel.load(path)


def evaluate_win_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test cohort's size, mean squared error and area under the ROC curve."""
    # Scores are rounded to four decimal places, which bounds the unpartitioned window at 10,001 rows.
    return (
        predictions.filter("cohort = 'test'")
        .groupBy(F.round("win_probability", 4).alias("score"))
        .agg(
            F.expr("sum(label) AS won"),
            F.expr("sum(1 - label) AS lost"),
            F.expr("sum(pow(win_probability - label, 2)) AS squared_error"),
        )
        .selectExpr("*", "sum(lost) OVER (ORDER BY score) - lost / 2 AS lost_below")
        .selectExpr(
            "coalesce(bigint(sum(won + lost)), 0) AS test_deals",
            "sum(squared_error) / sum(won + lost) AS mean_squared_error",
            "try_divide(sum(won * lost_below), sum(won) * sum(lost)) AS area_under_roc",
        )
    )
