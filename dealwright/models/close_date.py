"""Predict deal duration from features available at creation time."""

from datetime import datetime

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_CLOSED, IS_OPEN
from dealwright.functions.times import time_literal
from dealwright.models.features import with_deal_features
from dealwright.sources.files import materialize

# Equivalent sample size of the prior on the weights, so regularization weakens as the training set grows.
_PRIOR_STRENGTH = 3.0
_MAX_ITERATIONS = 40


def predict_durations(
    deals: DataFrame, companies: DataFrame, train_before: datetime
) -> DataFrame:
    """Predict days to close for open deals and for closed deals created on or after ``train_before`` (``test``).

    The regression target is the log duration, so feature effects are multiplicative and predictions reflect the
    typical duration rather than a mean inflated by outliers. The ``length`` column holds the actual duration.
    """
    duration_sql = "datediff(cast(closedate AS date), cast(date_create AS date))"
    cohort_sql = f"""CASE
        WHEN {IS_OPEN} THEN 'open'
        WHEN {IS_CLOSED} AND {duration_sql} >= 0 THEN if(date_create < {time_literal(train_before)}, 'train', 'test')
    END AS cohort"""
    features_df = materialize(
        with_deal_features(deals.filter("date_create IS NOT NULL"), companies)
        .selectExpr(
            "id AS deal_id",
            cohort_sql,
            "date_create",
            f"{duration_sql} AS length",
            "features",
        )
        .filter("cohort IS NOT NULL")
    )
    train_df = features_df.filter("cohort = 'train'").withColumn(
        "label", F.log1p("length")
    )
    scoring_df = features_df.filter("cohort != 'train'")
    train_count, min_days, max_days = train_df.selectExpr(
        "count(*)", "coalesce(min(length), 0)", "coalesce(max(length), 0)"
    ).first()
    if min_days < max_days:
        estimator = LinearRegression(
            regParam=_PRIOR_STRENGTH / train_count,
            standardization=False,
            maxIter=_MAX_ITERATIONS,
            tol=1e-4,
        )
        scoring_df = estimator.fit(train_df).transform(scoring_df)
        predicted_days_sql = (
            f"int(least(greatest(round(expm1(prediction)), {min_days}), {max_days}))"
        )
    else:
        predicted_days_sql = str(min_days)
    return scoring_df.selectExpr(
        "deal_id",
        "cohort",
        f"{predicted_days_sql} AS predicted_days",
        "date_add(cast(date_create AS date), predicted_days) AS predicted_close_date",
        "length",
    )


def evaluate_duration_predictions(predictions: DataFrame) -> DataFrame:
    """Return one row with the test cohort's size and mean absolute error in days."""
    return predictions.filter("cohort = 'test'").selectExpr(
        "count(*) AS test_deals",
        "avg(abs(predicted_days - length)) AS mean_absolute_error",
    )
