"""Classifiers for activity texts, trained on manual labels."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import EMAIL
from dealwright.functions.stemming import fold_yo
from dealwright.functions.times import time_literal
from dealwright.functions.tokens import words
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize
from dealwright.text.sentiment import activity_texts

# A word is selected as a feature if its G statistic is this many standard deviations above the value expected
# under independence. With little labelled data few words qualify, so the top-ranked words are always kept.
_SELECTION_DEVIATIONS = 4
MIN_VOCABULARY = 50

# Weight of a word's overall frequency when smoothing its per-class frequency, to tolerate label noise.
_SMOOTHING = 0.1


def predict_sentiment(
    activities: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Score every activity text: ``sentiment`` is the expected value of the label, from -1 to 1."""
    texts = activity_texts(repartition_small_input(activities, "id"))
    return classify(
        texts, with_cohorts(texts, labels, "sentiment", train_before), "signum(label)"
    ).selectExpr(
        "activity_id",
        "cohort",
        "label",
        "least(greatest(coalesce(expected, 0), -1), 1) AS sentiment",
        "coalesce(int(signum(predicted)), 0) AS predicted_label",
    )


def predict_email_classes(
    activities: DataFrame, labels: DataFrame, train_before: datetime
) -> DataFrame:
    """Classify every e-mail by its subject and description."""
    emails = repartition_small_input(activities.filter(f"type_id = {EMAIL}"), "id")
    texts = emails.selectExpr("*", "concat_ws(' ', subject, description) AS text")
    predictions = classify(
        texts, with_cohorts(texts, labels, "email_class", train_before)
    )
    return predictions.selectExpr(
        "activity_id", "cohort", "label", "predicted AS predicted_class", "confidence"
    )


def with_cohorts(
    activities: DataFrame, labels: DataFrame, label_column: str, train_before: datetime
) -> DataFrame:
    """Assign each ``activity_id`` a ``label`` and a ``cohort``: train, test or other.

    The label is null if the activity is unlabelled or its labels conflict.
    """
    consensus_labels = (
        labels.filter(f"{label_column} IS NOT NULL")
        .groupBy("activity_id")
        .agg(
            F.expr(
                f"if(min({label_column}) = max({label_column}), min({label_column}), NULL) AS label"
            )
        )
    )
    cohort_sql = f"""CASE
        WHEN label IS NOT NULL AND created < {time_literal(train_before)} THEN 'train'
        WHEN label IS NOT NULL AND created IS NOT NULL THEN 'test'
        ELSE 'other'
    END AS cohort"""
    activity_dates = activities.selectExpr("id AS activity_id", "created")
    return activity_dates.join(consensus_labels, "activity_id", "left").selectExpr(
        "activity_id", "label", cohort_sql
    )


def classify(
    texts: DataFrame,
    cohorts: DataFrame,
    value: str = "0",
    min_vocabulary: int = MIN_VOCABULARY,
) -> DataFrame:
    """Fit naive Bayes on the ``train`` cohort to predict ``label`` from ``text``, and score all texts.

    Adds three columns to ``cohorts``: ``predicted`` (the most probable label), ``confidence`` (its probability) and
    ``expected`` (the expected value of the SQL expression ``value`` over the labels). All are null if there is no
    training data.

    Only words associated with the label are used as features, which avoids overfitting to names and label noise.
    The model is a DataFrame of (word, label) pairs, so it scales to any number of either. The top ``min_vocabulary``
    words are kept even if weakly associated, since few words are significant in a small training set.
    """
    cohorts = materialize(cohorts)
    distinct_words = F.array_distinct(words(fold_yo(F.lower("text"))))
    tokens = texts.select(
        F.col("id").alias("activity_id"), distinct_words.alias("words")
    )
    training = cohorts.filter("cohort = 'train'").select("activity_id", "label")
    class_sizes = training.groupBy("label").agg(F.count("*").alias("size"))
    weights = materialize(
        _compute_word_weights(
            _explode_words(tokens.join(training, "activity_id")),
            class_sizes,
            min_vocabulary,
        )
    )

    # A label's base odds are its class size times the probability that its texts contain no feature word.
    classes = materialize(
        class_sizes.join(
            weights.groupBy("label").agg(F.sum("count").alias("uses")), "label", "left"
        ).selectExpr(
            "label",
            f"double({value}) AS value",
            f"ln(size) - {1 - _SMOOTHING}D * coalesce(uses, 0) / size AS base",
        )
    )
    default_label, max_base_log_odds = classes.selectExpr(
        "min_by(label, struct(-base, label))", "max(base)"
    ).first()
    odds = F.exp(F.col("base") - F.lit(max_base_log_odds))
    base_odds, base_value = classes.agg(
        F.sum(odds), F.sum(odds * F.col("value"))
    ).first()
    model = materialize(
        skew_safe_join(
            weights.drop("count"), classes, ["label"], "inner", spread_by=["word"]
        )
    )

    # Only labels paired with a text's words rise above their base odds. Scale by the maximum to avoid overflow.
    evidence = (
        skew_safe_join(
            _explode_words(tokens), model, ["word"], "inner", spread_by=["activity_id"]
        )
        .groupBy("activity_id", "label", "base", "value")
        .agg(F.expr("base + sum(weight) AS log_odds"))
        .withColumn(
            "best",
            F.greatest(
                F.lit(max_base_log_odds),
                F.expr("max(log_odds) OVER (PARTITION BY activity_id)"),
            ),
        )
        .selectExpr("*", "exp(log_odds - best) - exp(base - best) AS gain")
        .groupBy("activity_id", "best")
        .agg(
            F.expr("min(label) FILTER (WHERE log_odds = best) AS best_label"),
            F.expr(f"double(sum({_to_decimal_sql('gain')})) AS gain"),
            F.expr(f"double(sum({_to_decimal_sql('gain * value')})) AS value_gain"),
        )
    )
    scale = F.coalesce(F.exp(F.lit(max_base_log_odds) - F.col("best")), F.lit(1.0))
    total_odds = scale * F.lit(base_odds) + F.col("gain")
    output_columns = {
        "predicted": F.coalesce("best_label", F.lit(default_label)),
        "confidence": F.round(1 / total_odds, 9),
        "expected": (scale * F.lit(base_value) + F.col("value_gain")) / total_odds,
    }
    return (
        cohorts.join(evidence, "activity_id", "left")
        .fillna(0, ["gain", "value_gain"])
        .withColumns(output_columns)
    )


def _explode_words(tokens: DataFrame) -> DataFrame:
    return tokens.selectExpr("* EXCEPT (words)", "explode_outer(words) AS word").filter(
        "word IS NOT NULL"
    )


def _to_decimal_sql(expression: str) -> str:
    """Build a SQL cast to decimal, so that sums are order-independent and identical texts get identical scores."""
    return f"cast({expression} AS decimal(18,14))"


def _compute_word_weights(
    labelled_words: DataFrame, class_sizes: DataFrame, min_vocabulary: int
) -> DataFrame:
    """Select feature words and return the count and log-odds weight of each observed (word, label) pair.

    A word is selected if a G-test shows that its label distribution differs from the class priors.
    """
    n_classes, n_texts = class_sizes.agg(F.count("*"), F.sum("size")).first()
    priors = class_sizes.select(
        "label", (F.col("size") / F.lit(n_texts)).alias("prior")
    )
    pair_counts = labelled_words.groupBy("word", "label").count()
    pair_counts = materialize(
        skew_safe_join(pair_counts, priors, ["label"], "inner", spread_by=["word"])
    )
    dof = max(n_classes - 1, 1)
    g_statistic_sql = (
        "2 * (sum(count * ln(count / prior)) - sum(count) * ln(sum(count)))"
    )
    candidates = (
        pair_counts.groupBy("word")
        .agg(
            F.expr(f"round({g_statistic_sql}, 6) AS statistic"),
            F.expr("sum(count) AS texts"),
        )
        .filter(f"texts > 1 AND statistic > {dof}")
    )
    top_words = candidates.orderBy(F.desc("statistic"), "word").limit(min_vocabulary)
    significant_words = candidates.filter(
        F.col("statistic") >= dof + _SELECTION_DEVIATIONS * math.sqrt(2 * dof)
    )
    weight_sql = f"log1p({(1 - _SMOOTHING) / _SMOOTHING}D * count / texts / prior)"
    selected_pairs = pair_counts.join(
        top_words.union(significant_words).distinct(), "word"
    )
    return selected_pairs.selectExpr(
        "word", "label", "count", f"{_to_decimal_sql(weight_sql)} AS weight"
    )
