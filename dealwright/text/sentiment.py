"""Sentiment scoring of communications, from -1 to 1, with pluggable scorers."""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.codes import OWNER_DEAL
from dealwright.functions.times import month_start, time_literal
from dealwright.metrics.patterns import deal_activities, left_join_to_deals
from dealwright.metrics.tallies import IncrementalAggregate
from dealwright.metrics.upkeep import refresh_deals
from dealwright.operators.enrichment import ModelLoader, invoke_model
from dealwright.operators.phrases import filter_rules_by_kind, with_matches
from dealwright.operators.skew import repartition_small_input
from dealwright.schemas import UPDATE_TIMESTAMP_COLUMN
from dealwright.sources.upkeep import Derivation
from dealwright.sources.warehouse import Warehouse
from dealwright.text.replies import (
    DEFAULT_NUM_BATCHES,
    CachedModel,
    digest_bytes,
    text_digest,
)

# Takes a DataFrame with a unique ``id`` and a ``text``, and adds ``sentiment`` and ``sentiment_error``. Both are
# null when ``text`` is null.
Scorer = Callable[[DataFrame], DataFrame]

HAS_TEXT = "description IS NOT NULL"

DEAL_SCORES = IncrementalAggregate(
    "sentiment_tallies",
    ["sentiment"],
    [
        "count(sentiment) AS scored_count",
        "count_if(sentiment > 0) AS positive_count",
        "sum(sentiment) AS score_sum",
    ],
    from_tallies=lambda partial_aggs: partial_aggs.groupBy("deal_id").agg(
        F.expr("sum(scored_count) AS scored_count"),
        F.expr("try_divide(sum(score_sum), sum(scored_count)) AS sentiment_score"),
        F.expr("try_divide(sum(positive_count), sum(scored_count)) AS positive_ratio"),
    ),
    from_activities=lambda activities: deal_activities(activities)
    .groupBy("deal_id")
    .agg(*sentiment_aggregates()),
)

_DEAL_SENTIMENT = Derivation(
    "deal_sentiment",
    "deal_patterns",
    {"deals": (), "deleted_deals": (), "activities": DEAL_SCORES.followed},
)


def with_text(activities: DataFrame) -> DataFrame:
    """Add the ``text`` to score and its ``text_source``: the transcript if non-empty, otherwise the description.

    ``text`` is null for activities without a description.
    """
    return activities.selectExpr(
        "*",
        f"CASE WHEN {HAS_TEXT} THEN if(call_transcript != '', call_transcript, description) END AS text",
        "if(call_transcript != '', 'transcript', 'description') AS text_source",
    )


def activity_texts(activities: DataFrame) -> DataFrame:
    """Return the activities that have text, adding the text columns and ``deal_id`` (null unless owned by a deal)."""
    deal_id_expr = f"if(owner_type_id = {OWNER_DEAL}, owner_id, NULL) AS deal_id"
    return with_text(activities.filter(HAS_TEXT)).selectExpr("*", deal_id_expr)


def phrase_scorer(phrase_rules: DataFrame) -> Scorer:
    """Build a scorer: (positive - negative) / (positive + negative) over distinct matched phrases, or 0 if none."""
    rules = filter_rules_by_kind(phrase_rules, "sentiment").filter(
        "label IN ('positive', 'negative')"
    )
    net_positive = "2 * size(array_remove(matches.label, 'negative')) - size(matches)"
    score_expr = f"CASE WHEN text IS NOT NULL THEN ({net_positive}) / greatest(size(matches), 1) END"

    def score(df: DataFrame) -> DataFrame:
        columns = {
            "sentiment": F.expr(score_expr),
            "sentiment_error": F.expr("string(NULL)"),
        }
        return with_matches(df, ["text"], rules).withColumns(columns).drop("matches")

    return score


def model_scorer(load_model: ModelLoader) -> Scorer:
    """Build a scorer from the given model. Model errors and scores outside [-1, 1] are recorded as row-level errors."""
    in_range = "reply.result BETWEEN -1 AND 1"
    error_expr = f"if(text IS NULL OR {in_range}, NULL, coalesce(reply.error, 'the score is not from -1 to 1'))"

    def score(df: DataFrame) -> DataFrame:
        columns = {
            "sentiment": F.expr(f"if({in_range}, reply.result, NULL)"),
            "sentiment_error": F.expr(error_expr),
        }
        return (
            df.withColumn("reply", invoke_model("text", load_model, "double"))
            .withColumns(columns)
            .drop("reply")
        )

    return score


def cached_scorer(
    warehouse: Warehouse,
    model: str,
    scorer: Scorer,
    num_batches: int = DEFAULT_NUM_BATCHES,
) -> Scorer:
    """Wrap a scorer in a :class:`CachedModel` named ``model`` to score each distinct text once across restarts."""

    def score_batch(texts: DataFrame) -> DataFrame:
        return scorer(texts).selectExpr("id", "sentiment", "sentiment_error AS error")

    def score_with_cache(df: DataFrame) -> DataFrame:
        cache = CachedModel(warehouse, model, score_batch, num_batches)
        unscored = df.drop("sentiment", "sentiment_error")
        return cache.with_replies(
            unscored, "text", "sentiment", "id"
        ).withColumnRenamed("error", "sentiment_error")

    return score_with_cache


def read_cached_scores(warehouse: Warehouse) -> DataFrame:
    """Return each cached score, the number of activities that now have its text, and the ``attempt`` that wrote it."""
    text_counts = (
        activity_texts(warehouse.require("activities"))
        .groupBy(digest_bytes(text_digest("text")))
        .count()
    )
    cached = warehouse.read("model_replies").filter("sentiment IS NOT NULL")
    scores = cached.select("model", digest_bytes(), "sentiment", "attempt").join(
        text_counts, "digest_bytes", "left"
    )
    digest_expr = "lower(hex(digest_bytes)) AS text_digest"
    return scores.selectExpr(
        "model",
        digest_expr,
        "sentiment",
        "coalesce(count, 0) AS activities_count",
        "attempt",
    )


def store_scores(
    warehouse: Warehouse, scorer: Scorer, only_unscored: bool = False
) -> None:
    """Write ``sentiment`` and ``sentiment_error`` to the activities that have text.

    A full rescore overwrites the table in one pass without a join. ``only_unscored`` limits scoring to new, changed
    or previously failed texts, which suits a model that is billed per call. In both modes, the score is cleared for
    activities that no longer have text.
    """
    activities = warehouse.require("activities")
    texts = with_text(repartition_small_input(activities, "id"))
    if only_unscored:
        needs_scoring = "sentiment IS NULL OR NOT scored_text_hash <=> xxhash64(text)"
        texts = texts.filter(
            f"if({HAS_TEXT}, {needs_scoring}, scored_text_hash IS NOT NULL)"
        )
    audit_columns = {
        "scored_text_hash": F.expr(f"if({HAS_TEXT}, xxhash64(text), NULL)"),
        UPDATE_TIMESTAMP_COLUMN: F.expr(
            f"if({HAS_TEXT}, {time_literal(warehouse.now())}, {UPDATE_TIMESTAMP_COLUMN})"
        ),
    }
    scored = scorer(texts).withColumns(audit_columns).selectExpr(*activities.columns)
    if only_unscored:
        warehouse.put_back(
            "activities", scored, ["sentiment", "sentiment_error", *audit_columns]
        )
    else:
        warehouse.replace("activities", scored)


def store_deal_sentiment(warehouse: Warehouse) -> DataFrame:
    """Roll up stored scores into ``deal_patterns`` where scores or owners changed, and return the rows written."""

    def compute_rollup(deals: DataFrame, affected: DataFrame | None) -> DataFrame:
        return left_join_to_deals(
            DEAL_SCORES.read(warehouse, affected).drop("scored_count"), deals
        )

    return refresh_deals(warehouse, _DEAL_SENTIMENT, compute_rollup)


def text_changes(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return each activity in ``after`` that has or had text, with its ``state``: new, cleared, changed or kept."""
    old_digests = with_text(before).selectExpr("id", "unhex(sha1(text)) AS old_digest")
    state_expr = """CASE
        WHEN old_digest IS NULL THEN 'new' WHEN digest IS NULL THEN 'cleared'
        WHEN old_digest != digest THEN 'changed' ELSE 'kept'
    END AS state"""
    return (
        with_text(after)
        .selectExpr("*", "unhex(sha1(text)) AS digest")
        .join(old_digests, "id", "left")
        .filter("digest IS NOT NULL OR old_digest IS NOT NULL")
        .selectExpr(*after.columns, state_expr)
    )


def deal_sentiment(activities: DataFrame, scorer: Scorer) -> DataFrame:
    """Return the score count, mean score and positive ratio for each deal that has texts."""
    return (
        _score_activities(deal_activities(activities), scorer)
        .groupBy("deal_id")
        .agg(*sentiment_aggregates())
    )


def manager_trend(activities: DataFrame, scorer: Scorer) -> DataFrame:
    """Aggregate sentiment by manager and month, with the score change from the previous calendar month."""
    window = "OVER (PARTITION BY responsible_id ORDER BY month_start)"
    is_consecutive = f"lag(month_start) {window} = add_months(month_start, -1)"
    return (
        _score_activities(activities.filter("created IS NOT NULL"), scorer)
        .groupBy("responsible_id", month_start("created").alias("month_start"))
        .agg(*sentiment_aggregates())
        .selectExpr(
            "*",
            f"if({is_consecutive}, sentiment_score - lag(sentiment_score) {window}, NULL) AS score_change",
        )
    )


def _score_activities(activities: DataFrame, scorer: Scorer) -> DataFrame:
    return scorer(repartition_small_input(with_text(activities.filter(HAS_TEXT)), "id"))


def sentiment_aggregates() -> list[Column]:
    """Return aggregate expressions over ``sentiment``: score count, mean score and positive ratio."""
    return [
        F.expr("count(sentiment) AS scored_count"),
        F.expr("avg(sentiment) AS sentiment_score"),
        F.expr("avg(int(sentiment > 0)) AS positive_ratio"),
    ]
