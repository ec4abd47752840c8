"""Frequency-based keyword extraction per deal and per outcome (won or lost)."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_CLOSED
from dealwright.functions.tokens import has_letter, words
from dealwright.metrics.patterns import deal_activities
from dealwright.operators.evaluation import with_computed
from dealwright.operators.phrases import remove_stop_words
from dealwright.operators.skew import (
    apply_per_key,
    repartition_with_salt,
    skew_safe_join,
    repartition_small_input,
)

KEYWORDS_PER_DEAL = 10

# Target text size per task. Counting and ranking tokens uses many times more memory than the raw text.
TEXT_BYTES_PER_TASK = 8 * 2**20

_TEXT_COLUMNS = ("subject", "description", "call_transcript")


def content_tokens(
    activities: DataFrame, texts: Sequence[str], phrase_rules: DataFrame
) -> DataFrame:
    """Explode text into one row per ``token`` with its ``position``, dropping stop words and tokens with no letters."""
    tokens = activities.select(
        "*", F.posexplode(words(*texts)).alias("position", "word")
    ).filter(has_letter("word"))
    return remove_stop_words(
        with_computed(tokens, "token", F.lower("word")).drop("word"),
        phrase_rules,
        ["id"],
    )


def ranked_keywords(
    activities: DataFrame, phrase_rules: DataFrame, size: int = KEYWORDS_PER_DEAL
) -> DataFrame:
    """Return each deal's most frequent tokens in subjects, descriptions and transcripts, breaking ties by code point.

    Non-skewed deals are shuffled once as raw text, with the task count based on text size. Skewed deals are
    aggregated by token, and Spark also applies the rank limit before the final shuffle, so no single task receives
    a skewed deal's entire vocabulary.
    """

    def count_and_rank(texts: DataFrame) -> DataFrame:
        return _top_keywords(
            _token_counts(texts, phrase_rules, "deal_id"), "deal_id", size
        )

    linked_activities = deal_activities(activities)
    return apply_per_key(
        linked_activities,
        "deal_id",
        count_and_rank,
        _estimate_task_count(linked_activities),
    )


def rank_tokens(
    texts: DataFrame, phrase_rules: DataFrame, size: int = KEYWORDS_PER_DEAL
) -> DataFrame:
    """Compute :func:`ranked_keywords` for rows with a ``deal_id``, using one scan for skewed and non-skewed deals.

    Non-skewed deals are counted and ranked in the same partition. For skewed deals, all partial counts from
    each salt bucket are kept and summed before the final ranking.
    """
    salted = repartition_with_salt(
        texts, "deal_id", _estimate_task_count(texts), spread_by=["id"]
    )
    counts = _token_counts(salted, phrase_rules, "deal_id", "portion")
    candidates = _top_keywords(
        counts, "deal_id, portion, if(portion IS NULL, NULL, keyword)", size
    )
    totals = candidates.groupBy("deal_id", "keyword").agg(
        F.sum("occurrences").alias("occurrences")
    )
    return _top_keywords(totals, "deal_id", size)


def _estimate_task_count(texts: DataFrame) -> int:
    """Estimate the task count from the uncompressed text size, since compressed file size is a poor proxy."""
    byte_counts = texts.select(
        *[F.sum(F.octet_length(column)) for column in _TEXT_COLUMNS]
    ).first()
    num_tasks = math.ceil(
        sum(num_bytes or 0 for num_bytes in byte_counts) / TEXT_BYTES_PER_TASK
    )
    return max(num_tasks, texts.sparkSession.sparkContext.defaultParallelism)


def _token_counts(
    texts: DataFrame, phrase_rules: DataFrame, *group_columns: str
) -> DataFrame:
    counts = (
        content_tokens(texts, _TEXT_COLUMNS, phrase_rules)
        .groupBy(*group_columns, "token")
        .count()
    )
    return counts.toDF(*group_columns, "keyword", "occurrences")


def _top_keywords(counts: DataFrame, partition_by: str, size: int) -> DataFrame:
    rank_expr = f"row_number() OVER (PARTITION BY {partition_by} ORDER BY occurrences DESC, keyword) AS keyword_rank"
    return counts.selectExpr("*", rank_expr).filter(f"keyword_rank <= {size}")


def keyword_lists(ranked: DataFrame) -> DataFrame:
    """Collect each deal's :func:`ranked_keywords` into a ``top_keywords`` array in rank order."""
    top_keywords_expr = "sort_array(collect_list(struct(keyword_rank, keyword))).keyword AS top_keywords"
    return ranked.groupBy("deal_id").agg(F.expr(top_keywords_expr))


def frequent_terms(
    deals: DataFrame,
    activities: DataFrame,
    phrase_rules: DataFrame,
    min_share: float = 0.005,
) -> DataFrame:
    """Return the terms that make up at least ``min_share`` of each outcome's tokens, with approximate counts.

    Each task keeps one fixed-size frequent-items sketch per outcome, so the vocabulary is never shuffled. The error
    is under a tenth of ``min_share``, and the threshold is lowered by that margin to avoid false negatives.
    """
    closed_deals = deals.filter(IS_CLOSED).selectExpr(
        "id AS deal_id", "stage_semantic_id AS outcome"
    )
    texts = repartition_small_input(deal_activities(activities), "id")
    texts = skew_safe_join(texts, closed_deals, ["deal_id"], "inner", spread_by=["id"])
    threshold = 0.9 * min_share
    sketch_expr = f"approx_top_k(token, {math.ceil(1 / (0.8 * min_share))}, {math.ceil(40 / min_share)}) AS terms"
    return (
        content_tokens(texts, ["description", "call_transcript"], phrase_rules)
        .groupBy("outcome")
        .agg(F.expr(sketch_expr), F.expr("count(*) AS total_tokens"))
        .selectExpr(
            "outcome", "inline(terms) AS (term, occurrences_estimate)", "total_tokens"
        )
        .filter(f"occurrences_estimate >= {threshold}D * total_tokens")
    )
