"""Discover recurring objections and pain points that the phrase rules do not cover yet.

Sentences matching a known objection or pain point are excluded. In the rest, a word is a *candidate* if deals that
mention it have a markedly higher loss rate than the baseline for that activity type. Candidates that are usually
adjacent are clustered into a topic, which can be reviewed and turned into a new phrase rule.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.codes import ACTIVITY_NAMES, OWNER_DEAL
from dealwright.functions.outcomes import IS_CLOSED, IS_LOST, IS_OPEN, outcome_counts
from dealwright.functions.tokens import has_letter
from dealwright.operators.components import connected_components
from dealwright.operators.phrases import filter_rules_by_kind, with_matches
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize
from dealwright.text.keywords import content_tokens
from dealwright.text.tagging import TAG_COLUMNS

# Sentence-ending punctuation, HTML tags and BBCode tags.
_SENTENCE_BREAK = r"[.!?]|</?\p{Alpha}[^<>]*>|\[/?\p{Alpha}[^\[\]]*\]"
_TOPIC_NAME_WORDS = 6

# With enough deals any difference is significant, so also require a minimum lift over the baseline loss rate.
_MIN_LIFT = 1.1

# Two candidate words share a topic if they are adjacent in at least _MIN_COOCCURRENCE of the rarer word's
# occurrences, and their frequencies differ by at most a factor of _MAX_IMBALANCE.
_MIN_COOCCURRENCE = 0.6
_MAX_IMBALANCE = 2


def discover_topics(
    deals: DataFrame,
    activities: DataFrame,
    phrase_rules: DataFrame,
    min_deals: int = 20,
    min_z: float = 2.0,
) -> DataFrame:
    """Return one row per topic, by descending z-score, with its words, most common sentence and deal outcomes.

    A candidate word must occur in at least ``min_deals`` closed deals, regardless of dataset size, with losses at
    least ``min_z`` standard errors above the baseline. A topic is ``significant`` if it and all its words meet a
    z-score threshold corrected for multiple testing. Other topics are exploratory: they are always returned, but their
    words never join a significant topic or take sentences from one. ``loss_lift`` is observed over expected losses.
    ``mentions``, word clustering and the example use texts from all owner types. ``words`` lists all of a topic's
    words, and ``topic`` is a name built from the first few.
    """
    sentences = materialize(_unmatched_sentences(deals, activities, phrase_rules))
    tokens = content_tokens(sentences, ["sentence"], phrase_rules).withColumn(
        "usual_loss", _baseline_loss_rate(sentences)
    )
    has_min_support = f"won_deals + lost_deals >= {min_deals}"
    stats = materialize(_deal_outcomes(tokens, "token").filter(has_min_support))
    is_significant = f"z_score >= {math.sqrt(2 * math.log(1 + stats.count()))}"
    is_candidate = (
        f"{has_min_support} AND z_score >= {min_z} AND loss_lift >= {_MIN_LIFT}"
    )
    candidates = stats.filter(is_candidate).selectExpr(
        "token", "mentions", "loss_lift", f"{is_significant} AS is_clear"
    )
    candidate_occurrences = materialize(
        skew_safe_join(tokens, candidates, ["token"], "inner", spread_by=["id"])
    )

    token_topics = connected_components(_find_collocations(candidate_occurrences)).toDF(
        "token", "topic"
    )
    topic_occurrences = skew_safe_join(
        candidate_occurrences, token_topics, ["token"], "left", spread_by=["id"]
    )
    topic_occurrences = topic_occurrences.withColumn(
        "topic", F.expr("coalesce(topic, token)")
    )
    # Attribute each sentence only to its top-ranked word, so common words are not credited for mere co-occurrence.
    top_topic = F.expr("max(struct(is_clear, loss_lift, topic)).topic AS topic")
    mentions = materialize(
        topic_occurrences.groupBy("usual_loss", *sentences.columns).agg(top_topic)
    )
    examples = (
        mentions.groupBy("topic", "sentence")
        .count()
        .groupBy("topic")
        .agg(F.expr("min(struct(-count, sentence)).sentence AS example"))
    )
    return (
        _topic_words(topic_occurrences)
        .join(examples, "topic")
        .join(_deal_outcomes(mentions, "topic").filter(is_candidate), "topic")
        .withColumn("topic", F.array_join(F.slice("words", 1, _TOPIC_NAME_WORDS), " "))
        .withColumn("significant", F.expr(f"is_clear AND {is_significant}"))
        .drop("is_clear")
        .orderBy(F.desc("z_score"), "topic")
    )


def _unmatched_sentences(
    deals: DataFrame, activities: DataFrame, phrase_rules: DataFrame
) -> DataFrame:
    """Return the sentences that match no objection or pain point, left-joined to their owning deal."""
    outcomes = deals.selectExpr(
        f"{OWNER_DEAL} AS owner_type_id",
        "id AS owner_id",
        "id AS deal_id",
        "stage_semantic_id",
    )
    texts = repartition_small_input(activities, "id")
    channel = F.expr(f"if(type_id IN {tuple(ACTIVITY_NAMES)}, type_id, 0) AS channel")
    segments = F.split(
        F.concat_ws(".", "description", "call_transcript"), _SENTENCE_BREAK
    )
    sentences = (
        skew_safe_join(
            texts, outcomes, ["owner_type_id", "owner_id"], "left", spread_by=["id"]
        )
        .select(
            "id",
            "deal_id",
            "stage_semantic_id",
            channel,
            F.posexplode(segments).alias("number", "sentence"),
        )
        .filter(has_letter("sentence"))
        .withColumn("sentence", F.trim("sentence"))
    )
    return (
        with_matches(
            sentences,
            ["sentence"],
            filter_rules_by_kind(phrase_rules, *TAG_COLUMNS),
            key=["id", "number"],
        )
        .filter("size(matches) = 0")
        .drop("matches")
    )


def _baseline_loss_rate(sentences: DataFrame) -> Column:
    """Return the fraction of each channel's closed-deal sentences that belong to lost deals.

    Channel is a confounder: deals handled by email are lost more often, regardless of content. With a single global
    baseline, every word that is typical of emails would look like an objection.
    """
    loss_rates = (
        sentences.filter(IS_CLOSED)
        .groupBy("channel")
        .agg(F.expr(f"avg(int({IS_LOST}))"))
    )
    map_args = [F.lit(value) for row in loss_rates.collect() for value in row]
    return F.create_map(*map_args).cast("map<int,double>")[F.col("channel")]


def _deal_outcomes(occurrences: DataFrame, group_col: str) -> DataFrame:
    """Compute mentions, distinct deal counts by outcome, loss lift and z-score for each value of ``group_col``."""
    # All mentions in a deal share its outcome, so the variance is clustered by deal.
    observed = f"sum(if({IS_LOST}, mentions, 0))"
    expected = f"sum(mentions * usual_loss) FILTER (WHERE {IS_CLOSED})"
    variance = f"sum(pow(mentions, 2) * usual_loss * (1 - usual_loss)) FILTER (WHERE {IS_CLOSED})"
    return (
        occurrences.groupBy(group_col, "deal_id", "stage_semantic_id")
        .agg(F.expr("count(*) AS mentions"), F.expr("avg(usual_loss) AS usual_loss"))
        .groupBy(group_col)
        .agg(
            F.expr("sum(mentions) AS mentions"),
            F.expr("count(deal_id) AS deals_count"),
            F.expr(f"count_if({IS_OPEN}) AS open_deals"),
            *outcome_counts(),
            F.expr(f"try_divide({observed}, {expected}) AS loss_lift"),
            F.expr(f"try_divide({observed} - {expected}, sqrt({variance})) AS z_score"),
        )
    )


def _find_collocations(candidate_occurrences: DataFrame) -> DataFrame:
    """Find pairs of candidate words, both significant or both not, that are usually consecutive within a sentence."""
    prev_token = "lag(struct(token, mentions)) OVER (PARTITION BY id, number, is_clear ORDER BY position) AS before"
    min_mentions = "least(mentions, before.mentions)"
    max_mentions = "greatest(mentions, before.mentions)"
    return (
        candidate_occurrences.selectExpr("token", "mentions", prev_token)
        .groupBy("token", "mentions", "before")
        .count()
        .filter(
            f"count >= {_MIN_COOCCURRENCE} * {min_mentions} AND {max_mentions} <= {_MAX_IMBALANCE} * {min_mentions}"
        )
        .selectExpr("token", "before.token AS companion")
    )


def _topic_words(topic_occurrences: DataFrame) -> DataFrame:
    """Return each topic's words, ordered by their average position in a sentence."""
    return (
        topic_occurrences.groupBy("topic", "is_clear", "token")
        .agg(F.expr("avg(position) AS position"))
        .groupBy("topic", "is_clear")
        .agg(F.expr("sort_array(collect_list(struct(position, token))).token AS words"))
    )
