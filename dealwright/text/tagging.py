"""Tag communications with objections, pain points and email classes using manually maintained phrase rules."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.codes import EMAIL, OWNER_DEAL
from dealwright.functions.outcomes import closed_win_rate, outcome_counts
from dealwright.metrics.patterns import deal_activities
from dealwright.operators.phrases import filter_rules_by_kind, with_matches
from dealwright.operators.skew import repartition_small_input

# Maps each rule kind to the deal_patterns column that stores its labels.
TAG_COLUMNS = {"objection": "detected_objections", "pain_point": "detected_pain_points"}


def deal_tags(activities: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Return the sorted objections and pain points in descriptions and transcripts, for each deal with a match."""
    texts = repartition_small_input(deal_activities(activities), "id")
    return (
        with_tags(texts, phrase_rules)
        .selectExpr("deal_id", "inline_outer(matches)")
        .filter("label IS NOT NULL")
        .groupBy("deal_id")
        .agg(*tag_aggregates())
    )


def with_tags(activities: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Add a ``matches`` column with the objections and pain points in each description and transcript."""
    return with_matches(
        activities,
        ["description", "call_transcript"],
        filter_rules_by_kind(phrase_rules, *TAG_COLUMNS),
    )


def tag_aggregates() -> list[Column]:
    """Return one aggregate expression per tag ``kind`` that collects its distinct ``label`` values, sorted."""
    return [
        F.expr(
            f"sort_array(collect_set(label) FILTER (WHERE kind = '{kind}')) AS {column}"
        )
        for kind, column in TAG_COLUMNS.items()
    ]


def objection_outcomes(
    deals: DataFrame, activities: DataFrame, phrase_rules: DataFrame
) -> DataFrame:
    """Count the descriptions that mention each objection, and summarize the outcomes of the associated deals."""
    rules = filter_rules_by_kind(phrase_rules, "objection")
    texts = repartition_small_input(activities.filter("description IS NOT NULL"), "id")
    counts = (
        with_matches(texts, ["description"], rules)
        .selectExpr(
            f"if(owner_type_id = {OWNER_DEAL}, owner_id, NULL) AS deal_id",
            "explode(array_distinct(matches.label)) AS label",
        )
        .groupBy("label", "deal_id")
        .count()
        .join(deals.select("id", "stage_semantic_id"), F.expr("deal_id = id"), "left")
        .groupBy("label")
        .agg(
            F.expr("sum(count) AS mentions"),
            F.expr("count(id) AS deals_count"),
            *outcome_counts(),
        )
    )
    return (
        rules.select("label")
        .distinct()
        .join(counts, "label", "left")
        .fillna(0)
        .withColumn("win_rate", closed_win_rate())
        .orderBy(F.desc("mentions"), "label")
    )


def classify_emails(activities: DataFrame, phrase_rules: DataFrame) -> DataFrame:
    """Assign each email the label with the most matching phrases, or ``other`` if none. Break ties alphabetically."""
    emails = repartition_small_input(activities.filter(f"type_id = {EMAIL}"), "id")
    # Negate the match counts so that array_min selects the label with the most matches.
    best_label_expr = """array_min(transform(matches.label, label -> named_struct(
        'lack', size(array_remove(matches.label, label)) - size(matches), 'label', label
    ))) AS best"""
    return (
        with_matches(
            emails,
            ["subject", "description"],
            filter_rules_by_kind(phrase_rules, "email_class"),
        )
        .selectExpr("id", best_label_expr)
        .selectExpr(
            "id AS activity_id",
            "coalesce(best.label, 'other') AS email_class",
            "coalesce(-best.lack, 0) AS matched_phrases",
        )
    )
