"""Reports with one row per deal."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_CLOSED, IS_LOST, IS_OPEN, IS_WON
from dealwright.functions.times import time_literal, whole_days_between
from dealwright.metrics.signals import MIN_TOUCHES
from dealwright.operators.skew import skew_safe_join
from dealwright.schemas import TABLES

# Null if either name part is null, e.g. for a stub row.
MANAGER_NAME = "name || ' ' || last_name"

# Maps each parent table to (foreign key column in deals, name expression).
_NAME_LOOKUPS = {
    "managers": ("assigned_by_id", f"{MANAGER_NAME} AS manager_name"),
    "contacts": ("contact_id", "full_name AS contact_name"),
    "companies": ("company_id", "title AS company_name"),
}
_SUMMARY_COUNTERS = ("total_activities", "calls_count", "emails_count", "touches_count")


def with_parent_names(deals: DataFrame, **parents: DataFrame) -> DataFrame:
    """Enrich deals with names from any of the ``managers``, ``contacts`` and ``companies`` tables.

    Deals with a missing parent are kept with a null name. A catch-all company or a busy manager can skew
    the join keys, so the joins are salted when they cannot be broadcast.
    """
    enriched_deals = deals
    for table, parent_df in parents.items():
        join_key, name_sql = _NAME_LOOKUPS[table]
        name_lookup = parent_df.selectExpr(f"id AS {join_key}", name_sql)
        enriched_deals = skew_safe_join(
            enriched_deals,
            name_lookup,
            [join_key],
            "left",
            spread_by=["id"],
            key_source=deals,
        )
    return enriched_deals


def build_analytics_view(
    deals: DataFrame, patterns: DataFrame, **parents: DataFrame
) -> DataFrame:
    """Build a denormalized view of every deal with its ``deal_patterns`` row and all three parent names.

    Name lookups use only the key columns, so the wide deal rows are shuffled at most once, by id.
    """
    foreign_keys = [column for column, _ in _NAME_LOOKUPS.values()]
    parent_names = with_parent_names(deals.select("id", *foreign_keys), **parents).drop(
        *foreign_keys
    )
    enriched_deals = deals.join(parent_names, "id", "left").join(
        patterns.withColumnRenamed("deal_id", "id"), "id", "left"
    )
    return enriched_deals.selectExpr(
        *TABLES["deals"].base_columns,
        *_SUMMARY_COUNTERS,
        "deal_duration_seconds",
        "days_to_close",
        "sentiment_score",
        "win_probability",
        "manager_name",
        "contact_name",
        "company_name",
    )


def closed_features(enriched_deals: DataFrame) -> DataFrame:
    """Select the amount, communication metrics and manager of won and lost deals for pattern analysis."""
    return enriched_deals.filter(IS_CLOSED).selectExpr(
        "id",
        "title",
        "stage_semantic_id AS outcome",
        "opportunity",
        "touches_count",
        "calls_count",
        "emails_count",
        "days_to_close",
        "manager_name AS manager",
    )


def find_stale_deals(
    deals_with_metrics: DataFrame, as_of: datetime, inactive_days: int = 7
) -> DataFrame:
    """Find open deals with too few touches and no activity for over ``inactive_days``, longest inactive first.

    Deals that were never contacted have no last activity date and are excluded.
    """
    cutoff = time_literal(as_of - timedelta(days=inactive_days))
    return (
        deals_with_metrics.filter(
            f"{IS_OPEN} AND touches_count < {MIN_TOUCHES} AND last_activity_date < {cutoff}"
        )
        .select("id", "title", "assigned_by_id", "touches_count", "last_activity_date")
        .withColumn(
            "days_no_contact",
            whole_days_between("last_activity_date", time_literal(as_of)),
        )
        .orderBy(F.desc("days_no_contact"), "id")
    )


def sample_by_outcome(deals: DataFrame, limit: int) -> DataFrame:
    """Return the ``limit`` won and ``limit`` lost deals with the lowest ids. Each task keeps only its local top N."""
    won, lost = (
        deals.filter(outcome).orderBy("id").limit(limit)
        for outcome in (IS_WON, IS_LOST)
    )
    return won.unionByName(lost)


def select_export_features(enriched_deals: DataFrame) -> DataFrame:
    """Select the columns for a language model export from deals enriched with metrics and parent names."""
    return enriched_deals.selectExpr(
        "id",
        "stage_semantic_id AS outcome",
        "title",
        "opportunity",
        *_SUMMARY_COUNTERS,
        "days_to_close",
        "manager_name",
        "contact_name",
        "company_name",
    )
