"""Lead conversion reports."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.functions.outcomes import IS_WON
from dealwright.sources.entities import reparse_raw_data

_LEAD_COLUMNS = (
    "title",
    "status_id",
    "source_id",
    "opportunity",
    "assigned_by_id",
    "date_create",
    "date_modify",
)


def deals_with_lead_id(deals: DataFrame) -> DataFrame:
    """Return deals that originated from a lead, with ``lead_id`` parsed from ``raw_data``."""
    return reparse_raw_data(deals, "deals", ["lead_id"]).filter("lead_id IS NOT NULL")


def lead_conversions(leads: DataFrame, deals: DataFrame) -> DataFrame:
    """Return every lead with its deal count, won deal count and won amount, summed without currency conversion."""
    outcomes = (
        deals_with_lead_id(deals)
        .groupBy(F.col("lead_id").alias("id"))
        .agg(
            F.expr("count(*) AS deals_count"),
            F.expr(f"count_if({IS_WON}) AS won_deals"),
            F.expr(f"sum(opportunity) FILTER (WHERE {IS_WON}) AS won_amount"),
        )
    )
    return (
        leads.select("id", *_LEAD_COLUMNS)
        .join(outcomes, "id", "left")
        .fillna(0, ["deals_count", "won_deals"])
    )
