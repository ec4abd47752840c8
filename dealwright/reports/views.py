"""SQL access to the warehouse: its tables, two analytics views and a table function for per-deal metrics."""

from pyspark.sql import DataFrame

from dealwright.metrics.patterns import deal_patterns, with_missing_metrics_filled
from dealwright.reports.deals import build_analytics_view
from dealwright.reports.managers import leaderboard
from dealwright.schemas import PARENT_TABLES, TABLES
from dealwright.sources.warehouse import Warehouse

ANALYTICS_VIEW = "v_deals_analytics"
LEADERBOARD_VIEW = "v_top_managers"


def register_temp_view(df: DataFrame, view_name: str) -> DataFrame:
    """Register the DataFrame as a session-scoped temp view and return it."""
    df.createOrReplaceTempView(view_name)
    return df


def register_views(warehouse: Warehouse) -> None:
    """Register the current snapshot of each existing table as a temp view, along with the derived views.

    The two analytics views use the stored ``deal_patterns`` and compute metrics for deals that have none yet.
    ``deal_metrics(<id>)`` recomputes one deal's metrics; the id filter is pushed down to both table scans.
    """
    required_tables = (*PARENT_TABLES, "deals", "activities", "deal_patterns")
    tables = {
        name: register_temp_view(warehouse.read(name), name)
        for name in TABLES
        if name in required_tables or warehouse.exists(name)
    }
    deals = tables["deals"]
    patterns = with_missing_metrics_filled(
        tables["deal_patterns"], deals, tables["activities"]
    )
    deal_metrics = deals.join(patterns.withColumnRenamed("deal_id", "id"), "id", "left")
    register_temp_view(
        build_analytics_view(
            deals, patterns, **{name: tables[name] for name in PARENT_TABLES}
        ),
        ANALYTICS_VIEW,
    )
    register_temp_view(leaderboard(tables["managers"], deal_metrics), LEADERBOARD_VIEW)
    register_temp_view(
        deal_patterns(deals, tables["activities"]), "v_current_deal_metrics"
    )
    warehouse.spark.sql(
        """CREATE OR REPLACE TEMPORARY FUNCTION deal_metrics(wanted_id BIGINT) RETURNS TABLE
        RETURN SELECT * FROM v_current_deal_metrics WHERE deal_id = wanted_id"""
    )
