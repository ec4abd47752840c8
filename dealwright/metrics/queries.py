"""Per-deal metric queries over a folder of tables. Jobs persist results to ``output`` or to scratch space."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealwright.codes import DEFAULT_AS_OF
from dealwright.metrics import patterns, signals, timing
from dealwright.metrics.attribution import attribute_activities
from dealwright.metrics.complete import (
    compute_complete_patterns,
    refresh_complete_patterns,
)
from dealwright.schemas import TABLES
from dealwright.sources.warehouse import Warehouse, read_tables

_EXTRA_COUNTERS = ("messages_count", "max_call_duration")


def update_deal_patterns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    deal_id: int = 0,
) -> DataFrame:
    """Compute communication metrics for all deals, or only ``deal_id``, and upsert them into ``deal_patterns``."""
    deal_ids = spark.range(deal_id, deal_id + 1).toDF("deal_id") if deal_id else None
    upserted_patterns = patterns.refresh_patterns(
        Warehouse.for_query(spark, folder, output, as_of), deal_ids
    )
    return upserted_patterns.selectExpr("deal_id", *patterns.STORED_METRICS).drop(
        *_EXTRA_COUNTERS
    )


def calculate_basic_patterns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Upsert the basic metrics, which count every activity as a touch, into ``basic_deal_patterns``."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    metrics = patterns.compute_basic_patterns(
        warehouse.require("deals"), warehouse.require("activities")
    )
    return warehouse.upsert("basic_deal_patterns", metrics).selectExpr(*metrics.columns)


def complete_deal_patterns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Populate every column of ``deal_patterns``: counters, timing, sentiment, keywords, tags and forecast."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    complete_patterns = compute_complete_patterns(
        *map(warehouse.require, ("deals", "activities", "phrase_rules"))
    )
    return patterns.upsert_patterns(warehouse, complete_patterns).selectExpr(
        *complete_patterns.columns
    )


def refresh_deal_patterns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Refresh every column of ``deal_patterns`` with changes from any job and return the table."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    refresh_complete_patterns(warehouse)
    return warehouse.read("deal_patterns").selectExpr(
        *TABLES["deal_patterns"].base_columns
    )


def deal_extra_counters(spark: SparkSession, folder: str) -> DataFrame:
    """Return the text message count and maximum call duration for each deal."""
    deals, activities = read_tables(spark, folder, "deals", "activities")
    return patterns.with_metrics(deals, activities).select("deal_id", *_EXTRA_COUNTERS)


def first_contact_time(spark: SparkSession, folder: str) -> DataFrame:
    """Return the time to first call for each deal."""
    deals, activities = read_tables(spark, folder, "deals", "activities")
    return patterns.left_join_to_deals(
        timing.find_first_calls(deals, activities), deals
    ).drop("first_contact_wait")


def response_times(spark: SparkSession, folder: str) -> DataFrame:
    """Return per-deal response time metrics for incoming calls and messages."""
    deals, activities = read_tables(spark, folder, "deals", "activities")
    return patterns.filter_to_stored_deals(
        timing.compute_reply_times(activities), deals
    )


def longest_silence(spark: SparkSession, folder: str) -> DataFrame:
    """Return the longest gap between consecutive activities for each deal."""
    deals, activities = read_tables(spark, folder, "deals", "activities")
    return patterns.left_join_to_deals(
        timing.find_longest_activity_gaps(activities), deals
    )


def deal_signal_flags(spark: SparkSession, folder: str) -> DataFrame:
    """Return four success flags and four failure flags for each deal."""
    return signals.compute_signal_flags(
        *read_tables(spark, folder, "deals", "activities")
    )


def attribute_activities_to_deals(spark: SparkSession, folder: str) -> DataFrame:
    """Attribute each lead, contact or company activity to the deal that was open for that customer at the time."""
    return attribute_activities(*read_tables(spark, folder, "deals", "activities"))
