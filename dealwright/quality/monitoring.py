"""Post-load checks: row counts, column completeness and load health."""

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import COMPLETED, FAILED, RUNNING
from dealwright.functions.times import seconds_between, time_literal
from dealwright.operators.merge import union_all

STUCK_LOAD_THRESHOLD = timedelta(hours=6)
FRESHNESS_THRESHOLD = timedelta(hours=24)


def count_table_rows(tables: Mapping[str, DataFrame]) -> DataFrame:
    """Return the row count of each table."""
    return union_all(
        df.selectExpr(f"'{name}' AS table_name", "count(*) AS row_count")
        for name, df in tables.items()
    )


def compute_completeness(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Compute each column's share of values that are neither null nor an empty string, in a single scan."""
    dtypes = dict(df.dtypes)
    counts_sql = ", ".join(
        f"'{column}', "
        + (
            f"count_if({column} != '')"
            if dtypes[column] == "string"
            else f"count({column})"
        )
        for column in columns
    )
    return (
        df.selectExpr("count(*) AS total_rows", f"map({counts_sql}) AS filled")
        .selectExpr("total_rows", "explode(filled) AS (column_name, filled_rows)")
        .selectExpr(
            "column_name",
            "total_rows",
            "filled_rows",
            "try_divide(filled_rows, total_rows) AS filled_share",
        )
    )


def get_recent_runs(sync_log: DataFrame, limit: int = 20) -> DataFrame:
    """Return the latest loads with their duration, which is null while a load is running."""
    return (
        sync_log.select(
            "id",
            "entity_type",
            "sync_type",
            "status",
            "records_processed",
            "started_at",
            "finished_at",
        )
        .withColumn("duration_seconds", seconds_between("started_at", "finished_at"))
        .orderBy(F.desc_nulls_first("started_at"), F.desc("id"))
        .limit(limit)
    )


def compute_load_health(sync_log: DataFrame, as_of: datetime) -> DataFrame:
    """Report failed and stuck loads, throughput, and freshness of the last completed load per entity."""
    is_completed = f"status = '{COMPLETED}'"
    throughput_filter = f"FILTER (WHERE {is_completed} AND records_processed IS NOT NULL AND seconds > 0)"
    is_stuck = f"status = '{RUNNING}' AND started_at < {time_literal(as_of - STUCK_LOAD_THRESHOLD)}"
    return (
        sync_log.withColumn("seconds", seconds_between("started_at", "finished_at"))
        .groupBy("entity_type")
        .agg(
            F.expr("count(*) AS runs"),
            F.expr(f"count_if({is_completed}) AS completed_runs"),
            F.expr(f"count_if(status = '{FAILED}') AS failed_runs"),
            F.expr(f"count_if({is_stuck}) AS stuck_runs"),
            F.expr(
                f"sum(double(records_processed)) {throughput_filter} / sum(seconds) {throughput_filter} AS records_per_second"
            ),
            F.expr(
                f"max(finished_at) FILTER (WHERE {is_completed}) AS last_completed_at"
            ),
        )
        .selectExpr(
            "*",
            f"(last_completed_at >= {time_literal(as_of - FRESHNESS_THRESHOLD)}) IS TRUE AS is_fresh",
        )
    )
