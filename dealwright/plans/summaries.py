"""Summary views of a load's changes and the resulting warehouse state."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import COMPLETED
from dealwright.functions.times import time_literal
from dealwright.operators.merge import union_all
from dealwright.plans.stubs import is_stub
from dealwright.plans.sync import SyncResult, SyncSettings
from dealwright.schemas import ENTITY_TABLES
from dealwright.sources.warehouse import Warehouse

# Per table, the label, manager and modification time columns.
_SUMMARY_COLUMNS = {
    "managers": ("name", "NULL", "NULL"),
    "companies": ("title", "assigned_by_id", "date_modify"),
    "contacts": ("name", "assigned_by_id", "date_modify"),
    "leads": ("title", "assigned_by_id", "date_modify"),
    "deals": ("title", "assigned_by_id", "date_modify"),
    "activities": ("subject", "responsible_id", "last_updated"),
}


def compute_load_totals(warehouse: Warehouse, result: SyncResult) -> DataFrame:
    """Return per-table counts of processed and failed records, inserts, updates, new stubs and final rows."""
    counter_aliases = {
        "records_processed": "records_processed",
        "records_failed": "records_failed",
        "records_inserted": "rows_inserted",
        "records_updated": "rows_updated",
    }

    def compute_table_totals(table: str) -> DataFrame:
        df = warehouse.read(table).selectExpr("false AS is_new_stub")
        if table in result.stubs:
            df = df.union(result.stubs[table].selectExpr("true"))
        log_entry = result.log.entries.get(table, {})
        return df.selectExpr(
            f"'{table}' AS table_name",
            *[
                f"{log_entry.get(counter, 0)}L AS {alias}"
                for counter, alias in counter_aliases.items()
            ],
            "count_if(is_new_stub) AS stubs_created",
            "count_if(NOT is_new_stub) AS rows_after",
        )

    return union_all(
        compute_table_totals(table)
        for table in dict.fromkeys((*ENTITY_TABLES, *result.loaded))
    )


def compute_run_totals(warehouse: Warehouse, settings: SyncSettings) -> DataFrame:
    """Return the logged counters and current row count for each entity completed by any attempt of a named run."""
    df = union_all(
        warehouse.read(table).selectExpr(f"'{table}' AS entity_type")
        for table in settings.load_order
    )
    log = (
        warehouse.read("sync_log")
        .filter(F.col("run_key") == settings.run_key)
        .filter(f"status = '{COMPLETED}'")
    )
    return log.join(
        df.groupBy("entity_type").count(), "entity_type", "left"
    ).selectExpr(
        f"{time_literal(warehouse.now())} AS as_of",
        "entity_type AS table_name",
        "pages_read",
        "pages_failed",
        "records_processed",
        "records_failed",
        "records_inserted AS rows_inserted",
        "records_updated AS rows_updated",
        "coalesce(count, 0) AS rows_after",
    )


def summarise_written_rows(result: SyncResult) -> DataFrame:
    """Return the ``action`` taken and the final values of the main columns for each row written by the run."""

    def summarise_rows(table: str, df: DataFrame, action_sql: str) -> DataFrame:
        deal_type, category = (
            ("type_id", "category_id") if table == "deals" else ("NULL", "NULL")
        )
        return df.selectExpr(
            f"'{table}' AS table_name",
            "id",
            f"{action_sql} AS action",
            f"cast({_SUMMARY_COLUMNS[table][2]} AS timestamp_ntz) AS modified",
            f"cast({deal_type} AS string) AS deal_type_id",
            f"cast({category} AS bigint) AS deal_category_id",
        )

    # Start with an empty DataFrame, since a resumed run with no remaining work writes no rows.
    summaries = [
        summarise_rows(
            "deals", result.log.warehouse.read("deals").limit(0), "string(NULL)"
        )
    ]
    summaries += [
        summarise_rows(table, df, "change_action")
        for table, df in result.loaded.items()
    ]
    summaries += [
        summarise_rows(table, df, "'stub'") for table, df in result.stubs.items()
    ]
    if result.backfilled is not None:
        only_backfilled = result.backfilled
        if "deals" in result.loaded:
            only_backfilled = only_backfilled.join(
                result.loaded["deals"].select("id"), "id", "left_anti"
            )
        summaries.append(summarise_rows("deals", only_backfilled, "'backfilled'"))
    return union_all(summaries)


def build_inventory(warehouse: Warehouse) -> DataFrame:
    """List every row of the five entity tables with its stub flag, label, manager and modification time."""
    return union_all(
        _read_row_summaries(warehouse, table) for table in ENTITY_TABLES
    ).drop("fetch_order")


def build_inventory_by_attempt(warehouse: Warehouse, run_key: str) -> DataFrame:
    """List every row of the entity tables, tagging loaded rows with the run ``attempt`` that completed their table."""
    log = (
        warehouse.read("sync_log")
        .filter(F.col("run_key") == run_key)
        .filter(f"status = '{COMPLETED}'")
    )
    attempts = log.selectExpr(
        *[
            f"max(attempt) FILTER (WHERE entity_type = '{table}') AS {table}"
            for table in ENTITY_TABLES
        ]
    ).first()
    return union_all(
        _read_row_summaries(warehouse, table).select(
            "table_name",
            "id",
            "is_stub",
            "modified",
            F.when(
                F.isnotnull("fetch_order"), F.lit(attempts[table]).cast("int")
            ).alias("attempt"),
        )
        for table in ENTITY_TABLES
    )


def _read_row_summaries(warehouse: Warehouse, table: str) -> DataFrame:
    label_column, manager_column, modified_column = _SUMMARY_COLUMNS[table]
    return (
        warehouse.read(table)
        .withColumn("is_stub", is_stub(table))
        .selectExpr(
            f"'{table}' AS table_name",
            "id",
            "is_stub",
            f"{label_column} AS label",
            f"cast({manager_column} AS bigint) AS manager_id",
            f"cast({modified_column} AS timestamp_ntz) AS modified",
            "fetch_order",
        )
    )
