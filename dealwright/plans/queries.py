"""Entry points for load jobs that run on a folder of tables.

Each job writes to ``output``. Pass the input folder to update it in place; without ``output`` the job is a
dry run that writes to scratch space.
"""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.codes import DEFAULT_AS_OF
from dealwright.metrics.patterns import (
    activity_metrics,
    fill_missing_patterns,
    refresh_patterns,
)
from dealwright.operators.merge import union_all
from dealwright.plans import changes, history, repairs, staging, summaries
from dealwright.plans.dictionaries import read_dictionary_entries, refresh_dictionaries
from dealwright.plans.stubs import STUB_LABELS, is_stub, get_referenced_ids, write_stubs
from dealwright.plans.sync import FULL, INCREMENTAL, SyncResult, SyncSettings, run_sync
from dealwright.reports.leads import lead_conversions
from dealwright.reports.views import LEADERBOARD_VIEW, register_views
from dealwright.schemas import PARENT_TABLES, TABLES
from dealwright.session import map_concurrently
from dealwright.sources.entities import (
    PROMOTED_COLUMNS,
    loaded_columns,
    parse_entity_pages,
)
from dealwright.sources.pages import filter_pages_by_entity
from dealwright.sources.warehouse import Warehouse, read_tables


def full_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load dictionaries and all landed records, create stubs, log the run and return the counts per table."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    return summaries.compute_load_totals(
        warehouse, _sync(warehouse, SyncSettings(FULL))
    )


def incremental_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours_back: float = 24.0,
) -> DataFrame:
    """Refresh dictionaries, backfill deals, load recent changes and return the rows written."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    return summaries.summarise_written_rows(
        _sync(warehouse, SyncSettings(INCREMENTAL, hours_back))
    )


def scheduled_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours_back: float = 24.0,
) -> DataFrame:
    """Run a scheduled sync that loads recent changes from the pages landed since the previous run.

    Returns the counts per table. Rerunning with the same ``as_of`` resumes an unfinished run and is otherwise a no-op.
    """
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    settings = SyncSettings(
        INCREMENTAL,
        hours_back,
        only_new_pages=True,
        run_key=f"scheduled {as_of.isoformat()}",
    )
    _sync(warehouse, settings)
    return summaries.compute_run_totals(warehouse, settings)


def catch_up_sync(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    run_key: str = "",
) -> DataFrame:
    """Load all changes since each entity's last completed load and refresh the affected deals' metrics.

    Returns the rows and metrics written. Rerunning with the same ``as_of`` or ``run_key`` resumes the run.
    """
    settings = SyncSettings(
        INCREMENTAL,
        since_last_run=True,
        run_key=run_key or f"catch-up {as_of.isoformat()}",
    )
    result, refreshed_df = changes.sync_and_refresh(
        Warehouse.for_query(spark, folder, output, as_of), settings
    )
    result.raise_failed_loads()
    written_df = summaries.summarise_written_rows(
        replace(result, backfilled=None)
    ).select("table_name", "id", "action", "modified")
    metric_columns = (
        "total_activities",
        "touches_count",
        "last_activity_date",
        "days_to_close",
    )
    metrics_df = refreshed_df.selectExpr(
        "'deal_patterns' AS table_name",
        "deal_id AS id",
        "'refreshed' AS action",
        *metric_columns,
    )
    return union_all([written_df, metrics_df])


def load_dictionaries(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load deal categories (sales funnels), deal stages and lead statuses, and return all their entries."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    refresh_dictionaries(warehouse)
    return read_dictionary_entries(warehouse)


def load_managers(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load the source's user list, filling in the real names of stub managers, and return the table."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    _sync(warehouse, SyncSettings(FULL, entities=["managers"], dictionaries=False))
    output_columns = [
        column
        for column in TABLES["managers"].columns
        if column in ("is_admin", *loaded_columns("managers"))
    ]
    return warehouse.read("managers").select(
        "id", *output_columns, "created_at", is_stub("managers").alias("is_stub")
    )


def load_leads(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all landed leads and return each with its resulting deals and wins."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    _sync(warehouse, SyncSettings(FULL, entities=["leads"], dictionaries=False))
    return lead_conversions(warehouse.read("leads"), warehouse.require("deals"))


def load_companies(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all landed companies and return the table with its remaining stubs flagged."""
    return _load_table(Warehouse.for_query(spark, folder, output, as_of), "companies")


def load_contacts(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all landed contacts and return the table with its remaining stubs flagged."""
    return _load_table(Warehouse.for_query(spark, folder, output, as_of), "contacts")


def load_deals(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all landed deals and return the table."""
    return _load_table(Warehouse.for_query(spark, folder, output, as_of), "deals")


def load_activities(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all landed activities, preserving stored recordings and transcripts, and return the table."""
    return _load_table(Warehouse.for_query(spark, folder, output, as_of), "activities")


def build_deal_history(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Record changes to each deal's stage, amount, assignee and close date, and return all versions."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    warehouse.require("deals")
    records_df = parse_entity_pages(
        filter_pages_by_entity(warehouse.require("api_pages"), "deals"),
        "deals",
        history.TRACKED_COLUMNS,
    )
    history.extend_history(warehouse, records_df.filter("id IS NOT NULL"))
    return warehouse.read("deal_history").drop("fetch_order")


def sync_to_leaderboard(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Load all records, store the deal metrics, register the SQL views and query the manager leaderboard."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    _sync(warehouse, SyncSettings(FULL, dictionaries=False))
    refresh_patterns(warehouse)
    register_views(warehouse)
    return spark.sql(f"SELECT * FROM {LEADERBOARD_VIEW}")


def refresh_changed_patterns(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
    hours_back: float = 24.0,
) -> DataFrame:
    """Load recent changes, recompute only the affected deals' metrics and return the metrics for all deals."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    settings = SyncSettings(
        INCREMENTAL,
        hours_back,
        ("deals", "activities"),
        dictionaries=False,
        backfill=False,
    )
    result, refreshed_df = changes.sync_and_refresh(warehouse, settings)
    result.raise_failed_loads()
    return (
        warehouse.require("deal_patterns")
        .join(
            refreshed_df.selectExpr("deal_id", "true AS refreshed"), "deal_id", "left"
        )
        .selectExpr(
            "deal_id",
            "refreshed IS NOT NULL AS refreshed",
            "total_activities",
            "calls_count",
            "emails_count",
            "meetings_count",
            "touches_count",
            "last_activity_date",
            "days_to_close",
        )
    )


def changes_since_last_run(spark: SparkSession, folder: str) -> DataFrame:
    """Return the ids with records modified since their entity's last completed load."""
    return changes.get_changes_after_cutoffs(
        *read_tables(spark, folder, "api_pages", "sync_log")
    )


def scan_modified_since(
    spark: SparkSession,
    folder: str,
    as_of: datetime = DEFAULT_AS_OF,
    hours_back: float = 24.0,
) -> DataFrame:
    """Return the landed companies, contacts, deals and activities modified in the last ``hours_back`` hours."""
    return changes.get_recent_changes(
        *read_tables(spark, folder, "api_pages"), as_of, hours_back
    )


def deals_missing_fields(spark: SparkSession, folder: str) -> DataFrame:
    """Return the deals that are missing a type or category and need a single-deal lookup from the source."""
    return repairs.find_incomplete_deals(*read_tables(spark, folder, "deals"))


def backfill_deal_fields(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Backfill deals missing a type or category from lookups and return those deals after the update."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    incomplete_df = repairs.find_incomplete_deals(warehouse.require("deals"))
    patched_df = repairs.backfill_deals(warehouse, warehouse.require("api_pages"))
    return _apply_repairs(incomplete_df, patched_df, "patched")


def resolve_company_stubs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Replace stub companies whose record has arrived and return all original stubs with their deal counts."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    output_columns = (
        "title",
        "company_type",
        "phone",
        "email",
        "assigned_by_id",
        "date_create",
    )
    stubs_df = (
        warehouse.require("companies")
        .filter(is_stub("companies"))
        .select("id", *output_columns)
    )
    resolved_df = repairs.resolve_stub_companies(
        warehouse, warehouse.require("api_pages")
    )
    deal_counts_df = (
        warehouse.require("deals").groupBy(F.col("company_id").alias("id")).count()
    )
    return (
        _apply_repairs(stubs_df, resolved_df, "resolved")
        .join(deal_counts_df, "id", "left")
        .selectExpr(
            "id", "resolved", *output_columns, "coalesce(count, 0) AS deals_count"
        )
    )


def create_parent_stubs(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Insert stubs for missing parent records and return them with their reference counts."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    foreign_keys = staging.parse_landed_foreign_keys(warehouse.require("api_pages"))

    def create_stubs(table: str) -> DataFrame:
        reference_counts_df = (
            get_referenced_ids(foreign_keys, table).groupBy("id").count()
        )
        return (
            write_stubs(warehouse, table, foreign_keys)
            .join(reference_counts_df, "id")
            .selectExpr(
                f"'{table}' AS table_name",
                "id",
                f"{STUB_LABELS[table][0]} AS label",
                "count AS reference_count",
                *TABLES[table].defaults,
            )
        )

    return union_all(map_concurrently(spark, create_stubs, PARENT_TABLES).values())


def referenced_managers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the managers referenced by landed records, with reference counts and state (stored, stub or unknown)."""
    pages_df, managers_df = read_tables(spark, folder, "api_pages", "managers")
    reference_counts_df = (
        get_referenced_ids(staging.parse_landed_foreign_keys(pages_df), "managers")
        .groupBy("id")
        .count()
    )
    return reference_counts_df.join(
        managers_df.select("id", is_stub("managers").alias("is_stub")), "id", "left"
    ).selectExpr(
        "id",
        "count AS reference_count",
        "CASE is_stub WHEN true THEN 'stub' WHEN false THEN 'stored' ELSE 'unknown' END AS state",
    )


def delete_deals_cascade(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Delete the deals removed from the source, along with their metrics, and return what remains for each deal."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    original_ids_df = warehouse.require("deals").select("id")
    fill_missing_patterns(warehouse)
    repairs.delete_deals(
        warehouse, repairs.find_deleted_deal_ids(warehouse.require("api_pages"))
    )
    activity_counts_df = activity_metrics(warehouse.require("activities")).selectExpr(
        "deal_id AS id", "total_activities"
    )
    return (
        original_ids_df.join(
            warehouse.read("deals").selectExpr("id", "true AS has_deal"), "id", "left"
        )
        .join(
            warehouse.read("deal_patterns").selectExpr(
                "deal_id AS id", "true AS has_metrics"
            ),
            "id",
            "left",
        )
        .join(activity_counts_df, "id", "left")
        .selectExpr(
            "id",
            "has_deal IS NOT NULL AS deal_kept",
            "has_metrics IS NOT NULL AS metrics_kept",
            "coalesce(total_activities, 0) AS activities_kept",
        )
    )


def promote_raw_deal_fields(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Populate additional deal columns from the stored raw records, without refetching, and return those columns."""
    warehouse = Warehouse.for_query(spark, folder, output, as_of)
    repairs.promote_deal_fields(warehouse)
    return warehouse.read("deals").select("id", *PROMOTED_COLUMNS)


def _sync(warehouse: Warehouse, settings: SyncSettings) -> SyncResult:
    result = run_sync(warehouse, settings)
    result.raise_failed_loads()
    return result


def _load_table(warehouse: Warehouse, entity: str) -> DataFrame:
    _sync(warehouse, SyncSettings(FULL, entities=[entity], dictionaries=False))
    output_columns = [
        column for column in TABLES[entity].base_columns if column != "raw_data"
    ]
    if entity in STUB_LABELS:
        output_columns.append("is_stub")
    return (
        warehouse.read(entity)
        .withColumn("is_stub", is_stub(entity))
        .selectExpr(*output_columns)
    )


def _apply_repairs(
    candidates_df: DataFrame, repaired_df: DataFrame, flag_column: str
) -> DataFrame:
    """Return the candidates with repaired rows replaced by their new values and marked in ``flag_column``."""
    unchanged_df = candidates_df.join(
        repaired_df.select("id"), "id", "left_anti"
    ).withColumn(flag_column, F.lit(False))
    return unchanged_df.unionByName(
        repaired_df.selectExpr(*candidates_df.columns, f"true AS {flag_column}")
    )
