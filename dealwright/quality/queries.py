"""Data quality checks on a folder of tables. Jobs that write use ``output`` if given, or a scratch directory."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from dealwright.codes import DEFAULT_AS_OF, DEFAULT_LOG_AS_OF
from dealwright.metrics.patterns import refresh_patterns
from dealwright.operators.merge import union_all
from dealwright.plans.dictionaries import refresh_dictionaries
from dealwright.plans.staging import upsert_records
from dealwright.quality import (
    drift,
    extraction,
    integrity,
    monitoring,
    profile,
    reconciliation,
)
from dealwright.quality.duplicates import find_duplicate_groups
from dealwright.schemas import ENTITY_TABLES, LOADED_ENTITIES, PARENT_TABLES, TABLES
from dealwright.sources.entities import reparse_raw_data, parse_entity_pages
from dealwright.sources.files import materialize, write_and_read
from dealwright.sources.json_lines import export_json
from dealwright.sources.pages import filter_pages_by_entity
from dealwright.sources.warehouse import Warehouse, read_tables, read_tables_by_name

_METADATA_COLUMNS = ("id", "raw_data", "created_at")


def profile_source(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Profile the landed pages before a load and export the result as JSON, with error messages and a sample deal."""
    (pages,) = read_tables(spark, folder, "api_pages")
    path = Warehouse.for_query(spark, folder, output, as_of).new_path(
        "exports/source_profile"
    )
    export_json(profile.preview_first_record(pages), f"{path}/deal_preview")
    return export_json(profile.build_source_profile(pages), f"{path}/counts").drop(
        "error_text"
    )


def preview_records(spark: SparkSession, folder: str) -> DataFrame:
    """Return the main fields of the first landed deal as a quick preview of the source data."""
    return profile.preview_first_record(*read_tables(spark, folder, "api_pages"))


def audit_page_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Report errors, missing offsets, short pages and mismatched totals for each paginated extraction."""
    return extraction.audit_runs(*read_tables(spark, folder, "api_pages"))


def build_run_log(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Write one ``run_log`` row per landed load, with its actual status and record counts."""
    run_log = extraction.run_log(
        *read_tables(spark, folder, "api_pages"),
        read_tables_by_name(spark, folder, *LOADED_ENTITIES),
    )
    return (
        Warehouse.for_query(spark, folder, output, as_of)
        .put("run_log", run_log)
        .selectExpr(*run_log.columns)
    )


def field_parse_report(spark: SparkSession, folder: str) -> DataFrame:
    """Count absent, blank, parsed and unparseable landed values for each numeric or date/time source field."""
    return profile.build_parse_report(*read_tables(spark, folder, "api_pages"))


def validate_landed_records(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Return landed records that violate a key constraint, and quarantine them with their rejection reasons."""
    (pages,) = read_tables(spark, folder, "api_pages")
    rejected = integrity.find_rejected_records(
        pages, read_tables_by_name(spark, folder, *PARENT_TABLES)
    )
    path = Warehouse.for_query(spark, folder, output, as_of).new_path("quarantine")
    return write_and_read(rejected, path).drop("raw_data")


def constraint_violations(spark: SparkSession, folder: str) -> DataFrame:
    """Find dangling foreign keys and owner references in stored tables. Raises on null or duplicate ids."""
    tables = read_tables_by_name(spark, folder, *ENTITY_TABLES)
    integrity.require_unique_ids(tables)
    return integrity.find_dangling_references(tables)


def check_lead_and_dictionary_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find the foreign key and NOT NULL violations that loading leads, dictionaries and metrics would leave.

    The loads are dry runs in a scratch directory and add no stubs. Raises on null or duplicate primary keys.
    """
    scratch_warehouse = Warehouse.for_query(spark, folder)
    refresh_dictionaries(scratch_warehouse)
    refresh_patterns(scratch_warehouse)
    landed_leads = parse_entity_pages(
        filter_pages_by_entity(scratch_warehouse.require("api_pages"), "leads"), "leads"
    )
    upsert_records(
        scratch_warehouse, "leads", materialize(landed_leads.filter("id IS NOT NULL"))
    )

    tables = {
        name: scratch_warehouse.require(name)
        for name in ("deal_categories", "deal_stages", "lead_statuses", "leads")
    }
    tables["deals"] = reparse_raw_data(
        scratch_warehouse.require("deals"), "deals", ["lead_id"]
    )
    tables["deal_patterns"] = scratch_warehouse.require("deal_patterns").selectExpr(
        "deal_id AS id", "deal_id"
    )
    integrity.require_unique_ids(tables | {"deals": scratch_warehouse.require("deals")})
    return integrity.find_auxiliary_violations(
        tables | {"managers": scratch_warehouse.require("managers")}
    )


def deal_contradictions(spark: SparkSession, folder: str) -> DataFrame:
    """List deals with an inconsistent stage, outcome, closed flag or dates, for their managers to correct."""
    return integrity.find_inconsistent_deals(
        *read_tables(spark, folder, "deals", "deal_stages")
    )


def reconcile_source_and_warehouse(
    spark: SparkSession,
    folder: str,
    output: str | None = None,
    as_of: datetime = DEFAULT_AS_OF,
) -> DataFrame:
    """Count missing, stub, outdated and current rows, and write the ids that need a reload."""
    tables = read_tables_by_name(spark, folder, *LOADED_ENTITIES)
    record_states = materialize(
        reconciliation.classify_source_records(
            *read_tables(spark, folder, "api_pages"), tables
        )
    )
    path = Warehouse.for_query(spark, folder, output, as_of).new_path("reload_list")
    record_states.filter(reconciliation.NEEDS_RELOAD).write.parquet(path)
    return reconciliation.count_by_state(record_states, tables)


def stored_value_drift(spark: SparkSession, folder: str) -> DataFrame:
    """Report, for each stored column, the rows that no longer match their raw source record."""
    return union_all(
        drift.detect_column_drift(df, name).selectExpr(f"'{name}' AS table_name", "*")
        for name, df in read_tables_by_name(spark, folder, *LOADED_ENTITIES).items()
    )


def table_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Return the row counts of the main tables."""
    return monitoring.count_table_rows(
        read_tables_by_name(
            spark, folder, "deals", "activities", "contacts", "managers"
        )
    )


def field_completeness(spark: SparkSession, folder: str) -> DataFrame:
    """Compute the completeness of each CRM column in companies, contacts, deals and activities."""

    def compute_table_completeness(name: str, df: DataFrame) -> DataFrame:
        columns = [
            column
            for column in TABLES[name].base_columns
            if column not in _METADATA_COLUMNS
        ]
        return monitoring.compute_completeness(df, columns).selectExpr(
            f"'{name}' AS table_name", "*"
        )

    return union_all(
        compute_table_completeness(name, df)
        for name, df in read_tables_by_name(spark, folder, *LOADED_ENTITIES).items()
    )


def recent_sync_runs(spark: SparkSession, folder: str, size: int = 20) -> DataFrame:
    """Return the latest loads with their status and duration."""
    return monitoring.get_recent_runs(*read_tables(spark, folder, "sync_log"), size)


def sync_health(
    spark: SparkSession, folder: str, as_of: datetime = DEFAULT_LOG_AS_OF
) -> DataFrame:
    """Report load health per entity: failures, stuck loads, throughput and freshness."""
    return monitoring.compute_load_health(
        *read_tables(spark, folder, "sync_log"), as_of
    )


def duplicate_contact_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Find groups of duplicate contacts linked by shared email addresses or phone numbers."""
    return find_duplicate_groups(*read_tables(spark, folder, "contacts"))
