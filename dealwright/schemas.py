"""Columns, keys, defaults and foreign keys of every table."""

import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import cached_property

# Audit columns: insert timestamps are set when a row is first written, the update timestamp on every write.
INSERT_TIMESTAMP_COLUMNS = ("created_at", "calculated_at")
UPDATE_TIMESTAMP_COLUMN = "updated_at"


@dataclass(frozen=True)
class Table:
    """A table definition.

    ``base_ddl`` lists the columns of an initial export. ``added_ddl`` lists columns the export may lack; these
    read as null when missing, and most are populated by later jobs. ``defaults`` holds SQL values for columns
    omitted from an insert, and ``parents`` maps each foreign key column to the referenced table. With
    ``nullable_key``, null is a valid key value. Large tables are range-partitioned on the key column
    ``ranged_by``, and every change records the previous values of the ``remembered`` columns.
    """

    name: str
    key: tuple[str, ...]
    base_ddl: str
    added_ddl: str = ""
    defaults: Mapping[str, str] = field(default_factory=dict)
    parents: Mapping[str, str] = field(default_factory=dict)
    nullable_key: bool = False
    ranged_by: str | None = None
    remembered: tuple[str, ...] = ()

    @cached_property
    def base_columns(self) -> dict[str, str]:
        """Mapping of column name to SQL type for the columns of an initial export."""
        return _column_types(self.base_ddl)

    @cached_property
    def columns(self) -> dict[str, str]:
        """Mapping of column name to SQL type for all columns."""
        return self.base_columns | _column_types(self.added_ddl)

    @cached_property
    def ddl(self) -> str:
        """The full schema as a DDL string for ``DataFrameReader.schema``."""
        return ", ".join(
            f"{name} {sql_type}" for name, sql_type in self.columns.items()
        )


def _column_types(ddl: str) -> dict[str, str]:
    return dict(column.split() for column in re.split(r",\s", ddl) if column)


_PAGE_DDL = """page_id bigint, run_id bigint, entity string, page_start bigint, fetched_at timestamp_ntz,
    entity_filter string, body string"""

# fetch_order identifies the landed record that a row was loaded from; it is null for all other rows.
_FETCH_ORDER_DDL = (
    "fetch_order struct<fetched_at:timestamp_ntz,page_id:bigint,record_position:int>"
)
_LOAD_AUDIT_DDL = f"updated_at timestamp_ntz, {_FETCH_ORDER_DDL}"

_MANAGER_FOREIGN_KEYS = {"assigned_by_id": "managers", "created_by_id": "managers"}

ACTIVITY_COUNTERS = (
    "total_activities",
    "calls_count",
    "calls_incoming",
    "calls_outgoing",
    "emails_count",
    "emails_incoming",
    "emails_outgoing",
    "meetings_count",
    "messages_count",
    "tasks_count",
    "touches_count",
)

# Counters that can be summed across any partitioning of the activities.
ADDITIVE_COUNTERS = tuple(name for name in ACTIVITY_COUNTERS if name != "touches_count")

_INPUTS = (
    Table("api_pages", (), _PAGE_DDL),
    Table("dictionary_pages", (), _PAGE_DDL),
    Table("user_pages", (), _PAGE_DDL),
    Table(
        "coaching_responses",
        (),
        """response_id bigint, manager_id bigint, responded_at timestamp_ntz, http_status int, stop_reason string,
        reply string""",
    ),
    Table(
        "speech_responses",
        (),
        """response_id bigint, recording_url string, responded_at timestamp_ntz, http_status int,
        transcript string""",
    ),
    Table(
        "activity_labels",
        (),
        "activity_id bigint, sentiment int, email_class string, labeled_at timestamp_ntz",
    ),
    Table("phrase_rules", (), "kind string, label string, phrase string"),
)

_DICTIONARIES = (
    Table(
        "deal_categories",
        ("id",),
        "id bigint, name string, sort_order int, is_default boolean",
        "created_at timestamp_ntz, updated_at timestamp_ntz",
        defaults={"sort_order": "500", "is_default": "false"},
    ),
    Table(
        "deal_stages",
        ("id",),
        """id string, name string, category_id bigint, status_id string, sort_order int, color string,
        semantics string""",
        "created_at timestamp_ntz, updated_at timestamp_ntz",
        defaults={"sort_order": "500"},
    ),
    Table(
        "lead_statuses",
        ("id",),
        "id string, name string, sort_order int, color string, semantics string",
        "created_at timestamp_ntz, updated_at timestamp_ntz",
        defaults={"sort_order": "500"},
    ),
)

_ENTITIES = (
    Table(
        "managers",
        ("id",),
        """id bigint, name string, last_name string, email string, active boolean, is_admin boolean,
        work_position string, raw_data string, created_at timestamp_ntz""",
        f"""personal_phone string, personal_mobile string, time_zone string, date_register timestamp_ntz,
        last_activity_date timestamp_ntz, {_LOAD_AUDIT_DDL}""",
        defaults={"active": "true", "is_admin": "false"},
    ),
    Table(
        "companies",
        ("id",),
        """id bigint, title string, company_type string, industry string, phone string, email string,
        web string, address string, assigned_by_id bigint, created_by_id bigint, date_create timestamp_ntz,
        date_modify timestamp_ntz, raw_data string, created_at timestamp_ntz""",
        f"employees int, currency_id string, revenue decimal(20,4), banking_details string, {_LOAD_AUDIT_DDL}",
        parents=_MANAGER_FOREIGN_KEYS,
        ranged_by="id",
    ),
    Table(
        "contacts",
        ("id",),
        """id bigint, name string, second_name string, last_name string, full_name string, post string,
        company_id bigint, phone string, email string, birthdate date, source_id string,
        source_description string, assigned_by_id bigint, created_by_id bigint, date_create timestamp_ntz,
        date_modify timestamp_ntz, raw_data string, created_at timestamp_ntz""",
        _LOAD_AUDIT_DDL,
        parents={"company_id": "companies", **_MANAGER_FOREIGN_KEYS},
        ranged_by="id",
    ),
    Table(
        "leads",
        ("id",),
        """id bigint, title string, name string, second_name string, last_name string, company_title string,
        status_id string, status_semantic_id string, source_id string, source_description string,
        opportunity decimal(20,4), currency_id string, phone string, email string, web string,
        assigned_by_id bigint, created_by_id bigint, date_create timestamp_ntz, date_modify timestamp_ntz,
        date_closed timestamp_ntz, comments string, raw_data string, created_at timestamp_ntz""",
        _LOAD_AUDIT_DDL,
        parents=_MANAGER_FOREIGN_KEYS,
        ranged_by="id",
    ),
    Table(
        "deals",
        ("id",),
        """id bigint, title string, type_id string, stage_id string, stage_semantic_id string,
        category_id bigint, opportunity decimal(20,4), currency_id string, tax_value decimal(20,4),
        begindate timestamp_ntz, closedate timestamp_ntz, date_create timestamp_ntz,
        date_modify timestamp_ntz, closed boolean, company_id bigint, contact_id bigint,
        assigned_by_id bigint, created_by_id bigint, modify_by_id bigint, source_id string,
        source_description string, utm_source string, utm_medium string, utm_campaign string,
        utm_content string, utm_term string, raw_data string, created_at timestamp_ntz""",
        f"""is_new boolean, is_recurring boolean, is_return_customer boolean, is_repeated_approach boolean,
        lead_id bigint, additional_info string, location_id string, delivery_kind string, {_LOAD_AUDIT_DDL}""",
        parents={
            "company_id": "companies",
            "contact_id": "contacts",
            **_MANAGER_FOREIGN_KEYS,
            "modify_by_id": "managers",
        },
        ranged_by="id",
    ),
    Table(
        "activities",
        ("id",),
        """id bigint, owner_type_id int, owner_id bigint, type_id int, provider_id string,
        provider_type_id string, direction int, subject string, description string, description_type int,
        created timestamp_ntz, last_updated timestamp_ntz, start_time timestamp_ntz, end_time timestamp_ntz,
        deadline timestamp_ntz, completed timestamp_ntz, status int, priority int, call_duration int,
        call_recording_url string, call_transcript string, responsible_id bigint, author_id bigint,
        editor_id bigint, created_at timestamp_ntz""",
        f"""result_status int, result_stream int, result_value string, notify_type int, raw_data string,
        sentiment double, sentiment_error string, scored_text_hash bigint, {_LOAD_AUDIT_DDL}""",
        parents={
            "responsible_id": "managers",
            "author_id": "managers",
            "editor_id": "managers",
        },
        ranged_by="id",
        remembered=("owner_type_id", "owner_id"),
    ),
)

_LOGS = (
    # Page files ingested into the raw zone, and the deliveries built from them.
    Table("landed_files", (), "path string, length bigint, modified_millis bigint"),
    Table(
        "deliveries",
        (),
        """number bigint, folder string, first_fetch timestamp_ntz, last_fetch timestamp_ntz,
        last_modified timestamp_ntz,
        counts map<string,struct<pages_read:bigint,pages_failed:bigint,records_failed:bigint>>""",
    ),
    # The latest single-deal lookup result for each deal.
    Table(
        "deal_lookups",
        ("id",),
        f"id bigint, type_id string, category_id bigint, {_FETCH_ORDER_DDL}",
        ranged_by="id",
    ),
    # Tombstones: the fetch that reported each deal as deleted. Records fetched before it are not reloaded.
    Table("deleted_deals", ("id",), f"id bigint, {_FETCH_ORDER_DDL}"),
    # Deduplicated source record versions, each with the first page it was seen in.
    Table(
        "record_versions",
        ("entity", "id", "modified_utc"),
        """entity string, id bigint, modified_utc timestamp_ntz, page_id bigint, fetched_at timestamp_ntz,
        raw_data string""",
        nullable_key=True,
        ranged_by="id",
    ),
    # The response or error per model and input text. attempt counts the model's runs that saved any results.
    Table(
        "model_replies",
        ("model", "text_digest"),
        "model string, text_digest string, sentiment double, transcript string, error string, attempt int",
        "created_at timestamp_ntz",
    ),
    Table(
        "sync_log",
        ("id",),
        """id bigint, sync_type string, entity_type string, started_at timestamp_ntz,
        finished_at timestamp_ntz, status string, records_processed bigint, error_message string""",
        """records_inserted bigint, records_updated bigint, records_failed bigint, run_key string,
        attempt int, pages_read bigint, pages_failed bigint, last_delivery bigint""",
    ),
    Table(
        "run_log",
        ("run_id", "entity_type"),
        """run_id bigint, entity_type string, started_at timestamp_ntz, finished_at timestamp_ntz,
        status string, records_processed bigint, records_inserted bigint, records_updated bigint,
        records_failed bigint""",
    ),
    Table(
        "load_monitor",
        ("entity", "hour_start"),
        """entity string, hour_start timestamp_ntz, pages bigint, failed_pages bigint, records bigint,
        last_fetched_at timestamp_ntz""",
    ),
)

_TRACKED_COLUMNS_DDL = """stage_id string, stage_semantic_id string, opportunity decimal(20,4), currency_id string,
    assigned_by_id bigint, closedate timestamp_ntz"""

_ANALYSES = (
    # Every observed state of each deal. A null fetch_order marks its initial state, before any load.
    Table(
        "deal_states",
        ("deal_id", "fetch_order"),
        f"deal_id bigint, {_FETCH_ORDER_DDL}, {_TRACKED_COLUMNS_DDL}",
        nullable_key=True,
        ranged_by="deal_id",
    ),
    Table(
        "deal_history",
        ("deal_id", "version_no"),
        f"""deal_id bigint, version_no bigint, {_TRACKED_COLUMNS_DDL}, valid_from timestamp_ntz, valid_to timestamp_ntz,
        is_current boolean""",
        _FETCH_ORDER_DDL,
        ranged_by="deal_id",
    ),
    Table(
        "search_index",
        ("token", "activity_id"),
        "token string, activity_id bigint, stem string, hits bigint",
        ranged_by="activity_id",
    ),
    # The activity id ranges in which a deal has had an activity, each identified by its first id.
    Table(
        "owner_ranges",
        ("deal_id", "first_id"),
        "deal_id bigint, first_id bigint",
        ranged_by="deal_id",
    ),
    # Partial aggregates of a deal's activities within each such range.
    Table(
        "counter_tallies",
        ("deal_id", "first_id"),
        f"""deal_id bigint, first_id bigint, {", ".join(f"{name} bigint" for name in ADDITIVE_COUNTERS)},
        total_call_duration bigint, timed_calls bigint, max_call_duration int, last_activity_date timestamp_ntz,
        days array<date>""",
        ranged_by="deal_id",
    ),
    Table(
        "sentiment_tallies",
        ("deal_id", "first_id"),
        """deal_id bigint, first_id bigint, total_activities bigint, scored_count bigint, positive_count bigint,
        score_sum double""",
        ranged_by="deal_id",
    ),
    # The hash of the source text for each activity's rows in search_index.
    Table(
        "indexed_texts",
        ("activity_id",),
        "activity_id bigint, text_hash bigint",
        ranged_by="activity_id",
    ),
    Table(
        "manager_findings",
        ("manager_id", "finding_no"),
        """manager_id bigint, finding_no int, pattern string, won_value string, lost_value string, advice string,
        response_id bigint, responded_at timestamp_ntz""",
    ),
    Table(
        "deal_patterns",
        ("deal_id",),
        """deal_id bigint, total_activities bigint, calls_count bigint, calls_incoming bigint,
        calls_outgoing bigint, emails_count bigint, emails_incoming bigint, emails_outgoing bigint,
        meetings_count bigint, messages_count bigint, tasks_count bigint, avg_response_seconds double,
        first_contact_seconds bigint, deal_duration_seconds bigint, days_to_close int,
        total_call_duration bigint, avg_call_duration int, max_call_duration int, touches_count bigint,
        last_activity_date timestamp_ntz, longest_silence_days int, sentiment_score double,
        positive_ratio double, win_probability double, predicted_close_date date, risk_score double,
        top_keywords array<string>, detected_objections array<string>,
        detected_pain_points array<string>""",
        # counted_at is null while only other jobs have written to a row; its counters then hold default values.
        "counted_at timestamp_ntz, calculated_at timestamp_ntz, updated_at timestamp_ntz",
        defaults=dict.fromkeys(ACTIVITY_COUNTERS, "0"),
        ranged_by="deal_id",
    ),
    Table(
        "basic_deal_patterns",
        ("deal_id",),
        """deal_id bigint, touches_count bigint, calls_count bigint, emails_count bigint,
        meetings_count bigint, avg_call_duration double, first_activity_date timestamp_ntz,
        last_activity_date timestamp_ntz""",
        "calculated_at timestamp_ntz, updated_at timestamp_ntz",
    ),
    Table(
        "deal_contact_days",
        ("deal_id", "day"),
        "deal_id bigint, day date, first_at timestamp_ntz, last_at timestamp_ntz, activities bigint",
    ),
    Table(
        "silence_alerts",
        ("deal_id", "silent_since"),
        "deal_id bigint, silent_since timestamp_ntz, resumed_at timestamp_ntz, silent_days int",
    ),
    Table(
        "weekly_manager_report",
        ("responsible_id", "week_start"),
        """responsible_id bigint, week_start date, total_activities bigint, calls_count bigint,
        emails_count bigint, meetings_count bigint, call_seconds bigint, deals_touched bigint""",
        nullable_key=True,
    ),
    Table(
        "manager_insights",
        ("manager_id",),
        """manager_id bigint, manager_name string, won_deals bigint, lost_deals bigint, findings string,
        advice string, written_by string, model_error string, prompt string""",
        "calculated_at timestamp_ntz, updated_at timestamp_ntz",
    ),
)

TABLES = {
    table.name: table
    for table in (*_INPUTS, *_DICTIONARIES, *_ENTITIES, *_LOGS, *_ANALYSES)
}

# Entities loaded from API list pages, in dependency order (parent tables first).
LOADED_ENTITIES = ("companies", "contacts", "deals", "activities")
# All tables that a load can populate, in the same order. Managers and leads are loaded only on request.
LOADABLE_TABLES = ("managers", "companies", "contacts", "leads", "deals", "activities")
PARENT_TABLES = ("managers", "companies", "contacts")
ENTITY_TABLES = ("managers", *LOADED_ENTITIES)
