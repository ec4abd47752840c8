"""Parse source records into typed rows for managers, companies, contacts, leads, deals and activities.

The mapping is derived from the table definitions: each column is read from the source field with the same name in
upper case and parsed according to the column's type. The few exceptions are defined in this module.
"""

from collections.abc import Iterable
from datetime import datetime

from pyspark.sql import DataFrame

from dealwright.codes import DEFAULT_CURRENCY, TELEPHONY_PROVIDER
from dealwright.functions import values
from dealwright.functions.times import time_literal
from dealwright.operators.evaluation import expand
from dealwright.operators.merge import latest_per_key
from dealwright.schemas import TABLES
from dealwright.sources.pages import (
    USER_LIST,
    parse_raw_records,
    explode_raw_records,
    with_fields,
)

# Columns with no source field. A load preserves their stored values.
_UNMAPPED_COLUMNS = (
    "industry",
    "call_recording_url",
    "call_transcript",
    "is_admin",
    "created_at",
)
MULTI_VALUE_COLUMNS = ("phone", "email")

# Deal columns that are missing from an export but available in its stored raw records.
PROMOTED_COLUMNS = (
    "is_new",
    "is_recurring",
    "is_return_customer",
    "is_repeated_approach",
    "lead_id",
    "additional_info",
    "location_id",
    "delivery_kind",
)
_NON_EXPORT_COLUMNS = {
    "deals": PROMOTED_COLUMNS,
    "managers": (
        "personal_phone",
        "personal_mobile",
        "time_zone",
        "date_register",
        "last_activity_date",
    ),
}

# Columns with custom parsing logic, as (required source fields, SQL expression).
DERIVED_COLUMNS = {
    ("managers", "email"): (("EMAIL",), values.text("fields.EMAIL")),
    ("contacts", "full_name"): (
        ("NAME", "SECOND_NAME", "LAST_NAME"),
        values.concat_name_parts(
            "fields.NAME", "fields.SECOND_NAME", "fields.LAST_NAME"
        ),
    ),
    ("deals", "currency_id"): (
        ("CURRENCY_ID",),
        f"coalesce({values.text('fields.CURRENCY_ID')}, '{DEFAULT_CURRENCY}')",
    ),
    ("deals", "lead_id"): (("LEAD_ID",), values.foreign_key("fields.LEAD_ID")),
    ("deals", "delivery_kind"): (
        ("UF_DELIVERY",),
        values.text(
            f"{values.json_object('fields.UF_DELIVERY', 'struct<KIND:string>')}.KIND"
        ),
    ),
    ("activities", "call_duration"): (
        ("PROVIDER_ID", "RESULT_VALUE"),
        f"CASE WHEN fields.PROVIDER_ID = '{TELEPHONY_PROVIDER}' "
        f"THEN {values.integer('fields.RESULT_VALUE', 'int')} END",
    ),
}

PARSERS_BY_TYPE = {
    "string": values.text,
    "int": lambda value: values.integer(value, "int"),
    "bigint": values.integer,
    "decimal(20,4)": values.amount,
    "timestamp_ntz": values.wall_clock,
    "date": lambda value: f"cast({values.wall_clock(value)} AS date)",
    "boolean": values.flag,
}


def source_entity_name(table_name: str) -> str:
    """Return the source system's entity name for a table."""
    return USER_LIST if table_name == "managers" else table_name


def mapped_columns(entity: str) -> list[str]:
    """Return the export columns that a source record overwrites, excluding the id."""
    return [
        column
        for column in TABLES[entity].base_columns
        if column not in ("id", "raw_data", *_UNMAPPED_COLUMNS)
    ]


def loaded_columns(entity: str) -> list[str]:
    """Return all columns loaded from a record: the mapped columns plus those missing from an export."""
    return [*mapped_columns(entity), *_NON_EXPORT_COLUMNS.get(entity, ())]


def parse_entity_pages(
    pages_df: DataFrame, entity: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Apply :func:`explode_raw_records` and then :func:`parse_entity_records` to an entity's pages."""
    return parse_entity_records(explode_raw_records(pages_df), entity, columns)


def parse_entity_records(
    raw_df: DataFrame, entity: str, columns: Iterable[str] | None = None
) -> DataFrame:
    """Apply :func:`parse_raw_records` and add the given typed columns, defaulting to all loaded columns."""
    fields, variants, expressions = _build_parse_spec(
        entity, loaded_columns(entity) if columns is None else columns
    )
    return expand(parse_raw_records(raw_df, fields, variants), "fields", expressions)


def reparse_raw_data(df: DataFrame, entity: str, columns: Iterable[str]) -> DataFrame:
    """Recompute the given columns of stored rows from their ``raw_data``."""
    fields, variants, expressions = _build_parse_spec(entity, columns)
    return expand(
        with_fields(df.drop(*columns), fields, variants), "fields", expressions
    )


def get_latest_records(records_df: DataFrame, entity: str) -> DataFrame:
    """Deduplicate :func:`parse_entity_pages` output for an upsert, keeping the latest record per id by fetch order."""
    versions_df = records_df.filter("id IS NOT NULL").selectExpr(
        "id", *loaded_columns(entity), "raw_data", "fetch_order"
    )
    return latest_per_key(versions_df, ["id"], "fetch_order")


def modified_after(cutoff: datetime | None) -> str:
    """Return a SQL predicate for records modified strictly after a UTC cutoff, or for all records if it is None."""
    return f"modified_utc > {time_literal(cutoff)}" if cutoff else "true"


def _build_parse_spec(
    entity: str, columns: Iterable[str]
) -> tuple[list[str], list[str], list[str]]:
    """Return the string fields to parse, the variant fields to parse, and an aliased SQL expression per column."""
    table = TABLES[entity]
    fields, variants, expressions = [], [], []
    for column in columns:
        field_name = column.upper()
        sql_type = table.columns[column]
        if (entity, column) in DERIVED_COLUMNS:
            required_fields, sql = DERIVED_COLUMNS[entity, column]
            fields.extend(required_fields)
        elif column in MULTI_VALUE_COLUMNS:
            variants.append(field_name)
            sql = values.first_value(f"fields.{field_name}")
        else:
            (variants if sql_type == "boolean" else fields).append(field_name)
            sql = (
                values.foreign_key
                if column in table.parents
                else PARSERS_BY_TYPE[sql_type]
            )(f"fields.{field_name}")
        expressions.append(f"{sql} AS {column}")
    return fields, variants, expressions
