"""Pre-load source profiling: entity availability, record counts and data quality."""

from collections import defaultdict
from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import ACTIVITY_NAMES, CALL, EMAIL, MEETING, TASK
from dealwright.functions import exact_json, values
from dealwright.operators.evaluation import expand
from dealwright.operators.merge import union_all
from dealwright.schemas import LOADED_ENTITIES, TABLES
from dealwright.sources.entities import PARSERS_BY_TYPE, mapped_columns
from dealwright.sources.pages import (
    LIST_ENTITIES,
    records_with_id,
    parse_page_records,
    filter_pages_by_entity,
    explode_raw_records,
)

PROFILE_YEARS = range(2021, 2026)
PREVIEW_FIELDS = (
    "ID",
    "TITLE",
    "STAGE_ID",
    "OPPORTUNITY",
    "CURRENCY_ID",
    "DATE_CREATE",
    "CLOSEDATE",
    "ASSIGNED_BY_ID",
    "SOURCE_ID",
)

_PROFILED_TYPES = (MEETING, CALL, TASK, EMAIL)
_PREVIEW_WIDTH = 60
_DEALS_PER_BAR_UNIT = 100
_MAX_BAR_LENGTH = 50
_VALUE_KIND_BY_TYPE = {
    "int": "integer",
    "bigint": "integer",
    "decimal(20,4)": "amount",
    "date": "time",
    "timestamp_ntz": "time",
}
_PARSE_STATES = ("absent", "blank", "parsed", "junk")


def build_source_profile(
    pages: DataFrame, years: Iterable[int] = PROFILE_YEARS
) -> DataFrame:
    """Count distinct ids per entity, activity type and deal year, using the latest record for each id.

    An entity is ``available`` if at least one of its pages succeeded; otherwise ``error_text`` gives the reason.
    """
    items = [
        *[("entity", entity) for entity in LIST_ENTITIES],
        *[("activity_type", ACTIVITY_NAMES[code]) for code in _PROFILED_TYPES],
        *[("deal_year", str(year)) for year in years],
    ]
    bar_length_sql = f"int(least(records div {_DEALS_PER_BAR_UNIT}, {_MAX_BAR_LENGTH}))"
    return (
        pages.sparkSession.sql(
            f"VALUES {', '.join(map(str, items))} AS items(section, item)"
        )
        .join(_count_profile_items(pages), ["section", "item"], "left")
        .fillna(0, ["records"])
        .selectExpr(
            "section",
            "item",
            "records",
            "if(section = 'entity', answered IS TRUE, NULL) AS available",
            f"if(section = 'deal_year', {bar_length_sql}, NULL) AS bar_length",
            "if(NOT available, coalesce(last_error, 'no page has landed'), NULL) AS error_text",
        )
    )


def preview_first_record(
    pages: DataFrame, entity: str = "deals", fields: Sequence[str] = PREVIEW_FIELDS
) -> DataFrame:
    """Return the entity's first fetched record as ``(id, field, value)`` rows for manual inspection.

    Absent fields are skipped, and long values are truncated with an ellipsis.
    """
    truncated_value_sql = f"if(length(value) > {_PREVIEW_WIDTH}, left(value, {_PREVIEW_WIDTH}) || '...', value)"
    return (
        records_with_id(filter_pages_by_entity(pages, entity))
        .orderBy("fetch_order")
        .limit(1)
        .selectExpr(
            "id", f"explode({exact_json.json_to_map('raw_data')}) AS (field, value)"
        )
        .filter(F.col("field").isin(*fields))
        .selectExpr("id", "field", f"{truncated_value_sql} AS value")
    )


def build_parse_report(pages: DataFrame) -> DataFrame:
    """Count absent, blank, parsed and unparseable landed values for each entity's numeric and date/time fields."""

    def field_structs_sql(entity: str) -> str:
        return ", ".join(
            f"struct('{name}' AS name, '{_VALUE_KIND_BY_TYPE[sql_type]}' AS form)"
            for sql_type, names in _fields_by_sql_type(entity).items()
            for name in names
        )

    field_cases = " ".join(
        f"WHEN '{entity}' THEN array({field_structs_sql(entity)})"
        for entity in LOADED_ENTITIES
    )
    # There are few distinct combinations of parse states, so aggregate them before exploding to one row per field.
    return (
        union_all(_value_states(pages, entity) for entity in LOADED_ENTITIES)
        .distinct()
        .groupBy("entity", "states")
        .count()
        .selectExpr(
            "entity",
            "count",
            f"inline(arrays_zip(CASE entity {field_cases} END, states)) AS (field, state)",
        )
        .groupBy(
            "entity",
            F.expr("field.name AS field_name"),
            F.expr("field.form AS value_form"),
        )
        .agg(
            *[
                F.expr(f"sum(if(state = {code}, count, 0)) AS {name}_count")
                for code, name in enumerate(_PARSE_STATES)
            ]
        )
    )


def _count_profile_items(pages: DataFrame) -> DataFrame:
    """Count distinct ids per section and item in the data, with the entity's fetch status and latest error."""
    activity_type_cases = " ".join(
        f"WHEN {code} THEN '{ACTIVITY_NAMES[code]}'" for code in _PROFILED_TYPES
    )
    detail_sql = f"""CASE entity
        WHEN 'activities' THEN CASE {values.integer("fields.TYPE_ID")} {activity_type_cases} END
        WHEN 'deals' THEN string(year(cast({values.wall_clock("fields.DATE_CREATE")} AS date)))
    END"""
    # Keep rows without an id for their page status, so a single scan of the page bodies covers all sections.
    return (
        parse_page_records(
            filter_pages_by_entity(pages, *LIST_ENTITIES), ["TYPE_ID", "DATE_CREATE"]
        )
        .selectExpr("*", f"{detail_sql} AS detail")
        .groupBy("entity", "id")
        .agg(
            F.expr("max_by(detail, fetch_order) AS detail"),
            F.expr("bool_or(NOT failed) AS answered"),
            F.expr(
                "max(struct(fetch_order, error_text)) FILTER (WHERE failed) AS failure"
            ),
        )
        .selectExpr(
            "*",
            "stack(2, 'entity', entity, if(entity = 'deals', 'deal_year', 'activity_type'), detail) "
            "AS (section, item)",
        )
        .groupBy("section", "item")
        .agg(
            F.expr("count(id) AS records"),
            F.expr("bool_or(answered) AS answered"),
            F.expr("max(failure).error_text AS last_error"),
        )
    )


def _fields_by_sql_type(entity: str) -> dict[str, list[str]]:
    """Return the source field names of numeric and date/time columns, grouped by the column's SQL type."""
    fields = defaultdict(list)
    for column in ("id", *mapped_columns(entity)):
        if (sql_type := TABLES[entity].columns[column]) in _VALUE_KIND_BY_TYPE:
            fields[sql_type].append(
                "RESULT_VALUE" if column == "call_duration" else column.upper()
            )
    return fields


def _value_states(pages: DataFrame, entity: str) -> DataFrame:
    """Classify each record's fields from :func:`_fields_by_sql_type`, as indexes into ``_PARSE_STATES``."""

    def parse_states_sql(sql_type: str, names: list[str]) -> str:
        names_sql = f"array({', '.join(map(repr, names))})"
        return f"""zip_with({names_sql}, transform({names_sql}, name -> members[name]), (name, value) -> CASE
            WHEN value IS NULL THEN if(map_contains_key(members, name), 1Y, 0Y)
            WHEN value IN ('', 'null') THEN 1Y
            WHEN {PARSERS_BY_TYPE[sql_type]("value")} IS NOT NULL THEN 2Y
            ELSE 3Y
        END)"""

    state_arrays_sql = ", ".join(
        parse_states_sql(sql_type, names)
        for sql_type, names in _fields_by_sql_type(entity).items()
    )
    return (
        explode_raw_records(filter_pages_by_entity(pages, entity))
        .filter("raw_data IS NOT NULL")
        .selectExpr(
            "entity",
            "page_id",
            "record_position",
            f"{exact_json.json_to_map('raw_data')} AS members",
        )
        .transform(expand, "members", [f"concat({state_arrays_sql}) AS states"])
    )
