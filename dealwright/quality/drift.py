"""Detect drift between stored columns and each row's raw source record."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.codes import DEFAULT_CURRENCY
from dealwright.operators import cleansing
from dealwright.plans.stubs import is_stub
from dealwright.schemas import TABLES
from dealwright.sources.entities import (
    DERIVED_COLUMNS,
    MULTI_VALUE_COLUMNS,
    mapped_columns,
)
from dealwright.sources.pages import with_fields


def detect_column_drift(df: DataFrame, entity: str) -> DataFrame:
    """Return, per column, the count and smallest id of rows that differ from their reparsed ``raw_data``.

    Drift comes from manual edits, backfills, or parsing rules that have changed since the load.
    Stubs and rows without a parseable record, such as activities that no load has written, are skipped.
    """
    columns = mapped_columns(entity)
    reparsed = _reparse_raw_data(df.filter(~is_stub(entity)), entity)
    stack_args = ", ".join(
        f"'{name}', NOT ({name} <=> stored.{name})" for name in columns
    )
    return (
        reparsed.selectExpr(
            "id", f"stack({len(columns)}, {stack_args}) AS (column_name, differs)"
        )
        .groupBy("column_name")
        .agg(
            F.expr("count(*) AS checked_rows"),
            F.expr("count_if(differs) AS differing_rows"),
            F.expr("min(id) FILTER (WHERE differs) AS first_id"),
        )
    )


def _reparse_raw_data(df: DataFrame, entity: str) -> DataFrame:
    """Reparse the mapped columns from ``raw_data``, keeping their current values in the ``stored`` struct."""
    table = TABLES[entity]
    columns = mapped_columns(entity)

    def columns_of_type(*sql_types: str) -> list[str]:
        return [
            name
            for name in columns
            if table.columns[name] in sql_types and name not in MULTI_VALUE_COLUMNS
        ]

    multi_value_columns = [name for name in columns if name in MULTI_VALUE_COLUMNS]
    duration_fields, duration_sql = DERIVED_COLUMNS["activities", "call_duration"]
    sql_by_column = {
        name: duration_sql if name == "call_duration" else f"fields.{name.upper()}"
        for name in columns
    }
    parsed = with_fields(
        df.select("id", "raw_data", F.struct(*columns).alias("stored")),
        [*[name.upper() for name in columns], *duration_fields],
        variants=[
            name.upper() for name in (*multi_value_columns, *columns_of_type("boolean"))
        ],
    )
    defaults = dict.fromkeys((*columns_of_type("string"), *table.parents))
    if "currency_id" in defaults:
        defaults["currency_id"] = DEFAULT_CURRENCY
    cleaned = (
        parsed.filter("fields IS NOT NULL")
        .selectExpr(
            "id", "stored", *[f"{sql} AS {name}" for name, sql in sql_by_column.items()]
        )
        .transform(cleansing.clean_integers, columns_of_type("bigint", "int"))
        .transform(cleansing.clean_amounts, columns_of_type("decimal(20,4)"))
        .transform(cleansing.clean_timestamps, columns_of_type("timestamp_ntz", "date"))
        .transform(cleansing.clean_flags, columns_of_type("boolean"))
        .transform(cleansing.primary_values, multi_value_columns)
        .transform(cleansing.fill_empty, defaults)
        .withColumns(
            {
                name: F.col(name).try_cast(table.columns[name])
                for name in columns_of_type("date", "int")
            }
        )
    )
    return cleansing.with_full_name(cleaned) if "full_name" in columns else cleaned
