"""Stubs: placeholder rows for referenced parent records that have not arrived yet.

Stubs preserve referential integrity. They are insert-only, so they never overwrite a real row, and are
replaced when the real record arrives.
"""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.functions import values
from dealwright.operators.merge import union_all
from dealwright.schemas import TABLES
from dealwright.sources.warehouse import Warehouse

# Per table, the stub's label column and the prefix that precedes its id.
STUB_LABELS = {
    "managers": ("name", "User"),
    "companies": ("title", "Company"),
    "contacts": ("name", "Contact"),
}


def is_stub(table: str) -> Column:
    """Return a predicate for stub rows: ``raw_data`` has a ``note`` key and did not come from a landed record."""
    if table not in STUB_LABELS:
        return F.lit(False)
    note_sql = f"{values.json_object('raw_data', 'struct<note:variant>')}.note"
    prefilter_sql = r"(contains(raw_data, 'note') OR contains(raw_data, r'\u00'))"
    return F.expr(
        f"CASE WHEN fetch_order IS NULL AND {prefilter_sql} THEN {note_sql} IS NOT NULL ELSE false END"
    )


def explode_foreign_keys(
    df: DataFrame, entity: str, *passthrough_columns: str
) -> DataFrame:
    """Return one ``(*passthrough_columns, column_name, parent_table, parent_id)`` row per non-null foreign key."""
    parents = TABLES[entity].parents
    stack_args = ", ".join(
        f"'{column}', '{parent}', {column}" for column, parent in parents.items()
    )
    stack_sql = (
        f"stack({len(parents)}, {stack_args}) AS (column_name, parent_table, parent_id)"
    )
    return df.selectExpr(*passthrough_columns, stack_sql).filter(
        "parent_id IS NOT NULL"
    )


def build_stub_rows(ids: DataFrame, table: str) -> DataFrame:
    """Build a stub row for each ``id``, with a label and a placeholder marker in ``raw_data``."""
    label_column, prefix = STUB_LABELS[table]
    marker_sql = (
        "to_json(named_struct('ID', id, 'note', 'placeholder row')) AS raw_data"
    )
    return ids.selectExpr("id", f"'{prefix} ' || id AS {label_column}", marker_sql)


def get_parent_tables(entity: str) -> list[str]:
    """Return the tables referenced by the entity's foreign keys."""
    return sorted(set(TABLES[entity].parents.values()))


def get_referenced_ids(
    records_by_entity: Mapping[str, DataFrame], table: str
) -> DataFrame:
    """Return one ``id`` row per non-null foreign key value that references ``table``."""
    references = []
    for entity, df in records_by_entity.items():
        if fk_columns := [
            column
            for column, parent in TABLES[entity].parents.items()
            if parent == table
        ]:
            references.append(
                df.selectExpr(
                    f"stack({len(fk_columns)}, {', '.join(fk_columns)}) AS id"
                )
            )
    return union_all(references).filter("id IS NOT NULL")


def write_stubs(
    warehouse: Warehouse, table: str, records_by_entity: Mapping[str, DataFrame]
) -> DataFrame:
    """Insert and return a stub for each referenced id that is missing from ``table``.

    An id is missing if it is neither stored nor among the table's incoming records.
    """
    ids = get_referenced_ids(records_by_entity, table).distinct()
    if table in records_by_entity:
        ids = ids.join(
            records_by_entity[table].select("id").distinct(), "id", "left_anti"
        )
    return warehouse.insert(table, build_stub_rows(ids, table))
