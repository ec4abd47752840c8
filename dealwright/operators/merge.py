"""Keyed DataFrame merges: deduplication to the latest version, upserts, partial updates and deletes."""

import json
from collections.abc import Iterable, Sequence
from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.functions.times import time_literal
from dealwright.schemas import INSERT_TIMESTAMP_COLUMNS, UPDATE_TIMESTAMP_COLUMN, Table

# Values of the change_action column. "written" marks a row written without checking whether its key existed.
INSERTED = "inserted"
UPDATED = "updated"
WRITTEN = "written"
DELETED = "deleted"


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def literal_rows(spark: SparkSession, table: Table, rows: Sequence[dict]) -> DataFrame:
    """Build a single-partition DataFrame from a few JSON-serializable table rows, without Python workers."""
    row_array = F.from_json(F.lit(json.dumps(rows)), f"array<struct<{table.ddl}>>")
    return spark.range(1, numPartitions=1).select(F.inline(row_array))


def latest_per_key(rows: DataFrame, key: Sequence[str], order: str) -> DataFrame:
    """Deduplicate by key, keeping the row with the greatest ``order``.

    Partial aggregation reduces each key before the shuffle, so a key with many versions does not cause skew.
    """
    non_key_columns = [column for column in rows.columns if column not in key]
    latest = F.max_by(F.struct(*non_key_columns), order).alias("latest")
    return rows.groupBy(*key).agg(latest).select(*key, "latest.*")


def anti_join_keys(rows: DataFrame, keys: DataFrame, table: Table) -> DataFrame:
    """Return the rows with no match in ``keys``, joining on the table's key columns."""
    return rows.join(
        _prefix_columns(keys, table.key), _key_join_condition(table), "left_anti"
    )


def conform_to_schema(rows: DataFrame, table: Table, now: datetime) -> DataFrame:
    """Cast rows to the table's schema and add missing columns with their defaults. Explicit nulls are preserved."""
    return rows.selectExpr(
        *_build_cast_exprs(_build_insert_values(rows, table, now), table)
    )


def compute_merge_changes(
    target: DataFrame,
    source: DataFrame,
    table: Table,
    now: datetime,
    *,
    insert: bool = True,
    version: str | None = None,
) -> DataFrame:
    """Return the full rows to write when merging ``source`` into ``target``, with the :func:`change_ddl` columns.

    ``source`` must have unique keys. Its columns overwrite the target's, including with nulls; all other columns
    keep their existing value, or get their default in a new row. If ``insert`` is false, unmatched keys are
    ignored. If ``version`` is set, source rows with a lower value in that column than the target are ignored.
    """
    source_columns = set(source.columns)
    preserved = [
        column
        for column in table.columns
        if column not in source_columns and column != UPDATE_TIMESTAMP_COLUMN
    ]
    values = _build_insert_values(source, table, now)
    values.update(
        {
            column: f"if(is_stored, other_{column}, {values[column]})"
            for column in preserved
        }
    )

    # Semi-join on the keys first, so the target is scanned once and not shuffled, provided that it is
    # bucketed or the source keys are small enough to broadcast.
    target = target.join(
        _prefix_columns(source, table.key), _key_join_condition(table), "left_semi"
    )
    required_columns = list(
        dict.fromkeys(
            [*table.key, *preserved, *table.remembered, *([version] if version else [])]
        )
    )
    matches = _prefix_columns(target, required_columns).withColumn(
        "is_stored", F.lit(True)
    )
    merged = source.join(
        matches, _key_join_condition(table), "left" if insert else "inner"
    )
    if version:
        merged = merged.filter(
            f"other_{version} IS NULL OR {version} >= other_{version}"
        )
    action_sql = f"if(is_stored, '{UPDATED}', '{INSERTED}') AS change_action"
    previous_exprs = [
        f"other_{column} AS previous_{column}" for column in table.remembered
    ]
    return with_change_columns(
        merged.selectExpr(
            *_build_cast_exprs(values, table), action_sql, *previous_exprs
        ),
        source.columns,
    )


def change_ddl(table: Table) -> str:
    """Return the DDL for a change record's metadata columns.

    These are ``change_action``, ``change_columns`` (the columns that an update supplied) and a ``previous_<column>``
    holding the prior value of each column in ``table.remembered``.
    """
    previous_fields = [
        f"previous_{column} {table.columns[column]}" for column in table.remembered
    ]
    return ", ".join(
        ["change_action string", "change_columns array<string>", *previous_fields]
    )


def with_change_columns(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``change_columns``, listing the only columns that the updates in ``changes`` may modify."""
    return changes.withColumn("change_columns", _column_names_array(columns))


def with_previous_values(
    changes: DataFrame, target: DataFrame, table: Table
) -> DataFrame:
    """Add the target's values of the ``table.remembered`` columns to changes produced without a merge."""
    previous_exprs = [
        f"other_{column} AS previous_{column}" for column in table.remembered
    ]
    matches = _prefix_columns(target, [*table.key, *table.remembered])
    return changes.join(matches, _key_join_condition(table), "left").selectExpr(
        *changes.columns, *previous_exprs
    )


def filter_changes_by_columns(changes: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Return the changes that insert or delete a row, or may modify any of the given columns."""
    affects_columns = F.coalesce(
        F.arrays_overlap("change_columns", _column_names_array(columns)), F.lit(True)
    )
    return changes.filter((F.col("change_action") != UPDATED) | affects_columns)


def apply_changes(target: DataFrame, changes: DataFrame, table: Table) -> DataFrame:
    """Return ``target`` after applying ``changes``, which must have one full row and its ``change_action`` per key."""
    upserts = changes.filter(f"change_action != '{DELETED}'").selectExpr(
        *target.columns
    )
    return anti_join_keys(target, changes, table).unionByName(upserts)


def _build_insert_values(
    source: DataFrame, table: Table, now: datetime
) -> dict[str, str]:
    """Map each column to the SQL expression for its value in a newly inserted row."""
    source_columns = source.columns
    unknown = [column for column in source_columns if column not in table.columns]
    missing = [column for column in table.key if column not in source_columns]
    if unknown or missing:
        raise ValueError(
            f"rows do not fit {table.name}: unknown columns {unknown}, missing keys {missing}"
        )
    return {
        **dict.fromkeys(table.columns, "NULL"),
        **table.defaults,
        **dict.fromkeys(
            (*INSERT_TIMESTAMP_COLUMNS, UPDATE_TIMESTAMP_COLUMN), time_literal(now)
        ),
        **{column: column for column in source_columns},
    }


def _column_names_array(columns: Sequence[str]) -> Column:
    return F.expr(f"cast(array({', '.join(map(repr, columns))}) AS array<string>)")


def _build_cast_exprs(values: dict[str, str], table: Table) -> list[str]:
    return [
        f"cast({values[name]} AS {sql_type}) AS {name}"
        for name, sql_type in table.columns.items()
    ]


def _prefix_columns(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    return rows.selectExpr(*[f"{column} AS other_{column}" for column in columns])


def _key_join_condition(table: Table) -> Column:
    equality_op = "<=>" if table.nullable_key else "="
    return F.expr(
        " AND ".join(f"{column} {equality_op} other_{column}" for column in table.key)
    )
