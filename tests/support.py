"""Test helpers for building small tables and comparing results."""

import json
import os
import re
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, Row

from dealwright import Warehouse
from dealwright.schemas import ENTITY_TABLES, TABLES

INPUT_TABLES = (
    *ENTITY_TABLES,
    "api_pages",
    "dictionary_pages",
    "user_pages",
    "coaching_responses",
    "deal_stages",
    "sync_log",
    "speech_responses",
    "activity_labels",
    "phrase_rules",
)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(20,4)": pa.decimal128(20, 4),
}

at = datetime.fromisoformat


class CrashingWarehouse(Warehouse):
    """Warehouse that allows ``survives`` commits to ``table``, then simulates a crash right after the next one."""

    table, survives = "", 0

    def _commit(self, table, files, path):
        super()._commit(table, files, path)
        self.survives -= table.name == self.table
        if self.survives < 0:
            raise KeyboardInterrupt


@contextmanager
def spoiled(files: Iterable[Path]) -> Iterator[None]:
    """Temporarily corrupt the files so that any read fails, preserving their sizes and timestamps."""
    originals = {file: (file.read_bytes(), file.stat()) for file in files}

    def overwrite_files(transform) -> None:
        for file, (content, file_stat) in originals.items():
            file.write_bytes(transform(content))
            os.utime(file, ns=(file_stat.st_atime_ns, file_stat.st_mtime_ns))

    overwrite_files(lambda content: b"?" * len(content))
    try:
        yield
    finally:
        overwrite_files(bytes)


def write_rows(path: Path, table: str, rows: list[dict]) -> None:
    """Write rows to a Parquet file with the table's schema, filling missing columns with nulls."""
    columns = TABLES[table].base_columns
    assert all(name in columns for row in rows for name in row)
    schema = pa.schema(
        {name: _ARROW_TYPES[sql_type] for name, sql_type in columns.items()}
    )
    pq.write_table(pa.Table.from_pylist(rows, schema), path)


def read_rows(folder: str, table: str) -> list[dict]:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def make_page(page_id: int, entity: str, result=None, **columns) -> dict:
    """Build a raw API page row with the given ``result``. By default, ``fetched_at`` increases with the page ID."""
    return {
        "page_id": page_id,
        "run_id": 1,
        "entity": entity,
        "page_start": 0,
        "fetched_at": at("2025-10-31") + timedelta(minutes=page_id),
        "body": json.dumps({"result": result}),
        **columns,
    }


def make_activity(
    activity_id: int, deal_id: int, created: str | datetime | None = None, **columns
) -> dict:
    """Build an activity row for a deal, defaulting to an outgoing call."""
    created_at = at(created) if isinstance(created, str) else created
    owner = {"owner_type_id": 2, "owner_id": deal_id}
    return {
        "id": activity_id,
        **owner,
        "type_id": 2,
        "direction": 1,
        "created": created_at,
        **columns,
    }


def make_phrase_rule(kind: str | None, label: str | None, phrase: str | None) -> dict:
    return {"kind": kind, "label": label, "phrase": phrase}


def tokenize_texts(*texts: str | None) -> list[str]:
    return [
        word.lower() for text in texts for word in re.findall(r"[^\W_]+", text or "")
    ]


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as sorted tuples, optionally selecting only the given columns."""
    return sort_rows((df.select(*columns) if columns else df).collect())


def collect_by_key(df: DataFrame, key: str = "id") -> dict[object, Row]:
    rows = df.collect()
    rows_by_key = {row[key]: row for row in rows}
    assert len(rows_by_key) == len(rows), f"{key} is not unique"
    return rows_by_key


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def connect_duckdb(folder: str) -> duckdb.DuckDBPyConnection:
    """Open a DuckDB connection with the folder's tables registered as views."""
    connection = duckdb.connect()
    for table_path in Path(folder).glob("*.parquet"):
        connection.execute(f"CREATE VIEW {table_path.stem} AS FROM '{table_path}'")
    return connection


def assert_matches_sql(df: DataFrame, sql: str, folder: str) -> None:
    """Assert that ``df`` matches ``sql`` run by DuckDB on the folder, ignoring row order and floating-point error."""
    with connect_duckdb(folder) as connection:
        relation = connection.sql(sql)
        assert df.columns == list(relation.columns)
        expected = sort_rows(relation.fetchall())
    assert collect_tuples(df) == [
        tuple(
            (
                pytest.approx(value, rel=1e-9, abs=1e-9)
                if isinstance(value, float)
                else value
            )
            for value in row
        )
        for row in expected
    ]


def sort_rows(rows: Iterable[tuple]) -> list[tuple]:
    return sorted(
        map(tuple, rows), key=lambda row: [(value is None, value) for value in row]
    )
