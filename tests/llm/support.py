"""Helpers for building small test corpora. All generated text is synthetic."""

import random
import zlib
from collections.abc import Iterable
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from dealwright import llm
from tests.support import sort_rows, collect_tuples

SCHEMAS = {
    "documents": pa.schema(
        {
            "doc_id": pa.int64(),
            "text": pa.string(),
            "lang": pa.string(),
            "source": pa.string(),
        }
    ),
    "pages": pa.schema(
        {"page_id": pa.int64(), "url": pa.string(), "html": pa.string()}
    ),
    "benchmark": pa.schema({"item_id": pa.int64(), "text": pa.string()}),
}

# Names that the operators use for their output and intermediate columns.
CONFLICTING_COLUMNS = (
    "count fingerprint key row words kept score size shard n_words component_id host digest length ids scope a.b"
).split()

SYLLABLES = {
    "aa": "ka lo mi ne su ra ti vo pe da",
    "bb": "sch ung ver zw äh ei öck pf ütz gr",
    "cc": "жа ло ми ну сы",
}


def random_text(seed: int, n_words: int, language: str = "aa") -> str:
    """Generate lines of random words, varied enough to avoid accidentally repeated phrases."""
    rng = random.Random(seed)
    syllables = SYLLABLES[language].split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(2, 4))) for _ in range(n_words)
    )
    return "".join(
        word + ("\n" if index % 15 == 14 else " ") for index, word in enumerate(words)
    ).strip()


def make_document(
    doc_id: int | None,
    text: str | None,
    lang: str | None = "aa",
    source: str | None = "web",
) -> dict:
    return {"doc_id": doc_id, "text": text, "lang": lang, "source": source}


EDGE_CASE_DOCUMENTS = [
    make_document(-5, None),
    make_document(-4, "", None, None),
    make_document(-3, " \t\r\n\x0b\x0c"),
    make_document(-2, "One"),
    make_document(-1, "ÄÖ K İ\xa0x 🙂 \x00 \x1c <|endoftext|>", ""),
    make_document(None, None, None, None),
    make_document(None, random_text(901, 40), source=None),
    make_document(902, random_text(902, 40), None),
    make_document(902, random_text(902, 40), None),
    make_document(902, random_text(903, 40)),
    make_document(2**62, random_text(904, 60_000)),
]


def make_arrow_table(table_name: str, rows: Iterable[dict]) -> pa.Table:
    """Build an Arrow table from the rows, adding columns whose names collide with those the operators use."""
    table = pa.Table.from_pylist(list(rows), SCHEMAS[table_name])
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(name, pa.array(["extra"] * len(table), pa.string()))
    return table


def make_df(
    spark: SparkSession, rows: Iterable[dict], table_name: str = "documents"
) -> DataFrame:
    return spark.createDataFrame(make_arrow_table(table_name, rows))


def write_folder(folder: Path, **tables: Iterable[dict]) -> str:
    """Write the tables to the folder as Parquet; omitted tables are empty."""
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, tables.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def assert_agrees_with_sql(df: DataFrame, query_name: str, folder: str) -> None:
    """Assert that ``df`` matches the library's named SQL query run in DuckDB, comparing only the query's columns."""
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            connection.execute(f"CREATE VIEW {name} AS FROM '{folder}/{name}.parquet'")
        doc_ids = [
            str(row[0])
            for row in connection.sql(
                "SELECT DISTINCT doc_id FROM documents"
            ).fetchall()
        ]
        connection.execute(
            "CREATE TABLE checksums AS SELECT unnest(?::VARCHAR[]) AS written, unnest(?::BIGINT[]) AS checksum",
            [doc_ids, [zlib.crc32(doc_id.encode()) for doc_id in doc_ids]],
        )
        connection.execute(
            "CREATE MACRO crc32(value) AS (SELECT checksum FROM checksums WHERE written = value)"
        )
        relation = connection.sql(
            (Path(llm.__file__).parent / "sql" / f"{query_name}.sql").read_text(
                encoding="utf-8"
            )
        )
        columns = list(relation.columns)
        expected = sort_rows(relation.fetchall())
    assert collect_tuples(df, *columns) == [
        tuple(
            pytest.approx(value, rel=1e-9) if isinstance(value, float) else value
            for value in row
        )
        for row in expected
    ]
