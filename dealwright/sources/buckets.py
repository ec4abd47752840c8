"""Parquet tables bucketed by key, so that joins on that key do not shuffle them.

Spark stores bucketing metadata only in its catalog, so each folder is registered as an external table.
"""

import hashlib
import math

from pyspark.sql import DataFrame, SparkSession

from dealwright.schemas import Table

# Smaller tables are cheap to shuffle and are stored as unbucketed Parquet.
MIN_BUCKETED_BYTES = 8 * 2**30
BYTES_PER_BUCKET = 256 * 2**20
MAX_BUCKETS = 2**16


def bucket_count(size: int) -> int:
    """Return the number of buckets for a table of ``size`` bytes, or 0 for no bucketing.

    Counts are powers of two so that buckets align across tables.
    """
    if size < MIN_BUCKETED_BYTES:
        return 0
    return min(2 ** (math.ceil(size / BYTES_PER_BUCKET) - 1).bit_length(), MAX_BUCKETS)


def write_bucketed(df: DataFrame, path: str, table: Table, buckets: int) -> None:
    """Write one sorted file per bucket to a new folder."""
    writer = (
        df.repartition(buckets, *table.key)
        .write.bucketBy(buckets, *table.key)
        .sortBy(*table.key)
    )
    writer.saveAsTable(_catalog_name(path, table), format="parquet", path=path)


def read_bucketed(
    spark: SparkSession, path: str, table: Table, buckets: int
) -> DataFrame:
    """Read a folder written by :func:`write_bucketed` in this or any other session."""
    table_name = _catalog_name(path, table)
    key_columns = ", ".join(table.key)
    location = path.replace("\\", "\\\\").replace("'", "\\'")
    spark.sql(
        f"""CREATE TABLE IF NOT EXISTS {table_name} ({table.ddl}) USING parquet
        CLUSTERED BY ({key_columns}) SORTED BY ({key_columns}) INTO {buckets} BUCKETS LOCATION '{location}'"""
    )
    return spark.table(table_name)


def _catalog_name(path: str, table: Table) -> str:
    """Derive a table name from the path and schema, so that changing either creates a new catalog entry."""
    digest = hashlib.sha256(f"{path} {table.ddl}".encode()).hexdigest()
    return f"dealwright_{table.name}_{digest[:16]}"
