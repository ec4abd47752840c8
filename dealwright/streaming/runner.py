"""Helpers for reading file streams and starting streaming queries."""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from dealwright.schemas import TABLES
from dealwright.sources.warehouse import Warehouse

# Cap the micro-batch size so that a backlog is processed in batches the cluster can handle.
DEFAULT_BATCH_BYTES = 16 * 2**30


@dataclass(frozen=True)
class StreamSettings:
    """Checkpoint location and trigger interval for a streaming query.

    Without an ``interval``, such as ``"1 minute"``, the query processes all available input and then stops.
    """

    checkpoint: str
    interval: str | None = None

    def writer(self, df: DataFrame) -> DataStreamWriter:
        """Return a stream writer with the checkpoint location and trigger configured."""
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        return df.writeStream.option(
            "checkpointLocation", str(self.checkpoint)
        ).trigger(**trigger)


def read_file_stream(
    spark: SparkSession,
    path: str,
    table: str,
    file_format: str = "parquet",
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream Parquet or JSON Lines files from a directory, using the declared schema of ``table``."""
    limit = (
        {"maxFilesPerTrigger": files_per_batch}
        if files_per_batch
        else {"maxBytesPerTrigger": DEFAULT_BATCH_BYTES}
    )
    reader = spark.readStream.format(file_format).schema(TABLES[table].ddl)
    return reader.options(mode="FAILFAST", **limit).load(str(path))


def for_each_batch(
    df: DataFrame, handler: Callable[[DataFrame], object], settings: StreamSettings
) -> StreamingQuery:
    """Start a query that passes each micro-batch's new or updated rows to ``handler``."""

    def on_batch(batch: DataFrame, _batch_id: int) -> None:
        handler(batch)

    return settings.writer(df).outputMode("update").foreachBatch(on_batch).start()


def start_upsert_stream(
    totals: DataFrame, warehouse: Warehouse, table: str, settings: StreamSettings
) -> StreamingQuery:
    """Start a query that upserts the changed rows of a streaming aggregation without reading the target table."""
    return for_each_batch(totals, lambda batch: warehouse.put(table, batch), settings)
