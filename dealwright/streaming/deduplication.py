"""Deduplication for streams whose keys may be heavily skewed."""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def first_sightings(rows: DataFrame, key: Sequence[str]) -> DataFrame:
    """Deduplicate by key over the entire lifetime of the stream."""
    return _deduplicate_arrow_batches(rows, list(key)).dropDuplicates(list(key))


def deduplicate_within_ttl(rows: DataFrame, key: Sequence[str], ttl: str) -> DataFrame:
    """Drop rows whose key was already emitted within ``ttl``, such as ``"24 hours"``.

    Keys expire after the TTL, so state does not grow indefinitely. The watermark uses processing time,
    so rows are never dropped for being old or late.
    """
    timestamped = _deduplicate_arrow_batches(rows, list(key)).withColumn(
        "_seen_at", F.current_timestamp()
    )
    return (
        timestamped.withWatermark("_seen_at", ttl)
        .dropDuplicatesWithinWatermark(list(key))
        .drop("_seen_at")
    )


def _deduplicate_arrow_batches(rows: DataFrame, key_columns: list[str]) -> DataFrame:
    """Deduplicate by key within each Arrow batch, before any shuffle.

    Unlike the batch version, streaming ``dropDuplicates`` has no map-side aggregation, so all duplicates of a key
    would otherwise be shuffled to a single task.
    """

    def deduplicate(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = (
                pa.table(batch)
                .select(key_columns)
                .append_column("row", pa.array(np.arange(batch.num_rows)))
            )
            first_indices = keys.group_by(key_columns, use_threads=False).aggregate(
                [("row", "min")]
            )
            yield batch.take(first_indices["row_min"].combine_chunks())

    return rows.mapInArrow(deduplicate, rows.schema)
