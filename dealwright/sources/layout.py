"""Physical layouts for large tables, so that operations by key can avoid a full table scan.

A table with an id in its key is range-partitioned on that id. New records have the highest ids and most updates
affect recent records, so a batch spans few partitions and Spark prunes the rest. Any other keyed table
is bucketed.
"""

import re
from collections.abc import Callable, Sequence
from dataclasses import dataclass
from math import ceil

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.schemas import Table
from dealwright.sources.buckets import bucket_count, read_bucketed, write_bucketed
from dealwright.sources.files import read_folders

RANGE_COLUMN = "id_range"

# Smaller tables are cheap to scan and stay plain Parquet.
MIN_RANGED_BYTES = 256 * 2**20
BYTES_PER_RANGE = 64 * 2**20

# Partition numbers wrap around at this limit, so outlier ids cannot push a table's directory count or a batch's
# partition list beyond it.
MAX_RANGES = 4096

# Skip the shuffle before a write if the average output file would hold at least 1/N of a range partition.
_MAX_SPLITS_PER_RANGE = 16

# The range width is computed from the ids between these quantiles.
_BULK_QUANTILES = (0.05, 0.95)

# Maximum number of id intervals in a filter, and their width in bits for tables that are not range-partitioned.
_MAX_SEGMENTS = 64
_SEGMENT_BITS = 20


def should_partition_by_range(table: Table, size: int) -> bool:
    """Return whether a table of ``size`` bytes benefits from range partitioning on its id."""
    return table.ranged_by is not None and size >= MIN_RANGED_BYTES


@dataclass(frozen=True)
class Layout:
    """A table's storage layout: a number of ``buckets``, range partitions of ``2 ** range_bits`` ids, or neither."""

    buckets: int = 0
    range_bits: int | None = None

    @classmethod
    def suiting(cls, table: Table, df: DataFrame, size: int) -> "Layout":
        """Choose a layout for a table based on its data and its ``size`` in bytes."""
        if not should_partition_by_range(table, size):
            return cls(buckets=bucket_count(size) if table.key else 0)
        low, high = df.select(
            F.percentile_approx(table.ranged_by, _BULK_QUANTILES)
        ).first()[0] or (0, 0)
        n_ranges = min(ceil(size / BYTES_PER_RANGE), MAX_RANGES // 2)
        return cls(range_bits=min(((high - low) // n_ranges).bit_length(), 63))

    @classmethod
    def labelled(cls, label: str) -> "Layout":
        """Parse a layout from its :attr:`label`."""
        buckets, _, bits = label.partition("_")
        return cls(int(buckets or 0), int(bits) if bits else None)

    @property
    def label(self) -> str:
        """The string that encodes this layout in a directory name."""
        return f"_{self.range_bits}" if self.is_ranged else str(self.buckets or "")

    @property
    def is_ranged(self) -> bool:
        """Whether the data is range-partitioned, with one subdirectory per range."""
        return self.range_bits is not None

    def arrange(self, df: DataFrame, table: Table, in_place: bool = False) -> DataFrame:
        """Prepare rows for :meth:`write`. Range-partitioned data is rebalanced by range unless ``in_place`` is set."""
        if not self.is_ranged:
            return df.drop(RANGE_COLUMN)
        with_range_df = df.withColumn(
            RANGE_COLUMN, _range_partition_expr(table, self.range_bits)
        )
        return (
            with_range_df if in_place else with_range_df.hint("rebalance", RANGE_COLUMN)
        )

    def lies_together(self, df: DataFrame, table: Table, size: int) -> bool:
        """Return whether a scan of ``size`` bytes is clustered enough to avoid small files without a shuffle."""
        if not self.is_ranged:
            return True
        n_splits = (
            df.select(
                F.spark_partition_id(), _range_partition_expr(table, self.range_bits)
            )
            .distinct()
            .count()
        )
        return n_splits * BYTES_PER_RANGE <= size * _MAX_SPLITS_PER_RANGE

    def write(
        self,
        df: DataFrame,
        path: str,
        table: Table,
        pre_write: Callable[[DataFrame], DataFrame],
    ) -> None:
        """Write the output of :meth:`arrange` to a new directory.

        ``pre_write`` is applied after the rebalance shuffle, so it processes each row once.
        """
        if self.is_ranged:
            pre_write(df).sortWithinPartitions(
                RANGE_COLUMN, *table.key
            ).write.partitionBy(RANGE_COLUMN).parquet(path)
        elif self.buckets:
            write_bucketed(pre_write(df), path, table, self.buckets)
        else:
            pre_write(df).write.parquet(path)

    def scan(
        self, spark: SparkSession, paths: Sequence[str], table: Table, ddl: str
    ) -> DataFrame:
        """Read directories in this layout with the schema ``ddl``, plus ``id_range`` if range-partitioned."""
        if self.buckets:
            return read_bucketed(spark, *paths, table, self.buckets)
        return read_folders(
            spark, paths, f"{ddl}, {RANGE_COLUMN} int" if self.is_ranged else ddl
        )

    def near(self, keys: DataFrame, table: Table) -> Column:
        """Build a data-skipping filter for :meth:`scan` that matches all ids in ``keys`` and excludes most others.

        The filter selects the partitions that contain a key, and uses the min/max key in each to skip row groups.
        """
        column = table.ranged_by
        bits = self.range_bits if self.is_ranged else _SEGMENT_BITS
        by_range = keys.filter(F.isnotnull(column)).groupBy(
            _range_partition_expr(table, bits)
        )
        bounds = by_range.agg(
            F.min(column).alias("low"), F.max(column).alias("high")
        ).collect()
        intervals = [(row.low, row.high) for row in bounds]
        if len(intervals) > _MAX_SEGMENTS:
            intervals = [
                (min(row.low for row in bounds), max(row.high for row in bounds))
            ]
        id_filter = F.expr(
            " OR ".join(
                f"{column} BETWEEN {low}L AND {high}L" for low, high in intervals
            )
            or "false"
        )
        return (
            id_filter & F.col(RANGE_COLUMN).isin([row[0] for row in bounds])
            if self.is_ranged
            else id_filter
        )


def range_partition_filter(df: DataFrame) -> Column:
    """Build an ``id_range`` filter for the partitions that contain the DataFrame's input files."""
    range_ids = {
        int(re.findall(rf"/{RANGE_COLUMN}=(\d+)/", file)[-1])
        for file in df.inputFiles()
    }
    return F.col(RANGE_COLUMN).isin(sorted(range_ids))


def _range_partition_expr(table: Table, bits: int) -> Column:
    return F.pmod(
        F.shiftright(F.col(table.ranged_by).cast("long"), bits), F.lit(MAX_RANGES)
    ).cast("int")
