"""Keyed tables with upsert support on plain Parquet, which has no native MERGE.

A table starts either empty or from an export, ``<folder>/<table>.parquet``. Each write adds one numbered directory
under ``<folder>/<table>/``, containing a change set or a new snapshot. A write becomes visible once a numbered
manifest in ``_commits`` lists the directories that make up the new table version. Readers therefore never see a
partial write and need only one manifest regardless of history length, and a small load never rewrites a large
table. Files are never overwritten or deleted. Each table supports one writer at a time.
"""

import logging
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from datetime import datetime, timezone
from itertools import takewhile
from typing import NamedTuple

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from dealwright.codes import DEFAULT_AS_OF
from dealwright.operators import merge
from dealwright.operators.id_sets import in_id_bitmap, build_id_bitmap
from dealwright.operators.skew import fits_broadcast
from dealwright.schemas import TABLES, Table
from dealwright.sources.files import (
    last_numbered_file,
    glob_paths,
    write_text_atomically,
    qualify_path,
    read_folders,
    read_text,
    scratch_path,
    size_in_bytes,
    unique_path,
)
from dealwright.sources.layout import (
    RANGE_COLUMN,
    Layout,
    range_partition_filter,
    should_partition_by_range,
)

logger = logging.getLogger(__name__)

# Change sets are merged on read, so they are compacted into a new snapshot once they exceed both this size and this
# fraction of the snapshot. Until then, they are compacted together whenever their count reaches the limit.
MAX_CHANGE_BYTES = 256 * 2**20
MAX_CHANGE_SHARE = 0.1
MAX_CHANGE_SETS = 32

# Minimum data size at which avoiding a shuffle is worth the extra query to build an ID bitmap.
MIN_PACKED_BYTES = 8 * 2**20

# Write kinds. The first three hold a full table: a compacted snapshot, a full overwrite, or the initial change set.
_SNAPSHOT = "snapshot"
_REWRITE = "rewrite"
_INITIAL = "first"
_CHANGES = "changes"
_COMPACTED_CHANGES = "folded"

_COMMITS_DIR = "_commits"


class ConcurrentWriteError(RuntimeError):
    """Another job committed to the table during this write. No data from the failed write is visible."""


class _Write(NamedTuple):
    """Write metadata parsed from a data directory name."""

    path: str
    number: int
    kind: str
    layout: Layout

    @classmethod
    def at(cls, path: str) -> "_Write":
        number, kind, label = re.match(
            r"(\d+)-([a-z]+)(.*)-", path.rpartition("/")[2]
        ).groups()
        return cls(path, int(number), kind, Layout.labelled(label))


@dataclass(frozen=True)
class _Files:
    """A table's active files, its latest version number, and the commit count in the output directory."""

    snapshot: str | None = None
    layout: Layout = Layout()
    change_sets: tuple[str, ...] = ()
    number: int = 0
    commits: int = 0

    @property
    def paths(self) -> list[str]:
        """The snapshot path, if any, followed by the change set paths in write order."""
        return [path for path in (self.snapshot, *self.change_sets) if path]

    @property
    def change_layout(self) -> Layout:
        """The layout for change sets: the snapshot's range partitioning without bucketing."""
        return replace(self.layout, buckets=0)

    def after(self, path: str) -> "_Files":
        """Return the table state after committing the directory at ``path``."""
        write = _Write.at(path)
        if write.kind in (_SNAPSHOT, _REWRITE, _INITIAL):
            return _Files(path, write.layout, (), write.number, self.commits + 1)
        return replace(
            self,
            change_sets=(*self.change_sets, path),
            number=write.number,
            commits=self.commits + 1,
        )


class Warehouse:
    """Read and write the tables in ``folder``.

    If ``output`` is set, writes go there and are overlaid on ``folder`` at read time, leaving ``folder`` unchanged.
    ``as_of`` is the timestamp for written rows and defaults to the UTC time of each write. The input to every
    write must be unique by key.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        as_of: datetime | None = None,
    ) -> None:
        self.spark = spark
        self.folder = qualify_path(spark, folder)
        self.output = qualify_path(spark, output) if output else self.folder
        self.as_of = as_of

    @classmethod
    def for_query(
        cls,
        spark: SparkSession,
        folder: str,
        output: str | None = None,
        as_of: datetime = DEFAULT_AS_OF,
    ) -> "Warehouse":
        """Open an existing warehouse. Without ``output``, this is a dry run that writes to a scratch directory."""
        if not glob_paths(spark, folder):
            raise FileNotFoundError(f"there is no folder of tables at {folder}")
        return cls(spark, folder, output or scratch_path(spark, "warehouse"), as_of)

    def now(self) -> datetime:
        """Return the timestamp to use for a write."""
        return self.as_of or datetime.now(timezone.utc).replace(tzinfo=None)

    def new_path(self, subdir: str) -> str:
        """Return a unique timestamped path for non-table output, such as an export or rejected records."""
        path = unique_path(f"{self.output}/{subdir}", f"{self.now():%Y%m%dT%H%M%S}")
        logger.info("writing %s", path)
        return path

    def exists(self, name: str) -> bool:
        """Return whether the table has been exported or written."""
        return self._files(name).snapshot is not None

    def read(self, name: str) -> DataFrame:
        """Read the current table version, isolated from later writes. An unwritten table is empty."""
        return self._read(TABLES[name], self._files(name))

    def require(self, name: str) -> DataFrame:
        """Like :meth:`read`, but raise ``FileNotFoundError`` if the table does not exist."""
        files = self._files(name)
        if files.snapshot is None:
            raise FileNotFoundError(f"{self.folder} has no table {name}")
        return self._read(TABLES[name], files)

    def lookup(self, name: str, keys: DataFrame) -> DataFrame:
        """Return the rows matching ``keys`` on all of its columns, with partition pruning for large tables."""
        return self._read_for(TABLES[name], self._files(name), keys).join(
            keys, keys.columns, "left_semi"
        )

    def read_around(self, name: str, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows between the minimum and maximum ID of ``keys`` in each range partition."""
        return self._read(TABLES[name], self._files(name), keys)

    def layout(self, name: str) -> Layout:
        """Return the table's current storage layout."""
        return self._files(name).layout

    def exported(self, name: str) -> DataFrame:
        """Read the table's original export, ignoring all writes."""
        return self._read(TABLES[name], self._export(name))

    def locations(self, name: str) -> list[str]:
        """Return the data paths of an unkeyed input table, which must exist."""
        if paths := self._files(name).paths:
            return paths
        raise FileNotFoundError(f"{self.folder} has no table {name}")

    def version(self, name: str) -> int:
        """Return the table's latest version number, or 0 if it has no writes."""
        return self._files(name).number

    def changes(self, name: str, since: int) -> DataFrame | None:
        """Return all rows written or deleted after a :meth:`version`, with the :func:`merge.change_ddl` columns.

        Return None if the change history is unavailable because the table was overwritten or old directories expired.
        """
        table = TABLES[name]
        newer_writes = list(
            takewhile(lambda write: write.number > since, self._writes(name))
        )
        paths = [
            write.path for write in newer_writes if write.kind in (_INITIAL, _CHANGES)
        ]
        complete = len(newer_writes) >= self.version(name) - since >= 0 and all(
            glob_paths(self.spark, p) for p in paths
        )
        if not complete or any(write.kind == _REWRITE for write in newer_writes):
            return None
        reader = self.spark.read.schema(
            f"{table.ddl}, {merge.change_ddl(table)}"
        ).option("recursiveFileLookup", True)
        return (
            reader.parquet(*paths) if paths else self._scan_changes(table, Layout(), [])
        )

    def upsert(
        self,
        name: str,
        df: DataFrame,
        version: str | None = None,
        counts: Observation | None = None,
    ) -> DataFrame:
        """Insert new keys, update the supplied columns of existing keys, and return the rows written.

        If ``version`` names a column, rows older than the stored row by that column are ignored. ``counts`` collects
        the ``inserted`` and ``updated`` row counts.
        """
        table, files = TABLES[name], self._files(name)
        changes = merge.compute_merge_changes(
            self._read_for(table, files, df), df, table, self.now(), version=version
        )
        return self._write_changes(table, files, changes, counts)

    def update(self, name: str, df: DataFrame) -> DataFrame:
        """Update the supplied columns of existing keys, ignore new keys, and return the rows written."""
        table, files = TABLES[name], self._files(name)
        changes = merge.compute_merge_changes(
            self._read_for(table, files, df), df, table, self.now(), insert=False
        )
        return self._write_changes(table, files, changes)

    def insert(self, name: str, df: DataFrame) -> DataFrame:
        """Insert new keys, ignore existing keys, and return the rows written."""
        table, files = TABLES[name], self._files(name)
        new_rows = merge.anti_join_keys(df, self._read_for(table, files, df), table)
        return self._write_changes(
            table, files, self._as_changes(table, new_rows, f"'{merge.INSERTED}'")
        )

    def put(self, name: str, df: DataFrame, delete_if: str = "false") -> DataFrame:
        """Write full rows by key, deleting the keys of rows that match the SQL predicate ``delete_if``.

        The table is read only to fetch the previous values of tracked columns. For unkeyed tables, rows are appended.
        """
        table, files = TABLES[name], self._files(name)
        changes = self._as_changes(
            table, df, f"if({delete_if}, '{merge.DELETED}', '{merge.WRITTEN}')"
        )
        if table.remembered:
            changes = merge.with_previous_values(
                changes, self._read_for(table, files, df), table
            )
        return self._write_changes(table, files, changes)

    def put_back(
        self, name: str, df: DataFrame, changed_columns: Sequence[str]
    ) -> DataFrame:
        """Write back full rows read from the table, without a join. Only ``changed_columns`` may differ."""
        table = TABLES[name]
        if not set(changed_columns).isdisjoint((*table.key, *table.remembered)):
            raise ValueError(
                f"keys and remembered columns of {name} can only be altered by a merge"
            )
        changes = merge.with_change_columns(
            self._as_changes(table, df, f"'{merge.UPDATED}'"), changed_columns
        )
        return self._write_changes(table, self._files(name), changes)

    def delete(self, name: str, keys: DataFrame) -> None:
        """Delete the rows with the given keys."""
        self.put(name, keys, delete_if="true")

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``. This avoids a join for jobs that modify most rows."""
        table, files = TABLES[name], self._files(name)
        self._tidy(
            table,
            self._write(
                table,
                files,
                merge.conform_to_schema(df, table, self.now()),
                _REWRITE,
                files.layout,
            ),
        )

    def compact(self, name: str) -> None:
        """Compact the table's changes into a new snapshot, choosing a :class:`Layout` based on its size."""
        table, files = TABLES[name], self._files(name)
        layout = Layout.suiting(
            table, self._read(table, files), self._size(*files.paths)
        )
        if files.change_sets or layout != files.layout:
            self._write_arranged(
                table, files, self._rearranged(table, files, layout), _SNAPSHOT, layout
            )

    def superseded(self, name: str) -> list[str]:
        """List the table's directories in ``output`` that no new reader needs, for storage lifecycle cleanup."""
        files = self._files(name)
        data_paths = glob_paths(self.spark, f"{self.output}/{name}/[0-9]*")
        return [
            path
            for path in data_paths
            if path not in files.paths and _Write.at(path).number <= files.number
        ]

    def _export(self, name: str) -> _Files:
        export_path = f"{self.folder}/{name}.parquet"
        return _Files(export_path if glob_paths(self.spark, export_path) else None)

    def _writes(self, name: str) -> Iterator[_Write]:
        """Yield the table's writes, newest first."""
        for root in dict.fromkeys((self.output, self.folder)):
            table_dir = f"{root}/{name}"
            for commit in range(
                last_numbered_file(self.spark, f"{table_dir}/{_COMMITS_DIR}"), 0, -1
            ):
                yield _Write.at(
                    f"{table_dir}/{self._live_folders(table_dir, commit)[-1]}"
                )

    def _files(self, name: str) -> _Files:
        files = self._export(name)
        for root in dict.fromkeys((self.folder, self.output)):
            commits = last_numbered_file(self.spark, f"{root}/{name}/{_COMMITS_DIR}")
            for folder in self._live_folders(f"{root}/{name}", commits):
                files = files.after(f"{root}/{name}/{folder}")
        return replace(files, commits=commits)

    def _live_folders(self, table_dir: str, commits: int) -> list[str]:
        """List the directories in a commit manifest. Tables from version 0.1 use per-directory markers instead."""
        if commits:
            return read_text(
                self.spark, f"{table_dir}/{_COMMITS_DIR}/{commits}"
            ).split()
        return [
            marker.split("/")[-2]
            for marker in glob_paths(self.spark, f"{table_dir}/*/_COMMITTED")
        ]

    def _size(self, *paths: str | None) -> int:
        return sum(size_in_bytes(self.spark, path) for path in paths if path)

    def _read(
        self, table: Table, files: _Files, keys: DataFrame | None = None
    ) -> DataFrame:
        """Read the table. With ``keys``, the scan may be pruned to a superset of the rows with matching IDs."""
        if files.snapshot is None:
            return read_folders(self.spark, [], table.ddl)
        layout = files.layout
        has_ids = keys is not None and table.ranged_by in keys.columns
        should_prune = has_ids and (
            layout.is_ranged
            or should_partition_by_range(table, self._size(files.snapshot))
        )
        id_filter = layout.near(keys, table) if should_prune else F.lit(True)
        snapshot = layout.scan(self.spark, [files.snapshot], table, table.ddl).filter(
            id_filter
        )
        if not files.change_sets:
            return snapshot.drop(RANGE_COLUMN)
        scan = self._scan_changes(table, files.change_layout, files.change_sets)
        if (
            written_ids := self._written_ids(table, files, scan.filter(id_filter))
        ) is not None:
            return merge.union_all(
                _current_rows(table, snapshot, scan.filter(id_filter), written_ids)
            ).drop(RANGE_COLUMN)
        changes = (
            _get_latest_changes(table, scan.filter(id_filter))
            if len(files.change_sets) > 1
            else scan.filter(id_filter)
        )
        if not table.key:
            return snapshot.union(changes.select(*snapshot.columns))
        if not layout.is_ranged:
            return merge.apply_changes(snapshot, changes, table)
        # Unchanged range partitions bypass the join, so they are never shuffled.
        has_changes = range_partition_filter(scan)
        return (
            snapshot.filter(~has_changes)
            .union(merge.apply_changes(snapshot.filter(has_changes), changes, table))
            .drop(RANGE_COLUMN)
        )

    def _read_for(self, table: Table, files: _Files, keys: DataFrame) -> DataFrame:
        """Read a superset of the rows with IDs in ``keys``, prefiltering by bitmap if a join would shuffle them."""
        df = self._read(table, files, keys)
        if (
            table.ranged_by not in keys.columns
            or table.nullable_key
            or self._size(*files.paths) < MIN_PACKED_BYTES
        ):
            return df
        if (
            fits_broadcast(keys.select(table.ranged_by))
            or (id_bitmap := build_id_bitmap(keys, table.ranged_by)) is None
        ):
            return df
        return df.join(id_bitmap, in_id_bitmap(table.ranged_by), "left_semi")

    def _written_ids(
        self, table: Table, files: _Files, changes: DataFrame
    ) -> DataFrame | None:
        """Build an ID bitmap for each write with :func:`build_id_bitmap`.

        Return None unless the table is keyed by a non-null ID and has large change sets whose IDs fit in a bitmap.
        """
        if (
            table.key != (table.ranged_by,)
            or table.nullable_key
            or self._size(*files.change_sets) < MIN_PACKED_BYTES
        ):
            return None
        return build_id_bitmap(
            changes, table.ranged_by, F.col("change_number").alias("written_in")
        )

    def _rearranged(self, table: Table, files: _Files, layout: Layout) -> DataFrame:
        """Repartition the table for ``layout``. The snapshot and large change sets are each shuffled only if needed."""
        changes = self._scan_changes(table, files.change_layout, files.change_sets)
        if (written_ids := self._written_ids(table, files, changes)) is None:
            return layout.arrange(self._read(table, files), table)
        snapshot = files.layout.scan(self.spark, [files.snapshot], table, table.ddl)
        sources = (
            (snapshot, self._size(files.snapshot)),
            (changes, self._size(*files.change_sets)),
        )
        return merge.union_all(
            layout.arrange(df, table, in_place=layout.lies_together(scan, table, size))
            for df, (scan, size) in zip(
                _current_rows(table, snapshot, changes, written_ids), sources
            )
        )

    def _scan_changes(
        self, table: Table, layout: Layout, paths: Sequence[str]
    ) -> DataFrame:
        return layout.scan(
            self.spark,
            paths,
            table,
            f"{table.ddl}, {merge.change_ddl(table)}, change_number bigint",
        )

    def _as_changes(self, table: Table, df: DataFrame, action: str) -> DataFrame:
        return merge.conform_to_schema(df, table, self.now()).selectExpr(
            "*", f"{action} AS change_action"
        )

    def _write_changes(
        self,
        table: Table,
        files: _Files,
        changes: DataFrame,
        counts: Observation | None = None,
    ) -> DataFrame:
        changes = changes.selectExpr("*", f"{files.number + 1}L AS change_number")
        kind = _CHANGES
        if files.snapshot is None:
            changes = changes.filter(f"change_action != '{merge.DELETED}'")
            kind = _INITIAL
        committed_files = self._write(
            table, files, changes, kind, files.change_layout, counts
        )
        self._tidy(table, committed_files)
        return self._scan_changes(
            table, files.change_layout, committed_files.paths[-1:]
        ).drop(RANGE_COLUMN)

    def _tidy(self, table: Table, files: _Files) -> None:
        """Run post-write maintenance: compact accumulated changes and range-partition large unpartitioned snapshots."""
        sizes = [self._size(path) for path in files.change_sets]
        if not sizes:
            if not files.layout.is_ranged and should_partition_by_range(
                table, self._size(files.snapshot)
            ):
                self.compact(table.name)
        elif sum(sizes) > MAX_CHANGE_BYTES and sum(
            sizes
        ) > MAX_CHANGE_SHARE * self._size(files.snapshot):
            self.compact(table.name)
        elif len(sizes) >= MAX_CHANGE_SETS:
            # Skip leading change sets larger than all later ones combined, so small batches do not keep rewriting them.
            num_skipped = len(
                list(
                    takewhile(
                        lambda i: sizes[i] > sum(sizes[i + 1 :]), range(len(sizes) // 2)
                    )
                )
            )
            compacted = _get_latest_changes(
                table,
                self._scan_changes(
                    table, files.change_layout, files.change_sets[num_skipped:]
                ),
            )
            retained_files = replace(files, change_sets=files.change_sets[:num_skipped])
            self._write(
                table,
                retained_files,
                compacted,
                _COMPACTED_CHANGES,
                files.change_layout,
            )

    def _write(
        self,
        table: Table,
        files: _Files,
        df: DataFrame,
        kind: str,
        layout: Layout,
        counts: Observation | None = None,
    ) -> _Files:
        return self._write_arranged(
            table, files, layout.arrange(df, table), kind, layout, counts
        )

    def _write_arranged(
        self,
        table: Table,
        files: _Files,
        df: DataFrame,
        kind: str,
        layout: Layout,
        counts: Observation | None = None,
    ) -> _Files:
        def observe_counts(output_df: DataFrame) -> DataFrame:
            metrics = [
                F.count_if(F.col("change_action") == a).alias(a)
                for a in (merge.INSERTED, merge.UPDATED)
            ]
            return output_df.observe(counts, *metrics) if counts else output_df

        path = unique_path(
            f"{self.output}/{table.name}",
            f"{files.number + 1:010d}-{kind}{layout.label}",
        )
        layout.write(df, path, table, observe_counts)
        self._commit(table, files, path)
        return files.after(path)

    def _commit(self, table: Table, files: _Files, path: str) -> None:
        """Commit a written directory. The conflict check detects concurrent writers but is not a lock."""
        table_dir = f"{self.output}/{table.name}/"
        folders = [
            p.removeprefix(table_dir)
            for p in files.after(path).paths
            if p.startswith(table_dir)
        ]
        try:
            write_text_atomically(
                self.spark,
                f"{table_dir}{_COMMITS_DIR}/{files.commits + 1}",
                "\n".join(folders),
            )
        except FileExistsError:
            raise ConcurrentWriteError(
                f"another job wrote {table.name} meanwhile; run this one again"
            ) from None


def _current_rows(
    table: Table, snapshot: DataFrame, changes: DataFrame, written_ids: DataFrame
) -> list[DataFrame]:
    """Return the snapshot rows and non-delete changes not superseded by a later write, without shuffling either."""
    was_written = in_id_bitmap(table.ranged_by)
    latest_changes = changes.join(
        written_ids, was_written & F.expr("written_in > change_number"), "left_anti"
    )
    upserts = latest_changes.filter(f"change_action != '{merge.DELETED}'").select(
        *snapshot.columns
    )
    return [snapshot.join(written_ids, was_written, "left_anti"), upserts]


def _get_latest_changes(table: Table, changes: DataFrame) -> DataFrame:
    """Return the latest change per key. Keys are unique within a change set, and a window allows column pruning."""
    if not table.key:
        return changes
    rank_expr = f"row_number() OVER (PARTITION BY {', '.join(table.key)} ORDER BY change_number DESC) AS recency"
    return changes.selectExpr("*", rank_expr).filter("recency = 1").drop("recency")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder`` for a read-only job. All of them must exist."""
    warehouse = Warehouse(spark, folder)
    return [warehouse.require(name) for name in names]


def read_tables_by_name(
    spark: SparkSession, folder: str, *names: str
) -> dict[str, DataFrame]:
    """Like :func:`read_tables`, but return a dictionary keyed by table name."""
    return dict(zip(names, read_tables(spark, folder, *names)))
