"""Helpers for running Python functions over Arrow batches on executors with bounded memory."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from itertools import groupby, pairwise
from operator import itemgetter
from pathlib import Path
from weakref import WeakSet

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from dealwright.sources.files import create_file, scratch_path

Batches = Iterator[pa.RecordBatch]
Output = pa.RecordBatch | dict | list

_PACKAGE_DIR = Path(__file__).parents[1]
_shipped_to: WeakSet = WeakSet()


def map_batches(
    df: DataFrame, function: Callable[[Batches], Iterable[Output]], schema: str
) -> DataFrame:
    """Run ``mapInArrow`` with a function that yields batches, dicts of columns or lists of row dicts."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_partition(batches: Batches) -> Batches:
        for output in function(batches):
            yield _as_batch(output, arrow_schema)
        # Python workers are reused across tasks and would otherwise retain their peak memory allocation.
        pa.default_memory_pool().release_unused()

    return df.mapInArrow(process_partition, spark_schema)


def map_groups(
    df: DataFrame, key: list[str], function: Callable[[pa.Table], Output], schema: str
) -> DataFrame:
    """Run ``applyInArrow`` with the same output types as :func:`map_batches`. Every group must be bounded in size."""
    _ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.table(_as_batch(function(group), arrow_schema))

    return df.groupBy(*key).applyInArrow(process_group, spark_schema)


def filter_texts(docs: DataFrame, predicate: Callable[[bytes], bool]) -> DataFrame:
    """Keep rows whose UTF-8 encoded ``text`` satisfies a Python predicate. Other columns never leave the JVM."""
    _ship_library(docs.sparkSession)

    @F.arrow_udf("boolean")
    def evaluate_predicate(texts: pa.Array) -> pa.Array:
        return pa.array([predicate(text.as_py()) for text in texts], pa.bool_())

    return docs.where(evaluate_predicate(utf8("text")))


def create_local_dataframe(
    spark: SparkSession, rows: Iterable[tuple], schema: str
) -> DataFrame:
    """Create a small DataFrame via Arrow. Unlike one created from a list, it starts no Python workers."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, schema=to_arrow_schema(spark_schema)),
        spark_schema,
    )


def utf8(name: str) -> Column:
    """Cast a text column to UTF-8 bytes, keeping its name. Nulls become empty bytes."""
    return F.coalesce(F.col(name).cast("binary"), F.lit(b"")).alias(name)


def portions(batches: Batches, column: str, max_bytes: int) -> Batches:
    """Split batches so that the size of ``column`` exceeds ``max_bytes`` by at most one value."""
    for batch in batches:
        end_offsets = np.cumsum(
            pc.binary_length(batch[column]).to_numpy(), dtype=np.int64
        )
        yield from (
            sub_batch
            for _, sub_batch in _iter_key_runs(batch, end_offsets // max_bytes)
        )


def iter_sorted_groups(batches: Batches, key: str) -> Iterator[tuple[int, Batches]]:
    """Yield each key value with an iterator over its batches. Input must be sorted by the integer column ``key``."""
    runs = (
        run for batch in batches for run in _iter_key_runs(batch, batch[key].to_numpy())
    )
    for value, group in groupby(runs, key=itemgetter(0)):
        yield value, map(itemgetter(1), group)


def find_run_bounds(values: np.ndarray) -> np.ndarray:
    """Return the start index of each run of equal values, followed by ``len(values)``."""
    is_boundary = np.ones(len(values) + 1, dtype=bool)
    is_boundary[1:-1] = values[1:] != values[:-1]
    return np.flatnonzero(is_boundary)


def _as_batch(output: Output, schema: pa.Schema) -> pa.RecordBatch:
    if isinstance(output, pa.RecordBatch):
        return output.cast(schema)
    build_batch = (
        pa.RecordBatch.from_pydict
        if isinstance(output, dict)
        else pa.RecordBatch.from_pylist
    )
    return build_batch(output, schema=schema)


def _iter_key_runs(
    batch: pa.RecordBatch, keys: np.ndarray
) -> Iterator[tuple[int, pa.RecordBatch]]:
    for start, end in pairwise(find_run_bounds(keys)):
        yield int(keys[start]), batch.slice(start, end - start)


def _ship_library(spark: SparkSession) -> None:
    """Ship this package to executors once per application. If imported from an archive, it is already shipped."""
    context = spark.sparkContext
    if context in _shipped_to or not _PACKAGE_DIR.is_dir():
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for module in sorted(_PACKAGE_DIR.rglob("*.py")):
            archive.writestr(
                module.relative_to(_PACKAGE_DIR.parent).as_posix(), module.read_bytes()
            )
    archive_path = f"{scratch_path(spark, 'library')}.zip"
    create_file(spark, archive_path, buffer.getvalue())
    context.addPyFile(archive_path)
    _shipped_to.add(context)
