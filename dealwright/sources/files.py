"""Shared scratch directories for intermediate results, and path utilities for any Hadoop file system."""

import tempfile
from bisect import bisect_left
from collections.abc import Sequence
from contextlib import closing
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def unique_path(parent: str, prefix: str) -> str:
    """Return a unique path under ``parent``, so that writes never need to overwrite existing data."""
    return f"{parent.rstrip('/')}/{prefix}-{uuid4().hex[:16]}"


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """A new path in the shared folder that the cluster names in ``spark.checkpoint.dir``.

    Only a local session may go without that setting; it is given a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not sc.master.startswith("local"):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="dealwright-"))
        checkpoint_dir = sc.getCheckpointDir()
    return unique_path(
        f"{checkpoint_dir.rstrip('/')}/dealwright-{sc.applicationId}", prefix
    )


def write_and_read(rows: DataFrame, path: str, *partition_by: str) -> DataFrame:
    """Write rows to a new directory as Parquet and read them back."""
    rows.write.partitionBy(*partition_by).parquet(path)
    return rows.sparkSession.read.schema(rows.schema).parquet(path)


def read_folders(spark: SparkSession, paths: Sequence[str], ddl: str) -> DataFrame:
    """Read identically partitioned Parquet directories in a single scan.

    With no paths, return a DataFrame that the optimizer knows is empty.
    """
    if not paths:
        return (
            spark.range(1)
            .select(F.from_json(F.lit("{}"), ddl).alias("row"))
            .select("row.*")
            .limit(0)
        )
    return (
        spark.read.schema(ddl)
        .option("ignoreInvalidPartitionPaths", True)
        .parquet(*paths)
    )


def materialize(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame in the shared scratch directory.

    This truncates the lineage, tolerates executor loss, and gives the optimizer accurate size statistics.
    """
    return write_and_read(rows, scratch_path(rows.sparkSession, "step"))


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified path, including its scheme."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the existing paths that match a glob pattern, sorted by name."""
    path, file_system = _resolve_hadoop_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in file_system.globStatus(path) or ()
    )


def size_in_bytes(spark: SparkSession, location: str) -> int:
    """Return the size of a file, or the total size of a directory's contents."""
    path, file_system = _resolve_hadoop_path(spark, location)
    return file_system.getContentSummary(path).getLength()


def create_file(spark: SparkSession, location: str, content: bytes = b"") -> None:
    """Create a small file, failing if it already exists."""
    path, file_system = _resolve_hadoop_path(spark, location)
    with closing(file_system.create(path, False)) as stream:
        stream.write(content)


def write_text_atomically(spark: SparkSession, location: str, text: str) -> None:
    """Atomically create a small text file, failing if it already exists."""
    temp_path = unique_path(location.rpartition("/")[0], "_draft")
    create_file(spark, temp_path, text.encode())
    path, file_system = _resolve_hadoop_path(spark, location)
    if file_system.exists(path) or not file_system.rename(
        _resolve_hadoop_path(spark, temp_path)[0], path
    ):
        raise FileExistsError(location)


def read_text(spark: SparkSession, location: str) -> str:
    """Return the contents of a small text file."""
    path, file_system = _resolve_hadoop_path(spark, location)
    with closing(file_system.open(path)) as stream:
        return bytes(stream.readAllBytes()).decode()


def last_numbered_file(spark: SparkSession, directory: str) -> int:
    """Return the highest number among the files ``1``, ``2``, ... in a directory, or 0 if there are none.

    Uses binary search to avoid listing the directory.
    """
    parent, file_system = _resolve_hadoop_path(spark, directory)

    def exists(number: int) -> bool:
        return file_system.exists(parent.suffix(f"/{number}"))

    upper = 1
    while exists(upper):
        upper *= 2
    return (
        bisect_left(
            range(upper), True, lo=upper // 2 + 1, key=lambda number: not exists(number)
        )
        - 1
    )


def _resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(location))
    return path, path.getFileSystem(spark._jsc.hadoopConfiguration())
