"""SparkSession configuration and helpers for running independent Spark actions concurrently."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import Future, ThreadPoolExecutor
from contextlib import contextmanager

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

# These settings only improve performance and reliability; they do not affect results.
STARTUP_SETTINGS = {
    # A load uses on the order of a hundred generated classes, and a stream reuses them in every micro-batch.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    "spark.ui.enabled": "false",
}
SQL_DEFAULTS = {
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Adaptive query execution renders the plan after every stage, and the default explain mode is slow.
    "spark.sql.ui.explainMode": "simple",
    "spark.sql.icu.caseMappings.enabled": "false",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a SparkSession for these jobs. On a cluster, let ``spark-submit`` set ``master``.

    The SQL defaults apply only to keys not set in ``settings`` or the cluster configuration.
    """
    builder = SparkSession.builder.appName("dealwright")
    if master:
        builder = builder.master(master)
    spark = builder.config(map={**STARTUP_SETTINGS, **(settings or {})}).getOrCreate()
    spark_conf = spark.sparkContext.getConf()
    for name, value in SQL_DEFAULTS.items():
        if not spark_conf.contains(name) and name not in (settings or {}):
            spark.conf.set(name, value)
    return spark


@contextmanager
def background_jobs(spark: SparkSession) -> Iterator[Callable[..., Future]]:
    """Yield ``submit(function, *args)``, which runs Spark actions in a background thread.

    The jobs inherit the caller's job group, so cancelling it cancels them too. Exiting the context waits
    for all of them to finish.
    """
    with ThreadPoolExecutor() as pool:
        yield lambda function, *args: pool.submit(
            inheritable_thread_target(spark)(function), *args
        )


def map_concurrently(spark: SparkSession, function: Callable, items: Iterable) -> dict:
    """Apply ``function`` to all items concurrently and return ``{item: function(item)}``."""
    with background_jobs(spark) as submit:
        futures = {item: submit(function, item) for item in items}
    return {item: future.result() for item, future in futures.items()}
