"""Join and repartitioning helpers that balance tasks on skewed data."""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Target row count per salt bucket. Keys with more rows than this are treated as hot.
ROWS_PER_SALT = 5_000

# Caps on the number of hot keys (which bounds their broadcast size) and on the salts per key. When a cap is
# reached, no key or salt bucket holds more than 1/N of the rows, where N is this value.
MAX_HOT_KEYS = MAX_SALTS = 100_000

_SMALL_INPUT_BYTES = 16 * 2**20
_SMALLEST_SHARE_BYTES = 128 * 2**10


def skew_safe_join(
    fact_df: DataFrame,
    dimension_df: DataFrame,
    on: Sequence[str],
    how: str,
    *,
    spread_by: Sequence[str],
    key_source: DataFrame | None = None,
) -> DataFrame:
    """Equi-join ``fact_df``, whose join keys may be skewed, to ``dimension_df``, whose join keys are not.

    A dimension within the session's broadcast threshold is joined directly. Otherwise, rows with hot keys
    (including null) are salted by a hash of ``spread_by``, and only those keys' dimension rows are replicated.
    Hashing keeps the salt deterministic across task retries.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. If given, ``key_source`` is used to count keys,
    which avoids computing an expensive ``fact_df`` twice; it affects only partition balance, not the result.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"a salted join cannot be of type {how!r}")
    if fits_broadcast(dimension_df):
        return fact_df.join(dimension_df, list(on), how)

    # Equal values of different types hash differently, so cast both sides to the fact table's key types.
    key_hash = F.xxhash64(
        *[F.col(column).try_cast(fact_df.schema[column].dataType) for column in on]
    )
    hot_keys_df = _find_hot_keys(
        fact_df if key_source is None else key_source, key_hash
    )

    def add_salt(df: DataFrame, salt_sql: str) -> DataFrame:
        with_salt_counts_df = df.withColumn("_key_hash", key_hash).join(
            hot_keys_df, "_key_hash", "left"
        )
        return with_salt_counts_df.withColumn("_salt", F.expr(salt_sql)).drop(
            "_key_hash", "_salts"
        )

    fact_salt_sql = f"pmod(xxhash64({', '.join(spread_by)}), coalesce(_salts, 1))"
    dimension_salt_sql = "explode(sequence(0L, coalesce(_salts, 1) - 1))"
    return (
        add_salt(fact_df, fact_salt_sql)
        .join(add_salt(dimension_df, dimension_salt_sql), [*on, "_salt"], how)
        .drop("_salt")
    )


def split_hot_keys(df: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows with non-skewed keys, each of which fits in one task, and rows with hot keys."""
    hot_keys_df = _find_hot_keys(df, F.xxhash64(key))
    is_hot = F.expr(f"xxhash64({key}) = _key_hash")
    return df.join(hot_keys_df, is_hot, "left_anti"), df.join(
        hot_keys_df, is_hot, "left_semi"
    )


def apply_per_key(
    df: DataFrame,
    key: str,
    transform: Callable[[DataFrame], DataFrame],
    num_partitions: int | None = None,
) -> DataFrame:
    """Apply a multi-step ``transform`` that processes each key independently.

    Non-skewed keys are co-located by one shuffle, so no later step needs another. Hot keys skip that shuffle
    and are distributed by each step's finer-grained grouping. Spark sizes tasks by shuffle bytes, so set
    ``num_partitions`` if the transform multiplies the row count.
    """
    non_skewed_df, skewed_df = split_hot_keys(df, key)
    partitioned_df = (
        non_skewed_df.repartition(num_partitions, key)
        if num_partitions
        else non_skewed_df.repartition(key)
    )
    return transform(partitioned_df.sortWithinPartitions(key)).unionByName(
        transform(skewed_df)
    )


def repartition_with_salt(
    df: DataFrame, key: str, num_partitions: int, spread_by: Sequence[str]
) -> DataFrame:
    """Repartition by ``key`` and a new salt column, ``portion``, which is null except for hot keys."""
    key_hash = F.xxhash64(key)
    with_salt_counts_df = df.withColumn("_key_hash", key_hash).join(
        _find_hot_keys(df, key_hash), "_key_hash", "left"
    )
    salted_df = with_salt_counts_df.withColumn(
        "portion", F.pmod(F.xxhash64(*spread_by), "_salts")
    ).drop("_key_hash", "_salts")
    return salted_df.repartition(num_partitions, key, "portion").sortWithinPartitions(
        key
    )


def repartition_small_input(df: DataFrame, *key: str) -> DataFrame:
    """Repartition a small input across the available cores to parallelize expensive per-row work.

    Larger inputs already have enough splits and are returned unchanged, without a shuffle.
    """
    size_bytes = _estimate_size_bytes(df)
    num_partitions = min(
        df.sparkSession.sparkContext.defaultParallelism,
        size_bytes // _SMALLEST_SHARE_BYTES,
    )
    return (
        df.repartition(num_partitions, *key)
        if num_partitions > 1 and size_bytes < _SMALL_INPUT_BYTES
        else df
    )


def fits_broadcast(df: DataFrame) -> bool:
    """Return whether the estimated size of ``df`` is within the automatic broadcast join threshold."""
    return (
        _estimate_size_bytes(df) <= df.sparkSession._jconf.autoBroadcastJoinThreshold()
    )


def _find_hot_keys(df: DataFrame, key_hash: Column) -> DataFrame:
    return F.broadcast(
        df.groupBy(key_hash.alias("_key_hash"))
        .count()
        .filter(f"count > {ROWS_PER_SALT}")
        .orderBy(F.desc("count"), "_key_hash")
        .limit(MAX_HOT_KEYS)
        .selectExpr(
            "_key_hash", f"least(ceil(count / {ROWS_PER_SALT}), {MAX_SALTS}) AS _salts"
        )
    )


def _estimate_size_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate, which is based on file sizes and ignores filter selectivity."""
    return df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes()
