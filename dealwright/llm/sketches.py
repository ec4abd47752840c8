"""Mergeable quantile sketches of non-negative numbers, stored as DataFrames.

A sketch counts values in buckets of geometrically growing width (Masson, Rim and Lee, "DDSketch", 2019). Merging
sums the counts, so the result does not depend on partitioning, row order or task retries.
"""

from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RELATIVE_ERROR = 0.01

# Smaller values are treated as zero. The range from here to 2**31 needs under 1,800 buckets, bounding sketch size.
_MIN_VALUE = 1e-6
_GROWTH_FACTOR = (1 + RELATIVE_ERROR) / (1 - RELATIVE_ERROR)


def build_sketches(df: DataFrame, group_cols: Sequence[str], value: str) -> DataFrame:
    """Build one sketch of ``value`` per group, as ``(*group_cols, bucket, count)`` rows. Nulls are ignored."""
    bucket = F.ceil(
        F.log(F.greatest(F.col(value) / _MIN_VALUE, F.lit(1.0))) / log(_GROWTH_FACTOR)
    )
    return (
        df.filter(F.col(value).isNotNull())
        .groupBy(*group_cols, bucket.alias("bucket"))
        .count()
    )


def merge_sketches(sketches: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Merge sketches by ``group_cols``, to roll up finer-grained groups or combine a union of several runs."""
    return sketches.groupBy(*group_cols, "bucket").agg(F.sum("count").alias("count"))


def estimate_quantiles(
    sketches: DataFrame, group_cols: Sequence[str], quantiles: Mapping[str, float]
) -> DataFrame:
    """Return the value count ``n`` and one column per named quantile for each group."""
    histograms = sketches.groupBy(*group_cols).agg(
        F.sum("count").alias("n"),
        F.sort_array(F.collect_list(F.struct("bucket", "count"))).alias("buckets"),
    )
    return histograms.select(
        *group_cols,
        "n",
        *[_estimate_quantile(q).alias(name) for name, q in quantiles.items()]
    )


def _estimate_quantile(quantile: float) -> Column:
    def accumulate_to_rank(acc: Column, entry: Column) -> Column:
        next_acc = F.struct(
            entry["bucket"].alias("bucket"),
            (acc["count"] + entry["count"]).alias("count"),
        )
        return F.when(acc["count"] > quantile * (F.col("n") - 1), acc).otherwise(
            next_acc
        )

    def estimate_value(acc: Column) -> Column:
        upper_bound = _MIN_VALUE * F.pow(F.lit(_GROWTH_FACTOR), acc["bucket"])
        return F.when(
            acc["bucket"] > 0, 2 * upper_bound / (1 + _GROWTH_FACTOR)
        ).otherwise(0.0)

    return F.aggregate(
        "buckets",
        F.expr("named_struct('bucket', 0L, 'count', 0L)"),
        accumulate_to_rank,
        estimate_value,
    )
