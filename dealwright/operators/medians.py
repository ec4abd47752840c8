"""Exact medians computed without collecting a group's values into a single partition."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Buckets per unit of natural logarithm. Each spans about 1.6% of its values' magnitude, so a group has
# at most a few thousand buckets.
_BUCKET_RESOLUTION = 64


def compute_median_bounds(
    frequencies: DataFrame, key: Sequence[str], value: str, count: str
) -> DataFrame:
    """Return the ``lower_middle`` and ``upper_middle`` non-null values per key; they are equal for an odd count.

    ``frequencies`` has one row per key and distinct value, with its ``count``. A coarse histogram identifies
    the buckets that contain the median ranks, and only their values are sorted. Null keys are grouped like any
    other, and ``key`` may be empty.
    """
    counts = frequencies.filter(f"{value} IS NOT NULL").selectExpr(
        f"struct({', '.join(key)}) AS grp",
        f"floor(signum({value}) * log1p(abs({value})) * {_BUCKET_RESOLUTION}) AS bucket",
        f"{value} AS value",
        f"{count} AS count",
    )
    group_window = Window.partitionBy("grp")
    median_buckets = (
        counts.groupBy("grp", "bucket")
        .agg(F.sum("count").alias("size"))
        .withColumn("total", F.sum("size").over(group_window))
        .withColumn(
            "before", F.sum("size").over(group_window.orderBy("bucket")) - F.col("size")
        )
        .selectExpr(
            "*", "(total + 1) div 2 AS lower_rank", "total div 2 + 1 AS upper_rank"
        )
        .filter("before < upper_rank AND before + size >= lower_rank")
    )
    return (
        counts.join(median_buckets, ["grp", "bucket"])
        .selectExpr(
            "*",
            "before + sum(count) OVER (PARTITION BY grp, bucket ORDER BY value) AS last_rank",
        )
        .groupBy("grp")
        .agg(
            F.expr("min(value) FILTER (WHERE last_rank >= lower_rank) AS lower_middle"),
            F.expr("min(value) FILTER (WHERE last_rank >= upper_rank) AS upper_middle"),
        )
        .select("grp.*", "lower_middle", "upper_middle")
    )
