"""Consecutive row numbers within groups of any size."""

from collections.abc import Sequence
from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_row_numbers(
    df: DataFrame, group_col: str, id_cols: Sequence[str], output_col: str, n_rows: int
) -> DataFrame:
    """Add ``output_col``, a zero-based row number within each group, in a deterministic pseudo-random order.

    ``group_col`` must not be null. Each group is split into slices by a hash of ``id_cols``. Rows are numbered
    within their slice and offset by the total size of the preceding slices, so no window partition holds much more
    than the square root of ``n_rows``. ``df`` is read twice and should be materialized.
    """
    sliced_df = df.select(
        F.col(group_col).alias("group"),
        F.pmod(F.xxhash64(*id_cols), F.lit(isqrt(n_rows) + 1)).alias("slice"),
        F.struct("*").alias("row"),
    )
    running_total = F.sum("count").over(Window.partitionBy("group").orderBy("slice"))
    offsets_df = (
        sliced_df.groupBy("group", "slice")
        .count()
        .withColumn("first", running_total - F.col("count"))
    )
    slice_window = Window.partitionBy("group", "slice").orderBy(
        *[F.col("row")[column] for column in id_cols]
    )
    return (
        sliced_df.withColumn("place", F.row_number().over(slice_window) - 1)
        .join(offsets_df, ["group", "slice"])
        .select(
            F.col("row")
            .withField(output_col, F.col("first") + F.col("place"))
            .alias("row")
        )
        .select("row.*")
    )
