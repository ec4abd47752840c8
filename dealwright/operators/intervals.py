"""Count the intervals that cover each point and find their maximum value, without a range join.

Each interval is split into aligned blocks whose lengths are powers of two, as in a segment tree, and the blocks are
aggregated. A point lies in one block of each length, so a key with a million intervals and a million points produces
a few rows per interval or point instead of one row per pair.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_covering_intervals(
    points: DataFrame, intervals: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Add the count (``covering``) and maximum value (``best``) of the intervals that cover each point.

    ``points`` has distinct ``(*key, point)`` rows and is read twice. ``intervals`` has ``(*key, first, last, value)``
    with inclusive bounds; a null ``last`` is unbounded, and a null key or ``first`` covers nothing. Points and bounds
    are integers.
    """
    min_point, max_point = points.selectExpr(
        "coalesce(min(point), 0)", "coalesce(max(point), 0)"
    ).first()
    levels_sql = (
        f"explode(sequence(0, {(max_point - min_point + 1).bit_length() - 1})) AS level"
    )
    # At each level, the blocks inside an interval span [from, until). Only the first and last can be needed, and
    # only if their sibling (the other half of the parent block) lies outside the interval.
    boundary_blocks_sql = (
        "array(if(`from` % 2 = 1, `from`, NULL), if(until % 2 = 1, until - 1, NULL))"
    )
    blocks = (
        intervals.filter("first IS NOT NULL")
        .selectExpr("*", levels_sql)
        .withColumn(
            "from",
            F.expr(f"-shiftright({min_point}L - greatest(first, {min_point}L), level)"),
        )
        .withColumn(
            "until",
            F.expr(f"shiftright(least(last, {max_point}L) - {min_point}L + 1, level)"),
        )
        .filter("`from` < until")
        .selectExpr(
            *key,
            "level",
            "value",
            f"explode(array_compact({boundary_blocks_sql})) AS block",
        )
        .groupBy(*key, "level", "block")
        .agg(F.count("*").alias("covering"), F.max("value").alias("best"))
    )
    return (
        points.selectExpr("*", levels_sql)
        .withColumn("block", F.expr(f"shiftright(point - {min_point}L, level)"))
        .join(blocks, [*key, "level", "block"], "left")
        .groupBy(*key, "point")
        .agg(
            F.expr("coalesce(sum(covering), 0) AS covering"),
            F.max("best").alias("best"),
        )
    )
