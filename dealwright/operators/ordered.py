"""Skew-safe ``lag`` that avoids shuffling all rows of a key to a single task."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def with_previous(
    rows: DataFrame,
    key: str,
    order: Sequence[str],
    value: str,
    slices: Sequence[str] = (),
    depth: int = 1,
) -> DataFrame:
    """Add lag columns ``previous_1`` to ``previous_<depth>`` for the non-null column ``value``.

    Equivalent to ``lag`` over a window partitioned by ``key`` and ordered by ``order``, which must be unique
    per key. ``slices`` are SQL expressions, coarsest first, that split the ordering into contiguous ranges, such
    as the date of a timestamp. Lags are computed within the finest slice first. Only the first and last ``depth``
    rows of a slice can have neighbours in other slices, so only these boundary rows move to the next coarser
    window, while the rest stay distributed. Without slices, a single window is used.
    """
    offsets = range(1, depth + 1)
    if not slices:
        window = f"OVER (PARTITION BY {key} ORDER BY {', '.join(order)})"
        return rows.selectExpr(
            "*",
            *[
                f"lag({value}, {offset}) {window} AS previous_{offset}"
                for offset in offsets
            ],
        )

    finest_slice = f"struct({', '.join(slices)})"
    rows = rows.withColumns(
        {
            "_at_edge": F.lit(True),
            **{f"previous_{offset}": F.lit(None) for offset in offsets},
        }
    )
    for level in range(len(slices), -1, -1):
        # Partition by a single struct: with separate columns, input already partitioned by key would not be reshuffled.
        partition_exprs = [key, *slices[:level], f"if(_at_edge, NULL, {finest_slice})"]
        window = f"OVER (PARTITION BY _slice ORDER BY {', '.join(order)})"
        column_exprs = {
            f"previous_{offset}": f"coalesce(previous_{offset}, lag({value}, {offset}) {window})"
            for offset in offsets
        }
        column_exprs["_at_edge"] = (
            f"_at_edge AND (lag(true, {depth}) {window} IS NULL OR lead(true, {depth}) {window} IS NULL)"
        )
        rows = rows.withColumn(
            "_slice", F.expr(f"struct({', '.join(partition_exprs)})")
        )
        rows = rows.withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )
    return rows.drop("_slice", "_at_edge")
