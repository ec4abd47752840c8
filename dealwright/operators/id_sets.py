"""Semi and anti joins against large sets of integer ids without shuffling the filtered DataFrame.

The ids are packed into a bitmap, 64 consecutive ids per word. Tens of millions of sequential ids then fit in a
broadcast, which avoids shuffling wide rows. Results are exact for any ids, but callers must fall back to a regular
join if the ids are too sparse to fit.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_WORDS = 2**21


def build_id_bitmap(rows: DataFrame, column: str, *by: Column) -> DataFrame | None:
    """Build a broadcast bitmap of the ids in a column, grouped by ``by``, to join on :func:`in_id_bitmap`.

    Return None if the approximate number of bitmap words exceeds ``MAX_WORDS``.
    """
    ids = rows.filter(F.isnotnull(column)).select(
        *by, _word(column).alias("_word"), _bit(column).alias("_bit")
    )
    group_columns = ids.columns[:-1]
    if (
        ids.select(F.approx_count_distinct(F.xxhash64(*group_columns))).first()[0]
        > MAX_WORDS
    ):
        return None
    return F.broadcast(ids.groupBy(*group_columns).agg(F.bit_or("_bit").alias("_bits")))


def in_id_bitmap(column: str) -> Column:
    """Return a join condition that tests whether a column's value is in a bitmap from :func:`build_id_bitmap`."""
    return (_word(column) == F.col("_word")) & (
        _bit(column).bitwiseAND(F.col("_bits")) != 0
    )


def _word(column: str) -> Column:
    return F.expr(f"shiftright(bigint({column}), 6)")


def _bit(column: str) -> Column:
    return F.expr(f"shiftleft(1L, int(bigint({column}) & 63))")
