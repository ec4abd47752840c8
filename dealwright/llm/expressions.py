"""Column expressions shared by the corpus operators."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once.

    An expression used inside the lambda of an array function is otherwise re-evaluated for every element,
    which makes the cost quadratic in the text length.
    """
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def matches(text: Column, pattern: str) -> Column:
    """Return all regex matches in order, or an empty array for null text."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(pattern), 0)


def total(values: Column, data_type: str = "long") -> Column:
    """Return the sum of an array, or 0 if it is empty."""
    return F.aggregate(values, F.lit(0).cast(data_type), lambda acc, value: acc + value)


def prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute the inclusive prefix scan of a non-empty array. ``combine`` must be associative.

    Each pass doubles the stride. Appending one element at a time would copy the result on every append.
    """

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.call_function("shiftleft", F.lit(1), exponent)
        return F.transform(
            acc,
            lambda x, i: F.when(i >= stride, combine(acc[i - stride], x)).otherwise(x),
        )

    def scan(array: Column) -> Column:
        return F.aggregate(
            F.sequence(F.lit(0), F.length(F.bin(F.size(array))) - 1), array, scan_step
        )

    return bind(values, scan)


def or_empty(name: str) -> Column:
    """Replace nulls in a string column with the empty string, keeping the column name."""
    return F.coalesce(F.col(name), F.lit("")).alias(name)


def in_fold(fold: int, n_folds: int) -> Column:
    """Check whether the CRC-32 of ``doc_id`` as a string, modulo ``n_folds``, is ``fold``. False for null ids."""
    return (
        F.crc32(F.col("doc_id").cast("string").cast("binary")) % n_folds
    ).eqNullSafe(fold)


def document_key() -> Column:
    """Build a join key that distinguishes documents even with null or duplicate ids. It sorts by id, nulls last."""
    doc_id = F.col("doc_id").cast("long")
    return F.struct(
        doc_id.isNull().alias("anonymous"),
        doc_id.alias("doc_id"),
        F.xxhash64("text").alias("text_hash"),
    )
