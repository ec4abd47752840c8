"""Helpers that avoid redundant or slow evaluation of expensive expressions and DataFrames."""

from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def with_computed(rows: DataFrame, name: str, value: Column) -> DataFrame:
    """Add a column like ``withColumn``, but prevent the optimizer from inlining its expression downstream.

    The optimizer inlines projected expressions into pushed-down filters and the lambdas of array functions,
    where they are re-evaluated per condition or per element. A generator acts as an optimization barrier,
    so the value is exploded from a single-element array.
    """
    return rows.withColumn(name, F.explode(F.array(value)))


def expand(rows: DataFrame, source: str, expressions: Iterable[str]) -> DataFrame:
    """Replace the ``source`` column with named SQL expressions derived from it.

    In a plain projection, dozens of long expressions become one generated method that is too large for the JVM
    to compile. Inside a lambda they are evaluated one by one, which is faster and needs no code generation.
    """
    inline_sql = f"inline(transform(array({source}), {source} -> struct({', '.join(expressions)})))"
    return rows.selectExpr(f"* EXCEPT ({source})", inline_sql)


def observe_metrics(
    rows: DataFrame, **aggregates: str
) -> tuple[DataFrame, Observation]:
    """Return the DataFrame and an ``Observation`` of named SQL aggregates computed during its next action.

    Call this immediately before a write, where each task is counted once. A stage upstream of a shuffle may be rerun.
    """
    observation = Observation()
    return (
        rows.observe(
            observation, *[F.expr(sql).alias(name) for name, sql in aggregates.items()]
        ),
        observation,
    )


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache the DataFrame for the duration of the block, which also gives the planner its actual size.

    Lineage is preserved, so losing an executor only requires recomputing its partitions. Unlike materializing to
    storage, this leaves no files behind, which suits the micro-batches of a long-running stream.
    """
    rows.persist()
    try:
        rows.count()
        yield rows
    finally:
        rows.unpersist()
