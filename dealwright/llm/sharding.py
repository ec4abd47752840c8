"""Partition a corpus into equal-sized shards of similar documents, using a k-d tree over document metadata.

Each node is split along its widest dimension, at the point that divides its bytes in proportion to the shard count on
each side (the weighted median when the count is even). All nodes in a level are split together. Exact medians are
found by iteratively refining histograms whose size is independent of the row count, so the rows need no sorting.

Categorical dimensions have no numeric range, so each category is encoded as its byte-weighted rank. A node's width in
such a dimension is the fraction of the corpus between its first and last category.
"""

from collections.abc import Iterator, Sequence
from math import ceil
from typing import NamedTuple

import numpy as np
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from dealwright.llm.numbering import with_row_numbers
from dealwright.llm.tasks import create_local_dataframe, find_run_bounds, utf8
from dealwright.operators.skew import skew_safe_join
from dealwright.sources.files import materialize

DIMENSIONS = ("lang", "source")
TARGET_BYTES = 2**30
ROW_OVERHEAD_BYTES = 8

# Bounds the data collected and broadcast at each tree level, which is a few rows per node.
MAX_SHARDS = 1_000_000

# A split may deviate from the median by this fraction of a shard to keep duplicate texts together.
TOLERANCE = 0.02

# Bit layout of a position, from high to low: coordinate, text hash, and a hash that distinguishes duplicates.
_COORDINATE_BITS = 18
_TEXT_BITS = 24
_COPY_BITS = 20

# Number of category hash buckets, which bounds the broadcast rank table. Categories in one bucket share a rank.
_CATEGORY_CELLS = 2**_COORDINATE_BITS

# Minimum and maximum bins per node histogram, and the total bin budget per iteration, subject to those limits.
_FEWEST_BINS = 8
_MOST_BINS = 4096
_ALL_BINS = 2**18


class _Node(NamedTuple):
    """A k-d tree node covering the shard range ``[first, end)``."""

    first: int
    end: int

    @property
    def middle(self) -> int:
        return (self.first + self.end) // 2


class _MedianSearch(NamedTuple):
    """Search state for a node's weighted median, which is ``wanted`` bytes into ``[low, high]`` on ``axis``.

    Positions are right-shifted by ``shift`` bits.
    """

    node: int
    axis: int
    shift: int
    low: int
    high: int
    wanted: float


def assign_shards(
    docs: DataFrame,
    n_shards: int | None = None,
    target_bytes: int = TARGET_BYTES,
    dimensions: Sequence[str] = DIMENSIONS,
    carry: Column | None = None,
    tolerance: float = TOLERANCE,
) -> DataFrame:
    """Assign each ``(doc_id, text, *dimensions)`` row to a shard and return ``(doc_id, size, shard, slot, carried)``.

    If ``n_shards`` is omitted, it is chosen so that each shard holds about ``target_bytes``. ``size`` is the text's
    UTF-8 byte length plus 8, and its logarithm is used as an extra dimension. ``slot`` is the zero-based row number
    within the shard, in a deterministic pseudorandom order. ``carried`` is the value of the pass-through expression
    ``carry``, such as the text; no other text content is shuffled.

    Null text is treated as empty, a null category as its own category, and a null number as the minimum. Ties are
    broken by text hash. Duplicate texts take the coordinates of the copy with the smallest id. A split inside a
    duplicate group of any size moves to the group's nearest boundary, unless that would shift more bytes than both
    ``tolerance`` of a shard and the largest document. Rows with the same text and id always share a shard, and every
    row gets its own slot. Documents are never split, so long texts can leave some shards empty, as can having fewer
    documents than shards. Empty input returns an empty DataFrame.
    """
    df = materialize(
        _extract_features(
            docs, dimensions, F.lit(None).cast("string") if carry is None else carry
        )
    )
    axes = range(len(dimensions) + 1)
    df = _with_ranks(
        df,
        [axis for axis, name in enumerate(dimensions) if not _is_numeric(docs, name)],
    )
    n_rows, n_bytes, max_doc_bytes, lows, highs = df.agg(
        F.count("*"), F.sum("size"), F.max("size"), *_min_max_aggregates("values", axes)
    ).first()
    n_shards = (
        max(1, ceil((n_bytes or 0) / target_bytes)) if n_shards is None else n_shards
    )
    if not 0 < n_shards <= MAX_SHARDS:
        raise ValueError(
            f"the number of shards must be from 1 to {MAX_SHARDS}, not {n_shards}"
        )

    canonical_values = df.groupBy("text_hash").agg(
        F.min(F.struct("doc_id", "values"))["values"].alias("values")
    )
    joined = skew_safe_join(
        df.drop("values"),
        canonical_values,
        ["text_hash"],
        "inner",
        spread_by=["doc_id"],
    )
    df = materialize(
        joined.withColumns(
            {"point": _scale_coordinates(lows, highs), "node": F.lit(0)}
        ).drop("values")
    )

    tolerance_bytes = max(max_doc_bytes or 0, tolerance * (n_bytes or 0) / n_shards)
    sharded = (
        _build_kd_tree(df, n_shards, axes, tolerance_bytes)
        .withColumnRenamed("node", "shard")
        .drop("point")
    )
    numbered = with_row_numbers(
        sharded, "shard", ["doc_id", "text_hash"], "slot", n_rows
    )
    return numbered.select("doc_id", "size", "shard", "slot", "carried")


def write_shards(docs: DataFrame, path: str, **options) -> None:
    """Write ``(doc_id, text)`` as Parquet to a new directory, partitioned by shard and sorted by slot."""
    sharded = assign_shards(docs, carry=F.col("text"), **options).repartition("shard")
    ordered = sharded.sortWithinPartitions("shard", "slot").selectExpr(
        "shard", "doc_id", "carried AS text"
    )
    ordered.write.partitionBy("shard").parquet(path)


def _is_numeric(docs: DataFrame, name: str) -> bool:
    return isinstance(docs.schema[name].dataType, NumericType)


def _extract_features(
    docs: DataFrame, dimensions: Sequence[str], carry: Column
) -> DataFrame:
    def encode_dimension(name: str) -> Column:
        if _is_numeric(docs, name):
            number = F.col(name).cast("double")
            return F.when(F.abs(number) < float("inf"), number)
        return F.pmod(F.xxhash64(name), F.lit(_CATEGORY_CELLS)).cast("double")

    size = F.length(utf8("text")).cast("long") + ROW_OVERHEAD_BYTES
    return docs.select(
        "doc_id",
        size.alias("size"),
        carry.alias("carried"),
        F.xxhash64(utf8("text")).alias("text_hash"),
        F.array(*map(encode_dimension, dimensions), F.log(size)).alias("values"),
    )


def _with_ranks(df: DataFrame, axes: list[int]) -> DataFrame:
    """Replace the hash bucket in ``values`` on each of ``axes`` with its byte-weighted rank.

    The rank is the cumulative byte count at the bucket's midpoint, with buckets ordered by descending size.
    """
    if not axes:
        return df
    buckets = df.select("size", F.posexplode("values").alias("axis", "cell")).filter(
        F.col("axis").isin(axes)
    )
    weights = buckets.groupBy("axis", "cell").agg(F.sum("size").alias("weight"))
    cumulative_weight = F.sum("weight").over(
        Window.partitionBy("axis").orderBy(F.desc("weight"), "cell")
    )
    ranks = materialize(
        weights.select(
            "axis", "cell", (cumulative_weight - F.col("weight") / 2).alias("rank")
        )
    )
    for axis in axes:
        axis_ranks = F.broadcast(ranks.filter(F.col("axis") == axis).drop("axis"))
        ranked = df.withColumn("cell", F.col("values")[axis]).join(
            axis_ranks, "cell", "left"
        )
        values = F.expr(
            f"transform(values, (value, axis) -> if(axis = {axis}, rank, value))"
        )
        df = ranked.withColumn("values", values).drop("cell", "rank")
    return df


def _min_max_aggregates(array_column: str, axes: range) -> list[Column]:
    return [
        F.array(*[agg_func(F.col(array_column)[axis]) for axis in axes])
        for agg_func in (F.min, F.max)
    ]


def _scale_coordinates(lows: list[float | None], highs: list[float | None]) -> Column:
    """Encode each axis as a long: the value min-max scaled over the corpus in the high bits, then a tie-breaker.

    Duplicate texts differ only in the lowest bits, so they stay adjacent but a split can still separate them.
    """
    text_hash = F.shiftrightunsigned("text_hash", 64 - _TEXT_BITS)
    id_hash = F.pmod(F.xxhash64("doc_id"), F.lit(2**_COPY_BITS))
    tie_breaker = F.shiftleft(text_hash, _COPY_BITS) + id_hash

    def encode_position(axis: int, low: float, high: float) -> Column:
        scaled = F.try_divide(F.col("values")[axis] - low, F.lit(high - low)) * (
            2**_COORDINATE_BITS - 1
        )
        return (
            F.shiftleft(
                F.coalesce(scaled.cast("long"), F.lit(0)), _TEXT_BITS + _COPY_BITS
            )
            + tie_breaker
        )

    return F.array(
        *[
            encode_position(axis, low or 0.0, high or 0.0)
            for axis, (low, high) in enumerate(zip(lows, highs))
        ]
    )


def _build_kd_tree(
    df: DataFrame, n_shards: int, axes: range, tolerance_bytes: float
) -> DataFrame:
    """Split nodes level by level until each row's ``node`` is a leaf. A node's id is its first shard.

    Each level's median searches read a materialized narrow projection to avoid recomputing earlier splits.
    """
    points, level = df.select("node", "point", "size"), [_Node(0, n_shards)]
    while level := [node for node in level if node.end - node.first > 1]:
        nodes = {node.first: node for node in level}
        points = points if level == [_Node(0, n_shards)] else materialize(points)
        splits = [
            (*median, nodes[median[0]].middle)
            for median in _find_weighted_medians(points, nodes, axes, tolerance_bytes)
        ]
        splits_df = F.broadcast(
            create_local_dataframe(
                df.sparkSession, splits, "node int, axis int, cut long, upper int"
            )
        )
        df, points = (_apply_splits(frame, splits_df) for frame in (df, points))
        level = [
            child
            for node in level
            for child in (_Node(node.first, node.middle), _Node(node.middle, node.end))
        ]
    return df


def _apply_splits(df: DataFrame, splits_df: DataFrame) -> DataFrame:
    reassigned = df.join(splits_df, "node", "left").withColumn(
        "node", F.expr("if(point[axis] >= cut, upper, node)")
    )
    return reassigned.drop("axis", "cut", "upper")


def _find_weighted_medians(
    points: DataFrame, nodes: dict[int, _Node], axes: range, tolerance_bytes: float
) -> Iterator[tuple[int, int, int]]:
    """Yield each non-empty node's id, its widest axis, and the first position on that axis in its upper child."""
    searches = []
    for node_id, weight, lows, highs in (
        points.groupBy("node")
        .agg(F.sum("size"), *_min_max_aggregates("point", axes))
        .collect()
    ):
        if node := nodes.get(node_id):
            lows, highs = (
                [position >> _COPY_BITS for position in bounds]
                for bounds in (lows, highs)
            )
            widths = [
                (high >> _TEXT_BITS) - (low >> _TEXT_BITS)
                for low, high in zip(lows, highs)
            ]
            axis = widths.index(max(widths))
            lower_fraction = (node.middle - node_id) / (node.end - node_id)
            searches.append(
                _MedianSearch(
                    node_id,
                    axis,
                    _COPY_BITS,
                    lows[axis],
                    highs[axis],
                    weight * lower_fraction,
                )
            )

    while searches:
        narrowed = _narrow_searches(points, searches)
        searches = []
        for search, weight in narrowed:
            if search.low < search.high:
                searches.append(search)
            elif (
                search.shift
                and min(search.wanted, weight - search.wanted) > tolerance_bytes
            ):
                group_start = search.low << search.shift
                searches.append(
                    search._replace(
                        shift=0, low=group_start, high=group_start + 2**search.shift - 1
                    )
                )
            else:
                yield search.node, search.axis, (
                    search.low + (search.wanted >= weight / 2)
                ) << search.shift


def _narrow_searches(
    points: DataFrame, searches: list[_MedianSearch]
) -> list[tuple[_MedianSearch, int]]:
    """Narrow each search to the histogram bin containing its median, and return it with that bin's byte count."""
    n_bins = min(max(_ALL_BINS // len(searches), _FEWEST_BINS), _MOST_BINS)
    schema = "node int, axis int, shift int, low long, high long, wanted double"
    histograms = (
        points.join(
            F.broadcast(create_local_dataframe(points.sparkSession, searches, schema)),
            "node",
        )
        .withColumn("position", F.expr("shiftright(point[axis], shift)"))
        .filter("position BETWEEN low AND high")
        .groupBy(
            "node",
            F.expr(f"(position - low) div ((high - low) div {n_bins} + 1) AS bin"),
        )
        .agg(
            F.sum("size").alias("weight"),
            F.min("position").alias("low"),
            F.max("position").alias("high"),
        )
        .toArrow()
        .sort_by([("node", "ascending"), ("bin", "ascending")])
    )
    node_ids, weights, lows, highs = (
        histograms[name].to_numpy() for name in ("node", "weight", "low", "high")
    )
    narrowed, bounds = [], find_run_bounds(node_ids)
    for search, start, end in zip(sorted(searches), bounds, bounds[1:]):
        median_bin = start + np.searchsorted(
            np.cumsum(weights[start:end]), search.wanted
        )
        remaining_bytes = search.wanted - int(weights[start:median_bin].sum())
        low, high, weight = (
            int(values[median_bin]) for values in (lows, highs, weights)
        )
        narrowed.append(
            (search._replace(low=low, high=high, wanted=remaining_bytes), weight)
        )
    return narrowed
