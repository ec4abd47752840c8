"""Exact hard negative mining for contrastive training, using the threshold algorithm.

Rows and anchors are each hash-partitioned by id into blocks of bounded size, so frequent labels and duplicate vectors
cause no skew. Each pair of anchor block and row block is searched in its own task, which emits only the top k per
score window for Spark to merge. The first search finds the positives, and the second finds the negatives within
windows derived from the positives' scores. No broadcast is forced and no vectors are collected to the driver.
"""

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm.tasks import Batches, map_batches, iter_sorted_groups
from dealwright.llm.threshold_search import (
    MAX_SCORE,
    SortedLists,
    Vectors,
    TopKScoreWindows,
)
from dealwright.sources.files import materialize

SCALE = 256

# Vector components per block. Limits task memory to roughly 300 MB.
BLOCK_VALUES = 2**22

_ANCHORS_PER_BATCH = 256


@dataclass(frozen=True)
class _TileGrid:
    row_blocks: int
    anchor_blocks: int


def mine_hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    n_positives: int = 5,
    n_negatives: int = 10,
    min_percent: int = 30,
    max_percent: int = 90,
    scale: int = SCALE,
) -> DataFrame:
    """Return training triplets as ``(anchor_id, positive_id, rank, negative_id, positive_score, negative_score)``.

    ``embeddings`` has ``(vec_id, embedding, label)`` with integer labels, and ``is_anchor`` is a predicate on its
    rows. Each component x is quantised to ``floor(scale * x)``, and a row's score is its inner product with the anchor.
    Rows are ordered by score descending, then by id. An anchor's positives are the top ``n_positives`` other rows with
    the same label. For each positive, the negatives are the top ``n_negatives`` rows with a different label that score
    between ``min_percent`` and ``max_percent`` of its score: similar enough to be informative, but unlikely to be
    mislabelled positives. Ranks start at 1. A positive with no negatives, such as one scoring below zero, is omitted.

    Rows with a null id, label or vector, or a null or non-finite component, are dropped. Rows are deduplicated by id,
    keeping the smallest by label and vector. Short and empty vectors are zero-padded, and longer vectors only reduce
    the number of rows per block. Values that overflow 64 bits saturate. Other columns are ignored, and empty input
    produces empty output.
    """
    if min(n_positives, n_negatives) < 1 or not 0 <= min_percent <= max_percent <= 100:
        raise ValueError(
            "ask for one positive and one negative or more, within 0 to 100 percent"
        )
    vectors = materialize(_quantise_embeddings(embeddings, is_anchor, scale))
    grid = _plan_tile_grid(vectors)
    anchors = vectors.filter("is_anchor")

    full_range = F.expr(
        f"array(struct(0L AS tag, {-MAX_SCORE}L AS low, {MAX_SCORE}L AS high))"
    )
    positives = materialize(
        _search_top_k(
            vectors, anchors.withColumn("windows", full_range), grid, n_positives, True
        )
    )

    percent_of_score = "cast(score AS decimal(19, 0)) * {} / 100".format
    low = f"bigint(ceil({percent_of_score(min_percent)}))"
    high = f"bigint(floor({percent_of_score(max_percent)}))"
    windows = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(
        F.expr(
            f"collect_list(struct(found_id AS tag, {low} AS low, {high} AS high)) AS windows"
        )
    )
    negatives = _search_top_k(
        vectors, anchors.join(windows, "vec_id"), grid, n_negatives, False
    )
    positive_scores = positives.selectExpr(
        "anchor_id", "found_id AS tag", "score AS positive_score"
    )
    return negatives.join(positive_scores, ["anchor_id", "tag"]).selectExpr(
        "anchor_id",
        "tag AS positive_id",
        "rank",
        "found_id AS negative_id",
        "positive_score",
        "score AS negative_score",
    )


def _quantise_embeddings(
    embeddings: DataFrame, is_anchor: Column, scale: int
) -> DataFrame:
    # Spark orders NaN above infinity, so one comparison rejects both.
    all_finite = "forall(embedding, x -> abs(double(x)) < double('inf'))"
    rows = embeddings.filter(
        f"vec_id IS NOT NULL AND label IS NOT NULL AND {all_finite}"
    ).select(
        F.col("vec_id").cast("long"),
        F.col("label").cast("long"),
        F.expr(f"transform(embedding, x -> floor({scale} * double(x))) AS vector"),
        is_anchor.eqNullSafe(True).alias("is_anchor"),
    )
    return (
        rows.groupBy("vec_id")
        .agg(F.expr("min(struct(label, vector, is_anchor)) AS row"))
        .select("vec_id", "row.*")
    )


def _plan_tile_grid(vectors: DataFrame) -> _TileGrid:
    """Choose the fewest blocks that fit in task memory while still using every core.

    Fewer blocks mean less shuffle, since each row block is replicated for every anchor block and vice versa.
    """
    n_rows, n_anchors, n_dims = vectors.selectExpr(
        "count(*)", "count_if(is_anchor)", "max(size(vector))"
    ).first()
    rows_per_block = max(1, BLOCK_VALUES // (n_dims or 1))
    anchor_blocks = max(1, ceil(n_anchors / rows_per_block))
    parallelism = vectors.sparkSession.sparkContext.defaultParallelism
    return _TileGrid(
        max(ceil(n_rows / rows_per_block), ceil(parallelism / anchor_blocks)),
        anchor_blocks,
    )


def _search_top_k(
    vectors: DataFrame, anchors: DataFrame, grid: _TileGrid, k: int, same_label: bool
) -> DataFrame:
    """Return ``(anchor_id, tag, found_id, score, rank)`` for the top ``k`` rows in each of the anchors' ``windows``."""
    row_blocks = grid.row_blocks
    n_tiles = grid.row_blocks * grid.anchor_blocks
    row_block_id, anchor_block_id = (
        f"int(pmod(xxhash64(vec_id), {n}))" for n in (row_blocks, grid.anchor_blocks)
    )
    row_tiles = f"sequence({row_block_id}, {n_tiles - 1}, {row_blocks})"
    anchor_tiles = f"sequence({anchor_block_id} * {row_blocks}, ({anchor_block_id} + 1) * {row_blocks} - 1)"
    tiles = vectors.selectExpr(
        "vec_id", "label", "vector", f"explode({row_tiles}) AS tile"
    ).unionByName(
        anchors.selectExpr(
            "vec_id", "label", "vector", "windows", f"explode({anchor_tiles}) AS tile"
        ),
        allowMissingColumns=True,
    )

    def search_tiles(batches: Batches):
        for _, tile_batches in iter_sorted_groups(batches, "tile"):
            yield from _search_tile(
                pa.concat_batches(list(tile_batches)), k, same_label
            )

    candidates = map_batches(
        tiles.repartitionById(n_tiles, "tile").sortWithinPartitions("tile", "vec_id"),
        search_tiles,
        "anchor_id long, tag long, found_id long, score long",
    )
    rank = "row_number() OVER (PARTITION BY anchor_id, tag ORDER BY score DESC, found_id) AS rank"
    return candidates.selectExpr("*", rank).filter(f"rank <= {k}")


def _search_tile(tile: pa.RecordBatch, k: int, same_label: bool):
    anchor_rows = tile.filter(tile["windows"].is_valid())
    candidate_rows = tile.filter(tile["windows"].is_null())
    if not len(anchor_rows) or not len(candidate_rows):
        return
    n_dims = _max_list_length(tile["vector"])
    n_windows = _max_list_length(anchor_rows["windows"])
    anchors = _to_vectors(anchor_rows, n_dims)
    candidates = _to_vectors(candidate_rows, n_dims)
    # Pad missing windows with empty ranges (low > high).
    tags, lows, highs = (
        _to_padded_matrix(
            anchor_rows["windows"],
            anchor_rows["windows"].flatten().field(name),
            n_windows,
            fill_value,
        )
        for name, fill_value in (("tag", 0), ("low", 1), ("high", 0))
    )
    sorted_lists = SortedLists(candidates)
    sign_order = np.lexsort(np.sign(anchors.values).T)
    for start in range(0, len(sign_order), _ANCHORS_PER_BATCH):
        batch = sign_order[start : start + _ANCHORS_PER_BATCH]
        windows = TopKScoreWindows(lows[batch], highs[batch], k)
        sorted_lists.search(anchors[batch], windows, same_label)
        anchor_indices, window_indices, candidate_indices, scores = windows.entries()
        yield {
            "anchor_id": anchors.ids[batch[anchor_indices]],
            "tag": tags[batch[anchor_indices], window_indices],
            "found_id": candidates.ids[candidate_indices],
            "score": scores,
        }


def _to_vectors(batch: pa.RecordBatch, n_dims: int) -> Vectors:
    values = _to_padded_matrix(batch["vector"], batch["vector"].flatten(), n_dims, 0)
    return Vectors(batch["vec_id"].to_numpy(), batch["label"].to_numpy(), values)


def _max_list_length(lists: pa.ListArray) -> int:
    return max(1, pc.max(pc.list_value_length(lists)).as_py())


def _to_padded_matrix(
    lists: pa.ListArray, values: pa.Array, width: int, fill_value: int
) -> np.ndarray:
    """Reshape the flattened ``values`` into one row per list, right-padded to ``width`` with ``fill_value``."""
    matrix = np.full((len(lists), width), fill_value, np.int64)
    matrix[np.arange(width) < pc.list_value_length(lists).to_numpy()[:, None]] = (
        values.to_numpy()
    )
    return matrix
