"""Tests for k-d tree sharding: balanced byte sizes, exact median splits, locality and slot ordering."""

import random
import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from math import log

import pyarrow.parquet as pq
import pytest
import xxhash
from pyspark.sql import functions as F

from dealwright.llm import queries, sharding
from dealwright.llm.tasks import create_local_dataframe
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import sort_rows, get_executed_plan, collect_tuples


def group_by_shard(rows) -> dict[int, list]:
    shards = defaultdict(list)
    for row in rows:
        shards[row.shard].append(row)
    assert all(
        sorted(row.slot for row in shard_rows) == list(range(len(shard_rows)))
        for shard_rows in shards.values()
    )
    return shards


@pytest.mark.usefixtures("no_broadcast")
def test_shards_are_balanced_despite_source_and_text_skew(spark, tmp_path):
    rng = random.Random(4)
    texts = [random_text(n, rng.randint(1, 60)) for n in range(1000)] * 2 + [
        random_text(5000, 30)
    ] * 1000
    rows = [
        make_document(n, text, rng.choice("xy"), rng.choice("aaaabcd"))
        for n, text in enumerate(texts)
    ]
    rows += EDGE_CASE_DOCUMENTS[:-1]
    assignments = queries.kd_tree_shards(
        spark, write_folder(tmp_path, documents=rows)
    ).collect()

    encoded = [(row["doc_id"], (row["text"] or "").encode()) for row in rows]
    assert sort_rows(row[:3] for row in assignments) == sort_rows(
        (n, len(text) + 8, zlib.crc32(text)) for n, text in encoded
    )
    assert {(row.law, row.grown_shard) for row in assignments} == {("bytes", None)}
    shard_sizes = {
        shard: sum(row.size for row in shard_rows)
        for shard, shard_rows in group_by_shard(assignments).items()
    }
    assert sorted(shard_sizes) == list(range(24))
    assert all(
        abs(size - sum(shard_sizes.values()) / 24)
        <= 2 * max(row.size for row in assignments)
        for size in shard_sizes.values()
    )
    shards_per_text = Counter(
        crc
        for crc, _ in {
            (row.text_crc32, row.shard) for row in assignments if row.size < 150
        }
    )
    assert set(shards_per_text.values()) == {1}


def test_splits_at_exact_median_of_widest_dimension(spark):
    grid_df = spark.range(256).selectExpr(
        "id AS doc_id",
        "format_string('%04d', id) AS text",
        "id % 16 AS x",
        "id div 16 AS y",
        "double('nan') AS z",
    )
    assignments_df = sharding.assign_shards(
        grid_df,
        target_bytes=16 * 12,
        dimensions=["z", "x", "y"],
        carry=F.struct("x", "y"),
    )
    cells = [
        {(row.carried.x // 4, row.carried.y // 4) for row in rows}
        for rows in group_by_shard(assignments_df.collect()).values()
    ]
    assert len(cells) == 16 and all(len(cell) == 1 for cell in cells)


def reference_tree_shards(
    lengths: list[int], dimensions: list[list[float]], n_shards: int
) -> dict[int, int]:
    """Map each row index to its shard using a sort-based reference k-d tree."""
    axes = [*dimensions, [log(length + 8) for length in lengths]]

    def split(rows: list[int], start_shard: int, end_shard: int) -> dict[int, int]:
        if end_shard - start_shard == 1:
            return dict.fromkeys(rows, start_shard)
        axis = max(
            axes,
            key=lambda coords: (
                max(coords[n] for n in rows) - min(coords[n] for n in rows)
            )
            / (max(coords) - min(coords)),
        )
        rows = sorted(
            rows,
            key=lambda n: (axis[n], xxhash.xxh64_intdigest(b"x" * lengths[n], seed=42)),
        )
        cumulative_bytes = list(accumulate((lengths[n] + 8 for n in rows), initial=0))
        mid_shard = (start_shard + end_shard) // 2
        target_bytes = (
            cumulative_bytes[-1] * (mid_shard - start_shard) / (end_shard - start_shard)
        )
        split_index = min(
            reversed(range(len(cumulative_bytes))),
            key=lambda i: abs(cumulative_bytes[i] - target_bytes),
        )
        return split(rows[:split_index], start_shard, mid_shard) | split(
            rows[split_index:], mid_shard, end_shard
        )

    return split(list(range(len(lengths))), 0, n_shards)


def test_tree_matches_reference_and_avoids_nested_loop_joins(spark):
    rng = random.Random(5)
    lengths, xs, ys = (rng.sample(range(1, 2000), 300) for _ in range(3))
    rows = [(n, "x" * lengths[n], xs[n], ys[n]) for n in range(300)]
    docs_df = create_local_dataframe(
        spark, rows, "doc_id long, text string, x int, y int"
    )
    assignments_df = sharding.assign_shards(docs_df, 7, dimensions=["x", "y"])
    assert dict(
        collect_tuples(assignments_df, "doc_id", "shard")
    ) == reference_tree_shards(lengths, [xs, ys], 7)
    assert "NestedLoop" not in get_executed_plan(assignments_df)


def test_categories_are_encoded_as_byte_weighted_ranks(spark):
    rng = random.Random(6)
    lengths = rng.sample(range(1, 2000), 300)
    langs = rng.choices(["aa", "bb", "cc", None], [8, 4, 2, 1], k=300)
    sources = rng.choices("abcdefghij", range(1, 11), k=300)

    def compute_weighted_ranks(categories: list) -> list[float]:
        weights = Counter()
        for category, length in zip(categories, lengths):
            weights[category] += length + 8
        offsets = {
            name: sum(other for other in weights.values() if other > weight)
            for name, weight in weights.items()
        }
        return [offsets[category] + weights[category] / 2 for category in categories]

    docs_df = make_df(
        spark,
        [make_document(n, "x" * lengths[n], langs[n], sources[n]) for n in range(300)],
    )
    expected = reference_tree_shards(
        lengths, [compute_weighted_ranks(langs), compute_weighted_ranks(sources)], 11
    )
    assert (
        dict(collect_tuples(sharding.assign_shards(docs_df, 11), "doc_id", "shard"))
        == expected
    )


@pytest.mark.parametrize(("n_copies", "shards_with_copies"), [(510, 1), (511, 2)])
def test_duplicate_texts_are_colocated_unless_shards_would_be_unbalanced(
    spark, n_copies, shards_with_copies
):
    docs_df = spark.range(1000).selectExpr(
        "id AS doc_id", f"greatest(id + 1, {n_copies}) AS x", "lpad(x, 4) AS text"
    )
    assignments = sharding.assign_shards(docs_df, 2, dimensions=["x"]).collect()
    assert (
        len({row.shard for row in assignments if row.doc_id < n_copies})
        == shards_with_copies
    )
    assert len(group_by_shard(assignments)[0]) == (
        n_copies if shards_with_copies == 1 else 500
    )


def test_writes_all_rows_in_slot_order_regardless_of_input_order_and_partitioning(
    spark, tmp_path
):
    rows = [
        make_document(n, random_text(n, 3000)) for n in range(40)
    ] + EDGE_CASE_DOCUMENTS
    sharding.write_shards(make_df(spark, rows), f"{tmp_path}/shards", n_shards=3)
    written_df = spark.read.parquet(f"{tmp_path}/shards")
    assert collect_tuples(written_df, "doc_id", "text") == sort_rows(
        (row["doc_id"], row["text"]) for row in rows
    )
    assignments = sharding.assign_shards(
        make_df(spark, rows[::-1]).repartition(5), 3
    ).collect()
    for shard, shard_rows in group_by_shard(assignments).items():
        written_ids = pq.read_table(f"{tmp_path}/shards/shard={shard}")[
            "doc_id"
        ].to_pylist()
        assert written_ids == [
            row.doc_id for row in sorted(shard_rows, key=lambda row: row.slot)
        ]


def test_handles_single_document_and_rejects_zero_shards(spark):
    docs_df = make_df(spark, [make_document(1, None, None, None)])
    assert collect_tuples(
        sharding.assign_shards(docs_df, 2), "doc_id", "size", "slot"
    ) == [(1, 8, 0)]
    with pytest.raises(ValueError, match="number of shards"):
        sharding.assign_shards(docs_df, 0)
