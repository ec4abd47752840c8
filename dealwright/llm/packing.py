"""Sequence packing: fit document chunks into as few fixed-length training sequences as possible.

Only the length histogram, at most one row per possible length, is collected to the driver. The resulting plan maps
rank ranges among chunks of the same length to sequences, so a single broadcast join assigns every chunk.
The solver takes a bounded number of steps per length, so the plan's size is also bounded by the sequence length.
"""

from collections import Counter
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.numbering import with_row_numbers
from dealwright.llm.packing_plan import Configuration, plan_packing
from dealwright.llm.tasks import create_local_dataframe
from dealwright.sources.files import materialize

SEQUENCE_LENGTH = 2048

_RUNS_SCHEMA = "length long, first_rank long, end_rank long, times long, first_sequence long, first_offset long"


def pack_pieces(chunks_df: DataFrame, capacity: int = SEQUENCE_LENGTH) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to ``(doc_id, piece, length)`` rows, overwriting those columns if present.

    Sequence ids are zero-based, and each sequence holds at most ``capacity`` tokens, contiguous from offset 0. Chunks
    of equal length are assigned by a hash of ``doc_id`` and ``piece``. Rows with null ids and duplicate rows each get
    their own slot. A length that is null, below 1 or above ``capacity`` raises an error, so long texts must already
    be split into chunks. Empty input produces empty output.
    """
    input_df = materialize(
        chunks_df.select("doc_id", "piece", "length", F.struct("*").alias("given"))
    )
    histogram = dict(
        input_df.groupBy(F.expr(f"if(length BETWEEN 1 AND {capacity}, length, 0)"))
        .count()
        .collect()
    )
    runs_df = create_local_dataframe(
        chunks_df.sparkSession,
        _iter_plan_runs(plan_packing(histogram, capacity)),
        _RUNS_SCHEMA,
    )

    ranked_df = with_row_numbers(
        input_df, "length", ["doc_id", "piece"], "rank", sum(histogram.values())
    )
    assigned_df = ranked_df.join(F.broadcast(runs_df), "length").filter(
        "rank >= first_rank AND rank < end_rank"
    )
    row = (
        F.col("given")
        .withField(
            "sequence_id", F.expr("first_sequence + (rank - first_rank) div times")
        )
        .withField(
            "offset", F.expr("first_offset + (rank - first_rank) % times * length")
        )
    )
    return assigned_df.select(row.alias("row")).select("row.*")


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Build ``(sequence_id, doc_ids, offsets, ids)`` training rows from packed ``tokenize_into_chunks`` output."""
    sorted_chunks = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    return (
        packed_df.groupBy("sequence_id")
        .agg(sorted_chunks.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
            ).alias("ids"),
        )
    )


def _iter_plan_runs(plan: Counter[Configuration]) -> Iterator[tuple]:
    """Yield one row per length in each configuration, mapping a range of chunk ranks to a range of sequences."""
    next_rank, first_sequence = Counter(), 0
    for configuration, count in sorted(plan.items(), reverse=True):
        offset = 0
        for length, copies in configuration:
            yield length, next_rank[length], next_rank[
                length
            ] + count * copies, copies, first_sequence, offset
            next_rank[length] += count * copies
            offset += length * copies
        first_sequence += count
