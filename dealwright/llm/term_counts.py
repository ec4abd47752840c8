"""Exact term counts per language and source, using chunk factorization.

A *chunk* is a whitespace-delimited run of characters. Texts are only split into chunks, which is cheap, and the
chunks are counted per document. A shuffle co-locates the partial counts of each chunk, so it is tokenized only once
for the whole corpus. Its counts are then copied to each of its terms, and a second shuffle aggregates them by term.

A *partial count* is a row for one chunk or term (``key``) in one ``lang``. It lists the ``sources`` that use the key,
their ``counts``, and the distinct ``documents`` that contain it. The document list is capped at ``min_documents``.
The document frequency filter is still exact: either one of a term's chunks reaches the cap, or none of their lists
was truncated. Map-side aggregation emits one row per key and language for many megabytes of text, so neither
frequent words nor large sources cause skew.
"""

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.expressions import or_empty
from dealwright.llm.tasks import Batches, map_batches, portions, find_run_bounds
from dealwright.operators.skew import repartition_small_input

# All ASCII characters except letters.
_SEPARATOR_PATTERN = r"[\x00-\x40\x5B-\x60\x7B-\x7F]+"

# Batch sizes, in order: text aggregated at once, the input slices coalesced into it, partial counts merged at once.
_AGGREGATION_BYTES = 28 * 2**20
_BATCH_BYTES = 2**20
_MERGE_BYTES = 8 * 2**20

_PARTIAL_COUNTS_SCHEMA = "key string, lang string, sources array<string>, counts array<long>, documents array<long>"


def count_terms(docs: DataFrame, min_documents: int) -> DataFrame:
    """Return ``(lang, term, sources, counts)`` for terms in at least ``min_documents`` documents of a language.

    ``docs`` has ``(doc_id, text, lang, source)``; null strings are treated as empty. Terms are maximal runs of
    ASCII letters and non-ASCII characters, with A-Z lowercased. Rows with the same id, or with a null id and the same
    text, count as one document, but all their occurrences are counted. A text needs about 20x its size in memory.
    """
    document = F.coalesce(F.col("doc_id").cast("long"), F.xxhash64("text")).alias(
        "document"
    )
    texts = repartition_small_input(
        docs.select(document, *map(or_empty, ("text", "lang", "source")))
    )

    def count_chunks(batches: Batches):
        coalesced = _coalesce_batches(
            portions(batches, "text", _BATCH_BYTES), _AGGREGATION_BYTES
        )
        return (_count_chunks(batch, min_documents) for batch in coalesced)

    def explode_to_terms(batches: Batches):
        return (
            _merge_partial_counts(_explode_term_counts(chunks), min_documents)
            for chunks in _merge_sorted_batches(batches, min_documents)
        )

    def filter_by_document_frequency(batches: Batches):
        for terms in _merge_sorted_batches(batches, min_documents):
            yield terms.filter(
                pc.greater_equal(
                    pc.list_value_length(terms["documents"]), min_documents
                )
            )

    key_counts = map_batches(texts, count_chunks, _PARTIAL_COUNTS_SCHEMA)
    for step in (explode_to_terms, filter_by_document_frequency):
        key_counts = map_batches(
            key_counts.repartition("key").sortWithinPartitions("key"),
            step,
            _PARTIAL_COUNTS_SCHEMA,
        )
    return key_counts.selectExpr("lang", "key AS term", "sources", "counts")


def _count_chunks(docs: pa.RecordBatch, min_documents: int) -> pa.RecordBatch:
    """Count chunks per document, then aggregate the counts by chunk and language."""
    docs = docs.sort_by("lang")
    chunks, chunk_codes, rows, counts = _count_chunks_per_text(docs["text"])
    (langs, lang_codes), (sources, source_codes) = _dictionary_encode(
        docs["lang"]
    ), _dictionary_encode(docs["source"])
    # Row indices are sorted within each chunk, so rows with the same language are contiguous.
    bounds = find_run_bounds(chunk_codes * len(langs) + lang_codes[rows])
    group_ids = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    chunk_codes = chunk_codes[bounds[:-1]]
    group_lang_codes = lang_codes[rows[bounds[:-1]]]
    documents, document_codes = _dictionary_encode(docs["document"])
    return pa.record_batch(
        {
            "key": chunks.take(chunk_codes),
            "lang": langs.take(group_lang_codes),
            **_collect_source_counts(group_ids, sources, source_codes[rows], counts),
            "documents": _collect_capped_documents(
                group_ids, documents, document_codes[rows], min_documents
            ),
        }
    )


def _count_chunks_per_text(
    texts: pa.Array,
) -> tuple[pa.Array, np.ndarray, np.ndarray, np.ndarray]:
    """Return the distinct chunks and parallel arrays of chunk code, row index and count, sorted by code and row."""
    chunk_lists = pc.ascii_split_whitespace(texts)
    chunks, chunk_codes = _dictionary_encode(chunk_lists.flatten())
    return chunks, *_sum_by_pair(
        chunk_codes, pc.list_parent_indices(chunk_lists).to_numpy(), len(texts)
    )


def _explode_term_counts(chunks: pa.RecordBatch) -> pa.RecordBatch:
    """Tokenize each distinct chunk and copy its partial counts to each of its terms."""
    distinct_chunks, chunk_codes = _dictionary_encode(chunks["key"])
    terms = _tokenized(distinct_chunks).take(chunk_codes)
    term_counts = chunks.take(pc.list_parent_indices(terms)).set_column(
        0, "key", terms.flatten()
    )
    return term_counts.filter(pc.not_equal(term_counts["key"], ""))


def _tokenized(chunks: pa.Array) -> pa.ListArray:
    return pc.split_pattern_regex(pc.ascii_lower(chunks), _SEPARATOR_PATTERN)


def _merge_partial_counts(
    partial_counts: pa.RecordBatch, min_documents: int
) -> pa.RecordBatch:
    """Merge partial counts into one row per key and language."""
    (keys, key_codes), (langs, lang_codes) = _dictionary_encode(
        partial_counts["key"]
    ), _dictionary_encode(partial_counts["lang"])
    groups, group_ids = _dictionary_encode(
        pa.array(key_codes * len(langs) + lang_codes)
    )
    group_key_codes, group_lang_codes = np.divmod(groups.to_numpy(), max(1, len(langs)))

    def flatten_and_encode(column: str) -> tuple[np.ndarray, pa.Array, np.ndarray]:
        lengths = pc.list_value_length(partial_counts[column]).to_numpy()
        return np.repeat(group_ids, lengths), *_dictionary_encode(
            partial_counts[column].flatten()
        )

    return pa.record_batch(
        {
            "key": keys.take(group_key_codes),
            "lang": langs.take(group_lang_codes),
            **_collect_source_counts(
                *flatten_and_encode("sources"),
                partial_counts["counts"].flatten().to_numpy(),
            ),
            "documents": _collect_capped_documents(
                *flatten_and_encode("documents"), min_documents
            ),
        }
    ).cast(partial_counts.schema)


def _collect_source_counts(
    group_ids: np.ndarray, sources: pa.Array, source: np.ndarray, counts: np.ndarray
) -> dict:
    """Return the lists of distinct sources and their summed counts for each group, ordered by group id."""
    group_ids, source, counts = _sum_by_pair(group_ids, source, len(sources), counts)
    bounds = find_run_bounds(group_ids)
    return {
        "sources": pa.ListArray.from_arrays(bounds, sources.take(source)),
        "counts": pa.ListArray.from_arrays(bounds, counts),
    }


def _collect_capped_documents(
    group_ids: np.ndarray, documents: pa.Array, document_codes: np.ndarray, limit: int
) -> pa.ListArray:
    """Return up to ``limit`` arbitrarily chosen distinct documents for each group, ordered by group id."""
    group_ids, document_codes, _ = _sum_by_pair(
        group_ids, document_codes, len(documents)
    )
    bounds = find_run_bounds(group_ids)
    within_limit = np.arange(len(group_ids)) - bounds[group_ids] < limit
    return pa.ListArray.from_arrays(
        find_run_bounds(group_ids[within_limit]),
        documents.take(document_codes[within_limit]),
    )


def _sum_by_pair(
    major: np.ndarray, minor: np.ndarray, n_minor: int, counts: np.ndarray | None = None
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the sorted distinct code pairs with their summed ``counts``, or their frequencies if none are given."""
    pairs = major * n_minor + minor
    if counts is None:
        distinct, sums = np.unique(pairs, return_counts=True)
    else:
        order = np.argsort(pairs)
        starts = find_run_bounds(pairs[order])[:-1]
        distinct = pairs[order[starts]]
        sums = np.add.reduceat(counts[order], starts)
    return *np.divmod(distinct, max(1, n_minor)), sums


def _dictionary_encode(values: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return the distinct values in order of first occurrence, and each input value's index into them."""
    encoded = values.dictionary_encode()
    return encoded.dictionary, encoded.indices.to_numpy().astype(np.int64)


def _coalesce_batches(batches: Batches, min_bytes: int) -> Batches:
    """Concatenate batches until each reaches ``min_bytes``. The last batch may be smaller."""
    pending, size = [], 0
    for batch in batches:
        pending.append(batch)
        size += batch.nbytes
        if size >= min_bytes:
            coalesced = pa.concat_batches(pending)
            pending = []
            size = 0
            yield coalesced
    if pending:
        yield pa.concat_batches(pending)


def _merge_sorted_batches(batches: Batches, min_documents: int) -> Batches:
    """Merge partial counts sorted by key so that no key spans two batches. Long runs are merged incrementally."""
    carryover = []
    for batch in _coalesce_batches(batches, _MERGE_BYTES):
        merged = _merge_partial_counts(
            pa.concat_batches([*carryover, batch]), min_documents
        )
        is_last_key = pc.equal(merged["key"], batch["key"][-1])
        carryover = [merged.filter(is_last_key)]
        yield merged.filter(pc.invert(is_last_key))
    yield from carryover
