"""Text scoring with an n-gram language model whose counts are stored in a log-frequency Bloom filter.

All n-grams in the training texts are counted, with no pruning. They are hash-partitioned into shards, whose number
grows with the corpus, and a single task aggregates each shard and builds its filter. A model no larger than
``max_broadcast_bytes`` is broadcast, so scoring needs no shuffle. For a larger model, the distinct n-grams of each
bundle (a batch of texts) are shuffled to sections (ranges of adjacent shards), which return one byte per n-gram.
Both strategies produce the same scores.

Texts are split on ASCII whitespace, A-Z is lowercased, and one end token is appended. Words and n-grams are
identified by 64-bit hashes.
"""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import chain, pairwise
from math import ceil
from uuid import uuid4

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm.frequency_filter import (
    FALSE_POSITIVE_RATE,
    build_filter,
    dequantise_counts,
    estimate_counts,
    quantise_counts,
)
from dealwright.llm.keys import GOLDEN_GAMMA, KeyCounter, hash_keys
from dealwright.llm.tasks import (
    Batches,
    map_batches,
    portions,
    find_run_bounds,
    iter_sorted_groups,
    utf8,
)
from dealwright.operators.skew import repartition_small_input
from dealwright.sources.files import materialize

ORDER = 2
PRIOR_WEIGHT = 200.0
MAX_BROADCAST_BYTES = 256 * 2**20
TEXT_BYTES_PER_SHARD = 4 * 2**20

# Upper bound on the false-positive count mass of a history's successors, as a fraction of the prior weight.
_FALSE_POSITIVE_SHARE = 0.03

_BATCH_BYTES = 2**20
_BUNDLE_BYTES = 4 * 2**20

# Approximate amount of model data a task holds at once when the model is not broadcast.
_SECTION_BYTES = 64 * 2**20

# Flush partial counts before they exhaust task memory or overflow 32 bits.
_FLUSH_ENTRIES = 1_000_000
_FLUSH_TOKENS = 2**31

# The end token cannot collide with a word. It also serves as the start token of each text.
_END_TOKEN = b" "
_SCORES_SCHEMA = (
    "doc_id long, n_tokens long, n_known long, base_score double, score double"
)

# Maps keys to their estimated counts and, for unigrams, their exact counts.
Lookup = Callable[[np.ndarray], tuple[np.ndarray, np.ndarray]]


@dataclass(frozen=True)
class ModelStats:
    """Model and training corpus statistics. ``word_mass`` is the sum of the filter's estimated unigram counts."""

    order: int
    n_shards: int
    n_bytes: int
    n_texts: int
    n_tokens: int
    n_types: int
    word_mass: float


@dataclass(frozen=True)
class NgramModel:
    """A model stored as one row per shard, holding its ``filter``, its ``words`` and their exact ``counts``."""

    shards: DataFrame
    totals: ModelStats


def train_ngram_model(docs: DataFrame, order: int = ORDER) -> NgramModel:
    """Count all n-grams of up to ``order`` tokens in ``text``. Nulls are treated as empty; duplicates are counted."""
    texts = docs.select(utf8("text"))
    n_texts, text_bytes = texts.agg(F.count("*"), F.sum(F.length("text"))).first()
    n_shards = max(1, ceil((text_bytes or 0) / TEXT_BYTES_PER_SHARD))

    def serialise_counts(counter: KeyCounter) -> dict:
        keys, counts = counter.totals()
        return _partition_by_shard(n_shards, keys, counts=counts.astype(np.uint32))

    def count_ngrams(batches: Batches):
        counter, n_tokens = KeyCounter(), 0
        for batch in portions(batches, "text", _BATCH_BYTES):
            keys, is_complete, _ = _ngram_keys(batch["text"].to_pylist(), order)
            counter.add(keys[is_complete])
            n_tokens += len(keys[0])
            if counter.entries > _FLUSH_ENTRIES or n_tokens > _FLUSH_TOKENS:
                yield serialise_counts(counter)
                counter, n_tokens = KeyCounter(), 0
        yield serialise_counts(counter)

    partial_counts = map_batches(
        repartition_small_input(texts),
        count_ngrams,
        "shard int, keys binary, counts binary",
    )
    schema = "shard int, filter binary, words binary, counts binary, n_tokens long, word_mass double"
    shards = materialize(
        map_batches(
            partial_counts.repartition("shard").sortWithinPartitions("shard"),
            _build_shards,
            schema,
        )
    )
    sizes = shards.agg(
        F.expr("sum(length(filter) + length(words) + length(counts))"),
        F.sum("n_tokens"),
        F.expr("sum(length(words)) div 8"),
        F.sum("word_mass"),
    ).first()
    n_bytes, *word_stats = (size or 0 for size in sizes)
    return NgramModel(
        shards.drop("n_tokens", "word_mass"),
        ModelStats(order, n_shards, n_bytes, n_texts, *word_stats),
    )


def score_texts(
    docs: DataFrame,
    model: NgramModel,
    prior_weight: float = PRIOR_WEIGHT,
    max_broadcast_bytes: int = MAX_BROADCAST_BYTES,
) -> DataFrame:
    """Score each ``(doc_id, text)`` row, returning ``(doc_id, n_tokens, n_known, base_score, score)``.

    ``score`` is the text's log10 probability. Each order is smoothed towards the next lower order with a pseudocount
    of ``prior_weight`` (MacKay and Peto, 1995), and unigrams use add-one smoothing. Denominators correct for the mass
    added by quantisation and false positives, and the prior weight is raised when the vocabulary is large enough for
    false positives to rival it. The probabilities conditioned on a word therefore sum to about 1; only a multi-word
    history, or one dominated by a single successor, can be off by its count's quantisation step. ``base_score`` uses
    only the add-one unigram model with exact counts, and ``n_known`` is the number of tokens seen in training.

    A null or blank text consists of just the end token. Long texts need on the order of a hundred bytes of memory per
    token. Rows with null ids and duplicate rows are preserved. If the model was trained on no data, all scores are 0.
    """
    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), utf8("text"))
    )
    stats = model.totals
    if stats.n_bytes > max_broadcast_bytes:
        return _score_by_shuffle(texts, model, prior_weight)

    shard_rows = (row.asDict() for row in model.shards.toLocalIterator())
    broadcast_index = docs.sparkSession.sparkContext.broadcast(
        _ShardIndex(shard_rows, stats.n_shards)
    )

    def score_batches(batches: Batches):
        for batch in portions(batches, "text", _BATCH_BYTES):
            scores = _scores(
                batch["text"].to_pylist(),
                broadcast_index.value.look_up,
                stats,
                prior_weight,
            )
            yield {"doc_id": batch["doc_id"], **scores}

    return map_batches(texts, score_batches, _SCORES_SCHEMA)


class _ShardIndex:
    """Some or all model shards, concatenated for vectorised lookups. Keys in other shards have a count of 0."""

    def __init__(self, rows: Iterable[dict], n_shards: int) -> None:
        # Lookup misses resolve to a trailing empty shard and a sentinel key that no word can have.
        sentinel = {
            "shard": n_shards,
            "filter": bytes(8),
            "words": b"\xff" * 8,
            "counts": bytes(8),
        }
        # Append filters incrementally to avoid holding two copies in memory.
        filters, shards = bytearray(), []
        for row in chain(rows, [sentinel]):
            shards.append(
                (
                    row["shard"],
                    len(filters) // 8,
                    len(row["filter"]) // 8,
                    row["words"],
                    row["counts"],
                )
            )
            filters += row["filter"]
        shard_ids, starts, sizes, words, counts = zip(*sorted(shards))
        self._n_shards = n_shards
        self._numbers, self._starts, self._sizes = map(
            np.array, (shard_ids, starts, sizes)
        )
        self._filters = np.frombuffer(filters, np.uint64)
        self._words = np.frombuffer(b"".join(words), np.uint64)
        self._counts = np.frombuffer(b"".join(counts), np.int64)
        self._counts = self._counts.astype(np.min_scalar_type(self._counts.max()))

    def look_up(self, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        shard_indices = _find_sorted_indices(
            self._numbers, _get_shard_ids(keys, self._n_shards)
        )
        exact = np.zeros(len(keys), np.int64)
        is_word = _is_unigram(keys)
        exact[is_word] = self._counts[_find_sorted_indices(self._words, keys[is_word])]
        return (
            estimate_counts(
                self._filters,
                self._starts[shard_indices],
                self._sizes[shard_indices],
                keys,
            ),
            exact,
        )


def _find_sorted_indices(sorted_values: np.ndarray, wanted: np.ndarray) -> np.ndarray:
    """Return the index of each ``wanted`` value in ``sorted_values``, or -1 if it is missing."""
    indices = np.searchsorted(sorted_values, wanted)
    return np.where(sorted_values[indices] == wanted, indices, -1)


def _get_shard_ids(keys: np.ndarray, n_shards: int) -> np.ndarray:
    """Return the shard id of each key. Shards are key ranges, so sorted keys are also sorted by shard."""
    return (((keys >> 32) * n_shards) >> 32).view(np.int64)


def _is_unigram(keys: np.ndarray) -> np.ndarray:
    """Return a mask of the unigram keys. Unigram keys are even and higher-order keys are odd."""
    return keys & 1 == 0


def _unigram_keys(tokens: list[bytes]) -> np.ndarray:
    return (
        np.fromiter(map(xxhash.xxh3_64_intdigest, tokens), np.uint64, len(tokens)) << 1
    )


def _ngram_keys(
    texts: list[bytes], order: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return, for each token, the key of the n-gram of each order ending at that token, whether each of those
    n-grams has a complete history, and the token's position in its text."""
    keys_per_text = [
        _unigram_keys([*text.lower().split(), _END_TOKEN]) for text in texts
    ]
    words = np.concatenate(keys_per_text)
    positions = np.concatenate([np.arange(len(keys)) for keys in keys_per_text])
    keys = [words]
    for _ in range(1, order):
        keys.append(hash_keys(np.roll(keys[-1], 1) * GOLDEN_GAMMA + words) | 1)
    return np.stack(keys), positions + 1 >= np.arange(order)[:, None], positions


def _partition_by_shard(
    n_shards: int, keys: np.ndarray, **extra_arrays: np.ndarray
) -> dict:
    """Split sorted keys and any parallel arrays into one row per shard."""
    shard_ids = _get_shard_ids(keys, n_shards)
    bounds = find_run_bounds(shard_ids)
    serialised = {
        name: _serialise_slices(values, bounds)
        for name, values in {"keys": keys, **extra_arrays}.items()
    }
    return {"shard": shard_ids[bounds[:-1]].astype(np.int32), **serialised}


def _serialise_slices(values: np.ndarray, bounds: np.ndarray) -> list[bytes]:
    """Serialise the slices between ``bounds`` to bytes, which Spark transfers much faster than numeric arrays."""
    return [values[start:end].tobytes() for start, end in pairwise(bounds.tolist())]


def _deserialise_array(serialised: pa.Array, kind: type) -> np.ndarray:
    return np.frombuffer(b"".join(serialised.drop_null().to_pylist()), kind)


def _build_shards(batches: Batches):
    for shard_id, shard_batches in iter_sorted_groups(batches, "shard"):
        counter = KeyCounter()
        for batch in shard_batches:
            counter.add(
                _deserialise_array(batch["keys"], np.uint64),
                _deserialise_array(batch["counts"], np.uint32),
            )
        keys, counts = counter.totals()
        blocks = build_filter(keys, counts)
        words = keys[_is_unigram(keys)]
        word_counts = counts[_is_unigram(keys)]
        estimated = estimate_counts(
            blocks, np.zeros(len(words), int), np.full(len(words), len(blocks)), words
        )
        yield {
            "shard": [shard_id],
            "filter": [blocks.tobytes()],
            "words": [words.tobytes()],
            "counts": [word_counts.tobytes()],
            "n_tokens": [word_counts.sum()],
            "word_mass": [estimated.sum()],
        }


def _compute_token_probabilities(
    texts: list[bytes], look_up: Lookup, stats: ModelStats, prior_weight: float
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each token's conditional probability, exact unigram count and position in its text."""
    keys, is_complete, positions = _ngram_keys(texts, stats.order)
    # Looking up sorted keys accesses the model in order, which avoids most cache misses.
    unique_keys, inverse_indices = np.unique_inverse(keys)
    estimated, exact = look_up(unique_keys)
    counts = estimated[inverse_indices]
    word_counts = exact[inverse_indices[0]]

    counts[0] *= word_counts > 0
    probability = (counts[0] + 1) / (stats.word_mass + stats.n_types + 1)
    false_positive_mass = FALSE_POSITIVE_RATE * stats.n_types
    prior_weight = max(prior_weight, false_positive_mass / _FALSE_POSITIVE_SHARE)
    for i in range(1, stats.order):
        history_counts = np.roll(counts[i - 1], 1)
        # Cap each n-gram's count at those of its prefix and suffix, which removes many false positives.
        counts[i] = np.minimum(counts[i], np.minimum(history_counts, counts[i - 1]))
        if i == 1:
            # A word's successor counts sum to its exact count, scaled by the overall unigram quantisation inflation.
            history_counts = np.roll(word_counts, 1) * (
                stats.word_mass / max(stats.n_tokens, 1)
            )
        smoothed = (counts[i] + prior_weight * probability) / (
            history_counts + false_positive_mass + prior_weight
        )
        probability = np.where(is_complete[i], np.minimum(smoothed, 1), probability)
    return probability, word_counts, positions


def _scores(
    texts: list[bytes], look_up: Lookup, stats: ModelStats, prior_weight: float
) -> dict:
    probability, word_counts, positions = _compute_token_probabilities(
        texts, look_up, stats, prior_weight
    )
    starts = np.flatnonzero(positions == 0)
    denominator = stats.n_tokens + stats.n_types + 1
    return {
        "n_tokens": np.diff(starts, append=len(positions)),
        "n_known": np.add.reduceat(word_counts > 0, starts, dtype=np.int64),
        "base_score": np.add.reduceat(
            np.log10((word_counts + 1) / denominator), starts
        ),
        "score": np.add.reduceat(np.log10(probability), starts),
    }


def _score_by_shuffle(
    texts: DataFrame, model: NgramModel, prior_weight: float
) -> DataFrame:
    """Score texts without broadcasting. Lookups are deduplicated per bundle, and sections stream their requests.

    Responses omit the keys. Sections are key ranges, so responses sorted by section align with a bundle's sorted keys.
    """
    stats = model.totals
    n_sections = max(
        ceil(stats.n_bytes / _SECTION_BYTES),
        texts.sparkSession.sparkContext.defaultParallelism,
    )
    shards_per_section = ceil(stats.n_shards / n_sections)

    def build_bundles(batches: Batches):
        for batch in portions(batches, "text", _BUNDLE_BYTES):
            yield [{"bundle": uuid4().int % 2**62, **batch.to_pydict()}]

    def build_requests(batches: Batches):
        for bundle_id, bundle_texts in (
            row
            for batch in batches
            for row in zip(batch["bundle"].to_pylist(), batch["text"])
        ):
            keys = np.sort(_ngram_keys(bundle_texts.as_py(), stats.order)[0], axis=None)
            keys = keys[find_run_bounds(keys)[:-1]]
            sections = _get_shard_ids(keys, stats.n_shards) // shards_per_section
            bounds = find_run_bounds(sections)
            section_ids = sections[bounds[:-1]].astype(np.int32)
            yield {
                "bundle": np.full(len(section_ids), bundle_id),
                "section": section_ids,
                "keys": _serialise_slices(keys, bounds),
            }

    def serve_requests(batches: Batches):
        for _, section_batches in iter_sorted_groups(batches, "section"):
            shard_rows, shard_index = [], None
            for batch in section_batches:
                shard_rows += batch.filter(batch["bundle"].is_null()).to_pylist()
                if len(requests := batch.filter(batch["bundle"].is_valid())):
                    shard_index, shard_rows = (
                        shard_index or _ShardIndex(shard_rows, stats.n_shards),
                        [],
                    )
                    yield [
                        _serve_lookup_request(request, shard_index)
                        for request in requests.to_pylist()
                    ]

    def score_bundles(batches: Batches):
        for _, bundle_batches in iter_sorted_groups(batches, "bundle"):
            group = pa.concat_batches(list(bundle_batches))
            scores = _scores(
                group["text"].flatten().to_pylist(),
                _lookup_from_responses(group),
                stats,
                prior_weight,
            )
            yield {"doc_id": group["doc_id"].flatten(), **scores}

    # Materialize the bundles so their random ids stay stable across task retries. Each bundle is a single row, so
    # it cannot span file splits.
    bundles = materialize(
        map_batches(
            texts, build_bundles, "bundle long, doc_id array<long>, text array<binary>"
        )
    )
    requests = map_batches(
        bundles.drop("doc_id"), build_requests, "bundle long, section int, keys binary"
    )
    sections = model.shards.withColumn(
        "section", F.expr(f"int(shard div {shards_per_section})")
    )
    section_groups = _union_sorted_groups(
        sections, requests, "section", F.asc_nulls_first("bundle")
    )
    responses = map_batches(
        section_groups,
        serve_requests,
        "bundle long, section int, levels binary, exact binary",
    )
    return map_batches(
        _union_sorted_groups(bundles, responses, "bundle", F.asc("section")),
        score_bundles,
        _SCORES_SCHEMA,
    )


def _serve_lookup_request(request: dict, shard_index: _ShardIndex) -> dict:
    """Return the quantised count of each requested key, plus exact counts for the unigrams."""
    keys = np.frombuffer(request["keys"], np.uint64)
    estimated, exact = shard_index.look_up(keys)
    payload = {
        "levels": quantise_counts(estimated).tobytes(),
        "exact": exact[_is_unigram(keys)].tobytes(),
    }
    return {"bundle": request["bundle"], "section": request["section"], **payload}


def _lookup_from_responses(responses: pa.RecordBatch) -> Lookup:
    def look_up(keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        exact = np.zeros(len(keys), np.int64)
        exact[_is_unigram(keys)] = _deserialise_array(responses["exact"], np.int64)
        return (
            dequantise_counts(_deserialise_array(responses["levels"], np.uint8)),
            exact,
        )

    return look_up


def _union_sorted_groups(
    first: DataFrame, second: DataFrame, key: str, *order: Column
) -> DataFrame:
    """Union two DataFrames, then partition and sort by ``key``. Unlike a join, this never duplicates large rows."""
    return (
        first.unionByName(second, allowMissingColumns=True)
        .repartition(key)
        .sortWithinPartitions(key, *order)
    )
