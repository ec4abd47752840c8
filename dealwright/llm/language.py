"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its characteristic n-grams. The filters share their hash functions and are
interleaved, one bit per language in every slot, so the AND of an n-gram's slots is the bitmask of all languages
that contain it. A text's masks are summed per language and corrected for each filter's false positive rate.
"""

import sys
import unicodedata
from collections import defaultdict
from dataclasses import dataclass
from functools import cache
from math import ceil

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealwright.llm.keys import GOLDEN_GAMMA, KeyCounter, bloom_position, hash_keys
from dealwright.llm.tasks import Batches, filter_texts, map_batches, portions, utf8
from dealwright.operators.skew import repartition_small_input
from dealwright.sources.files import materialize

UNDETERMINED = "und"
MIN_SCORE = 0.3

# An n-gram is characteristic of a language if its relative frequency is at least MIN_SHARE and at least MIN_CONTRAST
# times its maximum across languages. The second rule keeps quotations and mislabelled texts out of the filters.
MIN_SHARE = 5e-7
MIN_CONTRAST = 0.25

# Limits on the data collected and broadcast. At the size cap, fill ratios and the false positive correction increase.
MAX_FILTER_BYTES = 64 * 2**20
MAX_LANGUAGES = 8192

_NGRAM_ORDERS = (2, 4)
_N_PROBES = 2
_SLOTS_PER_NGRAM = 16
_BATCH_BYTES = 2**18
_FLUSH_ENTRIES = 1_000_000
_SPACE = ord(" ")
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. Bit ``i % 8`` of ``masks[i // 8, slot]`` belongs to the filter of language ``i``."""

    languages: list[str]
    masks: np.ndarray
    false_positive_rates: np.ndarray

    def predict(self, text: bytes) -> tuple[str, float]:
        """Return the language whose filter matches the largest fraction of the text's n-grams, and that fraction."""
        code_points = _normalise_code_points(text)
        if not self.languages or not len(code_points):
            return UNDETERMINED, 0.0
        ngram_count = 0
        mask_counts = np.zeros((len(self.masks), 256), np.int64)
        for ngrams in _hash_ngrams(code_points):
            slots = [
                bloom_position(ngrams, probe, self.masks.shape[1])
                for probe in range(_N_PROBES)
            ]
            for mask_row, counts in zip(self.masks, mask_counts):
                counts += np.bincount(
                    np.bitwise_and.reduce([mask_row[slot] for slot in slots]),
                    minlength=256,
                )
            ngram_count += len(ngrams)
        hit_rates = (mask_counts @ _BYTE_TO_BITS).ravel()[
            : len(self.languages)
        ] / ngram_count
        scores = (hit_rates - self.false_positive_rates) / np.maximum(
            1 - self.false_positive_rates, 1e-9
        )
        best = int(scores.argmax())
        return self.languages[best], float(np.clip(scores[best], 0, 1))


def train_language_filters(
    labelled_docs: DataFrame,
    max_filter_bytes: int = MAX_FILTER_BYTES,
    max_languages: int = MAX_LANGUAGES,
) -> LanguageFilters:
    """Train filters on the full text of each ``(text, lang)`` row. Rows with a null label or no letters are ignored.

    The filters use at most ``max_filter_bytes`` in total. Raises ``ValueError`` if there are more than
    ``max_languages`` distinct labels, which indicates that the column does not contain languages.
    """
    texts = repartition_small_input(
        labelled_docs.filter("lang IS NOT NULL").select(
            F.col("lang").cast("string"), utf8("text")
        )
    )
    partial_counts = map_batches(
        texts, _count_ngrams, "lang string, gram long, count long"
    )
    counts = materialize(
        partial_counts.groupBy("lang", "gram").agg(F.sum("count").alias("count"))
    )
    totals = dict(counts.groupBy("lang").sum("count").take(max_languages + 1))
    if len(totals) > max_languages:
        raise ValueError(f"lang has over {max_languages} distinct values")
    languages = sorted(totals)
    if not languages:
        return LanguageFilters([], np.zeros((0, 1), np.uint8), np.zeros(0))

    lang_index = (F.array_position(F.lit(languages), F.col("lang")) - 1).cast("int")
    relative_freq = (
        F.col("count") / F.lit([float(totals[name]) for name in languages])[lang_index]
    )
    ngram_freqs = counts.groupBy("gram").agg(
        F.collect_list(
            F.struct(lang_index.alias("language"), relative_freq.alias("share"))
        ).alias("uses")
    )
    characteristic_ngrams = materialize(
        ngram_freqs.select(
            "gram", F.array_max("uses.share").alias("largest"), F.inline("uses")
        )
        .filter(
            (F.col("share") >= MIN_SHARE)
            & (F.col("share") >= MIN_CONTRAST * F.col("largest"))
        )
        .select("gram", "language")
    )
    masks = _build_bit_sliced_filters(
        characteristic_ngrams, len(languages), max_filter_bytes
    )
    fill_ratios = [np.mean(masks[i // 8] >> i % 8 & 1) for i in range(len(languages))]
    return LanguageFilters(languages, masks, np.array(fill_ratios) ** _N_PROBES)


def identify_languages(docs: DataFrame, filters: LanguageFilters) -> DataFrame:
    """Return ``(doc_id, lang_pred, score)`` for each row of ``(doc_id, text)``, based only on its full text.

    ``score`` ranges from 0 to 1 and estimates the fraction of the text's n-grams that are characteristic of the
    language. Ties go to the language that sorts first. Null texts and texts with no letters get ``und`` with score 0,
    as do all texts if the filters contain no languages. Rows with null ids and duplicate rows are preserved, and empty
    input produces empty output. Time and memory are linear in the text length.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)

    def predict(batches: Batches):
        for batch in batches:
            predictions = [
                broadcast_filters.value.predict(text.as_py()) for text in batch["text"]
            ]
            yield {
                "doc_id": batch["doc_id"],
                "lang_pred": [language for language, _ in predictions],
                "score": [score for _, score in predictions],
            }

    texts = repartition_small_input(
        docs.select(F.col("doc_id").cast("long"), utf8("text"))
    )
    return map_batches(texts, predict, "doc_id long, lang_pred string, score double")


def filter_by_language(
    docs: DataFrame,
    filters: LanguageFilters,
    min_score: float = MIN_SCORE,
    wanted: set[str] | None = None,
) -> DataFrame:
    """Keep rows whose predicted language is in ``wanted`` and scores at least ``min_score``, preserving all columns.

    ``wanted`` defaults to all trained languages. If the filters contain no languages, texts cannot be scored, so only
    those with no letters are dropped.
    """
    broadcast_filters = docs.sparkSession.sparkContext.broadcast(filters)
    allowed_languages = set(filters.languages if wanted is None else wanted)

    def should_keep(text: bytes) -> bool:
        if not broadcast_filters.value.languages:
            return len(_normalise_code_points(text)) > 0
        language, score = broadcast_filters.value.predict(text)
        return language in allowed_languages and score >= min_score

    return filter_texts(repartition_small_input(docs), should_keep)


@cache
def _character_tables() -> tuple[np.ndarray, np.ndarray]:
    """Build code point lookup tables: the lowercase form (a space unless a letter or mark) and an is-letter flag."""
    lowercase = np.full(sys.maxunicode + 1, _SPACE, np.uint32)
    is_letter = np.zeros(sys.maxunicode + 1, bool)
    for code_point, category in enumerate(
        map(unicodedata.category, map(chr, range(sys.maxunicode + 1)))
    ):
        if category[0] in "LM":
            lowercase[code_point], is_letter[code_point] = (
                ord(chr(code_point).lower()[0]),
                category[0] == "L",
            )
    return lowercase, is_letter


def _normalise_code_points(text: bytes) -> np.ndarray:
    """Return lowercase code points with single spaces around each word, or an empty array if there are no letters."""
    lowercase, is_letter = _character_tables()
    code_points = lowercase.take(
        np.frombuffer(
            f" {text.decode(errors='replace')} ".encode("utf-32-le"), np.uint32
        )
    )
    if not is_letter.take(code_points).any():
        return code_points[:0]
    keep_mask = code_points != _SPACE
    keep_mask[1:] |= keep_mask[:-1].copy()
    keep_mask[0] = True
    return code_points[keep_mask]


def _hash_ngrams(code_points: np.ndarray):
    """Yield the hashes of all n-grams in batches of bounded size."""
    for order in _NGRAM_ORDERS:
        for start in range(0, len(code_points) - order + 1, _BATCH_BYTES):
            stop = min(start + _BATCH_BYTES, len(code_points) - order + 1)
            keys = code_points[start:stop].astype(np.uint64)
            for offset in range(1, order):
                keys *= GOLDEN_GAMMA
                keys += code_points[start + offset : stop + offset]
            yield hash_keys(keys, order)


def _count_ngrams(batches: Batches):
    """Pre-aggregate n-gram counts per language within a task to reduce shuffle volume."""
    counters: dict[str, KeyCounter] = defaultdict(KeyCounter)

    def flush():
        while counters:
            language, counter = counters.popitem()
            ngrams, counts = counter.totals()
            yield {
                "lang": [language] * len(ngrams),
                "gram": ngrams.view(np.int64),
                "count": counts,
            }

    for batch in portions(batches, "text", 4 * _BATCH_BYTES):
        ngrams_by_language = defaultdict(list)
        for language, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
            for hashes in _hash_ngrams(_normalise_code_points(text)):
                ngrams_by_language[language].append(hashes)
        for language, hashes in ngrams_by_language.items():
            counters[language].add(np.concatenate(hashes))
        if sum(counter.entries for counter in counters.values()) > _FLUSH_ENTRIES:
            yield from flush()
    yield from flush()


def _build_bit_sliced_filters(
    characteristic_ngrams: DataFrame, n_languages: int, max_bytes: int
) -> np.ndarray:
    """Build the mask table from ``(gram, language)`` rows, aggregating the bits into 64-bit words in Spark."""
    n_mask_rows = ceil(n_languages / 8)
    max_ngrams = (
        characteristic_ngrams.groupBy("language").count().agg(F.max("count")).first()[0]
        or 0
    )
    n_slots = (
        min(max(max_ngrams * _SLOTS_PER_NGRAM, 2**16), max_bytes // n_mask_rows)
        // 8
        * 8
    )

    def compute_bit_positions(batches: Batches):
        for batch in batches:
            ngrams = batch["gram"].to_numpy().view(np.uint64)
            lang_index = batch["language"].to_numpy().astype(np.int64)
            for probe in range(_N_PROBES):
                yield {
                    "bit": (
                        lang_index // 8 * n_slots
                        + bloom_position(ngrams, probe, n_slots)
                    )
                    * 8
                    + lang_index % 8
                }

    words = (
        map_batches(characteristic_ngrams, compute_bit_positions, "bit long")
        .groupBy(F.expr("bit div 64 AS word"))
        .agg(F.expr("bit_or(shiftleft(1L, int(bit % 64))) AS bits"))
        .toArrow()
    )
    table = np.zeros(n_mask_rows * n_slots // 8, "<i8")
    table[words["word"].to_numpy()] = words["bits"].to_numpy()
    return table.view(np.uint8).reshape(n_mask_rows, n_slots)
