"""Quality filters with adaptive thresholds per language and source, using only built-in functions.

Typical values differ between a forum and a code host, or between German and English. Each signal is therefore
sketched per language and source, and a document fails if it is an outlier relative to its group's quartiles. No signal
has a hand-tuned cutoff or spread: when the interquartile range (IQR) is near zero, the spread is derived from the
group's document lengths.
"""

from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm import sketches
from dealwright.llm.expressions import bind, matches, total
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize

MIN_WORDS = 20
MAX_REPEAT_PERCENT = 30
REPEAT_WINDOW = 8
MIN_GROUP_DOCUMENTS = 50

# Tukey's outer ("far out") fence, in IQRs beyond a quartile.
FENCE_IQR_MULTIPLIER = 3.0

# Ratios over fewer words or lines have more sampling noise. A group's fences allow for that noise in documents as
# short as these quantiles. Lines use the median because many texts have too few lines to contain a duplicate.
SAMPLE_SIZE_QUANTILES = {"n_words": 0.01, "n_lines": 0.5}

# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349

_WORD_PATTERN = r"[^\x20\x09-\x0D]+"
_SYMBOL_PATTERN = r"[#*$%&|<>]"
_GROUP_COLUMNS = ("lang", "source")


class Signal(NamedTuple):
    """A quality ratio, the directions in which it can fail, and its sample size column in ``SAMPLE_SIZE_QUANTILES``."""

    ratio: str
    bad_if_low: bool
    bad_if_high: bool
    sample: str = "n_words"


SIGNALS = {
    "word_length": Signal("try_divide(word_chars, n_words)", True, True),
    "symbols": Signal("try_divide(n_symbols, n_words)", False, True),
    "capitals": Signal("try_divide(n_capitals, word_chars)", False, True),
    "non_letters": Signal("try_divide(n_non_letters, word_chars)", False, True),
    "duplicate_lines": Signal(
        "try_divide(n_dup_lines, n_lines)", False, True, "n_lines"
    ),
}


def evaluate_quality(
    docs: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return ``compute_text_metrics`` counts, ``failed_rules`` and ``kept`` per ``(doc_id, text, lang, source)`` row.

    Null text has no words and fails the base rules. A null language or source forms its own group. Duplicate rows
    are each counted and evaluated. A value exactly on a threshold passes. Long texts are never truncated, and a text
    with repeated n-grams needs about 20 times its size in memory. Empty input returns an empty DataFrame.
    """
    return _evaluate_metrics(
        materialize(compute_text_metrics(docs).drop("row")),
        iqr_multiplier,
        min_group_documents,
    )


def filter_by_quality(
    docs: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Return the rows that pass ``evaluate_quality``, with all their original columns.

    Rows are materialized with their metrics, which avoids recomputing the metrics or joining back by id.
    """
    return (
        _evaluate_metrics(
            materialize(compute_text_metrics(docs)), iqr_multiplier, min_group_documents
        )
        .filter("kept")
        .select("row.*")
    )


def compute_text_metrics(docs: DataFrame) -> DataFrame:
    """Return counts over each full text, along with ``doc_id``, ``lang``, ``source`` and the input ``row`` as a struct.

    ``n_lines`` and ``n_dup_lines`` exclude blank lines. ``base_failed`` flags texts that are too short or too
    repetitive regardless of source.
    """
    text = F.coalesce("text", F.lit(""))
    tokenized = repartition_small_input(docs).select(
        "doc_id",
        *_GROUP_COLUMNS,
        F.struct("*").alias("row"),
        matches(text, _WORD_PATTERN).alias("words"),
        F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_PATTERN)).alias(
            "lines"
        ),
    )
    tokenized = tokenized.withColumn("chars", F.array_join("words", ""))
    tokenized = tokenized.withColumn(
        "non_letters", F.regexp_replace("chars", r"[\p{L}\p{M}]+", "")
    )
    counts = {
        "n_words": F.size("words"),
        "word_chars": F.length("chars"),
        "n_symbols": F.regexp_count("non_letters", F.lit(_SYMBOL_PATTERN)),
        "n_dup_lines": F.size("lines") - F.size(F.array_distinct("lines")),
        "n_repeat_words": _count_repeated_words(F.col("words")),
        "n_lines": F.size("lines"),
        "n_capitals": F.regexp_count("chars", F.lit(r"\p{Lu}")),
        "n_non_letters": F.length("non_letters"),
    }
    count_columns = [count.cast("long").alias(name) for name, count in counts.items()]
    return tokenized.select(
        "doc_id", *count_columns, *_GROUP_COLUMNS, "row"
    ).withColumn(
        "base_failed",
        F.expr(
            f"n_words < {MIN_WORDS} OR 100 * n_repeat_words > {MAX_REPEAT_PERCENT} * n_words"
        ),
    )


def build_signal_sketches(metrics: DataFrame) -> DataFrame:
    """Sketch each signal and sample size per language and source, over all documents that pass the base rules."""
    expressions = {name: rule.ratio for name, rule in SIGNALS.items()} | {
        name: f"double({name})" for name in SAMPLE_SIZE_QUANTILES
    }
    values = [
        F.struct(F.lit(name).alias("signal"), F.expr(expr).alias("value"))
        for name, expr in expressions.items()
    ]
    # Avoid a filter: on unmaterialized metrics, predicate pushdown would re-split the text once per word.
    signals = metrics.select(
        *_GROUP_COLUMNS, F.inline(F.when(~F.col("base_failed"), F.array(*values)))
    )
    return sketches.build_sketches(signals, [*_GROUP_COLUMNS, "signal"], "value")


def compute_adaptive_thresholds(
    signal_sketches: DataFrame,
    iqr_multiplier: float = FENCE_IQR_MULTIPLIER,
    min_group_documents: int = MIN_GROUP_DOCUMENTS,
) -> DataFrame:
    """Compute ``(lang, source, fences)`` from any union of ``build_signal_sketches`` outputs.

    ``fences`` maps each signal to ``(low, high)``. Each fence is ``iqr_multiplier`` times the spread beyond its
    quartile. The spread is the larger of the observed IQR and the IQR expected from sampling noise alone in the
    group's short documents.

    Groups smaller than ``min_group_documents`` fall back to the merged sketches of their language, then of the corpus.
    """
    scopes = {
        "of_group": _null_safe_join_key(*_GROUP_COLUMNS),
        "of_language": _null_safe_join_key("lang"),
    }
    group_keys = ["scope", "signal"]
    merged = sketches.merge_sketches(
        signal_sketches.withColumn(
            "scope", F.explode(F.array(*scopes.values(), _null_safe_join_key()))
        ),
        group_keys,
    )
    quantiles = sketches.estimate_quantiles(
        merged, group_keys, {"q1": 0.25, "q3": 0.75, **SAMPLE_SIZE_QUANTILES}
    )
    quantiles_by_scope = (
        quantiles.filter((F.col("n") >= min_group_documents) | (F.size("scope") == 0))
        .groupBy("scope")
        .agg(
            F.map_from_entries(
                F.collect_list(
                    F.struct("signal", F.struct("q1", "q3", *SAMPLE_SIZE_QUANTILES))
                )
            ).alias("of")
        )
    )

    def compute_fences(name: str, size_column: str) -> Column:
        q1 = F.col("of")[name]["q1"]
        q3 = F.col("of")[name]["q3"]
        margin = iqr_multiplier * F.greatest(
            q3 - q1, _poisson_iqr(q3, F.col("of")[size_column][size_column])
        )
        return F.struct((q1 - margin).alias("low"), (q3 + margin).alias("high"))

    entries = [
        part
        for name, rule in SIGNALS.items()
        for part in (F.lit(name), compute_fences(name, rule.sample))
    ]
    fences = materialize(
        quantiles_by_scope.select("scope", F.create_map(*entries).alias("fences"))
    )

    def join_fences(groups: DataFrame, name: str) -> DataFrame:
        return groups.withColumn("scope", scopes[name]).join(
            fences.withColumnRenamed("fences", name), "scope", "left"
        )

    groups = reduce(
        join_fences, scopes, signal_sketches.select(*_GROUP_COLUMNS).distinct()
    )
    corpus_fences = fences.filter(F.size("scope") == 0).select("fences").scalar()
    return groups.select(
        *_GROUP_COLUMNS, F.coalesce(*scopes, corpus_fences).alias("fences")
    )


def apply_thresholds(metrics: DataFrame, thresholds: DataFrame) -> DataFrame:
    """Add ``failed_rules`` and ``kept``. Groups without thresholds are checked against the base rules only."""
    keyed_metrics = metrics.withColumn("scope", _null_safe_join_key(*_GROUP_COLUMNS))
    fences = thresholds.select(
        _null_safe_join_key(*_GROUP_COLUMNS).alias("scope"), "fences"
    )
    joined = skew_safe_join(
        keyed_metrics, fences, ["scope"], "left", spread_by=["doc_id", "word_chars"]
    )

    def check_rule(name: str, rule: Signal) -> Column:
        value = F.expr(rule.ratio)
        fence = F.col("fences")[name]
        return F.when(
            (value < fence["low"]) & rule.bad_if_low
            | (value > fence["high"]) & rule.bad_if_high,
            name,
        )

    failed_rules = F.array_compact(
        F.array(*[check_rule(name, rule) for name, rule in SIGNALS.items()])
    )
    evaluated = joined.withColumn("failed_rules", failed_rules).drop("scope", "fences")
    return evaluated.withColumn(
        "kept", F.expr("NOT base_failed AND size(failed_rules) = 0")
    )


def _evaluate_metrics(
    metrics: DataFrame, iqr_multiplier: float, min_group_documents: int
) -> DataFrame:
    thresholds = compute_adaptive_thresholds(
        materialize(build_signal_sketches(metrics)), iqr_multiplier, min_group_documents
    )
    return apply_thresholds(metrics, materialize(thresholds))


def _poisson_iqr(rate: Column, n_observations: Column) -> Column:
    """Approximate the IQR of a Poisson rate. The expected count is floored at 1, so a zero rate allows one event."""
    return (
        _NORMAL_IQR
        * F.sqrt(F.greatest(rate * n_observations, F.lit(1.0)))
        / n_observations
    )


def _null_safe_join_key(*columns: str) -> Column:
    """Build a null-safe join key that cannot collide across the group, language and corpus levels."""
    return F.array(*[F.col(column).cast("string") for column in columns]).cast(
        "array<string>"
    )


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by duplicate n-grams of length ``REPEAT_WINDOW``.

    A hash check rules out duplicates in most texts. For the rest, the n-grams are sorted so duplicates are adjacent.
    """
    starts = F.sequence(F.lit(1), F.size(words) - REPEAT_WINDOW + 1)
    ngram_hashes = bind(
        F.transform(words, lambda word: F.xxhash64(word)),
        lambda hashes: F.transform(
            starts, lambda start: F.xxhash64(F.slice(hashes, start, REPEAT_WINDOW))
        ),
    )

    def build_ngram(start: Column) -> Column:
        return F.struct(
            F.concat_ws(" ", F.slice(words, start, REPEAT_WINDOW)).alias("text"),
            start.alias("start"),
        )

    def find_duplicate_starts(sorted_ngrams: Column) -> Column:
        def is_duplicate(ngram: Column, index: Column) -> Column:
            return ngram["text"].isin(
                F.get(sorted_ngrams, index - 1)["text"],
                F.get(sorted_ngrams, index + 1)["text"],
            )

        return F.sort_array(F.filter(sorted_ngrams, is_duplicate)["start"])

    def count_covered_words(duplicate_starts: Column) -> Column:
        return total(
            F.transform(
                duplicate_starts,
                lambda start, i: F.least(
                    start - F.get(duplicate_starts, i - 1), F.lit(REPEAT_WINDOW)
                ),
            )
        )

    return (
        F.when(F.size(words) <= REPEAT_WINDOW, 0)
        .when(F.size(F.array_distinct(ngram_hashes)) > F.size(words) - REPEAT_WINDOW, 0)
        .otherwise(
            bind(
                bind(
                    F.sort_array(F.transform(starts, build_ngram)),
                    find_duplicate_starts,
                ),
                count_covered_words,
            )
        )
    )
