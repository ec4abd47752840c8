"""Detect and redact PII using only built-in functions, in a single scan without a shuffle.

For each PII type, a regex splits the text into alternating non-matching segments and candidate spans. A validator,
such as a checksum, accepts or rejects each candidate, and nearby context words raise or lower its score. Offsets are
derived from segment lengths, so runtime is roughly linear in the text length regardless of the number of spans, and
memory use is a few times the size of the text.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm.expressions import bind, prefix_scan
from dealwright.llm.recognisers import RECOGNISERS, Recogniser
from dealwright.operators.evaluation import with_computed
from dealwright.operators.skew import repartition_small_input

MIN_SCORE = 0.5

# A context word within CONTEXT_CHARS characters of a span adjusts its score by CONTEXT_WEIGHT.
CONTEXT_CHARS = 40
CONTEXT_WEIGHT = 0.3

_CUT, _STAND_IN = "\x00", "\x01"


def find_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Detect PII in each ``(doc_id, text)`` row and return ``(doc_id, spans)``.

    A span is ``(kind, start, end, score)``, with zero-based, end-exclusive code point offsets and a score from 0 to 1.
    Spans are ordered by recogniser, then by start offset. Spans of the same kind never overlap, but spans of different
    kinds may. A candidate that fails validation is discarded; its substrings are not retried.

    Null and empty texts have no spans, and long texts are never truncated. Rows with null ids and duplicate rows are
    preserved, other columns are ignored, and empty input returns an empty DataFrame.
    """
    texts = repartition_small_input(docs.select("doc_id", "text"))
    return with_computed(
        texts, "spans", find_pii_spans(F.col("text"), recognisers, min_score)
    ).drop("text")


def redact_personal_data(
    docs: DataFrame,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``<EMAIL>``, preserving all rows and columns.

    Overlapping spans are merged and take the kind of the earliest span, or the longest on a tie. Null text stays null.
    """
    text = F.col("text")

    def redact(spans: Column) -> Column:
        return F.when(F.size(spans) > 0, _redact_spans(text, spans)).otherwise(text)

    return docs.withColumn(
        "text", bind(find_pii_spans(text, recognisers, min_score), redact)
    )


def find_pii_spans(
    text: Column,
    recognisers: Sequence[Recogniser] = RECOGNISERS,
    min_score: float = MIN_SCORE,
) -> Column:
    """Return an array of the PII spans in ``text``. See :func:`find_personal_data` for the format."""

    def find_all_spans(sanitised_text: Column) -> Column:
        def run_recognisers(prefilter_chars: Column) -> Column:
            spans_by_kind = [
                F.when(
                    prefilter_chars.rlike(recogniser.needs),
                    _find_recogniser_spans(sanitised_text, recogniser, min_score),
                )
                for recogniser in recognisers
            ]
            return F.flatten(
                F.filter(F.array(*spans_by_kind), lambda spans: spans.isNotNull())
            )

        return bind(
            F.regexp_replace(sanitised_text, "[^0123456789@+]++", ""), run_recognisers
        )

    return bind(
        F.replace(F.coalesce(text, F.lit("")), F.lit(_CUT), F.lit(_STAND_IN)),
        find_all_spans,
    )


def _find_recogniser_spans(
    text: Column, recogniser: Recogniser, min_score: float
) -> Column:
    """Return the spans to report for one recogniser, or null if its pattern has no matches."""

    def extract_spans(delimited_text: Column) -> Column:
        spans = bind(
            F.split(delimited_text, _CUT),
            lambda segments: _validate_spans(segments, recogniser),
        )
        return F.when(delimited_text.contains(_CUT), spans)

    spans = bind(
        F.regexp_replace(text, recogniser.pattern, f"{_CUT}$0{_CUT}"), extract_spans
    )
    return (
        spans
        if recogniser.always_reported
        else F.filter(spans, lambda span: span["score"] >= min_score)
    )


def _validate_spans(segments: Column, recogniser: Recogniser) -> Column:
    """Validate and score the candidates in ``segments``, which alternates non-matching text and candidates."""
    candidate_indices = F.sequence(F.lit(1), F.size(segments) - 2, F.lit(2))
    valid_indices = F.filter(
        candidate_indices, lambda index: recogniser.confirms(segments[index])
    )

    def build_span(index: Column, ends: Column) -> Column:
        return F.struct(
            F.lit(recogniser.kind).alias("kind"),
            ends[index - 1].alias("start"),
            ends[index].alias("end"),
            bind(
                _extract_context(segments, index),
                lambda context: _score_context(context, recogniser),
            ).alias("score"),
        )

    end_offsets = prefix_scan(
        F.transform(segments, lambda segment: F.length(segment)), lambda acc, x: acc + x
    )
    return bind(
        end_offsets,
        lambda ends: F.transform(valid_indices, lambda index: build_span(index, ends)),
    )


def _extract_context(segments: Column, index: Column) -> Column:
    """Return the lowercased context on both sides of a segment.

    Slicing ``CONTEXT_CHARS`` segments per side is always enough to cover that many characters.
    """
    window_size = F.lit(CONTEXT_CHARS)
    n_before = F.least(index, window_size)
    before = F.array_join(F.slice(segments, index - n_before + 1, n_before), "")
    after = F.array_join(F.slice(segments, index + 2, window_size), "")
    return F.lower(
        F.concat_ws(" ", F.right(before, window_size), F.left(after, window_size))
    )


def _score_context(context: Column, recogniser: Recogniser) -> Column:
    def contains_any(keywords: str) -> Column:
        pattern = (
            rf"(?<!\p{{L}})(?:{'|'.join(map(re.escape, keywords.split()))})(?!\p{{L}})"
        )
        return context.rlike(pattern).cast("int") if keywords else F.lit(0)

    score = recogniser.score + CONTEXT_WEIGHT * (
        contains_any(recogniser.supporting) - contains_any(recogniser.opposing)
    )
    return F.round(F.greatest(F.lit(0.0), F.least(F.lit(1.0), score)), 6)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slices a character array, as each substring call would rescan from the start."""

    def sort_key(span: Column) -> Column:
        return F.struct(
            span["start"].alias("start"),
            (-span["end"]).alias("lack"),
            span["kind"].alias("kind"),
        )

    def rebuild_text(chars: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def render_gap_and_placeholder(span: Column, index: Column) -> Column:
            prev_end = F.coalesce(F.get(max_ends, index - 1), F.lit(0))
            gap = F.array_join(
                F.slice(chars, prev_end + 1, span["start"] - prev_end), ""
            )
            return F.when(
                span["start"] >= prev_end,
                F.concat(gap, F.lit("<"), F.upper(span["kind"]), F.lit(">")),
            )

        suffix = F.slice(chars, F.element_at(max_ends, -1) + 1, F.size(chars))
        return F.concat_ws(
            "", F.transform(sorted_spans, render_gap_and_placeholder), suffix
        )

    def redact_sorted_spans(sorted_spans: Column) -> Column:
        running_max_ends = prefix_scan(
            F.transform(sorted_spans, lambda span: -span["lack"]), F.greatest
        )
        return bind(
            running_max_ends,
            lambda max_ends: bind(
                F.split(text, ""),
                lambda chars: rebuild_text(chars, sorted_spans, max_ends),
            ),
        )

    return bind(F.sort_array(F.transform(spans, sort_key)), redact_sorted_spans)
