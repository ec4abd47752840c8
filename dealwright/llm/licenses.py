"""License notice detection with a positional index of each template's rarest words. Uses only built-in functions.

The first pass computes the document frequency of each template word. Each template is then indexed by the two
key-phrase words with the highest inverse document frequency (IDF). In the second pass, which needs no shuffle, each
occurrence of an indexed word votes for its template's start position. Only positions that get both votes are
compared with the template. Key phrases are mandatory, so the index never misses a match.
"""

import json
import re
from collections import defaultdict
from collections.abc import Mapping, Sequence
from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dealwright.llm.expressions import bind, matches, total
from dealwright.llm.license_templates import BASE_PHRASES, NOTICES, Template
from dealwright.operators.skew import repartition_small_input

TEMPLATES = BASE_PHRASES + NOTICES
MIN_SCORE = 0.6

# Every non-alphanumeric ASCII character is a word separator. They are listed individually because Java's regex
# engine uses a lookup table for listed characters but tests ranges one by one.
_SEPARATORS = "".join(
    rf"\x{code:02x}" for code in range(128) if not chr(code).isalnum()
)
_WORD_PATTERN = f"[^{_SEPARATORS}]+"

# The only non-ASCII characters that produce ASCII letters when lowercased.
_CHARS_LOWERCASING_TO_ASCII = "\N{KELVIN SIGN}\N{LATIN CAPITAL LETTER I WITH DOT ABOVE}"

_INDEX_TYPE = "map<string, array<struct<template: int, offset: int>>>"
_TEMPLATES_TYPE = "array<struct<label: string, words: array<struct<word: string, is_key: boolean, idf: double>>>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] = TEMPLATES,
    min_score: float = MIN_SCORE,
    idf: Mapping[str, float] | None = None,
) -> DataFrame:
    """Detect license notices, returning ``(doc_id, n_words, notices)`` for each ``(doc_id, text)`` row.

    ``notices`` lists matches in text order as ``(first_word, last_word, template, label, score)``. A template
    matches when all its key phrases appear at the expected offsets and the matching words account for at least
    ``min_score`` of its total IDF. Word and template indices are zero-based, and notices may overlap. Case and ASCII
    punctuation are ignored. Pass a previous ``compute_license_word_idf`` result as ``idf`` to skip the first pass.

    A null text has no words and no notices. Long texts are scanned in full, in linear time and memory. Rows with
    null ids and duplicate rows are preserved, and empty input produces empty output.
    """
    idf = idf or compute_license_word_idf(docs, templates)
    tokenized = [_tokenize_template(template) for template in templates]
    template_records = [
        {
            "label": template.label,
            "words": [
                {"word": word, "is_key": is_key, "idf": idf[word]}
                for word, is_key in words
            ],
        }
        for template, words in zip(templates, tokenized)
    ]
    catalogue = _typed_literal(template_records, _TEMPLATES_TYPE)

    def scan_words(words: Column) -> Column:
        scored = F.transform(
            _candidates(words, tokenized, idf),
            lambda c: _match_template(words, c, catalogue),
        )
        notices = F.sort_array(
            F.filter(scored, lambda notice: notice["score"] >= min_score)
        )
        return F.struct(
            F.size(words).cast("long").alias("n_words"), notices.alias("notices")
        )

    return repartition_small_input(docs.select("doc_id", "text")).select(
        "doc_id", F.inline(F.array(bind(_words(), scan_words)))
    )


def keep_most_specific(notices: Column) -> Column:
    """Drop notices that are a prefix of a longer match, such as "CC BY-NC" within "CC BY-NC-ND"."""

    def is_prefix(notice: Column, next_notice: Column) -> Column:
        return (next_notice["first_word"] == notice["first_word"]) & (
            next_notice["last_word"] > notice["last_word"]
        )

    return F.filter(
        notices,
        lambda notice, i: ~is_prefix(notice, F.get(notices, i + 1)).eqNullSafe(True),
    )


def compute_license_word_idf(
    docs: DataFrame, templates: Sequence[Template] = TEMPLATES
) -> dict[str, float]:
    """Compute the smoothed IDF of each template word across all documents."""
    vocabulary = sorted(
        {word for template in templates for word, _ in _tokenize_template(template)}
    )
    matched_words = F.array_intersect(
        _words(), _typed_literal(vocabulary, "array<string>")
    )
    # Add an empty-string sentinel to every document so the same aggregation also gives the total document count.
    words_df = repartition_small_input(docs.select("text")).select(
        F.explode(F.array_append(matched_words, "")).alias("word")
    )
    doc_counts = defaultdict(int, words_df.groupBy("word").count().collect())
    return {
        word: log(1 + (doc_counts[""] + 1) / (doc_counts[word] + 1))
        for word in vocabulary
    }


def _words() -> Column:
    text = F.col("text")
    for character in _CHARS_LOWERCASING_TO_ASCII:
        text = F.replace(text, F.lit(character), F.lit("\N{REPLACEMENT CHARACTER}"))
    return matches(F.lower(text), _WORD_PATTERN)


def _typed_literal(value: list | dict, data_type: str) -> Column:
    return F.from_json(F.lit(json.dumps(value)), data_type)


def _tokenize_template(template: Template) -> list[tuple[str, bool]]:
    """Split a template into ``(word, is_key)`` pairs, where ``is_key`` marks words in a key phrase."""
    segments = re.split(r"[\[\]]", template.text.lower())
    words = [
        (word, i % 2 == 1)
        for i, text in enumerate(segments)
        for word in re.findall(_WORD_PATTERN, text)
    ]
    if not any(is_key for _, is_key in words):
        raise ValueError(
            f"a template for {template.label!r} has no key phrase in square brackets"
        )
    return words


def _candidates(
    words: Column, tokenized: list[list[tuple[str, bool]]], idf: Mapping[str, float]
) -> Column:
    """Return each ``(template, start)`` where the template's two rarest key words are at their expected offsets."""
    rarest = defaultdict(list)
    second_rarest = defaultdict(list)
    for template_id, template_words in enumerate(tokenized):
        ranked = sorted(
            (-idf[word], offset, word)
            for offset, (word, is_key) in enumerate(template_words)
            if is_key
        )
        for index, (_, offset, word) in (
            (rarest, ranked[0]),
            (second_rarest, ranked[:2][-1]),
        ):
            index[word].append({"template": template_id, "offset": offset})

    def get_votes(hits: Column, index: dict) -> Column:
        """Encode each (start, template) vote as a long, since Spark intersects struct arrays in quadratic time."""

        def encode_hit(hit: Column) -> Column:
            postings = _typed_literal(index, _INDEX_TYPE)[words[hit]]
            return F.transform(
                postings,
                lambda p: F.shiftleft((hit - p["offset"]).cast("long"), 32)
                + p["template"],
            )

        return F.flatten(F.array_compact(F.transform(hits, encode_hit)))

    def decode_vote(vote: Column) -> Column:
        template_id = vote.bitwiseAND(2**32 - 1)
        start = F.shiftright(vote, 32)
        return F.struct(
            template_id.cast("int").alias("template"), start.cast("int").alias("start")
        )

    indexed_words = sorted({*rarest, *second_rarest})
    positions = F.array_compact(
        F.transform(words, lambda word, i: F.when(word.isin(indexed_words), i))
    )
    common_votes = bind(
        positions,
        lambda hits: F.array_intersect(
            get_votes(hits, rarest), get_votes(hits, second_rarest)
        ),
    )
    return F.transform(common_votes, decode_vote)


def _match_template(words: Column, candidate: Column, catalogue: Column) -> Column:
    """Return the scored notice for a candidate. The score is null if any key-phrase word is missing."""
    template = catalogue[candidate["template"]]
    start = candidate["start"]
    expected = template["words"]
    missing = F.filter(
        expected,
        lambda entry, offset: ~F.get(words, start + offset).eqNullSafe(entry["word"]),
    )
    score = 1 - total(missing["idf"], "double") / total(expected["idf"], "double")
    return F.struct(
        F.greatest(start, F.lit(0)).cast("long").alias("first_word"),
        (F.least(start + F.size(expected), F.size(words)) - 1)
        .cast("long")
        .alias("last_word"),
        candidate["template"].alias("template"),
        template["label"].alias("label"),
        F.when(~F.array_contains(missing["is_key"], True), score).alias("score"),
    )
