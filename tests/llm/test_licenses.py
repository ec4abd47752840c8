"""Tests for licence scanning against matching every template at every offset. The notices are synthetic."""

import random
import re
from math import log

import pytest

from dealwright.llm import queries
from dealwright.llm.license_templates import Template
from dealwright.llm.licenses import TEMPLATES, scan_licenses
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    assert_agrees_with_sql,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import collect_by_key, collect_tuples


def tokenize(text: str) -> list[str]:
    return re.findall("[a-z0-9]+", text.lower())


def test_scan_matches_brute_force_on_edited_notices(spark):
    rng = random.Random(1)
    texts = []
    for template in TEMPLATES * 4:
        edited = [
            word if rng.random() < 0.9 else "other" for word in tokenize(template.text)
        ]
        texts.append(edited[rng.randint(0, 1) :] + tokenize(rng.choice(TEMPLATES).text))
    idf = {
        word: log(1 + (len(texts) + 1) / (sum(word in text for text in texts) + 1))
        for word in set().union(*texts)
    }

    def find_notices(words: list[str]):
        for template_id, template in enumerate(TEMPLATES):
            template_words = tokenize(template.text)
            phrase_matches = re.finditer(r"\[.*?\]", template.text)
            key_phrases = [
                (len(tokenize(template.text[: match.start()])), tokenize(match[0]))
                for match in phrase_matches
            ]
            for start in range(-len(template_words), len(words)):
                if all(
                    start + offset >= 0
                    and words[start + offset : start + offset + len(phrase)] == phrase
                    for offset, phrase in key_phrases
                ):
                    matched_words = [
                        word
                        for index, word in enumerate(template_words, start)
                        if 0 <= index < len(words) and words[index] == word
                    ]
                    if (
                        score := sum(map(idf.get, matched_words))
                        / sum(map(idf.get, template_words))
                    ) >= 0.6:
                        yield max(start, 0), min(
                            start + len(template_words), len(words)
                        ) - 1, template_id, template.label, score

    scanned = collect_by_key(
        scan_licenses(
            make_df(
                spark,
                [make_document(n, " ".join(text)) for n, text in enumerate(texts)],
            )
        ),
        "doc_id",
    )
    assert any(notice.score < 1 for row in scanned.values() for notice in row.notices)
    for n, text in enumerate(texts):
        assert list(map(tuple, scanned[n].notices)) == [
            pytest.approx(notice) for notice in sorted(find_notices(text))
        ]


def test_base_phrases_and_labels_on_edge_cases(spark, tmp_path):
    texts = [
        "CC-BY cc_by, Cc\nbY. ALL RIGHTS RESERVED",
        "all rights reservedé; écc by; general public licence; cc\xa0by; ALL RİGHTS RESERVED",
        f"{random_text(1, 50_000)} This work is licensed under the GNU General Public License, version 3.",
        "Released under the MIT License.",
        "Apache helicopters were licensed under the old rules, version 2.0",
    ]
    folder = write_folder(
        tmp_path,
        documents=[make_document(n, text) for n, text in enumerate(texts)]
        + EDGE_CASE_DOCUMENTS,
    )
    scanned = queries.license_scan(spark, folder)
    assert_agrees_with_sql(scanned, "base_phrase_places", folder)
    labelled = collect_tuples(
        scanned.filter("labels != '' OR score > 0"), "doc_id", "labels", "score"
    )
    assert labelled == [
        (0, "cc-by,reserved", 1.0),
        (2, "gpl,gpl-3.0", 1.0),
        (3, "mit", 1.0),
    ]


def test_combined_licenses_get_most_specific_label(spark, tmp_path):
    expected = {
        "Licensed under a Creative Commons Attribution-NonCommercial-NoDerivatives 4.0 License": "cc-by-nc-nd",
        "CC BY-NC-SA 3.0, except for the pictures: CC BY-ND": "cc-by,cc-by-nc-sa,cc-by-nd",
        "Licensed under the Apache Software License, Version 2.0": "apache-2.0",
    }
    folder = write_folder(
        tmp_path, documents=[make_document(n, text) for n, text in enumerate(expected)]
    )
    assert collect_tuples(
        queries.license_scan(spark, folder), "doc_id", "labels"
    ) == list(enumerate(expected.values()))


def test_sample_base_phrases_match_sql(spark, sample_folder):
    assert_agrees_with_sql(
        queries.license_scan(spark, sample_folder), "base_phrase_places", sample_folder
    )


def test_custom_templates_require_key_phrase(spark):
    docs = make_df(spark, [make_document(1, "Strictly confidential")])
    (row,) = scan_licenses(docs, [Template("secret", "[confidential]")]).collect()
    assert list(map(tuple, row.notices)) == [(1, 1, 0, "secret", 1.0)]
    with pytest.raises(ValueError, match="key phrase"):
        scan_licenses(docs, [Template("secret", "confidential")])
