"""Tests for PII handling against a pure Python reference. All addresses, numbers and accounts are synthetic."""

import hashlib
import random
import re

import pytest
from pyspark.sql import functions as F

from dealwright.llm import queries
from dealwright.llm.personal_data import find_personal_data, redact_personal_data
from dealwright.llm.recognisers import Recogniser
from tests.llm.support import (
    EDGE_CASE_DOCUMENTS,
    make_document,
    make_df,
    random_text,
    write_folder,
)
from tests.support import sort_rows, get_executed_plan, read_rows, collect_tuples

CARD = "4111 1111 1111 1111"


def digits(text: str) -> list[int]:
    return [int(digit) for digit in re.findall("[0-9]", text)]


def is_card(text: str) -> bool:
    luhn_sum = sum(
        sum(divmod(digit * (1 + position % 2), 10))
        for position, digit in enumerate(digits(text)[::-1])
    )
    return 13 <= len(digits(text)) <= 19 and luhn_sum % 10 == 0


REFERENCE_PATTERNS = {
    "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
    "ip": (
        r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
        lambda text: max(map(int, text.split("."))) <= 255,
    ),
    "card": (r"[0-9]([\x20-]?[0-9])+", is_card),
    "phone": (r"\+[0-9][\x20().0-9-]+[0-9]", lambda text: 9 <= len(digits(text)) <= 15),
}


def reference_spans(text: str | None) -> list[str]:
    return [
        f"{pii_type}:{match.start()}:{match.end()}"
        for pii_type, (pattern, is_valid) in REFERENCE_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match.group())
    ]


def assert_equals_brute_force(spark, folder: str) -> list[tuple]:
    expected = []
    for row in read_rows(folder, "documents"):
        spans = reference_spans(row["text"])
        counts = [
            sum(span.startswith(pii_type) for span in spans)
            for pii_type in REFERENCE_PATTERNS
        ]
        expected.append(
            (
                row["doc_id"],
                *counts,
                hashlib.sha256(",".join(spans).encode()).hexdigest(),
                spans,
            )
        )
    actual = [
        (
            *row[:-1],
            [
                span
                for span in row.spans.split(",")
                if span.partition(":")[0] in REFERENCE_PATTERNS
            ],
        )
        for row in queries.personal_data_spans(spark, folder).collect()
    ]
    assert sort_rows(actual) == sort_rows(expected)
    return expected


def collect_detected_spans(spark, texts: list[str], **options) -> list[list[tuple]]:
    detections = collect_tuples(
        find_personal_data(
            make_df(spark, [make_document(n, text) for n, text in enumerate(texts)]),
            **options,
        )
    )
    return [
        [
            (pii_type, texts[n][start:end], score)
            for pii_type, start, end, score in spans
        ]
        for n, spans in detections
    ]


def test_spans_match_reference_on_fuzzed_text_and_edge_cases(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        *"0123456789..  --+@@()_a\n\x00\x01é🙂",
        CARD,
        "10.0.0.255",
        "256",
        "a@b.cd",
        "+49 30 123456",
        "0" * 25,
    ]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(3000)]
    texts += [
        "a@b.c_d@e.f",
        "a@b@c.d",
        "1.2.3.4.5.6.7.8",
        "999.1.2.3.4",
        f"1 {CARD}",
        "+1 +49 30 123456 .",
    ]
    folder = write_folder(
        tmp_path,
        documents=[make_document(1000 + n, text) for n, text in enumerate(texts)]
        + EDGE_CASE_DOCUMENTS,
    )
    expected = assert_equals_brute_force(spark, folder)
    assert all(sum(row[column] for row in expected) > 300 for column in (1, 2, 3, 4))


def test_spans_match_reference_on_sample_data(spark, sample_folder):
    assert any(row[-1] for row in assert_equals_brute_force(spark, sample_folder))


def test_detects_only_ibans_with_valid_check_digits(spark):
    ibans = [
        f"GB{check_digits:02d} WEST 1234 5698 7654 32" for check_digits in range(2, 99)
    ]
    ibans += [f"BE{check_digits:02d}539007547034" for check_digits in range(2, 99)]

    def is_valid(iban: str) -> bool:
        return (
            int(
                "".join(
                    str(int(char, 36))
                    for char in (iban[4:] + iban[:4]).replace(" ", "")
                )
            )
            % 97
            == 1
        )

    detections = collect_detected_spans(spark, [f"🙂 {iban} EUR" for iban in ibans])
    detected_ibans = [
        text
        for spans in detections
        for pii_type, text, _ in spans
        if pii_type == "iban"
    ]
    assert detected_ibans == list(filter(is_valid, ibans)) and len(detected_ibans) == 2


def test_context_words_adjust_confidence_score(spark):
    expected = {
        CARD: [("card", CARD, 0.6)],
        f"My VISA: {CARD}": [("card", CARD, 0.9)],
        f"{CARD} is the order": [("card", CARD, 0.3)],
        f"card {CARD} order": [("card", CARD, 0.6)],
        f"discard {CARD}": [("card", CARD, 0.6)],
        f"card{', 12' * 8}, - {CARD}": [("card", CARD, 0.9)],
        f"card{' ' * 37}{CARD}": [("card", CARD, 0.6)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.2)],
        "219-09-9999": [],
        "SSN 219-09-9999": [("ssn", "219-09-9999", 0.6)],
        "SSN 666-09-9999": [],
        "(504) 555-0152": [],
        "Teléfono (504) 555-0152": [("local_phone", "(504) 555-0152", 0.55)],
        "call about invoice 504 555 0152": [],
        "call +1 (504) 555-0152": [("phone", "+1 (504) 555-0152", 0.9)],
    }
    assert (
        dict(zip(expected, collect_detected_spans(spark, list(expected)))) == expected
    )


def test_supports_custom_recognisers_and_min_score(spark):
    badge_recogniser = Recogniser(
        "badge", "B-[0-9]++", lambda text: F.length(text) == 6, 0.1, "staff"
    )
    texts = ["staff B-1234, B-12345", "B-1234"]
    assert collect_detected_spans(
        spark, texts, recognisers=[badge_recogniser], min_score=0.4
    ) == [[("badge", "B-1234", 0.4)], []]


def test_pathological_inputs_avoid_stack_overflow_and_quadratic_time(spark):
    texts = [
        "a" * 10**6,
        "7" * 10**6,
        "1 " * 500_000,
        "+1" + "(" * 10**6,
        "x@y" + ".z" * 500_000,
        "é a@b.cd" * 50_000,
    ]
    detections_df = find_personal_data(
        make_df(spark, [make_document(n, text) for n, text in enumerate(texts)])
    )
    summary_df = detections_df.selectExpr(
        "doc_id", "size(spans)", "try_element_at(spans, -1).end"
    )
    assert collect_tuples(summary_df) == [(n, 0, None) for n in range(4)] + [
        (4, 1, len(texts[4])),
        (5, 50_000, len(texts[5])),
    ]


def test_redaction_replaces_all_spans_and_preserves_other_text(spark):
    expected = {
        "🙂 a@b.cd, 10.0.0.1": "🙂 <EMAIL>, <IP>",
        "a@b.c_d@e.f!": "<EMAIL><EMAIL>!",
        "root@10.0.0.1.example.org\x00x": "<EMAIL>\x00x",
        f"{CARD}@example.org end": "<CARD> end",
        random_text(1, 30): random_text(1, 30),
    }
    docs_df = make_df(
        spark,
        [make_document(n, text) for n, text in enumerate(expected)]
        + EDGE_CASE_DOCUMENTS,
    )
    expected_df = make_df(
        spark,
        [make_document(n, text) for n, text in enumerate(expected.values())]
        + EDGE_CASE_DOCUMENTS,
    )
    assert collect_tuples(redact_personal_data(docs_df)) == collect_tuples(expected_df)


@pytest.mark.parametrize("operator", [find_personal_data, redact_personal_data])
def test_empty_input_returns_no_rows(spark, operator):
    assert operator(make_df(spark, [])).isEmpty()


def test_plan_evaluates_regex_once_in_jvm_without_shuffle(spark, tmp_path):
    plan = get_executed_plan(
        queries.personal_data_spans(spark, write_folder(tmp_path)).filter("n_email > 0")
    )
    assert plan.count("]++@[") == 1 and not re.search("Python|Arrow|Exchange", plan)
