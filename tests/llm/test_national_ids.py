"""Tests for national ID detection and redaction. All numbers are synthetic or standard examples."""

from string import ascii_uppercase

from dealwright.llm.national_ids import NATIONAL_ID_RECOGNISERS
from dealwright.llm.personal_data import find_personal_data, redact_personal_data
from dealwright.llm.recognisers import RECOGNISERS
from tests.llm.support import EDGE_CASE_DOCUMENTS, make_document, make_df
from tests.support import collect_tuples


def test_detects_only_ids_with_valid_checksum(spark):
    digit_pairs = [f"{value:02d}" for value in range(100)]
    cases = [
        ("german_tax_id", "Steuer-ID", "86 095 742 71", "0123456789", "9"),
        ("german_tax_id", "IdNr", "4703689281", "0123456789", "6"),
        ("french_nir", "NIR", "2 55 08 14 168 025 ", digit_pairs, "38"),
        (
            "french_nir",
            "NIR",
            "180032B001002",
            digit_pairs,
            f"{97 - 1800318001002 % 97:02d}",
        ),
        ("spanish_dni", "DNI", "12345678-", ascii_uppercase, "Z"),
        ("spanish_dni", "NIE", "X1234567", ascii_uppercase, "L"),
        ("russian_snils", "СНИЛС", "112-233-445 ", digit_pairs, "95"),
    ]
    texts = [
        f"🙂 {keyword}: {prefix}{checksum}."
        for _, keyword, prefix, checksums, _ in cases
        for checksum in checksums
    ]
    detections = find_personal_data(
        make_df(spark, [make_document(n, text) for n, text in enumerate(texts)]),
        NATIONAL_ID_RECOGNISERS,
    )
    actual = [
        (kind, texts[n][start:end])
        for n, spans in collect_tuples(detections)
        for kind, start, end, _ in spans
    ]
    assert actual == [
        (kind, prefix + valid_checksum) for kind, _, prefix, _, valid_checksum in cases
    ]


def test_redacts_ids_only_near_context_keyword_and_preserves_edge_case_rows(spark):
    unchanged = [
        "12345678Z",
        "pedido 12345678Z sin DNI",
        "DNI A12345678Z",
        "86095742719",
        "IdNr " + "8" * 100_000,
    ]
    expected = {
        "DNI 12345678Z, a@b.cd": "DNI <SPANISH_DNI>, <EMAIL>",
        "112-233-445-95 — мой СНИЛС": "<RUSSIAN_SNILS> — мой СНИЛС",
        **{text: text for text in unchanged},
    }
    docs = make_df(
        spark,
        [make_document(n, text) for n, text in enumerate(expected)]
        + EDGE_CASE_DOCUMENTS,
    )
    expected_docs = make_df(
        spark,
        [make_document(n, text) for n, text in enumerate(expected.values())]
        + EDGE_CASE_DOCUMENTS,
    )
    assert collect_tuples(
        redact_personal_data(docs, (*RECOGNISERS, *NATIONAL_ID_RECOGNISERS))
    ) == collect_tuples(expected_docs)
