"""Tests for writing, normalising and reading WARC archives. The pages and corrupt files are synthetic."""

import gzip
import hashlib
import json
import zlib
from pathlib import Path

import pytest

from dealwright.llm import queries, warc
from dealwright.llm.warc_records import format_record
from tests.llm.support import assert_agrees_with_sql, make_df, random_text, write_folder
from tests.support import sort_rows, collect_tuples

PAYLOADS = [
    None,
    "",
    "é" * 500,
    "é" * 500,
    "x" * 999,
    "x" * 999,
    "\r\n\r\nWARC/1.1\r\n",
    random_text(1, 400_000),
]


def to_local_path(uri: str) -> Path:
    return Path(uri.removeprefix("file:"))


def make_pages(payloads: list) -> list[dict]:
    return [
        {"page_id": n, "url": f"http://a.example/{n}", "html": html}
        for n, html in enumerate(payloads)
    ]


@pytest.mark.usefixtures("no_broadcast")
def test_round_trip_with_duplicates_and_edge_cases(spark, tmp_path):
    pages = make_pages(PAYLOADS + ["hot" * 400] * 50)
    pages += [
        pages[-1],
        pages[-2],
        {"page_id": None, "url": "a\r\nPage-ID: 7", "html": "é" * 500},
        {"page_id": -1},
    ]
    folder = write_folder(tmp_path, pages=pages)
    records_df = queries.warc_round_trip(spark, folder)
    assert_agrees_with_sql(records_df, "warc_round_trip", folder)

    payloads = [(page["page_id"], (page.get("html") or "").encode()) for page in pages]
    expected = []
    for page_id, payload in payloads:
        canonical_id = max(
            other_id
            for other_id, other_payload in payloads
            if other_payload == payload and other_id is not None
        )
        type_and_reference = (
            ("revisit", canonical_id)
            if len(payload) >= 1000 and page_id != canonical_id
            else ("response", None)
        )
        expected.append(
            (
                page_id,
                len(payload),
                hashlib.sha1(payload).hexdigest(),
                *type_and_reference,
            )
        )
    assert collect_tuples(records_df) == sort_rows(expected)


def test_normalisation_writes_one_indexed_gzip_member_per_record(spark, tmp_path):
    archives_df = warc.write_archives(
        make_df(spark, make_pages(PAYLOADS), "pages"),
        str(tmp_path / "a b"),
        archive_bytes=2000,
    )
    normalised_df = warc.normalise_archives(archives_df, str(tmp_path))
    for row in normalised_df.collect():
        decompressor = zlib.decompressobj(wbits=31)
        original = decompressor.decompress(to_local_path(row.source).read_bytes())
        assert decompressor.eof and not decompressor.unused_data and row.error is None

        rewritten = to_local_path(row.path).read_bytes()
        entries = map(
            json.loads,
            to_local_path(row.path + warc.INDEX_SUFFIX).read_text().splitlines(),
        )
        members = [
            zlib.decompress(rewritten[entry["offset"] :][: entry["length"]], wbits=31)
            for entry in entries
        ]
        assert b"".join(members) == gzip.decompress(rewritten) == original
        assert len(members) == row.n_records == original.count(b"WARC-Record-ID")

    records_df = warc.read_records(warc.read_index(normalised_df))
    expected = [
        (n, None if n == 2 else (html or "").encode())
        for n, html in enumerate(PAYLOADS)
    ]
    assert collect_tuples(records_df, "page_id", "payload") == expected
    assert not [file for file in tmp_path.rglob(".*") if file.is_file()]


def test_recovers_complete_records_from_external_and_corrupt_archives(spark, tmp_path):
    records = b"".join(
        format_record({"warc-type": "resource"}, random_text(n, 9000).encode())
        for n in range(3)
    )
    cases = {
        "whole": (gzip.compress(records), 3, False),
        "empty": (gzip.compress(b""), 0, False),
        "cut": (gzip.compress(records)[:-2000], 2, True),
        "short": (gzip.compress(records[:-10]), 2, True),
        "junk": (gzip.compress(records + b"junk\r\n"), 3, True),
        "plain": (records, 0, True),
    }
    for name, (content, _, _) in cases.items():
        (tmp_path / f"{name}.gz").write_bytes(content)
    normalised_df = warc.normalise_archives(
        warc.list_archives(spark, f"{tmp_path}/*.gz"), str(tmp_path)
    )
    actual = {
        to_local_path(row.source).stem: (row.n_records, row.error is not None)
        for row in normalised_df.collect()
    }
    assert actual == {name: case[1:] for name, case in cases.items()}
    payloads_df = (
        warc.read_records(warc.read_index(normalised_df))
        .select("record_type", "payload")
        .distinct()
    )
    assert collect_tuples(payloads_df) == sorted(
        ("resource", random_text(n, 9000).encode()) for n in range(3)
    )
