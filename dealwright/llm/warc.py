"""Write WARC archives, make monolithic archives seekable, and read them in parallel.

An archive compressed as a single gzip stream is not splittable, so one task must read it sequentially.
``normalise_archives`` decompresses it once and rewrites each record as a separate gzip member, with a sidecar offset
index. The result is still a valid ``.warc.gz`` and supports random access from any number of tasks.

Tasks access files through ``pyarrow.fs``. Each job writes to a new subfolder, uses the same file names on every
attempt, and commits files atomically, so task retries leave no duplicate or partial output.
"""

import gzip
import hashlib
import io
import json
import zlib
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime
from itertools import chain, groupby
from operator import itemgetter
from typing import BinaryIO
from uuid import UUID, uuid4

from pyarrow.fs import FileSystem, LocalFileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dealwright.llm.tasks import Batches, map_batches, portions, utf8
from dealwright.llm.warc_records import (
    format_record,
    parse_header_fields,
    read_block,
    read_header,
    split_http,
)
from dealwright.operators.skew import skew_safe_join, repartition_small_input
from dealwright.sources.files import materialize, qualify_path, unique_path

MIN_REVISIT_BYTES = 1000
ARCHIVE_BYTES = 2**30
COMPRESSION_LEVEL = 3
INDEX_SUFFIX = ".idx.jsonl"

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_SPLIT_BYTES = 2**20
_BATCH_BYTES = 4 * 2**20
_INDEX_BATCH_LINES = 2**20
_INDEX_SCHEMA = "path string, offset long, length long, record_id string, record_type string, url string"
_RECORD_SCHEMA = (
    "path string, offset long, record_type string, url string, page_id long, refers_to long, "
    "payload binary, payload_bytes long, payload_digest string"
)


def write_archives(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    archive_bytes: int = ARCHIVE_BYTES,
    date: datetime | None = None,
) -> DataFrame:
    """Write one record per ``(page_id, url, html)`` row to monolithic archives and return each archive's ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the largest id gets a response
    record and the others get revisit records. A new archive is started after ``archive_bytes`` uncompressed bytes.

    Null HTML becomes an empty payload, and a null URL or id is omitted from the header. Null ids sort lowest.
    Duplicate rows each get a record, and all rows tied for the largest id are responses. Empty input writes no files.
    """
    output_dir = qualify_path(pages.sparkSession, unique_path(folder, "archives"))
    warc_date = (
        (date or datetime.now(UTC)).astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payloads = repartition_small_input(
        pages.select(F.col("page_id").cast("long"), "url", utf8("html"))
    )
    payloads = payloads.withColumn("digest", F.sha1("html"))
    duplicate_digests = materialize(
        payloads.filter(F.length("html") >= min_revisit_bytes)
        .groupBy("digest")
        .agg(F.max("page_id").alias("response_id"), F.count("*").alias("copies"))
        .filter("copies > 1")
        .drop("copies")
    )
    records = skew_safe_join(
        payloads, duplicate_digests, ["digest"], "left", spread_by=["page_id", "url"]
    )

    def write_partition(batches: Batches):
        rows = (
            row
            for batch in portions(batches, "html", _BATCH_BYTES)
            for row in batch.to_pylist()
        )
        for file_index, first_row in enumerate(rows):
            path = f"{output_dir}/part-{TaskContext.get().partitionId():05}-{file_index:03}.warc.gz"
            with _atomic_write(path) as file, gzip.GzipFile(
                "", "wb", COMPRESSION_LEVEL, file, mtime=0
            ) as stream:
                bytes_written = 0
                for row in chain([first_row], rows):
                    bytes_written += stream.write(
                        _format_page_record(row, f"{path}#{bytes_written}", warc_date)
                    )
                    if bytes_written >= archive_bytes:
                        break
            yield {"path": [path]}

    return materialize(map_batches(records, write_partition, "path string"))


def list_archives(spark: SparkSession, pattern: str) -> DataFrame:
    """Return the ``path`` of every file matching a glob pattern, without reading file contents."""
    return spark.read.format("binaryFile").load(pattern).select("path")


def normalise_archives(archives: DataFrame, folder: str) -> DataFrame:
    """Rewrite each gzipped archive in the ``path`` column with one gzip member per record and a sidecar index.

    Returns ``(source, path, n_records, error)``. The index, at ``path + INDEX_SUFFIX``, has one JSON line per
    record. Records are copied byte for byte, one at a time. If an archive is corrupt, the complete records before the
    corruption are kept and ``error`` describes the failure. Null and duplicate paths are ignored.
    """
    output_dir = qualify_path(archives.sparkSession, unique_path(folder, "normalised"))
    sources = materialize(archives.select("path").dropna().distinct())

    def normalise(batches: Batches):
        for source in (path for batch in batches for path in batch["path"].to_pylist()):
            path = f"{output_dir}/{hashlib.sha1(source.encode()).hexdigest()[:16]}-{source.rpartition('/')[2]}"
            yield [{"source": source, "path": path, **_rewrite_archive(source, path)}]

    repartitioned = sources.repartition(max(1, sources.count()))
    return materialize(
        map_batches(
            repartitioned,
            normalise,
            "source string, path string, n_records long, error string",
        )
    )


def read_index(normalised: DataFrame) -> DataFrame:
    """Return ``(path, offset, length, record_id, record_type, url)`` for every record in the normalised archives."""

    def read_partition(batches: Batches):
        for path in (path for batch in batches for path in batch["path"].to_pylist()):
            with io.BufferedReader(_open_input_file(path + INDEX_SUFFIX)) as index:
                while lines := index.readlines(_INDEX_BATCH_LINES):
                    yield [{"path": path, **json.loads(line)} for line in lines]

    return map_batches(normalised.select("path"), read_partition, _INDEX_SCHEMA)


def read_records(index: DataFrame) -> DataFrame:
    """Read the records referenced by ``read_index`` rows, fetching each by its offset.

    The columns are ``(path, offset, record_type, url, page_id, refers_to, payload, payload_bytes, payload_digest)``.
    Size and SHA-1 are computed from the payload read. Revisit records have no payload and report the original's values.
    """

    def read_partition(batches: Batches):
        entries = (entry for batch in batches for entry in batch.to_pylist())
        for path, members in groupby(entries, key=itemgetter("path")):
            records, buffered_bytes = [], 0
            with _open_input_file(path) as file:
                for member in members:
                    content = zlib.decompress(
                        file.read_at(member["length"], member["offset"]), wbits=31
                    )
                    records.append(member | _parse_record(content))
                    buffered_bytes += len(content)
                    if buffered_bytes >= _BATCH_BYTES:
                        yield records
                        records, buffered_bytes = [], 0
            yield records

    splits = index.select(
        "path", "offset", "length", F.expr(f"offset div {_SPLIT_BYTES} AS split")
    )
    partitioned = splits.repartition(
        int(index.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "path",
        "split",
    )
    return map_batches(
        partitioned.sortWithinPartitions("path", "offset"),
        read_partition,
        _RECORD_SCHEMA,
    )


def _format_page_record(row: dict, record_location: str, warc_date: str) -> bytes:
    is_revisit = row["response_id"] not in (None, row["page_id"])
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(row['html'])}\r\n\r\n"
    fields = {
        "WARC-Type": "revisit" if is_revisit else "response",
        "WARC-Record-ID": f"<{UUID(bytes=hashlib.sha1(record_location.encode()).digest()[:16], version=5).urn}>",
        "WARC-Date": warc_date,
        "WARC-Target-URI": row["url"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "Page-ID": row["page_id"],
        "Content-Type": "application/http; msgtype=response",
    }
    if is_revisit:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "Refers-To-Page-ID": row["response_id"],
        }
    return format_record(fields, http.encode() + (b"" if is_revisit else row["html"]))


def _parse_record(content: bytes) -> dict:
    stream = io.BytesIO(content)
    fields = parse_header_fields(read_header(stream))
    block = stream.read(int(fields["content-length"]))
    http, payload = (
        split_http(block)
        if fields.get("content-type", "").startswith("application/http")
        else ({}, block)
    )
    record = {
        "record_type": fields.get("warc-type"),
        "url": fields.get("warc-target-uri"),
        "page_id": _parse_int(fields.get("page-id")),
        "refers_to": _parse_int(fields.get("refers-to-page-id")),
    }
    if record["record_type"] == "revisit":
        digest = fields.get("warc-payload-digest", "").removeprefix("sha1:") or None
        return record | {
            "payload_bytes": _parse_int(http.get("content-length")),
            "payload_digest": digest,
        }
    digest = hashlib.sha1(payload).hexdigest()
    return record | {
        "payload": payload,
        "payload_bytes": len(payload),
        "payload_digest": digest,
    }


def _parse_int(value: str | None) -> int | None:
    return int(value) if value and value.removeprefix("-").isdecimal() else None


def _rewrite_archive(source: str, path: str) -> dict:
    n_records = offset = 0
    with _open_input_file(source) as file, _atomic_write(
        path + INDEX_SUFFIX
    ) as index, _atomic_write(path) as archive:
        try:
            for fields, member in _iter_gzip_members(
                gzip.GzipFile(fileobj=file, mode="rb")
            ):
                entry = {
                    "offset": offset,
                    "length": len(member),
                    "record_id": fields.get("warc-record-id"),
                    "record_type": fields.get("warc-type"),
                    "url": fields.get("warc-target-uri"),
                }
                archive.write(member)
                index.write(f"{json.dumps(entry)}\n".encode())
                n_records, offset = n_records + 1, offset + len(member)
        except (ValueError, EOFError, gzip.BadGzipFile, zlib.error) as exc:
            return {"n_records": n_records, "error": str(exc)}
    return {"n_records": n_records, "error": None}


def _iter_gzip_members(stream: BinaryIO) -> Iterator[tuple[dict[str, str], bytes]]:
    """Yield each record's header fields and its bytes compressed as a gzip member."""
    while header := read_header(stream):
        fields = parse_header_fields(header)
        deflater = zlib.compressobj(COMPRESSION_LEVEL, wbits=31)
        yield fields, b"".join(
            map(deflater.compress, chain([header], read_block(stream, fields)))
        ) + deflater.flush()


def _resolve_uri(location: str) -> tuple[FileSystem, str]:
    if location.startswith(("file:", "/")):
        return LocalFileSystem(), location.removeprefix("file:")
    return FileSystem.from_uri(location.replace("s3a://", "s3://", 1))


def _open_input_file(location: str):
    file_system, path = _resolve_uri(location)
    return file_system.open_input_file(path)


@contextmanager
def _atomic_write(location: str) -> Iterator[BinaryIO]:
    """Write to a hidden temporary file unique to this attempt, then rename it to ``location`` on success."""
    file_system, path = _resolve_uri(location)
    parent_dir = path.rpartition("/")[0]
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{uuid4().hex}"
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=_SPLIT_BYTES
    ) as stream:
        yield stream
    file_system.move(temp_path, path)
