"""Write pages to WARC 1.1 archives with payload deduplication, and read archives back.

Each record is a separate gzip member, so a reader can seek to it. All file I/O goes through Spark, so archives can use
any storage that Spark supports, and a retried task leaves no orphaned or partial archive.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import itertools
import re
import uuid
import zlib
from collections.abc import Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from datetime import datetime
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    lit,
    sha1,
    sha2,
    struct,
    translate,
    unhex,
    unix_micros,
)

from ledgersift.functions.clock import from_epoch_microsecond
from ledgersift.llm.relations import with_group_aggregates, anti_join
from ledgersift.llm.texts import arrow_schema, sanitize_utf8
from ledgersift.sources.files import HadoopPath
from ledgersift.workspace import materialize

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
MISSING_URL = "about:invalid"

_CAPTURE_SCHEMA = """page_id bigint, url string, captured_at timestamp_ntz, record_type string, refers_to bigint,
    payload_digest string, payload_bytes bigint, payload binary, archive string, offset bigint, length bigint"""
_WARCINFO_BLOCK = b"software: ledgersift\r\nformat: WARC File Format 1.1\r\n"
_PAGE_ID_FIELDS = ("warc-page-id", "warc-refers-to-page-id")
_ROW_BATCH_SIZE = 256
_MAX_CONCURRENT_RENAMES = 32
_UNSAFE_IN_URL = re.compile(r"[\s\x00-\x1f\x7f<>]")


@dataclass(frozen=True)
class ArchiveSettings:
    """Settings for writing WARC archives.

    Payloads of at least ``min_revisit_bytes`` are deduplicated. Pages without a timestamp default to ``crawl_time``.
    An archive rolls over once it reaches ``archive_bytes``; each task holds one archive in memory at a time.
    """

    min_revisit_bytes: int = 0
    crawl_time: datetime = datetime(1970, 1, 1)
    archive_bytes: int = 32 << 20
    compression_level: int = 3


def write_archives(
    pages_df: DataFrame, output_dir: str, settings: ArchiveSettings = ArchiveSettings()
) -> None:
    """Write one record per row of ``(page_id, url, html)`` and optional ``captured_at`` to a new ``output_dir``.

    The payload is the full ``html`` encoded as UTF-8, or empty if null. Among pages with the same payload, the one with
    the largest id becomes a response record and the rest become revisit records that refer to it. Duplicate rows are
    all written, and a row with a null id is always a response. A null or empty URL is written as ``MISSING_URL``, and
    characters that would break a header are percent-encoded. Empty input produces a directory with no records. Other
    columns are ignored.
    """
    captured_at = coalesce(
        _captured_at_utc(pages_df),
        lit(settings.crawl_time.isoformat()).cast("timestamp_ntz"),
    )
    payload = coalesce(col("html").cast("string"), lit("")).cast("binary")
    captures_df = pages_df.select(
        col("page_id").cast("long"),
        sanitize_utf8("url").alias("url"),
        concat(translate(captured_at.cast("string"), " ", "T"), lit("Z")).alias("date"),
        F.length(payload).alias("n_bytes"),
        unhex(sha1(payload)).alias("sha1"),
        # The WARC digest is SHA-1, which is vulnerable to collisions, so use SHA-256 as the deduplication key.
        unhex(sha2(payload, 256)).alias("identity"),
        payload.alias("payload"),
    )
    revisits_df = _find_revisits(materialize(captures_df.drop("payload")), settings)
    records_df = anti_join(
        captures_df, revisits_df, ["page_id", "identity"]
    ).unionByName(revisits_df, allowMissingColumns=True)

    def serialize_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        chunks = (
            chunk
            for batch in batches
            for chunk in pa.table(batch).to_batches(_ROW_BATCH_SIZE)
        )
        records = (
            _serialize_capture(row) for chunk in chunks for row in chunk.to_pylist()
        )
        for content in _build_archives(records, settings):
            yield pa.record_batch({"content": pa.array([content[:-1]], pa.binary())})

    # The text writer copies bytes verbatim and appends a line separator, which restores the zero byte dropped above.
    archives_df = (
        records_df.drop("identity")
        .mapInArrow(serialize_partition, "content binary")
        .select(col("content").cast("string"))
    )
    archives_df.write.options(
        lineSep="\0", maxRecordsPerFile=1, compression="none"
    ).text(output_dir)
    _rename_archive_files(HadoopPath(pages_df.sparkSession, output_dir))


def read_archives(spark: SparkSession, path: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files at ``path`` into one row per response or revisit record.

    For a revisit, ``payload`` is null, and ``payload_digest`` and ``payload_bytes`` describe the referenced payload.
    ``offset`` and ``length`` locate a record's gzip member in its ``archive``. ``page_id`` and ``refers_to`` are null
    for archives written by other tools. A truncated or corrupt archive raises an error that includes its path.
    """
    schema = arrow_schema(_CAPTURE_SCHEMA)

    def parse_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for archive_path, content in zip(
                batch["path"].to_pylist(), batch["content"]
            ):
                captures = _iter_captures(archive_path, memoryview(content.as_buffer()))
                while rows := list(itertools.islice(captures, _ROW_BATCH_SIZE)):
                    yield pa.record_batch(list(map(list, zip(*rows))), schema=schema)

    files_df = (
        spark.read.format("binaryFile")
        .option("pathGlobFilter", "*.{warc,warc.gz}")
        .load(path)
    )
    return files_df.select("path", "content").mapInArrow(
        parse_partition, _CAPTURE_SCHEMA
    )


def _rename_archive_files(output_dir: HadoopPath) -> None:
    """Rename the ``.txt`` output files to ``.warc.gz``.

    Renames run concurrently because a large crawl has millions of files and remote renames are slow.
    """
    stems = [
        name.removesuffix(".txt")
        for name in output_dir.names()
        if name.endswith(".txt")
    ]

    def rename_files(worker_idx: int) -> None:
        for stem in stems[worker_idx::_MAX_CONCURRENT_RENAMES]:
            (output_dir / f"{stem}.txt").move_to(output_dir / f"{stem}.warc.gz")

    with ThreadPoolExecutor(_MAX_CONCURRENT_RENAMES) as pool:
        list(pool.map(rename_files, range(_MAX_CONCURRENT_RENAMES)))


def _captured_at_utc(pages_df: DataFrame) -> Column:
    """Return ``captured_at`` in UTC, or null if the column is missing. Naive timestamps are treated as UTC."""
    dtype = dict(pages_df.dtypes).get("captured_at")
    if dtype == "timestamp":
        return from_epoch_microsecond(unix_micros("captured_at"))
    return (
        (col("captured_at") if dtype else lit(None))
        .cast("string")
        .try_cast("timestamp_ntz")
    )


def _find_revisits(metadata_df: DataFrame, settings: ArchiveSettings) -> DataFrame:
    """Return the duplicate captures, with an ``original`` column identifying the capture that stores the payload."""
    eligible_df = metadata_df.where(
        (col("n_bytes") >= settings.min_revisit_bytes) & col("page_id").isNotNull()
    )
    original = F.max(struct("page_id", "url", "date"))
    duplicates_df = with_group_aggregates(
        eligible_df,
        "identity",
        "page_id",
        col("n") > 1,
        n=count("*"),
        original=original,
    )
    return materialize(duplicates_df.where("page_id < original.page_id").drop("n"))


def _build_archives(
    records: Iterable[bytes], settings: ArchiveSettings
) -> Iterator[bytearray]:
    """Pack records into compressed archives, each starting with a ``warcinfo`` record and ending in a zero byte."""
    records = iter(records)
    for first_record in records:
        fields = {
            "WARC-Date": f"{settings.crawl_time.isoformat()}Z",
            "Content-Type": "application/warc-fields",
        }
        warcinfo = _serialize_record(
            "warcinfo", _record_id(first_record), fields, _WARCINFO_BLOCK
        )
        content = bytearray(gzip.compress(warcinfo, mtime=0))
        for record in itertools.chain([first_record], records):
            content += zlib.compress(record, settings.compression_level, wbits=31)
            if len(content) >= settings.archive_bytes:
                break
        # A gzip member ends with the most significant byte of its uncompressed size, which is zero below 16 MiB.
        # Otherwise, append an empty member to get a trailing zero byte without adding data.
        yield content + gzip.compress(b"", mtime=0) if content[-1] else content


def _serialize_capture(row: Mapping) -> bytes:
    def build_record_id(page: Mapping) -> str:
        return _record_id(
            repr((page["page_id"], page["url"], page["date"])).encode() + row["sha1"]
        )

    original = row["original"]
    fields = {
        "WARC-Date": row["date"],
        "WARC-Target-URI": _sanitize_url(row["url"]),
        "WARC-Page-ID": row["page_id"],
        "WARC-Payload-Digest": f"sha1:{base64.b32encode(row['sha1']).decode()}",
        "Content-Type": "application/http; msgtype=response",
    }
    if original:
        fields["WARC-Profile"] = REVISIT_PROFILE
        fields["WARC-Refers-To"] = build_record_id(original)
        fields["WARC-Refers-To-Target-URI"] = _sanitize_url(original["url"])
        fields["WARC-Refers-To-Date"] = original["date"]
        fields["WARC-Refers-To-Page-ID"] = original["page_id"]
    http_header = _serialize_header(
        "HTTP/1.1 200 OK",
        {"Content-Type": "text/html; charset=utf-8", "Content-Length": row["n_bytes"]},
    )
    return _serialize_record(
        "revisit" if original else "response",
        build_record_id(row),
        fields,
        http_header + (row["payload"] or b""),
    )


def _sanitize_url(url: str | None) -> str:
    return _UNSAFE_IN_URL.sub(lambda match: quote(match[0]), url or MISSING_URL)


def _record_id(name: bytes) -> str:
    """Return a deterministic UUIDv5, so a revisit can reference its response and a retried task writes the same ids."""
    return f"<{uuid.UUID(bytes=hashlib.sha1(uuid.NAMESPACE_URL.bytes + name).digest()[:16], version=5).urn}>"


def _serialize_record(
    record_type: str, record_id: str, fields: Mapping, block: bytes
) -> bytes:
    fields = {
        "WARC-Type": record_type,
        "WARC-Record-ID": record_id,
        **fields,
        "Content-Length": len(block),
    }
    return _serialize_header("WARC/1.1", fields) + block + b"\r\n\r\n"


def _serialize_header(first_line: str, fields: Mapping) -> bytes:
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return "\r\n".join([first_line, *lines, "", ""]).encode()


def _iter_captures(archive_path: str, content: memoryview) -> Iterator[tuple]:
    try:
        for offset, length, fields, block in _iter_records(content):
            if fields["warc-type"] in ("response", "revisit"):
                yield *_parse_capture(fields, block), archive_path, offset, length
    except (KeyError, ValueError, zlib.error) as error:
        raise ValueError(
            f"{archive_path} is not a sound WARC file: {error!r}"
        ) from error


def _parse_capture(fields: Mapping[str, str], block: bytes) -> tuple:
    is_http = (
        fields.get("content-type", "").startswith("application/http")
        and b"\r\n\r\n" in block
    )
    http_fields, payload_start = _parse_header(block, 0) if is_http else ({}, 0)
    digest_match = re.fullmatch(
        "sha1:([a-z2-7]{32})", fields.get("warc-payload-digest", "").lower()
    )
    digest = digest_match and digest_match[1].upper()
    payload = None
    n_bytes = (
        int(http_fields["content-length"])
        if http_fields.get("content-length", "").isdecimal()
        else None
    )
    if fields["warc-type"] == "response":
        payload = block[payload_start:]
        actual_digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
        if (
            digest not in (None, actual_digest)
            and "transfer-encoding" not in http_fields
        ):
            raise ValueError(
                f"the payload of {fields['warc-record-id']} does not match its digest"
            )
        digest, n_bytes = actual_digest, len(payload)

    page_id, refers_to = (
        int(fields[name]) if name in fields else None for name in _PAGE_ID_FIELDS
    )
    captured_at = datetime.fromisoformat(fields["warc-date"].removesuffix("Z"))
    url = fields["warc-target-uri"].strip("<>")
    return (
        page_id,
        url,
        captured_at,
        fields["warc-type"],
        refers_to,
        digest,
        n_bytes,
        payload,
    )


def _iter_records(
    content: memoryview,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    """Yield the offset, length, header fields and content block of each record in a plain or gzipped archive."""
    if bytes(content[:2]) != b"\x1f\x8b":
        yield from _iter_uncompressed_records(bytes(content))
        return
    start = 0
    while start < len(content):
        decompressor = zlib.decompressobj(wbits=31)
        decompressed_chunks = []
        stop = start
        while not decompressor.eof:
            if stop == len(content):
                raise ValueError("it ends inside a gzip member")
            chunk = content[stop : stop + 8192]
            decompressed_chunks.append(decompressor.decompress(chunk))
            stop += len(chunk) - len(decompressor.unused_data)
        for _, _, fields, block in _iter_uncompressed_records(
            b"".join(decompressed_chunks)
        ):
            yield start, stop - start, fields, block
        start = stop


def _iter_uncompressed_records(
    data: bytes,
) -> Iterator[tuple[int, int, dict[str, str], bytes]]:
    start = 0
    while start < len(data):
        fields, block_start = _parse_header(data, start)
        block_end = block_start + max(int(fields["content-length"]), 0)
        if not (
            data.startswith(b"WARC/1.", start)
            and data.startswith(b"\r\n\r\n", block_end)
        ):
            raise ValueError("a record does not begin or end where it should")
        yield start, block_end + 4 - start, fields, data[block_start:block_end]
        start = block_end + 4


def _parse_header(data: bytes, start: int) -> tuple[dict[str, str], int]:
    """Parse the WARC or HTTP header at ``start``, returning its fields by lowercase name and the body offset."""
    stop = data.index(b"\r\n\r\n", start)
    lines = re.sub(r"\r\n[ \t]+", " ", data[start:stop].decode(errors="replace")).split(
        "\r\n"
    )
    return {
        name.lower(): value.strip()
        for name, _, value in (line.partition(":") for line in lines[1:])
    }, stop + 4
