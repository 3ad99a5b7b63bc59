import base64
import gzip
import hashlib
from collections import Counter
from datetime import datetime, timedelta

import pytest
from hypothesis import given
from hypothesis import strategies as st
from pyspark.errors import AnalysisException, PythonException
from pyspark.sql.functions import lit

from ledgersift.llm import jobs
from ledgersift.llm.capture_index import build_capture_index, merge_sorted_runs, url_key
from ledgersift.llm.warc import (
    MISSING_URL,
    ArchiveSettings,
    read_archives,
    write_archives,
)
from ledgersift.workspace import create_small_dataframe
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    generate_text,
    with_conflicting_columns,
)
from tests.support import query

# Synthetic page content that mimics the end of one WARC record and the start of the next.
FAKE_WARC_HEADER = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 5\r\n\r\n"
)


def round_trip_archives(
    spark,
    output_dir,
    rows,
    settings=ArchiveSettings(),
    columns="page_id bigint, url string, html string",
):
    pages_df = with_conflicting_columns(
        create_small_dataframe(spark, rows, columns).repartition(3),
        "payload",
        "identity",
        "date",
    )
    write_archives(pages_df, str(output_dir / "crawl"), settings)
    return read_archives(spark, str(output_dir / "crawl"))


def compute_expected_records(pages):
    payloads = [(page_id, (html or "").encode()) for page_id, html in pages]
    response_id_by_payload = {payload: page_id for page_id, payload in sorted(payloads)}
    return [
        (
            page_id,
            len(payload),
            base64.b32encode(hashlib.sha1(payload).digest()).decode(),
        )
        + (
            ("response", None)
            if response_id_by_payload[payload] == page_id
            else ("revisit", response_id_by_payload[payload])
        )
        for page_id, payload in sorted(payloads)
    ]


def collect_records(df):
    columns = ("page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")
    return [
        tuple(row.values())
        for row in collect_sorted_by_id(df.select(*columns), "page_id")
    ]


def test_round_trips_edge_case_large_and_duplicate_payloads(
    spark, as_if_large, tmp_path
):
    htmls = [
        *EDGE_CASE_TEXTS,
        FAKE_WARC_HEADER,
        "é" * 9_000_000,
        *(generate_text(seed % 7, 300) for seed in range(40)),
    ]
    pages = [*enumerate(htmls), (20, htmls[20]), (3, htmls[3])]
    rows = [(page_id, f"http://example.org/{page_id}", html) for page_id, html in pages]
    captures_df = round_trip_archives(
        spark, tmp_path, rows, ArchiveSettings(archive_bytes=2000)
    )
    assert collect_records(captures_df) == compute_expected_records(pages)
    for row in collect_sorted_by_id(captures_df, "page_id"):
        assert row["payload"] == (
            (htmls[row["page_id"]] or "").encode()
            if row["record_type"] == "response"
            else None
        )
        content = (tmp_path / "crawl" / row["archive"].rpartition("/")[2]).read_bytes()
        member = gzip.decompress(content[row["offset"] : row["offset"] + row["length"]])
        assert member.startswith(
            f"WARC/1.1\r\nWARC-Type: {row['record_type']}\r\n".encode()
        )
    files = list(tmp_path.glob("crawl/*.warc.gz"))
    assert len(files) > 3 and all(
        gzip.decompress(file.read_bytes()).endswith(b"\r\n\r\n") for file in files
    )


def test_handles_edge_case_urls_and_ids_and_respects_min_revisit_bytes(spark, tmp_path):
    rows = [
        (1, None, "abc"),
        (2, "http://e.org/a b\r\nX: é", "abc"),
        (None, "", "abc"),
        (3, "u", "ab"),
        (4, "u", "ab"),
    ]
    index = collect_sorted_by_id(
        build_capture_index(
            round_trip_archives(
                spark, tmp_path, rows, ArchiveSettings(min_revisit_bytes=3)
            )
        ),
        "page_id",
    )
    assert [row["url"] for row in index] == [
        MISSING_URL,
        "http://e.org/a%20b%0D%0AX:%20é",
        "u",
        "u",
        MISSING_URL,
    ]
    assert [row["refers_to"] for row in index] == [2, None, None, None, None]
    assert [row["capture_no"] for row in index] == [2, 1, 1, 2, 1]


def test_capture_index_is_globally_sorted_when_url_spans_multiple_ranges(
    spark, tmp_path
):
    def make_url(page_id):
        regular_url = f"http://hôst{page_id % 11}.example.org/{page_id % 5}"
        return regular_url if page_id % 3 else "https://www.Example.org/hot#top"

    timestamps = [
        datetime(2024, 3, 10) + timedelta(minutes=n * 37 % 200, microseconds=n % 2)
        for n in range(300)
    ]
    rows = [
        (page_id, make_url(page_id), f"page {page_id % 50}", timestamp)
        for page_id, timestamp in enumerate(timestamps)
    ]
    columns = "page_id bigint, url string, html string, captured_at timestamp_ntz"
    captures_df = round_trip_archives(spark, tmp_path, rows, columns=columns)
    index = collect_sorted_by_id(
        build_capture_index(captures_df, captures_per_range=15), "index_position"
    )
    capture_counts = Counter()
    sort_keys = [(row["url_key"], row["captured_at"], row["page_id"]) for row in index]
    assert sort_keys == sorted(sort_keys) and [
        row["index_position"] for row in index
    ] == list(range(300))
    for row in index:
        capture_counts[row["url_key"]] += 1
        assert (row["capture_no"], row["captured_at"]) == (
            capture_counts[row["url_key"]],
            timestamps[row["page_id"]],
        )
    assert capture_counts["org,example)/hot"] == 100


def test_timezone_aware_capture_time_is_written_in_utc(spark, tmp_path):
    timestamp_expr = "TIMESTAMP '2024-06-01 12:00:00+02' AS captured_at"
    page_df = spark.range(1).selectExpr(
        "id AS page_id", "'u' AS url", "'' AS html", timestamp_expr
    )
    write_archives(page_df, str(tmp_path / "crawl"))
    assert read_archives(
        spark, str(tmp_path / "crawl")
    ).first().captured_at == datetime(2024, 6, 1, 10)


def test_url_key_canonicalizes_urls(spark):
    expected_keys = {
        "HTTP://user@WWW.Blog.Example.org:80/A/?b=2&a=1#top": "org,example,blog)/a?a=1&b=2",
        "https://example.org": "org,example)/",
        "https://example.org:8443/x?": "org,example:8443)/x",
        "Not a URL": "not a url",
        None: "",
    }
    assert list(
        spark.range(1).select(*(url_key(lit(url)) for url in expected_keys)).first()
    ) == list(expected_keys.values())


@given(st.lists(st.lists(st.integers(0, 30)).map(sorted)))
def test_loser_tree_merges_sorted_runs(runs):
    assert list(merge_sorted_runs(runs)) == sorted(item for run in runs for item in run)


def test_handles_empty_input_and_rejects_existing_output_dir(spark, tmp_path):
    assert (
        collect_records(build_capture_index(round_trip_archives(spark, tmp_path, [])))
        == []
    )
    with pytest.raises(AnalysisException, match="already exists"):
        round_trip_archives(spark, tmp_path, [])


def test_reads_uncompressed_archives_and_reports_corrupt_files_by_name(spark, tmp_path):
    round_trip_archives(spark, tmp_path, [(1, "http://example.org", "the payload")])
    compressed = b"".join(
        file.read_bytes() for file in tmp_path.glob("crawl/*.warc.gz")
    )
    (tmp_path / "plain.warc").write_bytes(gzip.decompress(compressed))
    assert (
        read_archives(spark, str(tmp_path / "plain.warc")).first().payload
        == b"the payload"
    )
    # Deliberately corrupt the archives: truncate one and alter the payload of the other.
    corrupt_files = {
        "cut.warc.gz": compressed[:-9],
        "altered.warc": gzip.decompress(compressed).replace(b"the pay", b"the paY"),
    }
    for name, content in corrupt_files.items():
        (tmp_path / name).write_bytes(content)
        with pytest.raises(PythonException, match=f"{name} is not a sound WARC file"):
            read_archives(spark, str(tmp_path / name)).collect()


def test_job_matches_brute_force(spark, medium_dir):
    pages = [
        tuple(row.values())
        for row in query(medium_dir, "SELECT page_id, html FROM pages").to_pylist()
    ]
    assert collect_records(
        jobs.archived_pages(spark, medium_dir)
    ) == compute_expected_records(pages)
