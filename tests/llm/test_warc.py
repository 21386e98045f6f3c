"""Test WARC reading and writing with lossless round trips and hand-built archives."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from pathlib import Path

import duckdb
import pyarrow as pa
import pytest
from pyspark.sql import datasource as api
from pyspark.sql.types import StructType

from tests.llm.support import PAGES, write_table_to_folder, make_dataframe
from tests.support.tables import assert_same_rows, collect_rows
from tidyroll.llm.queries import warc_round_trip
from tidyroll.llm.warc.bodies import decode_body
from tidyroll.llm.warc.pages import archive_pages, read_pages
from tidyroll.llm.warc.records import CorruptArchiveError, encode_record
from tidyroll.llm.warc.source import WarcReader, WarcWriter, read_warc
from tidyroll.plain_sql import build_statement

NESTED_WARC_RECORD = (
    "\r\n\r\nWARC/1.1\r\nWARC-Type: response\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
)
BODY = "<p>café</p>\r\n0\r\n\r\n".encode() * 3
EDGE_CASE_PAGES = [
    *[
        (page_id, f"http://example.com/{page_id}", "<p>café 😀</p>")
        for page_id in range(90, 9, -1)
    ],
    (1, "http://example.com/a\r\nWARC-Type: revisit", NESTED_WARC_RECORD),
    (2, None, None),
    (3, "http://example.com/empty", ""),
    (None, "http://example.com/nameless", "<p>café 😀</p>"),
    *[(4, "http://example.com/twice", "twice \x00")] * 2,
    (4, "http://example.com/twice", "the same id, other html"),
    (5, "http://example.com/long", random.Random(0).randbytes(1_500_000).hex()),
]


def build_warc_record(record_type, uri, block):
    content_type = (
        f"application/http; msgtype={record_type}"
        if record_type in ("request", "response")
        else "text/plain"
    )
    header = f"WARC/1.0\r\nwarc-type: {record_type}\r\nX-Note: one\r\n  two\r\nContent-Type: {content_type}\r\n"
    header += f"WARC-Target-URI: {uri}\r\n" if uri else ""
    return (
        f"{header}Content-Length: {len(block)}\r\n\r\n".encode() + block + b"\r\n\r\n"
    )


THIRD_PARTY_RECORDS = [
    build_warc_record("warcinfo", None, b"software: none"),
    build_warc_record(
        "request", "http://a.example/", b"GET / HTTP/1.1\r\nHost: a\r\n\r\n"
    ),
    build_warc_record(
        "response",
        "http://a.example/",
        b"HTTP/1.1 200 OK\r\nContent-Type: text/html\r\n\r\nhi",
    ),
    build_warc_record(
        "response",
        "https://b.example/x",
        b"HTTP/1.1 404 No\r\n\r\n" + random.Random(1).randbytes(50_000),
    ),
    build_warc_record("resource", "https://b.example/y", b""),
]


def read_locally(path, *filters, **options):
    schema = StructType().add("record_type", "string").add("payload", "binary")
    reader = WarcReader({"path": str(path), "push_filters": "true", **options}, schema)
    assert reader.pushFilters(list(filters)) == []
    return [
        [row for batch in reader.read(partition) for row in batch.to_pylist()]
        for partition in reader.partitions()
    ]


def run_reference_query(folder):
    with duckdb.connect() as connection:
        connection.read_parquet(f"{folder}/pages.parquet").create_view("pages")
        return connection.sql(build_statement("archived_pages")).to_arrow_table()


def test_edge_case_pages_round_trip_and_small_payloads_are_never_revisits(
    spark, many_tasks, tmp_path
):
    archive_pages(
        make_dataframe(spark, EDGE_CASE_PAGES, PAGES),
        str(tmp_path),
        min_revisit_bytes=1,
    )
    rows = collect_rows(read_pages(spark, str(tmp_path)))
    assert Counter(
        (row["page_id"], row["payload"].decode()) for row in rows
    ) == Counter((page_id, html or "") for page_id, _, html in EDGE_CASE_PAGES)
    for row in rows:
        assert row["payload_digest"].encode() == base64.b32encode(
            hashlib.sha1(row["payload"]).digest()
        )
    assert sorted(
        row["page_id"] for row in rows if row["record_type"] == "response"
    ) == [1, 2, 3, 4, 4, 5, 10]
    assert Counter(row["refers_to"] for row in rows) == {None: 7, 10: 81, 4: 1}

    archive_bytes = b"".join(
        gzip.decompress(file.read_bytes()) for file in tmp_path.iterdir()
    )
    assert archive_bytes.count("café".encode()) == 1
    assert (
        archive_bytes.count(b"WARC-Refers-To-Target-URI: http://example.com/10\r\n")
        == 81
    )


@pytest.mark.parametrize(
    "pages", [EDGE_CASE_PAGES, [], None], ids=["odd", "empty", "sample"]
)
def test_round_trip_job_matches_reference_sql(spark, tmp_path, sample_dir, pages):
    folder = (
        sample_dir
        if pages is None
        else write_table_to_folder(tmp_path, "pages", pages, PAGES)
    )
    assert_same_rows(warc_round_trip(spark, folder), run_reference_query(folder))


def test_predicate_pushdown_matches_spark_filter(spark, tmp_path):
    (tmp_path / "plain.warc").write_bytes(b"".join(THIRD_PARTY_RECORDS))
    (tmp_path / "zipped.warc.gz").write_bytes(
        b"".join(map(gzip.compress, THIRD_PARTY_RECORDS))
    )
    unfiltered_df = read_warc(spark, str(tmp_path))
    for predicate in [
        "record_type IN ('response', 'resource') AND content_length > 0 AND http_status < 400",
        "NOT startswith(target_uri, 'https') AND length(payload) = 0",
        "NOT target_uri <=> 'http://a.example/' AND http_status IS NULL",
    ]:
        expected = unfiltered_df.where(predicate).drop("headers").toArrow()
        assert len(expected) > 0
        assert_same_rows(
            read_warc(spark, str(tmp_path), predicate).drop("headers"), expected
        )
    # Filters must not leak into later queries on the same DataFrame.
    rows = unfiltered_df.collect()
    assert len(rows) == 10 and {row.headers["x-note"] for row in rows} == {"one two"}
    assert {
        (row.payload, row.http_content_type) for row in rows if row.http_status == 200
    } == {(b"hi", "text/html")}


def encode_chunked(data, size=7):
    chunks = [data[offset : offset + size] for offset in range(0, len(data), size)]
    return b"".join(
        b"%X;note=1\r\n%s\r\n" % (len(chunk), chunk) for chunk in [*chunks, b""]
    )


# The corrupted payloads in these cases are synthetic.
@pytest.mark.parametrize(
    ("content_coding", "transfer_coding", "payload", "body"),
    [
        ("", "", BODY, BODY),
        ("identity", "Chunked", encode_chunked(BODY), BODY),
        ("gzip", "chunked", encode_chunked(gzip.compress(BODY)), BODY),
        (
            "deflate",
            "gzip, chunked",
            encode_chunked(gzip.compress(zlib.compress(BODY))),
            BODY,
        ),
        ("deflate", "", zlib.compress(BODY)[2:-4], BODY),
        ("x-gzip", "", gzip.compress(BODY[:9]) + gzip.compress(BODY[9:]), BODY),
        ("gzip", "chunked", b"", b""),
        ("br", "", BODY, None),
        ("gzip", "", gzip.compress(BODY)[:-5], None),
        ("gzip", "chunked", encode_chunked(gzip.compress(BODY))[:-20], None),
        ("", "chunked", b"F" * 40 + b"\r\nshort\r\n", None),
        ("gzip", "", gzip.compress(BODY + b"!"), None),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_decodes_http_codings_in_reverse_order_or_returns_none(
    content_coding, transfer_coding, payload, body
):
    headers = {"content-encoding": content_coding, "transfer-encoding": transfer_coding}
    assert decode_body(payload, headers, max_bytes=len(BODY)) == body


def test_bodies_are_decoded_on_demand_and_raw_payloads_are_preserved(spark, tmp_path):
    header = b"HTTP/1.1 200 OK\r\nContent-Encoding: gzip\r\nTransfer-Encoding: chunked\r\n\r\n"
    body_by_payload = {
        encode_chunked(gzip.compress(BODY)): BODY,
        encode_chunked(gzip.compress(BODY * 99)): None,
    }
    records = (
        build_warc_record("response", "http://a.example/", header + payload)
        for payload in body_by_payload
    )
    (tmp_path / "wire.warc").write_bytes(b"".join(records))
    result_df = read_warc(
        spark, str(tmp_path), columns=["payload", "body"], max_body_bytes=2 * len(BODY)
    )
    assert dict(result_df.collect()) == body_by_payload
    assert read_warc(spark, str(tmp_path), "body IS NOT NULL", ["body"]).count() == 2


def test_filtered_out_payloads_are_not_decompressed(spark, tmp_path):
    # Inject synthetic corruption into the middle of the first payload.
    corrupted = bytearray(
        encode_record(
            {"WARC-Type": "resource"},
            random.Random(2).randbytes(200_000).hex().encode(),
            6,
        )
    )
    corrupted[100_000:150_000] = b"\xff" * 50_000
    (tmp_path / "a.warc.gz").write_bytes(
        corrupted + encode_record({"WARC-Type": "response"}, b"wanted", 6)
    )
    assert [
        row.payload
        for row in read_warc(spark, str(tmp_path), "record_type = 'response'").collect()
    ] == [b"wanted"]
    with pytest.raises(CorruptArchiveError, match="a.warc.gz"):
        read_locally(tmp_path)


@pytest.mark.parametrize(
    "content",
    [
        THIRD_PARTY_RECORDS[3],
        gzip.compress(THIRD_PARTY_RECORDS[3]),
        encode_record({}, THIRD_PARTY_RECORDS[3], 1),
        b"x" * 500,
    ],
    ids=["plain", "gzip", "own gzip", "other"],
)
def test_truncated_or_non_warc_file_raises_even_if_all_records_are_filtered_out(
    tmp_path, content
):
    (tmp_path / "cut.warc").write_bytes(content[:-100])
    with pytest.raises(CorruptArchiveError):
        read_locally(tmp_path, api.EqualTo(("record_type",), "metadata"))


def test_only_committed_attempts_are_visible_and_partitions_are_balanced_by_size(
    tmp_path,
):
    writer = WarcWriter({"path": str(tmp_path), "file_bytes": "1"})
    batch = pa.record_batch({"record_type": ["resource"] * 12, "block": [b"same"] * 12})
    orphaned, aborted, committed = (writer.write(iter([batch])) for _ in range(3))
    assert read_locally(tmp_path) == [[]]
    writer.abort([aborted, None])
    writer.commit([committed])
    assert len(list(Path(tmp_path).iterdir())) == len(orphaned.names) + len(
        committed.names
    )
    assert list(map(len, read_locally(tmp_path, min_partitions="4"))) == [3, 3, 3, 3]
