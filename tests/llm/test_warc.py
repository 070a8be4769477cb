"""Tests for writing and reading WARC archives, using synthetic pages and deliberately corrupted records."""

import gzip
import hashlib
import io
import random
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from pyspark.sql.functions import lit

from relaylens.llm import jobs, statements
from relaylens.llm.warc import read_warc, resolve_revisits, write_warc
from relaylens.llm.warc_records import base32_sha1, read_records, serialize_record
from tests.helpers import to_multiset
from tests.llm.corpora import assert_matches_statement, make_df

VALID_RECORD = serialize_record(
    {"WARC-Type": "resource", "WARC-Payload-Digest": f"sha1:{base32_sha1(b'sound')}"},
    b"sound",
)


def pages(spark, rows):
    return make_df(spark, rows, page_id=pa.int64(), url=pa.string(), html=pa.string())


def read(data, most_payload_bytes=1 << 30):
    return list(read_records(io.BufferedReader(io.BytesIO(data)), most_payload_bytes))


def mutate_record(old, new):
    return gzip.compress(gzip.decompress(VALID_RECORD).replace(old, new))


def test_warc_round_trip_matches_reference_sql(spark, small_dir):
    assert_matches_statement(
        jobs.warc_round_trip(spark, small_dir), small_dir, statements.WARC_ROUND_TRIP
    )


@pytest.mark.parametrize("revisit_from_bytes, of_empty", [(0, 5), (1, None)])
def test_edge_case_pages_round_trip(spark, tmp_path, revisit_from_bytes, of_empty):
    warc_like_html = "é\r\n\r\nWARC/1.1\r\nContent-Length: 0\r\n\r\n"
    large_html = random.Random(15).randbytes(2_000_000).hex()
    rows = [
        (2, "http://a.example/\r\nX: y", warc_like_html),
        (1, None, warc_like_html),
        (1, None, warc_like_html),
        (None, "", warc_like_html),
    ]
    rows += [
        (4, "http://ü.example/", large_html),
        (5, "http://b.example/", None),
        (6, "http://b.example/", ""),
    ]
    rows.append((None, None, "?"))
    pages_df = pages(spark, rows).withColumns(
        dict.fromkeys(["id", "text", "digest", "original"], lit("own"))
    )
    output_dir = tmp_path / "with space"
    date = datetime(2024, 1, 30, tzinfo=UTC)
    manifest = write_warc(
        pages_df,
        str(output_dir),
        revisit_from_bytes=revisit_from_bytes,
        date=date,
        file_bytes=900,
    ).collect()
    assert sum(row.pages for row in manifest) == len(rows) and len(manifest) > 3
    assert sorted(row.bytes for row in manifest) == sorted(
        file.stat().st_size for file in output_dir.glob("*.warc.gz")
    )
    assert all(
        gzip.decompress(file.read_bytes()).startswith(b"WARC/1.1\r\n")
        for file in output_dir.glob("*.warc.gz")
    )

    records_df = resolve_revisits(read_warc(spark, str(output_dir))).filter(
        "record_type != 'warcinfo' AND error IS NULL"
    )
    refers_to = [1, None, None, 1, None, None, of_empty, None]
    expected = [
        (
            page_id,
            (html or "").encode(),
            original_id,
            "revisit" if original_id else "response",
        )
        for (page_id, _, html), original_id in zip(rows, refers_to)
    ]
    assert to_multiset(
        records_df.select("page_id", "payload", "refers_to", "record_type")
    ) == to_multiset(expected)
    assert (
        records_df.filter("page_id = 2").first().url == "http://a.example/%0D%0AX:%20y"
    )
    with pytest.raises(FileExistsError):
        write_warc(pages_df, str(output_dir))


@pytest.mark.parametrize(
    "error, damaged",
    [
        ("bad_payload_digest", mutate_record(b"sound", b"wrong")),
        (
            "bad_block_digest",
            mutate_record(b"Block-Digest: sha1:", b"Block-Digest: sha1:A"),
        ),
        ("bad_length", mutate_record(b"Length: 5", b"Length: 4")),
        ("bad_length", mutate_record(b"Length: 5", b"Length: 5000")),
        ("bad_header", mutate_record(b"Length: 5", b"Length: -5")),
        ("bad_header", gzip.compress(b"no record")),
        ("bad_gzip", VALID_RECORD[:-8] + bytes(8)),
        ("bad_gzip", b"\x00" * 8191),
    ],
    ids=lambda value: value if isinstance(value, str) else "",
)
def test_reader_reports_corrupt_record_and_continues(error, damaged):
    records = read(VALID_RECORD + damaged + VALID_RECORD)
    assert [record.error for record in records] == [None, error, None]
    assert [record.length for record in records] == [
        len(VALID_RECORD),
        len(damaged),
        len(VALID_RECORD),
    ]


def test_truncation_at_any_offset_preserves_complete_records():
    for offset in range(1, len(VALID_RECORD)):
        assert [
            record.error for record in read(VALID_RECORD + VALID_RECORD[:offset])
        ] == [None, "truncated"]


def test_reader_accepts_header_variants_and_omits_oversized_payloads():
    payload = bytes(5_000_000)
    headers = {"content-TYPE": "application/http;\r\n msgtype=response"}
    headers["WARC-Payload-Digest"] = f"SHA-256:{hashlib.sha256(payload).hexdigest()}"
    [record] = read(
        serialize_record(headers, b"HTTP/1.0 404 No\nA: 1\nA: 2\n\n" + payload),
        most_payload_bytes=100,
    )
    assert (record.error, record.http_status, record.http_headers) == (
        None,
        404,
        {"a": "1, 2"},
    )
    assert (record.payload, record.payload_bytes, record.payload_digest) == (
        None,
        len(payload),
        base32_sha1(payload),
    )


def test_revisit_with_missing_response_is_unresolved(spark, tmp_path):
    (tmp_path / "a.warc.gz").write_bytes(
        serialize_record({"WARC-Type": "revisit", "WARC-Refers-To": "<urn:gone>"}, b"")
    )
    result_df = resolve_revisits(read_warc(spark, str(tmp_path))).select(
        "payload", "error"
    )
    assert result_df.collect() == [(None, "unresolved_revisit")]


def test_empty_table_round_trip(spark, tmp_path):
    assert (
        write_warc(pages(spark, []), str(tmp_path)).count()
        == read_warc(spark, str(tmp_path)).count()
        == 0
    )
