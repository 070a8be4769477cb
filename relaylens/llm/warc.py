"""Read and write WARC archives of web pages, streaming the records of each file.

Tasks open files through Arrow filesystems, so the folder may be on HDFS, S3, GCS, Azure or a
mount shared by all executors.
"""

import io
import re
import uuid
from collections.abc import Iterator
from datetime import UTC, datetime
from functools import partial
from itertools import chain
from urllib.parse import quote

from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    expr,
    isnull,
    lit,
    octet_length,
    when,
)

from relaylens.llm.batches import Batches, Columns, map_batches, split_by_text_size
from relaylens.llm.frames import broadcast_if_small, text_digest
from relaylens.llm.warc_records import base32_sha1, read_records, serialize_record
from relaylens.operators.joins import lookup_join
from relaylens.storage.files import Folder
from relaylens.storage.scratch import materialize

PAGE_ID_HEADER = "WARC-Page-ID"
# The standard WARC profile URI for revisit records with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_INVALID_URI_CHAR_PATTERN = re.compile(r"[\x00-\x20\x7f\s]")
_BUFFER_BYTES = 1 << 16
_BATCH_BYTES = 8 << 20
_RECORD_SCHEMA = """path string, offset long, length long, headers map<string, string>, http_status int,
    http_headers map<string, string>, payload binary, payload_bytes long, payload_digest string, error string"""


def _resolve_filesystem(uri: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(uri, safe=":/@"))


def _encode_target_uri(url: str | None) -> str:
    return (
        _INVALID_URI_CHAR_PATTERN.sub(lambda match: quote(match[0]), url)
        if url
        else "about:blank"
    )


def _record_id(*parts: object) -> str:
    return f"<urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, ' '.join(map(str, parts)))}>"


def _serialize_page_record(page: dict, date: str) -> bytes:
    payload = page["text"].encode()
    original = page["original"]
    digest = base32_sha1(payload)
    target_uri = _encode_target_uri(page["url"])
    http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n"
    headers = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(target_uri, page["id"], digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": target_uri,
        PAGE_ID_HEADER: page["id"],
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
    }
    if not original:
        return serialize_record(headers, http_headers.encode() + payload)
    headers |= {
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _record_id(
            _encode_target_uri(original["url"]), original["id"], digest, date
        ),
        "WARC-Refers-To-Target-URI": _encode_target_uri(original["url"]),
        "WARC-Refers-To-Date": date,
    }
    return serialize_record(headers, http_headers.encode())


def _build_warcinfo_record(filename: str, folder: str, date: str) -> bytes:
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(folder, filename, date),
        "WARC-Date": date,
        "WARC-Filename": filename,
        "Content-Type": "application/warc-fields",
    }
    return serialize_record(
        headers, b"software: relaylens\r\nformat: WARC File Format 1.1\r\n"
    )


def _write_files(
    batches: Batches, folder: str, date: str, file_bytes: int
) -> Iterator[Columns]:
    """Write a partition to hidden temp files, renaming each when complete. Retries reuse the same final names."""
    context, (fs, base_path) = TaskContext.get(), _resolve_filesystem(folder)
    records = (
        _serialize_page_record(page, date)
        for batch in split_by_text_size(batches)
        for page in batch.to_pylist()
    )
    for file_idx, first_record in enumerate(records):
        filename = f"pages-{context.partitionId():06}-{file_idx:04}.warc.gz"
        page_count = 0
        temp_path = f"{base_path}/.{filename}.attempt-{context.taskAttemptId()}"
        with fs.open_output_stream(
            temp_path, compression=None, buffer_size=_BUFFER_BYTES
        ) as file:
            bytes_written = file.write(_build_warcinfo_record(filename, folder, date))
            for record in chain([first_record], records):
                bytes_written, page_count = (
                    bytes_written + file.write(record),
                    page_count + 1,
                )
                if bytes_written >= file_bytes:
                    break
        fs.move(temp_path, f"{base_path}/{filename}")
        yield {
            "path": [f"{folder}/{filename}"],
            "pages": [page_count],
            "bytes": [bytes_written],
        }


def write_warc(
    pages: DataFrame,
    folder: str,
    *,
    id_col: str = "page_id",
    url_col: str = "url",
    html_col: str = "html",
    revisit_from_bytes: int = 0,
    date: datetime | None = None,
    file_bytes: int = 1 << 30,
) -> DataFrame:
    """Write one record per page to new files in ``folder``, and return a (path, pages, bytes) row per file.

    Payloads of at least ``revisit_from_bytes`` are deduplicated: the page with the smallest integer id
    becomes a response record, and its duplicates become revisit records. Output rolls over to a new
    file once it reaches ``file_bytes``. Records are timestamped with ``date``, which defaults to now.
    Raises ``FileExistsError`` if the folder is not empty, and writes a ``_SUCCESS`` marker on completion.

    Null HTML is written as an empty payload, and payloads are never truncated. A missing URL becomes
    ``about:blank``, and whitespace in URLs is percent-encoded. Null ids sort last. Duplicate rows are
    all written, and rows that tie for the smallest id are all responses. Other columns are not read.
    Empty input produces a folder with no archives.
    """
    output_folder = Folder(pages.sparkSession, folder)
    if output_folder.names():
        raise FileExistsError(f"{folder} is not empty")
    output_folder.mark("_STARTED")
    rows = (
        pages.select(col(id_col).cast("long"), url_col, coalesce(html_col, lit("")))
        .toDF("id", "url", "text")
        .withColumn("digest", text_digest(col("text")))
    )
    originals = (
        rows.filter(octet_length("text") >= revisit_from_bytes)
        .groupBy("digest")
        .agg(
            expr("min(if(id IS NULL, NULL, struct(id, url))) AS original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
    )
    rows = lookup_join(rows, broadcast_if_small(originals), "digest").selectExpr(
        "id", "url", "text", "if(id <=> original.id, NULL, original) AS original"
    )
    timestamp = f"{(date or datetime.now(UTC)).astimezone(UTC):%Y-%m-%dT%H:%M:%SZ}"
    write_partition = partial(
        _write_files, folder=output_folder.uri(), date=timestamp, file_bytes=file_bytes
    )
    manifest = materialize(
        map_batches(rows, write_partition, "path string, pages long, bytes long")
    )
    output_folder.mark("_SUCCESS")
    return manifest


def _read_files(batches: Batches, most_payload_bytes: int) -> Iterator[Columns]:
    def to_columns(rows: list[dict]) -> Columns:
        return {name: [row[name] for row in rows] for name in rows[0]}

    buffered_rows, buffered_bytes = [], 0
    for uri in chain.from_iterable(batch["path"].to_pylist() for batch in batches):
        fs, path = _resolve_filesystem(uri)
        with io.BufferedReader(fs.open_input_file(path), _BUFFER_BYTES) as source:
            for record in read_records(source, most_payload_bytes):
                buffered_rows.append({"path": uri, **vars(record)})
                values = [
                    record.payload or b"",
                    *record.headers.values(),
                    *record.http_headers.values(),
                ]
                buffered_bytes += sum(len(value) + 128 for value in values)
                if buffered_bytes >= _BATCH_BYTES:
                    yield to_columns(buffered_rows)
                    buffered_rows, buffered_bytes = [], 0
    if buffered_rows:
        yield to_columns(buffered_rows)


def read_warc(
    spark: SparkSession, path: str, most_payload_bytes: int = 1 << 28
) -> DataFrame:
    """Read all records from the ``*.warc.gz`` files at ``path``, which may be a file, folder or glob pattern.

    Each row has the record's ``path``, ``offset`` and ``length`` in the file; ``record_type``, ``record_id``,
    ``url`` and ``page_id``; ``headers``, ``http_status`` and ``http_headers``; the ``payload`` with
    its ``payload_bytes`` and base32 SHA-1 ``payload_digest``; and ``error``. Payloads larger than
    ``most_payload_bytes`` are still measured and verified, but are returned as null.

    Corrupt records do not fail the job. Their ``error`` is set to ``bad_gzip``, ``truncated``, ``bad_header``,
    ``bad_length``, ``bad_payload_digest`` or ``bad_block_digest``, and reading resumes at the next record.
    """
    files = (
        spark.read.format("binaryFile")
        .options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
        .load(path)
    )
    read_partition = partial(_read_files, most_payload_bytes=most_payload_bytes)
    headers = col("headers")
    return map_batches(
        files.select("path"), read_partition, _RECORD_SCHEMA
    ).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "page_id": headers[PAGE_ID_HEADER.lower()].try_cast("long"),
        }
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill each revisit's payload columns from the referenced response, adding that page id as ``refers_to``.

    A revisit whose response is missing or corrupt gets nulls and the error ``unresolved_revisit``.
    """
    records = materialize(records)
    payload_cols = ["payload", "payload_bytes", "payload_digest"]
    responses = (
        records.filter(
            "record_type = 'response' AND error IS NULL AND record_id IS NOT NULL"
        )
        .select(
            col("record_id").alias("named"),
            col("page_id").alias("refers_to"),
            *payload_cols,
        )
        .dropDuplicates(["named"])
    )
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = (
        records.filter(is_revisit)
        .drop(*payload_cols)
        .withColumn("named", col("headers")["warc-refers-to"])
    )
    error = coalesce("error", when(isnull("payload_digest"), "unresolved_revisit"))
    resolved = (
        lookup_join(revisits, responses, "named")
        .withColumn("error", error)
        .drop("named")
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)
