"""Read and write ``.warc.zst`` web archives on the executors."""

from __future__ import annotations

import io
from collections.abc import Iterator
from datetime import UTC, datetime
from itertools import chain
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length, regexp_extract, sha2, unhex

from mienframe import storage
from mienframe.functions.expressions import ColumnOrName
from mienframe.llm import warc_format
from mienframe.llm.texts import or_empty
from mienframe.llm.warc_format import ArchiveError, FrameReader
from mienframe.operators.expanding import flat_map_rows
from mienframe.operators.joins import lookup_join
from mienframe.operators.sizing import task_count
from mienframe.session import ship_package
from mienframe.sources.task_files import open_file, write_file

RECORDS_SCHEMA = """path string, offset bigint, frame_bytes bigint, record_type string, record_id string,
    url string, fields map<string, string>, http_fields map<string, string>, payload binary,
    error string"""

_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URL_PUNCTUATION = "%:/?#[]@!$&'()*+,;="


def _format_record_id(page_id: int | None) -> str:
    return f"<urn:page:{'unknown' if page_id is None else page_id}>"


def parse_page_id(record_id: ColumnOrName) -> Column:
    """Extract the page id from a record id written by :func:`write_archives`, or return null."""
    return regexp_extract(record_id, "^<urn:page:(-?[0-9]+)>$", 1).try_cast("bigint")


def _format_page_record(page: dict, date: str) -> bytes:
    payload = page["payload"]
    fields = {
        "WARC-Type": "response",
        "WARC-Record-ID": _format_record_id(page["page_id"]),
        "WARC-Date": date,
        "WARC-Target-URI": quote(page["url"] or "about:blank", _URL_PUNCTUATION),
        "WARC-Payload-Digest": warc_format.digest(payload),
        "Content-Type": "application/http; msgtype=response",
    }
    http_header = _HTTP_HEADER_TEMPLATE % len(payload)
    if page["original"] in (None, page["page_id"]):
        return warc_format.format_record(fields, http_header + payload)
    revisit_fields = {
        "WARC-Type": "revisit",
        "WARC-Profile": _REVISIT_PROFILE,
        "WARC-Refers-To": _format_record_id(page["original"]),
    }
    return warc_format.format_record(fields | revisit_fields, http_header)


def write_archives(
    pages: DataFrame,
    output_dir: str,
    min_revisit_bytes: int = 0,
    captured_at: datetime | None = None,
    level: int = 3,
) -> DataFrame:
    """Write ``pages`` (page_id, url, html) to one archive per partition and return each ``path``.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the page with the
    smallest id is written as a response record, and the others as revisit records that contain
    only the HTTP header and a reference to that response's record id.

    Null HTML is treated as empty, a missing URL becomes ``about:blank``, and invalid URL
    characters are percent-encoded. Duplicate rows are each written. Empty input writes no files.
    """
    spark = pages.sparkSession
    ship_package(spark)
    qualified_dir = storage.qualify_path(spark, output_dir)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[i : i + 64] for batch in batches for i in range(0, len(batch), 64)
        )
        records = (
            _format_page_record(page, date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        if first_record := next(records, None):
            file_name = f"part-{TaskContext.get().partitionId():06}.warc.zst"
            frames = warc_format.compress(chain([first_record], records), level)
            yield pa.record_batch(
                {"path": [write_file(qualified_dir, file_name, frames)]}
            )

    payloads = pages.select(
        "page_id", "url", or_empty("html").cast("binary").alias("payload")
    )
    hashed = payloads.withColumn("key", unhex(sha2("payload", 256)))
    duplicates = (
        hashed.filter(length("payload") >= min_revisit_bytes)
        .groupBy("key")
        .agg(F.min("page_id").alias("original"), count("*").alias("n"))
        .filter("n > 1")
    )
    joined = lookup_join(
        hashed, duplicates, ["key"], "page_id", "left", counts="n"
    ).drop("key", "n")
    return storage.materialize(joined.mapInArrow(write_partition, "path string"))


def _read_archive_rows(path: str, max_record_bytes: int) -> Iterator[dict]:
    with io.BufferedReader(open_file(path), 1 << 20) as stream:
        reader = FrameReader(stream, max_record_bytes)
        try:
            for frame in reader:
                location = {
                    "path": path,
                    "offset": reader.offset,
                    "frame_bytes": len(frame),
                }
                yield location | _parse_record_row(reader, frame)
        except ArchiveError as error:
            yield {"path": path, "offset": reader.offset, "error": str(error)}


def _parse_record_row(reader: FrameReader, frame: bytes) -> dict:
    try:
        fields, http_fields, payload = warc_format.parse_record(
            reader.decompress(frame)
        )
    except ArchiveError as error:
        return {"error": str(error)}
    return {
        "record_type": fields["warc-type"],
        "record_id": fields["warc-record-id"],
        "url": fields.get("warc-target-uri"),
        "fields": fields,
        "http_fields": http_fields,
        "payload": payload,
    }


def read_archives(archives: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read each ``path`` (e.g. from ``sources.files.list_files``) into ``RECORDS_SCHEMA`` rows.

    Files are streamed, so memory use depends on the largest record rather than the file size.
    The version, required fields, date, length, frame checksum and digests are validated. An
    invalid record produces a row with ``error`` set, and reading continues. If the framing itself
    is corrupt, as in a truncated file, the rest of the file is reported as a single error row
    with null ``frame_bytes``.

    The payload is the HTTP body as stored, or the whole block for non-HTTP records. Null paths
    are ignored, duplicate paths are read once, and empty files produce no rows.
    """
    paths = archives.select("path").dropna().distinct()
    repartitioned = paths.repartition(
        min(paths.count() or 1, task_count(archives.sparkSession))
    )
    return flat_map_rows(
        repartitioned,
        lambda row: _read_archive_rows(row["path"], max_record_bytes),
        RECORDS_SCHEMA,
    )
