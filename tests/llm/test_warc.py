"""Test WARC round trips and validation of deliberately corrupted files."""

import base64
import hashlib
import struct

import pytest
import zstandard

from mienframe.llm import queries, warc, warc_format
from mienframe.operators.sizing import create_local_dataframe
from tests.llm.plain import generate_text

PAGES_SCHEMA = "page_id bigint, url string, html string, payload string, key string"
WARC_HEADER = (
    b"WARC/1.0\r\nWARC-Type: resource\r\nWARC-Record-ID: <urn:x>\r\nWARC-Target-URI: http://a/\r\n"
    b"WARC-Date: 2026-03-01T00:00:00Z\r\nContent-Length: 5\r\n"
)
WARC_RECORD = WARC_HEADER + b"\r\nhello\r\n\r\n"


@pytest.mark.parametrize(
    ("old", "new", "fault"),
    [
        (b"WARC/1.0", b"HTTP/1.0", "unknown_version"),
        (b"WARC-Type:", b"WARC-Type", "malformed_header"),
        (b"WARC-Target-URI", b"Other", "missing_field:warc-target-uri"),
        (b"WARC-Target-URI", b"WARC-Record-ID", "repeated_field:warc-record-id"),
        (b"2026-03", b"2026-13", "malformed_date"),
        (b"Length: 5", b"Length: -5", "malformed_length"),
        (b"Length: 5", b"Length: 4", "wrong_length"),
        (b"Length: 5", b"Length: 60", "wrong_length"),
        (
            b"Length: 5",
            b"Length: 5\r\nWARC-Block-Digest: sha1:AAAA",
            "wrong_block_digest",
        ),
        (
            b"Length: 5",
            b"Length: 5\r\nWARC-Payload-Digest: sha256:00",
            "wrong_payload_digest",
        ),
    ],
)
def test_headers_and_lengths_are_validated(old, new, fault):
    assert warc_format.parse_record(WARC_RECORD)[2] == b"hello"
    with pytest.raises(warc_format.ArchiveError, match=fault):
        warc_format.parse_record(WARC_RECORD.replace(old, new))


def test_empty_input_round_trip_returns_no_records(spark, folder):
    assert warc.read_archives(
        warc.write_archives(create_local_dataframe(spark, [], PAGES_SCHEMA), folder)
    ).isEmpty()
