import base64
import gzip
import hashlib
import io
import os

import pytest

from leaselake.llm import queries
from leaselake.llm.warc_format import build_gzip_member, read_records
from tests.support import records


def read(content: bytes, limit: int = 1 << 30) -> list:
    return list(read_records(io.BytesIO(content), limit))


def test_reads_records_from_third_party_writers():
    digest = base64.b32encode(hashlib.sha1(b"body").digest())
    content = (
        b"WARC/1.0\r\nwarc-type: resource\r\nNote: folded\r\n line\r\nNote: again\r\n"
        b"WARC-Payload-Digest: sha1:"
        + digest
        + b"\r\ncontent-length: 4\r\n\r\nbody\r\n\r\n"
    )
    (record,) = read(gzip.compress(content))
    assert (record.payload, record.headers["note"]) == (b"body", "folded line, again")


def test_reads_record_spanning_multiple_chunks():
    payload = os.urandom(3 << 20)
    archive = build_gzip_member({}, payload) + build_gzip_member({}, b"next")
    assert [record.payload for record in read(archive)] == [payload, b"next"]
    oversized_record, next_record = read(archive, limit=1000)
    assert "over the limit" in oversized_record.error and next_record.payload == b"next"


# The corrupt records below are synthetic test data.
VALID_RECORD = build_gzip_member({"WARC-Type": "resource"}, b"fine content")
CORRUPT_RECORDS = {
    "block digest": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"fine", b"foul")
    ),
    "payload digest": build_gzip_member(
        {"WARC-Payload-Digest": "sha256:00"}, b"content"
    ),
    "Content-Length": gzip.compress(
        gzip.decompress(VALID_RECORD).replace(b"Length: 12", b"Length: 11")
    ),
    "version line": gzip.compress(b"plain text"),
    "gzip member": VALID_RECORD[:40] + b"\xff" * 9 + VALID_RECORD[49:],
    "broken gzip": VALID_RECORD[:-30],
}


@pytest.mark.parametrize("complaint", CORRUPT_RECORDS)
def test_reports_corrupt_record_and_continues_reading(complaint):
    before, corrupt, after = read(
        VALID_RECORD + CORRUPT_RECORDS[complaint] + VALID_RECORD
    )
    assert before.payload == after.payload == b"fine content"
    assert complaint in corrupt.error and corrupt.payload is None
    assert (corrupt.offset, corrupt.length) == (
        len(VALID_RECORD),
        len(CORRUPT_RECORDS[complaint]),
    )
