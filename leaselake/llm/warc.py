"""Write pages to WARC archives and read archives into DataFrames."""

import io
import uuid
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from itertools import chain
from typing import BinaryIO
from urllib.parse import quote, unquote

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    isnull,
    lit,
    octet_length,
    sha2,
    struct,
    substring_index,
    try_url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import DataType

from leaselake.llm.batches import CHUNK_BYTES, chunk_slices
from leaselake.llm.columns import text_or_empty
from leaselake.llm.warc_format import build_gzip_member, read_records
from leaselake.operators.keyed import null_safe_join
from leaselake.sources import folders
from leaselake.workspace import write_and_reload

_EPOCH = datetime(1970, 1, 1, tzinfo=UTC)
# WARC 1.1 profile for a revisit record whose payload is identical to that of an earlier record.
_IDENTICAL_PAYLOAD_PROFILE = (
    "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
)
_HTTP_HEADER_TEMPLATE = b"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
_URI_SAFE_CHARS = "%:/?#[]@!$&'()*+,;="
_RECORD_SCHEMA = (
    "archive string, offset long, length long, headers map<string, string>, "
    "http_headers map<string, string>, payload binary, error string"
)


def write_archives(
    pages: DataFrame,
    path: str,
    fetched_at: datetime = _EPOCH,
    min_revisit_bytes: int = 100,
    archive_bytes: int = 256 << 20,
) -> DataFrame:
    """Write one WARC record per (`page_id`, `url`, `html`) row to the new directory `path`.

    Returns the manifest, also stored under `path`, with each archive's `path`, `length` and
    `n_records`. An archive is renamed to its final name only when complete and is listed only if
    its task succeeded, so readers should use the manifest. The writer rolls over to a new archive
    once the current one reaches `archive_bytes`.

    Identical payloads of at least `min_revisit_bytes` are deduplicated: the smallest `page_id` is
    written as a response record and the others as revisit records. Rows tied on that id are all
    responses, and null ids sort last. A null `html` becomes an empty payload, and a null `url`
    becomes `about:blank`. Long pages are not truncated, other columns are ignored, and empty input
    writes no archives.
    """
    spark = pages.sparkSession
    if next(folders.list_entries(spark, path), None):
        raise FileExistsError(f"{path} already holds files")
    output_dir = folders.qualify_path(spark, path)
    output_uri = quote(output_dir, safe=":/@")
    warc_date = fetched_at.astimezone(UTC).strftime("%Y-%m-%dT%H:%M:%SZ")

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        chunks = (
            batch[row_slice]
            for batch in batches
            for row_slice in chunk_slices(batch["payload"])
        )
        members = (
            _build_archive_member(page, warc_date)
            for chunk in chunks
            for page in chunk.to_pylist()
        )
        for archive_index, first_member in enumerate(members):
            uri = f"{output_uri}/part-{TaskContext.get().partitionId():05}-{archive_index:05}.warc.gz"
            manifest_entry = _write_archive(
                uri, chain([first_member], members), archive_bytes
            )
            yield pa.RecordBatch.from_pylist([manifest_entry])

    records = _plan_records(pages, min_revisit_bytes)
    manifest = records.mapInArrow(
        write_partition, "path string, length long, n_records long"
    )
    return write_and_reload(manifest, f"{output_dir}/manifest.parquet")


def list_archives(
    spark: SparkSession, path: str, with_content: bool = False
) -> DataFrame:
    """Recursively list the `path` of every `*.warc.gz` file under a directory.

    Set `with_content` only for file systems that PyArrow can't open: Spark then loads each entire
    file into the `content` column, so it must fit in a task's memory.
    """
    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    return reader.load(path, "binaryFile").select("path", *["content"] * with_content)


def read_archives(archives: DataFrame, max_record_bytes: int = 1 << 30) -> DataFrame:
    """Read the archives listed in a manifest or by `list_archives`, returning one row per record.

    Each archive is streamed by one task. A row contains the record's location (`archive`, `offset`,
    `length`), `headers` and `http_headers` keyed by lowercase name, the `payload`, and the derived
    columns `record_type`, `record_id`, `url`, `page_id`, `refers_to` (the original page's id),
    `payload_digest` (without the algorithm prefix) and `payload_bytes`. A revisit record has no
    payload but reports the size and digest of the original.

    Framing and digests are validated. A record that is invalid or exceeds `max_record_bytes` yields
    a row with an `error` and no payload, and subsequent records are still read. Empty input returns
    an empty result.
    """
    schema = to_arrow_schema(DataType.fromDDL(_RECORD_SCHEMA))

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive in (row for batch in batches for row in batch.to_pylist()):
            with _open_archive(archive) as file:
                yield from _iter_record_batches(
                    archive["path"], file, max_record_bytes, schema
                )

    if "content" in archives.columns:
        archives = archives.select("path", "content")
    else:
        archives = archives.select("path").repartition(max(archives.count(), 1))
    headers = col("headers")
    content_length = col("http_headers")["content-length"].try_cast("long")
    is_revisit = headers["warc-type"] == "revisit"
    return archives.mapInArrow(read_partition, _RECORD_SCHEMA).withColumns(
        {
            "record_type": headers["warc-type"],
            "record_id": headers["warc-record-id"],
            "url": headers["warc-target-uri"],
            "page_id": try_url_decode(headers["page-id"]),
            "refers_to": try_url_decode(headers["refers-to-page-id"]),
            "payload_digest": substring_index(headers["warc-payload-digest"], ":", -1),
            "payload_bytes": when(is_revisit, content_length).otherwise(
                octet_length("payload")
            ),
        }
    )


def _plan_records(pages: DataFrame, min_revisit_bytes: int) -> DataFrame:
    """Return each page with its payload `digest` and, for revisit records, the `original` page.

    The aggregation runs on digests rather than payloads. A widely shared payload (say, on a third
    of the pages) is a hot key in the join back to the pages; adaptive query execution splits the
    skewed partition.
    """
    payload = text_or_empty("html").cast("binary")
    pages = pages.select(
        struct(isnull("page_id").alias("is_unnamed"), "page_id", "url").alias("page"),
        sha2(payload, 256).alias("digest"),
        octet_length(payload).alias("size"),
        payload.alias("payload"),
    )
    dedup_candidates = pages.where(col("size") >= min_revisit_bytes)
    originals = dedup_candidates.groupBy("digest").agg(
        F.min("page").alias("original"), count("*").alias("n")
    )
    joined = null_safe_join(pages, originals.where(col("n") > 1), ["digest"], "left")
    page, original = col("page"), col("original")
    is_revisit = original.page_id.isNotNull() & ~original.page_id.eqNullSafe(
        page.page_id
    )

    def normalize_page(page: Column) -> Column:
        url = coalesce(page.url.cast("string"), lit("about:blank"))
        return struct(page.page_id.cast("string").alias("id"), url.alias("url"))

    return joined.select(
        normalize_page(page).alias("page"),
        when(is_revisit, normalize_page(original)).alias("original"),
        when(is_revisit, lit(b"")).otherwise(col("payload")).alias("payload"),
        "digest",
        "size",
    )


def _build_record_identifiers(page: dict, digest: str) -> tuple[str, str, str | None]:
    """Return the record id (stable across task retries), target URI and URL-encoded page id."""
    record_id = uuid.uuid5(uuid.NAMESPACE_URL, f"{page['id']} {digest} {page['url']}")
    encoded_page_id = None if page["id"] is None else quote(page["id"], safe="")
    return (
        f"<{record_id.urn}>",
        quote(page["url"], safe=_URI_SAFE_CHARS),
        encoded_page_id,
    )


def _build_archive_member(row: dict, warc_date: str) -> bytes:
    record_id, uri, page_id = _build_record_identifiers(row["page"], row["digest"])
    headers = {
        "WARC-Type": "revisit" if row["original"] else "response",
        "WARC-Record-ID": record_id,
        "WARC-Date": warc_date,
        "WARC-Target-URI": uri,
        "WARC-Payload-Digest": f"sha256:{row['digest']}",
        "Page-ID": page_id,
        "Content-Type": "application/http; msgtype=response",
    }
    if row["original"]:
        record_id, uri, page_id = _build_record_identifiers(
            row["original"], row["digest"]
        )
        headers |= {
            "WARC-Profile": _IDENTICAL_PAYLOAD_PROFILE,
            "WARC-Refers-To": record_id,
            "WARC-Refers-To-Target-URI": uri,
            "WARC-Refers-To-Date": warc_date,
            "Refers-To-Page-ID": page_id,
        }
    return build_gzip_member(
        headers, _HTTP_HEADER_TEMPLATE % row["size"] + row["payload"]
    )


def _write_archive(uri: str, members: Iterable[bytes], archive_bytes: int) -> dict:
    file_system, path = FileSystem.from_uri(uri)
    parent_dir, _, file_name = path.rpartition("/")
    file_system.create_dir(parent_dir)
    temp_path = f"{parent_dir}/.{file_name}.{TaskContext.get().taskAttemptId()}"
    length = n_records = 0
    with file_system.open_output_stream(
        temp_path, compression=None, buffer_size=CHUNK_BYTES
    ) as file:
        for member in members:
            file.write(member)
            length, n_records = length + len(member), n_records + 1
            if length >= archive_bytes:
                break
    file_system.move(temp_path, path)
    return {"path": uri, "length": length, "n_records": n_records}


def _open_archive(archive: dict) -> BinaryIO:
    if "content" in archive:
        return io.BytesIO(archive["content"])
    file_system, path = FileSystem.from_uri(quote(unquote(archive["path"]), safe=":/@"))
    return file_system.open_input_file(path)


def _iter_record_batches(
    archive_path: str, file: BinaryIO, max_record_bytes: int, schema: pa.Schema
) -> Iterator[pa.RecordBatch]:
    rows, batch_bytes = [], 0
    for record in read_records(file, max_record_bytes):
        rows.append({"archive": archive_path, **vars(record)})
        batch_bytes += record.length + len(record.payload or b"")
        if batch_bytes >= CHUNK_BYTES:
            yield pa.RecordBatch.from_pylist(rows, schema)
            rows, batch_bytes = [], 0
    if rows:
        yield pa.RecordBatch.from_pylist(rows, schema)
