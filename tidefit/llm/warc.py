"""Write web pages as WARC archives and read archives that may be corrupt.

I/O goes through Spark's own writer and reader, so any storage Spark supports works and task retries
leave no duplicate files. Spark can only load a binary file in full, so files too large for that are
opened directly by the task and read in chunks.
"""

from __future__ import annotations

import logging
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote, urlsplit

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tidefit.llm.batches import map_column, map_rows
from tidefit.llm.joins import broadcast_if_small
from tidefit.llm.salvage import MAX_MEMBER_BYTES, Entry, FileBytes, salvage
from tidefit.sources.local import log_preview
from tidefit.sources.storage import Location, Materializer, scratch_tables
from tidefit.sources.versions import new_version, publish

MIN_REVISIT_BYTES = 100
RECORDS_PER_FILE = 5_000
WHOLE_FILE_BYTES = 2**27

# The standard WARC profile for a revisit record whose payload is identical to an earlier record's.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_ENTRY_SCHEMA = "file string, offset bigint, length bigint, problem string, fields map<string, string>, payload binary"
# Maps Hadoop URI schemes to their Arrow equivalents, for the file systems both support.
_ARROW_SCHEMES = {
    "file": "file",
    "hdfs": "hdfs",
    "s3": "s3",
    "s3a": "s3",
    "gs": "gs",
    "abfs": "abfs",
    "abfss": "abfss",
}

log = logging.getLogger(__name__)


def write_archives(
    pages_df: DataFrame,
    output: Location,
    captured_at: datetime | None = None,
    min_revisit_bytes: int = MIN_REVISIT_BYTES,
    records_per_file: int = RECORDS_PER_FILE,
) -> Location:
    """Publish a WARC record for each ``(page_id, url, html)`` row and return the directory of ``.warc.gz`` files.

    The payload is the UTF-8 HTML, and the ID is stored in the ``Page-ID`` header. Identical payloads of at least
    ``min_revisit_bytes`` are deduplicated: the page with the lowest ID is a response and the rest are revisits of it.

    Null HTML is treated as empty, a null URL becomes ``about:blank``, and a null ID sorts last and omits the header.
    Ties on ID are broken by URL. Duplicate rows produce duplicate records. Other columns are ignored,
    and empty input produces no records.
    """
    warc_date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    with scratch_tables(output.spark) as materialize, new_version(output) as version:
        records_df = _build_records(
            _with_originals(
                _with_record_identifiers(pages_df), min_revisit_bytes, materialize
            ),
            warc_date,
        )
        members_df = map_column(
            records_df, "record", _gzip_for_text_writer, "member binary"
        )
        writer = members_df.select(F.col("member").cast("string")).write.option(
            "maxRecordsPerFile", records_per_file
        )
        writer.text(version.folder.path, compression="none", lineSep="\0")
        for name in version.folder.names():
            if name.endswith(".txt"):
                (version.folder / name).move_to(
                    version.folder / f"{name.removesuffix('.txt')}.warc.gz"
                )
    return version.folder


def read_archives(
    spark: SparkSession,
    path: str,
    max_member_bytes: int = MAX_MEMBER_BYTES,
    whole_file_bytes: int = WHOLE_FILE_BYTES,
) -> DataFrame:
    """Return ``(file, offset, length, problem, fields, payload)`` for each WARC record and each corrupt byte range.

    Valid records have a null ``problem`` and lowercase names in ``fields``; for HTTP messages, ``payload`` is the
    body. Corrupt ranges report the first failed check and the skipped bytes. Corruption never raises an error,
    and an empty file or directory produces no rows.

    Files larger than ``whole_file_bytes`` produce the same rows but are read in chunks through Arrow's file
    systems, using the credentials in the executors' environment. On storage that Arrow doesn't support, every
    file is loaded in full and must be under 2 GB.
    """

    def parse_files(files: Iterator[tuple]) -> Iterator[tuple]:
        for uri, content in files:
            is_large = content is None
            entries = (
                _salvage_in_chunks(uri, max_member_bytes)
                if is_large
                else salvage(content, max_member_bytes)
            )
            yield from ((uri, *entry) for entry in entries)

    files_df = (
        spark.read.format("binaryFile").option("recursiveFileLookup", True).load(path)
    )
    if urlsplit(path).scheme in ("", *_ARROW_SCHEMES):
        large_df = files_df.filter(F.col("length") > whole_file_bytes).drop("content")
        files_df = files_df.filter(F.col("length") <= whole_file_bytes).unionByName(
            large_df, allowMissingColumns=True
        )
    return map_rows(
        files_df.select("path", "content"), "content", parse_files, _ENTRY_SCHEMA
    )


def salvage_archives(path: str, output: Location) -> DataFrame:
    """Publish ``read_archives`` rows partitioned by ``status`` (recovered or quarantined); return the recovered rows."""
    status = F.when(F.isnull("problem"), "recovered").otherwise("quarantined")
    published_df = publish(
        read_archives(output.spark, path).withColumn("status", status),
        output,
        partition_by=["status"],
    )
    quarantined_df = published_df.filter("status = 'quarantined'").select(
        "file", "offset", "length", "problem"
    )
    log_preview(
        log, "The longest quarantined gaps", quarantined_df.orderBy(F.desc("length"))
    )
    return published_df.filter("status = 'recovered'").drop("status", "problem")


def _salvage_in_chunks(uri: str, max_member_bytes: int) -> Iterator[Entry]:
    scheme, _, rest = uri.partition(":")
    fs, path = FileSystem.from_uri(
        f"{_ARROW_SCHEMES.get(scheme, scheme)}:{quote(rest, safe='/:@')}"
    )
    with fs.open_input_file(path) as file:
        yield from salvage(FileBytes(file, file.size()), max_member_bytes)


def _with_record_identifiers(pages_df: DataFrame) -> DataFrame:
    """Return each page's payload, its digest, a header-safe URI, and a UUID derived from the digest, URI and ID."""
    uri = F.coalesce("url", F.lit("about:blank"))
    for char in "\r\n\t ":
        uri = F.replace(uri, F.lit(char), F.lit(f"%{ord(char):02X}"))
    record_hash = F.sha2(F.concat_ws(" ", "digest", "uri", "page_id"), 256)
    record_id = F.regexp_replace(
        record_hash, "(.{8})(.{4})(.{3})(.{3})(.{12}).+", "<urn:uuid:$1-$2-8$3-8$4-$5>"
    )
    return (
        pages_df.select(
            "page_id", uri.alias("uri"), F.coalesce("html", F.lit("")).alias("payload")
        )
        .withColumn("digest", F.sha2("payload", 256))
        .withColumn("record_id", record_id)
    )


def _with_originals(
    pages_df: DataFrame, min_bytes: int, materialize: Materializer
) -> DataFrame:
    """Add the ``original`` record that a page revisits, if any. Only duplicated digests are joined back."""
    first_page = F.min(
        F.struct(F.isnull("page_id").alias("no_id"), "page_id", "uri", "record_id")
    )
    duplicates_df = (
        pages_df.filter(F.octet_length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(first_page.alias("first"), F.count("*").alias("copies"))
        .filter("copies > 1")
    )
    joined_df = pages_df.join(
        broadcast_if_small(materialize(duplicates_df)), "digest", "left"
    )
    return joined_df.withColumn(
        "original",
        F.when(F.col("first.record_id") != F.col("record_id"), F.col("first")),
    )


def _build_records(pages_df: DataFrame, warc_date: str) -> DataFrame:
    is_revisit = F.isnotnull("original")
    http_fields = {
        "Content-Type": "text/html; charset=utf-8",
        "Content-Length": F.octet_length("payload"),
    }
    block = F.concat(
        _build_header("HTTP/1.1 200 OK", http_fields),
        F.when(is_revisit, "").otherwise(F.col("payload")),
    )
    warc_fields = {
        "WARC-Type": F.when(is_revisit, "revisit").otherwise("response"),
        "WARC-Record-ID": F.col("record_id"),
        "WARC-Date": warc_date,
        "WARC-Target-URI": F.col("uri"),
        "WARC-Profile": F.when(is_revisit, _REVISIT_PROFILE),
        "WARC-Refers-To": F.col("original.record_id"),
        "WARC-Refers-To-Target-URI": F.col("original.uri"),
        "WARC-Refers-To-Date": F.when(is_revisit, warc_date),
        "WARC-Payload-Digest": F.concat(F.lit("sha256:"), "digest"),
        "WARC-Block-Digest": F.concat(F.lit("sha256:"), F.sha2("block", 256)),
        "Page-ID": F.col("page_id"),
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": F.octet_length("block"),
    }
    record = F.concat(
        _build_header("WARC/1.1", warc_fields), "block", F.lit("\r\n\r\n")
    )
    return pages_df.withColumn("block", block).select(
        record.cast("binary").alias("record")
    )


def _build_header(first_line: str, fields: dict[str, Column | str]) -> Column:
    """Build a header, including its terminating blank line. Null fields are omitted."""
    lines = (
        F.concat(F.lit(f"{name}: "), F.lit(value).cast("string"))
        for name, value in fields.items()
    )
    return F.concat_ws("\r\n", F.lit(first_line), *lines, F.lit("\r\n"))


def _gzip_for_text_writer(records: pa.Array) -> list[list[bytes]]:
    """Gzip each record and strip the trailing zero byte, which the text writer restores as the line separator.

    A gzip member ends with the high byte of its uncompressed size. When that is nonzero (from 16 MB),
    an empty member is appended.
    """
    members = (zlib.compress(record.as_buffer(), wbits=31) for record in records)
    return [
        [
            (member + zlib.compress(b"", wbits=31) if member[-1] else member)[:-1]
            for member in members
        ]
    ]
