"""Read and write deduplicated web archives (WARC 1.1), storing each payload once and repeats as revisit records.

Only headers are shuffled by payload digest. Records are serialized with built-in Spark functions and written through
Spark's commit protocol, so a failed task leaves no partial archive and any file system that Spark supports works. Each
record is a separate gzip member, so readers can seek to it.
"""

import base64
import gzip
import hashlib
import io
import itertools
import re
import string
from collections.abc import Iterator
from datetime import UTC, datetime
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from patronage.operators.joins import lookup_join
from patronage.sources import filesystem
from patronage.workspace import materialize

RESPONSE, REVISIT = "response", "revisit"
REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
PAGE_ID_FIELD = "WARC-Page-ID"
HTML_RESPONSE_HEADERS = (
    "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\n\r\n"
)
# Each archive is built and written by a single task, so it must fit in that task's memory.
MAX_ARCHIVE_BYTES = 32 * 1024**2

_RECORD_FIELDS = {
    "page_id": ("long", pa.int64()),
    "url": ("string", pa.string()),
    "date": ("string", pa.string()),
    "record_type": ("string", pa.string()),
    "record_id": ("string", pa.string()),
    "refers_to_id": ("string", pa.string()),
    "payload_digest": ("string", pa.string()),
    "digests": ("array<string>", pa.list_(pa.string())),
    "payload_bytes": ("long", pa.int64()),
    "http_head": ("binary", pa.binary()),
    "payload": ("binary", pa.binary()),
    "raw": ("binary", pa.binary()),
}
_RECORDS_PER_BATCH = 500
# Every record starts with this prefix, so splitting on it gives chunks no longer than a record, whatever the payload.
_RECORD_START = b"WARC/"


def pages_to_captures(
    pages: DataFrame, captured_at: datetime | None = None
) -> DataFrame:
    """Convert ``pages`` to captures for ``write_archives``, dated ``captured_at`` (default: now).

    Null html becomes an empty payload.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    payload = F.coalesce("html", F.lit("")).cast("binary").alias("payload")
    http_head = F.lit(HTML_RESPONSE_HEADERS.encode()).alias("http_head")
    return pages.select("page_id", "url", F.lit(date).alias("date"), http_head, payload)


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 0,
    max_bytes: int = MAX_ARCHIVE_BYTES,
) -> None:
    """Write one record with new headers per capture (page_id, url, date, http_head, payload) to a new directory.

    Identical payloads of at least ``min_revisit_bytes`` are deduplicated: the first capture ordered by page_id (nulls
    last), date and url becomes the response, and the rest become revisits. Rows that match on all of these are the same
    capture and produce the same record. A null url is written as ``about:blank``, and line breaks in a url are
    percent-encoded. An existing ``record_id`` is preserved. An archive exceeds ``max_bytes`` only if a single record
    does. Other columns are ignored, and empty input produces a directory with no records.
    """
    _write_records(_build_records(captures, min_revisit_bytes), path, max_bytes)


def read_archives(spark: SparkSession, path: str, payloads: bool = True) -> DataFrame:
    """Read all records from the plain or gzipped archives under ``path``.

    A ``.gz`` archive is streamed in chunks and can be any size. Any other file is loaded whole and must be under 2 GB.

    A response's ``payload_digest`` (SHA-1) and size are computed from the bytes read. ``digests`` lists all known
    digests of a payload as ``algorithm:BASE32``. Non-response records are also returned in full as ``raw``. A truncated
    archive or a SHA-1 mismatch fails the job. If ``payloads`` is false, ``payload`` and ``raw`` are null.
    """

    def parse_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        schema = pa.schema(
            {name: arrow_type for name, (_, arrow_type) in _RECORD_FIELDS.items()}
        )
        chunks = (
            chunk
            for batch in batches
            for chunk in zip(batch["path"].to_pylist(), batch["content"], strict=True)
        )
        for archive_path, archive_chunks in itertools.groupby(
            chunks, key=lambda chunk: chunk[0]
        ):
            stream = io.BufferedReader(
                _ReassembledStream(content.as_py() for _, content in archive_chunks),
                2**17,
            )
            if stream.peek(2)[:2] == b"\x1f\x8b":
                stream = io.BufferedReader(gzip.GzipFile(fileobj=stream), 2**17)
            for rows in itertools.batched(
                _parse_records(stream, archive_path, payloads), _RECORDS_PER_BATCH
            ):
                yield pa.RecordBatch.from_pylist(list(rows), schema)

    # Gzip files are not splittable, so all chunks of a file reach the same task, in order.
    is_gzip = F.col("_metadata.file_name").endswith(".gz")
    file_path = F.col("_metadata.file_path").alias("path")
    gzip_chunks = (
        spark.read.schema("content string")
        .text(path, lineSep=_RECORD_START.decode())
        .filter(is_gzip)
    )
    whole_files = spark.read.format("binaryFile").load(path).filter(~is_gzip)
    contents = whole_files.select(file_path, "content").union(
        gzip_chunks.select(file_path, F.col("content").cast("binary"))
    )
    return contents.mapInArrow(
        parse_archives,
        ", ".join(
            f"{name} {sql_type}" for name, (sql_type, _) in _RECORD_FIELDS.items()
        ),
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Join each revisit in ``records`` to its response, by record id and by payload digest.

    A revisit gets the response's page_id as ``refers_to``, along with its ``payload_digest``, ``payload_bytes`` and
    ``payload``. The response referenced by id is preferred unless the digests conflict; the fallback is the first
    response with the same digest. An unmatched revisit keeps its nulls and has ``resolved`` set to false. Other record
    types pass through.
    """
    records = materialize(records)
    is_revisit = F.col("record_type").eqNullSafe(REVISIT)
    revisits = records.filter(is_revisit).withColumn("digest", F.get("digests", 0))
    lookup_keys = (
        revisits.select(F.explode(F.array("digest", "refers_to_id")).alias("key"))
        .dropna()
        .distinct()
    )
    responses = records.filter(F.col("record_type") == RESPONSE)
    responses = responses.withColumn(
        "key", F.explode(F.array_append("digests", F.col("record_id")))
    )
    sort_key = F.struct(F.isnull("page_id"), "page_id", "date", "record_id")
    first_response = F.min_by(
        F.struct("page_id", "digests", "payload_digest", "payload_bytes", "payload"),
        sort_key,
    )
    originals = materialize(
        lookup_join(responses, lookup_keys, ["key"], "left_semi")
        .groupBy("key")
        .agg(first_response)
    )
    joined_by_id = lookup_join(
        revisits, originals.toDF("refers_to_id", "named"), ["refers_to_id"], "left"
    )
    joined = lookup_join(
        joined_by_id, originals.toDF("digest", "first"), ["digest"], "left"
    )

    algorithm_prefix = F.concat(F.substring_index("digest", ":", 1), F.lit(":"))
    comparable_digests = F.filter(
        "named.digests", lambda digest: digest.startswith(algorithm_prefix)
    )
    is_consistent = (F.array_size(comparable_digests) == 0) | F.array_contains(
        comparable_digests, F.col("digest")
    )
    response = F.when(is_consistent, F.col("named")).otherwise(F.col("first"))
    payload_columns = {
        name: F.coalesce(response[name], name)
        for name in ("payload_digest", "payload_bytes", "payload")
    }
    enriched_revisits = joined.withColumns(
        payload_columns
        | {"refers_to": response.page_id, "resolved": response.isNotNull()}
    )
    non_revisits = records.filter(~is_revisit).withColumns(
        {"refers_to": F.lit(None).cast("long"), "resolved": F.lit(True)}
    )
    return non_revisits.unionByName(enriched_revisits.drop("digest", "named", "first"))


def deduplicate_archives(
    spark: SparkSession,
    source: str,
    target: str,
    min_revisit_bytes: int = 0,
    max_bytes: int = MAX_ARCHIVE_BYTES,
) -> DataFrame:
    """Rewrite the archives in ``source`` to ``target`` with deduplicated payloads, and return the unresolved revisits.

    No record is dropped: unresolved revisits and other record types are copied unchanged. Record ids are preserved, so
    existing references remain valid.
    """
    records = resolve_revisits(read_archives(spark, source))
    is_capture = F.col("record_type").isin(RESPONSE, REVISIT) & F.col("resolved")
    rewritten = _build_records(records.filter(is_capture), min_revisit_bytes)
    _write_records(
        rewritten.union(records.filter(~is_capture).select("raw")), target, max_bytes
    )
    return records.filter(~F.col("resolved"))


def _build_records(captures: DataFrame, min_revisit_bytes: int) -> DataFrame:
    url = F.coalesce("url", F.lit("about:blank"))
    url = F.replace(
        F.replace(url, F.lit("\r"), F.lit("%0D")), F.lit("\n"), F.lit("%0A")
    )
    payload = F.coalesce("payload", F.lit(b""))
    record_id = (
        F.col("record_id")
        if "record_id" in captures.columns
        else F.lit(None).cast("string")
    )
    is_page_id_null = F.isnull("page_id").alias("unnamed")
    capture_key = F.struct(
        is_page_id_null, "page_id", "date", url.alias("url"), record_id.alias("id")
    )
    keyed_captures = captures.select(
        capture_key.alias("own"), "http_head", payload.alias("payload")
    )
    # A second hash guards against crafted SHA-1 collisions.
    keyed_captures = keyed_captures.withColumns(
        {"sha1": F.sha1("payload"), "check": F.xxhash64("payload")}
    )
    originals = (
        keyed_captures.filter(F.length("payload") >= min_revisit_bytes)
        .groupBy("sha1", "check")
        .agg(F.min("own").alias("original"), F.count("*").alias("captures"))
        .filter(F.col("captures") > 1)
    )
    return lookup_join(
        keyed_captures, originals, ["sha1", "check"], "left", "captures"
    ).select(_serialize_record().alias("raw"))


def _write_records(records: DataFrame, path: str, max_bytes: int) -> None:
    """Write serialized records as ``.warc.gz`` files using Spark's text writer.

    Each row holds a whole archive except its last byte, which the writer adds back as the line separator.
    """

    def pack_archives(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        members = (
            _gzip_record(record.as_py()) for batch in batches for record in batch["raw"]
        )
        archive = bytearray()
        for member in itertools.chain(members, [None]):
            if archive and (member is None or len(archive) + len(member) > max_bytes):
                yield pa.record_batch(
                    {"archive": pa.array([memoryview(archive)[:-1]], pa.binary())}
                )
                archive = bytearray()
            archive += member or b""

    archives = records.mapInArrow(pack_archives, "archive binary").select(
        F.col("archive").cast("string")
    )
    archives.write.option("maxRecordsPerFile", 1).text(path, lineSep="\0")
    for name in filesystem.names_in(records.sparkSession, path):
        if name.endswith(".txt"):
            filesystem.rename(
                records.sparkSession,
                f"{path}/{name}",
                f"{path}/{name.removesuffix('.txt')}.warc.gz",
            )


def _gzip_record(record: bytes) -> bytes:
    """Gzip a record, ensuring that the output ends in a zero byte.

    The last byte is the most significant byte of the uncompressed size. It can be nonzero for records of 16 MiB or
    more, in which case an empty gzip member is appended.
    """
    member = gzip.compress(record, compresslevel=1, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def _serialize_record() -> Column:
    capture = F.col("own")
    original = F.col("original")
    is_revisit = original.isNotNull() & ~original.eqNullSafe(capture)
    body = F.when(is_revisit, F.lit(b"")).otherwise(F.col("payload"))
    block = F.concat(F.coalesce("http_head", F.lit(b"")), body)
    content_type = F.when(F.isnull("http_head"), "application/octet-stream")
    fields = {
        "WARC-Type": F.when(is_revisit, REVISIT).otherwise(RESPONSE),
        "WARC-Record-ID": _record_id(capture),
        "WARC-Date": capture.date,
        "WARC-Target-URI": capture.url,
        PAGE_ID_FIELD: capture.page_id.cast("string"),
        "WARC-Payload-Digest": F.concat(F.lit("sha1:"), _hex_to_base32(F.col("sha1"))),
        "WARC-Profile": F.when(is_revisit, REVISIT_PROFILE),
        "WARC-Refers-To": F.when(is_revisit, _record_id(original)),
        "WARC-Refers-To-Target-URI": F.when(is_revisit, original.url),
        "WARC-Refers-To-Date": F.when(is_revisit, original.date),
        "Content-Type": content_type.otherwise("application/http; msgtype=response"),
        "Content-Length": F.length(block).cast("string"),
    }
    lines = [F.concat(F.lit(f"{name}: "), value) for name, value in fields.items()]
    header = F.concat_ws("\r\n", F.lit("WARC/1.1"), *lines)
    return F.concat(
        header.cast("binary"), F.lit(b"\r\n\r\n"), block, F.lit(b"\r\n\r\n")
    )


def _record_id(capture: Column) -> Column:
    """Return the capture's existing record id, or derive a name-based UUID.

    The UUID is deterministic, so a retried task writes the same id and a revisit can compute its response's id.
    """
    md5_hex = F.md5(
        F.concat_ws(
            "\n", capture.page_id.cast("string"), capture.date, capture.url, "sha1"
        )
    )
    derived_id = F.regexp_replace(
        md5_hex, "(.{8})(.{4}).(.{3}).(.{3})(.{12})", "<urn:uuid:$1-$2-3$3-8$4-$5>"
    )
    return F.coalesce(capture.id, derived_id)


def _hex_to_base32(sha1: Column) -> Column:
    """Convert 40 hex digits to RFC 4648 base32, 40 bits at a time."""
    groups = [
        F.lpad(F.conv(F.substring(sha1, start, 10), 16, 32), 8, "0")
        for start in range(1, 41, 10)
    ]
    digits = (string.digits + string.ascii_uppercase)[:32]
    return F.translate(F.concat(*groups), digits, string.ascii_uppercase + "234567")


class _ReassembledStream(io.RawIOBase):
    """Byte stream that reassembles an archive from ``chunks`` split on ``_RECORD_START``."""

    def __init__(self, chunks: Iterator[bytes]):
        self._pieces = chunks
        self._current = io.BytesIO(next(chunks))

    def readable(self) -> bool:
        return True

    def readinto(self, buffer: memoryview) -> int:
        while (
            not (bytes_read := self._current.readinto(buffer))
            and (chunk := next(self._pieces, None)) is not None
        ):
            self._current = io.BytesIO(_RECORD_START + chunk)
        return bytes_read


def _parse_records(
    stream: BinaryIO, archive_path: str, payloads: bool
) -> Iterator[dict]:
    for line in stream:
        if not line.strip():
            continue
        if not line.startswith(_RECORD_START):
            raise ValueError(
                f"{archive_path} has {line[:40]!r} where a record should begin"
            )
        header_lines = list(
            itertools.takewhile(lambda raw_line: raw_line.rstrip(b"\r\n"), stream)
        )
        fields = _parse_header_fields(header_lines)
        length = int(fields.get("content-length", -1))
        block = stream.read(max(length, 0))
        if len(block) != length:
            raise ValueError(f"{archive_path} ends inside a record")
        row = _record_to_row(fields, block, archive_path, payloads)
        if payloads and row["record_type"] != RESPONSE:
            row["raw"] = b"".join([line, *header_lines, b"\r\n", block, b"\r\n\r\n"])
        yield row


def _parse_header_fields(header_lines: list[bytes]) -> dict[str, str]:
    fields, name = {}, ""
    for line in (
        raw_line.rstrip(b"\r\n").decode(errors="replace") for raw_line in header_lines
    ):
        if line[0] in " \t" and name:
            fields[name] += " " + line.strip(" \t")
        else:
            name, _, value = line.partition(":")
            fields[name := name.lower()] = value.strip(" \t")
    return fields


def _record_to_row(
    fields: dict[str, str], block: bytes, archive_path: str, payloads: bool
) -> dict:
    is_http = fields.get("content-type", "").startswith("application/http")
    payload_offset = (
        block.find(b"\r\n\r\n") + 4 if is_http and b"\r\n\r\n" in block else 0
    )
    algorithm, digest = _parse_digest(fields.get("warc-payload-digest", ""))
    page_id = fields.get(PAGE_ID_FIELD.lower())
    row = {
        "page_id": int(page_id) if page_id else None,
        "url": fields.get("warc-target-uri"),
        "date": fields.get("warc-date"),
        "record_type": fields.get("warc-type", ""),
        "record_id": fields.get("warc-record-id"),
        "refers_to_id": fields.get("warc-refers-to"),
        "payload_digest": digest if digest and algorithm == "sha1" else None,
        "digests": [f"{algorithm}:{digest}"] if digest else [],
        "http_head": block[:payload_offset] or None,
    }
    if row["record_type"] == RESPONSE:
        payload = block[payload_offset:]
        actual_digests = {
            name: _encode_base32(hashlib.new(name, payload).digest())
            for name in ("sha1", "sha256")
        }
        if (
            algorithm == "sha1"
            and len(digest) == len(actual_digests["sha1"])
            and digest != actual_digests["sha1"]
        ):
            raise ValueError(
                f"The payload of {row['record_id']} in {archive_path} does not match its digest"
            )
        row["digests"] = sorted(
            {*row["digests"], *map(":".join, actual_digests.items())}
        )
        row |= {"payload_digest": actual_digests["sha1"], "payload_bytes": len(payload)}
        row["payload"] = payload if payloads else None
    return row


def _parse_digest(header_value: str) -> tuple[str, str]:
    """Parse a hex or base32 digest header into its algorithm (default: SHA-1) and base32 value."""
    algorithm, _, value = header_value.rpartition(":")
    algorithm = algorithm.lower().replace("-", "") or "sha1"
    is_hex = re.fullmatch("([0-9A-Fa-f]{2})+", value) and (algorithm, len(value)) != (
        "sha1",
        32,
    )
    return algorithm, (
        _encode_base32(bytes.fromhex(value)) if is_hex else value.upper().rstrip("=")
    )


def _encode_base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode().rstrip("=")
