"""Read and write web archives (WARC 1.1) with payload deduplication.

Only headers are shuffled to find duplicates. One capture of each payload is written as a
``response`` record, and the others as ``revisit`` records that refer to it. Each record is a
separate gzip member, as archive tools expect.
"""

import gzip
import re
from base64 import b32decode, b32encode
from collections.abc import Iterable, Iterator
from datetime import UTC, datetime
from hashlib import sha1
from itertools import groupby
from operator import itemgetter
from urllib.parse import quote
from uuid import NAMESPACE_URL, uuid5

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    count,
    lit,
    make_valid_utf8,
    nullif,
    octet_length,
    raise_error,
    struct,
    when,
    xxhash64,
)

from tillbook.llm.common.binary_files import write_binary_files
from tillbook.llm.common.lookups import lookup_join, sparse_lookup_join
from tillbook.llm.common.tasks import (
    Columns,
    rows_to_column_batches,
    map_batches,
    split_batches,
)
from tillbook.sources.files import escape_glob
from tillbook.sources.scratch import materialize

_CRLF = b"\r\n"
_BLANK_LINE = 2 * _CRLF
_DEFAULT_URL = "about:blank"
# The WARC standard's profile URI for revisits with an identical payload.
_REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"

_RECORD_SCHEMA = """archive string, record_id string, record_type string, page_id long, url string,
    captured_at string, refers_to_record string, payload_digest string, payload_bytes long,
    payload binary"""


def mark_revisits(captures: DataFrame, min_bytes: int = 1000) -> DataFrame:
    """Flag duplicate payloads, adding ``digest`` and ``original`` to ``(page_id, url, payload)``.

    Among identical payloads of at least ``min_bytes``, the one with the largest ``page_id`` is the
    original. ``original`` holds its id and URL for duplicates, and is null for all other rows.
    """
    payload = coalesce(col("payload").cast("binary"), lit(b""))
    hashed_captures = captures.select(
        col("page_id").cast("long"),
        coalesce(nullif(make_valid_utf8("url"), lit("")), lit(_DEFAULT_URL)).alias(
            "url"
        ),
        payload.alias("payload"),
        F.sha1(payload).alias("digest"),
    )
    originals = (
        hashed_captures.filter(F.length("payload") >= min_bytes)
        .groupBy("digest")
        .agg(
            F.max(struct("page_id", "url")).alias("original"),
            count("*").alias("copies"),
        )
        .filter("copies > 1")
        .drop("copies")
    )
    row_bytes = octet_length("original.url") + 64
    joined = sparse_lookup_join(
        hashed_captures, originals, "digest", "left", row_bytes, salted=True
    )
    is_duplicate = ~col("page_id").eqNullSafe(col("original.page_id"))
    return joined.select(
        *hashed_captures.columns, when(is_duplicate, col("original")).alias("original")
    )


def _target_uri(url: str) -> str:
    """Percent-encode whitespace and control characters, which would break the header line."""
    return re.sub(r"[\x00-\x20\x7f]", lambda match: quote(match[0]), url)


def _record_id(page: dict, digest: str, date: str) -> str:
    """Build a deterministic id, so a revisit can reference a response written by another task."""
    name = f"{date} {digest} {page['page_id']} {page['url']}"
    return f"<{uuid5(NAMESPACE_URL, name).urn}>"


def _serialise_record(capture: dict, date: str, content_type: str) -> bytes:
    digest = capture["digest"]
    original = capture["original"]
    payload = capture["payload"]
    http_header = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {len(payload)}"
    block = http_header.encode() + _BLANK_LINE + (b"" if original else payload)
    fields = {
        "WARC-Type": "revisit" if original else "response",
        "WARC-Record-ID": _record_id(capture, digest, date),
        "WARC-Date": date,
        "WARC-Target-URI": _target_uri(capture["url"]),
        "WARC-Payload-Digest": f"sha1:{b32encode(bytes.fromhex(digest)).decode()}",
        "WARC-Block-Digest": f"sha1:{b32encode(sha1(block).digest()).decode()}",
        "Page-ID": capture["page_id"],
        "Content-Type": "application/http;msgtype=response",
        "Content-Length": len(block),
    }
    if original:
        fields |= {
            "WARC-Profile": _REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(original, digest, date),
            "WARC-Refers-To-Target-URI": _target_uri(original["url"]),
            "WARC-Refers-To-Date": date,
        }
    lines = [f"{name}: {value}" for name, value in fields.items() if value is not None]
    return (
        "\r\n".join(["WARC/1.1", *lines]).encode() + _BLANK_LINE + block + _BLANK_LINE
    )


def _gzip_member(record: bytes) -> bytes:
    """Compress a record as a gzip member, ensuring that the output ends in a zero byte.

    A member's last byte is the most significant byte of its uncompressed size. If that is nonzero,
    an empty member is appended.
    """
    member = gzip.compress(record, compresslevel=3, mtime=0)
    return member + gzip.compress(b"", mtime=0) if member[-1] else member


def write_archives(
    captures: DataFrame,
    path: str,
    min_revisit_bytes: int = 1000,
    captured_at: datetime | None = None,
    content_type: str = "text/html; charset=utf-8",
) -> None:
    """Write one record per ``(page_id, url, payload)`` row to ``.warc.gz`` files in a new directory.

    Payloads may be binary or text (stored as UTF-8); null is treated as empty. Headers are
    generated and dated ``captured_at``, which defaults to now. A missing URL is written as
    ``about:blank``. A null ``page_id`` ranks lowest when choosing the original. Duplicate rows are
    written as identical records.
    """
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )

    def serialise_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in split_batches(batches):
            yield [
                [
                    _gzip_member(_serialise_record(row, date, content_type))
                    for row in batch.to_pylist()
                ]
            ]

    marked_captures = mark_revisits(captures, min_revisit_bytes)
    write_binary_files(
        map_batches(marked_captures, serialise_batches, "chunk binary"),
        path,
        ".warc.gz",
    )


def _parse_header_fields(header: bytes) -> dict[str, str]:
    _, *lines = re.sub(r"\r\n[ \t]+", " ", header.decode(errors="replace")).split(
        "\r\n"
    )
    fields = (line.partition(":") for line in lines)
    return {name.lower(): value.strip(" \t") for name, _, value in fields}


def _split_records(
    archive: str, fragments: Iterator[bytes]
) -> Iterator[tuple[dict, bytes]]:
    """Yield each record's header fields and content block from a file split on blank lines.

    Blocks that contain blank lines are split too, and are reassembled here. If a block ends in
    CRLF, the split falls two bytes early, so its last fragment lacks the CRLF and the next header
    starts with one.
    """
    for fragment in fragments:
        if not (header := fragment.removeprefix(_CRLF)):
            continue
        if not header.startswith(b"WARC/"):
            raise ValueError(
                f"{archive} has {header[:40]!r} where a record should begin"
            )
        fields = _parse_header_fields(header)
        length = int(fields["content-length"])
        block = bytearray()
        while len(block) < length + len(_CRLF):
            if (fragment := next(fragments, None)) is None:
                raise ValueError(
                    f"{archive} ends inside record {fields.get('warc-record-id')}"
                )
            block += fragment
            block += _BLANK_LINE
        yield fields, bytes(block[:length])


def _parse_digest(fields: dict[str, str]) -> str | None:
    """Return the header's SHA-1 payload digest as hex, if any. Archives use base32 or hex."""
    algorithm, _, value = fields.get("warc-payload-digest", "").partition(":")
    if algorithm.lower() not in ("sha1", "sha-1"):
        return None
    return value.lower() if len(value) == 40 else b32decode(value, casefold=True).hex()


def _parse_record(
    archive: str, fields: dict[str, str], block: bytes, with_payload: bool
) -> tuple:
    if fields.get("warc-type") == "revisit":
        digest = _parse_digest(fields)
        size = None
        payload = None
    else:
        is_http = fields.get("content-type", "").startswith("application/http")
        payload = block.partition(_BLANK_LINE)[2] if is_http else block
        digest = sha1(payload).hexdigest()
        size = len(payload)
    return (
        archive,
        fields.get("warc-record-id"),
        fields.get("warc-type"),
        int(fields["page-id"]) if "page-id" in fields else None,
        fields.get("warc-target-uri"),
        fields.get("warc-date"),
        fields.get("warc-refers-to"),
        digest,
        size,
        payload if with_payload else None,
    )


def read_archives(
    spark: SparkSession, path: str, with_payloads: bool = True
) -> DataFrame:
    """Read the ``.warc.gz`` files under ``path`` as one row per record, failing on corrupt files.

    Each task streams through a file, holding one record in memory at a time. Digests of stored
    payloads are computed from their bytes. Revisits have a digest but no payload or size until
    :func:`resolve_revisits` is applied.
    """

    def parse_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple]:
        fragment_rows = (
            row
            for batch in split_batches(batches)
            for row in zip(*batch.to_pydict().values())
        )
        for archive, fragments in groupby(fragment_rows, itemgetter(0)):
            for fields, block in _split_records(archive, map(itemgetter(1), fragments)):
                yield _parse_record(archive, fields, block, with_payloads)

    reader = spark.read.options(pathGlobFilter="*.warc.gz", recursiveFileLookup=True)
    raw_text = reader.text(escape_glob(path), lineSep=_BLANK_LINE.decode())
    fragments = raw_text.select("_metadata.file_path", col("value").cast("binary"))
    return map_batches(
        fragments,
        lambda batches: rows_to_column_batches(parse_batches(batches)),
        _RECORD_SCHEMA,
    )


def resolve_revisits(records: DataFrame) -> DataFrame:
    """Fill in each revisit's payload and size from the response with the same digest.

    Adds ``refers_to``, the matching response's ``page_id`` (the largest if several match). It is
    null for other record types and for revisits with no matching response in ``records``.
    """
    records = materialize(records.drop("refers_to"))
    is_revisit = col("record_type").eqNullSafe("revisit")
    revisits = records.filter(is_revisit).select(
        "record_id", "payload_digest", struct("*").alias("record")
    )
    response = struct(col("page_id").alias("refers_to"), "payload_bytes", "payload")
    responses = (
        records.filter("record_type = 'response'")
        .join(
            revisits.select("payload_digest").distinct(), "payload_digest", "left_semi"
        )
        .groupBy("payload_digest")
        .agg(F.max(response).alias("response"))
    )
    row_bytes = coalesce(F.length("response.payload"), lit(0)) + 64
    filled_record = col("record")
    for name in ("payload_bytes", "payload"):
        filled_record = filled_record.withField(name, col(f"response.{name}"))
    resolved = (
        lookup_join(revisits, responses, "payload_digest", "left", row_bytes)
        .select(filled_record.alias("record"), "response.refers_to")
        .select("record.*", "refers_to")
    )
    return records.filter(~is_revisit).unionByName(resolved, allowMissingColumns=True)


def deduplicate_archives(
    spark: SparkSession,
    source_path: str,
    target_path: str,
    min_revisit_bytes: int = 1000,
) -> None:
    """Rewrite response and revisit records, deduplicating payloads across archives.

    URLs and payloads are preserved, headers are regenerated, and other record types are dropped.
    A missing page id is replaced with a hash of the record id. A revisit with no matching response
    raises an error.
    """
    records = read_archives(spark, source_path).filter(
        "record_type IN ('response', 'revisit')"
    )
    unresolved_error = raise_error(
        concat_ws(" ", lit("No response for the revisit"), "record_id")
    )
    captures = resolve_revisits(records).select(
        coalesce("page_id", xxhash64("record_id")).alias("page_id"),
        "url",
        coalesce("payload", unresolved_error).alias("payload"),
    )
    write_archives(captures, target_path, min_revisit_bytes)
