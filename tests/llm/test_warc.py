"""Tests for writing and reading WARC files. All pages and URLs are synthetic."""

import gzip
import random
import zlib
from datetime import UTC, datetime
from hashlib import sha1

import pytest
from pyspark.errors import PySparkException, PythonException

from tests.comparison import assert_rows_equal
from tests.llm.corpora import with_conflicting_columns
from tillbook.frames import create_small_df
from tillbook.llm.warc import (
    deduplicate_archives,
    read_archives,
    resolve_revisits,
    write_archives,
)

SCHEMA = "page_id long, url string, payload binary"


def round_trip_warc(spark, tmp_path, rows, **options):
    captures_df = with_conflicting_columns(create_small_df(spark, rows, SCHEMA))
    write_archives(captures_df, f"{tmp_path}/warc", **options)
    return resolve_revisits(read_archives(spark, f"{tmp_path}/warc"))


def iter_gzip_members(path):
    remaining = path.read_bytes()
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        yield decompressor.decompress(remaining)
        remaining = decompressor.unused_data


def test_deduplicates_large_payloads_keeping_max_page_id_as_response(
    spark, tmp_path, either_join
):
    large, small = "é".encode() * 500, b"s" * 999
    expected = [
        (1, large, "revisit", 9),
        (None, large, "revisit", 9),
        (9, large, "response", None),
        (4, large, "revisit", 9),
        (4, large, "revisit", 9),
        (2, small, "response", None),
        (3, small, "response", None),
        (5, large + b"!", "response", None),
        (6, b"", "response", None),
    ]
    rows = [
        (page_id, "https://example.org/", payload or None)
        for page_id, payload, *_ in expected
    ]
    columns = [
        "page_id",
        "payload",
        "record_type",
        "refers_to",
        "payload_bytes",
        "payload_digest",
    ]
    assert_rows_equal(
        round_trip_warc(spark, tmp_path, rows).select(columns),
        [(*row, len(row[1]), sha1(row[1]).hexdigest()) for row in expected],
    )


def test_revisit_references_response_and_omits_payload(spark, tmp_path):
    rows = [
        (1, "https://example.org/a", b"p" * 1000),
        (2, "https://example.org/b", b"p" * 1000),
    ]
    round_trip_warc(
        spark, tmp_path, rows, captured_at=datetime(2024, 5, 6, 7, 8, 9, tzinfo=UTC)
    )
    records_by_type = {}
    for record in (
        member
        for path in tmp_path.glob("warc/*.warc.gz")
        for member in iter_gzip_members(path)
    ):
        header, block = record.removesuffix(b"\r\n\r\n").split(b"\r\n\r\n", 1)
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        assert (version, int(fields["Content-Length"])) == ("WARC/1.1", len(block))
        records_by_type[fields["WARC-Type"]] = fields, block

    (revisit, block), (response, _) = (
        records_by_type["revisit"],
        records_by_type["response"],
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Refers-To-Target-URI"] == "https://example.org/b"
    assert revisit["WARC-Payload-Digest"] == response["WARC-Payload-Digest"]
    assert revisit["WARC-Date"] == "2024-05-06T07:08:09Z"
    assert b"ppp" not in block


def test_round_trip_preserves_warc_like_and_very_large_payloads(spark, tmp_path):
    rng = random.Random(1)
    fragments = [
        b"\r",
        b"\n",
        b"\r\n",
        b"\r\n\r\n",
        b"WARC/1.1",
        b"Content-Length: 3",
        b"\xff",
        b"\0",
    ]
    payloads = [
        b"".join(rng.choices(fragments, k=rng.choice([0, 1, 2, 5, 900])))
        for _ in range(1500)
    ]
    payloads.append(b"long" * 2**22)
    rows = [(page_id, None, payload) for page_id, payload in enumerate(payloads)]
    result_df = round_trip_warc(spark, tmp_path, rows, min_revisit_bytes=2)
    digests = [
        (page_id, sha1(payload).hexdigest()) for page_id, payload in enumerate(payloads)
    ]
    assert_rows_equal(result_df.selectExpr("page_id", "sha1(payload)"), digests)


def test_url_cannot_inject_headers(spark, tmp_path):
    rows = [
        (1, "https://example.org/a b\r\nPage-ID: 7", b""),
        (2, None, b""),
        (3, "", b""),
    ]
    assert_rows_equal(
        round_trip_warc(spark, tmp_path, rows).select("page_id", "url"),
        enumerate(
            [
                "https://example.org/a%20b%0D%0APage-ID:%207",
                "about:blank",
                "about:blank",
            ],
            1,
        ),
    )


def test_deduplicates_payloads_across_crawls(spark, tmp_path):
    for crawl, page_ids in (("old", [1, 2]), ("new", [3, 4])):
        round_trip_warc(
            spark,
            tmp_path / "crawls" / crawl,
            [(page_id, None, b"p" * 1000) for page_id in page_ids],
        )
    deduplicate_archives(spark, f"{tmp_path}/crawls", f"{tmp_path}/merged")
    records_df = resolve_revisits(read_archives(spark, f"{tmp_path}/merged"))
    expected = [
        (page_id, 4 if page_id < 4 else None, b"p" * 1000) for page_id in (1, 2, 3, 4)
    ]
    assert_rows_equal(records_df.select("page_id", "refers_to", "payload"), expected)


def test_empty_input_produces_no_records(spark, tmp_path):
    assert_rows_equal(round_trip_warc(spark, tmp_path, []), [])


def test_reads_third_party_records_but_dedup_rejects_orphan_revisit(spark, tmp_path):
    content = (
        b"WARC/1.0\r\nwarc-type: warcinfo\r\nContent-Length: 6\r\n\r\na: b\r\n\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type:\r\n revisit\r\nContent-Length: 0\r\n"
        b"WARC-Payload-Digest: sha1:" + b"A" * 32 + b"\r\n\r\n\r\n\r\n"
    )
    (tmp_path / "other.warc.gz").write_bytes(gzip.compress(content))
    records_df = resolve_revisits(read_archives(spark, str(tmp_path)))
    assert_rows_equal(
        records_df.select("record_type", "payload", "refers_to"),
        [("warcinfo", b"a: b\r\n", None), ("revisit", None, None)],
    )
    with pytest.raises(PySparkException, match="No response for the revisit"):
        deduplicate_archives(spark, str(tmp_path), f"{tmp_path}/merged")


def test_truncated_record_raises(spark, tmp_path):
    content = b"WARC/1.1\r\nWARC-Type: resource\r\nContent-Length: 99\r\n\r\ntoo short"
    (tmp_path / "cut.warc.gz").write_bytes(gzip.compress(content))
    with pytest.raises(PythonException, match="ends inside record"):
        read_archives(spark, str(tmp_path)).collect()
