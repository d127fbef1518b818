"""Tests for reading and writing WARC archives. All pages and archive files are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from pathlib import Path

import pytest

from tests.llm.corpora import (
    as_if_large,
    assert_matches_reference_sql,
    sorted_tuples,
    with_conflicting_columns,
)
from tillcast.llm.queries import archived_pages
from tillcast.llm.warc import (
    read_captures,
    resolve_revisits,
    restore_pages,
    write_deduplicated,
)
from tillcast.llm.warc_files import format_record
from tillcast.sources.tables import create_small_df

ADVERSARIAL_TEXT = "é😀\r\n\r\nWARC/1.1\r\nContent-Length: 3\r\n\r\n\x00"


def pages(spark, rows):
    return create_small_df(
        spark, rows, "page_id long, url string, html string"
    ).coalesce(2)


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_gzip_members(archive_dir: str) -> list[bytes]:
    members = []
    for path in Path(archive_dir).glob("*.warc.gz"):
        remaining = path.read_bytes()
        while remaining:
            decompressor = zlib.decompressobj(31)
            members.append(decompressor.decompress(remaining))
            remaining = decompressor.unused_data
    return members


def test_query_matches_reference_sql(spark, data_dir):
    assert_matches_reference_sql(archived_pages, spark, data_dir)


def test_edge_case_pages_round_trip_with_deduplicated_payloads(spark, output):
    long_html = "<p>long</p>" * 300_000
    cases = [
        *[((n, f"http://a.example/{n}", ADVERSARIAL_TEXT), 49) for n in range(10, 49)],
        ((49, "http://a.example/49", ADVERSARIAL_TEXT), None),
        ((None, "http://a.example/", ADVERSARIAL_TEXT), 49),
        ((1, None, None), 2),
        ((2, "http://b.example/x y\r\nWARC-Type: revisit", ""), None),
        ((3, "http://c.example/", "twice"), None),
        ((3, "http://c.example/", "twice"), 3),
        ((3, "http://c.example/", long_html), None),
    ]
    pages_df = with_conflicting_columns(
        pages(spark, [row for row, _ in cases]), "payload", "sha1", "capture", "serial"
    )
    payloads = [
        (page_id, (html or "").encode(), refers_to)
        for (page_id, _, html), refers_to in cases
    ]
    with as_if_large(spark):
        manifest = write_deduplicated(pages_df, output, max_file_bytes=5000).collect()
        captures_df = read_captures(spark, output)
        resolved_df = resolve_revisits(captures_df)[
            "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to"
        ]
        assert sorted_tuples(resolved_df.collect()) == sorted_tuples(
            (
                page_id,
                len(payload),
                digest(payload),
                "revisit" if refers_to else "response",
                refers_to,
            )
            for page_id, payload, refers_to in payloads
        )
        restored = [
            (row.page_id, bytes(row.html))
            for row in restore_pages(captures_df).collect()
        ]
    assert sorted_tuples(restored) == sorted_tuples(row[:2] for row in payloads)
    assert len(manifest) > 3 and sum(row.n_records for row in manifest) == len(cases)

    records = read_gzip_members(output)
    assert (
        len(records) == len(cases) + len(manifest)
        and sum(ADVERSARIAL_TEXT.encode() in record for record in records) == 1
    )
    record_ids, referenced_ids = set(), set()
    for record in records:
        header, _, block = record.partition(b"\r\n\r\n")
        fields = dict(line.split(": ", 1) for line in header.decode().split("\r\n")[1:])
        assert (
            int(fields["Content-Length"]) + 4 == len(block)
            and fields["WARC-Record-ID"] not in record_ids
        )
        record_ids.add(fields["WARC-Record-ID"])
        referenced_ids.add(fields.get("WARC-Refers-To"))
    assert referenced_ids - record_ids == {None}


def test_random_pages_match_brute_force_on_hadoop_only_filesystem(spark, tmp_path):
    spark._jsc.hadoopConfiguration().set(
        "fs.viewfs.mounttable.archives.link./mounted", tmp_path.as_uri()
    )
    rng = random.Random(8)
    archive_dir = "viewfs://archives/mounted/crawl"
    bodies = [
        rng.randbytes(rng.randrange(3000)) + b"WARC/" * (n % 3) for n in range(150)
    ]
    rows = [
        (n, "http://a.example/", rng.choice(bodies) if n % 3 else bodies[0])
        for n in range(600)
    ]
    rows.append((600, "http://a.example/", b"WWARC\0" * 3_000_000))
    write_deduplicated(
        create_small_df(spark, rows, "page_id long, url string, html binary").coalesce(
            3
        ),
        archive_dir,
    )
    last_id_by_payload = {payload: page_id for page_id, _, payload in rows}
    resolved_df = resolve_revisits(read_captures(spark, archive_dir))[
        "page_id", "payload_bytes", "payload_digest", "refers_to"
    ]
    assert sorted(resolved_df.collect()) == [
        (
            page_id,
            len(payload),
            digest(payload),
            (
                None
                if last_id_by_payload[payload] == page_id
                else last_id_by_payload[payload]
            ),
        )
        for page_id, _, payload in rows
    ]
    assert [path.name for path in (tmp_path / "crawl").iterdir() if path.is_dir()] == [
        "manifest"
    ]


def test_small_payloads_skip_deduplication_and_failed_task_files_are_ignored(
    spark, output
):
    rows = [
        (n, "http://a.example/", html)
        for n, html in enumerate(["ab", "ab", "abc", "abc"])
    ]
    write_deduplicated(pages(spark, rows), output, min_payload_bytes=3)
    Path(output, "part-00000-lost-000.warc.gz").write_bytes(b"half")
    actual = sorted(read_captures(spark, output)["page_id", "record_type"].collect())
    assert actual == [(0, "response"), (1, "response"), (2, "revisit"), (3, "response")]
    with pytest.raises(Exception, match="already exists"):
        write_deduplicated(pages(spark, rows), output)


def test_resolves_revisits_in_third_party_archives_by_digest(spark, tmp_path):
    def make_record(record_type: str, payload: bytes) -> bytes:
        payload_digest = f"sha1:{digest(payload)}"
        fields = {
            "warc-type": record_type,
            "WARC-Payload-Digest": payload_digest,
            "Content-Type": "application/http",
        }
        return format_record(
            fields.items(),
            b"HTTP/1.0 200 OK\r\n\r\n"
            + (payload if record_type == "response" else b""),
        )

    (tmp_path / "first.warc").write_bytes(
        make_record("request", b"") + make_record("response", b"\xff\xfe")
    )
    (tmp_path / "next.warc.gz").write_bytes(
        gzip.compress(
            make_record("revisit", b"\xff\xfe") + make_record("revisit", b"gone")
        )
    )
    resolved_df = resolve_revisits(read_captures(spark, str(tmp_path)))[
        "record_type", "payload_bytes"
    ]
    assert sorted_tuples(resolved_df.collect()) == [
        ("response", 2),
        ("revisit", 2),
        ("revisit", None),
    ]
    (tmp_path / "third.warc").write_bytes(make_record("response", b"cut short")[:-7])
    with pytest.raises(Exception, match="third.warc has a record that is cut short"):
        read_captures(spark, str(tmp_path)).collect()


def test_empty_input(spark, output):
    assert write_deduplicated(pages(spark, []), output).collect() == []
    assert resolve_revisits(read_captures(spark, output)).collect() == []
