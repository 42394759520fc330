"""Test WARC archives for lossless round trips and format compliance. All pages are synthetic."""

import base64
import gzip
import hashlib
import random
import zlib
from collections import Counter
from datetime import UTC, datetime

import pyarrow as pa
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.errors import PythonException
from pyspark.sql import functions as F

from fitloom.llm import warc
from tests.support import assert_matches_sql, collect_sorted_rows, read_table_rows

PAGES_SCHEMA = "page_id bigint, url string, html string"
LARGE, SMALL = "é" * 500, "x" * 999


def read_gzip_members(path) -> list[bytes]:
    remaining, members = path.read_bytes(), []
    while remaining:
        decompressor = zlib.decompressobj(wbits=31)
        members.append(decompressor.decompress(remaining))
        assert decompressor.eof
        remaining = decompressor.unused_data
    return members


def expected_record_summary(
    page_id: int, html: str | None, refers_to: int | None = None
) -> tuple:
    payload = (html or "").encode()
    return (
        page_id,
        len(payload),
        hashlib.sha1(payload).hexdigest(),
        "revisit" if refers_to else "response",
        refers_to,
    )


def test_large_duplicate_payloads_refer_to_highest_page_id(
    spark, tmp_path, many_partitions
):
    htmls = {
        1: LARGE,
        9: LARGE,
        5: LARGE,
        2: SMALL,
        3: SMALL,
        4: None,
        6: "",
        7: LARGE + "!",
    }
    pages = spark.createDataFrame(
        [(page_id, None, html) for page_id, html in htmls.items()], PAGES_SCHEMA
    )
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    expected = [
        expected_record_summary(page_id, html, 9 if page_id in (1, 5) else None)
        for page_id, html in sorted(htmls.items())
    ]
    for _ in range(2):
        assert (
            collect_sorted_rows(
                warc.archive_pages(spark, str(tmp_path), str(tmp_path / "out"))
            )
            == expected
        )
    assert_matches_sql(
        warc.archive_pages(spark, str(tmp_path)), warc.STORED_PAGES_SQL, str(tmp_path)
    )


def test_sample_pages(spark, sample):
    expected = sorted(
        expected_record_summary(page["page_id"], page["html"])
        for page in read_table_rows(sample, "pages")
    )
    assert collect_sorted_rows(warc.archive_pages(spark, sample)) == expected


def test_records_are_gzip_members_with_required_headers(spark, tmp_path):
    pages = spark.createDataFrame(
        [(1, "http://a.example/\r\nX: y", LARGE), (2, "http://b.example/", LARGE)],
        PAGES_SCHEMA,
    )
    warc.write_archives(
        warc.pages_to_captures(pages, datetime(2024, 3, 1, tzinfo=UTC)),
        str(tmp_path / "a"),
    )
    records = {}
    for member in (
        member
        for path in (tmp_path / "a").glob("*.warc.gz")
        for member in read_gzip_members(path)
    ):
        header, _, body = member.partition(b"\r\n\r\n")
        version, *lines = header.decode().split("\r\n")
        fields = dict(line.split(": ", 1) for line in lines)
        block = body.removesuffix(b"\r\n\r\n")
        assert (
            version == "WARC/1.1"
            and int(fields["Content-Length"]) == len(block) == len(body) - 4
        )
        assert fields["WARC-Block-Digest"] == f"sha1:{hashlib.sha1(block).hexdigest()}"
        records[fields["WARC-Type"]] = fields, block
    (response, response_block), (revisit, revisit_block) = (
        records["response"],
        records["revisit"],
    )
    assert (
        response_block == revisit_block + LARGE.encode()
        and response_block.startswith(b"HTTP/1.1 200 OK\r\n")
    )
    assert (
        revisit["WARC-Refers-To"]
        == response["WARC-Record-ID"]
        != revisit["WARC-Record-ID"]
    )
    assert revisit["WARC-Target-URI"] == "http://a.example/%20%20X:%20y"
    assert revisit["WARC-Refers-To-Target-URI"] == "http://b.example/"
    assert (
        revisit["WARC-Refers-To-Date"] == "2024-03-01T00:00:00Z"
        and revisit["WARC-Profile"] == warc.REVISIT_PROFILE
    )


@pytest.mark.parametrize("few_revisits", [True, False])
def test_edge_case_pages_round_trip(
    spark, tmp_path, many_partitions, monkeypatch, few_revisits
):
    if not few_revisits:
        monkeypatch.setattr(warc, "broadcast_if_small", lambda df: (df, False))
    rows = [(page_id, f"http://hot.example/{page_id}", LARGE) for page_id in range(300)]
    rows += [
        rows[0],
        rows[-1],
        (None, None, LARGE),
        (400, "", None),
        (401, "u", "\r\n\r\nWARC/1.1\r\n\x00😀"),
    ]
    rows += [(402, "u", "long " * 3_500_000)]
    pages = spark.createDataFrame(rows, PAGES_SCHEMA).withColumns(
        {"payload": F.lit("mine"), "digest": F.lit(1)}
    )
    warc.write_archives(
        warc.pages_to_captures(pages), str(tmp_path / "a"), max_records=50
    )
    records = warc.resolve_revisits(
        warc.read_archives(spark, str(tmp_path / "a"))
    ).collect()
    assert Counter((row.page_id, row.payload.decode()) for row in records) == Counter(
        (i, h or "") for i, _, h in rows
    )
    assert Counter(row.refers_to for row in records) == {299: 302, None: 4}
    assert len({row.record_id for row in records}) == len(rows)


def test_merging_crawls_deduplicates_shared_payloads(spark, tmp_path):
    for crawl, ids in (("may", (1, 2)), ("june", (3, 4))):
        pages = spark.createDataFrame(
            [(page_id, "u", LARGE) for page_id in ids], PAGES_SCHEMA
        )
        warc.write_archives(
            warc.pages_to_captures(pages.coalesce(1)), str(tmp_path / "in" / crawl)
        )
    (tmp_path / "in" / "foreign.warc").write_bytes(
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
        b"WARC/1.0\r\nWARC-Type: revisit\r\nWARC-Target-URI: lost\r\nContent-Length: 0\r\n\r\n\r\n\r\n"
    )
    unresolved = warc.deduplicate_archives(
        spark, str(tmp_path / "in"), str(tmp_path / "out")
    )
    assert [row.url for row in unresolved.collect()] == ["lost"]
    merged = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "out")))
    assert collect_sorted_rows(merged.select("page_id", "refers_to")) == [
        (1, 4),
        (2, 4),
        (3, 4),
        (4, None),
    ]
    other_records = [
        member
        for path in tmp_path.glob("out/other/*.warc.gz")
        for member in read_gzip_members(path)
    ]
    assert other_records == [
        b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Length: 2\r\n\r\nhi\r\n\r\n"
    ]


def test_random_pages_in_size_limited_archives_match_reference(spark, tmp_path):
    rng = random.Random(0)
    htmls = dict(
        enumerate(
            rng.choices(
                [rng.randbytes(rng.randint(490, 510)).hex() for _ in range(40)], k=200
            )
        )
    )
    pages = spark.createDataFrame(
        [(page_id, "u", html) for page_id, html in htmls.items()], PAGES_SCHEMA
    )
    warc.write_archives(
        warc.pages_to_captures(pages.coalesce(1)), str(tmp_path / "a"), max_bytes=20_000
    )
    sizes = [path.stat().st_size for path in tmp_path.glob("a/*.warc.gz")]
    assert len(sizes) > 5 and max(sizes) < 22_000
    last_id_by_html = {
        html: page_id for page_id, html in htmls.items() if len(html) >= 1000
    }
    records = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path / "a")))
    expected = [
        (
            i,
            html.encode(),
            None if last_id_by_html.get(html, i) == i else last_id_by_html[html],
        )
        for i, html in htmls.items()
    ]
    assert (
        collect_sorted_rows(records.select("page_id", "payload", "refers_to"))
        == expected
    )


def test_resolves_revisits_from_other_crawlers(spark, tmp_path):
    def build_record(
        record_type: str, url: str, extra_fields: str, block: bytes
    ) -> bytes:
        fields = f"WARC-Type: {record_type}\r\nWARC-Target-URI: {url}\r\nContent-Type: application/http\r\n{extra_fields}"
        return (
            f"WARC/1.0\r\n{fields}Content-Length: {len(block)}\r\n\r\n".encode()
            + block
            + b"\r\n\r\n"
        )

    own_payload = LARGE.encode()
    foreign_payload = b"<p>one\r\n\r\ntwo</p>"
    status = b"HTTP/1.0 200 OK\n\n"
    base32_digest = base64.b32encode(hashlib.sha1(own_payload).digest()).decode()
    warc.write_archives(
        warc.pages_to_captures(
            spark.createDataFrame([(1, "own", LARGE)], PAGES_SCHEMA)
        ),
        str(tmp_path / "own"),
    )
    (tmp_path / "foreign.warc").write_bytes(
        build_record(
            "revisit",
            "folded",
            f"WARC-Payload-Digest:\r\n\tsha1:{base32_digest}\r\n",
            status,
        )
        + build_record("response", "undigested", "", status + foreign_payload)
        + build_record(
            "revisit",
            "capitals",
            f"WARC-Payload-Digest: SHA1:{hashlib.sha1(foreign_payload).hexdigest().upper()}\r\n",
            b"",
        )
    )
    resolved = warc.resolve_revisits(warc.read_archives(spark, str(tmp_path))).select(
        "url", "payload"
    )
    assert dict(resolved.collect()) == {
        "own": own_payload,
        "folded": own_payload,
        "undigested": foreign_payload,
        "capitals": foreign_payload,
    }


def build_response_record(page_id: int, payload: bytes) -> bytes:
    header = f"WARC/1.1\r\nWARC-Type: response\r\nWARC-Page-ID: {page_id}\r\nContent-Length: {len(payload)}\r\n\r\n"
    return header.encode() + payload + b"\r\n\r\n"


def test_reads_binary_payloads_and_nested_archives_losslessly(
    spark, tmp_path, many_partitions
):
    rng = random.Random(1)
    parts = [
        b"WARC/",
        b"WARC",
        b"W",
        b"\r\n\r\n",
        b"\xef\xbb\xbf",
        b"\x1f\x8b",
        build_response_record(-1, b"x"),
        rng.randbytes(999),
    ]
    payloads = [b"".join(rng.choices(parts, k=rng.randrange(60))) for _ in range(400)]
    records = [
        build_response_record(page_id, payload)
        for page_id, payload in enumerate(payloads)
    ]
    (tmp_path / "members.warc.gz").write_bytes(
        b"".join(map(gzip.compress, [*records[:99], b"", *records[99:200]]))
    )
    (tmp_path / "whole.warc.gz").write_bytes(gzip.compress(b"".join(records[200:300])))
    (tmp_path / "plain.warc").write_bytes(b"".join(records[300:]))
    assert collect_sorted_rows(
        warc.read_archives(spark, str(tmp_path)).select("page_id", "payload")
    ) == list(enumerate(payloads))


def test_yields_bounded_batches_before_reading_entire_file():
    record_chunk = build_response_record(1, bytes(1 << 20)).removeprefix(b"WARC/")
    batches = (
        pa.record_batch({"path": ["large"], "piece": [chunk]})
        for chunk in [b"", *[record_chunk] * 100]
    )
    assert len(next(warc.record_batches(batches))) == 8 and sum(1 for _ in batches) > 90


def test_driver_renames_archives_only_when_tasks_cannot_access_storage(
    spark, tmp_path, monkeypatch
):
    captures = warc.pages_to_captures(
        spark.createDataFrame([(i, "u", SMALL) for i in range(6)], PAGES_SCHEMA)
    )
    rename_calls = []
    monkeypatch.setattr(
        warc,
        "rename",
        lambda *args, rename=warc.rename: rename_calls.append(rename(*args)),
    )
    warc.write_archives(captures, str(tmp_path / "a b"), max_records=1)
    assert len(list(tmp_path.glob("a b/*.warc.gz"))) == 6 and not rename_calls

    monkeypatch.setattr(warc, "quote", lambda name, safe: f"unknown-{name}")
    warc.write_archives(captures, str(tmp_path / "c"), max_records=1)
    assert len(list(tmp_path.glob("c/*.warc.gz"))) == len(rename_calls) == 6


def test_truncated_gzip_member_error_includes_filename(spark, tmp_path):
    members = [
        gzip.compress(build_response_record(page_id, random.Random(0).randbytes(500)))
        for page_id in range(2)
    ]
    (tmp_path / "cut.warc.gz").write_bytes(b"".join(members)[:-100])
    with pytest.raises((Py4JJavaError, PythonException), match="cut.warc.gz"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_truncated_archive_error_includes_filename(spark, tmp_path):
    (tmp_path / "cut.warc").write_bytes(
        b"WARC/1.1\r\nWARC-Type: response\r\nContent-Length: 50\r\n\r\nshort"
    )
    with pytest.raises(PythonException, match="cut.warc"):
        warc.read_archives(spark, str(tmp_path)).collect()


def test_empty_table(spark, tmp_path):
    spark.createDataFrame([], PAGES_SCHEMA).write.parquet(
        str(tmp_path / "pages.parquet")
    )
    assert warc.archive_pages(spark, str(tmp_path)).collect() == []
