"""Tests that ARC to WARC conversion preserves payloads. All captures are synthetic."""

import base64
import gzip
import hashlib

import pytest

from fundflow.llm.archive_records import (
    ArcReader,
    encode_warc_record,
    iter_warc_records,
)
from fundflow.llm.archives import convert_archives, read_warc
from tests.tables import make_dataframe, collect_sorted_rows

RECORD_LIKE_PAYLOAD = (
    b"\nhttp://fake.example/ 192.0.2.9 20010101000000 text/html 3\nabc\r\n\r\n"
)


def http(payload, rank=None):
    return b"HTTP/1.0 200 OK\r\nX-Rank: %b\r\n\r\n%b" % (str(rank).encode(), payload)


def arc(version, *captures, pack=bytes):
    """Build the bytes of an ARC file from (URL, date, block) captures."""
    extra_fields = " 200 - - 0 test.arc" if version == 2 else ""
    version_block = (
        "filedesc://test.arc",
        "20000101000000",
        b"%d 0 Tests\nURL IP-address\n" % version,
    )
    records = (
        f"{url} 192.0.2.1 {date} text/html; q=1{extra_fields} {len(block)}\n".encode()
        + block
        + b"\n"
        for url, date, block in (version_block, *captures)
    )
    return b"".join(map(pack, records))


def listed(spark, tmp_path, *contents):
    paths = [tmp_path / f"{i}.arc" for i in range(len(contents))]
    for path, content in zip(paths, contents):
        path.write_bytes(content)
    rows = [(path, "other") for path in (*map(str, paths + paths), None)]
    return make_dataframe(spark, rows, "path string, revisits string")


def test_converts_both_arc_versions_and_deduplicates_payloads(spark, tmp_path):
    large_payload = "é".encode() * 1_500_000
    arc_v1 = arc(
        1,
        ("http://a.example/two words", "20030405060708", http(b"same")),
        ("http://a.example/tricky", "200304050607", http(RECORD_LIKE_PAYLOAD)),
        ("http://a.example/empty", "20030405060708", http(b"")),
        ("ftp://a.example/file", "20030405060708", b"same"),
    )
    arc_v2 = arc(
        2,
        ("http://b.example/earliest", "19990101000000", http(b"same")),
        ("http://b.example/empty", "20030405060708", http(b"")),
        ("http://b.example/long", "20030405060708", http(large_payload)),
        pack=gzip.compress,
    )
    manifest = convert_archives(
        listed(spark, tmp_path, arc_v1, arc_v2, b""), f"{tmp_path}/out"
    )
    assert collect_sorted_rows(manifest.drop("path", "source")) == [
        (0, 0, 0, "no version block"),
        (2, 1, 0, None),
        (2, 1, 1, None),
    ]
    records = read_warc(manifest).collect()
    records_by_id = {record.record_id: record for record in records}
    assert len(records_by_id) == 9
    actual = {}
    for record in (record for record in records if record.record_type != "warcinfo"):
        original = records_by_id[record.refers_to or record.record_id]
        digest = base64.b32encode(hashlib.sha1(original.payload).digest()).decode()
        assert record.payload_digest == f"sha1:{digest}"
        actual[record.url.partition("//")[2]] = (
            record.record_type,
            record.date,
            original.payload,
        )
    assert actual == {
        "a.example/two%20words": ("revisit", "2003-04-05T06:07:08Z", b"same"),
        "a.example/tricky": ("response", "2003-04-05T06:07:00Z", RECORD_LIKE_PAYLOAD),
        "a.example/empty": ("response", "2003-04-05T06:07:08Z", b""),
        "a.example/file": ("resource", "2003-04-05T06:07:08Z", b"same"),
        "b.example/earliest": ("response", "1999-01-01T00:00:00Z", b"same"),
        "b.example/empty": ("revisit", "2003-04-05T06:07:08Z", b""),
        "b.example/long": ("response", "2003-04-05T06:07:08Z", large_payload),
    }


def test_deduplication_respects_rank_header_and_min_revisit_bytes(spark, tmp_path):
    blocks = [http(b"large", rank) for rank in (None, 10, 9)] + [
        http(b"s", 1),
        http(b"s", 2),
    ]
    captures = [
        (f"http://a.example/{i}", "20010101", block) for i, block in enumerate(blocks)
    ]
    archives = listed(spark, tmp_path, arc(1, *captures))
    output_dir = f"{tmp_path}/out"
    manifest = convert_archives(
        archives, output_dir, rank_header="X-Rank", min_revisit_bytes=2
    )
    types = [
        record_type
        for _, record_type in collect_sorted_rows(
            read_warc(manifest), "url", "record_type"
        )
    ]
    assert types == [
        "warcinfo",
        "revisit",
        "revisit",
        "response",
        "response",
        "response",
    ]


CAPTURES = [
    (f"http://a.example/{n}", "20010101000000", http(b"page %d" % n)) for n in range(3)
]


@pytest.mark.parametrize(
    ("content", "n_read", "problem"),
    [
        (arc(1, *CAPTURES)[:-5], 3, "cut short"),
        (arc(2, *CAPTURES, pack=gzip.compress)[:-30], 3, "cut short"),
        (arc(1, *CAPTURES).replace(b"/1 192.0.2.1 2", b"/1 ?"), 3, "unreadable header"),
        (arc(3, *CAPTURES), 0, "no version block"),
    ],
    ids=["plain", "gzipped", "header", "version"],
)
def test_reports_corruption_and_reads_intact_records(
    tmp_path, content, n_read, problem
):
    (tmp_path / "a.arc").write_bytes(content)
    reader = ArcReader(str(tmp_path / "a.arc"))
    assert len(list(reader)) == n_read and reader.problem.startswith(problem)


def test_modified_block_fails_digest_check(tmp_path):
    record = gzip.decompress(
        encode_warc_record({"WARC-Record-ID": "<urn:test>"}, b"original", 1)
    )
    (tmp_path / "a.warc").write_bytes(record.replace(b"original", b"tampered"))
    with pytest.raises(ValueError, match="fails its digest"):
        list(iter_warc_records(str(tmp_path / "a.warc")))


def test_empty_input(spark, tmp_path):
    assert (
        read_warc(
            convert_archives(listed(spark, tmp_path), f"{tmp_path}/out")
        ).collect()
        == []
    )
