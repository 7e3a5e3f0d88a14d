"""Tests for converting ARC to WARC and reading it back, using synthetic archives, some deliberately corrupted."""

import gzip
import io
from hashlib import sha1

import pytest
from pyspark.sql import functions as F

from productlake.llm.arc import ArcReader
from productlake.llm.warc import (
    convert_arc,
    read_warc,
    require_undamaged,
    resolve_revisits,
)
from tests.support.compare import assert_rows_equal

HTTP_HEADER = b"HTTP/1.0 200 OK\r\nContent-Type: text/html\r\n\r\n"
LARGE_BODY = "é".encode() * 1_500_000
FAKE_RECORD_BODY = b"\nhttp://decoy.test/ 192.0.2.9 19990101000000 text/html 3\nabc\r\n\r\nWARC/1.1\r\n\xff\x00"


def entry(version, url, block, date="19961104142103", content_type="text/html"):
    v2_fields = " 200 c0ffee - 0 old.arc" if version == 2 else ""
    return (
        f"{url} 192.0.2.1 {date} {content_type}{v2_fields} {len(block)}\n".encode()
        + block
        + b"\n"
    )


def archive(version, *captures):
    header = entry(
        version,
        "filedesc://old.arc",
        f"{version} 0 Test\nURL IP-address ...\n".encode(),
    )
    return [header, *(entry(version, *capture) for capture in captures)]


def test_parses_record_headers_by_arc_file_version():
    concatenated = archive(
        1,
        ("http://a.test/a b", FAKE_RECORD_BODY, "199611041421", "text/html; charset=x"),
    )
    concatenated += archive(2, ("dns:a.test", b""))
    _, first, _, second = ArcReader(io.BytesIO(b"".join(concatenated)))
    assert (first.fields["url"], first.date, first.block) == (
        b"http://a.test/a b",
        "1996-11-04T14:21:00Z",
        FAKE_RECORD_BODY,
    )
    assert (first.fields["content_type"], second.fields["content_type"]) == (
        b"text/html; charset=x",
        b"text/html",
    )
    assert (second.fields["status"], second.fields["checksum"], second.block) == (
        b"200",
        b"c0ffee",
        b"",
    )


@pytest.mark.parametrize("version", [1, 2])
def test_long_fields_are_not_truncated(version):
    url = f"http://a.test/{'u' * 70_000}"
    content_type = f"text/{'t' * 300}"
    reader = ArcReader(
        io.BytesIO(
            b"".join(archive(version, (url, b"body", "19961104142103", content_type)))
        )
    )
    _, record = reader
    assert (record.fields["url"].decode(), record.fields["content_type"].decode()) == (
        url,
        content_type,
    )
    assert reader.skipped_bytes == 0


def test_uses_one_partition_per_file(spark, tmp_path):
    for n in range(9):
        (tmp_path / f"{n}.arc").write_bytes(
            b"".join(archive(1, ("http://a.test/", HTTP_HEADER + b"same" * 500)))
        )
    assert (
        len(convert_arc(spark, str(tmp_path), str(tmp_path / "new")).inputFiles()) == 9
    )
    partition_counts = (
        read_warc(spark, str(tmp_path / "new")).groupBy(F.spark_partition_id()).count()
    )
    assert_rows_equal(partition_counts, [(n, 2) for n in range(9)])


def test_round_trip_preserves_captures_and_deduplicates_large_payloads(spark, tmp_path):
    source_dir = tmp_path / "old archives"
    (source_dir / "deeper").mkdir(parents=True)
    small_capture = ("http://a.test/small", HTTP_HEADER + FAKE_RECORD_BODY)
    v1_archive = archive(
        1,
        ("http://a.test/late", HTTP_HEADER + LARGE_BODY, "20010101000000"),
        small_capture,
        small_capture,
    )
    v2_archive = archive(
        2,
        ("http://a.test/early é", HTTP_HEADER + LARGE_BODY),
        ("ftp://a.test/x", b"", "19969999000000"),
    )
    (source_dir / "a.arc.gz").write_bytes(b"".join(map(gzip.compress, v1_archive)))
    (source_dir / "deeper/a.arc").write_bytes(b"".join(v2_archive))
    report = convert_arc(spark, str(source_dir), str(tmp_path / "new"))
    assert_rows_equal(
        report.drop("arc_file", "warc_file"), [(4, 1, 0, 0, None), (3, 0, 0, 0, None)]
    )
    records = read_warc(spark, str(tmp_path / "new")).collect()
    assert (
        all(record.is_intact for record in records)
        and len({record.record_id for record in records}) == 7
    )
    actual = sorted(
        (r.url, r.record_type, r.date[:10], r.payload, r.payload_digest)
        for r in records
        if r.url
    )
    assert actual == [
        ("ftp://a.test/x", "resource", "1970-01-01", b"", sha1(b"").hexdigest()),
        (
            "http://a.test/early%20%C3%A9",
            "response",
            "1996-11-04",
            LARGE_BODY,
            sha1(LARGE_BODY).hexdigest(),
        ),
        (
            "http://a.test/late",
            "revisit",
            "2001-01-01",
            b"",
            sha1(LARGE_BODY).hexdigest(),
        ),
        *2
        * [
            (
                "http://a.test/small",
                "response",
                "1996-11-04",
                FAKE_RECORD_BODY,
                sha1(FAKE_RECORD_BODY).hexdigest(),
            )
        ],
    ]
    assert [r.refers_to for r in records if r.refers_to] == [
        r.record_id for r in records if r.payload == LARGE_BODY
    ]
    resolved = resolve_revisits(
        read_warc(spark, str(tmp_path / "new")), F.expr("left(date, 4)")
    )
    assert_rows_equal(
        resolved.dropna(),
        [("2001", len(LARGE_BODY), sha1(LARGE_BODY).hexdigest(), "revisit", "1996")],
    )
    convert_arc(spark, str(source_dir), str(tmp_path / "again"))
    assert (tmp_path / "again/a.warc.gz").read_bytes() == (
        tmp_path / "new/a.warc.gz"
    ).read_bytes()
    with pytest.raises(FileExistsError):
        convert_arc(spark, str(source_dir), str(tmp_path / "new"))


def test_reports_corruption_and_converts_readable_records(spark, tmp_path):
    header, first, second = archive(
        1,
        ("http://a.test/1", HTTP_HEADER + b"one"),
        ("http://a.test/2", HTTP_HEADER + b"two"),
    )
    (tmp_path / "old").mkdir()
    (tmp_path / "old/cut.arc").write_bytes(header + b"rubbish\n" + first + second[:-2])
    (tmp_path / "old/torn.arc.gz").write_bytes(
        gzip.compress(header + first) + gzip.compress(second)[:12]
    )
    report = convert_arc(
        spark, str(tmp_path / "old"), str(tmp_path / "new"), revisit_min_bytes=None
    )
    assert_rows_equal(
        report.selectExpr("records", "truncated", "skipped_bytes", "isnull(error)"),
        [(3, 1, 8, True), (2, 0, 0, False)],
    )
    with pytest.raises(ValueError, match="damaged"):
        require_undamaged(report)
    payloads = (
        read_warc(spark, str(tmp_path / "new"))
        .filter("record_type = 'response'")
        .select("payload")
    )
    assert_rows_equal(payloads, [(b"one",), (b"one",), (b"tw",)])


def test_empty_directory_produces_empty_output(spark, tmp_path):
    (tmp_path / "old").mkdir()
    assert convert_arc(spark, str(tmp_path / "old"), str(tmp_path / "new")).isEmpty()
    assert read_warc(spark, str(tmp_path / "new")).isEmpty()
