"""Convert legacy ARC archives to WARC 1.1 with payload deduplication, and read WARC files.

Payloads are never shuffled. The first pass computes each capture's digest, Spark identifies the duplicate
captures, and the second pass streams each ARC file into its WARC file.
"""

import uuid
from base64 import b32decode, b32encode
from collections import Counter
from collections.abc import Iterable, Iterator
from hashlib import sha1
from posixpath import basename
from string import punctuation
from typing import BinaryIO
from urllib.parse import quote

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from productlake.llm.arc import HTTP_HEADER_PATTERN, ArcReader, ArcRecord, read_up_to
from productlake.llm.archive_files import list_files, reading, writing
from productlake.llm.workspace import Workspace
from productlake.operators.keyed import lookup_join, union_all
from productlake.sources import files

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
# ARC version 2 header fields with no WARC equivalent, mapped to the extension headers that preserve them.
ARC_FIELD_HEADERS = {
    "status": "ARC-Result-Code",
    "checksum": "ARC-Checksum",
    "location": "ARC-Location",
}
BATCH_BYTES = 2**22

CAPTURES_SCHEMA = "file string, offset long, record_id string, url string, date string, http_head string, bytes long, digest binary"
REPORT_SCHEMA = "arc_file string, warc_file string, records long, revisits long, truncated long, skipped_bytes long, error string"
RECORDS_SCHEMA = (
    "file string, record_id string, record_type string, url string, date string, refers_to string, "
    "payload_digest string, is_intact boolean, http_head string, payload binary"
)


def convert_arc(
    spark: SparkSession,
    arc_dir: str,
    warc_dir: str,
    revisit_min_bytes: int | None = 1_000,
    precedence: Column | str = "date",
    compression_level: int = 3,
) -> DataFrame:
    """Convert each ``.arc`` or ``.arc.gz`` file to a gzipped WARC file in a new directory; return a per-file report.

    The file header becomes a ``warcinfo`` record, HTTP and DNS captures become ``response`` records, and the rest
    become ``resource`` records. Record ids are derived from the file name and content, so reruns are byte-identical.
    HTTP responses with identical payloads of at least ``revisit_min_bytes`` are deduplicated across all files: one
    keeps its payload and the others become ``revisit`` records; ``None`` disables this. The original is the first by
    ``precedence``, an expression over ``url``, ``date``, ``http_head``, ``file`` and ``offset``, then by record id.

    All records are converted, including duplicate and empty ones. Truncated records are marked ``WARC-Truncated``,
    invalid dates default to 1970, and corruption is reported in ``skipped_bytes`` or ``error``. A directory with
    no archives returns an empty report. Executors access both directories through ``pyarrow.fs``.
    """
    if files.exists(spark, warc_dir):
        raise FileExistsError(f"{warc_dir} exists already.")
    output_dir = files.qualify_path(spark, warc_dir)
    report_schema = to_arrow_schema(StructType.fromDDL(REPORT_SCHEMA))

    def convert_group(rows: pa.Table) -> pa.Table:
        originals_by_offset = dict(
            zip(rows["offset"].to_pylist(), rows["original"].to_pylist())
        )
        arc_file = rows["file"][0].as_py()
        name = rows["name"].drop_null()[0].as_py()
        return pa.Table.from_pylist(
            [
                _convert_file(
                    arc_file, name, output_dir, originals_by_offset, compression_level
                )
            ],
            report_schema,
        )

    with Workspace(spark) as workspace:
        archives, num_partitions = _partition_by_file(
            list_files(spark, arc_dir, "*.{arc,arc.gz}")
        )
        archives = workspace.hold(archives.withColumn("task", F.spark_partition_id()))
        archives_to_scan = archives.where(
            F.lit(revisit_min_bytes is not None)
        ).repartitionById(num_partitions, "task")
        captures = _read_archives(
            archives_to_scan, _read_captures, CAPTURES_SCHEMA
        ).where(F.col("bytes") >= revisit_min_bytes)
        sort_key = F.struct(
            F.struct(precedence).alias("rank"), "record_id", "url", "date"
        )
        captures = workspace.hold(
            captures.select(
                "file", "offset", "digest", "bytes", sort_key.alias("claim")
            )
        )
        payload_groups = captures.groupBy("digest", "bytes").agg(
            F.min("claim").alias("original"), F.count("*").alias("copies")
        )
        revisits = lookup_join(
            captures, payload_groups.where("copies > 1"), ["digest", "bytes"], "inner"
        )
        revisits = revisits.where("claim.record_id <> original.record_id").select(
            "file", "offset", "original"
        )
        conversion_plan = union_all(
            [
                archives,
                lookup_join(
                    revisits, archives.select("file", "task"), ["file"], "inner"
                ),
            ]
        )
        by_file = conversion_plan.repartitionById(num_partitions, "task").groupBy(
            "task", "file"
        )
        files.make_folder(spark, warc_dir)
        return Workspace(spark).hold(by_file.applyInArrow(convert_group, REPORT_SCHEMA))


def read_warc(spark: SparkSession, warc_dir: str) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under a directory into one ``RECORDS_SCHEMA`` row per record.

    ``payload_digest`` is the declared SHA-1 in hexadecimal, and ``is_intact`` is true if the content matches its
    declared length and SHA-1. Revisit records have an empty ``payload``. A file that is not WARC fails the job.
    """
    archives, _ = _partition_by_file(list_files(spark, warc_dir, "*.{warc,warc.gz}"))
    return _read_archives(archives, _records, RECORDS_SCHEMA)


def require_undamaged(report: DataFrame) -> None:
    """Raise ``ValueError`` if the conversion report shows truncated or unreadable data in any archive."""
    if damaged := report.where(
        "truncated > 0 OR skipped_bytes > 0 OR error IS NOT NULL"
    ).first():
        raise ValueError(f"An archive is damaged: {damaged.asDict()}")


def resolve_revisits(records: DataFrame, key: Column) -> DataFrame:
    """Return ``(key, payload_bytes, payload_digest, record_type, refers_to)`` for each capture from ``read_warc``.

    ``key`` identifies a capture. A revisit gets the payload size and key of its original record, or nulls if the
    original is missing. A digest mismatch fails the job.
    """
    is_valid = "is_intact AND (record_type = 'revisit' OR (sha1(payload) = payload_digest) IS NOT FALSE)"
    validated = (
        records.where("record_type <> 'warcinfo'")
        .withColumn("key", key)
        .selectExpr(
            "key",
            "record_id",
            "record_type",
            "coalesce(refers_to, record_id) AS holder",
            f"if({is_valid}, payload_digest, raise_error('A record differs from its digests.')) AS payload_digest",
            "CAST(length(payload) AS long) AS bytes",
        )
    )
    captures = Workspace(records.sparkSession).hold(validated)
    payload_lookup = captures.selectExpr(
        "record_id AS holder", "key AS holder_key", "bytes AS payload_bytes"
    )
    return lookup_join(captures, payload_lookup, ["holder"]).selectExpr(
        "key",
        "payload_bytes",
        "payload_digest",
        "record_type",
        "if(holder = record_id, NULL, holder_key) AS refers_to",
    )


def _partition_by_file(archives: DataFrame) -> tuple[DataFrame, int]:
    """Return the files range-partitioned one per partition, and the partition count. Hashing would cause skew."""
    num_partitions = max(archives.count(), 1)
    return archives.repartitionByRange(num_partitions, "file"), num_partitions


def _read_archives(archives: DataFrame, parse_rows, schema_ddl: str) -> DataFrame:
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def read_partition(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for archive in (archive for batch in batches for archive in batch.to_pylist()):
            with reading(archive["file"]) as stream:
                for row in parse_rows(stream, archive["name"]):
                    rows.append((archive["file"], *row))
                    buffered_bytes += sum(
                        len(value) for value in row if isinstance(value, str | bytes)
                    )
                    if buffered_bytes >= BATCH_BYTES:
                        yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)
                        rows, buffered_bytes = [], 0
        if rows:
            yield pa.record_batch(list(zip(*rows)), schema=arrow_schema)

    return archives.mapInArrow(read_partition, schema_ddl)


def _read_captures(stream: BinaryIO, name: str) -> Iterator[tuple]:
    for record in ArcReader(stream):
        if (http_head := record.http_head) and not record.is_truncated:
            payload = record.block[len(http_head) :]
            metadata = (
                _record_id(name, record, sha1(record.block).digest()),
                _target_uri(record),
                record.date,
            )
            yield record.offset, *metadata, http_head.decode("latin-1"), len(
                payload
            ), sha1(payload).digest()


def _record_id(name: str, record: ArcRecord, digest: bytes) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'arc:{name}#{record.offset}/{digest.hex()}').urn}>"


def _target_uri(record: ArcRecord) -> str:
    return quote(record.fields["url"], safe=punctuation)


def _format_digest(digest: bytes) -> str:
    return f"sha1:{b32encode(digest).decode()}"


def _convert_file(
    arc_file: str,
    name: str,
    output_dir: str,
    originals_by_offset: dict[int, dict],
    compression_level: int,
) -> dict:
    warc_file = f"{output_dir}/{name.removesuffix('.arc.gz')}.warc.gz"
    counts = Counter(records=0, revisits=0, truncated=0)
    warcinfo_id = None
    with reading(arc_file) as stream, writing(warc_file, compression_level) as write:
        for record in (reader := ArcReader(stream)):
            headers, block = _to_warc_record(
                record, name, originals_by_offset.get(record.offset)
            )
            if record.is_file_header:
                warcinfo_id, headers["WARC-Filename"] = headers[
                    "WARC-Record-ID"
                ], basename(warc_file)
            elif warcinfo_id:
                headers["WARC-Warcinfo-ID"] = warcinfo_id
            header_lines = "".join(
                f"{key}: {value}\r\n" for key, value in headers.items()
            )
            write(
                b"WARC/1.1\r\n%bContent-Length: %d\r\n\r\n%b\r\n\r\n"
                % (header_lines.encode(), len(block), block)
            )
            counts.update(
                records=1,
                revisits=record.offset in originals_by_offset,
                truncated=record.is_truncated,
            )
    return dict(
        counts,
        arc_file=arc_file,
        warc_file=warc_file,
        skipped_bytes=reader.skipped_bytes,
        error=reader.error,
    )


def _to_warc_record(
    record: ArcRecord, name: str, original: dict | None
) -> tuple[dict[str, str], bytes]:
    """Convert an ARC record to WARC headers and a content block."""
    block = record.block
    http_head = record.http_head
    digest = sha1(record.block).digest()
    arc_fields = {
        key: " ".join(value.decode("latin-1").split())
        for key, value in record.fields.items()
        if value.strip(b"-")
    }
    headers = {
        "WARC-Type": "warcinfo",
        "WARC-Record-ID": _record_id(name, record, digest),
        "WARC-Date": record.date,
    }
    content_type = arc_fields.get("content_type", "")
    headers["Content-Type"] = (
        content_type if "/" in content_type else "application/octet-stream"
    )
    if not record.is_file_header:
        headers["WARC-Type"] = (
            "response"
            if http_head or record.fields["url"].startswith(b"dns:")
            else "resource"
        )
        headers["WARC-Target-URI"] = _target_uri(record)
        headers["WARC-Payload-Digest"] = _format_digest(
            sha1(block[len(http_head) :]).digest()
        )
        headers |= {
            header: arc_fields[field]
            for field, header in ARC_FIELD_HEADERS.items()
            if field in arc_fields
        }
    if arc_fields.get("ip", "0.0.0.0") != "0.0.0.0" and not record.is_file_header:
        headers["WARC-IP-Address"] = arc_fields["ip"]
    if http_head:
        headers["Content-Type"] = "application/http;msgtype=response"
    if record.is_truncated:
        headers["WARC-Truncated"] = "unspecified"
    if original:
        block = http_head
        digest = sha1(http_head).digest()
        headers |= {
            "WARC-Type": "revisit",
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": original["record_id"],
            "WARC-Refers-To-Target-URI": original["url"],
            "WARC-Refers-To-Date": original["date"],
        }
    return headers | {"WARC-Block-Digest": _format_digest(digest)}, block


def _records(stream: BinaryIO, name: str) -> Iterator[tuple]:
    for line in filter(bytes.strip, stream):
        if not line.startswith(b"WARC/"):
            raise ValueError(f"{name} has no WARC record where one is due.")
        headers = {}
        while line := stream.readline().strip():
            key, _, value = line.decode(errors="replace").partition(":")
            headers[key.lower()] = value.strip()
        content_length = int(headers["content-length"])
        block = read_up_to(stream, content_length)
        http_match = (
            HTTP_HEADER_PATTERN.match(block)
            if headers.get("content-type", "").startswith("application/http")
            else None
        )
        http_head = http_match[0] if http_match else b""
        block_digest = _parse_sha1(headers.get("warc-block-digest"))
        is_intact = len(block) == content_length and block_digest in (
            None,
            sha1(block).hexdigest(),
        )
        metadata = (
            headers.get(f"warc-{key}")
            for key in ("record-id", "type", "target-uri", "date", "refers-to")
        )
        payload_digest = _parse_sha1(headers.get("warc-payload-digest"))
        yield *metadata, payload_digest, is_intact, http_head.decode("latin-1"), block[
            len(http_head) :
        ]


def _parse_sha1(digest_header: str | None) -> str | None:
    algorithm, _, value = (digest_header or "").lower().partition(":")
    if algorithm != "sha1":
        return None
    return b32decode(value, casefold=True).hex() if len(value) == 32 else value
