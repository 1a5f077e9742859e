"""Web captures from legacy ARC archives, converted to WARC.

An ARC record has one header line, whose fields depend on the version that the
archive's first record states, and a body of declared length.  Conversion
synthesises what WARC needs and ARC lacks: record identifiers, ISO timestamps,
record types and digests.  Of captures with the same payload the earliest is a
``response``; the others become ``revisit`` records that refer to it and don't
repeat the payload.

WARC files are written by Spark's text writer, so they go to any store that
Spark writes to.  Each record is a gzip member of its own, as WARC readers
expect; the writer's line separator is an empty gzip member.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema

# Fields of an ARC header line by archive version.
FIELDS = {
    "1": ("url", "ip", "date", "content_type", "length"),
    "2": ("url", "ip", "date", "content_type", "result", "checksum", "location", "offset", "filename", "length"),
}
RECORDS_AT_ONCE = 500
GZIP_LEVEL = 4

CAPTURE = "record_id string, url string, ip string, date string, content_type string, http binary, payload binary, digest string"
WARC = (
    "record_id string, record_type string, url string, date string, ip string, http string, payload binary, "
    "payload_digest string, payload_length long, refers_to string, refers_to_date string"
)


def gzip_member(data: bytes) -> bytes:
    packer = zlib.compressobj(GZIP_LEVEL, zlib.DEFLATED, 31)
    return packer.compress(data) + packer.flush()


def payload_digest(payload: bytes) -> str:
    """Base32 SHA-1, as WARC headers write it after ``sha1:``."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def read_arc(content: bytes) -> Iterator[dict]:
    """The records of one ARC archive, gzipped or not, by header fields and ``body``; the archive's own record is left out."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content)) if content[:2] == b"\x1f\x8b" else io.BytesIO(content)
    fields = FIELDS["1"]
    while line := file.readline():
        if not line.strip():
            continue
        values = line.decode("utf-8", "replace").rstrip("\r\n").split(" ")
        if line.startswith(b"filedesc:"):
            version = file.read(int(values[-1])).split(None, 1)[0].decode()
            if version not in FIELDS:
                raise ValueError(f"ARC version {version} is unknown")
            fields = FIELDS[version]
            continue
        # A URL may hold spaces; the other fields are counted from the right.
        spare = len(values) - len(fields)
        if spare < 0:
            raise ValueError(f"ARC header has {len(values)} of {len(fields)} fields: {line[:200]!r}")
        record = dict(zip(fields, [" ".join(values[: spare + 1]), *values[spare + 1 :]], strict=True))
        record["body"] = file.read(int(record["length"]))
        if len(record["body"]) < int(record["length"]):
            raise ValueError(f"ARC record of {record['url']} is cut off")
        yield record


def _capture(record: dict) -> dict:
    http, split, payload = record["body"].partition(b"\r\n\r\n")
    if not record["body"].startswith(b"HTTP/") or not split:
        http, payload = b"", record["body"]
    digits = record["date"].ljust(14, "0")
    date = f"{digits[:4]}-{digits[4:6]}-{digits[6:8]}T{digits[8:10]}:{digits[10:12]}:{digits[12:14]}Z"
    digest = payload_digest(payload)
    # The same capture gets the same identifier in every run.
    name = uuid.uuid5(uuid.NAMESPACE_URL, f"{record['url']} {date} {digest}")
    return {
        "record_id": f"urn:uuid:{name}", "url": record["url"], "ip": record["ip"], "date": date,
        "content_type": record["content_type"], "http": http, "payload": payload, "digest": digest,
    }


def arc_captures(archives: DataFrame, with_payload: bool = True) -> DataFrame:
    """One row per capture of ``archives`` (column ``content`` holds an ARC file, as Spark's ``binaryFile`` source reads it)."""
    schema = to_arrow_schema(archives.sparkSession.createDataFrame([], CAPTURE).schema)

    def captures(batches: Iterator[pa.RecordBatch]):
        rows: list[dict] = []
        for batch in batches:
            for content in batch.column(0):
                for record in read_arc(content.as_py() or b""):
                    rows.append(_capture(record))
                    if not with_payload:
                        rows[-1]["payload"] = None
                    if len(rows) >= RECORDS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return archives.select("content").mapInArrow(captures, CAPTURE)


def _warc_record(row: dict) -> bytes:
    revisit = row["first_id"] != row["record_id"]
    block = row["http"] + b"\r\n\r\n" if row["http"] else b""
    if not revisit:
        block += row["payload"]
    kind = ("response" if row["http"] else "resource") if not revisit else "revisit"
    headers = {
        "WARC-Type": kind,
        "WARC-Record-ID": f"<{row['record_id']}>",
        "WARC-Date": row["date"],
        "WARC-Target-URI": row["url"],
        "WARC-IP-Address": row["ip"],
        "WARC-Payload-Digest": f"sha1:{row['digest']}",
        "WARC-Payload-Length": len(row["payload"]),
        "WARC-Block-Digest": f"sha1:{payload_digest(block)}",
        "Content-Type": "application/http; msgtype=response" if row["http"] else row["content_type"],
        "Content-Length": len(block),
    }
    if revisit:
        headers |= {
            "WARC-Profile": "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
            "WARC-Refers-To": f"<{row['first_id']}>",
            "WARC-Refers-To-Date": row["first_date"],
        }
    lines = "".join(f"{name}: {value}\r\n" for name, value in headers.items())
    return b"WARC/1.1\r\n" + lines.encode() + b"\r\n" + block + b"\r\n\r\n"


def convert_archives(archives: DataFrame, folder: str) -> None:
    """Write the captures of ARC ``archives`` as gzipped WARC files to a new ``folder``.

    Captures are compared by their whole payload's digest, an empty payload
    included.  Of equal ones the first by date, then identifier, is kept in
    full.  A null archive has no captures; captures that occur twice are
    written twice and both count as the same record.  A header that doesn't
    fit its version or a body that ends early is an error.
    """
    heads = arc_captures(archives, with_payload=False)
    first = heads.groupBy("digest").agg(F.min(F.struct("date", "record_id")).alias("first"), F.count("*").alias("n"))
    shared = first.where("n > 1").select(F.col("digest").alias("shared"), "first")
    revisits = heads.join(shared, F.col("digest") == F.col("shared")).where("record_id != first.record_id")
    revisits = revisits.select(
        F.col("record_id").alias("later"), F.col("first.record_id").alias("first_id"), F.col("first.date").alias("first_date")
    ).distinct()
    captures = arc_captures(archives)
    placed = captures.join(revisits, F.col("record_id") == F.col("later"), "left").drop("later")
    placed = placed.withColumn("first_id", F.coalesce("first_id", "record_id"))

    def members(batches: Iterator[pa.RecordBatch]):
        for batch in batches:
            for i in range(0, batch.num_rows, RECORDS_AT_ONCE):
                packed = [gzip_member(_warc_record(row)) for row in batch.slice(i, RECORDS_AT_ONCE).to_pylist()]
                yield pa.RecordBatch.from_arrays([pa.array(packed, pa.binary())], ["member"])

    records = placed.mapInArrow(members, "member binary")
    between = gzip_member(b"").decode("iso-8859-1")
    # The writer copies the bytes of a string as they are.
    records.select(F.col("member").cast("string")).write.option("encoding", "iso-8859-1").option("lineSep", between).text(folder)


def read_warc(content: bytes) -> Iterator[dict]:
    """The records of one gzipped WARC file, by lower-case header name and ``block``."""
    file = gzip.GzipFile(fileobj=io.BytesIO(content))
    while line := file.readline():
        if not line.strip():
            continue
        if not line.startswith(b"WARC/"):
            raise ValueError(f"a WARC record begins with {line[:80]!r}")
        record: dict = {}
        while (line := file.readline()).strip():
            name, _, value = line.decode("utf-8").partition(":")
            record[name.lower()] = value.strip()
        record["block"] = file.read(int(record["content-length"]))
        yield record


def read_archives(spark: SparkSession, folder: str, with_payload: bool = True) -> DataFrame:
    """One row per record of the WARC files in ``folder``; a revisit has the digest and length of its payload, not the payload."""
    schema = to_arrow_schema(spark.createDataFrame([], WARC).schema)

    def parse(record: dict) -> dict:
        http, _, payload = record["block"].partition(b"\r\n\r\n") if "http" in record["content-type"] else (b"", b"", record["block"])
        if record["warc-type"] != "revisit" and payload_digest(payload) != record["warc-payload-digest"].removeprefix("sha1:"):
            raise ValueError(f"the payload of {record['warc-record-id']} doesn't match its digest")
        return {
            "record_id": record["warc-record-id"].strip("<>"),
            "record_type": record["warc-type"],
            "url": record["warc-target-uri"],
            "date": record["warc-date"],
            "ip": record["warc-ip-address"],
            "http": http.decode("utf-8", "replace"),
            "payload": payload if with_payload and record["warc-type"] != "revisit" else None,
            "payload_digest": record["warc-payload-digest"].removeprefix("sha1:"),
            "payload_length": int(record["warc-payload-length"]),
            "refers_to": record["warc-refers-to"].strip("<>") if "warc-refers-to" in record else None,
            "refers_to_date": record.get("warc-refers-to-date"),
        }

    def records(batches: Iterator[pa.RecordBatch]):
        rows: list[dict] = []
        for batch in batches:
            for content in batch.column(0):
                for record in read_warc(content.as_py()):
                    rows.append(parse(record))
                    if len(rows) >= RECORDS_AT_ONCE:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows = []
        if rows:
            yield pa.RecordBatch.from_pylist(rows, schema)

    return spark.read.format("binaryFile").load(folder).select("content").mapInArrow(records, WARC)
