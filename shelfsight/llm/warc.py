"""Converts legacy ARC web archives to WARC, and reads WARC archives.

An ARC file starts with a version block whose last line names the fields of every
record header; version 1 has five, version 2 has ten.  A header declares its record's
length, and that alone says where the record ends.  The converter makes what ARC lacks:
record identifiers that are the same on every run, ISO timestamps, record types
and payload digests.  Captures whose payload an earlier capture already has
become revisits of it.

Files are read with Spark's binary reader, one whole file to a task, so archives
should keep to the usual size of 100 MB or less.  Both formats may be compressed.
An empty archive has no records.  A record cut short by the end of its file is kept as far as it
goes and marked truncated, and a header that can't be read ends its file in the same way.
"""

from __future__ import annotations

import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import materialize

#: Payloads shorter than this are always stored.
LEAST_REVISIT_BYTES = 100
REVISIT_PROFILE = "http://netpreserve.org/warc/1.0/revisit/identical-payload-digest"
_BATCH_BYTES = 4 << 20


def unzipped(content: bytes) -> bytes:
    """Joins the gzip members of a compressed archive, up to a damaged one; other content is returned as it is."""
    out = []
    while content[:2] == b"\x1f\x8b":
        member = zlib.decompressobj(31)
        try:
            out.append(member.decompress(content))
        except zlib.error:
            break
        content = member.unused_data
    return b"".join(out) if out else content


def iso_date(stamp: str, otherwise: str) -> str:
    """An ARC date of 4 to 14 digits as an ISO 8601 time."""
    digits = stamp + "00000101000000"[len(stamp):]
    try:
        return datetime.strptime(digits, "%Y%m%d%H%M%S").strftime("%Y-%m-%dT%H:%M:%SZ")
    except ValueError:
        return otherwise


def split_http(block: bytes) -> tuple[bytes, bytes]:
    """An HTTP message's head, with the empty line that ends it, and its body."""
    end = re.search(rb"\r?\n\r?\n", block) if block.startswith(b"HTTP/") else None
    return (block[: end.end()], block[end.end():]) if end else (b"", block)


def parse_arc(content: bytes) -> Iterator[dict]:
    """Records of one ARC file: offset, url, ip, date, mime, head, payload and truncated.

    A file whose opening is damaged becomes one truncated record.
    """
    content = unzipped(content)
    line, _, rest = content.partition(b"\n")
    if not line:
        return
    opening = line.decode("utf-8", "replace").rsplit(" ", 4)
    size = int(opening[-1]) if len(opening) == 5 and opening[-1].isdecimal() else 0
    named = rest[:size].decode("utf-8", "replace").splitlines()[1:2]
    if not named or not {"URL", "Archive-date"} <= set(named[0].split(" ")):
        yield {"offset": 0, "url": "", "ip": "", "date": "1970-01-01T00:00:00Z", "mime": "", "head": b"", "payload": content, "truncated": True}
        return
    at, fields = len(line) + 1 + size, named[0].split(" ")
    written = iso_date(opening[2], "1970-01-01T00:00:00Z")
    while at < len(content):
        if content[at] == 10:
            at += 1
            continue
        end = content.find(b"\n", at)
        # Old crawlers left spaces in addresses, so fields are counted from the end.
        values = content[at: end if end >= 0 else None].decode("utf-8", "replace").rsplit(" ", len(fields) - 1)
        header = dict(zip(fields, values))
        readable = end >= 0 and len(values) == len(fields) and values[-1].isdigit()
        length = int(values[-1]) if readable else len(content)
        begin = end + 1 if readable else at
        head, payload = split_http(content[begin: begin + length])
        yield {"offset": at, "url": header["URL"] if readable else "", "ip": header.get("IP-address", "") if readable else "",
               "date": iso_date(header["Archive-date"], written) if readable else written,
               "mime": header.get("Content-type", "") if readable else "", "head": head, "payload": payload,
               "truncated": begin + length > len(content)}
        at = begin + length


def parse_warc(content: bytes) -> Iterator[dict]:
    """Records of one WARC file: type, record_id, refers_to, url, date, head, payload and truncated.

    A record without a readable length ends where the next one begins, and counts as truncated, as does one that the file cuts short.
    """
    content, at = unzipped(content), 0
    while (at := content.find(b"WARC/", at)) >= 0:
        end = content.find(b"\r\n\r\n", at)
        end = len(content) if end < 0 else end
        lines = content[at:end].decode("utf-8", "replace").split("\r\n")[1:]
        named = {name.lower(): value.strip() for name, _, value in (line.partition(":") for line in lines)}
        stated = named.get("content-length", "")
        if whole := stated.isdecimal() and end + 4 + int(stated) <= len(content):
            length = int(stated)
        else:
            following = content.find(b"\r\n\r\nWARC/", end + 4)
            length = (following if following >= 0 and not stated.isdecimal() else len(content)) - end - 4
            length = max(0, length)
        head, payload = split_http(content[end + 4: end + 4 + length])
        yield {"type": named.get("warc-type", ""), "record_id": named.get("warc-record-id", "").strip("<>"), "refers_to": named.get("warc-refers-to", "").strip("<>") or None,
               "url": named.get("warc-target-uri"), "date": named.get("warc-date"), "head": head, "payload": payload,
               "truncated": not whole or "warc-truncated" in named}
        at = end + 4 + length


_TYPES = {"offset": pa.int64(), "head": pa.binary(), "payload": pa.binary(), "truncated": pa.bool_()}


def _read(spark: SparkSession, folder: str, parse, columns: dict[str, str]) -> DataFrame:
    kinds = pa.schema([("archive", pa.string()), *((c, _TYPES.get(c, pa.string())) for c in columns)])

    def scan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path, content in zip(batch.column("path"), batch.column("content")):
                rows, size = [], 0
                for row in parse(content.as_py()):
                    rows.append({"archive": path.as_py().rsplit("/", 1)[-1], **row})
                    size += len(row["payload"])
                    if size > _BATCH_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, kinds)
                        rows, size = [], 0
                yield pa.RecordBatch.from_pylist(rows, kinds)

    return spark.read.format("binaryFile").load(folder).select("path", "content").mapInArrow(
        scan, "archive string, " + ", ".join(f"{c} {t}" for c, t in columns.items()))


def read_arc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the ARC files in a folder."""
    return _read(spark, folder, parse_arc, {"offset": "long", "url": "string", "ip": "string", "date": "string", "mime": "string",
                                            "head": "binary", "payload": "binary", "truncated": "boolean"})


def read_warc(spark: SparkSession, folder: str) -> DataFrame:
    """Every record of the WARC files in a folder."""
    return _read(spark, folder, parse_warc, {"type": "string", "record_id": "string", "refers_to": "string", "url": "string", "date": "string",
                                             "head": "binary", "payload": "binary", "truncated": "boolean"})


def http_field(name: str) -> Column:
    """A field of the HTTP head, or an empty text."""
    return F.regexp_extract(F.col("head").cast("string"), rf"(?im)^{re.escape(name)}:[ \t]*([^\r\n]*)", 1)


def record_id(archive: str, offset: int) -> str:
    return f"urn:uuid:{uuid.uuid5(uuid.NAMESPACE_URL, f'{archive}#{offset}')}"


def warc_record(kind: str, fields: list[tuple[str, object]], block: bytes) -> bytes:
    """A record without the two line breaks that end it."""
    lines = ["WARC/1.0", f"WARC-Type: {kind}", *(f"{name}: {value}" for name, value in fields), f"Content-Length: {len(block)}"]
    return "\r\n".join(lines).encode() + b"\r\n\r\n" + block


def convert_archives(spark: SparkSession, arc_folder: str, warc_folder: str, order: Column | None = None,
                     least_revisit_bytes: int = LEAST_REVISIT_BYTES) -> None:
    """Writes the records of all ARC files in one folder as WARC files to another.

    Of captures with the same payload of ``least_revisit_bytes`` or more, the first by
    ``order`` (by default date, archive and offset) is stored and the others revisit it.
    """
    order = F.struct("date", "archive", "offset") if order is None else F.struct(order, "archive", "offset")
    records = read_arc(spark, arc_folder).withColumn("digest", F.sha2("payload", 256))
    large = F.length("payload") >= least_revisit_bytes
    first = (records.where(large).groupBy("digest").agg(F.count("*").alias("n"), F.min(F.struct(order.alias("o"), "archive", "offset")).alias("first"))
             .where("n > 1").select(F.col("digest").alias("same"), F.col("first.archive").alias("first_archive"), F.col("first.offset").alias("first_offset")))
    # Stored, so that the planner knows its size.  Small payloads are all different to the join, or the many empty ones would meet in one task.
    first = materialize(first, "first-captures")
    key = F.when(large, F.col("digest")).otherwise(F.concat_ws("#", "archive", "offset"))
    records = records.join(first, key == F.col("same"), "left")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        opened = False
        for batch in batches:
            for r in (row for i in range(0, batch.num_rows, 256) for row in batch.slice(i, 256).to_pylist()):
                own, out = record_id(r["archive"], r["offset"]), []
                if not opened:
                    info = [("WARC-Record-ID", f"<{record_id(r['archive'], -r['offset'] - 1)}>"), ("WARC-Date", r["date"]), ("Content-Type", "application/warc-fields")]
                    out.append(warc_record("warcinfo", info, b"format: WARC File Format 1.0\r\n"))
                    opened = True
                earlier = record_id(r["first_archive"], r["first_offset"]) if r["same"] else own
                fields = [("WARC-Record-ID", f"<{own}>"), ("WARC-Date", r["date"]), ("WARC-Target-URI", r["url"]),
                          ("WARC-Payload-Digest", f"sha256:{r['digest']}"),
                          ("Content-Type", "application/http; msgtype=response" if r["head"] else r["mime"] or "application/octet-stream")]
                if r["ip"] not in ("", "0.0.0.0"):
                    fields.append(("WARC-IP-Address", r["ip"]))
                if r["truncated"]:
                    fields.append(("WARC-Truncated", "unspecified"))
                if earlier != own:
                    fields += [("WARC-Refers-To", f"<{earlier}>"), ("WARC-Profile", REVISIT_PROFILE)]
                    out.append(warc_record("revisit", fields, r["head"]))
                else:
                    out.append(warc_record("response" if r["head"] else "resource", fields, r["head"] + r["payload"]))
                yield pa.RecordBatch.from_arrays([pa.array(out, pa.binary())], ["record"])

    # The text writer puts bytes down as they are; its line end is the end of a record.
    records.mapInArrow(write, "record binary").select(F.col("record").cast("string")).write.text(
        warc_folder, compression="gzip", lineSep="\r\n\r\n")


def describe_captures(spark: SparkSession, warc_folder: str, name: str, field: str) -> DataFrame:
    """What the WARC files of a folder hold of each capture, ``name`` being a number from the HTTP field ``field``.

    Revisits tell the size and digest of the payload that they refer to, and in ``refers_to`` its capture's number.
    """
    read = materialize(read_warc(spark, warc_folder).where("type <> 'warcinfo'").select(
        http_field(field).cast("long").alias(name), F.col("type").alias("record_type"), "record_id", "refers_to",
        F.length("payload").cast("long").alias("payload_bytes"), F.sha2("payload", 256).alias("payload_digest")), "records")
    stored = read.where("refers_to is null").select(F.col("record_id").alias("refers_to"), F.col(name).alias("first"),
                                                    F.col("payload_bytes").alias("bytes"), F.col("payload_digest").alias("digest"))
    # Captures that refer to none have no place to be looked up.
    revisits = read.where("refers_to is not null").join(stored, "refers_to", "left").select(
        name, F.col("bytes").alias("payload_bytes"), F.col("digest").alias("payload_digest"), "record_type", F.col("first").alias("refers_to"))
    return revisits.unionAll(read.where("refers_to is null").select(
        name, "payload_bytes", "payload_digest", "record_type", F.lit(None).cast("long").alias("refers_to")))
