"""Web archives (WARC, one gzip member per record): a writer that stores equal payloads once, and a splittable reader."""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from topicflow.session import fresh_path, ship_package, write_table

MAGIC = b"\x1f\x8b\x08"
CHUNK = 1 << 20


def payload_digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(page_id: int | None, url: str | None, payload: bytes, refers_to: int | None) -> bytes:
    """One compressed record: a response with its payload, or a revisit that names an earlier record instead."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if refers_to is not None else http + payload
    fields = {
        "WARC-Type": "response" if refers_to is None else "revisit",
        "WARC-Record-ID": f"<urn:page:{'' if page_id is None else page_id}>",
        "WARC-Date": "1970-01-01T00:00:00Z",
        "WARC-Target-URI": None if url is None else url.replace("\r", "%0D").replace("\n", "%0A"),
        "WARC-Payload-Digest": f"sha1:{payload_digest(payload)}",
        "WARC-Refers-To": None if refers_to is None else f"<urn:page:{refers_to}>",
        "WARC-Profile": None if refers_to is None else "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest",
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": str(len(block)),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def write_archives(pages: DataFrame, folder: str, id_col: str, url_col: str, body_col: str, min_revisit_bytes: int = 0) -> DataFrame:
    """Write a record for each row of ``pages`` under ``folder``; returns (path, bytes) of the finished files.

    Of records with equal payloads of at least ``min_revisit_bytes``, the one with the smallest id is a
    response and the others revisit it; repeated rows of that id, and rows without id, are responses too.
    A null body is an empty payload. Other columns are not read. ``folder`` must be one that all executors
    reach (a path or a URI that pyarrow opens). A task that is run again writes a new file, and only
    the files of successful tasks are listed.
    """
    spark = pages.sparkSession
    ship_package(spark)
    body = F.encode(F.coalesce(F.col(body_col), F.lit("")), "utf-8")
    rows = pages.select(F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"), body.alias("body"))
    rows = rows.withColumn("digest", F.sha1("body"))
    firsts = rows.where(F.octet_length("body") >= min_revisit_bytes).groupBy("digest").agg(F.min("id").alias("first"), F.count("*").alias("n"))
    firsts = write_table(firsts.where("n > 1").select("digest", "first"), fresh_path(spark, "repeated-payloads"))
    rows = rows.join(firsts, "digest", "left").select("id", "url", "body", F.when(F.col("id") != F.col("first"), F.col("first")).alias("refers_to"))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = open_store(folder)
        store.create_dir(base, recursive=True)
        name, out, written = f"{uuid.uuid4().hex}.warc.gz", None, 0
        for batch in batches:
            out = out or store.open_output_stream(f"{base}/{name}", compression=None)
            for values in zip(*batch.columns):
                data = record(*[v.as_py() for v in values])
                out.write(data)
                written += len(data)
        if out:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [f"{folder}/{name}"], "bytes": [written]})

    return write_table(rows.mapInArrow(run, "path string, bytes long"), fresh_path(spark, "archives"))


class Forward:
    """Reads an archive forward from ``start``: to ``end`` in large steps, and beyond it only as far as its last record needs."""

    def __init__(self, source, start: int, end: int):
        self.source, self.end = source, end
        self.go_to(start)

    def go_to(self, at: int) -> None:
        self.source.seek(at)
        self.at, self.step = at, 4096

    def more(self) -> bytes:
        size = min(CHUNK, self.end - self.at) if self.at < self.end else self.step
        self.step = self.step if self.at < self.end else min(CHUNK // 32, 2 * self.step)
        data = self.source.read(size)
        self.at += len(data)
        return data


def _member(data: bytes, reader: Forward) -> tuple[bytes, bytes] | None:
    """The content of the gzip member that ``data`` begins with, and what was read after it; None if that is no whole WARC record."""
    unpacker, out = zlib.decompressobj(31), b""
    parts = []
    try:
        while data:
            parts.append(unpacker.decompress(data))
            out = out if len(out) >= 5 else out + parts[-1][:5]
            if not out.startswith(b"WARC/"[: len(out)]):
                return None
            if unpacker.eof:
                return b"".join(parts), unpacker.unused_data
            data = reader.more()
    except zlib.error:
        pass
    return None


def records(source, start: int, end: int) -> Iterator[bytes]:
    """The records that start in bytes ``start`` to ``end`` of an archive, the last one to its own end.

    The range may begin anywhere: the gzip magic is looked for, and a place that has it by chance does
    not decode to a record and is passed over. So are damaged and cut records. The file is read forward, each
    byte once, save after such a place.
    """
    reader, held = Forward(source, start, end), b""
    while True:
        place = held.find(MAGIC)
        if place < 0:
            held = held[1 - len(MAGIC) :]  # the magic may begin there
            data = reader.more() if reader.at < end + len(MAGIC) - 1 else b""
            if not data:
                return
            held += data
            continue
        held = held[place:]
        at = reader.at - len(held)
        if at >= end:
            return
        if found := _member(held, reader):
            data, held = found
            yield data
        else:
            reader.go_to(at + 1)
            held = b""


def open_store(uri: str) -> tuple[FileSystem, str]:
    """The store and the path in it; Spark's names for S3 folders are understood."""
    return FileSystem.from_uri(re.sub("^s3[an]:", "s3:", uri))


def parse_record(data: bytes) -> dict:
    """Fields of a record; the payload's length and digest come from the payload itself, for a revisit from its headers."""
    head, _, block = data.partition(b"\r\n\r\n")
    fields = dict(line.partition(": ")[::2] for line in head.decode("utf-8", "surrogatepass").split("\r\n")[1:])
    http, _, payload = block[: int(fields["Content-Length"])].partition(b"\r\n\r\n")
    number = lambda name: int(digits) if (digits := fields.get(name, "")[10:-1]) else None
    revisit = fields["WARC-Type"] == "revisit"
    lengths = [int(line[16:]) for line in http.decode("latin-1").split("\r\n") if line.lower().startswith("content-length: ")]
    return {
        "id": number("WARC-Record-ID"),
        "url": fields.get("WARC-Target-URI"),
        "record_type": fields["WARC-Type"],
        "refers_to": number("WARC-Refers-To"),
        "payload_bytes": lengths[0] if revisit and lengths else len(payload),
        "payload_digest": fields["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else payload_digest(payload),
        "payload": None if revisit else payload,
    }


def read_archives(files: DataFrame, split_bytes: int = 64 << 20, with_payload: bool = True) -> DataFrame:
    """(id, url, record_type, refers_to, payload_bytes, payload_digest[, payload]) of the records in ``files`` (path, bytes).

    Files are cut in ranges of ``split_bytes``, whatever lies there; each record belongs to the range
    in which it starts. A task holds one record at a time besides its batch. A revisit has no payload.
    """
    spark = files.sparkSession
    ship_package(spark)
    starts = F.explode(F.sequence(F.lit(0).cast("long"), F.col("bytes") - 1, F.lit(split_bytes).cast("long"))).alias("start")
    ranges = files.where("bytes > 0").select("path", "bytes", starts)
    ranges = ranges.select("path", "start", F.least("bytes", F.col("start") + split_bytes).alias("end"))
    schema = pa.schema([("id", pa.int64()), ("url", pa.string()), ("record_type", pa.string()), ("refers_to", pa.int64()), ("payload_bytes", pa.int64()), ("payload_digest", pa.string()), ("payload", pa.binary())])
    if not with_payload:
        schema = schema.remove(len(schema) - 1)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in (row for batch in batches for row in batch.to_pylist()):
            store, path = open_store(part["path"])
            with store.open_input_file(path) as source:
                rows, held = [], 0
                for data in records(source, part["start"], part["end"]):
                    rows.append(parse_record(data))
                    if not with_payload:
                        del rows[-1]["payload"]
                    held += len(data)
                    if held > 32 * CHUNK:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    kinds = "id long, url string, record_type string, refers_to long, payload_bytes long, payload_digest string" + ", payload binary" * with_payload
    return ranges.repartition(max(1, ranges.count())).mapInArrow(run, kinds)
