"""Web archives (WARC 1.1): a writer, and a reader that splits large files.

Every record is a gzip member of its own. A reading task gets a range of bytes:
it looks for the first gzip header in the range whose member decodes to a WARC
header, and from there reads all records that start within its range.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from typing import BinaryIO

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfstar.llm.files import open_store
from shelfstar.llm.skew import join_by_size
from shelfstar.llm.words import slices
from shelfstar.sources.storage import materialize

MAGIC = b"\x1f\x8b\x08"
BLOCK = 1 << 20
HEADER_BYTES = 1 << 16  # enough to decode the beginning of a member
RANGE_BYTES = 32 << 20
ARCHIVE_BYTES = 1 << 30
REVISIT = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"


def digest_of(payload: bytes) -> str:
    """Upper-case base32 SHA-1, as archives write it."""
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def record(
    record_id: int | None, url: str | None, payload: bytes, refers_to: int | None, revisit: bool, date: str
) -> bytes:
    """One WARC record as a gzip member. A revisit holds the HTTP header only,
    which still says how long the payload is."""
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(payload)}\r\n\r\n".encode()
    block = http if revisit else http + payload
    fields = {
        "WARC-Type": "revisit" if revisit else "response",
        "WARC-Record-ID": _urn(record_id),
        "WARC-Date": date,
        "WARC-Target-URI": None if url is None else re.sub(r"[\x00-\x20]", lambda m: f"%{ord(m[0]):02X}", url),
        "WARC-Payload-Digest": f"sha1:{digest_of(payload)}",
        "WARC-Refers-To": _urn(refers_to) if revisit else None,
        "WARC-Profile": REVISIT if revisit else None,
        "Content-Type": "application/http; msgtype=response",
        "Content-Length": len(block),
    }
    head = "WARC/1.1\r\n" + "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None) + "\r\n"
    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
    return packer.compress(head.encode("utf-8", "surrogatepass") + block + b"\r\n\r\n") + packer.flush()


def _urn(record_id: int | None) -> str:
    return f"<urn:uuid:{uuid.uuid4()}>" if record_id is None else f"<urn:record:{record_id}>"


def write_archives(
    pages: DataFrame, id_col: str, url_col: str, payload_col: str, folder: str, date: str, min_payload: int = 0
) -> DataFrame:
    """Write a record per row and return the table of archives: path, size.

    Of rows with equal payloads of at least `min_payload` bytes, the one with
    the largest id becomes a response record and the others revisits of it;
    smaller payloads are all responses. A null payload is empty. Rows that
    repeat both id and payload are responses alike; among equal payloads without
    any id, all are responses.
    """
    rows = pages.select(
        F.col(id_col).cast("long").alias("id"), F.col(url_col).alias("url"),
        F.coalesce(F.col(payload_col), F.lit("")).cast("binary").alias("payload"),
    ).withColumn("digest", F.unhex(F.sha1("payload")))
    groups = materialize(
        rows.groupBy("digest").agg(F.max("id").alias("last"), F.count("*").alias("copies")), f"{folder}/payloads"
    )
    total = groups.agg(F.sum("copies")).first()[0] or 0
    linked = join_by_size(rows, groups, "digest", "copies", total).select(
        "id", "url", "payload", "last",
        ((F.length("payload") >= min_payload) & F.col("last").isNotNull() & ~F.col("id").eqNullSafe(F.col("last"))).alias("revisit"),
    )

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, path = open_store(folder)
        out = name = None
        size = 0
        for batch in slices(batches, "payload"):
            for row in batch.to_pylist():
                if out is None:
                    store.create_dir(path)
                    name, size = f"{uuid.uuid4().hex}.warc.gz", 0
                    out = store.open_output_stream(f"{path}/{name}", compression=None)
                member = record(row["id"], row["url"], row["payload"], row["last"], row["revisit"], date)
                out.write(member)
                size += len(member)
                if size >= ARCHIVE_BYTES:
                    out.close()
                    yield pa.record_batch([[f"{folder}/{name}"], [size]], ["path", "size"])
                    out = None
        if out is not None:
            out.close()
            yield pa.record_batch([[f"{folder}/{name}"], [size]], ["path", "size"])

    return materialize(linked.mapInArrow(write, "path string, size long"), f"{folder}/archives")


def members(file: BinaryIO, start: int, stop: int) -> Iterator[bytes]:
    """The decoded gzip members that start in [start, stop) and are WARC records."""
    at = _first_member(file, start, stop)
    while at is not None and at < stop:
        file.seek(at)
        unpacker, parts = zlib.decompressobj(31), []
        while not unpacker.eof:
            raw = file.read(BLOCK)
            if not raw:
                raise ValueError(f"the archive ends within the record at byte {at}")
            parts.append(unpacker.decompress(raw))
            at += len(raw)
        at -= len(unpacker.unused_data)
        yield b"".join(parts)
        file.seek(at)
        if file.read(3) != MAGIC:  # the end, or foreign bytes between records
            at = _first_member(file, at, stop)


def _first_member(file: BinaryIO, start: int, stop: int) -> int | None:
    """Where the first member in the range starts that decodes to a WARC header."""
    while start < stop:
        file.seek(start)
        raw = file.read(BLOCK + len(MAGIC) - 1)
        if len(raw) < len(MAGIC):
            return None
        at = raw.find(MAGIC)
        while 0 <= at < BLOCK and start + at < stop:
            file.seek(start + at)
            try:
                if zlib.decompressobj(31).decompress(file.read(HEADER_BYTES), 16).startswith(b"WARC/"):
                    return start + at
            except zlib.error:
                pass  # compressed data that looks like a header
            at = raw.find(MAGIC, at + 1)
        start += BLOCK
    return None


def parse(raw: bytes) -> dict:
    """Record type, ids, URL, payload and its full length and digest."""
    head, _, rest = raw.partition(b"\r\n\r\n")
    fields = _fields(head)
    block = rest[: int(fields["content-length"])]
    http, _, payload = block.partition(b"\r\n\r\n")
    revisit = fields["warc-type"] == "revisit"
    return {
        "record_type": fields["warc-type"],
        "record_id": _number(fields["warc-record-id"]),
        "refers_to": _number(fields.get("warc-refers-to", "")),
        "url": fields.get("warc-target-uri"),
        "payload": None if revisit else payload,
        "payload_bytes": int(_fields(http)["content-length"]) if revisit else len(payload),
        "payload_digest": fields["warc-payload-digest"].partition(":")[2] if revisit else digest_of(payload),
    }


def _fields(head: bytes) -> dict[str, str]:
    lines = head.decode("utf-8", "replace").split("\r\n")[1:]
    return {k.strip().lower(): v.strip() for k, _, v in (line.partition(":") for line in lines)}


def _number(urn: str) -> int | None:
    found = re.fullmatch(r"<urn:record:(-?\d+)>", urn)
    return int(found[1]) if found else None


RECORD = {
    "record_id": pa.int64(), "url": pa.string(), "record_type": pa.string(), "refers_to": pa.int64(),
    "payload_bytes": pa.int64(), "payload_digest": pa.string(), "payload": pa.binary(),
}


def read_archives(archives: DataFrame, with_payload: bool = True, range_bytes: int = RANGE_BYTES) -> DataFrame:
    """All response and revisit records of the files in `archives` (path, size):
    record_id, url, record_type, refers_to, payload_bytes and payload_digest (of
    the full payload, for revisits as the record states them) and payload (null
    for revisits). Files are read in ranges of `range_bytes`."""
    names = [n for n in RECORD if with_payload or n != "payload"]
    schema = pa.schema([(n, RECORD[n]) for n in names])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in batch.to_pylist():
                store, path = open_store(part["path"])
                with store.open_input_file(path) as file:
                    rows, held = [], 0
                    for raw in members(file, part["start"], min(part["start"] + range_bytes, part["size"])):
                        found = parse(raw)
                        rows.append({n: found[n] for n in names})
                        held += len(raw) if with_payload else 1 << 10
                        if held >= BLOCK * 8:
                            yield pa.RecordBatch.from_pylist(rows, schema)
                            rows, held = [], 0
                    yield pa.RecordBatch.from_pylist(rows, schema)

    starts = F.sequence(F.lit(0).cast("long"), F.col("size") - 1, F.lit(range_bytes).cast("long"))
    ranges = archives.where("size > 0").select("path", "size", F.explode(starts).alias("start"))
    types = {"int64": "long", "string": "string", "binary": "binary"}
    # As many tasks as ranges: by size alone Spark would put these short rows into one.
    return ranges.repartition(max(ranges.count(), 1), "path", "start").mapInArrow(
        read, ", ".join(f"{n} {types[str(RECORD[n])]}" for n in names)
    )
