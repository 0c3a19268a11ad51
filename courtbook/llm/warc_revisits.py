"""WARC archives in which every payload is stored once.

Only record headers are grouped by payload digest: the record with the smallest id
of each digest is the response, the others become revisit records that name it.
Archives are gzip files of one member per record, written and read through
``pyarrow.fs``, so the folder may be on any store that it knows.
"""

from __future__ import annotations

import base64
import hashlib
import re
import uuid
import zlib
from collections.abc import Iterator
from datetime import UTC, datetime
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_END = b"\r\n\r\n"
_READ_BYTES = 1 << 16
_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
_RECORD_SCHEMA = "id long, uri string, record_type string, refers_to long, payload_bytes long, payload_digest string"


def resolve_revisits(records: DataFrame, min_bytes: int = 0) -> DataFrame:
    """Add ``digest`` and ``refers_to`` to ``records(id, uri, payload)``.

    ``refers_to`` is the smallest id with an equal payload of at least ``min_bytes``,
    or null for the record that has this id and for payloads without an equal. Rows
    that repeat the smallest id are all responses. A null payload counts as empty.
    """
    records = (records.select("id", "uri", F.coalesce("payload", F.lit(b"")).alias("payload"))
               .withColumn("digest", F.sha1("payload")))
    shared = (records.where(F.length("payload") >= min_bytes).groupBy("digest")
              .agg(F.min("id").alias("first"), F.count("*").alias("n")).where("n > 1").select("digest", "first"))
    return (records.join(shared, "digest", "left")
            .select("id", "uri", "payload", "digest", F.when(~F.col("id").eqNullSafe(F.col("first")), F.col("first")).alias("refers_to")))


def _record(kind: str, fields: dict[str, str | None], block: bytes) -> bytes:
    head = "".join(f"{k}: {v}\r\n" for k, v in fields.items() if v is not None)
    raw = f"WARC/1.1\r\nWARC-Type: {kind}\r\n{head}Content-Length: {len(block)}\r\n\r\n".encode() + block + _END
    return zlib.compress(raw, 1, wbits=31)


def _urn(record_id: int | None) -> str:
    return f"<urn:record:{'' if record_id is None else record_id}>"


def write_archives(resolved: DataFrame, folder: str, date: datetime | None = None,
                   archive_bytes: int = 1 << 26) -> DataFrame:
    """Write the rows of ``resolve_revisits`` as ``.warc.gz`` files; list them as ``(path, records)``.

    The result must be stored before it is used: storing it does the writing. File
    names are new in each attempt of a task, and only files of finished tasks are
    listed. A new file begins after ``archive_bytes``.
    """
    stamp = (date or datetime.now(UTC)).strftime("%Y-%m-%dT%H:%M:%SZ")

    def encode(rid: int | None, uri: str | None, payload: bytes | None, digest: str, refers_to: int | None, size: int) -> bytes:
        http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {size}\r\n\r\n".encode()
        revisit = refers_to is not None
        return _record("revisit" if revisit else "response", {
            "WARC-Record-ID": _urn(rid),
            "WARC-Date": stamp,
            "WARC-Target-URI": None if uri is None else quote(uri, safe="%/:=&?~#+!$,;'@()*[]"),
            "WARC-Payload-Digest": "sha1:" + base64.b32encode(bytes.fromhex(digest)).decode(),
            "WARC-Profile": _PROFILE if revisit else None,
            "WARC-Refers-To": _urn(refers_to) if revisit else None,
            "Content-Type": "application/http;msgtype=response",
        }, http if revisit else http + payload)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, base = fs.FileSystem.from_uri(folder)
        store.create_dir(base)
        out, path, written, records = None, "", 0, 0
        for batch in batches:
            for row in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                if out is None:
                    path, written, records = f"{base}/{uuid.uuid4().hex}.warc.gz", 0, 0
                    out = store.open_output_stream(path, compression=None)
                    out.write(_record("warcinfo", {"WARC-Record-ID": f"<urn:uuid:{uuid.uuid4()}>", "WARC-Date": stamp,
                                                   "Content-Type": "application/warc-fields"}, b"format: WARC File Format 1.1\r\n"))
                raw = encode(*row)
                out.write(raw)
                written += len(raw)
                records += 1
                if written >= archive_bytes:
                    out.close()
                    out = None
                    yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})
        if out is not None:
            out.close()
            yield pa.RecordBatch.from_pydict({"path": [path], "records": [records]})

    rows = resolved.select("id", "uri", F.when(F.col("refers_to").isNull(), F.col("payload")).alias("payload"),
                           "digest", "refers_to", F.length("payload").alias("size"))
    return rows.mapInArrow(write, "path string, records long")


def _members(stream: pa.NativeFile) -> Iterator[bytes]:
    """The unpacked gzip members of a file."""
    rest = stream.read(_READ_BYTES)
    while rest:
        member, parts = zlib.decompressobj(31), []
        while not member.eof:
            if not rest:
                raise EOFError("archive ends inside a record")
            parts.append(member.decompress(rest))
            rest = member.unused_data or (b"" if member.eof else stream.read(_READ_BYTES))
        yield b"".join(parts)
        rest = rest or stream.read(_READ_BYTES)


def _parse(raw: bytes) -> tuple | None:
    head, _, rest = raw.partition(_END)
    fields = dict(line.split(": ", 1) for line in head.decode().split("\r\n")[1:])
    kind = fields["WARC-Type"]
    if kind not in ("response", "revisit"):
        return None
    http, _, payload = rest[: int(fields["Content-Length"])].partition(_END)
    digest = fields["WARC-Payload-Digest"].removeprefix("sha1:")
    size = int(re.search(rb"Content-Length: (\d+)", http)[1])
    if kind == "response" and (len(payload) != size or base64.b32encode(hashlib.sha1(payload).digest()).decode() != digest):
        raise ValueError(f"payload of {fields['WARC-Record-ID']} does not match its headers")
    rid, refers_to = (re.fullmatch(r"<urn:record:(-?\d*)>", fields.get(k, _urn(None)))[1] for k in ("WARC-Record-ID", "WARC-Refers-To"))
    return (int(rid) if rid else None, fields.get("WARC-Target-URI"), kind, int(refers_to) if refers_to else None,
            size, digest, payload if kind == "response" else None)


def read_archives(archives: DataFrame, folder: str, payloads: bool = False) -> DataFrame:
    """The response and revisit records of ``archives(path, ...)``, one archive a task.

    Size and digest of a revisit are those of the payload it stands for. Payloads of
    responses are checked against their headers, and returned if asked for.
    """
    names = [*(f.split()[0] for f in _RECORD_SCHEMA.split(", ")), "payload"]
    width = len(names) - (not payloads)
    schema = pa.schema(list(zip(names, [pa.int64(), pa.string(), pa.string(), pa.int64(), pa.int64(), pa.string(), pa.binary()], strict=True))[:width])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store, _ = fs.FileSystem.from_uri(folder)
        for path in (p for batch in batches for p in batch.column(0).to_pylist()):
            with store.open_input_stream(path, compression=None) as stream:
                rows, held = [], 0
                for row in filter(None, map(_parse, _members(stream))):
                    rows.append(row[:width])
                    held += len(row[-1] or b"") * payloads + 100
                    if held > 1 << 24:
                        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)
                        rows, held = [], 0
                if rows:
                    yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(zip(*rows, strict=True), schema, strict=True)], schema=schema)

    spread = archives.select("path").repartition(max(1, archives.count()))
    return spread.mapInArrow(read, _RECORD_SCHEMA + ", payload binary" * payloads)
