"""Writing and reading WARC archives as a table of payload chunks.

A payload longer than one chunk is written as a segmented record: the first chunk in the
record itself, the others in ``continuation`` records that follow it in the same file. So no
step holds more of a payload than one chunk beside the input row. Repeated payloads are
written once; later records are ``revisit`` records that name the first one.

Archives are gzip files read as a stream, wherever Spark can read. The reader returns one row
per chunk, with the running size and SHA-1 of the payload up to and with that chunk, so the
last chunk's row describes the whole payload.
"""

from __future__ import annotations

import base64
import hashlib
import uuid
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

CHUNK_BYTES = 1 << 20
MARK = b"\r\n\r\n"
#: The date of a record whose capture time is unknown; a fixed one keeps reruns equal.
UNDATED = "1970-01-01T00:00:00Z"
CHUNKS = (
    "record_id string, uri string, record_type string, refers_to string, chunk_no bigint, is_last boolean, "
    "payload_bytes bigint, payload_digest string, data binary"
)


def base32(digest: bytes) -> str:
    return base64.b32encode(digest).decode()


def shared_folder(spark: SparkSession, name: str) -> str:
    """A fresh folder under the session's checkpoint folder, which all executors share."""
    base = spark.sparkContext.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share, or name a path")
    return f"{base.rstrip('/')}/{name}-{uuid.uuid4().hex}"


def mark_revisits(pages: DataFrame, id_col: str, body_col: str, min_bytes: int = 0) -> DataFrame:
    """The rows of ``pages`` with ``refers_to``: the smallest id with an equal payload, or
    NULL for that record itself, for smaller payloads and for rows without an id.

    Only ids and digests are grouped; payloads move once, dealt out by id.
    """
    digest = F.sha2(F.col(body_col), 256)
    keys = pages.filter(F.octet_length(body_col) >= min_bytes).select(
        F.col(id_col).alias("own_id"), digest.alias("own_digest")
    )
    firsts = keys.groupBy("own_digest").agg(F.min("own_id").alias("refers_to"), F.count("own_id").alias("n"))
    firsts = firsts.filter(F.col("n") > 1).withColumnRenamed("own_digest", "digest")
    later = keys.join(firsts, F.col("own_digest") == F.col("digest")).filter(F.col("own_id") != F.col("refers_to"))
    later = later.select("own_id", "digest", "refers_to").distinct()
    return pages.join(later, (F.col(id_col) == F.col("own_id")) & (digest == F.col("digest")), "left").select(
        *pages.columns, "refers_to"
    )


def _record(kind: str, headers: dict, block: bytes) -> bytes:
    lines = [b"WARC/1.1", f"WARC-Type: {kind}".encode()]
    lines += [f"{k}: {v}".encode() for k, v in headers.items() if v is not None]
    lines.append(f"Content-Length: {len(block)}".encode())
    return b"\r\n".join(lines) + MARK + block


def _records(ident, uri, refers_to, payload: bytes, chunk_bytes: int) -> Iterator[bytes]:
    """The records of one page, each at most a chunk long."""
    view = memoryview(payload)
    digest = hashlib.sha1()
    for at in range(0, len(view), chunk_bytes):
        digest.update(view[at : at + chunk_bytes])
    name = "" if ident is None else ident
    http = f"HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: {len(view)}".encode() + MARK
    headers = {
        "WARC-Record-ID": f"<urn:page:{name}>",
        "WARC-Date": UNDATED,
        "WARC-Target-URI": None if uri is None else " ".join(uri.split()),
        "WARC-Payload-Digest": f"sha1:{base32(digest.digest())}",
        "Content-Type": "application/http;msgtype=response",
    }
    if refers_to is not None:
        headers["WARC-Refers-To"] = f"<urn:page:{refers_to}>"
        headers["WARC-Profile"] = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
        yield _record("revisit", headers, http)
        return
    if len(view) > chunk_bytes:
        headers["WARC-Segment-Number"] = 1
    yield _record("response", headers, http + bytes(view[:chunk_bytes]))
    for number, at in enumerate(range(chunk_bytes, len(view), chunk_bytes), 2):
        more = {
            "WARC-Record-ID": f"<urn:page:{name}:{number}>",
            "WARC-Date": UNDATED,
            "WARC-Segment-Number": number,
            "WARC-Segment-Origin-ID": f"<urn:page:{name}>",
            "WARC-Segment-Total-Length": len(view) if at + chunk_bytes >= len(view) else None,
        }
        yield _record("continuation", more, bytes(view[at : at + chunk_bytes]))


def write_archives(
    pages: DataFrame,
    path: str,
    id_col: str = "page_id",
    uri_col: str = "url",
    html_col: str = "html",
    min_revisit_bytes: int = 0,
    chunk_bytes: int = CHUNK_BYTES,
) -> None:
    """Write one WARC record (or segmented record) for each row under the new folder ``path``.

    A NULL payload is empty, a NULL uri leaves its header out, a NULL id is written as an
    empty name. Of equal payloads of at least ``min_revisit_bytes`` the smallest id is the
    response. Repeated rows are written each. An empty table gives archives without records.
    """
    body = F.coalesce(F.col(html_col), F.lit("")).cast("binary")
    rows = pages.select(F.col(id_col).alias("ident"), F.col(uri_col).alias("uri"), body.alias("body"))

    def render(batches):
        for batch in batches:
            for row in zip(*(batch.column(i).to_pylist() for i in (0, 1, 3, 2))):
                for record in _records(*row, chunk_bytes):
                    yield pa.RecordBatch.from_arrays([pa.array([record], pa.binary())], names=["value"])

    def grouped(batches):
        """Records in batches of about a chunk."""
        held, size = [], 0
        for batch in render(batches):
            held.append(batch.column(0))
            size += batch.nbytes
            if size >= chunk_bytes:
                yield pa.RecordBatch.from_arrays([pa.concat_arrays(held)], names=["value"])
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.concat_arrays(held)], names=["value"])

    records = mark_revisits(rows, "ident", "body", min_revisit_bytes).mapInArrow(grouped, "value binary")
    # Each row is a record without its closing mark, which the text writer adds.
    records.select(F.col("value").cast("string")).write.option("lineSep", MARK.decode()).text(path, compression="gzip")


def _stream(lines: Iterable[bytes]) -> Iterator[tuple[dict, bytes]]:
    """(headers, block) of each record of an archive that comes cut at every closing mark.

    A block may hold the mark, or end in the first bytes of one, so its length decides where
    it ends; what was read beyond it is the next record's head.
    """
    lines = iter(lines)
    head = next(lines, None)
    while head is not None:
        if not head.startswith(b"WARC/"):
            raise ValueError(f"a WARC record should start here: {head[:40]!r}")
        headers = dict(x.decode().split(": ", 1) for x in head.split(b"\r\n")[1:])
        need = int(headers["Content-Length"])
        parts, size = [], 0
        while size < need + len(MARK) and (line := next(lines, None)) is not None:
            parts += [line, MARK]
            size += len(line) + len(MARK)
        whole = b"".join(parts)
        if len(whole) < need:
            raise ValueError("a WARC archive ends within a record")
        yield headers, whole[:need]
        beyond = whole[need + len(MARK) :].removesuffix(MARK)
        head = beyond or next(lines, None)


def _chunks(records: Iterable[tuple[dict, bytes]]) -> Iterator[tuple]:
    """Chunk rows in the order of CHUNKS; a payload's digest is carried from chunk to chunk."""
    page, digest, size, total = None, None, 0, 0
    for headers, block in records:
        kind = headers["WARC-Type"]
        if kind == "continuation":
            number = int(headers["WARC-Segment-Number"]) - 1
        else:
            http, block = block.split(MARK, 1)
            total = int(http.rpartition(b"Content-Length: ")[2])
            refers_to = headers.get("WARC-Refers-To")
            page = (
                headers["WARC-Record-ID"][10:-1] or None,
                headers.get("WARC-Target-URI"),
                kind,
                refers_to and refers_to[10:-1],
            )
            number, size, digest = 0, 0, hashlib.sha1()
        size += len(block)
        digest.update(block)
        if kind == "revisit":  # its payload is in the record it refers to
            yield (*page, 0, True, total, headers["WARC-Payload-Digest"].removeprefix("sha1:"), block)
        else:
            yield (*page, number, size == total, size, base32(digest.digest()), block)


def read_archives(spark: SparkSession, path: str, with_data: bool = True) -> DataFrame:
    """One row per payload chunk of the archives under ``path``.

    record_id, uri, record_type, refers_to, chunk_no (from 0), is_last, payload_bytes and
    payload_digest (base32 SHA-1) up to and with this chunk, data. A revisit has one row with
    the size and digest of the payload it repeats and no bytes. ``with_data=False`` leaves
    data NULL, for reports on sizes and digests.
    """
    types = [pa.string()] * 4 + [pa.int64(), pa.bool_(), pa.int64(), pa.string(), pa.binary()]
    names = [x.split(" ")[0] for x in CHUNKS.split(", ")]

    def parse(batches):
        def lines():
            for batch in batches:
                for value in batch.column(0):
                    yield value.as_py()

        held, size = [], 0
        for *row, data in _chunks(_stream(lines())):
            held.append((*row, data if with_data else None))
            size += len(data) * with_data + 200
            if size >= CHUNK_BYTES:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)
                held, size = [], 0
        if held:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*held), types)], names=names)

    # A gzip file isn't split, so a task sees its lines from the start and in order.
    lines = spark.read.option("lineSep", MARK.decode()).text(path)
    return lines.select(F.col("value").cast("binary")).mapInArrow(parse, CHUNKS)
