"""Writing pages as WARC archives and reading archives back in chunks.

Payloads move as rows of (record, chunk number, bytes), so that neither
writing nor reading needs room for a whole record in Python; digests are
carried along from chunk to chunk. An equal payload is stored once, in the
record of the largest page_id; other records of it are revisits.

Archives are written by the tasks themselves through Arrow's file systems,
under new names. A table of the archives of finished tasks says which files
count, so files left by a lost or repeated task are never read.
"""

from __future__ import annotations

import hashlib
import uuid
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.sources.checkpoints import write_shared

CHUNK_BYTES = 1 << 18
ARCHIVE_BYTES = 1 << 30
MIN_REVISIT_BYTES = 1000
_ID = "urn:page:"
_CHUNKS = (
    "page_id bigint, record_type string, refers_to bigint, chunk int, data binary, "
    "payload_bytes bigint, payload_digest string, last boolean"
)


def _open(path: str, mode: str):
    """A byte stream of ``path``, a plain path or a URI of a file system that Arrow knows."""
    from pyarrow import fs

    system, name = fs.FileSystem.from_uri(path)
    if mode == "w":
        system.create_dir(name.rpartition("/")[0], recursive=True)
        return system.open_output_stream(name, compression=None)
    return system.open_input_stream(name, compression=None)


def with_revisits(pages: DataFrame, min_bytes: int = MIN_REVISIT_BYTES) -> DataFrame:
    """``pages`` (page_id, html) as records: payload, its SHA-1 and size, and refers_to for revisits."""
    payload = F.encode(F.coalesce("html", F.lit("")), "UTF-8")
    records = pages.select("page_id", "url", payload.alias("payload"))
    records = records.withColumns({"digest": F.sha1("payload"), "size": F.octet_length("payload").cast("bigint")})
    groups = records.filter(F.col("size") >= min_bytes).groupBy(F.col("digest").alias("same")).agg(
        F.max("page_id").alias("kept_id"), F.count(F.lit(1)).alias("n"))
    # written, so that the join below can split a payload with very many copies
    copies = write_shared(groups.filter("n > 1").drop("n"))
    joined = records.join(copies, F.col("digest") == F.col("same"), "left")
    return joined.withColumn("refers_to", F.when(~F.col("page_id").eqNullSafe(F.col("kept_id")), F.col("kept_id")))


def _header(row: dict) -> bytes:
    revisit = row["refers_to"] is not None
    lines = [
        "WARC/1.1",
        f"WARC-Type: {'revisit' if revisit else 'response'}",
        f"WARC-Record-ID: <{_ID}{'' if row['page_id'] is None else row['page_id']}>",
        "WARC-Target-URI: " + "".join(c if c > " " else f"%{ord(c):02X}" for c in row["url"] or ""),
        "WARC-Date: 1970-01-01T00:00:00Z",
        "Content-Type: text/html; charset=utf-8",
        f"WARC-Payload-Digest: sha1:{row['digest']}",
        f"X-Payload-Length: {row['size']}",
    ]
    if revisit:
        lines += [f"WARC-Refers-To: <{_ID}{row['refers_to']}>",
                  "WARC-Profile: http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"]
    return "\r\n".join([*lines, f"Content-Length: {0 if revisit else row['size']}", "", ""]).encode()


def write_archives(pages: DataFrame, folder: str) -> DataFrame:
    """Write a record per row of ``pages`` (page_id, url, html); returns the archives' paths.

    Archives are new files in ``folder``, each record a gzip member of its own.
    A null html is an empty payload, a null page_id an empty record id. No
    pages give no archives.
    """
    records = with_revisits(pages)
    # a revisit has no payload to store
    stored = F.when(F.col("refers_to").isNull(), F.col("payload")).otherwise(F.lit(b""))
    starts = F.sequence(F.lit(0), F.greatest(F.octet_length(stored) - 1, F.lit(0)), F.lit(CHUNK_BYTES))
    rows = records.select("page_id", "url", "digest", "size", "refers_to", stored.alias("stored"),
                          F.posexplode(starts).alias("chunk", "at"))
    chunks = rows.select("page_id", "url", "digest", "size", "refers_to", "chunk",
                         F.expr(f"substring(stored, at + 1, {CHUNK_BYTES})").alias("data"))

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, out, packer, written = None, None, None, 0
        for batch in batches:
            for row in batch.to_pylist():
                if row["chunk"] == 0:
                    if packer:
                        written += out.write(packer.compress(b"\r\n\r\n") + packer.flush())
                    if written > ARCHIVE_BYTES:
                        out.close()
                        yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])
                        out, written = None, 0
                    if not out:
                        path = f"{folder}/{uuid.uuid4().hex}.warc.gz"
                        out = _open(path, "w")
                    packer = zlib.compressobj(6, zlib.DEFLATED, 31)
                    written += out.write(packer.compress(_header(row)))
                written += out.write(packer.compress(row["data"]))
        if out:
            out.write(packer.compress(b"\r\n\r\n") + packer.flush())
            out.close()
            yield pa.RecordBatch.from_arrays([pa.array([path])], ["path"])

    return write_shared(chunks.mapInArrow(write, "path string"))


class _Members:
    """The uncompressed bytes of a gzip file with any number of members, read in pieces."""

    def __init__(self, stream) -> None:
        self.stream, self.unpacker, self.held = stream, zlib.decompressobj(31), b""

    def _more(self) -> bytes:
        while True:
            if self.unpacker.eof:
                rest, self.unpacker = self.unpacker.unused_data, zlib.decompressobj(31)
            else:
                rest = self.unpacker.unconsumed_tail
            rest = rest or self.stream.read(CHUNK_BYTES)
            if not rest:
                return b""
            data = self.unpacker.decompress(rest, CHUNK_BYTES)
            if data:
                return data

    def header(self) -> dict[str, str] | None:
        """The next record's fields, or None at the end of the file."""
        while b"\r\n\r\n" not in self.held:
            data = self._more()
            if not data:
                return None
            self.held += data
        text, _, self.held = self.held.partition(b"\r\n\r\n")
        return dict(line.split(": ", 1) for line in text.decode().split("\r\n")[1:])

    def take(self, size: int) -> bytes:
        """At most ``size`` bytes of the payload, at least one."""
        self.held = self.held or self._more()
        data, self.held = self.held[:size], self.held[size:]
        if not data:
            raise ValueError("an archive ends inside a record")
        return data

    def skip(self, size: int) -> None:
        while size:
            size -= len(self.take(size))


def _number(record_id: str | None) -> int | None:
    digits = (record_id or "").strip("<>").removeprefix(_ID)
    return int(digits) if digits else None


def _records(path: str) -> Iterator[dict]:
    with _open(path, "r") as stream:
        source = _Members(stream)
        while head := source.header():
            left, digest, done, chunk = int(head["Content-Length"]), hashlib.sha1(), 0, 0
            row = {"page_id": _number(head["WARC-Record-ID"]), "record_type": head["WARC-Type"],
                   "refers_to": _number(head.get("WARC-Refers-To"))}
            while left:
                data = source.take(min(left, CHUNK_BYTES))
                digest.update(data)
                left, done = left - len(data), done + len(data)
                yield row | {"chunk": chunk, "data": data, "payload_bytes": done,
                             "payload_digest": digest.hexdigest(), "last": not left}
                chunk += 1
            if not chunk:  # a revisit says what its payload was; an empty response has none
                revisit = head["WARC-Type"] == "revisit"
                yield row | {
                    "chunk": 0, "data": b"", "last": True,
                    "payload_bytes": int(head["X-Payload-Length"]) if revisit else 0,
                    "payload_digest": head["WARC-Payload-Digest"].removeprefix("sha1:") if revisit else digest.hexdigest(),
                }
            source.skip(4)


def read_chunks(spark: SparkSession, archives: DataFrame) -> DataFrame:
    """The records of ``archives`` (path) as chunk rows in payload order.

    payload_bytes and payload_digest (SHA-1, hex) cover the payload up to and
    including the row's chunk, so the row marked last has those of the whole
    payload. A revisit has one row without data, with the size and digest of
    the payload that it refers to.
    """
    schema = pa.schema([("page_id", pa.int64()), ("record_type", pa.string()), ("refers_to", pa.int64()),
                        ("chunk", pa.int32()), ("data", pa.binary()), ("payload_bytes", pa.int64()),
                        ("payload_digest", pa.string()), ("last", pa.bool_())])

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for path in batch.column(0).to_pylist():
                rows, held = [], 0
                for row in _records(path):
                    rows.append(row)
                    held += len(row["data"]) + 200
                    if held > 4 * CHUNK_BYTES:
                        yield pa.RecordBatch.from_pylist(rows, schema)
                        rows, held = [], 0
                yield pa.RecordBatch.from_pylist(rows, schema)

    tasks = max(1, archives.count())
    return archives.repartition(tasks).mapInArrow(read, _CHUNKS)
