"""Token ids of a corpus in binary files, with keyed access to every document.

A store is a folder of

* payloads: raw little-endian ids, two bytes each if the vocabulary allows it,
  else four; documents follow each other in ascending doc_id;
* indexes: for a share of the keys each, a minimal perfect hash that gives a
  key its slot, and in the slot a fingerprint of the key and the place of its
  document. One slot is read for a key, however large the corpus is;
* the tables ``payloads`` and ``indexes``, which list the files that count.
  Files of lost or repeated tasks are in neither.

Every document is closed by an end token. Files are written and read by the
tasks themselves, so nothing passes through Spark's driver.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.llm.byte_tokens import piece_encoder
from matchform.llm.files import create, open_random
from matchform.llm.perfect_hash import PerfectHash
from matchform.llm.words import bounded
from matchform.sources.checkpoints import write_shared

SLICE_BYTES = 1 << 21
READ_BYTES = 1 << 21
_SLOT = np.dtype([("print", "<u4"), ("payload", "<u4"), ("start", "<u8"), ("size", "<u8")])


def _key() -> dict[str, F.Column]:
    """A key's two hashes; doc_id may be of any type, or null."""
    parts = [F.col("doc_id").cast("string"), F.col("doc_id").isNull(), F.col("copy")]
    return {"high": F.xxhash64(*parts), "low": F.xxhash64(F.lit(1), *parts)}


def write_store(docs: DataFrame, tokenizer: str, folder: str, end_id: int = 2) -> None:
    """Write the ids of ``docs`` (doc_id, text) to a new store in ``folder``.

    ``tokenizer`` is a tokenizers .json file readable on every machine. A null
    or empty text has its end token only. Rows with the same doc_id are
    documents of their own, told apart by ``copy``, numbered from 0 in the
    order of their texts; a null doc_id counts as a value and comes first.
    Other columns are ignored. No documents give an empty store.
    """
    spark = docs.sparkSession
    ordered = docs.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, path, out, total = TaskContext.get().partitionId(), f"{folder}/{uuid.uuid4().hex}.ids", None, 0
        last, copy = object(), 0
        for batch in batches:
            for part in bounded(batch, 1, SLICE_BYTES):
                encoder = piece_encoder(tokenizer)
                kind = "<u2" if max(encoder.tokenizer.get_vocab_size(), end_id + 1) <= 1 << 16 else "<u4"
                ids, bounds = encoder.encode(part.column(1))
                ids = np.insert(ids.astype(kind), bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                out = out or create(path)
                out.write(ids)
                copies = []
                for key in part.column(0).to_pylist():
                    last, copy = key, copy + 1 if key == last else 0
                    copies.append(copy)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(copies, pa.int32()), pa.array([task] * len(part), pa.int32()),
                     pa.array([path] * len(part)), pa.array([np.dtype(kind).itemsize] * len(part), pa.int32()),
                     pa.array(total + bounds[:-1]), pa.array(np.diff(bounds))],
                    ["doc_id", "copy", "payload", "path", "width", "start", "size"],
                )
                total += int(bounds[-1])
        if out:
            out.close()

    kind = docs.schema["doc_id"].dataType.simpleString()
    places = write_shared(ordered.mapInArrow(
        write, f"doc_id {kind}, copy int, payload int, path string, width int, start bigint, size bigint"))
    payloads = places.groupBy("payload", "path", "width").agg(F.sum("size").alias("n_ids"))
    earlier = Window.orderBy("payload").rowsBetween(Window.unboundedPreceding, -1)  # one row a payload
    payloads = payloads.withColumn("before", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)))
    payloads.write.parquet(f"{folder}/payloads")

    def index(key: tuple[pa.Scalar, ...], rows: pa.Table) -> pa.Table:
        high, low = (rows[c].to_numpy().view(np.uint64) for c in ("high", "low"))
        hashed = PerfectHash.build(high, low)
        slots = np.zeros(len(rows), _SLOT)
        for name, values in (("print", low >> np.uint64(32)), *((c, rows[c].to_numpy()) for c in ("payload", "start", "size"))):
            slots[name][hashed.slots(high, low)] = values
        path = f"{folder}/{uuid.uuid4().hex}.index"
        with create(path) as out:
            out.write(hashed.to_bytes())
            out.write(slots.tobytes())
        return pa.table({"share": pa.array([key[0].as_py()], pa.int32()), "path": [path]})

    # as many indexes as payloads, so that both kinds of files grow in number, not in size
    shares = max(1, spark.read.parquet(f"{folder}/payloads").count())
    keyed = places.select(*(c.alias(name) for name, c in _key().items()), "payload", "start", "size")
    keyed = keyed.withColumn("share", F.pmod("high", F.lit(shares)).cast("int"))
    keyed.groupBy("share").applyInArrow(index, "share int, path string").withColumn("shares", F.lit(shares)).write.parquet(
        f"{folder}/indexes")


def find_documents(keys: DataFrame, folder: str) -> DataFrame:
    """Where the documents ``keys`` (doc_id, and copy if ids repeat) lie in the store in ``folder``.

    Columns: doc_id, copy, payload (the file's number), path, width, at (the
    document's first id in that file), start (ids of all documents before it) and size. Keys that the
    store does not have are left out but for one in four billion.
    """
    spark = keys.sparkSession
    indexes, payloads = (spark.read.parquet(f"{folder}/{name}") for name in ("indexes", "payloads"))
    if "copy" not in keys.columns:
        keys = keys.withColumn("copy", F.lit(0))
    keys = keys.select("doc_id", F.col("copy").cast("int").alias("copy")).withColumns(_key())
    known = indexes.agg(F.max("shares")).first()[0] or 1
    keys = keys.withColumn("share", F.pmod("high", F.lit(known)).cast("int"))
    kind = keys.schema["doc_id"].dataType.simpleString()

    def look(key: tuple[pa.Scalar, ...], batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashed = None
        for batch in batches:
            if not hashed:
                with open_random(batch.column("path")[0].as_py()) as file:
                    data = file.read()
                hashed, at = PerfectHash.from_bytes(data)
                slots = np.frombuffer(data, _SLOT, offset=at)
            high, low = (batch.column(c).to_numpy().view(np.uint64) for c in ("high", "low"))
            slot = hashed.slots(high, low)
            found = np.flatnonzero((slot >= 0) & (slots["print"][slot] == low >> np.uint64(32)))
            own = slots[slot[found]]
            yield pa.RecordBatch.from_arrays(
                [batch.column(c).take(pa.array(found)) for c in ("doc_id", "copy")]
                + [pa.array(own[c].astype(np.int64)) for c in ("payload", "start", "size")],
                ["doc_id", "copy", "payload", "at", "size"],
            )

    found = keys.join(indexes.select("share", "path"), "share").groupBy("share").applyInArrow(
        look, f"doc_id {kind}, copy int, payload bigint, at bigint, size bigint")
    return found.join(payloads, "payload").select(
        "doc_id", "copy", "payload", "path", "width", "at", (F.col("before") + F.col("at")).alias("start"), "size")


def read_documents(places: DataFrame) -> DataFrame:
    """``places`` as given by ``find_documents`` with the documents' ids, little-endian unsigned 32-bit.

    Columns: doc_id, copy, start, size, ids. Documents that follow each other
    in a file are read together.
    """
    kind = places.schema["doc_id"].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        path, file = None, None
        for batch in batches:
            paths = batch.column("path").to_pylist()
            width, at, size = (batch.column(c).to_numpy().astype(np.int64) for c in ("width", "at", "size"))
            first = 0
            while first < len(paths):
                last, total = first + 1, size[first]
                while (last < len(paths) and paths[last] == paths[first] and at[last] == at[last - 1] + size[last - 1]
                       and 4 * (total + size[last]) <= READ_BYTES):
                    total += size[last]
                    last += 1
                if paths[first] != path:
                    if file:
                        file.close()
                    path = paths[first]
                    file = open_random(path)
                data = file.read_at(int(total * width[first]), int(at[first] * width[first]))
                ids = np.frombuffer(data, f"<u{width[first]}").astype("<u4")
                part = batch.slice(first, last - first)
                bounds = 4 * np.concatenate([[0], np.cumsum(size[first:last])]).astype(np.int32)
                binary = pa.BinaryArray.from_buffers(pa.binary(), last - first, [None, pa.py_buffer(bounds), pa.py_buffer(ids)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(c) for c in ("doc_id", "copy", "start", "size")] + [binary],
                    ["doc_id", "copy", "start", "size", "ids"])
                first = last
        if file:
            file.close()

    ordered = places.repartitionByRange("payload", "at").sortWithinPartitions("payload", "at")
    return ordered.mapInArrow(read, f"doc_id {kind}, copy int, start bigint, size bigint, ids binary")
