"""Packing documents into token sequences of one length by concatenating and cutting.

Every document's ids, each closed by an end token, form one long stream. A
first pass encodes the documents and numbers their tokens within each task;
the totals per task give each task its place in the stream; a second pass
cuts the stored ids at multiples of the sequence length. Only the last
sequence of the whole corpus is padded.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.tokens import encoder
from matchform.llm.words import bounded
from matchform.sources.checkpoints import write_shared

_PIECES = "start bigint, length bigint, ids binary, doc_tokens bigint, sequence_id bigint, offset bigint"


def _binary(ids: np.ndarray, bounds: np.ndarray) -> pa.Array:
    """Little-endian 32-bit ids between consecutive ``bounds`` as binary values."""
    data = pa.py_buffer(np.ascontiguousarray(ids, "<u4"))
    return pa.LargeBinaryArray.from_buffers(
        pa.large_binary(), len(bounds) - 1, [None, pa.py_buffer(bounds * 4), data]
    ).cast(pa.binary())


def _encode(docs: DataFrame, tokenizer: str, end_id: int) -> DataFrame:
    """Each document's ids with the task that encoded it and the tokens before it in that task."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        task, before = TaskContext.get().partitionId(), 0
        for batch in batches:
            for part in bounded(batch):
                ids, bounds = encoder(tokenizer).encode(part.column(0))
                ids = np.insert(ids, bounds[1:], end_id)
                bounds = bounds + np.arange(len(bounds))
                yield pa.RecordBatch.from_arrays(
                    [part.column(1), pa.array([task] * len(part), pa.int32()),
                     pa.array(before + bounds[:-1]), _binary(ids, bounds)],
                    ["doc_id", "task", "before", "ids"],
                )
                before += int(bounds[-1])

    kind = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("text", "doc_id").mapInArrow(run, f"doc_id {kind}, task int, before bigint, ids binary")


def pack(docs: DataFrame, tokenizer: str, length: int = 4096, end_id: int = 2) -> DataFrame:
    """Pieces of ``docs`` (doc_id, text) in sequences of ``length`` tokens.

    One row per piece: doc_id, start (the document's ids before it), length,
    ids (little-endian unsigned 32-bit), doc_tokens, sequence_id and offset in
    the sequence. Sequences are gapless from offset 0. A null or empty text
    has its end token only; repeated rows are packed as often as they occur;
    other columns are ignored. No documents give no pieces.
    """
    coded = write_shared(_encode(docs, tokenizer, end_id))
    size = F.octet_length("ids") / 4
    totals = coded.groupBy("task").agg(F.sum(size).cast("bigint").alias("total"))
    earlier = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    places = totals.select("task", F.coalesce(F.sum("total").over(earlier), F.lit(0)).alias("place"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, 1):
                at = part.column(2).to_numpy()
                sizes = pc.binary_length(part.column(1)).to_numpy().astype(np.int64) // 4
                first, last = at // length, (at + sizes - 1) // length
                pieces = last - first + 1
                row = np.repeat(np.arange(len(at)), pieces)
                nth = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                begin = np.maximum(at[row], (first[row] + nth) * length)
                end = np.minimum(at[row] + sizes[row], (first[row] + nth + 1) * length)
                # pieces follow each other as the documents do, so their ids lie in order
                ids = np.frombuffer(b"".join(part.column(1).to_pylist()), "<u4")
                bounds = np.concatenate([[0], np.cumsum(end - begin)])
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(row)), pa.array(begin - at[row]), pa.array(end - begin),
                     _binary(ids, bounds), pa.array(sizes[row]), pa.array(begin // length), pa.array(begin % length)],
                    ["doc_id", "start", "length", "ids", "doc_tokens", "sequence_id", "offset"],
                )

    # one row per task of the first pass
    placed = coded.join(F.broadcast(places), "task").select("doc_id", "ids", (F.col("before") + F.col("place")).alias("at"))
    kind = docs.schema["doc_id"].dataType.simpleString()
    return placed.mapInArrow(cut, f"doc_id {kind}, {_PIECES}")
