"""Removing passages that also stand in an earlier document.

A passage counts from ``width`` consecutive words on. Comparing every window
of that length through a shuffle would move the corpus many times over, so
windows are taken in runs: neighbouring windows with the same smallest hash of
eight consecutive words (their anchor). Equal windows have equal anchors, and
inside a shared passage whole runs are equal. Hence

1. a run whose anchor stands in one document only has no repeated window;
2. an equal run in an earlier document decides all its windows at once;
3. only runs that share an anchor but differ, mostly at the edges of shared
   passages, have their windows compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.words import bounded, span_hashes, split_words, window_hashes
from matchform.sources.checkpoints import write_shared

ANCHOR_WORDS = 8
_KEY = ["doc_id", "text_key"]


def _sliding_min(values: np.ndarray, width: int) -> np.ndarray:
    """Smallest of every ``width`` consecutive values."""
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    rest = width - size
    return np.minimum(values[: len(values) - rest], values[rest:]) if rest else values


def _runs(texts: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """For each run of windows: text number, first window, number of windows, anchor, hash of all its words."""
    words = split_words(texts)
    counts = np.maximum(np.diff(words.bounds) - width + 1, 0)
    row = np.repeat(np.arange(len(counts)), counts)
    if not len(row):
        return row, row, row, row, row
    first = np.repeat(words.bounds[:-1] - np.cumsum(counts) + counts, counts) + np.arange(len(row))
    anchor = _sliding_min(window_hashes(words.hashes, ANCHOR_WORDS), width - ANCHOR_WORDS + 1)[first]
    begins = np.flatnonzero(np.concatenate([[True], (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1])]))
    sizes = np.diff(np.append(begins, len(row)))
    start = first[begins]
    whole = span_hashes(words.hashes, start, start + sizes + width - 1)
    return row[begins], start - words.bounds[row[begins]], sizes, anchor[begins].view(np.int64), whole.view(np.int64)


def _windows(texts: pa.Array, spans: pa.Array, width: int) -> tuple[np.ndarray, ...]:
    """Text number, position and hash of the windows in ``spans``, each text's list of (first, n)."""
    words = split_words(texts)
    flat = spans.flatten()
    begins, sizes = (flat.field(k).to_numpy() for k in (0, 1))
    row = np.repeat(np.arange(len(spans)), pc.list_value_length(spans).to_numpy())
    at = np.repeat(begins - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
    row = np.repeat(row, sizes)
    start = words.bounds[row] + at
    return row, at, span_hashes(words.hashes, start, start + width).view(np.int64)


def _cut(text: str, spans: list[dict], width: int) -> tuple[str, int, int]:
    """``text`` without the words that its repeated windows cover, its number of words, and of those removed."""
    words = split_words(pa.array([text]))
    n = len(words.starts)
    change = np.zeros(n + 1, np.int64)
    for span in spans:
        change[span["first"]] += 1
        change[span["first"] + span["n"] + width - 1] -= 1
    gone = np.cumsum(change)[:n] > 0
    # each removed word goes with the white space after it
    ends = np.append(words.starts[1:], len(words.data))
    edges = np.flatnonzero(np.diff(np.concatenate([[False], gone, [False]])))
    data, out, at = words.data.tobytes(), [], 0
    for first, last in zip(edges[::2], edges[1::2]):
        out.append(data[at : words.starts[first]])
        at = ends[last - 1]
    return b"".join([*out, data[at:]]).decode(), n, int(gone.sum())


def remove_repeats(docs: DataFrame, width: int = 50) -> DataFrame:
    """``docs`` (doc_id, text) with repeated passages cut from text, and n_words and n_removed.

    A word goes if it lies in ``width`` consecutive words that also stand in a
    document with a smaller doc_id, judged on the texts as given. Words are
    runs of characters other than space and 0x09 to 0x0D; white space between
    kept words stays. Null texts stay null with no words. Rows without doc_id
    are kept whole and are no one's repeat. Rows with the same doc_id do not
    repeat each other. Columns named n_words or n_removed are replaced. ``width``
    is at least 8.
    """
    if width < ANCHOR_WORDS:
        raise ValueError(f"width must be at least {ANCHOR_WORDS}")
    columns = [c for c in docs.columns if c not in ("n_words", "n_removed")]
    # in one column, so that their names do not matter here
    others = F.struct(F.lit(0).alias("_"), *(docs[f"`{c}`"] for c in columns if c not in ("doc_id", "text")))
    docs = docs.select("doc_id", "text", F.xxhash64("text").alias("text_key"), others.alias("others"))
    rows = docs.select("text", "doc_id", "text_key").filter("doc_id is not null and text is not null")
    kind = docs.schema["doc_id"].dataType.simpleString()

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                row, *found = _runs(part.column(0), width)
                ids = part.select(_KEY).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*ids.columns, *map(pa.array, found)], [*_KEY, "first", "n", "anchor", "run"])

    found = write_shared(rows.mapInArrow(
        runs, f"doc_id {kind}, text_key bigint, first bigint, n bigint, anchor bigint, run bigint"))
    anchors = found.groupBy("anchor").agg(
        F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi"), (F.min("run") != F.max("run")).alias("mixed"))
    # tables that are joined on keys with very many rows are written first, so that Spark can split those rows
    shared = write_shared(found.join(write_shared(anchors.filter("lo < hi").select("anchor", "mixed")), "anchor"))
    earliest = write_shared(shared.groupBy("run").agg(F.min("doc_id").alias("lo")))
    judged = shared.join(earliest, "run")
    whole = judged.filter("lo < doc_id").select(*_KEY, "first", "n")

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                row, at, hashes = _windows(part.column(0), part.column(3), width)
                ids = part.select(_KEY).take(pa.array(row))
                yield pa.RecordBatch.from_arrays([*ids.columns, pa.array(at), pa.array(hashes)], [*_KEY, "first", "window"])

    edges = judged.filter("mixed and lo = doc_id").groupBy(*_KEY).agg(F.collect_list(F.struct("first", "n")).alias("spans"))
    single = write_shared(rows.join(edges, _KEY).select("text", *_KEY, "spans").mapInArrow(
        windows, f"doc_id {kind}, text_key bigint, first bigint, window bigint"))
    known = single.groupBy("window").agg(F.min("doc_id").alias("lo"), F.max("doc_id").alias("hi")).filter("lo < hi")
    repeated = single.join(write_shared(known.select("window", "lo")), "window").filter("lo < doc_id")
    spans = whole.union(repeated.select(*_KEY, "first", F.lit(1).cast("bigint")))
    spans = write_shared(spans.groupBy(*_KEY).agg(F.collect_list(F.struct("first", "n")).alias("spans")))

    @F.arrow_udf("struct<text: string, n_words: bigint, n_removed: bigint>")
    def cut(texts: pa.Array, spans: pa.Array) -> pa.Array:
        kind = pa.struct([("text", pa.string()), ("n_words", pa.int64()), ("n_removed", pa.int64())])
        done = [pa.array([], kind)]
        for part in bounded(pa.RecordBatch.from_arrays([texts, spans], ["text", "spans"])):
            out = [(None, 0, 0) if text is None else _cut(text, found or [], width)
                   for text, found in zip(part.column(0).to_pylist(), part.column(1).to_pylist())]
            done.append(pa.StructArray.from_arrays([pa.array(v, t.type) for v, t in zip(zip(*out), kind)], fields=list(kind)))
        return pa.concat_arrays(done)

    # Spark repeats a deterministic function for each column taken from it and each filter on them
    cut = cut.asNondeterministic()
    joined = docs.join(spans, _KEY, "left").withColumn("cut", cut("text", "spans"))
    own = {"doc_id": F.col("doc_id"), "text": F.col("cut.text").alias("text")}
    return joined.select(*(own.get(c, F.col("others").getField(c).alias(c)) for c in columns), "cut.n_words", "cut.n_removed")
