"""Hard negatives for training retrieval models, from exact inner products.

For an anchor and a positive (a close vector of its label), a hard negative is
a vector of another label that is nearly as close to the anchor as the
positive is. Vectors are scaled to whole numbers, so all scores are exact.

Scores come from packed products. The components of several candidates are
shifted to be positive and put into separate fields of one wide integer. One
multiplication with an anchor's component then serves all of them, and after
summing over the components each field holds one candidate's score. The wide
integers stay below 2**53 and are held as doubles, in which such sums are
exact and matrix products fast.

Anchors are taken in blocks of bounded size, each compared with the whole
table, which no shuffle moves: every task keeps its best few candidates.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.sources.checkpoints import checkpoint_folder, write_shared

SCALE = 256
LARGEST = 1 << 26  # of a scaled component, so that scores fit in 64 bits
ANCHORS = 4096  # in a block
_CANDIDATES = 1024  # compared with them at once
_EXACT_BITS = 53
_LOWEST = -(1 << 62)  # below any score, and its negative is a number too
_RESULT = ("anchor_id bigint, positive_id bigint, rank int, negative_id bigint, "
           "positive_score bigint, negative_score bigint")


def _matrix(vectors: pa.Array, width: int = 0) -> tuple[np.ndarray, np.ndarray]:
    """Scaled vectors, one a row, and which of them have only finite components of bounded size."""
    sizes = vectors.value_lengths().fill_null(0).to_numpy().astype(np.int64)
    flat = vectors.flatten()
    values = np.floor(SCALE * flat.cast(pa.float64()).to_numpy(zero_copy_only=False))  # null: not a number
    row = np.repeat(np.arange(len(sizes)), sizes)
    column = np.arange(len(values)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
    bad = ~(np.abs(values) < LARGEST)
    good = np.bincount(row, weights=bad, minlength=len(sizes)) == 0
    out = np.zeros((len(sizes), max(width, int(sizes.max(initial=0)))))
    out[row, column] = np.where(bad, 0, values)
    return out, good


def packed_products(anchors: np.ndarray, candidates: np.ndarray) -> np.ndarray:
    """Exact inner products of whole-number vectors: one row an anchor, one column a candidate."""
    shift = -min(0.0, candidates.min(initial=0.0))
    raised = candidates + shift
    # no partial sum of a field goes beyond this
    most = int(np.abs(anchors).sum(axis=1).max(initial=0)) * int(raised.max(initial=0))
    bits = most.bit_length() + 1
    fields = _EXACT_BITS // bits
    if not fields:  # too large for doubles
        return anchors.astype(np.int64) @ candidates.T.astype(np.int64)
    count = -(-len(candidates) // fields)
    wide = np.zeros((count, candidates.shape[1]))
    for k in range(fields):
        part = raised[k * count : (k + 1) * count]
        wide[: len(part)] += part * float(1 << (k * bits))
    # each field gets half its range on top, so that negative sums do not borrow from the next
    half = sum(1 << (k * bits + bits - 1) for k in range(fields))
    total = (anchors @ wide.T).astype(np.int64) + half
    own = (shift * anchors.sum(axis=1)).astype(np.int64)[:, None] + (1 << (bits - 1))
    scores = np.concatenate([((total >> (k * bits)) & ((1 << bits) - 1)) - own for k in range(fields)], axis=1)
    return scores[:, : len(candidates)]


class _Best:
    """For each of several rows, the best few candidates seen so far: highest score, then smallest id."""

    def __init__(self, rows: int, count: int) -> None:
        self.scores = np.full((rows, count), _LOWEST)
        self.ids = np.full((rows, count), np.iinfo(np.int64).max)

    def add(self, scores: np.ndarray, ids: np.ndarray, lowest: np.ndarray, highest: np.ndarray) -> None:
        """Offer candidates ``ids`` with their ``scores``, a row each, as far as those lie within the row's limits."""
        row, column = np.nonzero(scores >= np.maximum(lowest, self.scores[:, -1])[:, None])
        found = scores[row, column]
        inside = found <= highest[row]
        row, column, found = row[inside], column[inside], found[inside]
        if not len(row):
            return
        touched, row = np.unique(row, return_inverse=True)
        kept = self.scores.shape[1]
        rows = np.concatenate([row, np.repeat(np.arange(len(touched)), kept)])
        all_scores = np.concatenate([found, self.scores[touched].ravel()])
        all_ids = np.concatenate([ids[column], self.ids[touched].ravel()])
        order = np.lexsort((all_ids, -all_scores, rows))
        first = np.searchsorted(rows[order], np.arange(len(touched)))
        best = order[first[:, None] + np.arange(kept)]
        self.scores[touched], self.ids[touched] = all_scores[best], all_ids[best]

    def found(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Row, id and score of all that were kept."""
        row, place = np.nonzero(self.scores > _LOWEST)
        return row, self.ids[row, place], self.scores[row, place]


def _candidates(batches: Iterator[pa.RecordBatch], width: int) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """Ids, labels and scaled vectors of the usable rows, in parts."""
    for batch in batches:
        for first in range(0, len(batch), _CANDIDATES):
            part = batch.slice(first, _CANDIDATES)
            vectors, good = _matrix(part.column(2), width)
            ids, labels = (part.column(c).to_numpy()[good] for c in (0, 1))
            if len(ids):
                yield ids, labels, vectors[good]


def mine(rows: DataFrame, anchors: F.Column, positives: int = 5, negatives: int = 5, lowest_percent: int = 80) -> DataFrame:
    """Hard negatives for the rows of ``rows`` (vec_id, label, embedding) where ``anchors`` holds.

    Columns: anchor_id, positive_id, rank (from 1), negative_id,
    positive_score and negative_score. An anchor's positives are the closest
    other rows of its label. For each, the closest rows of other labels are
    returned whose score is at most the positive's and at least
    ``lowest_percent`` of it. Equal scores go by vec_id. Components are scaled
    by 256 and rounded down.

    Rows take no part if vec_id, label, the vector or a component is null, or a
    component is not finite or, scaled, 2**26 or more in size. Shorter vectors
    are filled up with zeros. Of anchors with one vec_id the smallest row
    counts; rows with the anchor's vec_id are never its partners; other
    repeated rows count as often as they occur. No anchors give no rows.
    """
    spark = rows.sparkSession
    usable = rows.select(F.col("vec_id").cast("bigint"), F.col("label").cast("bigint"), "embedding").dropna()
    chosen = usable.filter(anchors).groupBy("vec_id").agg(F.min(F.struct("label", "embedding")).alias("row"))
    chosen = write_shared(chosen.select("vec_id", "row.*"))
    width = usable.agg(F.max(F.size("embedding"))).first()[0] or 0
    total = chosen.count()
    blocks = -(-total // ANCHORS)
    # dealt by hash, so a block has about as many anchors as any other
    dealt = chosen.withColumn("block", F.pmod(F.xxhash64("vec_id"), F.lit(max(1, blocks))))
    path = f"{checkpoint_folder(spark)}/hard_negatives/{uuid.uuid4().hex}"
    spark.createDataFrame([], _RESULT).write.parquet(path)
    for block in range(blocks):
        table = dealt.filter(F.col("block") == block).toArrow()
        vectors, good = _matrix(table["embedding"].combine_chunks(), width)
        ids, labels = (table[c].to_numpy()[good] for c in ("vec_id", "label"))
        if len(ids):
            found = _mine_block(usable, ids, labels, vectors[good], positives, negatives, lowest_percent)
            found.write.mode("append").parquet(path)
    return spark.read.schema(_RESULT).parquet(path)


def _mine_block(usable: DataFrame, ids: np.ndarray, labels: np.ndarray, vectors: np.ndarray,
                positives: int, negatives: int, lowest_percent: int) -> DataFrame:
    """Hard negatives of some anchors, few enough for every task to hold."""
    width = vectors.shape[1]
    groups = {label: np.flatnonzero(labels == label) for label in np.unique(labels)}

    def close(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = {label: _Best(len(own), positives) for label, own in groups.items()}
        for their_ids, their_labels, theirs in _candidates(batches, width):
            for label in np.intersect1d(labels, their_labels):
                own, other = groups[label], np.flatnonzero(their_labels == label)
                scores = packed_products(vectors[own], theirs[other])
                scores[ids[own][:, None] == their_ids[other]] = _LOWEST
                free = np.full(len(own), _LOWEST + 1)
                best[label].add(scores, their_ids[other], free, np.full(len(own), np.iinfo(np.int64).max))
        for label, own in groups.items():
            row, found, score = best[label].found()
            yield pa.RecordBatch.from_arrays([pa.array(own[row]), pa.array(found), pa.array(score)], ["anchor", "id", "score"])

    nearest = Window.partitionBy("anchor").orderBy(F.col("score").desc(), "id")
    pairs = usable.mapInArrow(close, "anchor bigint, id bigint, score bigint").withColumn("nth", F.row_number().over(nearest))
    # a few rows for each anchor of the block
    pairs = pairs.filter(F.col("nth") <= positives).toArrow()
    anchor, nth = pairs["anchor"].to_numpy(), pairs["nth"].to_numpy() - 1
    # where an anchor has fewer positives, no score lies within the limits
    positive, highest = np.zeros((positives, len(ids)), np.int64), np.full((positives, len(ids)), _LOWEST)
    positive[nth, anchor], highest[nth, anchor] = pairs["id"].to_numpy(), pairs["score"].to_numpy()
    lowest = np.where(highest > _LOWEST, -(-lowest_percent * highest // 100), 0)

    def near(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best = [_Best(len(ids), negatives) for _ in range(positives)]
        for their_ids, their_labels, theirs in _candidates(batches, width):
            scores = packed_products(vectors, theirs)
            scores[(labels[:, None] == their_labels) | (ids[:, None] == their_ids)] = _LOWEST
            for k in range(positives):
                best[k].add(scores, their_ids, lowest[k], highest[k])
        for k in range(positives):
            row, found, score = best[k].found()
            yield pa.RecordBatch.from_arrays(
                [pa.array(x) for x in (ids[row], np.full(len(row), k), positive[k, row], highest[k, row], found, score)],
                ["anchor_id", "nth", "positive_id", "positive_score", "negative_id", "negative_score"])

    found = usable.mapInArrow(near, "anchor_id bigint, nth bigint, positive_id bigint, positive_score bigint, "
                                    "negative_id bigint, negative_score bigint")
    ranked = Window.partitionBy("anchor_id", "nth").orderBy(F.col("negative_score").desc(), "negative_id")
    found = found.withColumn("rank", F.row_number().over(ranked)).filter(F.col("rank") <= negatives)
    return found.select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
