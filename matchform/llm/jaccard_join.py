"""Groups of documents whose word-shingle sets have a high Jaccard similarity.

Two sets that are similar enough share one of the rarest shingles of each (its
prefix), so documents are joined on those only. Shingles are ordered by how
often they occur in the corpus, rarest first. Size, position and a bitmap
that bounds how far two sets differ remove most other candidates, and the
rest is verified once per pair on the whole sets.

Equal sets are one node. Near copies can share a prefix shingle in very large
groups, so not all their pairs are formed: first each node is compared with a
few chosen nodes of its groups; after that only pairs of nodes that are still
in different components are compared.
"""

from __future__ import annotations

import math
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType

from matchform.llm.components import connected_components
from matchform.llm.words import bounded, span_hashes, split_words
from matchform.sources.checkpoints import broadcast_if_small, write_shared

_FREQUENCY_BITS = 22
_BLOCK = 4096  # frequencies that move in one row
_SKETCH = [f"s{k}" for k in range(16)]  # columns of a bitmap
_LONG = 2048  # sets with more shingles have a second, larger bitmap
_CENTRES = 16  # nodes of a large group that each member is compared with first


def _shingles(texts: pa.Array, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all shingles, repeats included, and where each text's begin."""
    words = split_words(texts, lower=True)
    n = np.diff(words.bounds)
    sizes = np.where(n >= width, n - width + 1, np.minimum(n, 1))
    bounds = np.concatenate([[0], np.cumsum(sizes)])
    starts = np.arange(bounds[-1]) + np.repeat(words.bounds[:-1] - bounds[:-1], sizes)
    ends = np.minimum(starts + width, np.repeat(words.bounds[1:], sizes))
    return span_hashes(words.hashes, starts, ends), bounds


def frequency_classes(docs: DataFrame, width: int) -> np.ndarray:
    """How often shingles occur in ``docs``, in steps of 9 %, by the first 22 bits of their hash."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << _FREQUENCY_BITS, np.uint32)
        for batch in batches:
            for part in bounded(batch):
                hashes, _ = _shingles(part.column(0), width)
                np.add.at(total, hashes >> np.uint64(64 - _FREQUENCY_BITS), 1)
        blocks = total.reshape(-1, _BLOCK)
        at = np.flatnonzero(blocks.any(axis=1))
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array([blocks[k].tobytes() for k in at], pa.binary())], ["block", "n"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, n in zip(batch.column(0).to_pylist(), batch.column(1)):
                total.setdefault(block, np.zeros(_BLOCK, np.int64))
                total[block] += np.frombuffer(n.as_buffer(), np.uint32)
        classes = [np.floor(8 * np.log2(np.maximum(n, 1))).astype(np.uint16).tobytes() for n in total.values()]
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array(classes, pa.binary())], ["block", "n"])

    out = np.zeros(((1 << _FREQUENCY_BITS) // _BLOCK, _BLOCK), np.uint16)
    schema = "block bigint, n binary"
    found = docs.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toArrow()
    for block, classes in zip(found.column(0).to_pylist(), found.column(1)):
        out[block] = np.frombuffer(classes.as_buffer(), np.uint16)
    return out.ravel()


def _sets(texts: pa.Array, width: int, classes: np.ndarray) -> Iterator[np.ndarray]:
    """Each text's distinct shingles as sorted numbers, those of rare buckets first."""
    hashes, bounds = _shingles(texts, width)
    bucket = hashes >> np.uint64(64 - _FREQUENCY_BITS)
    # 9 bits of frequency (in steps of 9 %), then 54 bits of the hash
    codes = (classes[bucket].astype(np.uint64) << np.uint64(54)) | (hashes & np.uint64((1 << 54) - 1))
    for first, last in zip(bounds, bounds[1:]):
        yield np.unique(codes[first:last])


def _set_key(codes: np.ndarray) -> int:
    return int(span_hashes(codes, np.array([0]), np.array([len(codes)])).view(np.int64)[0])


def _parity(codes: np.ndarray, bits: int) -> np.ndarray:
    """Parity bits of a set; two sets differ in at least as many elements as their bits do."""
    odd = np.bincount(codes & np.uint64(bits - 1), minlength=bits) & 1
    return np.packbits(odd.astype(np.uint8))


def _long_sketch(codes: np.ndarray) -> bytes | None:
    """At least one parity bit for two elements, so that unrelated long sets differ in more bits than similar ones may."""
    return _parity(codes, 1 << (len(codes) // 2).bit_length()).tobytes() if len(codes) > _LONG else None


@F.arrow_udf(LongType())
def _long_difference(x: pa.Array, y: pa.Array) -> pa.Array:
    """Bits in which two long bitmaps differ, 0 if one is null; the larger is folded to the size of the smaller."""
    out = []
    for pair in zip(x, y):
        if not (pair[0].is_valid and pair[1].is_valid):
            out.append(0)
            continue
        maps = [np.frombuffer(v.as_buffer(), np.uint8) for v in pair]
        size = min(map(len, maps))
        a, b = (np.bitwise_xor.reduce(m.reshape(-1, size), axis=0) for m in maps)
        out.append(int(np.bitwise_count(a ^ b).sum()))
    return pa.array(out, pa.int64())


def _enough(shared: Column, sizes: Column, percent: int) -> Column:
    """Whether ``shared`` common elements of sets with ``sizes`` elements in total reach the similarity."""
    return shared * (100 + percent) >= sizes * percent


def _candidates(x: DataFrame, y: DataFrame, percent: int, more: Column) -> DataFrame:
    """Distinct pairs (a < b) of nodes of ``x`` and ``y`` with a common prefix shingle that pass the filters."""
    left, right = F.col("x.n"), F.col("y.n")
    before = F.least("x.pos", "y.pos") + 1
    after = F.least(left - F.col("x.pos"), right - F.col("y.pos")) - 1
    joined = x.alias("x").join(
        y.alias("y"),
        (F.col("x.token") == F.col("y.token")) & (F.col("x.node") != F.col("y.node"))
        & (F.least(left, right) * 100 >= F.greatest(left, right) * percent)
        & _enough(before + after, left + right, percent) & more,
    )
    return joined.select(F.least("x.node", "y.node").alias("a"), F.greatest("x.node", "y.node").alias("b")).distinct()


def _may_differ(bits: Column, sizes: Column, percent: int) -> Column:
    """Whether sets with ``sizes`` elements in total that differ in ``bits`` elements or more can reach the similarity."""
    return bits * (100 + percent) <= sizes * (100 - percent)


def _close(percent: int) -> Column:
    """Whether the bitmaps of ``x`` and ``y`` allow the similarity."""
    differ = sum((F.bit_count(F.col(f"x.{s}").bitwiseXOR(F.col(f"y.{s}"))) for s in _SKETCH), F.lit(0))
    return _may_differ(differ, F.col("x.n") + F.col("y.n"), percent)


def _similar(
    pairs: DataFrame, rows: DataFrame, nodes: DataFrame, long: DataFrame, read: Callable[[pa.Array], list], percent: int,
) -> DataFrame:
    """The ``pairs`` (a, b) whose whole sets, read again from the texts in ``rows``, are similar enough.

    ``long`` has the larger bitmaps of long sets, which rule out most of their pairs before.
    """
    found = pairs.join(nodes.alias("x"), F.col("a") == F.col("x.node")).join(nodes.alias("y"), F.col("b") == F.col("y.node"))
    found = write_shared(found.filter(_close(percent)).select(
        "a", "b", F.col("x.first_id").alias("id_a"), F.col("y.first_id").alias("id_b"), (F.col("x.n") + F.col("y.n")).alias("sizes")))
    found = found.join(long.toDF("a", "map_a"), "a", "left").join(long.toDF("b", "map_b"), "b", "left")
    found = found.withColumn("bits", _long_difference("map_a", "map_b")).filter(_may_differ(F.col("bits"), F.col("sizes"), percent))
    found = write_shared(found.select("a", "b", "id_a", "id_b"))

    def sets(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                # a text stands here once for each of its pairs
                wanted, first, back = np.unique(part.column(1).to_numpy(), return_index=True, return_inverse=True)
                codes = read(part.column(0).take(pa.array(first)))
                same = np.array([_set_key(c) == key for c, key in zip(codes, wanted.tolist())])[back]
                values = pa.array([codes[k].tobytes() for k in back], pa.binary())
                yield pa.RecordBatch.from_arrays([part.column(2), part.column(3), values], ["a", "b", "codes"]).filter(pa.array(same))

    def side(name: str) -> DataFrame:
        wanted = broadcast_if_small(found.select("a", "b", f"id_{name}"))
        texts = rows.join(wanted, F.col("doc_id") == F.col(f"id_{name}"))
        return texts.select("text", name, F.col("a").alias("a_"), F.col("b").alias("b_")).toDF("text", "node", "a", "b").mapInArrow(
            sets, "a bigint, b bigint, codes binary")

    @F.arrow_udf("bigint")
    def common(x: pa.Array, y: pa.Array) -> pa.Array:
        out = []
        for a, b in zip(x, y):
            both = np.concatenate([np.frombuffer(v.as_buffer(), np.uint64) for v in (a, b)])
            both.sort()
            out.append(int(np.count_nonzero(both[1:] == both[:-1])))
        return pa.array(out, pa.int64())

    joined = side("a").withColumnRenamed("codes", "x").join(side("b").withColumnRenamed("codes", "y"), ["a", "b"])
    total = (F.octet_length("x") + F.octet_length("y")) / 8
    return joined.withColumn("shared", common("x", "y")).filter(_enough(F.col("shared"), total, percent)).select("a", "b")


def similar_groups(docs: DataFrame, width: int = 5, percent: int = 80) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_shingles, component_id.

    Documents are linked when the sets of their ``width``-word shingles (A to Z
    lower-cased) have a Jaccard similarity of at least ``percent`` / 100.
    component_id is the smallest doc_id that links lead to, the document's own
    included. A text with fewer words is one shingle; a null text or one
    without words has none and is linked with nothing. Repeated rows are
    returned as often as they occur; a row without doc_id takes part only if
    another row has the same set. Other columns are ignored. Words, shingles
    and sets are compared by 54- to 64-bit hashes.
    """
    shared_classes = docs.sparkSession.sparkContext.broadcast(frequency_classes(docs, width))  # 8 MB at any size

    def read(texts: pa.Array) -> list[np.ndarray]:
        return list(_sets(texts, width, shared_classes.value))

    def prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                sets = read(part.column(0))
                first = [s[: len(s) + 1 + (-percent * len(s)) // 100 if len(s) else 0].view(np.int64) for s in sets]
                ends = np.concatenate([[0], np.cumsum([len(s) for s in first])]).astype(np.int32)
                bits = np.stack([_parity(s, 64 * len(_SKETCH)).view(np.int64) for s in sets])
                yield pa.RecordBatch.from_arrays([
                    part.column(1), pa.array([len(s) for s in sets], pa.int64()),
                    pa.array([_set_key(s) if len(s) else None for s in sets], pa.int64()),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(first))),
                    *[pa.array(bits[:, k]) for k in range(len(_SKETCH))],
                    pa.array([_long_sketch(s) for s in sets], pa.binary()),
                ], ["doc_id", "n", "key", "prefix", *_SKETCH, "map"])

    rows = docs.select("text", F.col("doc_id").cast("bigint").alias("doc_id"))
    bits = ", ".join(f"{s} bigint" for s in _SKETCH)
    found = write_shared(rows.mapInArrow(prefixes, f"doc_id bigint, n bigint, key bigint, prefix array<bigint>, {bits}, map binary"))
    # documents with equal sets are one node, named by the set's hash
    filled = found.filter("key is not null").withColumnRenamed("key", "node")
    nodes = write_shared(filled.groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("n").alias("n"), *[F.min(s).alias(s) for s in _SKETCH]))
    # of equal sets one row is taken before the bitmaps move
    long = filled.filter("map is not null").select("node", F.col("doc_id").alias("first_id"), "map")
    long = write_shared(long.join(nodes.select("node", "first_id"), ["node", "first_id"]).select("node", "map").dropDuplicates(["node"]))

    tokens = filled.select("node", "n", F.posexplode("prefix").alias("pos", "token"))
    # tables that are joined on keys with very many rows are written first, so that Spark can split those rows
    several = write_shared(tokens.groupBy("token").agg(F.count(F.lit(1)).alias("rows")).filter("rows > 1").select("token"))
    tokens = write_shared(tokens.join(several, "token").distinct())
    order = F.struct(F.xxhash64("node", F.pmod("token", F.lit(_CENTRES))), "node", "n", "pos")
    groups = tokens.groupBy("token").agg(F.count(F.lit(1)).alias("members"), F.min(order).alias("c")).filter("members > 1")
    groups = write_shared(groups.select("token", "members", "c.node", "c.n", "c.pos"))
    tried = write_shared(_candidates(tokens, groups, percent, F.lit(True)))
    links = write_shared(_similar(tried, rows, nodes, long, read, percent))

    # groups of two are done; in others, nodes that are not yet connected are compared if their sizes allow it
    larger = write_shared(groups.filter("members > 2").select("token"))
    size_class = F.floor(F.log("n") / math.log(100 / percent))
    sized = tokens.join(larger, "token").withColumn("size", F.explode(F.array(size_class, size_class + 1)))
    sized = write_shared(sized.select("node", "n", "pos", F.xxhash64("token", "size").alias("token")))

    def apart(links: DataFrame) -> DataFrame:
        parts = sized.join(connected_components(links), "node", "left")
        parts = write_shared(parts.select(*sized.columns, F.coalesce("component", "node").alias("part")))
        mixed = parts.groupBy("token").agg(F.min("part").alias("lo"), F.max("part").alias("hi")).filter("lo < hi")
        return write_shared(parts.join(write_shared(mixed.select("token")), "token"))

    # large components are joined by comparing each node with one of the first and one of the last in its group
    parts = apart(links)
    order = F.struct("part", F.xxhash64("node", F.pmod("token", F.lit(_CENTRES))), "node", "n", "pos")
    ends = parts.groupBy("token").agg(F.array(F.min(order), F.max(order)).alias("ends"))
    ends = write_shared(ends.select("token", F.inline("ends")).select("token", "part", "node", "n", "pos"))
    more = write_shared(_candidates(parts, ends, percent, F.col("x.part") != F.col("y.part")).join(tried, ["a", "b"], "left_anti"))
    links = write_shared(links.union(_similar(more, rows, nodes, long, read, percent)))

    parts = write_shared(apart(links).join(nodes.select("node", *_SKETCH), "node"))
    rest = _candidates(parts, parts, percent, (F.col("x.part") < F.col("y.part")) & _close(percent))
    rest = write_shared(rest.join(tried.union(more), ["a", "b"], "left_anti"))
    links = links.union(_similar(rest, rows, nodes, long, read, percent))

    # components are named by set hashes so far
    named = nodes.select("node", "first_id").join(connected_components(links), "node", "left")
    named = write_shared(named.select("node", "first_id", F.coalesce("component", "node").alias("component")))
    smallest = write_shared(named.groupBy("component").agg(F.min("first_id").alias("component_id")))
    named = write_shared(named.join(smallest, "component").select(F.col("node").alias("key"), "component_id"))
    out = found.select("doc_id", F.col("n").alias("n_shingles"), "key").join(named, "key", "left")
    return out.select("doc_id", "n_shingles", F.coalesce("component_id", "doc_id").alias("component_id"))
