"""Finding benchmark passages in documents by latent semantic retrieval and shared runs of words.

Benchmark items are cut into short passages, weighted by term frequency and
inverse corpus frequency, and a randomised singular value decomposition of
that matrix gives a latent space. Every document is projected into it in
overlapping windows, windows with a high cosine to a benchmark passage are
candidates, and the longest common subsequence of words decides, so changed,
added or missing words do not hide an item. Items with an answer also need the
answer's words.

Retrieval in a space of few dimensions can miss short items, and more so the
larger the benchmark is. So every item is also cut into one part more than the
words it may lack: however those changes fall, one part is left whole, and the
places that have such a part are compared too. No item that is copied word for
word, or with no more changes than that, depends on the latent space.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.words import Words, bounded, span_hashes, split_words, window_hashes

TERM_BITS = 16
STEP = 32  # words; windows are two steps long, benchmark passages at most one
RANK = 64
POWER_ROUNDS = 2
COMMON_SHARE = 1 / 200  # terms that make up more of the corpus carry no weight
MIN_COSINE = 0.4
MIN_PART = 0.5  # of a benchmark passage's latent length that a window must reach in its direction
BLOCK_ITEMS = 20_000  # benchmark items that are broadcast at a time
RUN_WORDS = 8  # of a part that are looked up at most
RUN_BITS = 20
FEW_PLACES = 100


class Item(NamedTuple):
    """A benchmark item as word hashes."""

    item_id: int
    words: list[int]
    answer: list[int]
    changes: int  # words that a copy may lack


class Runs(NamedTuple):
    """Runs of one number of words from the items, in the order of their hashes."""

    hashes: np.ndarray
    seen: np.ndarray  # whether any hash begins with these RUN_BITS bits
    owner: np.ndarray  # the item of each run
    offset: np.ndarray  # and its first word there


class Index(NamedTuple):
    """What a pass over the documents needs of one block of the benchmark."""

    row: np.ndarray  # of each term in vectors, or -1
    vectors: np.ndarray  # weighted latent vectors of the terms
    passages: np.ndarray  # unit latent vectors of the benchmark passages
    lengths: np.ndarray  # their lengths before
    owner: np.ndarray  # the item of each passage
    items: list[Item]
    sizes: np.ndarray  # of the items in words
    runs: dict[int, Runs]  # by number of words
    min_overlap: float


def _words(texts: pa.Array) -> Words:
    """Words without punctuation; texts are lower-cased before they reach Python."""
    return split_words(texts, marks=False)


def _terms(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - TERM_BITS)).astype(np.int64)


def term_weights(docs: DataFrame) -> np.ndarray:
    """Logarithm of how much rarer each hashed term is in ``docs`` than a common one; 0 for common ones."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(1 << TERM_BITS, np.int64)
        for batch in batches:
            for part in bounded(batch):
                total += np.bincount(_terms(_words(part.column(0)).hashes), minlength=len(total))
        at = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(total[at])], ["term", "n"])

    counts = np.zeros(1 << TERM_BITS)
    rows = docs.select(F.lower("text")).mapInArrow(count, "term bigint, n bigint")
    found = rows.groupBy("term").agg(F.sum("n").alias("n")).toArrow()
    counts[found.column(0).to_numpy()] = found.column(1).to_numpy()
    # in a small corpus frequencies say little, and a few occurrences do not make a term common
    share = (counts + 1) / max(counts.sum(), 1 << TERM_BITS)
    return np.maximum(0, np.log(COMMON_SHARE / share))


def _passages(n_words: int) -> list[tuple[int, int]]:
    """Even parts of at most STEP words."""
    parts = max(1, -(-n_words // STEP))
    cuts = [n_words * k // parts for k in range(parts + 1)]
    return list(zip(cuts, cuts[1:]))


def _latent_terms(benchmark: DataFrame, weights: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Terms of the benchmark and their directions: right singular vectors of its weighted passages.

    Each round multiplies the passage matrix and its transpose with the present
    basis, in the tasks that hold the passages; only sums per term return.
    """
    spark = benchmark.sparkSession
    texts = benchmark.select(F.lower("text"))
    basis = np.random.default_rng(7).standard_normal((1 << TERM_BITS, RANK)).astype(np.float32)
    for _ in range(POWER_ROUNDS):
        shared = spark.sparkContext.broadcast((basis, weights))  # 65,536 terms x RANK

        def multiply(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            basis, weights = shared.value
            total: dict[int, np.ndarray] = {}
            for batch in batches:
                for part in bounded(batch):
                    words = _words(part.column(0))
                    terms = _terms(words.hashes)
                    for first, last in zip(words.bounds, words.bounds[1:]):
                        for a, b in _passages(last - first):
                            row = terms[first + a : first + b]
                            weight = weights[row][:, None]
                            image = (basis[row] * weight).sum(axis=0)
                            for term, value in zip(row.tolist(), image * weight):
                                total[term] = total.get(term, 0) + value
            if total:
                at = np.repeat(list(total), RANK)
                values = np.concatenate(list(total.values())).astype(np.float64)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(at), pa.array(np.tile(np.arange(RANK), len(total))), pa.array(values)], ["term", "k", "v"])

        sums = texts.mapInArrow(multiply, "term bigint, k bigint, v double").groupBy("term", "k").agg(F.sum("v").alias("v"))
        found = sums.toArrow()
        at, k, v = (found.column(c).to_numpy() for c in range(3))
        terms = np.unique(at)
        image = np.zeros((len(terms), RANK))
        image[np.searchsorted(terms, at), k] = v
        q, _ = np.linalg.qr(image)
        basis = np.zeros_like(basis)
        basis[terms, : q.shape[1]] = q
    return terms, basis[terms]


def _unit(vectors: np.ndarray) -> np.ndarray:
    size = np.linalg.norm(vectors, axis=1, keepdims=True)
    return vectors / np.where(size > 0, size, 1)


def _rarest_places(cost: np.ndarray, width: int, parts: int) -> np.ndarray:
    """Starts of ``parts`` runs of ``width`` words that do not overlap and cost least in total.

    ``cost`` has a row for each item and a column for each place where a run may start.
    """
    rows, ends = np.arange(len(cost)), np.arange(cost.shape[1] + width)
    total, last = np.zeros((len(cost), len(ends))), []
    for _ in range(parts):  # the cheapest runs among the first words of an item, one run more each time
        ending = np.full_like(total, np.inf)
        ending[:, width:] = total[:, :-width] + cost
        total = np.minimum.accumulate(ending, axis=1)
        last.append(np.maximum.accumulate(np.where(ending == total, ends, 0), axis=1))
    starts, end = np.empty((len(cost), parts), int), np.full(len(cost), ends[-1])
    for part in reversed(range(parts)):
        end = starts[:, part] = last[part][rows, end] - width
    return starts


def _runs(items: list[Item], weights: np.ndarray) -> dict[int, Runs]:
    """Runs of words of each item that do not overlap, one more than a copy may change, so that it keeps one.

    Of all such runs those with the rarest words are taken.
    """
    alike: dict[tuple[int, int], list[int]] = {}
    for k, item in enumerate(items):
        alike.setdefault((len(item.words), item.changes + 1), []).append(k)
    found: dict[int, list[tuple[np.ndarray, ...]]] = {}
    for (size, parts), owners in alike.items():
        width = min(RUN_WORDS, size // parts)
        for some in np.array_split(np.array(owners), 1 + len(owners) * size * parts // 4_000_000):
            words = np.array([items[k].words for k in some], np.uint64).reshape(-1, size)
            rarity = np.pad(np.cumsum(weights[_terms(words)], axis=1), ((0, 0), (1, 0)))
            starts = _rarest_places(np.exp(rarity[:, :-width] - rarity[:, width:]), width, parts)
            first = (starts + np.arange(len(some))[:, None] * size).ravel()
            found.setdefault(width, []).append(
                (span_hashes(words.ravel(), first, first + width), np.repeat(some, parts), starts.ravel()))
    out = {}
    for width, places in found.items():
        hashes, owner, offset = (np.concatenate(column) for column in zip(*places))
        order = np.argsort(hashes, kind="stable")
        seen = np.zeros(1 << RUN_BITS, bool)
        seen[hashes >> np.uint64(64 - RUN_BITS)] = True
        out[width] = Runs(hashes[order], seen, owner[order], offset[order])
    return out


def _index(rows: pa.Table, terms: np.ndarray, directions: np.ndarray, weights: np.ndarray, min_overlap: float) -> Index:
    row = np.full(1 << TERM_BITS, -1)
    row[terms] = np.where(weights[terms] > 0, np.arange(len(terms)), -1)
    vectors = (directions * weights[terms][:, None]).astype(np.float32)
    texts, answers = (_words(rows.column(k).combine_chunks()) for k in (1, 2))
    items, passages, owner = [], [], []
    for k, item_id in enumerate(rows.column(0).to_pylist()):
        own = texts.hashes[texts.bounds[k] : texts.bounds[k + 1]]
        if not len(own):
            continue
        answer = answers.hashes[answers.bounds[k] : answers.bounds[k + 1]].tolist()
        changes = sum(n / len(own) >= min_overlap for n in range(1, len(own)))
        items.append(Item(item_id, own.tolist(), answer, changes))
        for a, b in _passages(len(own)):
            known = row[_terms(own[a:b])]
            passages.append(vectors[known[known >= 0]].sum(axis=0))
            owner.append(len(items) - 1)
    latent = np.array(passages, np.float32).reshape(-1, RANK)
    return Index(row, vectors, _unit(latent), np.linalg.norm(latent, axis=1), np.array(owner, int), items,
                 np.array([len(item.words) for item in items], int), _runs(items, weights), min_overlap)


def common_subsequence(x: list[int], y: list[int]) -> int:
    """Length of the longest common subsequence, one bit per element of ``x``."""
    places: dict[int, int] = {}
    for k, value in enumerate(x):
        places[value] = places.get(value, 0) | 1 << k
    full = (1 << len(x)) - 1
    state = full
    for value in y:
        hit = state & places.get(value, 0)
        if hit:
            state = ((state + hit) | (state - hit)) & full
    return len(x) - state.bit_count()


def _candidates(hashes: np.ndarray, bounds: np.ndarray, index: Index) -> Iterator[tuple[int, int, int]]:
    """Text, first word of the window and benchmark passage of every window that is near one."""
    steps = -(-np.diff(bounds) // STEP)
    first_step = np.concatenate([[0], np.cumsum(steps)])
    text = np.repeat(np.arange(len(steps)), steps)
    known = index.row[_terms(hashes)]
    at = np.flatnonzero(known >= 0)
    if not len(at):
        return
    owner = np.searchsorted(bounds, at, "right") - 1
    step = first_step[owner] + (at - bounds[owner]) // STEP
    begins = np.flatnonzero(np.concatenate([[True], step[1:] != step[:-1]]))
    vectors = np.zeros((len(text) + 1, index.vectors.shape[1]), np.float32)
    vectors[step[begins]] = np.add.reduceat(index.vectors[known[at]], begins)
    windows = vectors[:-1]
    windows[:-1] += np.where((text[1:] == text[:-1])[:, None], vectors[1:-1], 0)
    filled = np.flatnonzero(windows.any(axis=1))
    for some in np.array_split(filled, 1 + len(filled) * len(index.passages) // 4_000_000):
        along = windows[some] @ index.passages.T
        size = np.linalg.norm(windows[some], axis=1)[:, None]
        near = (along >= MIN_COSINE * size) & (along >= MIN_PART * index.lengths)
        for k, passage in zip(*np.nonzero(near)):
            window = some[k]
            yield text[window], (window - first_step[text[window]]) * STEP, passage


def _enough_words(hashes: np.ndarray, bounds: np.ndarray, places: np.ndarray, index: Index) -> np.ndarray:
    """``places`` (text, item, first word) without those whose surroundings lack too many of the item's words.

    Where items of one length have few places, these are left to the exact comparison.
    """
    sizes = index.sizes[places[1]]
    keep = np.bincount(sizes)[sizes] < FEW_PLACES
    for size in np.unique(sizes[~keep]).tolist():
        same = np.flatnonzero(sizes == size)
        for some in np.array_split(same, 1 + len(same) * size // 1_000_000):
            text, owner, at = places[:, some]
            unique, back = np.unique(owner, return_inverse=True)
            wanted = np.array([index.items[k].words for k in unique.tolist()], np.uint64).reshape(-1, size).T[:, back]
            margin, missing = index.items[owner[0]].changes, np.ones(wanted.shape, bool)
            for k in range(-margin, size + margin):
                missing &= wanted != hashes[np.clip(bounds[text] + at + k, bounds[text], bounds[text + 1] - 1)]
            keep[some] = (size - missing.sum(axis=0)) / size >= index.min_overlap
    return places[:, keep]


def _shared_runs(hashes: np.ndarray, bounds: np.ndarray, index: Index) -> Iterator[tuple[int, int, int]]:
    """Text, item and the word where the item would begin, for every place that has a run and enough words of an item."""
    for width, runs in index.runs.items():
        windows = window_hashes(hashes, width)
        at = np.flatnonzero(runs.seen[windows >> np.uint64(64 - RUN_BITS)])
        text = np.searchsorted(bounds, at, "right") - 1
        inside = at + width <= bounds[text + 1]
        at, text = at[inside], text[inside]
        first, last = (np.searchsorted(runs.hashes, windows[at], side) for side in ("left", "right"))
        hit = np.flatnonzero(last > first)
        # a common run may belong to many items, so places are spelt out for some hits at a time
        upto = np.cumsum((last - first)[hit])
        for some in np.split(hit, np.unique(np.searchsorted(upto, np.arange(1_000_000, upto[-1], 1_000_000)))) if len(hit) else ():
            n = (last - first)[some]
            run = np.repeat(first[some] - np.cumsum(n) + n, n) + np.arange(n.sum())
            places = np.stack([np.repeat(text[some], n), runs.owner[run], np.repeat((at - bounds[text])[some], n) - runs.offset[run]])
            yield from np.unique(_enough_words(hashes, bounds, places, index), axis=1).T.tolist()


def find_items(docs: DataFrame, benchmark: DataFrame, min_overlap: float = 0.75) -> DataFrame:
    """Documents that hold a benchmark item: doc_id, item_id, overlap, at_word, once per pair.

    ``docs`` has doc_id and text, ``benchmark`` item_id, text and, if wanted,
    answer. overlap is the share of the item's words that follow each other in
    the same order in the document near at_word; case and punctuation do not
    count. Null or empty texts match nothing, nor does an item without words.
    Other columns are ignored.
    """
    spark = docs.sparkSession
    kinds = [d.schema[c].dataType.simpleString() for d, c in ((docs, "doc_id"), (benchmark, "item_id"))]
    schema = f"doc_id {kinds[0]}, item_id {kinds[1]}, overlap double, at_word bigint"
    answer = F.col("answer") if "answer" in benchmark.columns else F.lit("")
    items = benchmark.select("item_id", "text", answer.alias("answer")).filter("text is not null")
    size = items.count()
    if not size:
        return spark.createDataFrame([], schema)
    weights = term_weights(docs)
    terms, directions = _latent_terms(items, weights)
    blocks, found = -(-size // BLOCK_ITEMS), None
    for block in range(blocks):
        chosen = items.filter(F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks)) == block)
        rows = chosen.select("item_id", F.lower("text"), F.lower("answer")).toArrow()
        shared = spark.sparkContext.broadcast(_index(rows, terms, directions, weights, min_overlap))

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                for part in bounded(batch):
                    words, best = _words(part.column(0)), {}

                    def compare(text: int, owner: int, first: int, last: int, margin: int = 0) -> None:
                        """Words first to last of a text with an item; its answer may stand ``margin`` words further off."""
                        if best.get((text, owner), (0,))[0] == 1:
                            return
                        item, (begin, end) = index.items[owner], words.bounds[text : text + 2].tolist()
                        first = max(0, first)
                        near = words.hashes[begin + first : min(end, begin + last)].tolist()
                        overlap = common_subsequence(item.words, near) / len(item.words)
                        if overlap < min_overlap:
                            return
                        if item.answer:
                            near = words.hashes[begin + max(0, first - margin) : min(end, begin + last + margin)].tolist()
                            if common_subsequence(item.answer, near) < len(item.answer):
                                return
                        best[text, owner] = max(best.get((text, owner), (0, 0)), (overlap, first))

                    for text, owner, at in _shared_runs(words.hashes, words.bounds, index):
                        item = index.items[owner]
                        compare(text, owner, at - item.changes, at + len(item.words) + item.changes,
                                2 * STEP + len(item.answer))
                    for text, at, passage in _candidates(words.hashes, words.bounds, index):
                        size = len(index.items[index.owner[passage]].words)
                        compare(int(text), int(index.owner[passage]), int(at) - size, int(at) + 2 * STEP + size)
                    if best:
                        yield pa.RecordBatch.from_arrays([
                            part.column(1).take(pa.array([t for t, _ in best])),
                            pa.array([index.items[k].item_id for _, k in best]),
                            pa.array([v[0] for v in best.values()], pa.float64()),
                            pa.array([int(v[1]) for v in best.values()], pa.int64()),
                        ], ["doc_id", "item_id", "overlap", "at_word"])

        hits = docs.select(F.lower("text"), "doc_id").mapInArrow(search, schema)
        found = hits if found is None else found.union(hits)
    best = F.max(F.struct("overlap", "at_word")).alias("best")
    return found.groupBy("doc_id", "item_id").agg(best).select("doc_id", "item_id", "best.*")
