"""How the sources of each language differ in the words they use.

A group is one source's documents in one language. Every word that enough
documents of the language have gets a share in each group, and two groups
differ by the sum of the differences of their shares. The audit lists, for
each group, its distance to every other source of the language and the words
that it uses more than the language as a whole.

Distances between groups use run-length columns. A column holds one group's
counts of all words. Words are ordered so that those with equal counts in all
groups stand together; columns are then stored as runs of equal counts. Two
columns are compared run by run: their run boundaries are merged, and the
difference of shares in each stretch is multiplied by its length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.llm.words import bounded, flat_bytes
from matchform.sources.checkpoints import write_shared

SLICE_BYTES = 1 << 22
SMOOTHING = 5
SCALE = 1_000_000_000
_CELLS = 1 << 21  # of a block of columns in memory
# what a term is made of: letters, lower case, and everything outside ASCII; other bytes become spaces
_TERM_BYTES = np.array([c if c > 127 or chr(c).isalpha() else 0x20 for c in range(256)], np.uint8)
_TERM_BYTES[ord("A") : ord("Z") + 1] += 32


def term_counts(docs: DataFrame) -> DataFrame:
    """Per lang, source and term: its occurrences ``n`` and the documents ``docs`` that have it."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch, 0, SLICE_BYTES):
                data, offsets = flat_bytes(part.column(0))
                texts = pa.LargeStringArray.from_buffers(
                    len(part), pa.py_buffer(offsets), pa.py_buffer(_TERM_BYTES[data]))
                words = pc.ascii_split_whitespace(texts)
                flat = words.flatten().dictionary_encode()
                keys = pa.StructArray.from_arrays([part.column(1), part.column(2)], ["lang", "source"])
                groups, group = np.unique([f"{k['lang']}\0{k['source']}" for k in keys.to_pylist()], return_inverse=True)
                firsts = np.zeros(len(groups), np.int64)
                firsts[group[::-1]] = np.arange(len(group))[::-1]
                terms = len(flat.dictionary) + 1  # the last stands for the empty string at the ends of texts
                code = flat.indices.to_numpy()
                row = np.repeat(np.arange(len(part)), pc.list_value_length(words).to_numpy())
                cell, n = np.unique(group[row] * terms + code, return_counts=True)
                own = np.unique(row * terms + code)  # one for each document and term
                found = np.searchsorted(cell, group[own // terms] * terms + own % terms)
                docs_with = np.bincount(found, minlength=len(cell))
                place = pa.array(firsts[cell // terms])
                term = flat.dictionary.take(pa.array(cell % terms)).cast(pa.string())
                out = pa.RecordBatch.from_arrays(
                    [part.column(1).take(place), part.column(2).take(place), term, pa.array(n), pa.array(docs_with)],
                    ["lang", "source", "term", "n", "docs"])
                yield out.filter(pc.not_equal(term, ""))

    counts = docs.select("text", "lang", "source").mapInArrow(
        count, "lang string, source string, term string, n bigint, docs bigint")
    return counts.groupBy("lang", "source", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))


def _share(n: F.Column, total: F.Column, terms: F.Column) -> F.Column:
    """1 + floor(SCALE * (n + SMOOTHING) / (total + SMOOTHING * terms)), exact for counts of any size."""
    above = (n + SMOOTHING).cast("decimal(20,0)") * F.lit(SCALE).cast("decimal(10,0)")
    below = (total + SMOOTHING * terms).cast("decimal(20,0)")
    return (F.lit(1) + F.call_function("div", above, below)).cast("bigint")


def _shares(n: np.ndarray, total: int, terms: int) -> np.ndarray:
    """The same for an array, by long division, so that no step exceeds 64 bits."""
    below = total + SMOOTHING * terms
    whole, rest = np.divmod(n + SMOOTHING, below)
    for _ in range(3):
        digit, rest = np.divmod(rest * 1000, below)
        whole = whole * 1000 + digit
    return whole + 1


def column_runs(columns: np.ndarray) -> list[tuple[np.ndarray, np.ndarray]]:
    """For each column of counts: where its runs of equal counts begin, and their counts."""
    runs = []
    for column in columns:
        begins = np.flatnonzero(np.concatenate([[True], column[1:] != column[:-1]]))
        runs.append((begins, column[begins]))
    return runs


def run_distance(one: tuple[np.ndarray, np.ndarray], two: tuple[np.ndarray, np.ndarray], before: np.ndarray) -> int:
    """Sum of absolute differences of two run-length columns; ``before`` has the words before each position."""
    begins = np.union1d(one[0], two[0])
    lengths = np.diff(before[np.append(begins, len(before) - 1)])
    values = [column[1][np.searchsorted(column[0], begins, "right") - 1] for column in (one, two)]
    return int((np.abs(values[0] - values[1]) * lengths).sum())


def audit(docs: DataFrame, min_docs: int = 30, top_terms: int = 50) -> DataFrame:
    """Distances between sources, and the terms that mark each source, for ``docs`` (text, lang, source).

    Terms are runs of ASCII letters and characters outside ASCII; A to Z count
    as lower case. A language keeps the V terms that ``min_docs`` of its
    documents have. With N occurrences of them in a group, a term with n has
    the share ``1 + floor(10**9 * (n + 5) / (N + 5 * V))``.

    Columns: lang, source, part, item, value, rank. Part ``pair``: each other
    source of the language, with the sum of differences of all shares. Part
    ``term``: the ``top_terms`` terms of the group whose share is furthest
    above that in the whole language. Ranks go by value, highest first, then
    item. Null text, lang and source count as ''. A group without terms takes
    part in pairs. Repeated rows count as often as they occur, other columns
    are ignored, and no documents give no rows.
    """
    docs = docs.select(*(F.coalesce(F.col(c), F.lit("")).alias(c) for c in ("text", "lang", "source")))
    counts = write_shared(term_counts(docs))
    kept = counts.groupBy("lang", "term").agg(F.sum("docs").alias("docs"), F.sum("n").alias("in_lang"))
    kept = write_shared(kept.filter(F.col("docs") >= min_docs).select("lang", "term", "in_lang"))
    table = write_shared(counts.select("lang", "source", "term", "n").join(kept, ["lang", "term"]))

    sizes = kept.groupBy("lang").agg(F.count(F.lit(1)).alias("terms"), F.sum("in_lang").alias("lang_total"))
    groups = docs.select("lang", "source").distinct().join(
        table.groupBy("lang", "source").agg(F.sum("n").alias("total")), ["lang", "source"], "left").join(sizes, "lang", "left")
    numbered = Window.partitionBy("lang").orderBy("source")
    groups = write_shared(groups.na.fill(0).withColumn("column", F.row_number().over(numbered) - 1))

    marked = table.join(groups, ["lang", "source"])
    above = _share(F.col("n"), F.col("total"), F.col("terms")) - _share(F.col("in_lang"), F.col("lang_total"), F.col("terms"))
    marks = marked.select("lang", "source", F.lit("term").alias("part"), F.col("term").alias("item"), above.alias("value"))
    order = Window.partitionBy("lang", "source").orderBy(F.col("value").desc(), "item")
    marks = marks.filter("value > 0").withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top_terms)
    pairs = _distances(table, groups).withColumn("rank", F.row_number().over(order))
    return pairs.union(marks)


def _distances(table: DataFrame, groups: DataFrame) -> DataFrame:
    """Each group's distance to each other source of its language."""
    # one row for each group; the result has one for each pair of them
    known = groups.select("lang", "column", "total", "terms").toPandas().sort_values(["lang", "column"])
    totals = {lang: own["total"].tolist() for lang, own in known.groupby("lang")}
    terms = dict(zip(known["lang"], known["terms"].tolist()))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            langs = batch.column(0).to_numpy(zero_copy_only=False)
            for lang in np.unique(langs):
                own = batch.filter(pa.array(langs == lang))
                count = len(totals[lang])
                step = max(1, _CELLS // count)
                for first in range(0, len(own), step):
                    yield _compare_columns(lang, own.slice(first, step), totals[lang], terms[lang])

    row = F.struct(F.col("source_column").alias("column"), "n")
    columns = groups.select("lang", "source", F.col("column").alias("source_column"))
    rows = table.join(columns, ["lang", "source"]).groupBy("lang", "term").agg(F.sort_array(F.collect_list(row)).alias("counts"))
    # terms with the same counts everywhere become one stretch; each task orders its stretches by their counts
    stretches = rows.groupBy("lang", "counts").agg(F.count(F.lit(1)).alias("length"))
    ordered = stretches.sortWithinPartitions("lang", "counts")
    parts = ordered.select("lang", "counts", "length").mapInArrow(compare, "lang string, one int, two int, value bigint")
    sums = parts.groupBy("lang", "one", "two").agg(F.sum("value").alias("value"))

    one = groups.select("lang", "source", F.col("column").alias("one"))
    two = groups.select("lang", F.col("source").alias("item"), F.col("column").alias("two"))
    pairs = one.join(two, "lang").filter("one <> two")
    low, high = F.least("one", "two"), F.greatest("one", "two")
    pairs = pairs.select("lang", "source", "item", low.alias("one"), high.alias("two"))
    found = pairs.join(sums, ["lang", "one", "two"], "left")
    return found.select("lang", "source", F.lit("pair").alias("part"), "item", F.coalesce("value", F.lit(0)).alias("value"))


def _compare_columns(lang: str, stretches: pa.RecordBatch, totals: list[int], terms: int) -> pa.RecordBatch:
    """Distances of all pairs of columns over some stretches (lang, counts, length) of equal terms."""
    counts, lengths = stretches.column(1), stretches.column(2).to_numpy()
    flat = counts.flatten()
    row = np.repeat(np.arange(len(counts)), counts.value_lengths().to_numpy())
    columns = np.zeros((len(totals), len(counts)), np.int64)
    columns[flat.field(0).to_numpy(), row] = flat.field(1).to_numpy()
    before = np.concatenate([[0], np.cumsum(lengths)])
    runs = [(begins, _shares(values, total, terms)) for (begins, values), total in zip(column_runs(columns), totals)]
    one, two = np.triu_indices(len(totals), 1)
    values = [run_distance(runs[a], runs[b], before) for a, b in zip(one.tolist(), two.tolist())]
    return pa.RecordBatch.from_arrays(
        [pa.array([lang] * len(one), pa.string()), pa.array(one, pa.int32()), pa.array(two, pa.int32()), pa.array(values, pa.int64())],
        ["lang", "one", "two", "value"])
