"""Language identification with multinomial naive Bayes over hashed character n-grams.

Training counts hashed n-grams of one to three characters per language;
prediction sums each text's log probabilities under every language. Both work
on whole lower-cased texts, some megabytes at a time.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.words import bounded, flat_bytes

BUCKET_BITS = 15
ORDERS = (1, 2, 3)
UNKNOWN = "und"
_FACTORS = np.array([0x9E3779B1, 0x85EBCA77, 0xC2B2AE3D], np.uint32)


class LanguageModel(NamedTuple):
    """Log probabilities by language and n-gram bucket, and of the languages themselves."""

    languages: list[str]
    log_probs: np.ndarray  # languages x buckets
    priors: np.ndarray


def _ngrams(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each order, the bucket of every n-gram and the number of the text it lies in."""
    data, offsets = flat_bytes(texts)
    chars = np.frombuffer(data.tobytes().decode("utf-8", "replace").encode("utf-32-le"), np.uint32)
    begins = np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])[offsets]
    row = np.repeat(np.arange(len(texts)), np.diff(begins))
    for order in ORDERS:
        size = max(0, len(chars) - order + 1)
        hashes = np.full(size, order, np.uint32)
        for k in range(order):
            hashes = (hashes ^ chars[k : k + size]) * _FACTORS[k]
            hashes ^= hashes >> np.uint32(15)
        whole = row[:size] == row[order - 1 :]  # not across two texts
        yield (hashes >> np.uint32(32 - BUCKET_BITS))[whole], row[:size][whole]


def train(docs: DataFrame, per_language: int = 20_000) -> LanguageModel:
    """A model of the languages in ``docs`` (doc_id, text, lang); rows without text or lang are left out.

    Of a language with more than ``per_language`` documents about that many are
    used, chosen by a hash of doc_id and text. What reaches the driver is one
    number per language and bucket. Without usable rows the model is empty and
    predicts ``und``.
    """
    docs = docs.select("doc_id", "text", "lang").dropna(subset=["text", "lang"])
    found = {r["lang"]: r["count"] for r in docs.groupBy("lang").count().collect()}
    if not found:
        return LanguageModel([], np.zeros((0, 1 << BUCKET_BITS), np.float32), np.zeros(0))
    languages = sorted(found)
    share = F.create_map(*[F.lit(x) for k in languages for x in (k, min(1.0, per_language / found[k]))])
    chosen = docs.filter(F.pmod(F.xxhash64("doc_id", "text"), F.lit(1_000_000)) < share[F.col("lang")] * 1_000_000)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros((len(languages), 1 << BUCKET_BITS), np.int64)
        for batch in batches:
            for part in bounded(batch):
                code = np.searchsorted(languages, part.column(1).to_pylist())
                for buckets, row in _ngrams(part.column(0)):
                    flat = (code[row] << BUCKET_BITS) + buckets
                    totals += np.bincount(flat, minlength=totals.size).reshape(totals.shape)
        at = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(at), pa.array(totals.ravel()[at])], ["at", "n"])

    rows = chosen.select(F.lower("text"), "lang").mapInArrow(count, "at bigint, n bigint")
    counts = np.full((len(languages), 1 << BUCKET_BITS), 0.5)
    found_counts = rows.groupBy("at").agg(F.sum("n").alias("n")).toArrow()
    counts.ravel()[found_counts.column(0).to_numpy()] += found_counts.column(1).to_numpy()
    log_probs = np.log(counts / counts.sum(axis=1, keepdims=True)).astype(np.float32)
    priors = np.array([found[k] for k in languages], float)
    return LanguageModel(languages, log_probs, np.log(priors / priors.sum()))


def _posteriors(texts: pa.Array, model: LanguageModel) -> np.ndarray:
    """Probability of each language for each text."""
    total = np.tile(model.priors, (len(texts), 1))
    for buckets, row in _ngrams(texts):
        for k, log_probs in enumerate(model.log_probs):
            total[:, k] += np.bincount(row, log_probs[buckets], len(texts))
    total = np.exp(total - total.max(axis=1, keepdims=True))
    return total / total.sum(axis=1, keepdims=True)


def identify(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """``docs`` with lang_pred and score, the probability of that language under the model.

    A text that is null or has no letter gets ``und`` with score 0. Columns of
    ``docs`` that already have one of the two names are replaced.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)  # languages x 32,768 numbers

    @F.arrow_udf("struct<lang: string, score: double>")
    def predict(texts: pa.Array) -> pa.Array:
        names, scores = [], []
        for part in bounded(pa.RecordBatch.from_arrays([texts], ["text"])):
            odds = _posteriors(part.column(0), shared.value)
            names += [shared.value.languages[k] for k in odds.argmax(axis=1)]
            scores.append(odds.max(axis=1))
        return pa.StructArray.from_arrays(
            [pa.array(names, pa.string()), pa.array(np.concatenate([[], *scores]))], ["lang", "score"]
        )

    known = F.coalesce(F.col("text").rlike(r"\p{L}"), F.lit(False)) & F.lit(bool(model.languages))
    out = docs.withColumn("lang_pred", predict(F.lower(F.when(known, F.col("text")).otherwise(""))) if model.languages else
                          F.lit(None).cast("struct<lang: string, score: double>"))
    return out.withColumns({
        "lang_pred": F.when(known, F.col("lang_pred.lang")).otherwise(UNKNOWN),
        "score": F.when(known, F.col("lang_pred.score")).otherwise(0.0),
    })
