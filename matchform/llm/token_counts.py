"""Token counts of texts, kept in a cache by content and tokenizer version.

The cache is a Parquet table of (version, digest, n_tokens). Contents already
counted are looked up; of the others one copy each is encoded, and the new
counts are appended, so a later run over a grown corpus encodes only what is
new.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from matchform.llm.tokens import encoder
from matchform.llm.words import bounded
from matchform.sources.checkpoints import write_shared

CACHE_SCHEMA = "version string, digest binary, n_tokens bigint"


def tokenizer_version(path: str) -> str:
    """Digest of the tokenizer file; any change of the file makes earlier counts unusable."""
    with open(path, "rb") as file:
        return hashlib.sha256(file.read()).hexdigest()


def _normalised(path: str) -> F.Column:
    """The text as far as it can change the count: white space runs count once where tokens never span them."""
    text = F.coalesce("text", F.lit(""))
    return F.trim(F.regexp_replace(text, r"[\x20\x09-\x0D]+", " ")) if encoder(path).by_word else text


def count_tokens(docs: DataFrame, tokenizer: str, cache: str) -> DataFrame:
    """One row per row of ``docs`` (doc_id, text): doc_id, n_bytes (UTF-8), n_tokens.

    ``tokenizer`` is a tokenizers .json file readable on every machine,
    ``cache`` the folder of the cache table, made if missing. A null text
    counts as empty. Repeated rows are returned as often as they occur; other
    columns are ignored.
    """
    spark, version = docs.sparkSession, tokenizer_version(tokenizer)
    spark.createDataFrame([], CACHE_SCHEMA).write.mode("append").parquet(cache)

    def cached() -> DataFrame:
        rows = spark.read.schema(CACHE_SCHEMA).parquet(cache).filter(F.col("version") == version)
        return rows.groupBy("digest").agg(F.max("n_tokens").alias("n_tokens"))

    texts = docs.select("doc_id", "text", _normalised(tokenizer).alias("content"))
    texts = texts.withColumn("digest", F.unhex(F.sha2("content", 256)))
    size = F.coalesce(F.octet_length("text"), F.lit(0)).cast("bigint")
    keys = write_shared(texts.select("doc_id", "digest", size.alias("n_bytes")))
    # one document stands for all copies of a content
    wanted = keys.groupBy("digest").agg(F.min("doc_id").alias("first_id"))
    misses = wanted.join(cached(), "digest", "left_anti").withColumnRenamed("digest", "missing")
    chosen = texts.join(misses, (F.col("digest") == F.col("missing")) & F.col("doc_id").eqNullSafe(F.col("first_id")))

    def counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in bounded(batch):
                _, bounds = encoder(tokenizer).encode(part.column(0))
                versions = pa.array([version] * len(part), pa.string())
                yield pa.RecordBatch.from_arrays(
                    [versions, part.column(1), pa.array(np.diff(bounds))], ["version", "digest", "n_tokens"]
                )

    new = chosen.select("content", "digest").mapInArrow(counts, CACHE_SCHEMA)
    new.write.mode("append").parquet(cache)
    # written, so that a content with very many copies can be split when it is joined
    known = write_shared(wanted.select("digest").join(cached(), "digest"))
    return keys.join(known, "digest").select("doc_id", "n_bytes", "n_tokens")
