"""From stored documents to packed training sequences, one written table per stage.

``run(spark, base)`` reads ``documents`` below ``base`` and applies ``STAGES``
in order. Every stage takes what the one before has kept and, but for the last,
returns the columns of ``documents``. Empty tables pass through all stages.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import decontaminate, jaccard_join, language_id, packing, substring_dedup
from matchform.llm.queries import tokenizer_path
from matchform.sources.checkpoints import write_shared
from matchform.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents in a language that the labelled ones have; texts that are null or have no letter go.

    Without any labelled document only texts without letters go.
    """
    model = language_id.train(docs)
    if not model.languages:
        return docs.filter(F.col("text").rlike(r"\p{L}"))
    found = language_id.identify(docs, model)
    return found.filter(F.col("lang_pred") != language_id.UNKNOWN).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The document with the smallest doc_id of each group of near copies.

    Near copies share 80 % of their five-word shingles. Of repeated rows one
    stays; rows without doc_id all stay.
    """
    groups = jaccard_join.similar_groups(docs)
    kept = write_shared(groups.filter("doc_id = component_id").groupBy("doc_id").agg(F.count(F.lit(1)).alias("n")))
    once = docs.join(kept.filter("n = 1"), "doc_id", "left_semi")
    again = docs.join(kept.filter("n > 1"), "doc_id", "left_semi").dropDuplicates(["doc_id", "text"])
    return once.union(again).union(docs.filter("doc_id is null")).select(docs.columns)


def without_repeats(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents without the passages of 50 words or more that an earlier one has; those with nothing left go."""
    cut = substring_dedup.remove_repeats(docs).filter("n_removed = 0 or n_removed < n_words")
    if "n_chars" in docs.columns:
        size = F.length("text").cast(docs.schema["n_chars"].dataType)
        cut = cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, size).otherwise(F.col("n_chars")))
    return cut.select(docs.columns)


def without_benchmark(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """Documents that hold no item of the benchmark table."""
    # with the text's hash, so that rows without doc_id are told apart
    key = F.struct(F.col("doc_id").alias("id"), F.xxhash64("text").alias("text"))
    leaks = decontaminate.find_items(docs.select(key.alias("doc_id"), "text"), read_table(spark, base, "benchmark"))
    leaks = leaks.select(F.col("doc_id").alias("leak")).distinct()
    return docs.join(leaks, key == F.col("leak"), "left_anti")


def packed(spark: SparkSession, docs: DataFrame, base: str) -> DataFrame:
    """The pieces of all documents in sequences of 4096 tokens."""
    return packing.pack(docs, tokenizer_path())


STAGES = [
    ("language", known_language),
    ("near_copies", one_of_each_group),
    ("repeated_passages", without_repeats),
    ("benchmark", without_benchmark),
    ("packing", packed),
]


def run(spark: SparkSession, base: str) -> DataFrame:
    """All stages over the documents below ``base``."""
    docs = read_table(spark, base, "documents")
    for _, stage in STAGES:
        docs = write_shared(stage(spark, docs, base))
    return docs
