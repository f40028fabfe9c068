"""Jobs over the stored documents and pages: each reads whole tables and returns one table."""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.llm import (
    decontaminate, html_wrappers, jaccard_join, language_id, packing, quality, source_divergence,
    substring_dedup, token_counts, token_files, url_filter, warc,
)
from matchform.sources.checkpoints import checkpoint_folder
from matchform.sources.tables import read_table

TOKENIZER = "word_bpe_49k.json"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 2048
URL_RULES = (
    url_filter.Rule("allow", "com", "/"),
    url_filter.Rule("block", "example.com", "/en/"),
    url_filter.Rule("allow", "www.example.com", "/en/"),
    url_filter.Rule("block", "net", "/es/"),
    url_filter.Rule("block", "net", "/fr/"),
)


def tokenizer_path(name: str = TOKENIZER) -> str:
    """Path of a tokenizer file in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def new_folder(spark: SparkSession, name: str) -> str:
    """A new folder below the session's shared checkpoint folder."""
    return f"{checkpoint_folder(spark)}/{name}/{uuid.uuid4().hex}"


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Every document's pieces in training sequences of 4096 tokens, with a checksum of each piece's ids."""
    pieces = packing.pack(read_table(spark, base, "documents"), tokenizer_path())
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset")


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, from a model trained on two thirds of the labelled ones."""
    docs = read_table(spark, base, "documents").select("doc_id", "text", "lang")
    docs = docs.withColumn("held_out", F.coalesce(F.crc32(F.col("doc_id").cast("string")) % 3 == 1, F.lit(False)))
    model = language_id.train(docs.filter(~F.col("held_out")))
    return language_id.identify(docs, model).select("doc_id", "held_out", "lang_pred", "score")


def archived_pages(spark: SparkSession, base: str) -> DataFrame:
    """Every page written to WARC archives and read back: payload size and digest, record type, reference."""
    archives = warc.write_archives(read_table(spark, base, "pages"), new_folder(spark, "archives"))
    return warc.read_chunks(spark, archives).filter("last").select(
        "page_id", "payload_bytes", "payload_digest", "record_type", "refers_to")


def judged_urls(spark: SparkSession, base: str) -> DataFrame:
    """The verdict on every page's URL."""
    return url_filter.judge_urls(read_table(spark, base, "pages").select("page_id", "url"), URL_RULES).drop("url")


def document_token_counts(spark: SparkSession, base: str) -> DataFrame:
    """Tokens of every document, and whether they exceed the limit of 2048, through a new count cache."""
    counts = token_counts.count_tokens(
        read_table(spark, base, "documents"), tokenizer_path(), new_folder(spark, "token_counts"))
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def similar_documents(spark: SparkSession, base: str) -> DataFrame:
    """Groups of documents linked by 85 % equal four-word shingles."""
    return jaccard_join.similar_groups(read_table(spark, base, "documents"), width=4, percent=85)


def deduplicated_passages(spark: SparkSession, base: str) -> DataFrame:
    """What is left of every document without the 50-word passages of earlier documents, as a digest."""
    docs = read_table(spark, base, "documents").select("doc_id", "text")
    kept = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x20\x09-\x0D]+", " "))
    return substring_dedup.remove_repeats(docs).select("doc_id", "n_words", "n_removed", F.sha2(kept, 256).alias("kept_sha256"))


def document_quality(spark: SparkSession, base: str) -> DataFrame:
    """Text statistics of every document and whether the quality rules keep it."""
    return quality.judge_quality(read_table(spark, base, "documents"))


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """The main text of every page and its length in characters."""
    found = html_wrappers.extract_text(read_table(spark, base, "pages"))
    return found.select("page_id", "url", "text", F.length("text").cast("bigint").alias("n_chars"))


def benchmark_leaks(spark: SparkSession, base: str) -> DataFrame:
    """Documents that hold a benchmark item, with the item and how much of it they hold."""
    return decontaminate.find_items(read_table(spark, base, "documents"), read_table(spark, base, "benchmark"))


def stored_tokens(spark: SparkSession, base: str) -> DataFrame:
    """Every document's ids written to binary files and read back by key: their place, number and checksum."""
    docs, folder = read_table(spark, base, "documents"), new_folder(spark, "token_ids")
    token_files.write_store(docs, tokenizer_path(BYTE_TOKENIZER), folder)
    # documents that share an id are numbered from 0
    keys = docs.groupBy("doc_id").count().select("doc_id", F.explode(F.sequence(F.lit(0), F.col("count").cast("int") - 1)).alias("copy"))
    found = token_files.read_documents(token_files.find_documents(keys, folder))
    return found.select("doc_id", "start", F.col("size").alias("n_tokens"), F.crc32("ids").alias("ids_crc32"))


def source_divergence_audit(spark: SparkSession, base: str) -> DataFrame:
    """Distances between the sources of each language, and the terms that mark each source."""
    return source_divergence.audit(read_table(spark, base, "documents"))
