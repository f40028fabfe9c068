"""Raw results file jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.sources import feeds
from matchform.sources.tables import read_feed_files


def load_result_files(spark: SparkSession, base: str) -> DataFrame:
    """Typed matches from every layout of downloaded results file."""
    return feeds.load_result_files(read_feed_files(spark, base))


def quarantined_lines(spark: SparkSession, base: str) -> DataFrame:
    """Malformed lines of the downloaded files, with path and line number."""
    return feeds.quarantined_lines(read_feed_files(spark, base))


def feed_headers(spark: SparkSession, base: str) -> DataFrame:
    """Header layout and data line count of each file's latest download."""
    return feeds.feed_headers(read_feed_files(spark, base))
