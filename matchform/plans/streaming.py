"""Streaming job over the stored results table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.sources.tables import table_path
from matchform.streaming.incremental import refresh_from_files


def incremental_refresh(spark: SparkSession, base: str) -> DataFrame:
    """Form table kept current from the results read as a stream of files."""
    return refresh_from_files(spark, table_path(base, "results"))
