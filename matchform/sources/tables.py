"""Reading the stored input tables and publishing output tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Input tables this library reads, one Parquet dataset each.
INPUT_TABLES = ("results", "leagues", "team_aliases", "fixture_pages", "feed_files")


def table_path(base: str, name: str) -> str:
    """Location of table ``name`` under ``base``."""
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read one stored table; Parquet keeps column pruning and filter pushdown."""
    return spark.read.parquet(table_path(base, name))


def read_results(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "results")


def read_leagues(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "leagues")


def read_aliases(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "team_aliases")


def read_pages(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "fixture_pages")


def read_feed_files(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, "feed_files")
