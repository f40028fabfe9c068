"""Jobs over whole seasons of results."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import history
from matchform.sources.tables import read_results


def position_history(spark: SparkSession, base: str) -> DataFrame:
    """Every team's league position after each of its match days."""
    return history.position_history(read_results(spark, base))


def suspect_matches(spark: SparkSession, base: str) -> DataFrame:
    """Matches to be corrected at the source, with the reason."""
    return history.suspect_matches(read_results(spark, base))
