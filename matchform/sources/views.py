"""Published tables as named views, answered with parameterised SQL.

Dashboards and analysts query the latest published refresh by name. Views are
registered over the committed run, so every view of one registration reads
the same run. Parameters are bound by Spark, never spliced into the text.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, SparkSession

from matchform.operators import reports
from matchform.plans.refresh import read_outputs
from matchform.sources.tables import read_leagues


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Register each table as a temporary view under its name."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)


def register_published_views(spark: SparkSession, base: str, out_root: str | None = None) -> list[str]:
    """Views over the newest published refresh, plus the league-named tables.

    ``fixtures``, ``form_results``, ``form_table``, ``season_results`` and
    ``season_table`` as written; ``form_named`` and ``season_named`` add each
    division's league name from the ``leagues`` table under ``base``.
    """
    tables = read_outputs(spark, out_root)
    leagues = read_leagues(spark, base)
    tables["form_named"] = reports.named_table(tables["form_table"], leagues)
    tables["season_named"] = reports.named_table(tables["season_table"], leagues)
    return register_views(spark, tables)


def query(spark: SparkSession, sql: str, **params: Any) -> DataFrame:
    """Run ``sql`` with named parameters (``:name`` markers) bound as values."""
    return spark.sql(sql, args=params or None)
