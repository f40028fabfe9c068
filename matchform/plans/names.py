"""Team-name audit jobs: which spellings lack an alias, and what they may be."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import names
from matchform.plans import fixtures as fixture_jobs
from matchform.plans import tables as table_jobs
from matchform.sources.checkpoints import materialize
from matchform.sources.tables import read_aliases


def name_similarity(spark: SparkSession, base: str) -> DataFrame:
    """Similarity of every listed alias to its canonical team."""
    return names.alias_scores(read_aliases(spark, base))


def table_teams(spark: SparkSession, base: str) -> DataFrame:
    """Distinct team names of the form table over all divisions."""
    return table_jobs.form_table(spark, base).select(F.col("Team").alias("name")).distinct()


def missing_aliases(spark: SparkSession, base: str) -> DataFrame:
    return names.missing_aliases(
        fixture_jobs.fixture_teams(spark, base), table_teams(spark, base), read_aliases(spark, base)
    )


def suggest_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Best canonical match for every name lacking an alias.

    The two name lists are small and each is read several times by the
    matching, so they are written once before it.
    """
    teams = materialize(table_teams(spark, base))
    missing = materialize(names.missing_aliases(
        fixture_jobs.fixture_teams(spark, base), teams, read_aliases(spark, base)
    ))
    return names.suggest_aliases(missing, teams)


def reconcile_teams(spark: SparkSession, base: str) -> DataFrame:
    """Names lacking an alias with their best match, most similar first."""
    return names.reconcile(suggest_aliases(spark, base))


def resolve_aliases(spark: SparkSession, base: str) -> DataFrame:
    """Extracted fixtures with canonical team names (null where unknown)."""
    fixtures = fixture_jobs.extract_fixtures(spark, base)
    resolved = names.resolve_aliases(fixtures, read_aliases(spark, base))
    return resolved.select(
        "page_id", "pos", "League", "Match_Date", "Kick_Off", "Home_Team", "Away_Team",
        "Home_Canonical", "Away_Canonical",
    )
