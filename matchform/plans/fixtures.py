"""Fixture extraction jobs over the stored pages and league list."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import fixtures as fx
from matchform.sources.folders import read_page_folder
from matchform.sources.pages import explode_page_rows
from matchform.sources.tables import read_leagues, read_pages


def _rows(spark: SparkSession, base: str) -> DataFrame:
    return explode_page_rows(read_pages(spark, base))


def extract_page_rows(spark: SparkSession, base: str) -> DataFrame:
    return _rows(spark, base).select("page_id", "pos", "is_header", "text", "cells")


def classify_header(spark: SparkSession, base: str) -> DataFrame:
    return fx.classify_headers(_rows(spark, base))


def fill_section_headers(spark: SparkSession, base: str) -> DataFrame:
    return fx.section_headers(_rows(spark, base))


def filter_fixture_rows(spark: SparkSession, base: str) -> DataFrame:
    return fx.fixture_rows(_rows(spark, base)).select("page_id", "pos")


def split_teams(spark: SparkSession, base: str) -> DataFrame:
    return fx.split_teams(_rows(spark, base))


def filter_leagues(spark: SparkSession, base: str) -> DataFrame:
    return fx.known_league_rows(_rows(spark, base), read_leagues(spark, base)).select(
        "page_id", "pos", "League"
    )


def strip_weekday(spark: SparkSession, base: str) -> DataFrame:
    return fx.weekday_stripped(_rows(spark, base), read_leagues(spark, base))


def extract_day_month(spark: SparkSession, base: str) -> DataFrame:
    return fx.day_month(_rows(spark, base), read_leagues(spark, base))


def infer_fixture_date(spark: SparkSession, base: str) -> DataFrame:
    return fx.dated_fixtures(_rows(spark, base), read_leagues(spark, base)).select(
        "page_id", "pos", "Match_Date"
    )


def extract_fixtures(spark: SparkSession, base: str) -> DataFrame:
    return fx.extract_fixtures(read_pages(spark, base), read_leagues(spark, base))


def fixture_leagues(spark: SparkSession, base: str) -> DataFrame:
    """Leagues that have fixtures: the board's league choices."""
    return extract_fixtures(spark, base).select("League").distinct()


def fixture_dates(spark: SparkSession, base: str) -> DataFrame:
    """Dates that have fixtures: the board's date choices."""
    return extract_fixtures(spark, base).select("Match_Date").distinct()


def fixture_teams(spark: SparkSession, base: str) -> DataFrame:
    """Distinct team spellings used by fixtures, home or away."""
    f = extract_fixtures(spark, base)
    return f.select(F.explode(F.array("Home_Team", "Away_Team")).alias("name")).distinct()


def fixtures_from_folder(spark: SparkSession, folder: str, leagues: DataFrame) -> DataFrame:
    """Dated fixtures of known ``leagues`` from every saved page below ``folder``."""
    return fx.extract_fixtures(read_page_folder(spark, folder), leagues)
