"""Dashboard jobs: named tables, standings, rated fixtures and previews.

Parameterised views take their parameters as values; the defaults are the
dashboard's sample choices.
"""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.functions.text import utrim
from matchform.operators import chances, forecasts, names, reports, standings, team_rows
from matchform.operators.fixtures import extract_fixtures
from matchform.plans import names as name_jobs
from matchform.plans import tables as table_jobs
from matchform.schema import FORM_GAMES, SEASON_GAMES
from matchform.sources import feeds
from matchform.sources.checkpoints import materialize, write_shared
from matchform.sources.tables import read_aliases, read_feed_files, read_leagues, read_pages, read_results

SAMPLE_TEAM = "Upper Radhurst United"
SAMPLE_OPPONENT = "South Falton City"
SAMPLE_LEAGUE = "Norland Premier Division"


def _form_rows(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.team_results(read_results(spark, base), FORM_GAMES)


def named_table(spark: SparkSession, base: str) -> DataFrame:
    """Form table with each division's league name."""
    return reports.named_table(table_jobs.form_table(spark, base), read_leagues(spark, base))


def _shared_named(spark: SparkSession, base: str) -> DataFrame:
    """The named form table written once for jobs that read it several times."""
    return materialize(named_table(spark, base))


def _named_standings(spark: SparkSession, base: str, divisions: DataFrame, games: int) -> DataFrame:
    """The named table of some ``divisions`` (Div); results of others are left out before anything is ranked."""
    results = read_results(spark, base).join(divisions, "Div", "left_semi")
    return reports.named_table(standings.league_table(team_rows.team_results(results, games)), read_leagues(spark, base))


def _divisions_of(spark: SparkSession, base: str, league: str) -> DataFrame:
    return read_leagues(spark, base).filter(F.col("League") == F.lit(league)).select("Div")


def team_stats(spark: SparkSession, base: str, team: str = SAMPLE_TEAM) -> DataFrame:
    """A team's form-table rows, from the results of the divisions it has played in."""
    plays = (utrim(F.col("HomeTeam")) == F.lit(team)) | (utrim(F.col("AwayTeam")) == F.lit(team))
    divisions = read_results(spark, base).filter(plays).select("Div").distinct()
    return reports.team_stats(_named_standings(spark, base, divisions, FORM_GAMES), team)


def form_length(spark: SparkSession, base: str) -> DataFrame:
    return reports.form_length(named_table(spark, base))


def recent_results(spark: SparkSession, base: str, team: str = SAMPLE_TEAM) -> DataFrame:
    return reports.recent_results(_form_rows(spark, base), team)


def form_standings(spark: SparkSession, base: str, league: str = SAMPLE_LEAGUE) -> DataFrame:
    return reports.standings(_named_standings(spark, base, _divisions_of(spark, base, league), FORM_GAMES), league)


def season_standings(spark: SparkSession, base: str, league: str = SAMPLE_LEAGUE) -> DataFrame:
    return reports.standings(_named_standings(spark, base, _divisions_of(spark, base, league), SEASON_GAMES), league)


def scoreline(spark: SparkSession, base: str) -> DataFrame:
    return reports.scoreline(_form_rows(spark, base))


def result_badge(spark: SparkSession, base: str) -> DataFrame:
    return reports.result_badge(_form_rows(spark, base))


def match_totals(spark: SparkSession, base: str) -> DataFrame:
    return reports.match_totals(_form_rows(spark, base))


def report_rounding(spark: SparkSession, base: str) -> DataFrame:
    return reports.report_rounding(named_table(spark, base))


def _pairs(spark: SparkSession, base: str, named: DataFrame | None = None) -> DataFrame:
    """Rated fixture pairs; both sides read the same written named table."""
    named = named if named is not None else _shared_named(spark, base)
    return reports.fixture_pairs(name_jobs.resolve_aliases(spark, base), named)


def rate_fixtures(spark: SparkSession, base: str) -> DataFrame:
    """Resolved fixtures with both ratings, their gap and match-total predictions."""
    return _pairs(spark, base).select(*reports.rated_columns())


def favoured_side(spark: SparkSession, base: str) -> DataFrame:
    return reports.favoured_side(rate_fixtures(spark, base))


class Board(NamedTuple):
    """A fixture board with the complete choices of its league and date filters."""

    rows: DataFrame
    leagues: DataFrame
    dates: DataFrame


def _rated(spark: SparkSession, base: str, fixtures: DataFrame) -> DataFrame:
    resolved = names.resolve_aliases(fixtures, read_aliases(spark, base))
    return materialize(reports.fixture_pairs(resolved, _shared_named(spark, base))).select(*reports.rated_columns())


def board_with_choices(
    spark: SparkSession, base: str, league: str | None = None, date: str | None = None,
    sortby: str | None = None, year_rule: str = "season",
) -> Board:
    """The board for the chosen league, date and order, with the choices for both filters.

    The pages are read once. Fixtures are filtered before they are resolved
    and rated; the choices are those of all fixtures.
    """
    reports.sort_order(sortby)  # an unknown order fails before any work
    fixtures = materialize(extract_fixtures(read_pages(spark, base), read_leagues(spark, base), year_rule))
    rated = _rated(spark, base, reports.filter_fixtures(fixtures, league, date))
    return Board(reports.fixture_board(rated, sortby), fixtures.select("League").distinct(),
                 fixtures.select("Match_Date").distinct())


def filter_fixtures(
    spark: SparkSession, base: str, league: str | None = SAMPLE_LEAGUE, date: str | None = None
) -> DataFrame:
    """Rated fixtures of one league and date; others are left out before they are rated."""
    fixtures = extract_fixtures(read_pages(spark, base), read_leagues(spark, base))
    return _rated(spark, base, reports.filter_fixtures(fixtures, league, date))


def sort_fixtures(spark: SparkSession, base: str, sortby: str | None = "Match_Date") -> DataFrame:
    return reports.sort_fixtures(rate_fixtures(spark, base), sortby)


def fixture_board(spark: SparkSession, base: str) -> DataFrame:
    """Every rated fixture in date and kick-off order; ``board_with_choices`` also gives the filter choices."""
    return board_with_choices(spark, base).rows


def fixture_board_report(spark: SparkSession, base: str) -> DataFrame:
    """The board with its values as they are shown."""
    return reports.board_report(fixture_board(spark, base))


def fixture_board_nearest(spark: SparkSession, base: str) -> DataFrame:
    """The board with each fixture dated in the year nearest to the day its page was fetched."""
    return board_with_choices(spark, base, year_rule="nearest").rows


def fixture_board_selection(
    spark: SparkSession, base: str, league: str | None = SAMPLE_LEAGUE, date: str | None = None,
    sortby: str | None = "Rank_Diff",
) -> DataFrame:
    """The board of one league, widest rating gap first."""
    return board_with_choices(spark, base, league, date, sortby).rows


def head_to_head(spark: SparkSession, base: str) -> DataFrame:
    """Every rated fixture with the record of its two teams' meetings."""
    return forecasts.head_to_head(rate_fixtures(spark, base), read_results(spark, base))


def pre_match_forecasts(spark: SparkSession, base: str) -> DataFrame:
    """What the board would have shown for every past match, beside its result."""
    return forecasts.pre_match_forecasts(read_results(spark, base))


def forecast_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """How ratings and predictions did on past matches, per division and season."""
    return forecasts.forecast_accuracy(pre_match_forecasts(spark, base))


def favourite_returns(spark: SparkSession, base: str) -> DataFrame:
    """Whether backing the favoured side would have paid, per downloaded results file and division."""
    matches = feeds.load_result_files(read_feed_files(spark, base), also=("OddH", "OddA"))
    columns = (*feeds.MATCH_COLUMNS, "OddH", "OddA")
    return forecasts.favourite_returns(write_shared(matches.select("file_path", "line_no", *columns)))


def fixture_chances(spark: SparkSession, base: str) -> DataFrame:
    """The chances of each outcome of every rated fixture, learned from all past matches."""
    return chances.with_chances(rate_fixtures(spark, base), chances.fit(pre_match_forecasts(spark, base)))


def compare_teams(spark: SparkSession, base: str) -> DataFrame:
    return reports.compare_teams(_pairs(spark, base))


def match_tips(spark: SparkSession, base: str) -> DataFrame:
    return reports.match_tips(rate_fixtures(spark, base))


def flag_selected_teams(spark: SparkSession, base: str) -> DataFrame:
    named = _shared_named(spark, base)
    rated = _pairs(spark, base, named).select(*reports.rated_columns())
    return reports.flag_selected_teams(rated, named)


def preview_recent_results(spark: SparkSession, base: str) -> DataFrame:
    return reports.preview_recent_results(
        rate_fixtures(spark, base), materialize(_form_rows(spark, base))
    )


def match_preview(spark: SparkSession, base: str) -> DataFrame:
    """Every rated fixture with standings, recent results, comparison and tips."""
    named = _shared_named(spark, base)
    return reports.match_preview(_pairs(spark, base, named), named, materialize(_form_rows(spark, base)))


def fixture_preview(
    spark: SparkSession, base: str, league: str = SAMPLE_LEAGUE, home: str = SAMPLE_TEAM, away: str = SAMPLE_OPPONENT
) -> DataFrame:
    """The preview of one chosen pairing in a league, on a fixtures page or not."""
    results = read_results(spark, base)
    divisions = read_leagues(spark, base).filter(F.col("League") == F.lit(league)).select("Div")
    own = results.join(divisions, "Div", "left_semi")
    form, season = (standings.league_table(team_rows.team_results(own, n)) for n in (FORM_GAMES, SEASON_GAMES))
    return reports.fixture_preview(form, season, _form_rows(spark, base), home, away)
