"""League-table jobs: team rows and rated tables over the stored results.

Every function takes ``(spark, base)``, where ``base`` is the folder holding
the input tables, and returns a lazy DataFrame over the whole of them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from matchform.operators import standings, team_rows
from matchform.schema import FORM_GAMES, SEASON_GAMES
from matchform.schema import PERCENTAGES as _PERCENTAGES
from matchform.schema import RATES as _RATES
from matchform.schema import RANK_HIGHER_BETTER, RANK_LOWER_BETTER
from matchform.schema import TOTALS as _TOTALS
from matchform.sources.tables import read_leagues, read_results


def match_team_rows(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.match_team_rows(read_results(spark, base))


def home_perspective(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.home_perspective(read_results(spark, base))


def away_perspective(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.away_perspective(read_results(spark, base))


def match_points(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.match_points(team_rows.distinct_matches(read_results(spark, base)))


def outcome_flags(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.team_outcome_flags(read_results(spark, base))


def goal_difference(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.goal_difference(read_results(spark, base))


def parse_match_date(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.parse_match_date(read_results(spark, base))


def trim_names(spark: SparkSession, base: str) -> DataFrame:
    return team_rows.trim_names(read_results(spark, base))


def team_results(spark: SparkSession, base: str, games: int | None = FORM_GAMES) -> DataFrame:
    """Each team's latest ``games`` rows per division (form window by default)."""
    return team_rows.team_results(read_results(spark, base), games)


def last_n_games(spark: SparkSession, base: str, games: int = FORM_GAMES) -> DataFrame:
    return team_rows.last_n_games(read_results(spark, base), games)


def league_table(spark: SparkSession, base: str, games: int | None) -> DataFrame:
    """The rated table over each team's latest ``games`` (all when null)."""
    return standings.league_table(team_rows.team_results(read_results(spark, base), games))


def form_table(spark: SparkSession, base: str) -> DataFrame:
    """Rated table over each team's latest six games."""
    return league_table(spark, base, FORM_GAMES)


def form_table_by_tier(spark: SparkSession, base: str, tier: int | None = None) -> DataFrame:
    """Form tables with position and rating over the whole tier, across countries; ``tier`` picks one."""
    table = standings.tier_table(form_table(spark, base), read_leagues(spark, base))
    return table if tier is None else table.filter(F.col("Tier") == F.lit(tier))


def season_table(spark: SparkSession, base: str) -> DataFrame:
    """Rated table over each team's latest fifty games."""
    return league_table(spark, base, SEASON_GAMES)


def full_history_table(spark: SparkSession, base: str) -> DataFrame:
    """Rated table over every game of each team in its division."""
    return league_table(spark, base, None)


def season_tables_by_season(spark: SparkSession, base: str) -> DataFrame:
    """A separate rated table for every division and season."""
    results = read_results(spark, base)
    rows = team_rows.team_rows(team_rows.distinct_matches(results), carry=("Season",))
    rows = rows.withColumn("Table_Games", F.lit("ALL"))
    return standings.season_league_tables(rows)


def _form_rated(spark: SparkSession, base: str) -> DataFrame:
    return standings.rate_table(team_rows.team_results(read_results(spark, base), FORM_GAMES))


def team_totals(spark: SparkSession, base: str) -> DataFrame:
    return standings.totals_table(team_rows.team_results(read_results(spark, base), FORM_GAMES))


def outcome_percentages(spark: SparkSession, base: str) -> DataFrame:
    return _form_rated(spark, base).select("Div", "Team", "W_Perc", "D_Perc", "L_Perc")


def per_game_rates(spark: SparkSession, base: str) -> DataFrame:
    return _form_rated(spark, base).select("Div", "Team", *[n for n, _ in _RATES])


def league_position(spark: SparkSession, base: str) -> DataFrame:
    return _form_rated(spark, base).select("Div", "Team", "POS")


def rank_higher_better(spark: SparkSession, base: str) -> DataFrame:
    return _form_rated(spark, base).select("Div", "Team", *[m + "_Rank" for m in RANK_HIGHER_BETTER])


def rank_lower_better(spark: SparkSession, base: str) -> DataFrame:
    return _form_rated(spark, base).select("Div", "Team", *[m + "_Rank" for m in RANK_LOWER_BETTER])


def rating(spark: SparkSession, base: str) -> DataFrame:
    return _form_rated(spark, base).select("Div", "Team", "Rating")


# SQL (DuckDB dialect) stating what the table jobs compute, over the
# stored tables registered as views under their own names. Tests compare the
# jobs with it.

TEAM_ROWS_SQL = r"""
WITH m AS (
  SELECT * EXCLUDE (_k) FROM (
    SELECT *, row_number() OVER (PARTITION BY match_id) AS _k FROM results) WHERE _k = 1
),
s AS (
  SELECT match_id, Div, 'Home' AS Venue, HomeTeam AS T, AwayTeam AS O, Date AS DT, Time,
    FTHG AS Goals, FTAG AS GoalsOpponent, HTHG AS HalfTimeGoals, HTAG AS HalfTimeGoalsOpponent,
    HS AS Shots, "AS" AS ShotsOpponent, HST AS ShotsOnTarget, AST AS ShotsOnTargetOpponent,
    HF AS Fouls, AF AS FoulsOpponent, HC AS Corners, AC AS CornersOpponent,
    HY AS YellowCards, AY AS YellowCardsOpponent, HR AS RedCards, AR AS RedCardsOpponent,
    CASE WHEN FTR = 'H' THEN 3 WHEN FTR = 'D' THEN 1 ELSE 0 END AS Points, Season
  FROM m
  UNION ALL
  SELECT match_id, Div, 'Away', AwayTeam, HomeTeam, Date, Time,
    FTAG, FTHG, HTAG, HTHG, "AS", HS, AST, HST, AF, HF, AC, HC, AY, HY, AR, HR,
    CASE WHEN FTR = 'A' THEN 3 WHEN FTR = 'D' THEN 1 ELSE 0 END, Season
  FROM m
),
tr AS (
  SELECT match_id, Div, regexp_replace(T, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g') AS Team, Venue,
    CASE WHEN regexp_full_match(DT, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}')
           THEN try_strptime(DT, '%d/%m/%Y')::DATE
         WHEN regexp_full_match(DT, '[0-9]{1,2}/[0-9]{1,2}/[0-9]{2}')
           THEN try_strptime(DT, '%d/%m/%y')::DATE END AS Date,
    Time, regexp_replace(O, '^[\s\v\p{Z}]+|[\s\v\p{Z}]+$', '', 'g') AS Opponent,
    Goals, GoalsOpponent, HalfTimeGoals, HalfTimeGoalsOpponent, Shots, ShotsOpponent,
    ShotsOnTarget, ShotsOnTargetOpponent, Fouls, FoulsOpponent, Corners, CornersOpponent,
    YellowCards, YellowCardsOpponent, RedCards, RedCardsOpponent, Points,
    CAST(Points = 3 AS INT) AS Win, CAST(Points = 1 AS INT) AS Draw, CAST(Points = 0 AS INT) AS Loss,
    Goals - GoalsOpponent AS GoalDifference, Season
  FROM s
)"""

_TEAM_ROW_LIST = """match_id, Div, Team, Venue, Date, Time, Opponent, Goals, GoalsOpponent,
  HalfTimeGoals, HalfTimeGoalsOpponent, Shots, ShotsOpponent, ShotsOnTarget, ShotsOnTargetOpponent,
  Fouls, FoulsOpponent, Corners, CornersOpponent, YellowCards, YellowCardsOpponent, RedCards,
  RedCardsOpponent, Points, Win, Draw, Loss, GoalDifference"""

MATCH_TEAM_ROWS_SQL = TEAM_ROWS_SQL + f"\nSELECT {_TEAM_ROW_LIST} FROM tr"

_LAST_N_SQL = TEAM_ROWS_SQL + """,
lr AS (
  SELECT *, row_number() OVER (PARTITION BY Div, Team
    ORDER BY Date DESC NULLS LAST, Venue DESC, match_id ASC) AS recency FROM tr
)"""

TEAM_RESULTS_SQL = _LAST_N_SQL + f"\nSELECT {_TEAM_ROW_LIST}, '6' AS Table_Games FROM lr WHERE recency <= 6"

LAST_N_GAMES_SQL = _LAST_N_SQL + "\nSELECT match_id, Venue, Div, Team, CAST(recency AS INT) AS recency FROM lr WHERE recency <= 6"


def _rated_sql(rows_cte: str, keys: str, tag: str) -> str:
    """Rated table over a CTE ``kept`` of team rows, grouped by ``keys`` + Team."""
    sums = ",\n    ".join(
        f"CAST(coalesce(sum({src}), 0) AS BIGINT) AS {name}" for name, src in _TOTALS
    )
    pct = ",\n    ".join(
        f"round_even(({src} / P) * 100 * 100, 0) / 100 + 0.0 AS {name}" for name, src in _PERCENTAGES
    )
    rates = ",\n    ".join(
        f"round_even(({src} / P) * 100, 0) / 100 + 0.0 AS {name}" for name, src in _RATES
    )
    ranks = ",\n    ".join(
        f"CAST((rank() OVER (PARTITION BY {keys} ORDER BY {m} {d}) + "
        f"count(*) OVER (PARTITION BY {keys} ORDER BY {m} {d})) // 2 AS INT) AS {m}_Rank"
        for m, d in _RANKED
    )
    rank_sum = " + ".join(f"{m}_Rank" for m, _ in _RANKED)
    return rows_cte + f""",
tt AS (
  SELECT {keys}, Team, CAST(count(*) AS BIGINT) AS P,
    {sums}
  FROM kept WHERE Div IS NOT NULL AND Team IS NOT NULL GROUP BY {keys}, Team
),
rt AS (SELECT *, {pct},
    {rates} FROM tt),
rk AS (
  SELECT *, CAST(row_number() OVER (PARTITION BY {keys}
      ORDER BY PTS DESC, GD DESC, F DESC, Team DESC, P DESC) AS INT) AS POS,
    {ranks}
  FROM rt
)
SELECT {keys}, POS, Team, P, W, D, L, F, A, GD, PTS, SH, SHA, SHT, SHTA, FOULS, FOULSA, C, CA,
  YC, YCA, RC, RCA, '{tag}' AS TABLE_GAMES, W_Perc, D_Perc, L_Perc, G_PG, GA_PG, GD_PG, SH_PG,
  SHA_PG, SHT_PG, SHTA_PG, FOULS_PG, FOULSA_PG, C_PG, CA_PG, YC_PG, YCA_PG, RC_PG, RCA_PG, PPG,
  W_Perc_Rank, G_PG_Rank, GD_PG_Rank, SH_PG_Rank, SHT_PG_Rank, C_PG_Rank, L_Perc_Rank,
  GA_PG_Rank, SHTA_PG_Rank, CA_PG_Rank,
  round_even(({rank_sum}) / 10 * 100, 0) / 100 + 0.0 AS Rating
FROM rk"""


_RANKED = [(m, "DESC") for m in ("W_Perc", "G_PG", "GD_PG", "SH_PG", "SHT_PG", "C_PG")] + [
    (m, "ASC") for m in ("L_Perc", "GA_PG", "SHTA_PG", "CA_PG")
]

FORM_TABLE_SQL = _rated_sql(_LAST_N_SQL + ",\nkept AS (SELECT * FROM lr WHERE recency <= 6)", "Div", "6")
SEASON_TABLE_SQL = _rated_sql(_LAST_N_SQL + ",\nkept AS (SELECT * FROM lr WHERE recency <= 50)", "Div", "50")
FULL_HISTORY_TABLE_SQL = _rated_sql(TEAM_ROWS_SQL + ",\nkept AS (SELECT * FROM tr)", "Div", "ALL")
SEASON_TABLES_BY_SEASON_SQL = _rated_sql(
    TEAM_ROWS_SQL + ",\nkept AS (SELECT * FROM tr)", "Div, Season", "ALL"
).replace("SELECT Div, Season, POS", "SELECT Season, Div, POS", 1)
