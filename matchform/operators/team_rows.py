"""Match results to team rows: one row per side of each distinct match.

A match is delivered as one row holding both sides. Every table and report is
built from *team rows*, where each side becomes a row with its own statistics
and the opponent's, its points and outcome flags. Rows of ``results`` that
repeat a ``match_id`` are copies of one delivery and count once.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import DateType

from matchform.functions.dates import display_date, parse_day_first
from matchform.functions.text import utrim
from matchform.schema import PERSPECTIVE_COLUMNS, STAT_PAIRS, TEAM_ROW_COLUMNS

HOME, AWAY = "Home", "Away"


def distinct_matches(results: DataFrame) -> DataFrame:
    """One row per ``match_id``; repeated deliveries are identical copies.

    Copies are brought together before they are dropped. Dropped on both sides
    of the shuffle, every task would first sort its whole part of the input,
    which is many times larger than a part of the shuffle, to find few copies.
    """
    return results.repartition("match_id").dropDuplicates(["match_id"])


def side_points(ftr: Column, venue: str) -> Column:
    """3 when ``FTR`` names this side exactly, 1 for exactly ``'D'``, else 0.

    Any other text, including null, lower case or padding, is a loss for both.
    """
    win = "H" if venue == HOME else "A"
    return F.when(ftr == win, F.lit(3)).when(ftr == "D", F.lit(1)).otherwise(F.lit(0))


def outcome_flags(points: Column) -> list[Column]:
    """Win, Draw and Loss flags from points: 3, 1 and 0 respectively."""
    return [
        (points == 3).cast("int").alias("Win"),
        (points == 1).cast("int").alias("Draw"),
        (points == 0).cast("int").alias("Loss"),
    ]


def match_date(matches: DataFrame) -> Column:
    """The match date: ``Date`` itself where it is typed, else its day-first text parsed."""
    typed = isinstance(matches.schema["Date"].dataType, DateType)
    return F.col("Date") if typed else parse_day_first(F.col("Date"))


def _prepared(matches: DataFrame, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per-match values both sides share, computed once: trimmed names, parsed date."""
    stats = [c for _, h, a in STAT_PAIRS for c in (h, a)]
    return matches.select(
        "match_id", "Div", "Time", "FTR", *stats, *carry,
        utrim(F.col("HomeTeam")).alias("_home"),
        utrim(F.col("AwayTeam")).alias("_away"),
        match_date(matches).alias("_date"),
    )


def _side_fields(venue: str) -> list[Column]:
    """Perspective columns of one side, as expressions over a prepared match row."""
    home = venue == HOME
    team, opp = ("_home", "_away") if home else ("_away", "_home")
    fields = [
        F.col("match_id"),
        F.col("Div"),
        F.col(team).alias("Team"),
        F.lit(venue).alias("Venue"),
        F.col("_date").alias("Date"),
        F.col("Time"),
        F.col(opp).alias("Opponent"),
    ]
    for name, hcol, acol in STAT_PAIRS:
        own, other = (hcol, acol) if home else (acol, hcol)
        fields.append(F.col(own).cast("int").alias(name))
        fields.append(F.col(other).cast("int").alias(name + "Opponent"))
    return fields


def perspective(matches: DataFrame, venue: str) -> DataFrame:
    """One side of every input row: team, opponent and own/opponent statistics."""
    return _prepared(matches).select(*_side_fields(venue))


def match_points(matches: DataFrame) -> DataFrame:
    """Points of both sides from the recorded result ``FTR`` (not the goals)."""
    ftr = F.col("FTR")
    return matches.select(
        "match_id", "FTR",
        side_points(ftr, HOME).alias("Home_Points"),
        side_points(ftr, AWAY).alias("Away_Points"),
    )


def team_rows(matches: DataFrame, carry: tuple[str, ...] = (), dealt_by: tuple[str, ...] = ()) -> DataFrame:
    """Both sides of every input row, with points, flags and goal difference.

    The two sides are built as two structs and unpacked with ``inline``, so
    the input is scanned once and no union of two scans is planned. Columns
    named in ``carry`` (such as ``Season``) are copied onto both sides. Matches
    partitioned by the columns ``dealt_by`` stay so.
    """
    sides = []
    for venue in (HOME, AWAY):
        fields = _side_fields(venue) + [F.col(c) for c in carry]
        fields.append(side_points(F.col("FTR"), venue).alias("Points"))
        sides.append(F.struct(*fields))
    prepared = _prepared(matches, carry)
    rows = prepared.select(F.inline(F.array(*[side.dropFields(*dealt_by) if dealt_by else side for side in sides])), *dealt_by)
    points = F.col("Points")
    return rows.select(
        *PERSPECTIVE_COLUMNS, *carry, "Points", *outcome_flags(points),
        (F.col("Goals") - F.col("GoalsOpponent")).alias("GoalDifference"),
    )


def match_team_rows(results: DataFrame) -> DataFrame:
    """Exactly two team rows per distinct match: the home side and the away side."""
    return team_rows(distinct_matches(results)).select(*TEAM_ROW_COLUMNS)


def recency_order() -> list[Column]:
    """Latest first: date descending with null dates last, home before away, then id."""
    return [
        F.col("Date").desc_nulls_last(),
        F.col("Venue").desc(),
        F.col("match_id").asc(),
    ]


def window_tag(games: int | None) -> str:
    """The table's window label: the number of games, or ``'ALL'`` for no cut."""
    return str(games) if games else "ALL"


def last_n_team_rows(
    results: DataFrame, games: int | None, keys: tuple[str, ...] = ("Div", "Team")
) -> DataFrame:
    """Each team's latest ``games`` team rows within ``keys``, with ``recency``.

    Copies of a delivery are not removed up front. They produce identical team
    rows, so ``dense_rank`` gives copies one shared rank and distinct matches
    distinct ranks; the top-N filter then keeps exactly the latest ``games``
    distinct matches. Spark turns ``rank <= N`` into a partial per-task top-N
    before the shuffle on ``keys``, so at most N rows per team and task cross
    the network, and the copy removal afterwards runs in the same partitions.

    With ``games`` null or 0 every row is kept (``recency`` is then null) and
    copies are removed by ``match_id`` before the sides are split.
    """
    if not games:
        rows = team_rows(distinct_matches(results))
        return rows.withColumn("recency", F.lit(None).cast("int"))
    return latest_rows(team_rows(results), games, keys)


def latest_rows(rows: DataFrame, games: int, keys: tuple[str, ...] = ("Div", "Team")) -> DataFrame:
    """The latest ``games`` distinct team rows per ``keys`` group, with ``recency``.

    ``rows`` may hold copies of a team row (a repeated delivery, or a row seen
    again by an incremental merge); they share one rank and are kept once.
    """
    w = Window.partitionBy(*keys).orderBy(*recency_order())
    ranked = rows.withColumn("recency", F.dense_rank().over(w)).filter(F.col("recency") <= games)
    return ranked.dropDuplicates([*keys, "match_id", "Venue"])


def team_results(results: DataFrame, games: int | None = 6) -> DataFrame:
    """Each team's latest ``games`` rows per division, tagged ``Table_Games``."""
    rows = last_n_team_rows(results, games)
    return rows.select(*TEAM_ROW_COLUMNS, F.lit(window_tag(games)).alias("Table_Games"))


def last_n_games(results: DataFrame, games: int = 6) -> DataFrame:
    """The kept rows of ``team_results`` numbered by recency, 1 for the latest."""
    return last_n_team_rows(results, games).select(
        "match_id", "Venue", "Div", "Team", F.col("recency").cast("int").alias("recency")
    )


def home_perspective(results: DataFrame) -> DataFrame:
    """Every distinct match seen from the home side."""
    return perspective(distinct_matches(results), HOME)


def away_perspective(results: DataFrame) -> DataFrame:
    """Every distinct match seen from the away side: the mirror of the home view."""
    return perspective(distinct_matches(results), AWAY)


def team_outcome_flags(results: DataFrame) -> DataFrame:
    """Points and Win/Draw/Loss flags of every team row."""
    return match_team_rows(results).select("match_id", "Venue", "Points", "Win", "Draw", "Loss")


def goal_difference(results: DataFrame) -> DataFrame:
    """Own goals minus the opponent's, for every team row."""
    return match_team_rows(results).select("match_id", "Venue", "GoalDifference")


def parse_match_date(results: DataFrame) -> DataFrame:
    """Day-first match date of every distinct match and its ``yyyy-MM-dd`` text."""
    d = parse_day_first(F.col("Date"))
    return distinct_matches(results).select(
        "match_id", d.alias("Date"), display_date(d).alias("Date_Text")
    )


def trim_names(results: DataFrame) -> DataFrame:
    """Every raw team spelling mapped to its form without outer white space."""
    names = results.select(F.explode(F.array("HomeTeam", "AwayTeam")).alias("raw_name"))
    return names.distinct().select("raw_name", utrim(F.col("raw_name")).alias("Team"))
