"""Seasons day by day, and matches that need correcting at their source."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.text import utrim
from matchform.operators.team_rows import distinct_matches, match_date, team_rows


def position_history(results: DataFrame) -> DataFrame:
    """Each team's totals and league position after each of its match days, per division and season.

    The position is taken among all teams that have played by that day, also
    those without a match on it. Matches without a valid date count nowhere.
    All steps after the first work on whole seasons, so the rows are brought
    together by season once.
    """
    season = ["Div", "Season"]
    rows = team_rows(distinct_matches(results), carry=("Season",)).dropna(subset=[*season, "Team", "Date"])
    rows = rows.select(*season, "Team", "Date", "Points", "GoalDifference", "Goals").repartition(*season)
    daily = rows.groupBy(*season, "Team", "Date").agg(
        F.count(F.lit(1)).alias("p"), F.sum("Points").alias("pts"), F.sum("GoalDifference").alias("gd"), F.sum("Goals").alias("f"))
    team = Window.partitionBy(*season, "Team").orderBy("Date")
    totals = daily.select(
        *season, "Team", "Date", *(F.coalesce(F.sum(c).over(team), F.lit(0)).cast("bigint").alias(c.upper()) for c in ("p", "pts", "gd", "f")))
    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in totals.schema)
    return totals.groupBy(*season).applyInArrow(_with_positions, fields + ", POS int")


def _with_positions(totals: pa.Table) -> pa.Table:
    """One season's totals per team and match day with ``POS``, in the order of ``standings.position_column``.

    A team's totals hold from one of its match days until the next.
    """
    order = pc.sort_indices(totals, sort_keys=[(c, "descending") for c in ("PTS", "GD", "F", "Team", "P")]).to_numpy()
    rows = len(order)
    place = np.empty(rows, np.int64)
    place[order] = np.arange(rows)
    days, day = np.unique(totals["Date"].cast(pa.int32()).to_numpy(), return_inverse=True)
    names = totals["Team"].combine_chunks().dictionary_encode()
    team, teams = names.indices.to_numpy(), len(names.dictionary)
    held = np.full((len(days), teams), rows)  # after all others until the first match
    held[day, team] = place
    latest = np.maximum.accumulate(np.where(held < rows, np.arange(len(days))[:, None], 0), axis=0)
    held = np.sort(held[latest, np.arange(teams)], axis=1) + np.arange(len(days))[:, None] * (rows + 1)
    position = np.searchsorted(held.ravel(), place + day * (rows + 1)) - day * teams + 1
    return totals.append_column("POS", pa.array(position, pa.int32()))


def suspect_matches(results: DataFrame) -> DataFrame:
    """Matches that league tables count wrongly or cannot place, one row for each problem.

    ``date``: no valid date. ``result``: the recorded result is not exactly H,
    D or A, so both teams are given a loss. ``goals``: a side's goals are
    missing and count as 0. ``conflict``: result and goals disagree.
    ``double``: another match has the same division, date and teams.
    """
    matches = distinct_matches(results).select(
        "match_id", "Div", "Season", match_date(results).alias("Date"), utrim(F.col("HomeTeam")).alias("Home_Team"),
        utrim(F.col("AwayTeam")).alias("Away_Team"), "FTR", "FTHG", "FTAG")
    known = F.coalesce(F.col("FTR").isin("H", "D", "A"), F.lit(False))
    scored = F.col("FTHG").isNotNull() & F.col("FTAG").isNotNull()
    by_goals = F.when(F.col("FTHG") > F.col("FTAG"), "H").when(F.col("FTHG") < F.col("FTAG"), "A").otherwise("D")
    same = Window.partitionBy("Div", "Date", "Home_Team", "Away_Team")
    problems = {
        "date": F.col("Date").isNull(),
        "result": ~known,
        "goals": ~scored,
        "conflict": known & scored & (F.col("FTR") != by_goals),
        "double": F.col("Date").isNotNull() & (F.col("copies") > 1),
    }
    found = F.array_compact(F.array(*(F.when(test, F.lit(name)) for name, test in problems.items())))
    counted = matches.withColumn("copies", F.count(F.lit(1)).over(same))
    return counted.select("match_id", F.explode(found).alias("problem"), "Div", "Season", "Date", "Home_Team", "Away_Team")
