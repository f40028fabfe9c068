"""Positions after each match day, and suspect matches, worked by hand from invented results."""

from __future__ import annotations

import datetime as dt
import random

from conftest import results_from_csv
from pyspark.sql import functions as F

from matchform.operators import history

EMPTY = "," * 12
RESULTS = "\n".join(line + EMPTY for line in (
    "Z9,01/08/2024,15:00,Alder,Birch,2,0,H,,,",
    "Z9,01/08/2024,15:00,Cedar,Dogwood,1,1,D,,,",
    "Z9,08/08/2024,15:00,Birch,Cedar,3,0,H,,,",
    "Z9,15/08/2024,15:00,Alder ,Dogwood,0,1,A,,,",
    "Z9,15/08/2024,17:00,Alder,Dogwood,1,0,A,,,",
    "Z9,,15:00,Alder,Cedar,,0,h,,,",
))


def test_position_history(spark):
    results = results_from_csv(spark, RESULTS)
    got = {(r.Date.day, r.Team): (r.P, r.PTS, r.GD, r.F, r.POS) for r in history.position_history(results.union(results)).collect()}
    assert got == {
        (1, "Alder"): (1, 3, 2, 2, 1), (1, "Dogwood"): (1, 1, 0, 1, 2), (1, "Cedar"): (1, 1, 0, 1, 3), (1, "Birch"): (1, 0, -2, 0, 4),
        (8, "Birch"): (2, 3, 1, 3, 2), (8, "Cedar"): (2, 1, -3, 1, 4),
        (15, "Dogwood"): (3, 7, 0, 2, 1), (15, "Alder"): (3, 3, 2, 3, 2),
    }


def test_suspect_matches(spark):
    results = results_from_csv(spark, RESULTS)
    rows = history.suspect_matches(results.union(results)).collect()
    assert sorted((r.match_id, r.problem) for r in rows) == [
        (4, "double"), (5, "conflict"), (5, "double"), (6, "date"), (6, "goals"), (6, "result")]
    assert {(r.Home_Team, r.Date) for r in rows if r.match_id < 6} == {("Alder", dt.date(2024, 8, 15))}
    assert history.suspect_matches(results.filter(F.col("match_id") < 4)).count() == 0


def _moves(df) -> int:
    return df._jdf.queryExecution().executedPlan().toString().count("Exchange hashpartitioning")


def test_position_history_moves_rows_twice(spark):
    """Once to drop copies and once to bring each season together."""
    assert _moves(history.position_history(results_from_csv(spark, RESULTS))) == 2


def test_positions_against_counting_better_teams(spark):
    """Random invented seasons; on each match day a team is as many places down as teams stand better."""
    rng = random.Random(5)
    lines = [f"Z{rng.randint(1, 2)},{rng.randint(1, 28):02}/0{rng.randint(1, 3)}/2024,,{home},{away},{f},{a},{'H' if f > a else 'A' if f < a else 'D'},,,"
             for home, away, f, a in ((*rng.sample("ABCDEFGÉŁ", 2), rng.randint(0, 2), rng.randint(0, 2)) for _ in range(80))]
    got = history.position_history(results_from_csv(spark, "\n".join(line + EMPTY for line in lines))).collect()
    for r in got:
        latest = {}
        for other in sorted((o for o in got if o.Div == r.Div and o.Date <= r.Date), key=lambda o: o.Date):
            latest[other.Team] = (other.PTS, other.GD, other.F, other.Team, other.P)
        assert r.POS == 1 + sum(state > latest[r.Team] for state in latest.values())
