"""League tables on a worked four-team league, invariants and odd rows."""

from __future__ import annotations

from pyspark.sql import functions as F

from conftest import results_from_csv
from matchform.operators import reports, standings, team_rows

# Six invented matches of one small division.
WORKED = """
E0,03/08/2024,15:00,Alder,Birch,2,0,H,1,0,H,12,8,6,2,10,12,6,3,1,2,0,1
E0,03/08/2024,17:30,Cedar,Damson,1,1,D,0,1,A,10,10,4,4,11,11,5,5,2,2,0,0
E0,10/08/2024,15:00,Cedar,Alder,0,1,A,0,0,D,9,14,3,5,13,9,4,7,3,1,1,0
E0,10/08/2024,15:00,Birch,Damson,1,2,A,1,1,D,11,13,4,6,12,10,5,6,2,1,0,0
E0,17/08/2024,12:30,Alder,Damson,1,0,H,0,0,D,15,7,7,2,8,14,8,2,0,3,0,0
E0,17/08/2024,15:00,Birch,Cedar,1,2,A,0,1,A,10,11,3,5,11,12,4,4,1,2,0,0
"""


def _table(spark, text=WORKED, games=6):
    return standings.league_table(team_rows.team_results(results_from_csv(spark, text), games))


def test_worked_league(spark):
    rows = {r["Team"]: r for r in _table(spark).collect()}
    assert [t for t, _ in sorted(rows.items(), key=lambda kv: kv[1]["POS"])] == ["Alder", "Damson", "Cedar", "Birch"]
    alder, damson, cedar, birch = rows["Alder"], rows["Damson"], rows["Cedar"], rows["Birch"]
    assert (alder.P, alder.W, alder.F, alder.A, alder.PTS, alder.PPG, alder.Rating) == (3, 3, 4, 0, 9, 3.0, 1.0)
    assert (damson.PTS, damson.GD, damson.PPG, damson.SHTA_PG_Rank, damson.CA_PG_Rank, damson.Rating) == (4, 0, 1.33, 3, 4, 2.3)
    assert (cedar.SHTA_PG_Rank, cedar.CA_PG_Rank, cedar.Rating) == (2, 2, 2.0)
    assert (birch.PTS, birch.GD, birch.SHTA_PG_Rank, birch.CA_PG_Rank, birch.Rating) == (0, -4, 4, 2, 3.8)


def test_one_game_window(spark):
    order = [r.Team for r in _table(spark, games=1).orderBy("POS").collect()]
    assert order == ["Cedar", "Alder", "Birch", "Damson"]


def test_tips_from_form_rates(spark):
    named = reports.named_table(_table(spark), spark.createDataFrame([("E0", "Worked League")], "Div string, League string"))
    fixture = spark.createDataFrame(
        [(1, 1, "Worked League", None, "15:00", "Alder", "Birch", "Alder", "Birch")],
        "page_id bigint, pos int, League string, Match_Date date, Kick_Off string, Home_Team string, "
        "Away_Team string, Home_Canonical string, Away_Canonical string",
    )
    tip = reports.match_tips(reports.rate_fixtures(fixture, named)).first()
    assert (tip.Tip_Shots_On_Target, tip.Tip_Cards, tip.Tip_Corners) == (8, 3, 9)


def test_invariants_and_copies(spark):
    # The worked matches delivered twice, as repeated feed rows with the same ids.
    results = results_from_csv(spark, WORKED)
    doubled = results.unionByName(results)
    rows = team_rows.match_team_rows(doubled)
    assert rows.count() == 12
    assert rows.groupBy("match_id").count().filter("count != 2").count() == 0
    table = standings.league_table(team_rows.team_results(doubled, None))
    for r in table.collect():
        assert r.W + r.D + r.L == r.P
        assert r.PTS == 3 * r.W + r.D
    assert table.agg(F.sum("GD")).first()[0] == 0
    assert sorted(r.POS for r in table.collect()) == [1, 2, 3, 4]


def test_odd_rows(spark):
    # Invented edge cases: padded names, an unknown result, missing statistics.
    text = """
X1,01/08/2024,15:00,Alder ,Birch\t,1,1,,0,0,D,,,,,,,,,,,,
X1,08/08/2024,15:00, Birch,Alder,2,1,h,1,0,H,5,4,2,1,9,9,3,3,1,1,0,0
X1,31/04/2024,15:00,Alder,Birch,,,-,,,,,,,,,,,,,,,
"""
    rows = team_rows.match_team_rows(results_from_csv(spark, text)).collect()
    assert {r.Team for r in rows} == {"Alder", "Birch"}
    assert all(r.Points == 0 and r.Loss == 1 for r in rows)
    assert {r.Date for r in rows if r.match_id == 3} == {None}
    table = {r.Team: r for r in standings.league_table(team_rows.team_results(results_from_csv(spark, text), 6)).collect()}
    assert table["Alder"].P == 3 and table["Alder"].SH == 4 and table["Alder"].W == 0


def test_copies_meet_before_they_are_sorted(spark):
    """No task sorts its part of the input, which may be large, before the shuffle."""
    plan = team_rows.distinct_matches(results_from_csv(spark, WORKED))._jdf.queryExecution().executedPlan().toString()
    after, before = plan.split("Exchange hashpartitioning(match_id", 1)
    assert "Aggregate" in after and "Sort" not in before
