"""Past forecasts, meetings, previews, tier tables and tables from raw files, on worked examples."""

from __future__ import annotations

import datetime as dt
import re

from pyspark.sql import functions as F

from conftest import data_dir, results_from_csv
from matchform.operators import reports, standings, team_rows
from matchform.plans import refresh
from matchform.plans import reports as plans

# Invented matches: Ash and Elm meet three times, once without a result.
MATCHES = """
Z1,01/08/2024,15:00,Ash,Elm,2,0,H,1,0,H,10,6,5,2,9,8,4,3,1,2,0,0
Z1,08/08/2024,15:00,Elm,Ash,1,1,D,0,1,A,8,7,3,3,7,9,5,6,2,2,0,1
Z1,15/08/2024,15:00,Ash,Oak,0,3,A,0,1,A,5,12,1,7,6,5,2,8,3,0,0,0
Z1,22/08/2024,15:00,Ash,Elm,,,,,,,,,,,,,,,,,,
"""


def _matches(spark):
    return results_from_csv(spark, MATCHES)


def test_recent_results_panels(spark):
    rows = reports.recent_results(team_rows.team_results(_matches(spark), 6), "Ash", 3)
    rows = rows.select("ordinal", *reports.scoreline_columns(), reports.badge_column(), *reports.total_columns())
    assert [tuple(r) for r in rows.orderBy("ordinal").collect()] == [
        (1, "Ash", None, None, "Elm", None, None, None, None, None),
        (2, "Ash", 0, 3, "Oak", "L", 17, 8, 10, 3),
        (3, "Elm", 1, 1, "Ash", "D", 15, 6, 11, 4),
    ]


def test_preview_of_one_pairing(spark):
    rows = team_rows.team_results(_matches(spark), 6)
    table = standings.league_table(rows)
    (got,) = reports.fixture_preview(table, table, rows, "Elm", "Oak").collect()
    assert [(r.Team, r.PTS, r.Selected) for r in got.Form] == [("Ash", 4, False), ("Oak", 3, True), ("Elm", 1, True)]
    assert got.Form_Games == 4 and got.Season == got.Form
    assert [r.Badge for r in got.Home_Results] == [None, "D", "L"]
    assert [(r.HomeName, r.AwayGoals, r.Total_Corners) for r in got.Away_Results] == [("Ash", 3, 10)]
    assert len(got.Comparison) == 13 and tuple(got.Comparison[0]) == ("PPG", 0.33, 3.0)
    # corners a game: Elm 8 / 3 and 10 / 3 against, Oak 8 and 2 against
    assert got.Tip_Corners == 8
    assert reports.fixture_preview(table, table, rows, "Elm", "Yew").count() == 0


def test_preview_of_every_fixture(spark):
    base = data_dir("sf0.001")
    got = plans.match_preview(spark, base).collect()
    assert len(got) == plans.rate_fixtures(spark, base).count() > 0
    for row in got:
        assert {r.Team for r in row.standings if r.Selected} == {row.Home_Team, row.Away_Team}
        assert [r.ordinal for r in row.home_recent] == list(range(1, len(row.home_recent) + 1))
        assert [r.metric_no for r in row.comparison] == list(range(1, 14))


def test_board_choices_are_complete(spark):
    base = data_dir("sf0.001")
    whole = plans.board_with_choices(spark, base)
    league = whole.rows.groupBy("League").count().orderBy(F.desc("count"), "League").first()
    chosen = plans.board_with_choices(spark, base, league.League, "All", "Home_Rank")
    rows = chosen.rows.orderBy("ordinal").collect()
    assert [r.ordinal for r in rows] == list(range(1, league["count"] + 1))
    assert [r.Home_Rank for r in rows] == sorted(r.Home_Rank for r in rows)
    for a, b in ((whole.leagues, chosen.leagues), (whole.dates, chosen.dates)):
        assert set(a.collect()) == set(b.collect())


def test_tier_table(spark):
    other = results_from_csv(spark, MATCHES.replace("Z1", "Y1").replace("Ash,Oak,0,3", "Ash,Oak,0,4"), first_id=50)
    table = standings.league_table(team_rows.team_results(_matches(spark).union(other), 6))
    leagues = spark.createDataFrame(
        [("Z1", "Z", "Zed", 1), ("Y1", "Y", "Wye", 1)], "Div string, League string, Country string, Tier int")
    both = standings.tier_table(table, leagues).orderBy("Tier_POS").collect()
    assert [(r.Div, r.Team, r.POS) for r in both] == [
        ("Z1", "Ash", 1), ("Y1", "Ash", 1), ("Y1", "Oak", 2), ("Z1", "Oak", 2), ("Y1", "Elm", 3), ("Z1", "Elm", 3)]
    alone = standings.tier_table(table, leagues.filter("Div = 'Z1'")).collect()
    assert len(alone) == 3 and all((r.Tier_POS, r.Tier_Rating) == (r.POS, r.Rating) for r in alone)


def test_league_tables_from_files(spark, scratch):
    header = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HS,AS\n"
    # Invented file: Ash beats Elm seven times, the first line is repeated, one line is broken and one has no team.
    lines = [f"Z1,0{day}/08/2024,Ash, Elm,{day},0,H,5,4" for day in (1, 1, 2, 3, 4, 5, 6)]
    body = header + "\n".join([*lines, "Z1,abandoned", "Z1,07/08/2024, ,Elm,0,1,A,1,1"])
    base = scratch + "/files"
    spark.createDataFrame(
        [("a.csv", dt.datetime(2024, 9, 1), bytearray(body.encode())), ("b.csv", dt.datetime(2024, 9, 1), bytearray(b""))],
        "file_path string, fetched_at timestamp, body binary").write.parquet(base + "/feed_files.parquet")
    got = refresh.league_tables_from_files(spark, base, scratch + "/files-out")
    rows = {(r.TABLE_GAMES, r.Team): (r.file_path, r.POS, r.P, r.W, r.F, r.A, r.PTS) for r in got.collect()}
    assert rows == {
        ("50", "Ash"): ("a.csv", 1, 7, 7, 22, 0, 21), ("50", "Elm"): ("a.csv", 2, 8, 1, 1, 22, 3),
        ("6", "Ash"): ("a.csv", 1, 6, 6, 21, 0, 18), ("6", "Elm"): ("a.csv", 2, 6, 1, 1, 20, 3),
    }


def _dealt_out(df):
    """The keys by which large tables are brought together, without column numbers."""
    plan = df._jdf.queryExecution().executedPlan().toString()
    return re.findall(r"hashpartitioning\(([^)]*), \d+\)", re.sub(r"#\d+L?", "", plan))
