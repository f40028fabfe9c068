"""Fixture extraction from an invented stored page with dirty markup."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchform.operators import fixtures as fx
from matchform.sources.pages import explode_page_rows

# An invented fixtures page: a row before any header, a league image header,
# postponed and one-cell rows, an entity, a comment and a script between
# bodies, a thead, and a competition missing from the league list.
PAGE = """<html><head><script>var s='<tr><td>Ghost v Town</td><td>00:00</td></tr>';</script></head><body>
<table><thead><tr><th>Fixtures</th></tr></thead><tbody>
<tr><td>Early v Row</td><td>11:00</td></tr>
<tr><th>Sat 14/09</th></tr>
<tr><th><img src="f.png"> Premier League</th></tr>
<tr><td><a href="#">Alder</a> v Birch </td><td>15:00</td></tr>
<tr><td>Postponed</td><td>-</td></tr>
<tr><td>One v Cell</td></tr>
</tbody><!-- <tbody><tr><td>Hidden v Row</td><td>1</td></tr></tbody> --><tbody>
<tr><th>Tues 7/1</th></tr>
<tr><td>Cedar v Elm &amp; Fir</td><td>19:45</td></tr>
<tr><th>Sun 31/04</th></tr>
<tr><td>Leap v Year</td><td>P-P</td></tr>
<tr><th>&nbsp;Friendly</th></tr>
<tr><td>Damson v Alder</td><td>20:00</td></tr>
</tbody></table></body></html>"""


def _pages(spark):
    return spark.createDataFrame(
        [(7, dt.datetime(2024, 9, 10, 8, 0), "https://example.invalid/f", PAGE)],
        "page_id bigint, fetched_at timestamp, url string, html string",
    )


def _leagues(spark):
    return spark.createDataFrame([("E0", "Premier League", "X", 1)], "Div string, League string, Country string, Tier int")


def test_page_rows(spark):
    rows = explode_page_rows(_pages(spark)).orderBy("pos").collect()
    assert [r.pos for r in rows] == list(range(1, 13))
    assert rows[0].League == "" and rows[0].cells == ["Early v Row", "11:00"]
    assert [(r.kind, r.value) for r in rows if r.is_header][:2] == [("date", "Sat 14/09"), ("league", "Premier League")]
    assert rows[3].cells == ["Alder v Birch ", "15:00"]
    assert rows[11].League == "Friendly" and rows[11].Date_Text == "Sun 31/04"


def test_extract_fixtures(spark):
    got = fx.extract_fixtures(_pages(spark), _leagues(spark)).orderBy("pos").collect()
    assert [(r.Home_Team, r.Away_Team, r.Kick_Off, r.Match_Date) for r in got] == [
        ("Alder", "Birch", "15:00", dt.date(2023, 9, 14)),
        ("Cedar", "Elm & Fir", "19:45", dt.date(2024, 1, 7)),
        ("Leap", "Year", "P-P", None),
    ]


def test_weekday_and_day_month(spark):
    texts = ["Sat 14/09", "Tues 7/1", "Saturday 05/04", "Thursday 3/4", "Weds 123/12"]
    df = spark.createDataFrame([(t,) for t in texts], "t string")
    s = fx.strip_weekday(F.col("t"))
    got = df.select(s.alias("s"), fx.day_of(s).alias("d"), fx.month_of(s).alias("m")).collect()
    assert [tuple(r) for r in got] == [
        ("14/09", 14, 9), ("7/1", 7, 1), ("urday 05/04", 5, 4), ("day 3/4", 3, 4), ("123/12", 12, 12),
    ]


def test_fixture_row_filter(spark):
    df = spark.createDataFrame(
        [(["A v B", "1"],), ([" v B", "1"],), (["A vs B", "1"],), (["A v B"],), (["A V B", "1"],)], "cells array<string>"
    )
    assert [r[0] for r in df.select(fx.is_fixture_row(F.col("cells"))).collect()] == [True, False, False, False, False]


def test_nearest_year_rule(spark):
    got = fx.extract_fixtures(_pages(spark), _leagues(spark), year_rule="nearest").orderBy("pos").collect()
    assert [r.Match_Date for r in got] == [dt.date(2024, 9, 14), dt.date(2025, 1, 7), None]
