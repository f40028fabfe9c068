"""Results files and fixtures pages read from folders, and how stored downloads are read."""

from __future__ import annotations

import datetime as dt
import os
import re
import tempfile

from conftest import data_dir
from pyspark.sql import functions as F

from matchform.plans import fixtures, refresh
from matchform.sources import feeds, folders, pages
from matchform.sources.tables import read_feed_files, read_leagues, read_pages

OLD = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR"
NEW = "﻿Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,OddH"


def _folder(scratch: str, files: dict[str, bytes]) -> str:
    root = tempfile.mkdtemp(prefix="downloads ", dir=scratch)
    for name, body in files.items():
        os.makedirs(os.path.dirname(f"{root}/{name}"), exist_ok=True)
        with open(f"{root}/{name}", "wb") as file:
            file.write(body)
    return root


def test_results_folder(spark, scratch):
    # invented results in two layouts, a malformed line, a header alone and an empty file
    files = {
        "0708/Z9.csv": f"{OLD}\r\nZ9,03/08/07,Alder,Birch,2,0,H\r\nZ9,04/08/07,Birch,Cedar,1,1,D\r\n".encode("cp1252"),
        "deep/2425/Y1.csv": f"{NEW}\nY1,01/08/2024,15:00,Elm,Fir,0,3,A,2.5\nY1,abandoned\n".encode(),
        "2425/Y2.csv": OLD.encode(), "2425/Y3.csv": b"",
    }
    for address in ("{}", "file:{}", "file://{}/"):
        found = folders.read_result_folder(spark, address.format(_folder(scratch, files)))
        assert {r.file_path: bytes(r.body) for r in found.collect()} == {k: v for k, v in files.items() if v}
    root = _folder(scratch, files)
    tables = refresh.league_tables_from_folder(spark, root, f"{scratch}/out").filter("TABLE_GAMES = '6'").collect()
    assert {(r.file_path, r.Team): (r.POS, r.PTS, r.F) for r in tables} == {
        ("0708/Z9.csv", "Alder"): (1, 3, 2), ("0708/Z9.csv", "Cedar"): (2, 1, 1), ("0708/Z9.csv", "Birch"): (3, 1, 1),
        ("deep/2425/Y1.csv", "Fir"): (1, 3, 3), ("deep/2425/Y1.csv", "Elm"): (2, 0, 0)}


def test_page_folder_gives_the_stored_fixtures(spark, scratch):
    stored = read_pages(spark, data_dir("sf0.001")).limit(12).collect()
    root = _folder(scratch, {f"{r.page_id}-{r.fetched_at:%Y%m%dT%H%M%S}.html": r.html.encode() for r in stored} | {"notes.txt": b"x", "7-20250401T000000.html": b""})
    leagues = read_leagues(spark, data_dir("sf0.001"))
    want = fixtures.extract_fixtures(spark, data_dir("sf0.001")).filter(F.col("page_id").isin([r.page_id for r in stored]))
    got = fixtures.fixtures_from_folder(spark, root, leagues)
    assert sorted(map(str, got.collect())) == sorted(map(str, want.collect())) and want.count() > 0


def test_file_bodies_are_not_shuffled(spark):
    plan = feeds.load_result_files(read_feed_files(spark, data_dir("sf0.001")))._jdf.queryExecution().executedPlan().toString()
    assert not re.search(r"\bExchange (hash|range|single)", plan) and "BroadcastExchange" in plan


def test_headers_are_carried_down_long_pages(spark):
    # an invented page of many rows under few headers
    row = "<tr><td>Alder v Birch</td><td>15:00</td></tr>"
    html = "<table><tbody>" + row + "<tr><th> Cup</th></tr>" + row * 3000 + "<tr><th>Sat 5/4</th></tr></tbody><tbody>" + row * 3000 + "</tbody></table>"
    stored = spark.createDataFrame([(1, dt.datetime(2025, 4, 1), html), (1, dt.datetime(2025, 4, 1), row)], "page_id bigint, fetched_at timestamp, html string")
    counts = pages.explode_page_rows(stored).filter("not is_header").groupBy("League", "Date_Text").count().collect()
    assert {tuple(r) for r in counts} == {("", "", 1), ("Cup", "", 3000), ("Cup", "Sat 5/4", 3000)}
