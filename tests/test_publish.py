"""The log of published runs, and tables stored by division."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from conftest import data_dir
from matchform.operators import standings, team_rows
from matchform.plans import refresh
from matchform.sources import publish, storage
from matchform.sources.tables import read_results
from matchform.streaming import incremental


def test_latest_of_many_runs_needs_few_lookups(spark, scratch, monkeypatch):
    root = scratch + "/many"
    for k in range(1, 1001):
        text = json.dumps({"run": f"r{k:04d}", "tables": [], "divisions": {}})
        assert storage.create(spark, f"{root}/log/{k:012d}", text)
    asked = []
    exists = storage.exists
    monkeypatch.setattr(storage, "exists", lambda *a: asked.append(a) or exists(*a))
    assert publish.latest_run(spark, root) == "r1000" and len(asked) <= 20
    assert publish.latest_run(spark, root, before="r0999") == "r0998"


def test_stopped_and_concurrent_entries(spark, scratch):
    root = scratch + "/stopped"
    assert publish.latest_entry(spark, root) is None
    first = publish.publish(spark, root, {"t": spark.range(3)})
    storage.create(spark, f"{root}/log/{2:012d}", "")  # a run that was stopped while entering itself
    assert publish.latest_run(spark, root) == first
    assert not storage.create(spark, f"{root}/log/{2:012d}", "another")
    second = publish.publish(spark, root, {"t": spark.range(4)})
    assert publish.latest_run(spark, root) == second and publish.read_published(spark, root, "t").count() == 4


def test_odd_division_codes_have_their_own_folders(spark, scratch):
    codes = ["E0", "e/0", "a b", "a*b", "a+b", "50%", "~null", "~empty", "", None, "1", "01", "ü" * 200, "x=y", "{a,b}"]
    rows = spark.createDataFrame([(c, k) for k, c in enumerate(codes)], "Div string, k int")
    root, run = scratch + "/codes", "run-1"
    back = publish.write_table(root, run, "t", rows, by_division=True)
    assert {tuple(r) for r in back.collect()} == {(c, k) for k, c in enumerate(codes)}
    assert back.columns == rows.columns
    publish.commit(spark, root, run, ["t"])
    for k, code in enumerate(codes):
        assert [r.k for r in publish.read_league(spark, root, "t", code).collect()] == [k]
    assert publish.read_league(spark, root, "t", "unknown").count() == 0
    empty = publish.write_table(root, "run-2", "t", rows.limit(0), by_division=True)
    assert empty.count() == 0 and publish.read_run_table(spark, root, "run-2", "t").columns == rows.columns


def test_refresh_publishes_whole_tables_by_division(spark, scratch):
    base, out = data_dir("sf0.001"), scratch + "/refreshed"
    counts = {r.table: r.rows for r in refresh.refresh_outputs(spark, base, out).collect()}
    tables = refresh.read_outputs(spark, out)
    assert counts == {name: df.count() for name, df in tables.items()} and min(counts.values()) > 0
    results = read_results(spark, base)
    for name, games in (("form_table", 6), ("season_table", 50)):
        expected = standings.league_table(team_rows.team_results(results, games))
        assert tables[name].exceptAll(expected).count() == expected.exceptAll(tables[name]).count() == 0
    div = results.agg(F.min("Div")).first()[0]
    one = refresh.published_standings(spark, div, out_root=out)
    assert {f.split("/")[-2] for f in one.inputFiles()} == {f"{publish.FOLDER}={div}"}
    assert one.count() == tables["form_table"].filter(F.col("Div") == div).count() > 0


def test_a_batch_rewrites_only_its_divisions(spark, scratch):
    results, root = read_results(spark, data_dir("sf0.001")), scratch + "/by-batch"
    div = results.agg(F.min("Div")).first()[0]
    late = (F.col("Div") == div) & (F.col("match_id") % 3 == 0)
    incremental.merge_batch(spark, root, results.filter(~late), 0)
    before = publish.latest_entry(spark, root)
    incremental.merge_batch(spark, root, results.filter(late), 1)
    after = publish.latest_entry(spark, root)
    assert {d for d in after.divisions if after.divisions[d] != before.divisions.get(d)} == {div}
    written = publish.read_run_table(spark, root, after.run, incremental.STATE)
    assert {r.Div for r in written.select("Div").distinct().collect()} == {div}
    got, expected = incremental.current_table(spark, root), standings.league_table(team_rows.team_results(results, 6))
    assert got.exceptAll(expected).count() == expected.exceptAll(got).count() == 0
