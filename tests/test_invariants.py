"""Laws of the league tables, published views and plan shape."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from conftest import data_dir
from matchform.operators import standings, team_rows
from matchform.plans import refresh
from matchform.sources import views


def _odd_results(spark):
    return spark.read.parquet(os.path.join(data_dir("odd"), "results.parquet"))


def _form(results):
    return standings.league_table(team_rows.team_results(results, 6))


def test_independent_of_partitioning_and_other_divisions(spark):
    results = _odd_results(spark)
    base = _form(results)
    shuffled = _form(results.repartition(7, "loaded_at"))
    assert base.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(base).count() == 0
    # Another (invented) division whose teams reuse existing names.
    extra = results.withColumn("Div", F.concat(F.lit("ZZ"), F.col("Div"))).withColumn(
        "match_id", F.col("match_id") + F.lit(10**12))
    widened = _form(results.unionByName(extra)).filter(~F.col("Div").startswith("ZZ"))
    assert base.exceptAll(widened).count() == 0 and widened.exceptAll(base).count() == 0


def test_table_laws(spark):
    for r in _form(_odd_results(spark)).collect():
        assert r.W + r.D + r.L == r.P and r.PTS == 3 * r.W + r.D and 1 <= r.P <= 6
    table = _form(_odd_results(spark))
    sizes = {r.Div: r["count"] for r in table.groupBy("Div").count().collect()}
    for r in table.collect():
        assert 1 <= r.POS <= sizes[r.Div] and 1 <= r.Rating <= sizes[r.Div]


def test_plan_has_one_scan_and_no_python(spark):
    plan = _form(_odd_results(spark))._jdf.queryExecution().executedPlan().toString()
    assert plan.count("results.parquet") == 1
    for node in ("BatchEvalPython", "ArrowEvalPython", "SinglePartition", "CartesianProduct"):
        assert node not in plan


def test_published_views_answer_bound_sql(spark, scratch):
    base = data_dir("odd")
    out = scratch + "/views"
    refresh.refresh_outputs(spark, base, out).collect()
    names = views.register_published_views(spark, base, out)
    assert "form_named" in names
    league = spark.read.parquet(os.path.join(base, "leagues.parquet")).first().League
    got = views.query(spark, "SELECT Team, POS FROM form_named WHERE League = :l ORDER BY POS", l=league)
    assert [r.POS for r in got.collect()] == list(range(1, got.count() + 1))
    assert views.query(spark, "SELECT * FROM form_named WHERE League = :l", l="x' OR 1=1 --").count() == 0


def test_process_leagues_windows_and_rerun(spark, scratch):
    from matchform.plans import tables

    base = data_dir("odd")
    out = scratch + "/leagues"
    for games, expected in ((50, tables.season_table), (None, tables.full_history_table)):
        first = refresh.process_leagues(spark, base, games, out)
        again = refresh.process_leagues(spark, base, games, out)
        want = expected(spark, base)
        assert first.exceptAll(want).count() == 0 and want.exceptAll(first).count() == 0
        assert first.exceptAll(again).count() == 0 and again.exceptAll(first).count() == 0
