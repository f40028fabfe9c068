"""Board ordering, parameter safety, numbering and publishing."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from conftest import data_dir
from matchform.operators import reports
from matchform.plans import reports as plans
from matchform.sources import publish

RATED = (
    "page_id bigint, pos int, League string, Match_Date date, Kick_Off string, Home_Team string, "
    "Away_Team string, Home_Rank double, Away_Rank double, Rank_Diff double, Rank_Diff_Chart double, "
    "Predicted_Goals double, Predicted_Shots_On_Target double, Predicted_Cards double, Predicted_Corners double"
)


def _rated(spark):
    d = dt.date
    rows = [
        (1, 5, "L1", d(2025, 4, 2), "15:00", "A", "B", 2.0, 3.5, 1.5, 10.0, 2.5, 8.0, 3.0, 9.0),
        (1, 3, "L1", d(2025, 4, 1), "19:45", "C", "D", 4.0, 4.0, 0.0, 0.0, 2.0, 7.0, 2.0, 8.0),
        (2, 3, "L2", None, "12:30", "E", "F", 5.0, 1.0, 4.0, 40.0, 3.0, 9.0, 4.0, 10.0),
        (2, 4, "L2", d(2025, 4, 1), "12:30", "G", "H", 1.5, 2.5, 1.0, 5.0, 2.2, 8.5, 3.1, 9.4),
    ]
    return spark.createDataFrame(rows, RATED)


def test_board_order_and_favoured(spark):
    board = reports.fixture_board(_rated(spark)).orderBy("ordinal").collect()
    assert [(r.page_id, r.pos) for r in board] == [(2, 3), (2, 4), (1, 3), (1, 5)]
    assert [r.ordinal for r in board] == [1, 2, 3, 4]
    assert [r.Favoured for r in board] == ["Away", "Home", None, "Home"]


def test_sort_choices(spark):
    by_gap = reports.sort_fixtures(_rated(spark), "Rank_Diff").orderBy("ordinal").collect()
    assert [r.Rank_Diff for r in by_gap] == [4.0, 1.5, 1.0, 0.0]
    with pytest.raises(ValueError):
        reports.sort_fixtures(_rated(spark), "Home_Rank; drop table x")


def test_filters_are_values(spark):
    rated = _rated(spark)
    assert reports.filter_fixtures(rated, "L1").count() == 2
    assert reports.filter_fixtures(rated, "All", "2025-04-01").count() == 2
    assert reports.filter_fixtures(rated, "L1' or 1=1 --").count() == 0


def test_selected_teams_can_be_written(spark, scratch):
    board = plans.flag_selected_teams(spark, data_dir("sf0.001"))
    board.write.parquet(scratch + "/selected")
    selected = spark.read.parquet(scratch + "/selected").groupBy("page_id", "pos").agg(F.sum(F.col("Selected").cast("int")).alias("n"))
    assert {r.n for r in selected.collect()} == {2}


def test_publish_keeps_whole_runs(spark, scratch):
    root = scratch + "/published"
    assert publish.latest_run(spark, root) is None
    first = publish.publish(spark, root, {"t": spark.range(3)})
    # A run whose tables were written but never committed is not visible.
    publish.write_table(root, "99999999T999999-unfinished", "t", spark.range(10))
    assert publish.latest_run(spark, root) == first
    assert publish.read_published(spark, root, "t").count() == 3


def test_previews_join_fixtures_before_they_hold_arrays(spark):
    """Fixtures meet the standings and results of their league in one join, and carry no array into it."""
    pairs = plans._pairs(spark, data_dir("sf0.001"))
    assert "Div" not in pairs.schema["h"].dataType.names
    named = plans._shared_named(spark, data_dir("sf0.001"))
    rows = plans._form_rows(spark, data_dir("sf0.001")).localCheckpoint()
    plan = reports.match_preview(pairs.localCheckpoint(), named, rows)._jdf.queryExecution().optimizedPlan().toString()
    assert plan.count("Join ") == 2
