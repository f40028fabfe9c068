"""Jobs over the small odd tables (nulls, copies, repeated keys) against SQL."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pytest

from conftest import data_dir
from matchform.plans import fixtures, names, reports, tables

CASES = {
    "match_team_rows": (tables.match_team_rows, tables.MATCH_TEAM_ROWS_SQL),
    "team_results": (tables.team_results, tables.TEAM_RESULTS_SQL),
    "last_n_games": (tables.last_n_games, tables.LAST_N_GAMES_SQL),
    "form_table": (tables.form_table, tables.FORM_TABLE_SQL),
    "season_table": (tables.season_table, tables.SEASON_TABLE_SQL),
    "full_history_table": (tables.full_history_table, tables.FULL_HISTORY_TABLE_SQL),
    "season_tables_by_season": (tables.season_tables_by_season, tables.SEASON_TABLES_BY_SEASON_SQL),
}


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 9)
    return v


@pytest.fixture(scope="module")
def duck():
    con = duckdb.connect()
    base = data_dir("odd")
    for t in ("results", "leagues", "team_aliases", "fixture_pages", "feed_files"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(base, t)}.parquet')")
    return con


@pytest.mark.parametrize("name", sorted(CASES))
def test_against_sql(spark, duck, name):
    job, sql = CASES[name]
    got = Counter(tuple(_norm(v) for v in r) for r in job(spark, data_dir("odd")).collect())
    want = Counter(tuple(_norm(v) for v in r) for r in duck.execute(sql).fetchall())
    assert got == want


def test_downstream_jobs_run(spark):
    base = data_dir("odd")
    board = reports.fixture_board(spark, base)
    assert board.count() == reports.rate_fixtures(spark, base).count()
    rec = names.reconcile_teams(spark, base).collect()
    assert sorted(r.ordinal for r in rec) == list(range(1, len(rec) + 1))
    assert fixtures.extract_fixtures(spark, base).count() >= board.count()
