"""Batch refresh jobs: build the league tables and fixtures and publish them.

``process_leagues`` builds team rows and the rated table for one game window.
``refresh_outputs`` builds everything the dashboard reads, as one published
set of five tables: fixtures, form team rows and table (6 games), season team
rows and table (50 games). The results table is scanned once: the season rows
are written first, and the form rows, a team's latest six of its latest
fifty, are derived from that much smaller written table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from matchform.functions.text import utrim
from matchform.operators import fixtures, standings, team_rows
from matchform.schema import FORM_GAMES, LEAGUE_TABLE_COLUMNS, SEASON_GAMES, TEAM_ROW_COLUMNS
from matchform.sources import feeds, publish
from matchform.sources.folders import read_result_folder
from matchform.sources.tables import read_feed_files, read_leagues, read_pages, read_results

OUTPUT_TABLES = ("fixtures", "form_results", "form_table", "season_results", "season_table")


def process_leagues(
    spark: SparkSession, base: str, games: int | None = FORM_GAMES, out_root: str | None = None
) -> DataFrame:
    """Write team rows and the rated table for window ``games``; return the table.

    Both are published together under ``<out_root>/leagues_<N>``, each
    replacing the previous version whole. The returned table is read back
    from what was written.
    """
    root = f"{publish.output_root(spark, out_root)}/leagues_{team_rows.window_tag(games)}"
    run = publish.new_run_id()
    rows = publish.write_table(
        root, run, "team_results", team_rows.team_results(read_results(spark, base), games), by_division=True)
    table = publish.write_table(root, run, "league_table", standings.league_table(rows), by_division=True)
    publish.commit(spark, root, run, ["team_results", "league_table"])
    return table


def _latest_of(rows: DataFrame, games: int, tag: str) -> DataFrame:
    """Each team's latest ``games`` of already-cut team rows (at most 50 per team)."""
    w = Window.partitionBy("Div", "Team").orderBy(*team_rows.recency_order())
    kept = rows.withColumn("_r", F.row_number().over(w)).filter(F.col("_r") <= games)
    return kept.select(*TEAM_ROW_COLUMNS, F.lit(tag).alias("Table_Games"))


def refresh_outputs(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Build and publish the five dashboard tables; return each table's row count."""
    root = f"{publish.output_root(spark, out_root)}/dashboard"
    run = publish.new_run_id()
    season_rows = team_rows.team_results(read_results(spark, base), SEASON_GAMES)
    written = publish.write_table(root, run, "season_results", season_rows, by_division=True)
    form_rows = publish.write_table(
        root, run, "form_results", _latest_of(written, FORM_GAMES, team_rows.window_tag(FORM_GAMES)), by_division=True
    )
    publish.write_table(root, run, "form_table", standings.league_table(form_rows), by_division=True)
    publish.write_table(root, run, "season_table", standings.league_table(written), by_division=True)
    publish.write_table(
        root, run, "fixtures", fixtures.extract_fixtures(read_pages(spark, base), read_leagues(spark, base))
    )
    publish.commit(spark, root, run, list(OUTPUT_TABLES))
    counts = [
        publish.read_run_table(spark, root, run, name).agg(F.count(F.lit(1)).alias("rows"))
        .select(F.lit(name).alias("table"), "rows")
        for name in OUTPUT_TABLES
    ]
    out = counts[0]
    for c in counts[1:]:
        out = out.unionByName(c)
    return out


def league_tables_from_files(spark: SparkSession, base: str, out_root: str | None = None) -> DataFrame:
    """Form and season tables of every downloaded results file in the stored table of downloads."""
    return league_tables_of_files(spark, read_feed_files(spark, base), out_root)


def league_tables_from_folder(spark: SparkSession, folder: str, out_root: str | None = None) -> DataFrame:
    """Form and season tables of every results file found below ``folder``, at any depth."""
    return league_tables_of_files(spark, read_result_folder(spark, folder), out_root)


def league_tables_of_files(spark: SparkSession, files: DataFrame, out_root: str | None = None) -> DataFrame:
    """Form and season tables of results files, each file a league's season of its own.

    Team rows and tables of both windows and the malformed lines are published
    together; returned are the tables, read back from what was written.
    """
    root = f"{publish.output_root(spark, out_root)}/files"
    run = publish.new_run_id()
    keys = ("file_path", "Div", "Team")
    # a line is a match of its own, even if another line repeats it
    matches = feeds.load_result_files(files).withColumnRenamed("line_no", "match_id")
    rows = team_rows.team_rows(matches, carry=("file_path",))
    rows = rows.filter((utrim(F.col("Div")) != "") & (F.col("Team") != ""))
    latest = team_rows.latest_rows(rows, SEASON_GAMES, keys)
    windows = F.array(F.lit(SEASON_GAMES), F.lit(FORM_GAMES))
    windows = F.filter(windows, lambda n: F.col("recency") <= n)
    tagged = latest.select("file_path", *TEAM_ROW_COLUMNS, F.explode(windows.cast("array<string>")).alias("Table_Games"))
    written = publish.write_table(root, run, "team_results", tagged)
    tables = [
        standings.rate_table(written.filter(F.col("Table_Games") == str(n)), keys)
        for n in (FORM_GAMES, SEASON_GAMES)
    ]
    both = tables[0].unionByName(tables[1]).select("file_path", *LEAGUE_TABLE_COLUMNS)
    out = publish.write_table(root, run, "league_tables", both)
    publish.write_table(root, run, "quarantined_lines", feeds.quarantined_lines(files))
    publish.commit(spark, root, run, ["team_results", "league_tables", "quarantined_lines"])
    return out


def published_standings(spark: SparkSession, div: str, table: str = "form_table", out_root: str | None = None) -> DataFrame:
    """One division's published table, best team first; only that division's folder is read."""
    root = f"{publish.output_root(spark, out_root)}/dashboard"
    return publish.read_league(spark, root, table, div).orderBy("POS")


def read_outputs(spark: SparkSession, out_root: str | None = None) -> dict[str, DataFrame]:
    """The five tables of the newest published refresh."""
    root = f"{publish.output_root(spark, out_root)}/dashboard"
    run = publish.latest_run(spark, root)
    if run is None:
        raise FileNotFoundError(f"no published refresh under {root}")
    return {name: publish.read_run_table(spark, root, run, name) for name in OUTPUT_TABLES}
