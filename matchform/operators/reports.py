"""Dashboard views over the league tables and fixtures, for every fixture at once.

A *named table* is the form table with each division's display league name.
Fixtures whose two teams resolve to canonical names and appear in their
league's named table become *rated fixtures*: both teams' ratings, the gap
between them, and four match-total predictions from the teams' form rates.
Previews (standings, recent results, a side-by-side comparison and tips) are
built for all rated fixtures with joins rather than one request per fixture.

The rated-fixture formulas are this library's own definitions: the gap is
``round2(|home rating - away rating|)``, its chart width that gap as a share
of the largest possible gap in the division, and each prediction the mean of
the two teams' for-plus-against rates.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.numeric import round1_exact, round2
from matchform.operators.ordering import with_ordinal
from matchform.schema import (
    COMPARISON_METRICS, LEAGUE_TABLE_COLUMNS, PREDICTIONS, RATED_FIXTURE_COLUMNS, RECENT_RESULTS,
)

NAMED_TABLE_COLUMNS = [*LEAGUE_TABLE_COLUMNS, "League"]
# what comparisons and predictions read of a team's table row
_METRICS = sorted({*COMPARISON_METRICS, *[rate for _, own, against in PREDICTIONS for rate in (own, against)]})
SORT_CHOICES = ("Match_Date", "Rank_Diff", "Home_Rank", "Away_Rank")


def named_table(table: DataFrame, leagues: DataFrame) -> DataFrame:
    """The league table with ``League`` added; divisions not listed are dropped."""
    return table.join(leagues.select("Div", "League"), "Div").select(*NAMED_TABLE_COLUMNS)


def team_stats(named: DataFrame, team: str) -> DataFrame:
    """One team's rows, one per division; ``team`` is compared as a value."""
    return named.filter(F.col("Team") == F.lit(team))


def form_length(named: DataFrame) -> DataFrame:
    """Games played by each league's top team: the form table's caption."""
    return named.filter(F.col("POS") == 1).select("League", "Div", "P")


def standings(named: DataFrame, league: str) -> DataFrame:
    """One league's table, best first, numbered by PTS, GD, F and then POS."""
    rows = named.filter(F.col("League") == F.lit(league))
    w = Window.partitionBy("League").orderBy(
        F.col("PTS").desc(), F.col("GD").desc(), F.col("F").desc(), F.col("POS").asc()
    )
    return rows.withColumn("ordinal", F.row_number().over(w).cast("int"))


def recent_order() -> list[Column]:
    return [F.col("Date").desc_nulls_last(), F.col("Venue").desc(), F.col("match_id").asc()]


def recent_rows(team_rows: DataFrame, limit: int = RECENT_RESULTS) -> DataFrame:
    """Each team's latest ``limit`` rows over all its divisions, with ``ordinal``."""
    w = Window.partitionBy("Team").orderBy(*recent_order())
    ranked = team_rows.withColumn("ordinal", F.row_number().over(w).cast("int"))
    return ranked.filter(F.col("ordinal") <= limit)


def recent_results(team_rows: DataFrame, team: str, limit: int = RECENT_RESULTS) -> DataFrame:
    """One team's latest rows, newest first, at most ``limit``."""
    return recent_rows(team_rows.filter(F.col("Team") == F.lit(team)), limit)


def scoreline_columns() -> list[Column]:
    """Home name, home goals, away goals and away name of a team row's match."""
    home = F.col("Venue") == "Home"
    return [
        F.when(home, F.col("Team")).otherwise(F.col("Opponent")).alias("HomeName"),
        F.when(home, F.col("Goals")).otherwise(F.col("GoalsOpponent")).alias("HomeGoals"),
        F.when(home, F.col("GoalsOpponent")).otherwise(F.col("Goals")).alias("AwayGoals"),
        F.when(home, F.col("Opponent")).otherwise(F.col("Team")).alias("AwayName"),
    ]


def badge_column() -> Column:
    """'W', 'D' or 'L' from the goals, not the recorded result; null if unknown."""
    g, o = F.col("Goals"), F.col("GoalsOpponent")
    return F.when(g > o, "W").when(g == o, "D").when(g < o, "L").alias("Badge")


def total_columns() -> list[Column]:
    """Both sides' combined shots, shots on target, corners and yellow cards."""
    return [
        (F.col("Shots") + F.col("ShotsOpponent")).alias("Total_Shots"),
        (F.col("ShotsOnTarget") + F.col("ShotsOnTargetOpponent")).alias("Total_Shots_On_Target"),
        (F.col("Corners") + F.col("CornersOpponent")).alias("Total_Corners"),
        (F.col("YellowCards") + F.col("YellowCardsOpponent")).alias("Total_Yellow_Cards"),
    ]


def scoreline(team_rows: DataFrame) -> DataFrame:
    return team_rows.select("match_id", "Venue", "Team", *scoreline_columns())


def result_badge(team_rows: DataFrame) -> DataFrame:
    return team_rows.select("match_id", "Venue", "Team", badge_column())


def match_totals(team_rows: DataFrame) -> DataFrame:
    return team_rows.select("match_id", "Venue", "Team", *total_columns())


def report_rounding(named: DataFrame) -> DataFrame:
    """Every double column to one decimal place (nearest, exact halves to even)."""
    doubles = {f.name for f in named.schema.fields if f.dataType.typeName() == "double"}
    return named.select(
        *[round1_exact(F.col(c)).alias(c) if c in doubles else F.col(c) for c in named.columns]
    )


def _side(named: DataFrame, prefix: str, alias: str) -> DataFrame:
    """What fixtures need of the named table, renamed for one side, with division size."""
    sized = named.withColumn("n_teams", F.count(F.lit(1)).over(Window.partitionBy("Div")))
    return sized.select(
        F.col("League").alias("League"),
        F.col("Team").alias(prefix + "_Canonical"),
        F.struct("Rating", "n_teams", *_METRICS).alias(alias),
    )


def fixture_pairs(resolved: DataFrame, named: DataFrame) -> DataFrame:
    """Resolved fixtures with both teams' size of division, rating and metrics as structs ``h``, ``a``.

    Fixtures lacking either team in their league's table are dropped. The
    table has one row per team, so Spark broadcasts it when its measured size
    allows and sort-merges on (League, team) otherwise.
    """
    both = resolved.filter(F.col("Home_Canonical").isNotNull() & F.col("Away_Canonical").isNotNull())
    return both.join(_side(named, "Home", "h"), ["League", "Home_Canonical"]).join(
        _side(named, "Away", "a"), ["League", "Away_Canonical"]
    )


def prediction_columns() -> list[Column]:
    """The match-total predictions from both teams' rates in the structs ``h`` and ``a``."""
    h, a = F.col("h"), F.col("a")
    return [
        (((h[own] + h[against]) + (a[own] + a[against])) / F.lit(2.0)).alias(name)
        for name, own, against in PREDICTIONS
    ]


def rated_columns() -> list[Column]:
    """Rated-fixture columns from a row of ``fixture_pairs``."""
    h, a = F.col("h"), F.col("a")
    diff = round2(F.abs(h["Rating"] - a["Rating"]))
    n = h["n_teams"]
    chart = F.when(n == 1, F.lit(0.0)).otherwise(round2(diff / (n - 1) * F.lit(100.0)))
    return [
        "page_id", "pos", "League", "Match_Date", "Kick_Off",
        F.col("Home_Canonical").alias("Home_Team"), F.col("Away_Canonical").alias("Away_Team"),
        h["Rating"].alias("Home_Rank"), a["Rating"].alias("Away_Rank"),
        diff.alias("Rank_Diff"), chart.alias("Rank_Diff_Chart"), *prediction_columns(),
    ]


def rate_fixtures(resolved: DataFrame, named: DataFrame) -> DataFrame:
    return fixture_pairs(resolved, named).select(*rated_columns())


def favoured_column() -> Column:
    """The side with the lower (better) rating; null when equal."""
    h, a = F.col("Home_Rank"), F.col("Away_Rank")
    return F.when(h < a, "Home").when(h > a, "Away").alias("Favoured")


def favoured_side(rated: DataFrame) -> DataFrame:
    return rated.select("page_id", "pos", favoured_column())


def filter_fixtures(rated: DataFrame, league: str | None = None, date: str | None = None) -> DataFrame:
    """Rated fixtures of one league and/or date; absent or ``'All'`` disables one.

    Both values are compared as values, never spliced into SQL text.
    """
    out = rated
    if league is not None and league != "All":
        out = out.filter(F.col("League") == F.lit(league))
    if date is not None and date != "All":
        out = out.filter(F.col("Match_Date") == F.lit(date).try_cast("date"))
    return out


def sort_order(sortby: str | None) -> list[Column]:
    """Board order for a sort choice; unknown choices are rejected."""
    key = sortby or "Match_Date"
    if key not in SORT_CHOICES:
        raise ValueError(f"cannot sort fixtures by {sortby!r}; choose one of {', '.join(SORT_CHOICES)}")
    if key == "Match_Date":
        head = [F.col("Match_Date").asc_nulls_first(), F.col("Kick_Off").asc_nulls_first()]
    elif key == "Rank_Diff":
        head = [F.col("Rank_Diff").desc_nulls_last()]
    else:
        head = [F.col(key).asc_nulls_first()]
    return [*head, F.col("page_id").asc(), F.col("pos").asc()]


def sort_fixtures(rated: DataFrame, sortby: str | None = "Match_Date") -> DataFrame:
    """Rated fixtures numbered 1..n in the chosen order."""
    return with_ordinal(rated, sort_order(sortby))


def fixture_board(rated: DataFrame, sortby: str | None = "Match_Date") -> DataFrame:
    """Every rated fixture with its favoured side, numbered in the chosen order."""
    board = rated.select(*RATED_FIXTURE_COLUMNS, favoured_column())
    return with_ordinal(board, sort_order(sortby))


def board_report(board: DataFrame) -> DataFrame:
    """The board as readers see it: one-decimal ratings, whole-number forecasts and a bar on the favoured side.

    The favoured side follows from the ratings before rounding.
    """
    def bar(side: str) -> Column:
        return F.when(F.col("Favoured") == side, F.col("Rank_Diff_Chart")).alias(side + "_Bar")

    forecasts = [c for c in board.columns if c.startswith("Predicted_")]
    return board.select(
        "page_id", "pos", "League", "Match_Date", "Kick_Off", "Home_Team", "Away_Team",
        *(round1_exact(F.col(c)).alias(c) for c in ("Home_Rank", "Away_Rank")),
        *(F.col(c).cast("int").alias(c) for c in forecasts), bar("Home"), bar("Away"), "ordinal",
    )


def comparison_array() -> Column:
    """Thirteen form metrics of the teams in the structs ``h`` and ``a``, in display order."""
    return F.array(*[
        F.struct(
            F.lit(m).alias("metric"), F.lit(i).alias("metric_no"),
            F.col("h")[m].cast("double").alias("Home_Value"),
            F.col("a")[m].cast("double").alias("Away_Value"),
        )
        for i, m in enumerate(COMPARISON_METRICS, start=1)
    ])


def compare_teams(pairs: DataFrame) -> DataFrame:
    """Thirteen form metrics of both teams, one row per fixture and metric."""
    return pairs.select("page_id", "pos", F.inline(comparison_array()))


def tip_columns() -> list[Column]:
    """Whole-number forecasts: the predictions truncated toward zero."""
    return [F.col(f"Predicted_{t}").cast("int").alias(f"Tip_{t}") for t in ("Shots_On_Target", "Cards", "Corners")]


def match_tips(rated: DataFrame) -> DataFrame:
    return rated.select("page_id", "pos", *tip_columns())


def _flagged(rated: DataFrame, named: DataFrame) -> DataFrame:
    """Fixture-by-standings rows; the table position is ``team_pos`` here because
    Spark resolves names case-insensitively and the page position is ``pos``."""
    table = named.select("League", "Team", F.col("POS").alias("team_pos"), "PTS", "Rating")
    joined = rated.select("page_id", "pos", "League", "Home_Team", "Away_Team").join(table, "League")
    selected = (F.col("Team") == F.col("Home_Team")) | (F.col("Team") == F.col("Away_Team"))
    return joined.select("page_id", "pos", "Team", "team_pos", "PTS", "Rating", selected.alias("Selected"))


def flag_selected_teams(rated: DataFrame, named: DataFrame) -> DataFrame:
    """Each fixture's league standings with its two teams flagged.

    pos is the fixture's row on its page, Table_POS the team's league position;
    writers refuse names that differ only in case.
    """
    flagged = _flagged(rated, named)
    return flagged.select(
        "page_id", "pos", "Team", F.col("team_pos").alias("Table_POS"), "PTS", "Rating", "Selected"
    )


def preview_recent_results(rated: DataFrame, team_rows: DataFrame) -> DataFrame:
    """Both teams' recent results per fixture, as scorelines, badges and totals."""
    sides = rated.select(
        "page_id", "pos",
        F.inline(F.array(
            F.struct(F.lit("Home").alias("side"), F.col("Home_Team").alias("Team")),
            F.struct(F.lit("Away").alias("side"), F.col("Away_Team").alias("Team")),
        )),
    )
    recent = recent_rows(team_rows).select(
        "Team", "ordinal", "match_id", "Date", *scoreline_columns(), badge_column(), *total_columns()
    )
    return sides.join(recent, "Team").drop("Team")


def _recent_arrays(team_rows: DataFrame, *first: str) -> DataFrame:
    """Each team's recent results, newest first, as one array of structs that begin with ``first``."""
    recent = recent_rows(team_rows).select(
        "Team", "ordinal",
        F.struct(*first, "match_id", "Date", *scoreline_columns(), badge_column(), *total_columns()).alias("row"),
    )
    ordered = F.array_sort(F.collect_list(F.struct("ordinal", "row")))
    return recent.groupBy("Team").agg(F.transform(ordered, lambda x: x["row"]).alias("recent"))


def match_preview(pairs: DataFrame, named: DataFrame, team_rows: DataFrame) -> DataFrame:
    """One row per rated fixture holding every panel of its preview.

    Standings of its league with both teams flagged, both teams' recent
    results, the thirteen-metric comparison and the tips, as arrays ordered
    for display. The standings and the results of all teams in them are gathered
    once per league, and the fixtures are joined to them while they are still
    narrow: no array travels with a fixture. Each array is bounded by a league's
    size, the recent-results limit or the metric count.
    """
    rows = F.struct(F.col("POS").alias("team_pos"), "Team", "PTS", "Rating")
    recent = F.collect_list(F.when(F.col("recent").isNotNull(), F.struct("Team", "recent")))
    leagues = named.join(_recent_arrays(team_rows, "ordinal"), "Team", "left").groupBy("League").agg(
        F.array_sort(F.collect_list(rows)).alias("table"), F.map_from_entries(F.array_distinct(recent)).alias("results"))
    fixtures = pairs.select(*rated_columns(), "h", "a")
    standings = F.transform("table", lambda row: row.withField(
        "Selected", (row["Team"] == F.col("Home_Team")) | (row["Team"] == F.col("Away_Team"))))
    return (
        fixtures.join(leagues, "League")
        .select("page_id", "pos", "League", "Match_Date", "Kick_Off", "Home_Team", "Away_Team", *tip_columns(),
                standings.alias("standings"), F.col("results")[F.col("Home_Team")].alias("home_recent"),
                F.col("results")[F.col("Away_Team")].alias("away_recent"), comparison_array().alias("comparison"))
    )


_PANEL = ["Team", "P", "W", "D", "L", "F", "A", "GD", "PTS", "Rating", "SH_PG", "SHT_PG", "C_PG", "YC_PG"]


def _panel(table: DataFrame, home: str, away: str, name: str) -> DataFrame:
    """Each division's standings as one array, best first, with the two teams marked."""
    order = [(-F.col(c)).alias(f"_{c}") for c in ("PTS", "GD", "F")]
    row = F.struct(*_PANEL, F.coalesce(F.col("Team").isin(home, away), F.lit(False)).alias("Selected"))
    ordered = F.array_sort(F.collect_list(F.struct(*order, "POS", row.alias("row"))))
    sides = [F.max(F.when(F.col("Team") == F.lit(team), F.struct("Team", *_METRICS))).alias(side)
             for side, team in (("h", home), ("a", away))]
    return table.groupBy("Div").agg(F.transform(ordered, lambda x: x["row"]).alias(name), *sides)


def fixture_preview(form: DataFrame, season: DataFrame, team_rows: DataFrame, home: str, away: str) -> DataFrame:
    """The preview of one pairing, per division whose form table holds both teams.

    ``form`` and ``season`` are the league tables of the divisions to look in,
    ``team_rows`` the form rows of all divisions. The pairing need not be an
    upcoming fixture.
    """
    recent = _recent_arrays(team_rows.filter(F.col("Team").isin(home, away)))
    found = _panel(form, home, away, "Form").filter("h is not null and a is not null")
    found = found.join(_panel(season, home, away, "Season").select("Div", "Season"), "Div")
    found = found.select("*", F.col("h.Team").alias("home"), F.col("a.Team").alias("away"), *prediction_columns())
    found = found.join(recent.toDF("home", "Home_Results"), "home").join(recent.toDF("away", "Away_Results"), "away")
    comparison = F.transform(comparison_array(), lambda x: x.dropFields("metric_no"))
    return found.select("Div", F.col("Form")[0]["P"].alias("Form_Games"), "Form", "Season", "Home_Results",
                        "Away_Results", comparison.alias("Comparison"), *tip_columns())
