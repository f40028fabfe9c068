"""Page rows to dated fixtures of known leagues.

Fixture rows are table rows with at least two cells whose first cell reads
``Home v Away`` and whose second is the kick-off. The carried-down league
header decides whether a fixture is kept, and the carried-down date header,
read as day and month, is dated by the season year rule against the page's
fetch date.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.dates import date_from_parts
from matchform.functions.text import utrim
from matchform.sources.pages import explode_page_rows

# Weekday spellings removed from date headers, tried in this order at each
# position: longer forms come before their prefixes.
WEEKDAY_SPELLINGS = ["Mon", "Tues", "Tue", "Weds", "Wed", "Thurs", "Thur", "Thu", "Fri", "Sat", "Sun"]
_WEEKDAYS = "|".join(WEEKDAY_SPELLINGS)
_SEPARATOR = " v "


def classify_headers(rows: DataFrame) -> DataFrame:
    """Header rows with ``kind`` ('date' or 'league') and trimmed ``value``."""
    return rows.filter("is_header").select("page_id", "pos", "kind", "value")


def section_headers(rows: DataFrame) -> DataFrame:
    """Non-header rows with the latest league and date header above them."""
    return rows.filter(~F.col("is_header")).select("page_id", "pos", "League", "Date_Text")


def is_fixture_row(cells: Column) -> Column:
    """Two or more cells, and a non-empty home part before ``' v '`` in the first."""
    first = F.get(cells, 0)
    return (F.size(cells) >= 2) & (F.instr(first, _SEPARATOR) > 1)


def fixture_rows(rows: DataFrame) -> DataFrame:
    """Non-header rows that look like fixtures."""
    return rows.filter(~F.col("is_header") & is_fixture_row(F.col("cells")))


def team_parts(cells: Column) -> list[Column]:
    """Home and away names (trimmed) and the untrimmed kick-off text."""
    parts = F.split(F.get(cells, 0), _SEPARATOR)
    return [
        utrim(F.get(parts, 0)).alias("Home_Team"),
        utrim(F.get(parts, 1)).alias("Away_Team"),
        F.get(cells, 1).alias("Kick_Off"),
    ]


def split_teams(rows: DataFrame) -> DataFrame:
    return fixture_rows(rows).select("page_id", "pos", *team_parts(F.col("cells")))


def known_league_rows(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """Fixture rows whose carried league is a known league, matched exactly.

    A semi join: Spark broadcasts the league list only when its measured size
    is under the broadcast threshold and sort-merges otherwise.
    """
    names = leagues.select(F.col("League").alias("_league"))
    fx = fixture_rows(rows)
    return fx.join(names, fx["League"] == names["_league"], "left_semi")


def strip_weekday(text: Column) -> Column:
    """Remove every weekday spelling (case-sensitive), then trim."""
    return utrim(F.regexp_replace(text, _WEEKDAYS, ""))


def day_of(stripped: Column) -> Column:
    """First run of one or two ASCII digits, as an integer."""
    return F.regexp_extract(stripped, r"([0-9]{1,2})", 1).try_cast("int")


def month_of(stripped: Column) -> Column:
    """The one or two digits ending the text, as an integer."""
    return F.regexp_extract(stripped, r"([0-9]{1,2})$", 1).try_cast("int")


def season_year(month: Column, as_of: Column) -> Column:
    """Year of ``as_of`` for months before August, the year before otherwise."""
    y = F.year(as_of)
    return F.when(month < 8, y).otherwise(y - 1)


def nearest_date(day: Column, month: Column, as_of: Column) -> Column:
    """The existing date with this day and month closest to ``as_of``.

    Candidates are the previous, same and next year; ties go to the later
    date. Unlike the season rule this dates a page fetched in September for
    next week's games in the right year.
    """
    y = F.year(as_of)
    cands = [date_from_parts(y + k, month, day) for k in (-1, 0, 1)]
    dist = [F.abs(F.datediff(c, as_of)) for c in cands]
    best = None
    for c, d in zip(cands, dist):
        better = c.isNotNull() & (
            F.lit(True) if best is None else (best[0].isNull() | (d <= best[1]))
        )
        best = (c, d) if best is None else (
            F.when(better, c).otherwise(best[0]), F.when(better, d).otherwise(best[1])
        )
    return best[0]


def fixture_date(date_text: Column, fetched_at: Column, year_rule: str = "season") -> Column:
    """Full date of a header text; null when the date cannot exist.

    ``year_rule="season"`` (the default) takes the fetch year for months
    before August and the year before otherwise; ``"nearest"`` takes the
    year that puts the date closest to the fetch date.
    """
    stripped = strip_weekday(date_text)
    day, month = day_of(stripped), month_of(stripped)
    as_of = F.to_date(fetched_at)
    if year_rule == "nearest":
        return nearest_date(day, month, as_of)
    if year_rule != "season":
        raise ValueError(f"unknown year rule {year_rule!r}; use 'season' or 'nearest'")
    return date_from_parts(season_year(month, as_of), month, day)


def dated_fixtures(rows: DataFrame, leagues: DataFrame, year_rule: str = "season") -> DataFrame:
    """Kept fixture rows with teams, kick-off and inferred date, plus fetch time."""
    kept = known_league_rows(rows, leagues)
    return kept.select(
        "page_id", "pos", "League",
        fixture_date(F.col("Date_Text"), F.col("fetched_at"), year_rule).alias("Match_Date"),
        *team_parts(F.col("cells")), "Date_Text", "fetched_at",
    )


def extract_fixtures(pages: DataFrame, leagues: DataFrame, year_rule: str = "season") -> DataFrame:
    """Dated upcoming fixtures of known leagues from every stored page.

    Fixtures are not de-duplicated: a refetched page gives its own rows. A row
    whose date cannot be formed is kept with a null date.
    """
    return dated_fixtures(explode_page_rows(pages), leagues, year_rule).select(
        "page_id", "pos", "League", "Match_Date", "Kick_Off", "Home_Team", "Away_Team"
    )


def weekday_stripped(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """Distinct date header texts of kept fixtures and their stripped form."""
    texts = known_league_rows(rows, leagues).select("Date_Text").distinct()
    return texts.select("Date_Text", strip_weekday(F.col("Date_Text")).alias("Stripped"))


def day_month(rows: DataFrame, leagues: DataFrame) -> DataFrame:
    """Distinct stripped date texts with their day and month numbers."""
    stripped = weekday_stripped(rows, leagues).select("Stripped").distinct()
    s = F.col("Stripped")
    return stripped.select("Stripped", day_of(s).alias("Day"), month_of(s).alias("Month"))
