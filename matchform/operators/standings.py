"""Team rows to rated league tables.

A league table has one row per team and division (or per team, division and
season): game count and totals, outcome percentages, per-game rates, the
league position, ten metric ranks and a composite rating, the mean rank,
where lower is better. Totals are a partial-and-final aggregation; positions
and ranks are windows over the small per-team table, partitioned by division.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.numeric import metric_window, round2, truncated_average_rank
from matchform.schema import (
    LEAGUE_TABLE_COLUMNS, PERCENTAGES, RANK_HIGHER_BETTER, RANK_LOWER_BETTER, RATES,
    TOTAL_COLUMNS, TOTALS,
)

DIVISION = ("Div",)


def team_totals(rows: DataFrame, keys: tuple[str, ...] = ("Div", "Team")) -> DataFrame:
    """Game count and the 19 sums per ``keys`` group, plus the window tag.

    Null statistics count as 0 and an all-null group sums to 0, while the game
    still counts in ``P``. Rows with a null key are dropped. The window tag is
    the same on every row of one table, so it is grouped on rather than
    aggregated, which keeps the aggregation hash-based.
    """
    valid = rows
    for k in keys:
        valid = valid.filter(F.col(k).isNotNull())
    aggs = [F.count(F.lit(1)).alias("P")]
    aggs += [F.coalesce(F.sum(src), F.lit(0)).cast("bigint").alias(name) for name, src in TOTALS]
    grouped = valid.groupBy(*keys, F.col("Table_Games").alias("TABLE_GAMES"))
    return grouped.agg(*aggs)


def percentage_columns() -> list[Column]:
    """W_Perc, D_Perc, L_Perc: ``round2((x / P) * 100)`` in that order."""
    return [round2((F.col(src) / F.col("P")) * F.lit(100.0)).alias(name) for name, src in PERCENTAGES]


def rate_columns() -> list[Column]:
    """The 16 per-game rates, each ``round2(x / P)``."""
    return [round2(F.col(src) / F.col("P")).alias(name) for name, src in RATES]


def with_rates(totals: DataFrame) -> DataFrame:
    return totals.select("*", *percentage_columns(), *rate_columns())


def position_column(partition: tuple[str, ...] = DIVISION) -> Column:
    """1-based position by PTS, GD, F, Team and P, all descending.

    Team compares by code point, so on equal points, goal difference and
    goals the name later in code-point order comes first.
    """
    w = Window.partitionBy(*partition).orderBy(
        F.col("PTS").desc(), F.col("GD").desc(), F.col("F").desc(),
        F.col("Team").desc(), F.col("P").desc(),
    )
    return F.row_number().over(w).cast("int")


def rank_columns(
    partition: tuple[str, ...] = DIVISION,
    higher_better: list[str] = RANK_HIGHER_BETTER,
    lower_better: list[str] = RANK_LOWER_BETTER,
) -> list[Column]:
    """Truncated average ranks of the rated metrics within ``partition``."""
    cols = [
        truncated_average_rank(metric_window(list(partition), m, descending=True)).alias(m + "_Rank")
        for m in higher_better
    ]
    cols += [
        truncated_average_rank(metric_window(list(partition), m, descending=False)).alias(m + "_Rank")
        for m in lower_better
    ]
    return cols


def rating_column(
    higher_better: list[str] = RANK_HIGHER_BETTER, lower_better: list[str] = RANK_LOWER_BETTER
) -> Column:
    """Mean of the metric ranks, rounded to two places; lower is better."""
    names = [m + "_Rank" for m in (*higher_better, *lower_better)]
    total = F.col(names[0])
    for n in names[1:]:
        total = total + F.col(n)
    return round2(total / F.lit(float(len(names))))


def rate_table(rows: DataFrame, keys: tuple[str, ...] = ("Div", "Team")) -> DataFrame:
    """Totals, percentages, rates, position, ranks and rating per ``keys``.

    ``keys`` ends with ``Team``; the leading keys are the ranking partition,
    so ``("Div", "Season", "Team")`` rates each season of a division apart.
    """
    partition = keys[:-1]
    rated = with_rates(team_totals(rows, keys))
    rated = rated.select("*", position_column(partition).alias("POS"), *rank_columns(partition))
    return rated.select("*", rating_column().alias("Rating"))


def league_table(rows: DataFrame) -> DataFrame:
    """The rated league table per division and team, in published column order."""
    return rate_table(rows).select(*LEAGUE_TABLE_COLUMNS)


def season_league_tables(rows: DataFrame) -> DataFrame:
    """One rated table per division and season; ``rows`` must carry ``Season``."""
    return rate_table(rows, ("Div", "Season", "Team")).select("Season", *LEAGUE_TABLE_COLUMNS)


def totals_table(rows: DataFrame) -> DataFrame:
    """Totals only, in published order."""
    return team_totals(rows).select("Div", "Team", *TOTAL_COLUMNS, "TABLE_GAMES")


def tier_table(table: DataFrame, leagues: DataFrame) -> DataFrame:
    """The league table with each team's position and rating among all teams of its tier.

    Positions and ratings within the division stay as they are. Divisions not
    listed in ``leagues`` are dropped.
    """
    known = leagues.select("Div", "League", "Country", "Tier").distinct()
    # kept apart, so that the ranks within the tier can have the usual names
    rows = table.join(known, "Div").select(F.struct(*table.columns, "League", "Country", "Tier").alias("row"))
    rows = rows.select("row", *[F.col(f"row.{c}") for c in table.columns if not c.endswith("_Rank")], "row.Tier")
    order = Window.partitionBy("Tier").orderBy(
        *[F.col(c).desc() for c in ("PTS", "GD", "F", "Team", "P")], F.col("Div").asc())
    ranked = rows.select("row", F.row_number().over(order).cast("int").alias("Tier_POS"), *rank_columns(("Tier",)))
    return ranked.select("row", "Tier_POS", rating_column().alias("Tier_Rating")).select("row.*", "Tier_POS", "Tier_Rating")
