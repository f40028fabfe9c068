"""Column names and metric definitions shared by the operators.

Each statistic, rate and rank is declared once here so that the operators,
the written tables and the report helpers agree on names and order.
"""

from __future__ import annotations

# (own name, home column, away column): the home row takes the first column as
# its own value and the second as the opponent's; the away row swaps them.
STAT_PAIRS: list[tuple[str, str, str]] = [
    ("Goals", "FTHG", "FTAG"),
    ("HalfTimeGoals", "HTHG", "HTAG"),
    ("Shots", "HS", "AS"),
    ("ShotsOnTarget", "HST", "AST"),
    ("Fouls", "HF", "AF"),
    ("Corners", "HC", "AC"),
    ("YellowCards", "HY", "AY"),
    ("RedCards", "HR", "AR"),
]

STAT_COLUMNS: list[str] = [c for name, _, _ in STAT_PAIRS for c in (name, name + "Opponent")]

# Columns of a team row: one side of one match.
PERSPECTIVE_COLUMNS: list[str] = [
    "match_id", "Div", "Team", "Venue", "Date", "Time", "Opponent", *STAT_COLUMNS,
]
TEAM_ROW_COLUMNS: list[str] = [
    *PERSPECTIVE_COLUMNS, "Points", "Win", "Draw", "Loss", "GoalDifference",
]

# League-table totals: (output column, team-row column summed). P is a count.
TOTALS: list[tuple[str, str]] = [
    ("W", "Win"), ("D", "Draw"), ("L", "Loss"),
    ("F", "Goals"), ("A", "GoalsOpponent"), ("GD", "GoalDifference"), ("PTS", "Points"),
    ("SH", "Shots"), ("SHA", "ShotsOpponent"),
    ("SHT", "ShotsOnTarget"), ("SHTA", "ShotsOnTargetOpponent"),
    ("FOULS", "Fouls"), ("FOULSA", "FoulsOpponent"),
    ("C", "Corners"), ("CA", "CornersOpponent"),
    ("YC", "YellowCards"), ("YCA", "YellowCardsOpponent"),
    ("RC", "RedCards"), ("RCA", "RedCardsOpponent"),
]
TOTAL_COLUMNS: list[str] = ["P", *[name for name, _ in TOTALS]]

# Outcome percentages: (output, numerator).
PERCENTAGES: list[tuple[str, str]] = [("W_Perc", "W"), ("D_Perc", "D"), ("L_Perc", "L")]

# Per-game rates: (output, numerator), in table order.
RATES: list[tuple[str, str]] = [
    ("G_PG", "F"), ("GA_PG", "A"), ("GD_PG", "GD"), ("SH_PG", "SH"), ("SHA_PG", "SHA"),
    ("SHT_PG", "SHT"), ("SHTA_PG", "SHTA"), ("FOULS_PG", "FOULS"), ("FOULSA_PG", "FOULSA"),
    ("C_PG", "C"), ("CA_PG", "CA"), ("YC_PG", "YC"), ("YCA_PG", "YCA"),
    ("RC_PG", "RC"), ("RCA_PG", "RCA"), ("PPG", "PTS"),
]

# Metrics ranked for the rating. Shots against per game is deliberately not
# ranked, so the rating has ten components.
RANK_HIGHER_BETTER: list[str] = ["W_Perc", "G_PG", "GD_PG", "SH_PG", "SHT_PG", "C_PG"]
RANK_LOWER_BETTER: list[str] = ["L_Perc", "GA_PG", "SHTA_PG", "CA_PG"]

LEAGUE_TABLE_COLUMNS: list[str] = [
    "Div", "POS", "Team", *TOTAL_COLUMNS, "TABLE_GAMES",
    *[name for name, _ in PERCENTAGES], *[name for name, _ in RATES],
    *[m + "_Rank" for m in RANK_HIGHER_BETTER], *[m + "_Rank" for m in RANK_LOWER_BETTER],
    "Rating",
]

# Form metrics compared side by side for a fixture, in display order. RC is the
# red-card total, not a rate.
COMPARISON_METRICS: list[str] = [
    "PPG", "G_PG", "GA_PG", "GD_PG", "YC_PG", "YCA_PG", "RC",
    "SH_PG", "SHA_PG", "SHT_PG", "SHTA_PG", "C_PG", "CA_PG",
]

# Match-total predictions: (output, own rate, conceded rate).
PREDICTIONS: list[tuple[str, str, str]] = [
    ("Predicted_Goals", "G_PG", "GA_PG"),
    ("Predicted_Shots_On_Target", "SHT_PG", "SHTA_PG"),
    ("Predicted_Cards", "YC_PG", "YCA_PG"),
    ("Predicted_Corners", "C_PG", "CA_PG"),
]

FIXTURE_COLUMNS: list[str] = [
    "page_id", "pos", "League", "Match_Date", "Kick_Off", "Home_Team", "Away_Team",
]
RATED_FIXTURE_COLUMNS: list[str] = [
    *FIXTURE_COLUMNS, "Home_Rank", "Away_Rank", "Rank_Diff", "Rank_Diff_Chart",
    *[name for name, _, _ in PREDICTIONS],
]

# Form window of the dashboard and the season window, in games per team.
FORM_GAMES = 6
SEASON_GAMES = 50
# Recent results shown per team on a preview.
RECENT_RESULTS = 8
