"""Shared Spark session and builders of small invented inputs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest
from pyspark.sql import SparkSession

RESULTS_SCHEMA = (
    "match_id bigint, Div string, Season string, Date string, Time string, HomeTeam string, "
    "AwayTeam string, FTHG int, FTAG int, FTR string, HTHG int, HTAG int, HTR string, "
    "Referee string, HS int, `AS` int, HST int, AST int, HF int, AF int, HC int, AC int, "
    "HY int, AY int, HR int, AR int, loaded_at timestamp"
)
_CSV_COLUMNS = [
    "Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR",
    "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
]
_INTS = {"FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR"}


def data_dir(name: str) -> str:
    """Folder of the shared test tables (sf0.001, sf0.01, sf0.1, odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


@pytest.fixture(scope="session")
def scratch() -> str:
    return tempfile.mkdtemp(prefix="run-", dir="/tmp")


@pytest.fixture(scope="session")
def spark(scratch):
    builder = (
        SparkSession.builder.master("local[4]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.warehouse.dir", scratch + "/warehouse")
        .config("spark.checkpoint.dir", scratch + "/checkpoints")
    )
    session = builder.getOrCreate()
    session.sparkContext.setLogLevel("ERROR")
    return session


def results_from_csv(spark, text: str, season: str = "2425", first_id: int = 1):
    """A results table from CSV lines in the feed's usual 23-column layout."""
    rows = []
    for i, line in enumerate(l for l in text.strip().splitlines() if l.strip()):
        values = dict(zip(_CSV_COLUMNS, line.split(",")))
        rec = {k: (int(v) if k in _INTS and v != "" else (None if v == "" else v)) for k, v in values.items()}
        rows.append((
            first_id + i, rec["Div"], season, rec["Date"], rec["Time"], rec["HomeTeam"], rec["AwayTeam"],
            rec["FTHG"], rec["FTAG"], rec["FTR"], rec["HTHG"], rec["HTAG"], rec["HTR"], None,
            rec["HS"], rec["AS"], rec["HST"], rec["AST"], rec["HF"], rec["AF"], rec["HC"], rec["AC"],
            rec["HY"], rec["AY"], rec["HR"], rec["AR"], dt.datetime(2024, 9, 1),
        ))
    return spark.createDataFrame(rows, RESULTS_SCHEMA)
