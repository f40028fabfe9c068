"""Publishing sets of output tables so that readers see whole runs only.

Each run writes its tables under ``<root>/runs/<run_id>/<table>``, always into
new folders, and, last, one entry of the log ``<root>/log``: a small file named
by the next free number. Readers take the entry with the highest number, so a
failed or stopped run, which never writes its entry, leaves the previous set in
force, and all tables a reader sees come from one entry. Numbers have no gaps,
so the latest is found by halving, with a few look-ups however many runs there
were. Old runs are kept; pruning ``runs`` is left to the storage's retention
policy, the log must stay.

Tables may be stored by division, one folder each. A reader of one league then
reads one folder, and a run may replace some divisions only: its entry names,
for every division, the run that holds it.
"""

from __future__ import annotations

import json
import time
import uuid
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from matchform.sources import storage

FOLDER = "division_folder"
SCHEMA = "_schema"  # beside the folders of a table, which may be empty


class Entry(NamedTuple):
    """A published run: its id, its tables and, for tables kept by division, the run that holds each folder."""

    run: str
    tables: list[str]
    divisions: dict[str, str]


def output_root(spark: SparkSession, root: str | None = None) -> str:
    """``root``, or a folder under the session's warehouse directory."""
    if root:
        return root.rstrip("/")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/matchform"


def new_run_id() -> str:
    return time.strftime("%Y%m%dT%H%M%S", time.gmtime()) + "-" + uuid.uuid4().hex[:12]


def division_folder(div: Column) -> Column:
    """Name of a division's folder: its code, with characters encoded that do not suit a path."""
    code = F.translate(F.url_encode(div), "%*", "~,")
    code = F.when(F.length(code) > 150, F.concat(F.lit("~~"), F.sha2(div, 256))).otherwise(code)
    return F.when(div.isNull(), "~null").when(div == "", "~empty").otherwise(code)


def _path(root: str, run: str, name: str) -> str:
    return f"{root}/runs/{run}/{name}"


def write_table(root: str, run: str, name: str, df: DataFrame, by_division: bool = False) -> DataFrame:
    """Write one table of run ``run``; returns it read back from storage.

    With ``by_division`` each value of ``Div`` has its own folder. Rows are
    brought together by division first, large divisions in several tasks.
    """
    path = _path(root, run, name)
    if not by_division:
        df.write.mode("errorifexists").parquet(path)
        return df.sparkSession.read.parquet(path)
    placed = df.withColumn(FOLDER, division_folder(F.col("Div"))).hint("rebalance", FOLDER)
    placed.write.mode("errorifexists").partitionBy(FOLDER).parquet(path)
    storage.create(df.sparkSession, f"{path}/{SCHEMA}", placed.schema.json())
    return read_run_table(df.sparkSession, root, run, name)


def read_run_table(spark: SparkSession, root: str, run: str, name: str) -> DataFrame:
    path = _path(root, run, name)
    if not storage.exists(spark, f"{path}/{SCHEMA}"):
        return spark.read.parquet(path)
    schema = StructType.fromJson(json.loads(storage.read(spark, f"{path}/{SCHEMA}")))
    return spark.read.schema(schema).parquet(path).drop(FOLDER)


def read_divisions(spark: SparkSession, root: str, name: str, holders: dict[str, str]) -> DataFrame | None:
    """Rows of table ``name`` in the given folders, each from the run that holds it; None without any."""
    paths = [f"{_path(root, run, name)}/{FOLDER}={folder}" for folder, run in sorted(holders.items())]
    return spark.read.parquet(*paths) if paths else None


def read_league(spark: SparkSession, root: str, name: str, div: str) -> DataFrame:
    """One division's rows of a published table stored by division; no other folder is read."""
    entry = _required(spark, root)
    folder = spark.range(1).select(division_folder(F.lit(div))).first()[0]
    if entry.divisions:
        held = {folder: entry.divisions[folder]} if folder in entry.divisions else {}
    else:
        held = {folder: entry.run} if storage.exists(spark, f"{_path(root, entry.run, name)}/{FOLDER}={folder}") else {}
    found = read_divisions(spark, root, name, held)
    return read_published(spark, root, name).limit(0) if found is None else found


def _entry_path(root: str, number: int) -> str:
    return f"{root}/log/{number:012d}"


def _last_number(spark: SparkSession, root: str) -> int:
    """Number of the latest log entry, 0 without any."""
    above = 1
    while storage.exists(spark, _entry_path(root, above)):
        above *= 2
    below = above // 2
    while above - below > 1:
        middle = (above + below) // 2
        if storage.exists(spark, _entry_path(root, middle)):
            below = middle
        else:
            above = middle
    return below


def commit(spark: SparkSession, root: str, run: str, names: list[str], divisions: dict[str, str] | None = None) -> None:
    """Enter run ``run`` as complete: readers switch to it from now on."""
    text = json.dumps(Entry(run, list(names), divisions or {})._asdict())
    number = _last_number(spark, root) + 1
    while not storage.create(spark, _entry_path(root, number), text):
        number += 1  # another run was entered meanwhile


def publish(spark: SparkSession, root: str, tables: dict[str, DataFrame], run_id: str | None = None) -> str:
    """Write every table of one run, then its log entry; returns the run id."""
    run = run_id or new_run_id()
    for name, df in tables.items():
        write_table(root, run, name, df)
    commit(spark, root, run, list(tables))
    return run


def latest_entry(spark: SparkSession, root: str, before: str | None = None) -> Entry | None:
    """The latest published run (with an id below ``before``), or None."""
    for number in range(_last_number(spark, root), 0, -1):
        text = storage.read(spark, _entry_path(root, number))
        try:
            entry = Entry(**json.loads(text))
        except ValueError:  # its run was stopped while it wrote the entry
            continue
        if before is None or entry.run < before:
            return entry
    return None


def latest_run(spark: SparkSession, root: str, before: str | None = None) -> str | None:
    """Id of the latest published run (below ``before``), or None."""
    entry = latest_entry(spark, root, before)
    return entry.run if entry else None


def _required(spark: SparkSession, root: str) -> Entry:
    entry = latest_entry(spark, root)
    if entry is None:
        raise FileNotFoundError(f"no published run under {root}")
    return entry


def read_published(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` as of the latest published run."""
    entry = _required(spark, root)
    whole = read_divisions(spark, root, name, entry.divisions)
    return read_run_table(spark, root, entry.run, name) if whole is None else whole
