"""Cutting lineage at shared intermediate results.

A job that uses one derived table several times (the form table for both
sides of every fixture, say) would otherwise recompute it from the raw
tables each time. The functions here write it once to the session's
checkpoint folder, on storage every executor shares, and continue from
there, so a lost executor re-reads the written data instead of recomputing
the whole lineage.
"""

from __future__ import annotations

import re
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def checkpoint_folder(spark: SparkSession) -> str:
    """The session's checkpoint folder.

    Only a local session may leave ``spark.checkpoint.dir`` unset; it then
    uses a folder under the warehouse. On a cluster that default could be a
    disk of one machine, so the setting is required there.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    folder = spark.conf.get("spark.checkpoint.dir", None)
    if not folder:
        folder = default_folder(spark, "spark.checkpoint.dir", "_checkpoints")
    sc.setCheckpointDir(folder)
    return folder


def default_folder(spark: SparkSession, setting: str, name: str) -> str:
    """Folder ``name`` under the warehouse for local sessions; an error elsewhere."""
    if not re.fullmatch(r"local(\[.*\])?", spark.sparkContext.master):
        raise ValueError(f"set {setting} to a folder that the driver and all executors share")
    return spark.conf.get("spark.sql.warehouse.dir").rstrip("/") + "/" + name


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once to the checkpoint folder and read back from there."""
    checkpoint_folder(df.sparkSession)
    return df.checkpoint(eager=True)


def write_shared(df: DataFrame, compression: str = "zstd") -> DataFrame:
    """``df`` as a Parquet table in a new folder below the checkpoint folder.

    Columnar and compressed, so it suits large intermediates of which later
    steps read some columns only.
    """
    path = f"{checkpoint_folder(df.sparkSession)}/tables/{uuid.uuid4().hex}"
    df.write.option("compression", compression).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def broadcast_if_small(df: DataFrame, rows: int = 500_000) -> DataFrame:
    """``df`` marked for broadcasting if it has at most ``rows`` rows; meant for written tables of a few numbers a row.

    Larger tables are left to an ordinary join.
    """
    return F.broadcast(df) if df.count() <= rows else df
