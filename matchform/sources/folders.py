"""Folders of downloaded files as tables: one row per file, read where it lies.

Any folder that Spark can list will do, local or in an object store. Files
whose names begin with ``_`` or ``.`` are left out, as Spark does everywhere, and so are empty files.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

# <page_id>-<fetch time>.html, such as 1204-20250412T063000.html
PAGE_NAME = r"^([0-9]+)-([0-9]{8}T[0-9]{6})\.html?$"
PAGE_TIME = "yyyyMMdd'T'HHmmss"


def _files(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.format("binaryFile").option("recursiveFileLookup", True).load(folder)


def _path_inside(folder: str) -> Column:
    """A file's path below ``folder``, whichever way its address is written."""
    root = re.sub(r"^[A-Za-z][A-Za-z0-9+.-]*:(//[^/]*)?", "", folder).strip("/") + "/"
    return F.substr(F.col("path"), F.instr(F.col("path"), F.lit(root)) + F.lit(len(root)))


def read_result_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Results files at any depth below ``folder``: file_path (inside the folder) and body."""
    return _files(spark, folder).select(_path_inside(folder).alias("file_path"), F.col("content").alias("body"))


def read_page_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Saved pages below ``folder``: page_id and fetched_at, told by the file's name, url (the path) and html.

    Names read ``<page_id>-<yyyymmddThhmmss>.html``, the time being that of the
    session's time zone; files of other names are not pages.
    """
    name = F.element_at(F.split("path", "/"), -1)
    time = F.try_to_timestamp(F.regexp_extract(name, PAGE_NAME, 2), F.lit(PAGE_TIME))
    return _files(spark, folder).filter(name.rlike(PAGE_NAME)).select(
        F.regexp_extract(name, PAGE_NAME, 1).cast("bigint").alias("page_id"), time.alias("fetched_at"),
        _path_inside(folder).alias("url"), F.decode("content", "UTF-8").alias("html"))
