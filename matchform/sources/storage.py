"""Small files beside the tables, on whatever storage the session's paths name."""

from __future__ import annotations

from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession


def _locate(spark: SparkSession, path: str) -> tuple[Any, Any]:
    target = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return target.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), target


def exists(spark: SparkSession, path: str) -> bool:
    files, target = _locate(spark, path)
    return files.exists(target)


def create(spark: SparkSession, path: str, text: str) -> bool:
    """Write ``text`` to the new file ``path``; False, and nothing written, if there is one already."""
    files, target = _locate(spark, path)
    try:
        out = files.create(target, False)
    except Py4JJavaError as err:
        if err.java_exception.getClass().getSimpleName() == "FileAlreadyExistsException":
            return False
        raise
    try:
        out.write(bytearray(text.encode()))
    finally:
        out.close()
    return True


def read(spark: SparkSession, path: str) -> str:
    files, target = _locate(spark, path)
    content = files.open(target)
    try:
        return bytes(content.readAllBytes()).decode()
    finally:
        content.close()
