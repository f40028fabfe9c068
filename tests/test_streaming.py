"""The streamed form table equals the batch one, across a restart."""

from __future__ import annotations

import os
import time

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from conftest import data_dir
from matchform.operators import standings, team_rows
from matchform.streaming import incremental


def test_stream_equals_batch_with_restart(spark, scratch):
    results = spark.read.parquet(os.path.join(data_dir("odd"), "results.parquet"))
    source = scratch + "/arriving"
    # Results arrive as files in load order; copies and late rows come as they are.
    ordered = results.withColumn("_part", F.ntile(4).over(Window.orderBy("loaded_at", "match_id")))
    root, ckpt = scratch + "/stream_out", scratch + "/stream_ckpt"
    for part in (1, 2):
        ordered.filter(F.col("_part") == part).drop("_part").write.mode("append").parquet(source)
    stream = spark.readStream.schema(results.schema).option("maxFilesPerTrigger", 1).parquet(source)
    incremental.start(spark, stream, root, ckpt, available_now=True).awaitTermination()
    for part in (3, 4):
        ordered.filter(F.col("_part") == part).drop("_part").write.mode("append").parquet(source)
    stream = spark.readStream.schema(results.schema).option("maxFilesPerTrigger", 1).parquet(source)
    incremental.start(spark, stream, root, ckpt, available_now=True).awaitTermination()
    streamed = incremental.current_table(spark, root)
    batch = standings.league_table(team_rows.team_results(results, 6))
    assert streamed.count() == batch.count()
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_late_file_with_an_old_timestamp_is_read(spark, scratch):
    results = spark.read.parquet(os.path.join(data_dir("odd"), "results.parquet")).filter("match_id is not null")
    source = scratch + "/late"
    results.filter("match_id % 2 = 0").coalesce(1).write.parquet(source)
    incremental.refresh_from_files(spark, source)
    known = set(os.listdir(source))
    results.filter("match_id % 2 = 1").coalesce(1).write.mode("append").parquet(source)
    month_ago = time.time() - 30 * 86400
    for name in set(os.listdir(source)) - known:
        os.utime(os.path.join(source, name), (month_ago, month_ago))
    streamed = incremental.refresh_from_files(spark, source)
    batch = standings.league_table(team_rows.team_results(results, 6))
    assert streamed.exceptAll(batch).count() == 0 and batch.exceptAll(streamed).count() == 0


def test_missing_state_stops_a_later_batch(spark, scratch):
    results = spark.read.parquet(os.path.join(data_dir("odd"), "results.parquet"))
    with pytest.raises(RuntimeError, match="no published state"):
        incremental.merge_batch(spark, scratch + "/no_state", results, 3)
