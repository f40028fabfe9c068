"""Keep the form table current while results arrive as a stream.

The form table depends only on each team's latest six distinct team rows, so
that set is the whole state: a bounded table of at most six rows per team and
division. Each micro-batch turns its result rows into team rows, merges them
with the state of their divisions and keeps the latest six per team again.
State and table are stored by division, and divisions without a new row are
neither read nor written. A late row
for an old match simply fails to enter the latest six; a repeated row merges
with its copy; no row is dropped for lateness, so after every row has arrived
the table equals the batch form table over the whole results table.

Each batch writes the new state of its divisions and the rated tables they
imply as one published run named after the batch id, from the state of the
previous committed batch. Spark re-runs an unfinished batch with the same id after a
restart, which builds the same tables again from the same inputs in a fresh
run folder, so a restart neither loses nor double-counts rows.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from matchform.operators import standings, team_rows
from matchform.schema import FORM_GAMES, TEAM_ROW_COLUMNS
from matchform.sources import publish
from matchform.sources.checkpoints import default_folder

STATE = "latest_rows"
TABLE = "form_table"


def _batch_prefix(batch_id: int) -> str:
    return f"batch-{batch_id:012d}"


def merge_batch(spark: SparkSession, root: str, batch: DataFrame, batch_id: int, games: int = FORM_GAMES) -> None:
    """Fold one micro-batch of result rows into the state and publish the table.

    Each attempt of a batch writes a new run folder; a replayed batch starts
    again from the state of the latest committed earlier batch, so any
    committed attempt of one batch holds the same tables.
    """
    prefix = _batch_prefix(batch_id)
    run = f"{prefix}-{uuid.uuid4().hex[:12]}"
    rows = team_rows.team_rows(batch).select(*TEAM_ROW_COLUMNS)
    previous = publish.latest_entry(spark, root, before=prefix)
    if previous is None and batch_id > 0:
        raise RuntimeError(f"no published state of the batches before {batch_id} under {root}")
    held = previous.divisions if previous else {}
    touched = _folders(batch)
    state = publish.read_divisions(spark, root, STATE, {d: held[d] for d in touched if d in held})
    if state is not None:
        rows = rows.unionByName(state)
    latest = team_rows.latest_rows(rows, games).select(*TEAM_ROW_COLUMNS)
    written = publish.write_table(root, run, STATE, latest, by_division=True)
    tagged = written.withColumn("Table_Games", F.lit(team_rows.window_tag(games)))
    publish.write_table(root, run, TABLE, standings.league_table(tagged), by_division=True)
    publish.commit(spark, root, run, [STATE, TABLE], {**held, **dict.fromkeys(touched, run)})


def _folders(batch: DataFrame) -> list[str]:
    """The folders of the divisions that have rows in ``batch``: one short name a division."""
    found = batch.select("Div").distinct().select(publish.division_folder(F.col("Div")))
    return [folder for (folder,) in found.collect()]


def start(
    spark: SparkSession, stream: DataFrame, root: str, checkpoint: str, games: int = FORM_GAMES,
    available_now: bool = False, processing_time: str | None = None,
) -> StreamingQuery:
    """Start maintaining the form table from a stream of result rows.

    ``root`` receives the published runs, ``checkpoint`` the stream's progress;
    both must be on storage every executor and the driver share.
    """
    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(
        lambda df, batch_id: merge_batch(spark, root, df, batch_id, games)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def current_table(spark: SparkSession, root: str) -> DataFrame:
    """The form table published by the latest completed batch."""
    return publish.read_published(spark, root, TABLE)


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, else one under its warehouse."""
    configured = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if configured:
        return configured.rstrip("/")
    return default_folder(spark, "spark.checkpoint.dir", "_checkpoints")


def refresh_from_files(spark: SparkSession, source: str, games: int = FORM_GAMES) -> DataFrame:
    """Process every result file now in ``source`` and return the current table.

    Progress is kept per source folder, so a later call picks up only files
    that arrived since, and a call after a stop resumes where it stopped.
    """
    key = hashlib.sha1(source.encode()).hexdigest()[:16]
    base = f"{checkpoint_root(spark)}/matchform_division_stream/{key}"
    stored = spark.read.parquet(source)
    reader = spark.readStream.schema(stored.schema).option("maxFilesPerTrigger", 64)
    # by default the source skips files a week older than the newest it has seen
    reader = reader.option("maxFileAge", "36500d")
    files = stored.inputFiles()
    if len(files) == 1 and files[0].rstrip("/").endswith("/" + source.rstrip("/").rsplit("/", 1)[-1]):
        # a single stored file rather than a folder of arriving files: watch
        # its folder for that one name
        parent, name = source.rstrip("/").rsplit("/", 1)
        stream = reader.option("pathGlobFilter", name).parquet(parent)
    else:
        stream = reader.parquet(source)
    query = start(spark, stream, f"{base}/out", f"{base}/progress", games, available_now=True)
    query.awaitTermination()
    return current_table(spark, f"{base}/out")
