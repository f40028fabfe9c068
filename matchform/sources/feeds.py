"""Raw results files, as downloaded, to one typed match table.

Each download is one row holding the file bytes. Files are Windows-1252 text,
some with a UTF-8 byte-order mark, with LF or CRLF line ends, and their
header layouts differ by season. Only the latest download of each path
counts. The header of each file travels with its lines, so every line is
read against its own file's columns by name and one scan handles every
layout; nothing is joined or shuffled per line.
"""

from __future__ import annotations

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from matchform.functions.dates import parse_day_first
from matchform.functions.text import decode_cp1252
from matchform.sources.checkpoints import broadcast_if_small, write_shared

# Columns of the typed match table, in order; the first group is text.
TEXT_COLUMNS = ["Div", "Time", "HomeTeam", "AwayTeam", "FTR", "HTR", "Referee"]
COUNT_COLUMNS = [
    "FTHG", "FTAG", "HTHG", "HTAG", "HS", "AS", "HST", "AST",
    "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
]
MATCH_COLUMNS = [
    "Div", "Date", "Time", "HomeTeam", "AwayTeam", "FTHG", "FTAG", "FTR", "HTHG", "HTAG", "HTR",
    "Referee", "HS", "AS", "HST", "AST", "HF", "AF", "HC", "AC", "HY", "AY", "HR", "AR",
]
_BOM_HEX = "EFBBBF"


def latest_downloads(feeds: DataFrame) -> DataFrame:
    """The latest download of each path (copies of one download are identical).

    The latest rows are chosen from paths and times alone; then only their
    bodies are read, in place, so no file body crosses the network unless
    there are more than half a million paths.
    """
    rows = _identified(feeds)
    order = F.struct("fetched_at", "row_id")
    chosen = rows.groupBy("file_path").agg(F.max(order).alias("d")).select("d.row_id")
    chosen = broadcast_if_small(write_shared(chosen))
    return rows.join(chosen, "row_id", "left_semi").select("file_path", "fetched_at", "body")


def _identified(feeds: DataFrame) -> DataFrame:
    """``feeds`` with ``row_id``, each row's place in the stored files; tables that are not stored are written first."""
    place = F.struct("_metadata.file_path", "_metadata.row_index").alias("row_id")
    try:
        return feeds.select("*", place)
    except AnalysisException:
        return write_shared(feeds).select("*", place)


def has_bom(body: Column) -> Column:
    return F.hex(F.substring(body, 1, 3)) == _BOM_HEX


def file_lines(body: Column) -> Column:
    """Lines of a file: the mark dropped, Windows-1252 decoded, split at LF, CR removed."""
    content = F.when(has_bom(body), F.expr("substring(body, 4)")).otherwise(body)
    text = decode_cp1252(content)
    return F.transform(F.split(text, "\n"), lambda line: F.regexp_replace(line, "\r$", ""))


# A byte-order mark that reached the text: as U+FEFF, or its three bytes read
# as Windows-1252 characters.
_DAMAGED_DIV = "^(\ufeff|\u00ef\u00bb\u00bf)+Div$"


def header_names(header: Column) -> Column:
    """Header fields; a first name damaged by a mis-read mark before ``Div`` is ``Div``."""
    names = F.split(header, ",")
    return F.transform(
        names, lambda n, i: F.when((i == 0) & n.rlike(_DAMAGED_DIV), F.lit("Div")).otherwise(n)
    )


def _lines_table(feeds: DataFrame) -> DataFrame:
    # files of a folder have no fetch time: each is there once
    latest = latest_downloads(feeds) if "fetched_at" in feeds.columns else feeds.withColumn("fetched_at", F.lit(None))
    files = latest.select(
        "file_path", "fetched_at", has_bom(F.col("body")).alias("has_bom"),
        (F.length("body") == 0).alias("empty"), file_lines(F.col("body")).alias("lines"),
    )
    return files.select(
        "*",
        F.when(F.col("empty"), F.array().cast("array<string>"))
        .otherwise(header_names(F.get(F.col("lines"), 0))).alias("columns"),
    )


def feed_headers(feeds: DataFrame) -> DataFrame:
    """Per path: latest fetch time, byte-order mark, header names and data line count."""
    files = _lines_table(feeds)
    data = F.filter("lines", lambda s, i: (i > 0) & (F.trim(s) != ""))
    return files.select(
        "file_path", F.col("fetched_at").cast("timestamp").alias("fetched_at"), "has_bom", "columns",
        F.when(F.col("empty"), F.lit(0)).otherwise(F.size(data)).cast("int").alias("data_lines"),
    )


def _field(fields: Column, columns: Column, name: str) -> Column:
    idx = F.array_position(columns, F.lit(name))
    raw = F.get(fields, (idx - 1).cast("int"))
    return F.when(raw == "", F.lit(None)).otherwise(raw)


def _unquote(field: Column) -> Column:
    return F.regexp_replace(field, r'^"(.*)"$', "$1")


def _data_lines(feeds: DataFrame) -> DataFrame:
    files = _lines_table(feeds).filter(~F.col("empty"))
    lines = files.select(
        "file_path", "columns", F.posexplode("lines").alias("i", "line")
    ).filter((F.col("i") > 0) & (F.trim("line") != ""))
    fields = F.transform(F.split(F.col("line"), ","), _unquote)
    return lines.select(
        "file_path", (F.col("i") + 1).cast("int").alias("line_no"), "line", "columns",
        fields.alias("fields"),
    )


def load_result_files(feeds: DataFrame, also: tuple[str, ...] = ()) -> DataFrame:
    """One typed match row per well-formed data line of each file's latest download.

    Columns are matched by header name; absent columns, empty fields and
    non-integer counts give null. Of other columns those named in ``also`` are
    kept, as text.
    """
    lines = _data_lines(feeds).filter(F.size("fields") == F.size("columns"))
    f, c = F.col("fields"), F.col("columns")
    out = [F.col("file_path"), F.col("line_no")]
    for name in (*MATCH_COLUMNS, *also):
        v = _field(f, c, name)
        if name == "Date":
            out.append(parse_day_first(v).alias("Date"))
        elif name in COUNT_COLUMNS:
            out.append(F.when(v.rlike(r"^[+-]?[0-9]+$"), v.try_cast("int")).alias(name))
        else:
            out.append(v.alias(name))
    return lines.select(*out)


def quarantined_lines(feeds: DataFrame) -> DataFrame:
    """Data lines whose field count differs from their header's, kept for review."""
    lines = _data_lines(feeds).filter(F.size("fields") != F.size("columns"))
    return lines.select("file_path", "line_no", "line")
