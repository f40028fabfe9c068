"""Stored fixtures pages to their ordered table rows.

Each page is one row holding its whole markup. The rows of its fixtures
table are found with regular expressions over the markup, which is enough
for serialised pages where ``tbody`` and closing tags are written out:
comments and scripts are removed first, then every ``tr`` of every ``tbody``
is taken in document order, inside the task that reads the page. Headers are
carried down to the rows below them with a window over each page's rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from matchform.functions.text import markup_text, starts_with_word, utrim

# whichever begins first hides the other
_NOT_MARKUP = r"(?is)<!--.*?-->|<script\b[^>]*>.*?</script\s*>"
_TBODY = r"(?is)<tbody\b[^>]*>(.*?)</tbody\s*>"
_TR = r"(?is)<tr\b[^>]*>(.*?)</tr\s*>"
_TD = r"(?is)<td\b[^>]*>(.*?)</td\s*>"
_TH = r"(?i)<th[\s>/]"


def _extract_all(text: Column, pattern: str) -> Column:
    return F.regexp_extract_all(text, F.lit(pattern), F.lit(1))


def page_rows(html: Column) -> Column:
    """Array of the ``tr`` rows inside ``tbody`` elements, in document order.

    Each element holds ``is_header`` (the row has a ``th`` cell), ``text`` (all
    text of the row, tags removed, entities decoded, white space as written)
    and ``cells`` (the texts of its ``td`` cells).
    """
    clean = F.regexp_replace(html, _NOT_MARKUP, "")
    bodies = _extract_all(clean, _TBODY)
    rows = F.flatten(F.transform(bodies, lambda b: _extract_all(b, _TR)))
    return F.transform(
        rows,
        lambda r: F.struct(
            r.rlike(_TH).alias("is_header"),
            markup_text(r).alias("text"),
            F.transform(_extract_all(r, _TD), markup_text).alias("cells"),
        ),
    )


def header_kind(is_header: Column, text: Column) -> Column:
    """``'date'`` for a header whose untrimmed text starts with a word character.

    Any other header, such as one starting with a space, a no-break space or
    an image, is a league header. Non-header rows give null.
    """
    return F.when(is_header, F.when(starts_with_word(text), "date").otherwise("league"))


def _page_rows_table(pages: DataFrame) -> DataFrame:
    """One row per table row: page_id, fetched_at, page (one number for each stored page), pos, is_header, text, cells."""
    numbered = pages.select("page_id", "fetched_at", "html", F.monotonically_increasing_id().alias("page"))
    exploded = numbered.select("page_id", "fetched_at", "page", F.posexplode(page_rows(F.col("html"))).alias("i", "e"))
    return exploded.select("page_id", "fetched_at", "page", (F.col("i") + 1).cast("int").alias("pos"), "e.*")


def explode_page_rows(pages: DataFrame) -> DataFrame:
    """One row per table row of every page, with its position and carried headers.

    Columns: page_id, fetched_at, pos (1-based across all ``tbody``), is_header,
    text, cells, kind, value (trimmed header text), League, Date_Text. The
    latest league header and the latest date header above a row are carried
    down to it, each on its own, both ``''`` at first. The work grows in
    proportion to a page's rows.
    """
    kind = header_kind(F.col("is_header"), F.col("text"))
    value = F.when(F.col("is_header"), utrim(F.col("text")))
    rows = _page_rows_table(pages).withColumns({"kind": kind, "value": value})
    above = Window.partitionBy("page").orderBy("pos").rowsBetween(Window.unboundedPreceding, Window.currentRow)

    def latest(wanted: str) -> Column:
        return F.coalesce(F.last(F.when(F.col("kind") == wanted, F.col("value")), ignorenulls=True).over(above), F.lit(""))

    return rows.select("page_id", "fetched_at", "pos", "is_header", "text", "cells", "kind", "value",
                       latest("league").alias("League"), latest("date").alias("Date_Text"))


def extract_page_rows(pages: DataFrame) -> DataFrame:
    """page_id, pos, is_header, text and cells of every table row of every page."""
    return _page_rows_table(pages).select("page_id", "pos", "is_header", "text", "cells")
