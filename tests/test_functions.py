"""Rounding, ranking, dates and text helpers."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from matchform.functions.dates import parse_day_first
from matchform.functions.numeric import metric_window, round1_exact, round2, truncated_average_rank
from matchform.functions.text import decode_cp1252, decode_entities, markup_text, utrim
from matchform.sources.pages import page_rows


def test_round2(spark):
    df = spark.createDataFrame([(1.0, 8.0), (23.0, 40.0), (49.0, 40.0), (-1.0, 8.0), (0.0, -3.0)], "a double, b double")
    assert [r[0] for r in df.select(round2(F.col("a") / F.col("b"))).collect()] == [0.12, 0.57, 1.23, -0.12, 0.0]


def test_round1_exact(spark):
    df = spark.createDataFrame([(x,) for x in (0.15, 0.25, 0.35, 2.45, 1.33, -0.15)], "x double")
    assert [r[0] for r in df.select(round1_exact(F.col("x"))).collect()] == [0.1, 0.2, 0.3, 2.5, 1.3, -0.1]


def test_truncated_average_rank(spark):
    df = spark.createDataFrame([("d", float(v)) for v in (9, 7, 7, 7, 5, 5, 1)], "Div string, m double")
    down = df.select("m", truncated_average_rank(metric_window(["Div"], "m", True)).alias("r"))
    assert sorted((r.m, r.r) for r in down.collect()) == [(1.0, 7), (5.0, 5), (5.0, 5), (7.0, 3), (7.0, 3), (7.0, 3), (9.0, 1)]
    up = spark.createDataFrame([("d", float(v)) for v in (1, 3, 3, 3, 5, 5, 9)], "Div string, m double")
    got = up.select("m", truncated_average_rank(metric_window(["Div"], "m", False)).alias("r"))
    assert sorted(r.r for r in got.collect()) == [1, 3, 3, 3, 5, 5, 7]


def test_parse_day_first(spark):
    cases = [("1/8/2024", dt.date(2024, 8, 1)), ("03/08/17", dt.date(2017, 8, 3)), ("31/04/2024", None),
             ("29/02/2023", None), ("29/02/24", dt.date(2024, 2, 29)), ("", None), (None, None), ("2024-08-01", None)]
    df = spark.createDataFrame([(c,) for c, _ in cases], "d string")
    assert [r[0] for r in df.select(parse_day_first(F.col("d"))).collect()] == [e for _, e in cases]


def test_text_helpers(spark):
    df = spark.createDataFrame([(" \t Birch  ", "<a href='#'>Elm</a> &amp; Fir&nbsp;&#233;", bytearray(b"O\x92Neill"))],
                               "n string, m string, b binary")
    r = df.select(utrim(F.col("n")), markup_text(F.col("m")), decode_cp1252(F.col("b"))).first()
    assert r[0] == "Birch"
    assert r[1] == "Elm & Fir é"
    assert r[2] == "O’Neill"


def test_references_are_decoded_once(spark):
    cases = {"a &#38;amp; b": "a &amp; b", "&#x110000;|&#99999999999999999999;": "&#x110000;|&#99999999999999999999;",
             "&amp;lt;&lt;&#233;&#xE9;&nbsp;&copy;": "&lt;<éé\u00a0&copy;", "&#xD800;&#0;": "&#xD800;&#0;"}
    got = spark.createDataFrame(list(cases.items()), "t string, want string").select(decode_entities(F.col("t")), "want")
    assert all(a == b for a, b in got.collect())


def test_script_text_does_not_open_a_comment(spark):
    # markup made up for this test
    page = "<script>x = '<!--';</script><tbody><tr><td>A v B</td></tr></tbody><!-- <script> --><tbody><tr><td>C</td></tr></tbody>"
    rows = spark.createDataFrame([(page,)], "html string").select(page_rows(F.col("html")).alias("r")).first().r
    assert [r.text for r in rows] == ["A v B", "C"]
