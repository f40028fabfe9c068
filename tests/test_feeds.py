"""Raw results files: layouts, encodings, repeated downloads and bad lines."""

from __future__ import annotations

import datetime as dt

from matchform.sources import feeds

OLD = "Div,Date,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,HS,AS,HST,AST,HF,AF,HC,AC,HY,AY,HR,AR"
NEW = ("Div,Date,Time,HomeTeam,AwayTeam,FTHG,FTAG,FTR,HTHG,HTAG,HTR,Referee,HS,AS,HST,AST,HF,AF,"
       "HC,AC,HY,AY,HR,AR,OddH,OddD")


def _files(spark):
    # Invented downloads: an old layout with CRLF and a Windows-1252 apostrophe,
    # a new layout with a byte-order mark, odds columns and a malformed line, a
    # partial early download of the same path, and an empty file.
    old = (OLD + "\r\n" + "Z9,03/08/07,O’Hara ,Birch,2,0,H,1,0,H,12,8,6,2,10,12,6,3,1,2,0,1\r\n\r\n").encode("cp1252")
    new_body = "\n".join([
        NEW,
        'Z9,01/08/2024,15:00,Alder,"Birch",1,1,D,0,0,D,Ref,x,8,6,2,10,12,6,3,1,2,0,1,2.1,3.3',
        "Z9,Match abandoned - result to be confirmed",
        "Z9,02/08/2024,,Cedar,Alder,,,,,,,,,,,,,,,,,,,,,",
        "",
    ])
    new = b"\xef\xbb\xbf" + new_body.encode("cp1252")
    partial = (NEW + "\n").encode("cp1252")
    rows = [
        ("feeds/0708/Z9.csv", dt.datetime(2008, 6, 1), bytearray(old)),
        ("feeds/2425/Z9.csv", dt.datetime(2024, 7, 1), bytearray(partial)),
        ("feeds/2425/Z9.csv", dt.datetime(2025, 6, 1), bytearray(new)),
        ("feeds/2425/Z9.csv", dt.datetime(2025, 6, 1), bytearray(new)),
        ("feeds/2425/Y1.csv", dt.datetime(2025, 6, 1), bytearray(b"")),
    ]
    return spark.createDataFrame(rows, "file_path string, fetched_at timestamp, body binary")


def test_headers(spark):
    got = {r.file_path: r for r in feeds.feed_headers(_files(spark)).collect()}
    assert got["feeds/0708/Z9.csv"].columns == OLD.split(",")
    assert got["feeds/0708/Z9.csv"].data_lines == 1 and not got["feeds/0708/Z9.csv"].has_bom
    assert got["feeds/2425/Z9.csv"].has_bom and got["feeds/2425/Z9.csv"].columns[0] == "Div"
    assert got["feeds/2425/Z9.csv"].data_lines == 3
    assert got["feeds/2425/Y1.csv"].columns == [] and got["feeds/2425/Y1.csv"].data_lines == 0


def test_load(spark):
    got = {(r.file_path, r.line_no): r for r in feeds.load_result_files(_files(spark)).collect()}
    assert set(got) == {("feeds/0708/Z9.csv", 2), ("feeds/2425/Z9.csv", 2), ("feeds/2425/Z9.csv", 4)}
    old = got[("feeds/0708/Z9.csv", 2)]
    assert (old.HomeTeam, old.Date, old.Time, old.Referee, old.AR) == ("O’Hara ", dt.date(2007, 8, 3), None, None, 1)
    new = got[("feeds/2425/Z9.csv", 2)]
    assert (new.AwayTeam, new.HS, new.AS, new.Referee, new.Time) == ("Birch", None, 8, "Ref", "15:00")
    empty = got[("feeds/2425/Z9.csv", 4)]
    assert empty.FTHG is None and empty.Time is None
    bad = feeds.quarantined_lines(_files(spark)).collect()
    assert [(r.file_path, r.line_no) for r in bad] == [("feeds/2425/Z9.csv", 3)]


def test_damaged_mark_in_header(spark):
    # Invented file whose mark was decoded as text before being saved again.
    body = ("ï»¿Div,Date,HomeTeam,AwayTeam\nZ9,01/08/2024,A,B\n").encode("cp1252")
    files = spark.createDataFrame([("feeds/x/Z9.csv", dt.datetime(2025, 1, 1), bytearray(body))],
                                  "file_path string, fetched_at timestamp, body binary")
    assert feeds.feed_headers(files).first().columns == ["Div", "Date", "HomeTeam", "AwayTeam"]
    assert feeds.load_result_files(files).first().Div == "Z9"
