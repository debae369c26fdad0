"""Parsing catalogue lines. The lines are made up for the test."""

from __future__ import annotations

from cinerank.sources import title_lines as tp

LINES = [
    (1, "1,2000,A, B, C"),
    (2, '5,1999,"Q"'),
    (3, "2,NULL,X"),
    (4, "x,2000,Y"),
    (5, "3,2000,   "),
    (6, "4,2000"),
    (7, ""),
    (8, " 6 , 1990 , Padded Title \r"),
    (9, "7,-1,Minus Year"),
    (10, "8,,Empty Year"),
    (11, "1,2000,A, B, C"),
    (12, "-1,2000,Minus Id"),
]


def test_parse_title_lines(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, line string")
    got = {r.line_id: (r.movie_id, r.year, r.title) for r in tp.parse_title_lines(lines).collect()}
    assert got == {
        1: (1, 2000, "A, B, C"),
        2: (5, 1999, '"Q"'),
        3: (2, None, "X"),
        8: (6, 1990, "Padded Title"),
        9: (7, None, "Minus Year"),
        10: (8, None, "Empty Year"),
        11: (1, 2000, "A, B, C"),
    }


def test_rejected_title_lines(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, line string")
    got = {r.line_id: r.reason for r in tp.rejected_title_lines(lines).collect()}
    assert got == {4: "bad_movie_id", 5: "empty_title", 6: "short", 7: "short", 12: "bad_movie_id"}


def test_title_fields_are_raw(spark):
    lines = spark.createDataFrame(LINES, "line_id bigint, line string")
    got = {r.line_id: (r.id_field, r.year_field, r.title_field) for r in tp.title_fields(lines).collect()}
    assert got[8] == (" 6 ", " 1990 ", " Padded Title \r")
    assert got[1] == ("1", "2000", "A, B, C")
    assert 6 not in got and 7 not in got
