"""Parsing rating files: headers, body lines, field rules and reject reasons.

The file contents below are made up for the test and include deliberately broken lines.
"""

from __future__ import annotations

from cinerank.sources import rating_files as rp

FILE_SCHEMA = "file_path string, content string"

DIRTY_BODY = "\n".join(
    [
        "1,3,2005-01-01\r",
        "1,3,2005-01-01\r",
        " 1 , 3 , 2005-01-01",
        "1,4,2005-01-02",
        "2,3,",
        "3,3,\r",
        "4,3,d,,",
        "5,3,d,x",
        "",
        "x,3,d",
        "-1,3,d",
        "6,-1,d",
        "8,4.5,d",
        "7,99,d",
        "2:",
        "9,2,d",
        "0010,+4,d",
        "１２,3,d",
        "11,3,d,,\r",
    ]
)


def _files(spark, rows):
    return spark.createDataFrame(rows, FILE_SCHEMA)


def test_dirty_lines_under_one_header(spark):
    files = _files(spark, [("a.txt", "1:\n" + DIRTY_BODY + "\n\n")])
    got = sorted(
        (r.customer_id, r.rating, r.rating_date)
        for r in rp.parse_rating_files(files).collect()
    )
    assert got == sorted(
        [
            (1, 3, "2005-01-01"),
            (1, 4, "2005-01-02"),
            (3, 3, ""),
            (4, 3, "d"),
            (7, 99, "d"),
            (9, 2, "d"),
            (10, 4, "d"),
        ]
    )
    assert {r.movie_id for r in rp.parse_rating_files(files).collect()} == {1}


def test_line_numbers_and_trailing_empty_pieces(spark):
    files = _files(spark, [("a.txt", "7:\r\nx\r\n\r\ny\n\n\n"), ("b.txt", "8:"), ("c.txt", "9:\n")])
    lines = sorted((r.file_path, r.line_no, r.line) for r in rp.rating_lines(files).collect())
    assert lines == [("a.txt", 1, "x\r"), ("a.txt", 2, "\r"), ("a.txt", 3, "y")]


def test_bad_customer_rows(spark):
    files = _files(spark, [("a.txt", "1:\n" + DIRTY_BODY)])
    got = sorted((r.line_no, r.line) for r in rp.bad_customer_lines(rp.rating_lines(files)).collect())
    assert [line for _, line in got] == ["x,3,d", "-1,3,d", "１２,3,d"]


def test_rejected_files_and_reasons(spark):
    files = _files(
        spark,
        [
            ("empty.txt", ""),
            ("junk.txt", "no colon here\n1,2,3"),
            ("space.txt", " 5:\n1,2,2005-01-01"),
            ("bom.txt", "﻿5:\n1,2,2005-01-01"),
            ("minus.txt", "-1:\n1,2,2005-01-01"),
            ("letters.txt", "m5:\n1,2,2005-01-01"),
            ("header_only.txt", "5:\n"),
            ("bad_lines.txt", "5:\nx,1,d\n1,2\n"),
            ("good.txt", "5:\n1,2,2005-01-01"),
        ],
    )
    got = {r.file_path: r.reason for r in rp.rejected_rating_files(files).collect()}
    assert got == {
        "empty.txt": "no_colon",
        "junk.txt": "no_colon",
        "space.txt": "bad_movie_id",
        "bom.txt": "bad_movie_id",
        "minus.txt": "bad_movie_id",
        "letters.txt": "bad_movie_id",
        "header_only.txt": "no_ratings",
        "bad_lines.txt": "no_ratings",
    }
    assert {r.movie_id for r in rp.parse_rating_files(files).collect()} == {5}


def test_repeats_collapse_across_files_of_one_movie(spark):
    files = _files(
        spark,
        [
            ("movie_3.txt", "3:\n1,5,2005-01-01\n2,4,2005-01-01"),
            ("movie_3_r1.txt", "3:\r\n1,5,2005-01-01\r\n1,5,2005-02-01\r\n"),
        ],
    )
    got = sorted(tuple(r) for r in rp.parse_rating_files(files).collect())
    assert got == [(3, 1, 5, "2005-01-01"), (3, 1, 5, "2005-02-01"), (3, 2, 4, "2005-01-01")]


def test_movie_id_is_64_bit(spark):
    files = _files(spark, [("big.txt", "5000000000:\n6000000000,3,d")])
    assert [tuple(r) for r in rp.parse_rating_files(files).collect()] == [(5000000000, 6000000000, 3, "d")]
