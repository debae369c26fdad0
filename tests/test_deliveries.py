"""Delivery reports and customers' current ratings on small rows. All of them are made up."""

from __future__ import annotations

from datetime import date, datetime

from cinerank.operators.deliveries import late_rating_files, movie_delivery_overlap
from cinerank.operators.ratings import crowd_disagreement, current_ratings, valid_ratings

FILES = "file_path string, landed_at timestamp, content string"
RATINGS = "movie_id bigint, customer_id bigint, rating int, rating_date string"


def test_late_files_are_measured_from_the_last_dated_folder(spark):
    rows = [
        ("in/2006-01-01/2006-01-10/a.txt", datetime(2006, 1, 18, 23, 59), ""),
        ("in/2006-01-10/2006-02-30/b.txt", datetime(2006, 1, 17, 23, 59), ""),
        ("in/2006-01-10", datetime(2007, 1, 1), ""),
        ("c.txt", datetime(2007, 1, 1), ""),
    ]
    found = late_rating_files(spark.createDataFrame(rows, FILES)).collect()
    assert [(r.file_path, r.expected_date, r.delay_days) for r in found] == [(rows[0][0], date(2006, 1, 10), 8)]


def test_overlap_counts_every_line_after_the_first_file(spark):
    day = datetime(2006, 1, 1)
    rows = [
        ("b", day, "7:\n1,5,x\n1,5,x\n2,3,y"),
        ("c", day, "7:\n 01,+5,x\r\n1,5,x\n3,3,y\n3,3,y"),
        ("a", datetime(2006, 1, 2), "7:\n3,3,y\n9:junk"),
        ("d", day, "8:\n1,5,x"),
    ]
    found = movie_delivery_overlap(spark.createDataFrame(rows, FILES)).collect()
    assert sorted(map(tuple, found)) == [(7, 8, 3), (8, 1, 0)]


def test_current_rating_is_the_latest_then_the_highest(spark):
    rows = [
        (1, 1, 5, None), (1, 1, 2, "2005-01-01"), (1, 1, 3, "2005/01/01"), (1, 1, 5, "2005-01/02"),
        (1, 2, 4, ""), (1, 2, 5, "2005-02-30"), (1, 3, None, "2005-01-01"), (1, None, 3, "2005-01-01"),
    ]
    found = current_ratings(spark.createDataFrame(rows, RATINGS)).collect()
    assert {tuple(r) for r in found} == {(1, 1, 3, date(2005, 1, 1)), (1, 2, 5, None)}


def test_disagreement_leaves_out_own_ratings(spark):
    rows = [(1, 1, 1, "a"), (1, 1, 3, "b"), (1, 2, 5, "a"), (2, 1, 4, "a"), (1, 2, 5, "a")]
    found = crowd_disagreement(valid_ratings(spark.createDataFrame(rows, RATINGS))).collect()
    assert {tuple(r) for r in found} == {(1, 2, 3.0), (2, 1, 3.0)}
