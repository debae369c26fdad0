"""Reports on rating files as deliveries: how late they land and how much they repeat.

Input is the ``rating_files`` table or files read from a landing folder, with ``file_path``,
``landed_at`` and ``content``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import calendar_date
from cinerank.sources.rating_files import rating_lines, valid_rating_lines


def utc_day(moment: Column) -> Column:
    """The UTC calendar day of a timestamp, whatever the session's time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(moment) / 86400).cast("int"))


def late_rating_files(files: DataFrame, max_days: int = 7) -> DataFrame:
    """Files that landed more than ``max_days`` days after the date in their path.

    The expected date is the last folder name that is a date; files without one give no row.
    Columns: file_path, expected_date, landed_at, delay_days.
    """
    names = F.split("file_path", "/")
    folders = F.slice(names, 1, F.size(names) - 1)
    dates = F.filter(F.transform(folders, lambda name: calendar_date(name, "-")), F.isnotnull)
    dated = files.select("file_path", F.try_element_at(dates, F.lit(-1)).alias("expected_date"), "landed_at")
    return dated.withColumn("delay_days", F.datediff(utc_day(F.col("landed_at")), "expected_date")).where(
        F.col("delay_days") > max_days
    )


def movie_delivery_overlap(files: DataFrame) -> DataFrame:
    """Per movie: its rating lines, and those that an earlier file of the movie holds already.

    Files are ordered by landing time, then path. Of the lines with one rating, those in its first
    file are new and all others repeat it. Lines are counted by rating and file before ratings
    meet, so a rating delivered many times sends one row per file.
    Columns: movie_id, n_lines, n_repeated.
    """
    # The parser hands file_path through, so the landing time can travel in it.
    delivered = files.select(F.struct("landed_at", "file_path").alias("file_path"), "content")
    rating = ["movie_id", "customer_id", "rating", "rating_date"]
    per_file = valid_rating_lines(rating_lines(delivered)).groupBy(*rating, "file_path").agg(
        F.count(F.lit(1)).alias("n")
    )
    per_rating = per_file.groupBy(*rating).agg(
        F.sum("n").alias("n"), F.min_by("n", "file_path").alias("n_first")
    )
    return per_rating.groupBy("movie_id").agg(
        F.sum("n").alias("n_lines"), F.sum(F.col("n") - F.col("n_first")).alias("n_repeated")
    )
