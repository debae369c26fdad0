"""Catalogue validation and checks.

A valid catalogue row has a title that is not blank after trimming characters up to
U+0020. Every valid row counts: a movie id with two rows appears twice in every join, so
it can take two places in a ranking. An unknown (NULL) year stays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import trim_controls


def valid_titles(titles: DataFrame) -> DataFrame:
    """Catalogue rows that can name a movie, values as stored."""
    return titles.where(
        F.col("title").isNotNull() & (trim_controls("title") != "") & F.col("movie_id").isNotNull()
    ).select("movie_id", "year", "title")


def duplicate_catalog_ids(titles: DataFrame) -> DataFrame:
    """Movie ids with two or more valid rows: row count and distinct (year, title) count.

    ``count(DISTINCT year, title)`` would skip a NULL year, so versions are counted over
    a struct, in which a NULL year is one value like any other.
    """
    return (
        titles.groupBy("movie_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct(F.struct("year", "title")).alias("n_versions"),
        )
        .where(F.col("n_rows") >= 2)
    )
