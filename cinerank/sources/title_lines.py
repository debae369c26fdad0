"""Parse catalogue lines ``<movie_id>,<year>,<title>`` (no header, no quoting).

A line is split at its first two commas; the title is everything after the second comma,
commas and double quotes included. Each part is trimmed of characters up to U+0020. The
movie id must be a usable 64-bit integer; an unusable year (``NULL``, empty, ``-1``, ...)
becomes NULL and the line stays; an empty title drops the line. Lines with fewer than two
commas, blank lines included, give no row. Every kept line is its own row: repeated lines
and repeated ids are not merged.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import trim_controls, usable_integer


def _parts(lines: DataFrame) -> DataFrame:
    return lines.withColumn("_parts", F.split(F.col("line"), ",", 3))


def title_fields(lines: DataFrame) -> DataFrame:
    """Raw id, year and title fields of lines holding at least two commas, untrimmed.

    Columns: line_id, id_field, year_field, title_field.
    """
    return (
        _parts(lines)
        .where(F.size("_parts") == 3)
        .select(
            "line_id",
            F.get("_parts", 0).alias("id_field"),
            F.get("_parts", 1).alias("year_field"),
            F.get("_parts", 2).alias("title_field"),
        )
    )


def _typed(lines: DataFrame) -> DataFrame:
    return _parts(lines).select(
        "line_id",
        "line",
        (F.size("_parts") == 3).alias("_has_fields"),
        usable_integer(trim_controls(F.get("_parts", 0)), "bigint").alias("movie_id"),
        usable_integer(trim_controls(F.get("_parts", 1)), "int").alias("year"),
        trim_controls(F.get("_parts", 2)).alias("title"),
    )


def parse_title_lines(lines: DataFrame) -> DataFrame:
    """Catalogue rows of the kept lines. Columns: line_id, movie_id, year, title."""
    return (
        _typed(lines)
        .where(F.col("_has_fields") & F.col("movie_id").isNotNull() & (F.col("title") != ""))
        .select("line_id", "movie_id", "year", "title")
    )


def rejected_title_lines(lines: DataFrame) -> DataFrame:
    """Lines that give no catalogue row: ``short``, ``bad_movie_id`` or ``empty_title``.

    Columns: line_id, line (as stored), reason.
    """
    reason = (
        F.when(~F.col("_has_fields"), F.lit("short"))
        .when(F.col("movie_id").isNull(), F.lit("bad_movie_id"))
        .when(F.col("title") == "", F.lit("empty_title"))
    )
    return (
        _typed(lines)
        .select("line_id", "line", reason.alias("reason"))
        .where(F.col("reason").isNotNull())
    )
