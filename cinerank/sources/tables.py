"""Read the stored tables from a folder holding one Parquet file (or folder) per table.

Tables:

* ``rating_files``  - one row per delivered rating file: file_path, landed_at, content.
* ``title_lines``   - one row per catalogue text line: line_id, line.
* ``movie_ratings`` - loaded ratings: movie_id, customer_id, rating, rating_date.
* ``movie_titles``  - the stored catalogue: movie_id, year, title.

Reads are lazy, so Catalyst prunes columns and pushes filters into the Parquet scan.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

TABLE_NAMES = ("rating_files", "title_lines", "movie_ratings", "movie_titles")


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


def movie_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_ratings")


def movie_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "movie_titles")


def rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "rating_files")


def title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    return read_table(spark, tables_dir, "title_lines")
