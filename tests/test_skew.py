"""Correctness on skewed tables built by Spark: a hot movie, an account rating everything,
and one rating copied thousands of times. The tables are generated for the test."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from cinerank import jobs
from tests.conftest import duck, duck_rows, rows_of, sql_file

QUERIES = {
    "user_stats": "operators/user_stats.sql",
    "favourite_per_user": "operators/favourite_per_user.sql",
    "dissent_ranking": "operators/dissent_ranking.sql",
    "dissent_report_sweep": "plans/dissent_report_sweep.sql",
    "rating_value_profile": "operators/rating_value_profile.sql",
}


@pytest.fixture(scope="module")
def skewed_tables(spark, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("skewed"))
    n = 60000
    base = spark.range(n, numPartitions=6)
    movie = F.when(F.col("id") % 3 == 0, F.lit(1)).otherwise(F.col("id") % 40 + 2)
    ratings = base.select(
        movie.cast("bigint").alias("movie_id"),
        (F.col("id") % 997 + 100).cast("bigint").alias("customer_id"),
        (F.col("id") * 7 % 5 + 1).cast("int").alias("rating"),
        F.format_string("2005-%02d-%02d", F.col("id") % 12 + 1, F.col("id") % 28 + 1).alias(
            "rating_date"
        ),
    )
    # One account rates every movie with one star; one rating is copied 5000 times.
    everything = spark.range(1, 42).select(
        F.col("id").alias("movie_id"), F.lit(7).cast("bigint").alias("customer_id"),
        F.lit(1).alias("rating"), F.lit("2004-01-01").alias("rating_date"),
    )
    copies = spark.range(5000).select(
        F.lit(1).cast("bigint").alias("movie_id"), F.lit(8).cast("bigint").alias("customer_id"),
        F.lit(5).alias("rating"), F.lit("2003-03-03").alias("rating_date"),
    )
    ratings.unionByName(everything).unionByName(copies).write.parquet(f"{folder}/movie_ratings.parquet")
    titles = spark.range(1, 42).select(
        F.col("id").alias("movie_id"),
        F.when(F.col("id") % 7 == 0, F.lit(None)).otherwise(1990 + F.col("id") % 5).cast("int").alias("year"),
        F.concat(F.lit("Movie "), (F.col("id") % 9).cast("string")).alias("title"),
    )
    titles.write.parquet(f"{folder}/movie_titles.parquet")
    for name, schema in {"rating_files": "file_path string, landed_at timestamp, content string",
                         "title_lines": "line_id bigint, line string"}.items():
        spark.createDataFrame([], schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


@pytest.mark.parametrize("name", sorted(QUERIES))
def test_skewed_tables_match_oracle(spark, skewed_tables, name):
    got = rows_of(getattr(jobs, name)(spark, skewed_tables))
    assert got == duck_rows(duck(skewed_tables), sql_file(QUERIES[name]))
    assert got
