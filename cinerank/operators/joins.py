"""Joins between ratings, selected ids and the catalogue.

Semi joins against a selection whose size is bounded by a parameter (the top M movies,
the first U customers) are broadcast, so the large side is never shuffled for them.
Joins to the catalogue carry no hint: Spark broadcasts the catalogue when its measured
size is under ``spark.sql.autoBroadcastJoinThreshold`` and otherwise plans a shuffle
join, where adaptive execution splits the partitions of hot movies.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# At about 130 bytes a row in the hash table, a broadcast side stays under 260 MB.
BROADCAST_ROWS = 2_000_000


def small_side(df: DataFrame) -> DataFrame:
    """Mark a stored table for broadcast when its row count allows it.

    Larger tables come back unmarked, so Spark plans a shuffle join with the same result.
    """
    return F.broadcast(df) if df.count() <= BROADCAST_ROWS else df


def ratings_of_movies(valid: DataFrame, movies: DataFrame) -> DataFrame:
    """Valid ratings whose movie is in ``movies`` (a left semi join on movie_id)."""
    return valid.join(movies.select("movie_id"), "movie_id", "left_semi").select(
        *valid.columns
    )


def ratings_of_users(valid: DataFrame, users: DataFrame) -> DataFrame:
    """Valid ratings given by the customers in ``users`` (left semi join on customer_id)."""
    return valid.join(users.select("customer_id"), "customer_id", "left_semi").select(
        *valid.columns
    )


def titled_movie_stats(stats: DataFrame, titles: DataFrame) -> DataFrame:
    """Each movie's count and mean with every valid catalogue row of the movie."""
    return stats.join(titles.select("movie_id", "year", "title"), "movie_id", "inner").select(
        "movie_id", "n_ratings", "avg_rating", "year", "title"
    )


def titled_ratings(valid: DataFrame, titles: DataFrame) -> DataFrame:
    """Every valid rating paired with every valid catalogue row of its movie."""
    return valid.join(titles.select("movie_id", "year", "title"), "movie_id", "inner").select(
        "movie_id", "customer_id", "rating", "rating_date", "year", "title"
    )


def untitled_movies(stats: DataFrame, titles: DataFrame) -> DataFrame:
    """Rated movies with no valid catalogue row, with their number of valid ratings."""
    return stats.join(titles.select("movie_id"), "movie_id", "left_anti").select(
        "movie_id", "n_ratings"
    )
