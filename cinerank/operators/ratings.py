"""Validation and per-key statistics over the loaded ratings.

A *valid rating* is a row with a customer and a rating (any value: 0, 6 and 99 stay).
Rows equal in all four columns count once, a missing date being equal to a missing date;
a re-rating with another score or date counts again. Statistics divide an integer sum by
a row count once, so the unrounded mean is the same under any partitioning.

Skew: one movie can hold a tenth of all rows and a few accounts rate everything. The
de-duplication shuffles on the whole rating (all four columns), which spreads hot movies
and hot customers over every partition; the per-movie and per-customer statistics are
partial aggregates, so each map task sends one row per key and no task sees a whole hot
group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.functions.text import calendar_date

RATING_COLUMNS = ("movie_id", "customer_id", "rating", "rating_date")


def valid_ratings(ratings: DataFrame) -> DataFrame:
    """Distinct valid ratings: customer and rating present, exact repeats collapsed."""
    return (
        ratings.where(F.col("customer_id").isNotNull() & F.col("rating").isNotNull())
        .select(*RATING_COLUMNS)
        .distinct()
    )


def flatten_ratings(valid: DataFrame) -> DataFrame:
    """Customer and rating of every valid rating; a multiset, pairs are not merged."""
    return valid.select("customer_id", "rating")


def nest_ratings(valid: DataFrame) -> DataFrame:
    """One row per movie with its valid ratings as an array sorted by customer, rating, date.

    Sorting an array of structs orders by field, with a missing date first. This view
    holds a whole movie in one row, so it is meant for browsing and export of bounded
    movies, not for the ranking path, which works on the flat table.

    Like ratings are brought together before the shuffle, where they compress better: a hot movie's
    ratings all go to one task.
    """
    item = F.struct("customer_id", "rating", "rating_date")
    alike = valid.sortWithinPartitions("movie_id", "rating_date", "rating", "customer_id")
    return alike.groupBy("movie_id").agg(F.sort_array(F.collect_list(item)).alias("ratings"))


def _count_and_mean(valid: DataFrame, key: str) -> DataFrame:
    return valid.groupBy(key).agg(
        F.count(F.lit(1)).alias("n_ratings"),
        (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"),
    )


def movie_stats(valid: DataFrame) -> DataFrame:
    """Per movie: n_ratings (distinct valid ratings) and avg_rating (sum / count)."""
    return _count_and_mean(valid, "movie_id")


def user_stats(valid: DataFrame) -> DataFrame:
    """Per customer: n_ratings and avg_rating over all their valid ratings."""
    return _count_and_mean(valid, "customer_id")


def min_support(stats: DataFrame, min_ratings: int) -> DataFrame:
    """Movies with at least ``min_ratings`` rating rows (inclusive)."""
    return stats.where(F.col("n_ratings") >= F.lit(min_ratings))


def rerated_pairs(valid: DataFrame) -> DataFrame:
    """(movie, customer) pairs with two or more distinct valid ratings, with their range."""
    return (
        valid.groupBy("movie_id", "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.min("rating").alias("min_rating"),
            F.max("rating").alias("max_rating"),
        )
        .where(F.col("n_ratings") >= 2)
    )


def rating_value_profile(ratings: DataFrame) -> DataFrame:
    """Per rating value (NULL included): all rows, distinct valid rows, and range check.

    One shuffle on the whole row gives each distinct row with its multiplicity; a tiny
    second aggregate per value then sums rows and counts valid distinct ones.
    """
    valid_row = F.col("customer_id").isNotNull() & F.col("rating").isNotNull()
    per_row = ratings.groupBy(*RATING_COLUMNS).agg(F.count(F.lit(1)).alias("_rows"))
    return per_row.groupBy("rating").agg(
        F.sum("_rows").alias("n_rows"),
        F.count_if(valid_row).alias("n_valid"),
    ).select(
        "rating",
        "n_rows",
        "n_valid",
        F.when(F.col("rating").isNotNull(), F.col("rating").between(1, 5)).alias("in_range"),
    )


def approx_movie_raters(ratings: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """Approximate distinct customers per movie with HyperLogLog++ sketches.

    Repeats do not change a distinct count, so no de-duplication shuffle is needed; each
    map task merges its rows into one sketch per movie. ``relative_sd`` 0.01 keeps every
    movie well inside a 5% relative error.
    """
    return (
        ratings.where(F.col("customer_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id")
        .agg(
            F.approx_count_distinct("customer_id", rsd=relative_sd)
            .cast("double")
            .alias("approx_customers")
        )
    )


def rating_day() -> Column:
    """The day of ``rating_date``, written yyyy-MM-dd or yyyy/MM/dd; null for any other text."""
    return F.coalesce(calendar_date("rating_date", "-"), calendar_date("rating_date", "/"))


def current_ratings(ratings: DataFrame) -> DataFrame:
    """Each customer's latest rating of each movie, so that re-ratings count once.

    Dates come as yyyy-MM-dd or yyyy/MM/dd; any other text is an unknown date, earlier than all
    others. Of several ratings on the latest date, the highest counts. One partial aggregate
    serves, with no de-duplication before it: repeats don't change a maximum.
    Columns: movie_id, customer_id, rating, rating_date (a DATE).
    """
    latest = F.max(F.struct(rating_day().alias("rating_date"), "rating")).alias("latest")
    return (
        ratings.where(F.col("customer_id").isNotNull() & F.col("rating").isNotNull())
        .groupBy("movie_id", "customer_id")
        .agg(latest)
        .select("movie_id", "customer_id", "latest.rating", "latest.rating_date")
    )


def crowd_disagreement(valid: DataFrame) -> DataFrame:
    """How far each customer's ratings lie from the mean of everyone else's on the same movie.

    Everyone else's mean is the movie's total without the customer's own ratings of it. A window
    over movie and customer adds up the latter, which keeps hot movies and customers spread out.
    Movies that nobody else rated don't count.
    Columns: customer_id, n_ratings, avg_distance.
    """
    own = Window.partitionBy("movie_id", "customer_id")
    rated = valid.select(
        "movie_id",
        "customer_id",
        "rating",
        F.sum("rating").over(own).alias("own_sum"),
        F.count(F.lit(1)).over(own).alias("own_n"),
    )
    movies = valid.groupBy("movie_id").agg(F.sum("rating").alias("sum"), F.count(F.lit(1)).alias("n"))
    others = (F.col("sum") - F.col("own_sum")) / (F.col("n") - F.col("own_n"))
    return (
        rated.join(movies, "movie_id")
        .where(F.col("n") > F.col("own_n"))
        .groupBy("customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            F.avg(F.abs(F.col("rating") - others)).alias("avg_distance"),
        )
    )
