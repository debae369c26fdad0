"""The dissenter report after each delivery, without computing it anew for every day.

All files that landed on one UTC day are one delivery. Each rating gets the day on which it first
was there, once. What the report needs on a day then follows from running sums over these days:
each movie's count and total, and each customer's over the top movies. The rating table is read
three times, as for a single report, however many days there are.

Days with the same top movies share their sums, so the work grows with the changes among the top
movies and not with the days.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import dissent_order, favourite_order, movie_order
from cinerank.operators.deliveries import utc_day
from cinerank.operators.joins import ratings_of_movies, ratings_of_users
from cinerank.operators.ratings import RATING_COLUMNS
from cinerank.plans.report import REPORT_COLUMNS, DissentParams
from cinerank.plans.rollback import ratings_by_landing_day
from cinerank.plans.storage import checkpoint_folder, delete_own, shared_work_folder

_STORED = date(1000, 1, 1)  # the day of ratings that were there before all deliveries


def dated_ratings(stored: DataFrame, delivered: DataFrame) -> DataFrame:
    """Distinct valid ratings with ``since``, the first day on which each was there."""
    # Repeats collapse below, with those of the deliveries.
    before = stored.where("customer_id IS NOT NULL AND rating IS NOT NULL").select(
        *RATING_COLUMNS, F.lit(_STORED).alias("since")
    )
    landed = delivered.select(*RATING_COLUMNS, F.col("landing_day").alias("since"))
    return before.unionByName(landed).groupBy(*RATING_COLUMNS).agg(F.min("since").alias("since"))


def _running_stats(dated: DataFrame, *keys: str) -> DataFrame:
    """Count and mean per key from ``since`` on, until the day ``until`` (none for the latest)."""
    changes = dated.groupBy(*keys, "since").agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"))
    by_day = Window.partitionBy(*keys).orderBy("since")
    running = changes.select(
        *keys,
        "since",
        F.lead("since").over(by_day).alias("until"),
        F.sum("n").over(by_day).alias("n_ratings"),
        F.sum("total").over(by_day).alias("total"),
    )
    return running.withColumn("avg_rating", F.col("total") / F.col("n_ratings")).drop("total")


def _on_each_day(running: DataFrame, days: Column) -> DataFrame:
    """Rows of running statistics once for each of ``days`` on which they hold."""

    def holds(day: Column) -> Column:
        return (day >= F.col("since")) & (F.col("until").isNull() | (day < F.col("until")))

    return running.withColumn("landing_day", F.explode(F.filter(days, holds)))


def _first(rows: DataFrame, keys: list[str], order: list[Column], count: int) -> DataFrame:
    """The first ``count`` rows of each key."""
    place = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return rows.withColumn("_place", place).where(F.col("_place") <= count).drop("_place")


def report_history(dated: DataFrame, days: list[date], titles: DataFrame, params: DissentParams) -> DataFrame:
    """The dissenter report as of the end of each of ``days``.

    ``titles`` are valid catalogue rows. Columns: landing_day, customer_id, title, year, rating_date.
    """
    titles = titles.select("movie_id", "year", "title")
    all_days = F.array(*[F.lit(day) for day in days]).cast("array<date>")
    movies = _running_stats(dated, "movie_id").where(F.col("n_ratings") >= params.min_ratings)
    ranked = _on_each_day(movies.join(titles, "movie_id"), all_days)
    top = _first(ranked, ["landing_day"], movie_order(), params.n_movies)
    # One row for each set of top movies, with the days on which they were the top movies.
    sets = (
        top.groupBy("landing_day").agg(F.array_sort(F.collect_set("movie_id")).alias("movies"))
        .groupBy("movies").agg(F.array_sort(F.collect_list("landing_day")).alias("days"))
        .checkpoint(eager=True)
    )
    in_sets = sets.select("movies", F.explode("movies").alias("movie_id"), F.element_at("days", 1).alias("first_day"))
    # These joins are broadcast so that they pick the ratings before these are shuffled.
    # A set's sums start on its first day, so all ratings before it make one change.
    rated = (
        ratings_of_movies(dated, F.broadcast(in_sets.select("movie_id").distinct()))
        .join(F.broadcast(in_sets), "movie_id")
        .withColumn("since", F.greatest("since", "first_day"))
    )
    covering = _running_stats(rated, "movies", "customer_id").where(F.col("n_ratings") == params.n_movies)
    candidates = _on_each_day(covering.join(F.broadcast(sets), "movies"), F.col("days"))
    dissenters = _first(candidates, ["landing_day"], dissent_order(), params.n_users).select("landing_day", "customer_id")
    dissenters = dissenters.checkpoint(eager=True)

    theirs = ratings_of_users(dated, F.broadcast(dissenters.select("customer_id").distinct()))
    favourites = _first(theirs.join(titles, "movie_id"), ["customer_id", "since"], favourite_order(), 1)
    so_far = favourites.join(F.broadcast(dissenters), "customer_id").where("since <= landing_day")
    return _first(so_far, ["landing_day", "customer_id"], favourite_order(), 1).select("landing_day", *REPORT_COLUMNS)


def dissent_report_history(
    spark: SparkSession, stored: DataFrame, files: DataFrame, titles: DataFrame, params: DissentParams
) -> DataFrame:
    """The report after each day on which some of ``files`` landed, as if merged into ``stored`` day by day.

    The text is parsed once. The report has at most U rows per day and is written to the
    checkpoint folder.
    """
    checkpoint_folder(spark)
    days = sorted(row[0] for row in files.select(utc_day(F.col("landed_at"))).distinct().collect())
    staging = shared_work_folder(spark, "report-history")
    ratings_by_landing_day(files).write.parquet(staging)
    try:
        dated = dated_ratings(stored, spark.read.parquet(staging))
        return report_history(dated, days, titles, params).checkpoint(eager=True)
    finally:
        delete_own(spark, staging)
