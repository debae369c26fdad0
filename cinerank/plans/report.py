"""The dissenter report: top movies, their covering customers, and favourites.

Given valid ratings, valid catalogue rows and three integers R, M and U:

1. Among movies with at least R valid ratings, paired with each of their catalogue rows,
   take the first M pairs in the movie order; their ids are the top movies.
2. Among customers with exactly M valid ratings on the top movies, take the U with the
   lowest mean there (ties to the lower id): the dissenters.
3. For each dissenter, over all their ratings of titled movies, take the favourite: the
   highest rating, ties to the movie order, then the earliest rating date.

Everything is one lazy plan. The two selections are top-k results (at most M movies and
U customers), so they are broadcast into the semi joins and the big rating table is
shuffled only for its de-duplication and the per-key partial aggregates.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import dissent_order, favourite_order, movie_order

from cinerank.operators.joins import (
    ratings_of_movies,
    ratings_of_users,
    titled_movie_stats,
    titled_ratings,
)
from cinerank.operators.ranking import (
    dissenting_customers,
    favourite_per_user,
    full_coverage,
    top_movies,
)
from cinerank.operators.ratings import min_support, movie_stats

REPORT_COLUMNS = ("customer_id", "title", "year", "rating_date")


@dataclass(frozen=True)
class DissentParams:
    """R (minimum ratings of a movie), M (number of top movies), U (number of dissenters)."""

    min_ratings: int = 10
    n_movies: int = 3
    n_users: int = 25

    def __post_init__(self) -> None:
        for name in ("min_ratings", "n_movies", "n_users"):
            value = getattr(self, name)
            if isinstance(value, bool) or not isinstance(value, int) or value < 0:
                raise ValueError(f"{name} must be a non-negative integer, got {value!r}")


@dataclass(frozen=True)
class DissentStages:
    """Every intermediate DataFrame of the report, each a lazy plan."""

    top_movies: DataFrame
    ratings_of_top_movies: DataFrame
    full_coverage: DataFrame
    dissenters: DataFrame
    ratings_of_dissenters: DataFrame
    favourites: DataFrame
    report: DataFrame


def dissent_stages(valid: DataFrame, titles: DataFrame, params: DissentParams) -> DissentStages:
    """Build all stages of the report from valid ratings and valid catalogue rows."""
    supported = min_support(movie_stats(valid), params.min_ratings)
    top = top_movies(titled_movie_stats(supported, titles), params.n_movies)
    top_ratings = ratings_of_movies(valid, top)
    coverage = full_coverage(top_ratings, params.n_movies)
    dissenters = dissenting_customers(coverage, params.n_users)
    their_ratings = ratings_of_users(valid, dissenters)
    favourites = favourite_per_user(titled_ratings(their_ratings, titles))
    report = favourites.select(*REPORT_COLUMNS)
    return DissentStages(
        top_movies=top,
        ratings_of_top_movies=top_ratings,
        full_coverage=coverage,
        dissenters=dissenters,
        ratings_of_dissenters=their_ratings,
        favourites=favourites,
        report=report,
    )


def dissent_report(valid: DataFrame, titles: DataFrame, params: DissentParams) -> DataFrame:
    """One row per dissenter: customer_id, title, year (NULL if unknown), rating_date."""
    return dissent_stages(valid, titles, params).report


def report_lines(report: DataFrame) -> DataFrame:
    """Render report rows as ``customer_id,title,year,rating_date`` text lines.

    Nothing is quoted or escaped, even when a title holds commas or quotes; an unknown
    year is written -1 and a missing date as empty text. Columns: customer_id, line.
    """
    line = F.concat_ws(
        ",",
        F.col("customer_id").cast("string"),
        F.col("title"),
        F.coalesce(F.col("year"), F.lit(-1)).cast("string"),
        F.coalesce(F.col("rating_date"), F.lit("")),
    )
    return report.select("customer_id", line.alias("line"))


def dissent_report_sweep(
    valid: DataFrame, titles: DataFrame, param_sets: list[DissentParams]
) -> DataFrame:
    """Reports for several parameter sets at once, each row tagged with its r, m and u.

    The sets share one plan instead of repeating the report per set: per-movie statistics
    are computed once; the ratings of every set's top movies come from one scan, filtered
    by a broadcast semi join on their ids and tagged through a broadcast of (set, movie)
    pairs (at most the sum of M rows); the ratings of every set's dissenters likewise,
    with (set, customer) pairs (at most the sum of U rows). The rating table is read
    three times whatever the number of sets, and only the first read is shuffled whole. Per-set top-k selections filter on the largest M or U first, a constant, so
    Spark keeps a partial ``WindowGroupLimit`` before each shuffle.
    """
    if not param_sets:
        raise ValueError("param_sets must not be empty")
    # A set given twice is one set: its rows are tagged by (r, m, u) alone.
    param_sets = list(dict.fromkeys(param_sets))
    set_keys = ["r", "m", "u"]
    sets = F.array(
        *[
            F.struct(
                F.lit(p.min_ratings).cast("int").alias("r"),
                F.lit(p.n_movies).cast("int").alias("m"),
                F.lit(p.n_users).cast("int").alias("u"),
            )
            for p in param_sets
        ]
    )
    max_m = max(p.n_movies for p in param_sets)
    max_u = max(p.n_users for p in param_sets)

    titled = titled_movie_stats(movie_stats(valid), titles)
    per_set = titled.select("*", F.inline(sets)).where(F.col("n_ratings") >= F.col("r"))
    movie_rank = F.row_number().over(Window.partitionBy(*set_keys).orderBy(*movie_order()))
    top = (
        per_set.withColumn("_rank", movie_rank)
        .where(F.col("_rank") <= max_m)
        .where(F.col("_rank") <= F.col("m"))
        .select(*set_keys, "movie_id")
        .distinct()
    )

    # The semi join on the union of top movie ids is pushed below the de-duplication,
    # so only those movies' ratings are shuffled again; the set tag is attached after.
    top_ratings = ratings_of_movies(valid, top.select("movie_id").distinct()).join(
        top, "movie_id"
    )
    coverage = (
        top_ratings.groupBy(*set_keys, "customer_id")
        .agg(
            F.count(F.lit(1)).alias("n_ratings"),
            (F.sum("rating") / F.count(F.lit(1))).alias("avg_rating"),
        )
        .where(F.col("n_ratings") == F.col("m"))
    )
    user_rank = F.row_number().over(Window.partitionBy(*set_keys).orderBy(*dissent_order()))
    dissenters = (
        coverage.withColumn("_rank", user_rank)
        .where(F.col("_rank") <= max_u)
        .where(F.col("_rank") <= F.col("u"))
        .select(*set_keys, "customer_id")
    )

    their_ratings = ratings_of_users(
        valid, dissenters.select("customer_id").distinct()
    ).join(dissenters, "customer_id")
    titled_theirs = their_ratings.join(titles.select("movie_id", "year", "title"), "movie_id")
    by_customer = Window.partitionBy(*set_keys, "customer_id").orderBy(*favourite_order())
    return (
        titled_theirs.withColumn("_rn", F.row_number().over(by_customer))
        .where(F.col("_rn") == 1)
        .select(*set_keys, *REPORT_COLUMNS)
    )
