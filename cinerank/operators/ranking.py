"""Rankings: top movies, covering customers, dissenters and favourites.

Top-k selections use ``orderBy(...).limit(k)``, which Spark plans as
``TakeOrderedAndProject``: every task keeps its own best k rows and only those meet in a
single final task, so no full sort happens and the final step holds at most
k x (number of tasks) rows. Favourites use ``row_number() == 1`` per customer, which Spark
plans with a partial ``WindowGroupLimit`` before the shuffle, so an account that rated
every movie sends one candidate row per map task rather than all of its ratings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cinerank.functions.ordering import dissent_order, favourite_order, movie_order
from cinerank.operators.ratings import user_stats
from cinerank.plans.storage import checkpoint_folder


def _check_count(name: str, value: int) -> None:
    if isinstance(value, bool) or not isinstance(value, int) or value < 0:
        raise ValueError(f"{name} must be a non-negative integer, got {value!r}")


def top_movies(titled_stats: DataFrame, n_movies: int) -> DataFrame:
    """The first ``n_movies`` (movie, catalogue row) pairs in the movie order, ranked 1..M.

    No ties are kept past M, and a movie with two catalogue rows may take two ranks.
    Columns: rank, movie_id, n_ratings, avg_rating, year, title.
    """
    _check_count("n_movies", n_movies)
    best = titled_stats.orderBy(*movie_order()).limit(n_movies)
    # At most n_movies rows reach this window, so one partition is enough.
    return best.select(
        F.row_number().over(Window.orderBy(*movie_order())).cast("int").alias("rank"),
        "movie_id",
        "n_ratings",
        "avg_rating",
        "year",
        "title",
    )


def full_coverage(top_ratings: DataFrame, n_movies: int) -> DataFrame:
    """Customers with exactly ``n_movies`` valid ratings on the top movies.

    Rating rows are counted, not distinct movies: a re-rating can admit a customer who
    skipped a top movie or exclude one who rated them all.
    Columns: customer_id, n_ratings, avg_rating (mean over those ratings).
    """
    _check_count("n_movies", n_movies)
    return user_stats(top_ratings).where(F.col("n_ratings") == F.lit(n_movies))


def dissenting_customers(coverage: DataFrame, n_users: int) -> DataFrame:
    """The first ``n_users`` covering customers by mean ascending, then customer id.

    Columns: rank (1..U), customer_id, avg_rating.
    """
    _check_count("n_users", n_users)
    first = coverage.orderBy(*dissent_order()).limit(n_users)
    # At most n_users rows reach this window, so one partition is enough.
    return first.select(
        F.row_number().over(Window.orderBy(*dissent_order())).cast("int").alias("rank"),
        "customer_id",
        "avg_rating",
    )


def dissent_ranking(coverage: DataFrame) -> DataFrame:
    """Every covering customer with its distinct, gap-free rank in the dissent order.

    A window over the whole table would pull every row into one task. Instead the rows
    are range-partitioned and sorted by Spark's distributed sort, written once to the
    checkpoint folder so that every later read sees the same partitions, and numbered as
    the count of rows in earlier partitions plus the position inside the partition. The
    per-partition counts are one small row per partition, safe to broadcast.
    Columns: customer_id, avg_rating, rank.
    """
    checkpoint_folder(coverage.sparkSession)
    ordered = coverage.select("customer_id", "avg_rating").orderBy(*dissent_order())
    ordered = ordered.checkpoint(eager=True)
    part = F.spark_partition_id()
    counts = ordered.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_offset"))
    # monotonically_increasing_id keeps the row's position in its partition in the low 33 bits.
    position = F.monotonically_increasing_id().bitwiseAND(F.lit((1 << 33) - 1))
    numbered = ordered.select("customer_id", "avg_rating", part.alias("_part"), position.alias("_pos"))
    return numbered.join(F.broadcast(offsets), "_part").select(
        "customer_id",
        "avg_rating",
        (F.col("_offset") + F.col("_pos") + 1).cast("bigint").alias("rank"),
    )


def favourite_per_user(titled: DataFrame) -> DataFrame:
    """Each customer's first (rating, catalogue row) pair in the favourite order.

    Columns: customer_id, movie_id, rating, year, title, rating_date.
    """
    by_customer = Window.partitionBy("customer_id").orderBy(*favourite_order())
    return (
        titled.withColumn("_rn", F.row_number().over(by_customer))
        .where(F.col("_rn") == 1)
        .select("customer_id", "movie_id", "rating", "year", "title", "rating_date")
    )
