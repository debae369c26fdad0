"""The span of days in which a movie was rated far above its usual rate.

Ratings are first counted per movie and day, which spreads hot movies over all tasks. What is left
of a movie is at most one row for each day of its lifetime, however often it was rated, and running
sums over these rows find its best span: the excess of a span is the difference of two such sums,
so each last day needs only the least sum before it.
"""

from __future__ import annotations

from fractions import Fraction

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.operators.ratings import rating_day


def _exact(value: Column | str) -> Column:
    return (F.col(value) if isinstance(value, str) else value).cast("decimal(38,0)")


def rating_bursts(valid: DataFrame, factor: float | Fraction = 2) -> DataFrame:
    """Each movie's span of days with the greatest excess of ratings, if that is above 0.

    The excess is the number of ratings in the span minus ``factor`` times those that the movie's
    usual rate gives for as many days. The usual rate is taken over all days from the first to the
    last rated one. Ties go to the earlier first day, then the earlier last day; they are judged
    on whole numbers. Ratings without a known date don't count.
    Columns: movie_id, first_day, last_day, n_ratings, avg_rating, excess.
    """
    if factor <= 0:
        raise ValueError("factor must be above 0")
    times = Fraction(str(factor))
    daily = (
        valid.select("movie_id", rating_day().alias("day"), "rating")
        .where("day IS NOT NULL")
        .groupBy("movie_id", "day")
        .agg(F.count(F.lit(1)).alias("n"), F.sum("rating").alias("stars"))
    )
    movie = Window.partitionBy("movie_id")
    so_far = movie.orderBy("day")
    summed = daily.select(
        "movie_id",
        "day",
        F.datediff("day", F.min("day").over(movie)).alias("place"),
        (F.datediff(F.max("day").over(movie), F.min("day").over(movie)) + 1).alias("lifetime"),
        F.sum("n").over(movie).alias("total"),
        F.sum("n").over(so_far).alias("n_until"),
        F.sum("stars").over(so_far).alias("stars_until"),
        (F.sum("n").over(so_far) - F.col("n")).alias("n_before"),
        (F.sum("stars").over(so_far) - F.col("stars")).alias("stars_before"),
    )
    # Sums of the excess, times the lifetime and the factor's denominator to keep them whole.
    unit = _exact("lifetime") * times.denominator
    usual = _exact("total") * times.numerator
    level = summed.withColumns(
        {
            "until": _exact(unit * F.col("n_until") - usual * (F.col("place") + 1)),
            "before": _exact(unit * F.col("n_before") - usual * F.col("place")),
            "unit": unit,
        }
    )
    start = F.min(F.struct("before", "day", "n_before", "stars_before")).over(so_far)
    spans = level.withColumn("start", start).select(
        "movie_id",
        F.struct(
            (F.col("start.before") - F.col("until")).alias("shortfall"),
            F.col("start.day").alias("first_day"),
            F.col("day").alias("last_day"),
            (F.col("n_until") - F.col("start.n_before")).alias("n_ratings"),
            (F.col("stars_until") - F.col("start.stars_before")).alias("stars"),
            "unit",
        ).alias("span"),
    )
    best = spans.groupBy("movie_id").agg(F.min("span").alias("span")).where("span.shortfall < 0")
    return best.select(
        "movie_id",
        "span.first_day",
        "span.last_day",
        "span.n_ratings",
        (F.col("span.stars") / F.col("span.n_ratings")).alias("avg_rating"),
        (-F.col("span.shortfall").cast("double") / F.col("span.unit").cast("double")).alias("excess"),
    )
