"""Learn how customers rate movies, and predict ratings from it.

A prediction is the overall mean, plus how much better or worse the movie is rated, plus how mild or
harsh the customer is, plus *factors*: tastes that some customers share and some movies serve. Each
part is fitted in turns, customers by the movies' values and movies by the customers'. The ratings are
shuffled once, to store each customer's together. A turn then sends the movies' values to all tasks
and gets back partial sums per movie; the ratings stay where they are.

A factor stays only if it makes ratings that were held back from it more predictable. Where
customers share no tastes, the model is left with the means and does not learn noise.
"""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cinerank.operators.joins import small_side
from cinerank.plans.storage import checkpoint_folder

_LEAST_GAIN = 0.001  # by which share a factor must lower the mean squared error
_MOVIES = "movie_id bigint, avg_rating double, bias double, factors array<double>"
_CUSTOMERS = "customer_id bigint, bias double, factors array<double>"


@dataclass(frozen=True)
class Training:
    """How strongly values of few ratings are pulled to 0, and how long to fit."""

    damping: float = 5.0
    factor_damping: float = 20.0
    turns: int = 4
    most_factors: int = 8


@dataclass(frozen=True)
class RatingModel:
    """One row per movie and per customer, and the mean of all ratings."""

    mean: float
    movies: DataFrame
    customers: DataFrame

    def save(self, path: str) -> None:
        """Write the model to a new folder."""
        spark = self.movies.sparkSession
        spark.createDataFrame([(self.mean,)], "mean double").coalesce(1).write.parquet(f"{path}/mean")
        self.movies.write.parquet(f"{path}/movies")
        self.customers.write.parquet(f"{path}/customers")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> RatingModel:
        mean = spark.read.parquet(f"{path}/mean").first()["mean"]
        movies = spark.read.schema(_MOVIES).parquet(f"{path}/movies")
        return cls(mean, movies, spark.read.schema(_CUSTOMERS).parquet(f"{path}/customers"))


def usable_ratings(ratings: DataFrame) -> DataFrame:
    """Ratings from 1 to 5 by a known customer."""
    return ratings.where(F.col("customer_id").isNotNull() & F.col("rating").between(1, 5))


def _closest(rest: Column, weight: Column, damping: float) -> Column:
    """A group's value that, times ``weight``, comes closest to ``rest``, pulled to 0."""
    return F.sum(rest * weight) / (F.sum(weight * weight) + damping)


def _closest_of_customer(rest: Column, weight: Column, damping: float) -> Column:
    """The same of each row's customer, beside the row."""
    own = Window.partitionBy("customer_id")
    return F.sum(rest * weight).over(own) / (F.sum(weight * weight).over(own) + damping)


@contextmanager
def _places_kept(spark: SparkSession) -> Iterator[None]:
    """Let checkpoints made inside remember how their rows are placed and sorted.

    Adaptive plans don't say so before they run, and each later step would shuffle the rows again.
    """
    name = "spark.sql.adaptive.enabled"
    before = spark.conf.get(name)
    spark.conf.set(name, False)
    try:
        yield
    finally:
        spark.conf.set(name, before)


def _biases(rated: DataFrame, mean: float, training: Training) -> tuple[DataFrame, DataFrame]:
    rest, one, value = F.col("rating") - mean, F.lit(1.0), F.col("value")
    movies = rated.groupBy("movie_id").agg(_closest(rest, one, training.damping).alias("value")).checkpoint()
    of_customer = _closest_of_customer(rest - value, one, training.damping)
    of_movie = _closest(rest - F.col("of_customer"), one, training.damping)
    for _ in range(training.turns):
        judged = rated.join(small_side(movies), "movie_id")
        movies = judged.withColumn("of_customer", of_customer).groupBy("movie_id").agg(of_movie.alias("value")).checkpoint()
    customers = judged.groupBy("customer_id").agg(_closest(rest - value, one, training.damping).alias("value"))
    return movies, customers.checkpoint()


def _factor(rated: DataFrame, movies: DataFrame, number: int, training: Training) -> tuple[DataFrame, DataFrame]:
    """Values of one factor for movies and customers, from a start that differs by factor."""
    start = F.pmod(F.xxhash64("movie_id", F.lit(number)), F.lit(2001)) / 1000.0 - 1.0
    served = movies.select("movie_id", start.alias("value"))
    rest, weight, damping = F.col("rest"), F.col("value"), training.factor_damping
    taste = _closest_of_customer(rest, weight, damping)
    for _ in range(training.turns):
        judged = rated.join(small_side(served), "movie_id")
        served = (
            judged.withColumn("taste", taste).groupBy("movie_id")
            .agg(_closest(rest, F.col("taste"), 1e-6).alias("value")).checkpoint()
        )
    tastes = judged.groupBy("customer_id").agg(_closest(rest, weight, damping).alias("taste"))
    return served.withColumnRenamed("value", "served"), tastes.checkpoint()


def learn_ratings(ratings: DataFrame, training: Training = Training()) -> RatingModel:
    """Fit a model to all usable ratings. Without any, it predicts 3 for everyone."""
    spark = ratings.sparkSession
    checkpoint_folder(spark)
    with _places_kept(spark):
        rated = (
            usable_ratings(ratings)
            .select("movie_id", "customer_id", "rating")
            .repartition("customer_id")
            .sortWithinPartitions("customer_id")
            .checkpoint()
        )
    mean = rated.agg(F.avg("rating")).first()[0] or 3.0
    movie_bias, customer_bias = _biases(rated, mean, training)
    none = F.array().cast("array<double>").alias("factors")
    movies = (
        rated.groupBy("movie_id").agg(F.avg("rating").alias("avg_rating"))
        .join(movie_bias, "movie_id").select("movie_id", "avg_rating", F.col("value").alias("bias"), none)
        .checkpoint()
    )
    customers = customer_bias.select("customer_id", F.col("value").alias("bias"), none)
    model = RatingModel(mean, movies, customers)

    rest = F.col("rating") - _expected(model)
    with _places_kept(spark):
        left = _with_values(rated, model).select("movie_id", "customer_id", rest.alias("rest")).checkpoint()
    held_back = F.pmod(F.xxhash64("customer_id", "movie_id"), F.lit(10)) == 0
    for number in range(training.most_factors):
        served, tastes = _factor(left.where(~held_back), movie_bias, number, training)
        product = F.coalesce(F.col("served") * F.col("taste"), F.lit(0.0))

        def after(rows: DataFrame) -> DataFrame:
            known = rows.join(tastes, "customer_id", "left").join(small_side(served), "movie_id", "left")
            return known.select("movie_id", "customer_id", "rest", (F.col("rest") - product).alias("after"))

        errors = after(left.where(held_back)).agg(F.avg(F.col("rest") ** 2), F.avg(F.col("after") ** 2)).first()
        if errors[0] is None or errors[1] > errors[0] * (1 - _LEAST_GAIN):
            break
        model = replace(
            model,
            movies=_with_factor(model.movies, served, "movie_id", "served"),
            customers=_with_factor(model.customers, tastes, "customer_id", "taste"),
        )
        with _places_kept(spark):
            left = after(left).drop("rest").withColumnRenamed("after", "rest").checkpoint()
    return model


def _with_factor(table: DataFrame, values: DataFrame, key: str, value: str) -> DataFrame:
    longer = F.array_append("factors", F.coalesce(F.col(value), F.lit(0.0)))
    return table.join(values, key, "left").withColumn("factors", longer).drop(value)


def _with_values(ratings: DataFrame, model: RatingModel) -> DataFrame:
    """``ratings`` with the values of their movies and customers, null for unknown ones."""
    movies = small_side(model.movies.select("movie_id", "avg_rating", F.struct("bias", "factors").alias("of_movie")))
    customers = model.customers.select("customer_id", F.struct("bias", "factors").alias("of_customer"))
    return ratings.join(customers, "customer_id", "left").join(movies, "movie_id", "left")


def _expected(model: RatingModel) -> Column:
    products = F.zip_with("of_movie.factors", "of_customer.factors", lambda a, b: a * b)
    parts = [F.col("of_movie.bias"), F.col("of_customer.bias"), F.aggregate(products, F.lit(0.0), lambda a, b: a + b)]
    return sum((F.coalesce(part, F.lit(0.0)) for part in parts), F.lit(model.mean))


def predict_ratings(ratings: DataFrame, model: RatingModel) -> DataFrame:
    """``ratings`` with ``predicted_rating``, from 1 to 5, and ``movie_mean`` to compare it with.

    Only the movie and the customer count. An unknown one is taken as average.
    """
    return _with_values(ratings, model).select(
        *ratings.columns,
        F.greatest(F.lit(1.0), F.least(F.lit(5.0), _expected(model))).alias("predicted_rating"),
        F.coalesce("avg_rating", F.lit(model.mean)).alias("movie_mean"),
    )


def prediction_errors(predicted: DataFrame) -> DataFrame:
    """One row: the number of ratings, and the root mean squared errors of both predictions."""

    def error(column: str) -> Column:
        return F.sqrt(F.avg((F.col(column) - F.col("rating")) ** 2))

    return predicted.agg(
        F.count(F.lit(1)).alias("n_ratings"),
        error("predicted_rating").alias("error"),
        error("movie_mean").alias("movie_mean_error"),
    )
