"""The sort orders that decide rankings, defined once.

* Movies: mean rating descending, then year ascending with an unknown year first, then
  title descending by code point, then movie id ascending.
* Dissenters: mean rating ascending, then customer id ascending.
* Favourites: rating descending, then the movie tie order, then rating date ascending
  with a missing date first.

Spark compares strings byte-wise in UTF-8, which is code-point order, and is
case-sensitive, so titles need no normalization.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def movie_order() -> list[Column]:
    """Best movie first: mean desc, year asc (unknown first), title desc, movie id asc."""
    return [
        F.col("avg_rating").desc(),
        F.col("year").asc_nulls_first(),
        F.col("title").desc(),
        F.col("movie_id").asc(),
    ]


def dissent_order() -> list[Column]:
    """Lowest mean first, then the lower customer id."""
    return [F.col("avg_rating").asc(), F.col("customer_id").asc()]


def favourite_order() -> list[Column]:
    """Highest rating first; ties as in the movie order, then the earliest date."""
    return [
        F.col("rating").desc(),
        F.col("year").asc_nulls_first(),
        F.col("title").desc(),
        F.col("movie_id").asc(),
        F.col("rating_date").asc_nulls_first(),
    ]
