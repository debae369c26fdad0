"""Bursts of made-up ratings against a search over every span of days."""

from __future__ import annotations

import random
from datetime import date, timedelta
from fractions import Fraction

import pytest

from cinerank.operators.bursts import rating_bursts

SCHEMA = "movie_id long, customer_id long, rating int, rating_date string"


def _best_span(days: dict[int, list[int]], factor: Fraction):
    first, last = min(days), max(days)
    usual = Fraction(sum(map(len, days.values())), last - first + 1)
    best = None
    for start in range(first, last + 1):
        stars: list[int] = []
        for end in range(start, last + 1):
            stars += days.get(end, [])
            key = (-(len(stars) - factor * usual * (end - start + 1)), start, end)
            if best is None or key < best[0]:
                best = (key, len(stars), sum(stars))
    return best


@pytest.mark.parametrize("factor", [2, 1.5, 1])
def test_bursts_equal_a_search_over_all_spans(spark, factor):
    rng, zero = random.Random(3), date(2005, 1, 1)
    rows, movies = [], {}
    for movie in range(40):
        for customer in range(rng.choice([1, 2, 6, 30])):
            day, stars = rng.choice([rng.randrange(40), 7, 8]), rng.randrange(1, 6)
            movies.setdefault(movie, {}).setdefault(day, []).append(stars)
            form = rng.choice(["%Y-%m-%d", "%Y/%m/%d"])
            rows.append((movie, customer, stars, (zero + timedelta(day)).strftime(form)))
        rows.append((movie, 999, 5, "someday"))
    got = {r.movie_id: r for r in rating_bursts(spark.createDataFrame(rows, SCHEMA), factor).collect()}
    for movie, days in movies.items():
        (shortfall, start, end), n, stars = _best_span(days, Fraction(str(factor)))
        if shortfall >= 0:
            assert movie not in got
            continue
        row = got[movie]
        assert (row.first_day, row.last_day) == (zero + timedelta(start), zero + timedelta(end))
        assert (row.n_ratings, row.avg_rating) == (n, stars / n)
        assert row.excess == pytest.approx(float(-shortfall))


def test_no_ratings_give_no_bursts(spark):
    assert rating_bursts(spark.createDataFrame([], SCHEMA)).count() == 0
