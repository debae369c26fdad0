"""Ranking rules: movie ties, coverage counting, dissenter order and favourites."""

from __future__ import annotations

from pyspark.sql import functions as F

from cinerank.operators import joins, ranking, ratings
from cinerank.operators.titles import duplicate_catalog_ids, valid_titles
from cinerank.plans.report import DissentParams, dissent_report, dissent_stages, report_lines

RATING_SCHEMA = "movie_id bigint, customer_id bigint, rating int, rating_date string"
TITLE_SCHEMA = "movie_id bigint, year int, title string"

TITLES = [(1, 2000, "Alpha"), (2, 2000, "Beta"), (3, None, "Gamma"), (4, 1990, "Delta"), (5, 2000, "alpha")]


def _tie_ratings(spark):
    rows = []
    for customer in (1, 2):
        for movie in range(1, 6):
            rows.append((movie, customer, 4, f"2005-01-0{movie}"))
        rows.append((6, customer, 5, "2005-01-06"))
    return spark.createDataFrame(rows, RATING_SCHEMA)


def _report(spark, ratings_df, titles, params):
    valid = ratings.valid_ratings(ratings_df)
    return dissent_report(valid, valid_titles(spark.createDataFrame(titles, TITLE_SCHEMA)), params)


def test_movie_order_unknown_year_first_then_title_descending(spark):
    valid = ratings.valid_ratings(_tie_ratings(spark))
    titles = spark.createDataFrame(TITLES, TITLE_SCHEMA)
    stages = dissent_stages(valid, titles, DissentParams(2, 5, 1))
    order = [r.movie_id for r in stages.top_movies.orderBy("rank").collect()]
    assert order == [3, 4, 5, 2, 1]
    report = [tuple(r) for r in stages.report.collect()]
    assert report == [(1, "Gamma", None, "2005-01-03")]
    assert [r.line for r in report_lines(stages.report).collect()] == ["1,Gamma,-1,2005-01-03"]


def test_support_threshold_is_inclusive(spark):
    assert _report(spark, _tie_ratings(spark), TITLES, DissentParams(3, 5, 1)).count() == 0
    assert _report(spark, _tie_ratings(spark), TITLES, DissentParams(2, 5, 1)).count() == 1


def test_title_breaks_year_tie(spark):
    got = [tuple(r) for r in _report(spark, _tie_ratings(spark), TITLES[:2], DissentParams(2, 2, 1)).collect()]
    assert got == [(1, "Beta", 2000, "2005-01-02")]


def test_coverage_counts_rating_rows(spark):
    rows = [
        (1, 1, 3, "2005-01-01"), (1, 1, 3, "2005-02-01"),
        (1, 2, 3, "2005-01-01"), (2, 2, 3, "2005-01-01"),
        (1, 3, 3, "2005-01-01"), (1, 3, 3, "2005-03-01"), (2, 3, 3, "2005-01-01"),
    ]
    valid = ratings.valid_ratings(spark.createDataFrame(rows, RATING_SCHEMA))
    titles = spark.createDataFrame([(1, 2000, "One"), (2, 2000, "Two")], TITLE_SCHEMA)
    stages = dissent_stages(valid, titles, DissentParams(1, 2, 10))
    assert sorted(r.customer_id for r in stages.full_coverage.collect()) == [1, 2]


def test_duplicate_catalog_row_takes_two_ranks(spark):
    rows = [(m, c, 5 if m == 1 else 3, "2005-01-01") for m in (1, 2) for c in range(1, 4)]
    valid = ratings.valid_ratings(spark.createDataFrame(rows, RATING_SCHEMA))
    titles = spark.createDataFrame([(1, 2000, "One"), (1, 2001, "One again"), (2, 2000, "Two")], TITLE_SCHEMA)
    top = ranking.top_movies(joins.titled_movie_stats(ratings.movie_stats(valid), titles), 2)
    assert [r.movie_id for r in top.orderBy("rank").collect()] == [1, 1]
    dup = [tuple(r) for r in duplicate_catalog_ids(titles).collect()]
    assert dup == [(1, 2, 2)]


def test_dissenters_lowest_mean_then_lowest_id(spark):
    coverage = spark.createDataFrame(
        [(5, 3, 2.0), (3, 3, 2.0), (9, 3, 1.0), (1, 3, 4.0)], "customer_id bigint, n_ratings bigint, avg_rating double"
    )
    got = [(r.rank, r.customer_id) for r in ranking.dissenting_customers(coverage, 3).collect()]
    assert sorted(got) == [(1, 9), (2, 3), (3, 5)]


def test_dissent_ranking_is_gap_free_across_partitions(spark):
    coverage = spark.range(0, 5000, numPartitions=7).select(
        (F.col("id") * 7919 % 5000).alias("customer_id"),
        F.lit(3).cast("bigint").alias("n_ratings"),
        ((F.col("id") * 31 % 13) / 3.0).alias("avg_rating"),
    )
    got = {r.customer_id: r.rank for r in ranking.dissent_ranking(coverage).collect()}
    expected = sorted(((r.avg_rating, r.customer_id) for r in coverage.collect()))
    assert [got[c] for _, c in expected] == list(range(1, 5001))


def test_favourite_ties_go_to_year_title_movie_then_date(spark):
    rows = [
        (1, 7, 5, "2005-03-01"), (1, 7, 5, "2005-01-01"), (1, 7, 5, None),
        (2, 7, 5, "2004-01-01"), (3, 7, 4, "2003-01-01"),
    ]
    titles = spark.createDataFrame([(1, 2000, "Same"), (2, 2000, "Same"), (3, None, "Zed")], TITLE_SCHEMA)
    titled = joins.titled_ratings(ratings.valid_ratings(spark.createDataFrame(rows, RATING_SCHEMA)), titles)
    fav = [tuple(r) for r in ranking.favourite_per_user(titled).collect()]
    assert fav == [(7, 1, 5, 2000, "Same", None)]


def test_invalid_ratings_are_dropped_and_values_kept(spark):
    rows = [(1, None, 3, "d"), (1, 2, None, "d"), (1, 3, 99, "d"), (1, 3, 99, "d"), (1, 4, 0, None), (1, 4, 0, None)]
    valid = ratings.valid_ratings(spark.createDataFrame(rows, RATING_SCHEMA))
    assert sorted((tuple(r) for r in valid.collect()), key=str) == sorted([(1, 3, 99, "d"), (1, 4, 0, None)], key=str)
    profile = {r.rating: (r.n_rows, r.n_valid, r.in_range) for r in ratings.rating_value_profile(
        spark.createDataFrame(rows, RATING_SCHEMA)).collect()}
    assert profile == {3: (1, 0, True), None: (1, 0, None), 99: (2, 1, False), 0: (2, 1, False)}


def test_negative_parameters_are_refused(spark):
    import pytest

    with pytest.raises(ValueError):
        DissentParams(10, -1, 3)


def test_zero_movies_or_users_give_an_empty_report(spark):
    assert _report(spark, _tie_ratings(spark), TITLES, DissentParams(2, 0, 5)).count() == 0
    assert _report(spark, _tie_ratings(spark), TITLES, DissentParams(2, 5, 0)).count() == 0


def test_favourite_can_be_a_movie_below_the_support_threshold(spark):
    rows = [(m, c, 4, "2005-01-01") for m in (1, 2) for c in (1, 2, 3)]
    rows += [(9, 1, 5, "2005-09-09")]  # movie 9 has one rating, below R=2
    titles = [(1, 2000, "One"), (2, 2000, "Two"), (9, 1980, "Nine")]
    got = [tuple(r) for r in _report(spark, spark.createDataFrame(rows, RATING_SCHEMA), titles,
                                     DissentParams(2, 2, 1)).collect()]
    assert got == [(1, "Nine", 1980, "2005-09-09")]


def test_sweep_matches_single_reports_and_ignores_repeated_sets(spark):
    from cinerank.plans.report import dissent_report_sweep

    valid = ratings.valid_ratings(_tie_ratings(spark))
    titles = valid_titles(spark.createDataFrame(TITLES, TITLE_SCHEMA))
    sets = [DissentParams(2, 5, 1), DissentParams(2, 2, 2), DissentParams(2, 5, 1)]
    got = sorted(tuple(r) for r in dissent_report_sweep(valid, titles, sets).collect())
    expected = sorted(
        (p.min_ratings, p.n_movies, p.n_users, *tuple(r))
        for p in dict.fromkeys(sets)
        for r in dissent_report(valid, titles, p).collect()
    )
    assert got == expected and len(got) == 3
