"""Physical plan shape of the main queries: what scales, stays so."""

from __future__ import annotations

from cinerank import jobs
from tests.conftest import tables_dir


def _plan(df) -> str:
    """The final adaptive plan, after running the query."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]


def test_report_plan_uses_top_k_broadcast_semi_joins_and_partial_limits(spark):
    plan = _plan(jobs.dissent_report(spark, tables_dir("sf0.01")))
    assert plan.count("TakeOrderedAndProject") == 2
    assert plan.count("BroadcastHashJoin") >= 2 and "LeftSemi" in plan
    assert plan.count("WindowGroupLimit") >= 2
    assert "PushedFilters: [IsNotNull(customer_id), IsNotNull(rating)" in plan
    for python_node in ("BatchEvalPython", "ArrowEvalPython", "FlatMapGroupsInPandas", "MapInPandas"):
        assert python_node not in plan


def test_statistics_aggregate_partially_before_shuffling(spark):
    plan = _plan(jobs.movie_stats(spark, tables_dir("sf0.01")))
    assert "partial_count" in plan and "partial_sum" in plan


def test_scans_read_only_needed_columns(spark):
    df = jobs.approx_movie_raters(spark, tables_dir("sf0.01"))
    plan = df._jdf.queryExecution().executedPlan().toString()
    assert "rating_date" not in plan


def test_no_single_partition_window_over_unbounded_rows(spark):
    plan = _plan(jobs.dissent_ranking(spark, tables_dir("sf0.01")))
    assert "Window [row_number()" not in plan.replace("windowspecdefinition(customer_id", "")


def test_sweep_reads_ratings_at_most_three_times_for_any_number_of_sets(spark):
    plan = _plan(jobs.dissent_report_sweep(spark, tables_dir("sf0.01")))
    assert plan.count("movie_ratings.parquet") <= 3
    assert "NestedLoop" not in plan and "CartesianProduct" not in plan
    assert plan.count("WindowGroupLimit") >= 4


def test_nesting_brings_like_ratings_together_before_the_shuffle(spark):
    plan = _plan(jobs.nest_ratings(spark, tables_dir("sf0.01")))
    assert "Sort [movie_id" in plan
