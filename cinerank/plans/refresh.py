"""Refresh the dissenter report after new rating files are merged into the stored table.

The merge is committed first; the report is then computed from the committed table, so
it always describes data that is stored. The report (at most U rows) is written once to
the checkpoint folder, and both the text file and the returned rows come from that copy.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.ratings import valid_ratings
from cinerank.plans import report as report_plan
from cinerank.plans.merge import merge_rating_files
from cinerank.plans.sink import write_report_lines
from cinerank.plans.storage import AppendTable, checkpoint_folder


def refresh_report_after_merge(
    spark: SparkSession,
    ratings_table: AppendTable,
    new_files: DataFrame,
    titles: DataFrame,
    output_path: str,
    params: report_plan.DissentParams,
) -> DataFrame:
    """Merge ``new_files``, then write and return the report over the merged table.

    ``titles`` are valid catalogue rows. Returns customer_id, title, year, rating_date.
    """
    merge_rating_files(spark, ratings_table, new_files)
    checkpoint_folder(spark)
    merged = valid_ratings(ratings_table.read())
    report = report_plan.dissent_report(merged, titles, params).checkpoint(eager=True)
    write_report_lines(spark, report_plan.report_lines(report), output_path)
    return report
