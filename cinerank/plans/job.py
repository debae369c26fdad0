"""The whole report job: rating files and catalogue text in, one report text file out.

Run it with spark-submit::

    spark-submit --py-files cinerank.zip cinerank/plans/job.py \\
        --ratings <folder of rating files> --titles <catalogue file or folder> \\
        --output <report folder> -r 10 -m 3 -u 25 [--rejects <folder>] [--resume]

Steps:

1. Read every rating file whole and parse it (the header names the movie); read the
   catalogue line by line without CSV quoting. Unusable files and lines are dropped and
   recorded under ``--rejects`` (by default ``<output>._rejects``) instead of failing.
2. Parse the text once into a staged Parquet table in the shared work folder; the reject
   reports and the distinct ratings come from it, and the ranking plan's three reads
   scan the stored distinct ratings instead of re-parsing text.
3. Rank, pick the dissenters and their favourites, and write one headerless text part
   file of comma-joined lines (unknown year as -1), published only when complete. An
   output path that exists already is refused before any work starts. With ``resume``, a
   partial report that a stopped run marked as in progress is replaced.
"""

from __future__ import annotations

import argparse

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators.titles import valid_titles
from cinerank.plans import report as report_plan
from cinerank.plans.ingest import (
    BAD_CUSTOMER_SCHEMA,
    REJECTED_FILE_SCHEMA,
    REJECTED_LINE_SCHEMA,
    ParsedDelivery,
)
from cinerank.plans.sink import check_output_free, write_report_lines
from cinerank.plans.storage import SnapshotTable, delete_own, shared_work_folder
from cinerank.sources import landing
from cinerank.sources import title_lines as title_parser


def write_job_rejects(
    spark: SparkSession, rejects_path: str, delivery: ParsedDelivery, lines: DataFrame
) -> None:
    """Record unusable input of one run: bad customer lines, unusable files and lines.

    Each report is a snapshot table, so a rerun replaces the reports of a stopped run
    instead of adding to them.
    """
    root = rejects_path.rstrip("/")
    SnapshotTable(spark, f"{root}/bad_customer_rows", BAD_CUSTOMER_SCHEMA).commit(
        delivery.bad_customer_rows()
    )
    SnapshotTable(spark, f"{root}/rejected_files", REJECTED_FILE_SCHEMA).commit(
        delivery.rejected_files()
    )
    SnapshotTable(spark, f"{root}/rejected_title_lines", REJECTED_LINE_SCHEMA).commit(
        title_parser.rejected_title_lines(lines)
    )


def run_dissent_report_job(
    spark: SparkSession,
    ratings_path: str,
    titles_path: str,
    output_path: str,
    min_ratings: int,
    n_movies: int,
    n_users: int,
    rejects_path: str | None = None,
    pattern: str | None = None,
    resume: bool = False,
) -> None:
    """Parse, rank and write the dissenter report; see the module documentation.

    ``pattern``, if given, selects the rating files by name under ``ratings_path`` (searched
    recursively). ``resume`` lets it replace a partial report of a stopped run.
    """
    params = report_plan.DissentParams(min_ratings, n_movies, n_users)
    check_output_free(spark, output_path, resume)

    files = landing.read_rating_files(spark, ratings_path, pattern)
    lines = landing.read_title_lines(spark, titles_path)
    work = shared_work_folder(spark, "report-job")
    try:
        delivery = ParsedDelivery.stage(spark, files, f"{work}/parsed")
        rejects = rejects_path or f"{output_path.rstrip('/')}._rejects"
        write_job_rejects(spark, rejects, delivery, lines)
        delivery.ratings().write.parquet(f"{work}/ratings")
        valid = spark.read.parquet(f"{work}/ratings")
        titles = valid_titles(title_parser.parse_title_lines(lines))
        report = report_plan.dissent_report(valid, titles, params)
        write_report_lines(spark, report_plan.report_lines(report), output_path, resume)
    finally:
        delete_own(spark, work)


def main(argv: list[str] | None = None) -> None:
    parser = argparse.ArgumentParser(description="Write the dissenter report from landed files.")
    parser.add_argument("--ratings", required=True, help="folder of rating files")
    parser.add_argument("--titles", required=True, help="catalogue text file or folder")
    parser.add_argument("--output", required=True, help="report folder; must not exist")
    parser.add_argument("-r", "--min-ratings", type=int, required=True)
    parser.add_argument("-m", "--movies", type=int, required=True)
    parser.add_argument("-u", "--users", type=int, required=True)
    parser.add_argument("--rejects", default=None, help="folder for reject reports (default: <output>._rejects)")
    parser.add_argument("--pattern", default=None, help="file name pattern of rating files (default: all)")
    parser.add_argument("--resume", action="store_true", help="replace the partial report of a stopped run")
    args = parser.parse_args(argv)
    spark = SparkSession.builder.appName("dissent-report").getOrCreate()
    run_dissent_report_job(
        spark,
        args.ratings,
        args.titles,
        args.output,
        args.min_ratings,
        args.movies,
        args.users,
        args.rejects,
        args.pattern,
        args.resume,
    )


if __name__ == "__main__":
    main()
