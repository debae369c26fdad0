"""Command line for the operational jobs; run with spark-submit.

::

    spark-submit cinerank/cli.py ingest-ratings --files <landing folder> --tables <root>
    spark-submit cinerank/cli.py merge-ratings  --files <landing folder> --tables <root>
    spark-submit cinerank/cli.py ingest-titles  --lines <catalogue file> --table <root>
    spark-submit cinerank/cli.py upsert-titles  --lines <catalogue file> --table <root>
    spark-submit cinerank/cli.py export-ratings --tables <root> --output <folder>
    spark-submit cinerank/cli.py stream-ratings --landing <folder> --tables <root> \\
        --checkpoint <folder> [--stats <root>]
    spark-submit cinerank/cli.py report ...   (the arguments of cinerank.plans.job)

``--tables`` is the root of a rating table with its reject tables (``ratings``,
``bad_customer_rows``, ``rejected_files``); ``--table`` the root of a catalogue table.
"""

from __future__ import annotations

import argparse

from pyspark.sql import SparkSession

from cinerank.plans import job
from cinerank.plans.export import write_rating_files
from cinerank.plans.ingest import (
    CATALOGUE_SCHEMA,
    REJECTED_LINE_SCHEMA,
    ParsedDelivery,
    RatingTables,
    delivery_key,
    ingest_rating_files,
    record_rejects,
)
from cinerank.plans.merge import commit_title_upsert, merge_rating_files
from cinerank.plans.storage import SnapshotTable, delete_own, shared_work_folder
from cinerank.sources import landing
from cinerank.sources import title_lines as title_parser
from cinerank.streaming.ingest import start_movie_stats, start_rating_ingest


def _catalogue(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/titles", CATALOGUE_SCHEMA)


def _title_rejects(spark: SparkSession, root: str) -> SnapshotTable:
    return SnapshotTable(spark, f"{root.rstrip('/')}/rejected_title_lines", REJECTED_LINE_SCHEMA)


def run(spark: SparkSession, argv: list[str]) -> None:
    """Parse ``argv`` and run the chosen job in ``spark``."""
    parser = argparse.ArgumentParser(prog="cinerank", description=__doc__.splitlines()[0])
    commands = parser.add_subparsers(dest="command", required=True)
    files_help = "folder of landed rating files (searched recursively), plain or compressed"
    tables_help = "root of the rating table and its reject tables"
    for name, text in (
        ("ingest-ratings", "parse rating files into a new batch of the rating table"),
        ("merge-ratings", "add the ratings of new files that the rating table lacks"),
    ):
        sub = commands.add_parser(name, help=text, description=text)
        sub.add_argument("--files", required=True, help=files_help)
        sub.add_argument("--tables", required=True, help=tables_help)
    for name, text in (
        ("ingest-titles", "parse catalogue lines into a new catalogue version"),
        ("upsert-titles", "replace each listed id's rows by its latest catalogue line"),
    ):
        sub = commands.add_parser(name, help=text, description=text)
        sub.add_argument("--lines", required=True, help="catalogue text file or folder")
        sub.add_argument("--table", required=True, help="root of the catalogue table")
    text = "write the stored ratings as one rating file per movie"
    sub = commands.add_parser("export-ratings", help=text, description=text)
    sub.add_argument("--tables", required=True, help=tables_help)
    sub.add_argument("--output", required=True, help="output folder; must not exist")
    text = "ingest rating files as they land, optionally with running movie statistics"
    sub = commands.add_parser("stream-ratings", help=text, description=text)
    sub.add_argument("--landing", required=True, help="folder where rating files land")
    sub.add_argument("--tables", required=True, help=tables_help)
    sub.add_argument("--checkpoint", required=True, help="streaming checkpoint folder")
    sub.add_argument("--stats", default=None, help="root of the running movie statistics")
    sub.add_argument("--max-files-per-trigger", type=int, default=1000)
    sub.add_argument("--available-now", action="store_true", help="process what is there, then stop")
    commands.add_parser("report", add_help=False, help="the whole report job (see its --help)")
    args, rest = parser.parse_known_args(argv)

    if args.command == "report":
        job.main(rest)
    elif args.command == "ingest-ratings":
        tables = RatingTables.at(spark, args.tables)
        files = landing.read_rating_files(spark, args.files)
        ingest_rating_files(spark, tables, files, delivery_key(files))
    elif args.command == "merge-ratings":
        tables = RatingTables.at(spark, args.tables)
        files = landing.read_rating_files(spark, args.files)
        work = shared_work_folder(spark, "merge-rejects")
        try:
            record_rejects(tables, ParsedDelivery.stage(spark, files, work), delivery_key(files))
            merge_rating_files(spark, tables.ratings, files)
        finally:
            delete_own(spark, work)
    elif args.command == "ingest-titles":
        lines = landing.read_title_lines(spark, args.lines)
        _title_rejects(spark, args.table).commit(title_parser.rejected_title_lines(lines))
        _catalogue(spark, args.table).commit(
            title_parser.parse_title_lines(lines).select("movie_id", "year", "title")
        )
    elif args.command == "upsert-titles":
        # Which line is the latest is only known within one file.
        if len(spark.read.text(args.lines).inputFiles()) > 1:
            parser.error("upsert-titles takes one catalogue file at a time")
        lines = landing.read_title_lines(spark, args.lines)
        _title_rejects(spark, args.table).commit(title_parser.rejected_title_lines(lines))
        commit_title_upsert(_catalogue(spark, args.table), lines)
    elif args.command == "export-ratings":
        write_rating_files(spark, RatingTables.at(spark, args.tables).ratings.read(), args.output)
    elif args.command == "stream-ratings":
        ingest = start_rating_ingest(
            spark, args.landing, args.tables, f"{args.checkpoint.rstrip('/')}/ingest",
            args.max_files_per_trigger, args.available_now,
        )
        stats = None
        if args.stats:
            stats = start_movie_stats(
                spark, args.landing, args.stats, f"{args.checkpoint.rstrip('/')}/stats",
                args.max_files_per_trigger, args.available_now,
            )
        ingest.await_termination()
        if stats is not None:
            stats.awaitTermination()
            if stats.exception() is not None:
                raise stats.exception()


def main(argv: list[str] | None = None) -> None:
    import sys

    spark = SparkSession.builder.appName("cinerank").getOrCreate()
    run(spark, sys.argv[1:] if argv is None else argv)


if __name__ == "__main__":
    main()
