"""Named jobs over a folder of stored tables.

Each function takes a Spark session and the folder that holds the tables (see
``cinerank.sources.tables``) and returns a lazy DataFrame; the caller's action runs it.
Jobs that write (ingest, merge, export, sinks) put their output under a fresh folder in
the session's shared work folder (``spark.checkpoint.dir``) and return what they wrote,
read back.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cinerank.operators import bursts, deliveries, joins, ranking, ratings, titles
from cinerank.plans import history
from cinerank.plans import report as report_plan
from cinerank.plans.export import exported_line_counts, write_rating_files
from cinerank.plans.ingest import (
    REJECTED_LINE_SCHEMA,
    TITLE_ROW_SCHEMA,
    RatingTables,
    ingest_rating_files,
    ingest_title_lines,
)
from cinerank.plans.merge import new_ratings
from cinerank.plans.predictions import (
    RatingModel,
    learn_ratings,
    predict_ratings,
    prediction_errors,
    usable_ratings,
)
from cinerank.plans.sink import read_lines, write_report_lines
from cinerank.plans.storage import SnapshotTable, shared_work_folder
from cinerank.sources import rating_files as rating_parser
from cinerank.sources import tables
from cinerank.sources import title_lines as title_parser

REPORT_PARAMS = report_plan.DissentParams(min_ratings=10, n_movies=3, n_users=25)
SWEEP_PARAMS = [
    report_plan.DissentParams(10, 3, 25),
    report_plan.DissentParams(10, 5, 25),
    report_plan.DissentParams(1000, 3, 100),
    report_plan.DissentParams(10, 1, 10),
]
MIN_SUPPORT_RATINGS = 1000
MAX_DELAY_DAYS = 7
BURST_FACTOR = 2


def _valid(spark: SparkSession, tables_dir: str) -> DataFrame:
    return ratings.valid_ratings(tables.movie_ratings(spark, tables_dir))


def _titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    return titles.valid_titles(tables.movie_titles(spark, tables_dir))


def _stages(spark: SparkSession, tables_dir: str) -> report_plan.DissentStages:
    return report_plan.dissent_stages(
        _valid(spark, tables_dir), _titles(spark, tables_dir), REPORT_PARAMS
    )


# Loaded ratings and catalogue -------------------------------------------------------


def distinct_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Valid loaded ratings with exact repeats collapsed."""
    return _valid(spark, tables_dir)


def flatten_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and rating of every distinct valid rating."""
    return ratings.flatten_ratings(_valid(spark, tables_dir))


def nest_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One sorted array of distinct valid ratings per movie."""
    return ratings.nest_ratings(_valid(spark, tables_dir))


def movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean rating per movie."""
    return ratings.movie_stats(_valid(spark, tables_dir))


def min_support(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movies with at least 1000 valid ratings, with count and mean."""
    return ratings.min_support(ratings.movie_stats(_valid(spark, tables_dir)), MIN_SUPPORT_RATINGS)


def user_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count and mean rating per customer."""
    return ratings.user_stats(_valid(spark, tables_dir))


def rerated_pairs(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customer and movie pairs with several distinct valid ratings."""
    return ratings.rerated_pairs(_valid(spark, tables_dir))


def rating_value_profile(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows and distinct valid rows per rating value, NULL included."""
    return ratings.rating_value_profile(tables.movie_ratings(spark, tables_dir))


def approx_movie_raters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate distinct customers per movie."""
    return ratings.approx_movie_raters(tables.movie_ratings(spark, tables_dir))


def current_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's latest rating of each movie."""
    return ratings.current_ratings(tables.movie_ratings(spark, tables_dir))


def crowd_disagreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Mean distance of each customer's ratings from everyone else's."""
    return ratings.crowd_disagreement(_valid(spark, tables_dir))


def rating_bursts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The days in which each movie was rated far more than twice as often as usual."""
    return bursts.rating_bursts(_valid(spark, tables_dir), BURST_FACTOR)


def valid_titles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue rows with a non-blank title."""
    return _titles(spark, tables_dir)


def duplicate_catalog_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie ids with more than one valid catalogue row."""
    return titles.duplicate_catalog_ids(_titles(spark, tables_dir))


def untitled_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rated movies without a valid catalogue row."""
    return joins.untitled_movies(
        ratings.movie_stats(_valid(spark, tables_dir)), _titles(spark, tables_dir)
    )


def titled_movie_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Movie count and mean with every valid catalogue row of the movie."""
    return joins.titled_movie_stats(
        ratings.movie_stats(_valid(spark, tables_dir)), _titles(spark, tables_dir)
    )


def titled_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every valid rating with every valid catalogue row of its movie."""
    return joins.titled_ratings(_valid(spark, tables_dir), _titles(spark, tables_dir))


def favourite_per_user(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each customer's favourite titled movie."""
    return ranking.favourite_per_user(
        joins.titled_ratings(_valid(spark, tables_dir), _titles(spark, tables_dir))
    )


# The dissenter report and its stages (R=10, M=3, U=25) --------------------------------


def top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The three best-rated titled movies with at least ten ratings."""
    return _stages(spark, tables_dir).top_movies


def ratings_of_top_movies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid ratings of the top movies."""
    return _stages(spark, tables_dir).ratings_of_top_movies


def full_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Customers with exactly M valid ratings on the top movies."""
    return _stages(spark, tables_dir).full_coverage


def dissenting_customers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The U covering customers with the lowest mean on the top movies."""
    return _stages(spark, tables_dir).dissenters


def dissent_ranking(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every covering customer, ranked by mean on the top movies."""
    return ranking.dissent_ranking(_stages(spark, tables_dir).full_coverage)


def ratings_of_users(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All valid ratings by the dissenters, over every movie."""
    return _stages(spark, tables_dir).ratings_of_dissenters


def dissent_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each dissenter's favourite titled movie, with its year and rating date."""
    return _stages(spark, tables_dir).report


def report_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The report rendered as the comma-joined text lines the job writes."""
    return report_plan.report_lines(_stages(spark, tables_dir).report)


def dissent_report_sweep(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Reports for several (R, M, U) sets side by side."""
    return report_plan.dissent_report_sweep(
        _valid(spark, tables_dir), _titles(spark, tables_dir), SWEEP_PARAMS
    )


# Rating files and catalogue lines as landed --------------------------------------------


def rating_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Body lines of rating files, tagged with the header's movie id."""
    return rating_parser.rating_lines(tables.rating_files(spark, tables_dir))


def valid_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed ratings of the valid body lines, before de-duplication."""
    return rating_parser.valid_rating_lines(
        rating_parser.rating_lines(tables.rating_files(spark, tables_dir))
    )


def bad_customer_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Three-field rating lines whose customer id is unusable."""
    return rating_parser.bad_customer_lines(
        rating_parser.rating_lines(tables.rating_files(spark, tables_dir))
    )


def rejected_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating files that give no valid rating, with the reason."""
    return rating_parser.rejected_rating_files(tables.rating_files(spark, tables_dir))


def late_rating_files(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating files that landed more than a week after the date in their path."""
    return deliveries.late_rating_files(tables.rating_files(spark, tables_dir), MAX_DELAY_DAYS)


def movie_delivery_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rating lines per movie, and those that repeat an earlier file."""
    return deliveries.movie_delivery_overlap(tables.rating_files(spark, tables_dir))


def title_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Raw id, year and title fields of catalogue lines."""
    return title_parser.title_fields(tables.title_lines(spark, tables_dir))


def rejected_title_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Catalogue lines that give no catalogue row, with the reason."""
    return title_parser.rejected_title_lines(tables.title_lines(spark, tables_dir))


# Jobs that write: output goes to a fresh folder in the shared work folder ----------------


def ratings_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse every rating file into a stored table of distinct validated ratings."""
    stored = RatingTables.at(spark, shared_work_folder(spark, "ratings-ingest"))
    ingest_rating_files(spark, stored, tables.rating_files(spark, tables_dir))
    return stored.ratings.read()


def titles_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Parse catalogue lines into a stored catalogue table, one row per kept line."""
    root = shared_work_folder(spark, "titles-ingest")
    table = SnapshotTable(spark, f"{root}/titles", TITLE_ROW_SCHEMA)
    rejects = SnapshotTable(spark, f"{root}/rejected_title_lines", REJECTED_LINE_SCHEMA)
    ingest_title_lines(table, rejects, tables.title_lines(spark, tables_dir))
    return table.read()


def rating_files_export(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the cleaned ratings as one rating file per movie; rating lines per movie."""
    output = f"{shared_work_folder(spark, 'rating-files-export')}/files"
    write_rating_files(spark, tables.movie_ratings(spark, tables_dir), output)
    return exported_line_counts(spark, output)


def dissent_report_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The dissenter report after each day on which rating files landed."""
    return history.dissent_report_history(
        spark,
        tables.movie_ratings(spark, tables_dir),
        tables.rating_files(spark, tables_dir),
        _titles(spark, tables_dir),
        REPORT_PARAMS,
    )


def rating_predictions(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predictions of newly landed ratings by a model of the stored ones.

    The shared work folder keeps the model and, in ``errors``, how close the predictions come.
    """
    root = shared_work_folder(spark, "rating-predictions")
    stored = tables.movie_ratings(spark, tables_dir)
    learn_ratings(stored).save(f"{root}/model")
    landed = rating_parser.parse_rating_files(tables.rating_files(spark, tables_dir))
    landed.write.parquet(f"{root}/landed")
    new = usable_ratings(new_ratings(stored, spark.read.parquet(f"{root}/landed")))
    predict_ratings(new, RatingModel.load(spark, f"{root}/model")).write.parquet(f"{root}/predictions")
    predicted = spark.read.parquet(f"{root}/predictions")
    prediction_errors(predicted).write.parquet(f"{root}/errors")
    return predicted.drop("movie_mean")


def report_sink(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the report lines as one text part file and read the lines back."""
    output = f"{shared_work_folder(spark, 'report-sink')}/report"
    write_report_lines(spark, report_plan.report_lines(_stages(spark, tables_dir).report), output)
    return read_lines(spark, output)
