"""Write cleaned ratings back out as rating files, one file per movie.

Each file is a ``<movie_id>:`` header line followed by one ``<customer_id>,<rating>,
<rating_date>`` line per distinct valid rating, LF endings, so reading the files back
with the rating-file parser gives exactly the ratings written. Dates are trimmed first, as the
parser trims them. A missing date is written as empty text; because the parser drops commas at the
very end of a line, an empty date is followed by one space, which the field trimming removes again.

Some ratings can't be read back from this layout: -1 stands for a missing id or rating, and a
date with a comma or a line break isn't one field. They are stored in a table of their own.

Each movie's lines are first joined into up to ``BLOCKS`` blocks of text, so that all tasks share
the work for a hot movie. The blocks are then shuffled by movie and sorted so the header leads each
file; Spark's partitioned writer emits one ``movie_group=<n>/movie_id=<id>/part-*.txt`` file per
movie. The one task that writes a movie's file only copies its blocks; no movie is ever held in
memory as one value. The groups keep listings short: one task lists a group, not a movie.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.functions.text import trim_controls
from cinerank.operators.ratings import valid_ratings
from cinerank.plans.ingest import RATING_SCHEMA
from cinerank.plans.storage import Buckets, SnapshotTable, path_exists

BLOCKS = 128
GROUPS = Buckets(column="movie_id", count=256, name="movie_group")


def _trimmed_ratings(ratings: DataFrame) -> DataFrame:
    date = trim_controls(F.coalesce(F.col("rating_date"), F.lit("")))
    return ratings.withColumn("rating_date", date)


def clean_ratings(ratings: DataFrame) -> DataFrame:
    """The distinct valid ratings with trimmed dates, a missing one as empty text."""
    return valid_ratings(_trimmed_ratings(ratings))


def _fits_layout() -> Column:
    numbers = [F.col(name) != -1 for name in ("movie_id", "customer_id", "rating")]
    # A rating without a movie has no file to go to.
    return F.coalesce(numbers[0] & numbers[1] & numbers[2] & ~F.col("rating_date").rlike("[,\n]"), F.lit(False))


def export_ratings(ratings: DataFrame) -> DataFrame:
    """The clean ratings that rating files can carry."""
    return clean_ratings(ratings).where(_fits_layout())


def left_out_ratings(ratings: DataFrame) -> DataFrame:
    """The clean ratings that rating files can't carry."""
    return clean_ratings(ratings).where(~_fits_layout())


def rating_file_texts(ratings: DataFrame) -> DataFrame:
    """The header of each movie's file and its rating lines in blocks, each distinct rating once.

    Columns: movie_id, _order, value.
    """
    rated = F.col("customer_id").isNotNull() & F.col("rating").isNotNull()
    export = _trimmed_ratings(ratings).where(rated & _fits_layout())
    date_text = F.when(F.col("rating_date") == "", F.lit(" ")).otherwise(F.col("rating_date"))
    lines = export.select(
        "movie_id",
        F.pmod(F.xxhash64("customer_id", "rating_date"), F.lit(BLOCKS)).alias("block"),
        F.concat_ws(
            ",", F.col("customer_id").cast("string"), F.col("rating").cast("string"), date_text
        ).alias("line"),
    )
    # Equal ratings give equal lines, which fall into one block.
    blocks = lines.groupBy("movie_id", "block").agg(F.array_join(F.collect_set("line"), "\n").alias("value"))
    headers = export.select("movie_id").distinct().select(
        "movie_id",
        F.lit(0).alias("_order"),
        F.concat(F.col("movie_id").cast("string"), F.lit(":")).alias("value"),
    )
    return headers.unionByName(blocks.select("movie_id", F.lit(1).alias("_order"), "value"))


def left_out_table(spark: SparkSession, output_path: str) -> SnapshotTable:
    """Where an export to ``output_path`` lists the ratings that it left out."""
    return SnapshotTable(spark, f"{output_path.rstrip('/')}._left_out", RATING_SCHEMA)


def write_rating_files(spark: SparkSession, ratings: DataFrame, output_path: str) -> None:
    """Write one rating file per movie under ``output_path`` (which must not exist).

    Ratings that the files can't carry go to ``left_out_table`` beside it.
    """
    if path_exists(spark, output_path):
        raise FileExistsError(output_path)
    left_out_table(spark, output_path).commit(left_out_ratings(ratings))
    (
        rating_file_texts(ratings)
        .repartition("movie_id")
        .withColumn(GROUPS.name, GROUPS.of())
        .sortWithinPartitions(GROUPS.name, "movie_id", "_order")
        .select(GROUPS.name, "movie_id", "value")
        .write.mode("errorifexists")
        .option("lineSep", "\n")
        .partitionBy(GROUPS.name, "movie_id")
        .text(output_path)
    )


def exported_line_counts(spark: SparkSession, output_path: str) -> DataFrame:
    """Rating lines per written movie file (every line but the header)."""
    written = spark.read.option("lineSep", "\n").text(output_path)
    return written.groupBy(F.col("movie_id").cast("bigint").alias("movie_id")).agg(
        (F.count(F.lit(1)) - 1).cast("bigint").alias("n_lines")
    )
