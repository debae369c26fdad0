"""Write the report as one headerless text file, publishing it only when complete.

The lines are written to a fresh attempt folder beside the output. Once Spark's job commit has
finished, the output folder is made with a marker of a report in progress, the files move in, and
the marker goes last. So a folder without the marker holds a whole report, also where a move
copies, as on object stores.

A path that exists already is refused, whatever it holds. Only a caller that asks to resume may
replace a report that still carries the marker; it is moved aside and kept.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.plans.storage import (
    SUCCESS_MARKER,
    child_names,
    create_file,
    delete_own,
    path_exists,
    rename,
)

IN_PROGRESS_MARKER = "_report_in_progress"


class OutputExistsError(FileExistsError):
    """The output path exists already."""


def check_output_free(spark: SparkSession, output_path: str, resume: bool = False) -> None:
    """Fail, before any work is done, when ``output_path`` exists.

    With ``resume``, a partial report that a stopped run marked as in progress is no obstacle.
    """
    marker = f"{output_path.rstrip('/')}/{IN_PROGRESS_MARKER}"
    if path_exists(spark, output_path) and not (resume and path_exists(spark, marker)):
        raise OutputExistsError(f"output path exists already: {output_path}")


def _publish(spark: SparkSession, attempt: str, output_path: str, resume: bool) -> None:
    check_output_free(spark, output_path, resume)
    if path_exists(spark, output_path):
        rename(spark, output_path, f"{output_path}._partial-{uuid.uuid4().hex}")
    marker = f"{output_path}/{IN_PROGRESS_MARKER}"
    if not create_file(spark, marker):
        raise OutputExistsError(f"another run is writing to {output_path}")
    for name in sorted(child_names(spark, attempt), key=lambda name: name == SUCCESS_MARKER):
        rename(spark, f"{attempt}/{name}", f"{output_path}/{name}")
    delete_own(spark, marker)


def write_report_lines(
    spark: SparkSession, lines: DataFrame, output_path: str, resume: bool = False
) -> None:
    """Write ``line`` values as one text part file, ordered by customer_id.

    The report holds at most U rows, so a single task writes it.
    """
    output_path = output_path.rstrip("/")
    check_output_free(spark, output_path, resume)
    attempt = f"{output_path}._attempts/{uuid.uuid4().hex}"
    (
        lines.repartition(1)
        .sortWithinPartitions("customer_id")
        .select("line")
        .write.mode("errorifexists")
        .text(attempt)
    )
    _publish(spark, attempt, output_path, resume)


def read_report(spark: SparkSession, output_path: str) -> DataFrame:
    """Read a written report back into customer_id, title, year, rating_date.

    Only the title can hold commas, so the first field is the customer, the last two are
    year and date, and the title is everything between. A year of -1 reads as unknown.
    """
    pattern = r"(?s)\A([^,]*),(.*),([^,]*),([^,]*)\z"
    lines = spark.read.option("lineSep", "\n").text(output_path)
    year = F.regexp_extract("value", pattern, 3).try_cast("int")
    return lines.select(
        F.regexp_extract("value", pattern, 1).try_cast("bigint").alias("customer_id"),
        F.regexp_extract("value", pattern, 2).alias("title"),
        F.when(year != -1, year).alias("year"),
        F.regexp_extract("value", pattern, 4).alias("rating_date"),
    )


def read_lines(spark: SparkSession, output_path: str) -> DataFrame:
    """The written lines, one row per line. Columns: line."""
    return spark.read.option("lineSep", "\n").text(output_path).select(F.col("value").alias("line"))
