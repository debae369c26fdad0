"""Parse rating files: a ``<movie_id>:`` header, then ``<customer_id>,<rating>,<date>`` lines.

Input is a DataFrame with ``file_path`` and ``content`` (the whole file text), so the
parser works the same on the stored ``rating_files`` table, on files read from a landing
folder and on a stream of arriving files. Each file is parsed inside the task that holds
it; only the final de-duplication shuffles, keyed by the whole rating.

Rules:

* The movie id is the untouched text before the first colon of the file: an optional
  sign and ASCII digits forming a 64-bit integer other than -1. A leading space or a
  byte-order mark makes it unusable, and such a file gives nothing. Only the header
  names the movie; a later header-like line is an ordinary (invalid) line.
* Body lines are the pieces after the first LF, split at LF and numbered from 1.
  Trailing empty pieces are not lines; empty lines in between are.
* A line needs exactly three fields after commas at its very end are dropped. Fields are
  trimmed of characters up to U+0020, so CRLF endings and padding are harmless.
* Customer (64-bit) and rating (32-bit) must be usable integers; there is no range
  check, so 0 and 99 stay. The date is any text, even empty.
* Exact repeats collapse, also across several files of one movie; a re-rating with
  another score or date stays a separate row.

The functions come in two forms. ``rating_lines`` / ``parsed_lines`` and the functions
on them parse lazily for one output. ``parsed_files`` gives, in one pass, a row per file
and a parsed row per line; stored once (see ``cinerank.plans.ingest.ParsedDelivery``),
it feeds the ratings, the bad customer lines and the unusable-file report without
reading the text again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.functions.text import padded_integer, strip_trailing_commas, trim_controls, usable_integer

RATING_COLUMNS = ("movie_id", "customer_id", "rating", "rating_date")


def file_headers(files: DataFrame) -> DataFrame:
    """Per file: whether content has a colon, the parsed movie id and the body text.

    Columns: file_path, has_colon, movie_id (NULL when unusable), body (text after the
    first LF with trailing LFs removed; empty when there is none).
    """
    content = F.col("content")
    first_lf = F.instr(content, "\n")
    body = F.when(first_lf > 0, F.expr("substr(content, instr(content, '\n') + 1)")).otherwise(
        F.lit("")
    )
    return files.select(
        "file_path",
        (F.instr(content, ":") > 0).alias("has_colon"),
        F.when(
            F.instr(content, ":") > 0,
            usable_integer(F.substring_index(content, ":", 1), "bigint"),
        ).alias("movie_id"),
        F.rtrim(body, F.lit("\n")).alias("body"),
    )


def rating_lines(files: DataFrame) -> DataFrame:
    """Body lines of files with a usable header, each tagged with the header's movie id.

    Columns: file_path, line_no (from 1), movie_id, line (as stored, CR included).
    """
    headers = file_headers(files).where(F.col("movie_id").isNotNull())
    pieces = F.when(F.col("body") == "", F.array().cast("array<string>")).otherwise(
        F.split(F.col("body"), "\n", -1)
    )
    return headers.select(
        "file_path", "movie_id", F.posexplode(pieces).alias("pos", "line")
    ).select(
        "file_path",
        (F.col("pos") + 1).cast("int").alias("line_no"),
        "movie_id",
        "line",
    )


def _line_fields(lines: DataFrame) -> DataFrame:
    """Add the line's comma-separated fields as ``_fields`` and ``_three`` (exactly three).

    The fields come out of a one-row generator. Filters on parsed values are pushed below
    projections with their expressions substituted, which would split each line once per
    use; a generator's output is a plain column, so each line is split once.
    """
    fields = F.split(strip_trailing_commas("line"), ",", -1)
    return lines.select("*", F.inline(F.array(F.struct(fields.alias("_fields"))))).withColumn(
        "_three", F.size("_fields") == 3
    )


def parsed_lines(lines: DataFrame) -> DataFrame:
    """Every body line with its parse.

    Columns: file_path, line_no, movie_id, line, three (exactly three fields),
    customer_id, rating, rating_date (NULL where unusable or not three fields).
    """
    three = F.col("_three")
    return _line_fields(lines).select(
        "file_path",
        "line_no",
        "movie_id",
        "line",
        three.alias("three"),
        F.when(three, padded_integer(F.get("_fields", 0), "bigint")).alias(
            "customer_id"
        ),
        F.when(three, padded_integer(F.get("_fields", 1), "int")).alias("rating"),
        F.when(three, trim_controls(F.get("_fields", 2))).alias("rating_date"),
    )


def valid_from_parsed(parsed: DataFrame) -> DataFrame:
    """Typed ratings of the valid parsed lines.

    Columns: file_path, line_no, movie_id, customer_id, rating, rating_date.
    """
    return parsed.where(
        F.col("three") & F.col("customer_id").isNotNull() & F.col("rating").isNotNull()
    ).select("file_path", "line_no", "movie_id", "customer_id", "rating", "rating_date")


def bad_customers_from_parsed(parsed: DataFrame) -> DataFrame:
    """Three-field parsed lines without a usable customer. Columns: file_path, line_no, movie_id, line."""
    return parsed.where(F.col("three") & F.col("customer_id").isNull()).select(
        "file_path", "line_no", "movie_id", "line"
    )


def rejected_from_parsed(headers: DataFrame, parsed: DataFrame) -> DataFrame:
    """Files that give no valid rating, from their headers and parsed lines.

    reason is ``unreadable`` (no content), ``no_colon`` (content has no colon), ``bad_movie_id`` (the text before the
    first colon is not a usable integer) or ``no_ratings`` (good header, no valid line).
    Knowing which files gave a rating takes a distinct over file paths, one row per file,
    so the anti join stays small.
    """
    rated = valid_from_parsed(parsed).select("file_path").distinct()
    bad_header = headers.where(F.col("movie_id").isNull()).select(
        "file_path",
        F.when(F.col("has_colon").isNull(), F.lit("unreadable"))
        .when(F.col("has_colon"), F.lit("bad_movie_id"))
        .otherwise(F.lit("no_colon"))
        .alias("reason"),
    )
    unrated = (
        headers.where(F.col("movie_id").isNotNull())
        .select("file_path")
        .join(rated, "file_path", "left_anti")
        .select("file_path", F.lit("no_ratings").alias("reason"))
    )
    return bad_header.unionByName(unrated)


def valid_rating_lines(lines: DataFrame) -> DataFrame:
    """Typed ratings of the valid lines, before any de-duplication.

    Columns: file_path, line_no, movie_id, customer_id, rating, rating_date.
    """
    return valid_from_parsed(parsed_lines(lines))


def bad_customer_lines(lines: DataFrame) -> DataFrame:
    """Three-field lines whose customer id is not a usable integer, with their movie.

    Columns: file_path, line_no, movie_id, line (as stored).
    """
    return bad_customers_from_parsed(parsed_lines(lines))


def distinct_ratings_from_parsed(parsed: DataFrame) -> DataFrame:
    """One row per distinct rating among the valid parsed lines."""
    return valid_from_parsed(parsed).select(*RATING_COLUMNS).distinct()


def parse_rating_files(files: DataFrame) -> DataFrame:
    """Validated, de-duplicated ratings: one row per distinct rating of all files."""
    return distinct_ratings_from_parsed(parsed_lines(rating_lines(files)))


def rejected_rating_files(files: DataFrame) -> DataFrame:
    """Files that give no valid rating, with the reason (see ``rejected_from_parsed``)."""
    headers = file_headers(files).select("file_path", "has_colon", "movie_id")
    return rejected_from_parsed(headers, parsed_lines(rating_lines(files)))


def parsed_files(files: DataFrame) -> DataFrame:
    """One pass over the text: a row per file (line_no 0) and a parsed row per body line.

    File rows carry has_colon and movie_id; line rows carry the columns of
    ``parsed_lines``. Stored once, this table feeds the ratings, the bad customer lines
    and the unusable-file report without reading the text again.
    Columns: file_path, line_no, has_colon, movie_id, line, three, customer_id, rating,
    rating_date.
    """
    headers = file_headers(files)
    usable = F.col("movie_id").isNotNull() & (F.col("body") != "")
    pieces = F.when(usable, F.split(F.col("body"), "\n", -1)).otherwise(
        F.array().cast("array<string>")
    )
    # Position 0 stands for the file itself; body lines follow from 1.
    rows = headers.select(
        "file_path",
        "has_colon",
        "movie_id",
        F.posexplode(F.concat(F.array(F.lit(None).cast("string")), pieces)).alias("pos", "line"),
    ).select("file_path", F.col("pos").cast("int").alias("line_no"), "has_colon", "movie_id", "line")
    # One projection for file rows and line rows, so the text is read and split once; a
    # file row has no line, hence no fields, and its parse columns stay NULL.
    three = F.col("_three") & F.col("line").isNotNull()
    return _line_fields(rows).select(
        "file_path",
        "line_no",
        "has_colon",
        "movie_id",
        "line",
        F.when(F.col("line").isNotNull(), F.coalesce(three, F.lit(False))).alias("three"),
        F.when(three, padded_integer(F.get("_fields", 0), "bigint")).alias(
            "customer_id"
        ),
        F.when(three, padded_integer(F.get("_fields", 1), "int")).alias("rating"),
        F.when(three, trim_controls(F.get("_fields", 2))).alias("rating_date"),
    )
