"""Merge deliveries with their sources recorded, and take a bad one back out.

Beside the rating table lies a table of sources: how many lines gave each rating on each landing
day. Ratings that the table held before their first recorded delivery are marked with no day. A
rating therefore goes only when no other delivery gives it and it wasn't there before.

Sources are only ever added, also when a delivery is taken back: its counts are then balanced by
negative ones. A merge records the sources first and a rollback balances them last, so a job that
stops midway can simply run again.
"""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cinerank.operators.deliveries import utc_day
from cinerank.plans.ingest import RATING_SOURCE_SCHEMA, RatingTables
from cinerank.plans.merge import RATING_COLUMNS, bucket_values, stored_rows_for
from cinerank.plans.storage import delete_own, shared_work_folder
from cinerank.sources.rating_files import rating_lines, valid_rating_lines


def ratings_by_landing_day(files: DataFrame) -> DataFrame:
    """Each distinct rating of ``files`` per UTC landing day, with the number of its lines."""
    # The parser hands file_path through, so the day can travel in it.
    dated = files.select(utc_day(F.col("landed_at")).alias("file_path"), "content")
    lines = valid_rating_lines(rating_lines(dated)).withColumnRenamed("file_path", "landing_day")
    return lines.groupBy(*RATING_COLUMNS, "landing_day").agg(F.count(F.lit(1)).alias("n_lines"))


def merge_delivery(spark: SparkSession, tables: RatingTables, files: DataFrame) -> None:
    """Add the ratings of ``files`` that the rating table lacks, and record where they come from.

    Merging the same files again adds no rating.
    """
    staging = shared_work_folder(spark, "delivery")
    try:
        ratings_by_landing_day(files).write.parquet(f"{staging}/delivered")
        delivered = spark.read.schema(RATING_SOURCE_SCHEMA).parquet(f"{staging}/delivered")
        candidates = delivered.select(*RATING_COLUMNS).distinct()
        # Found once, since this may shuffle the stored ratings.
        stored = stored_rows_for(tables.ratings, delivered).select(*RATING_COLUMNS)
        stored.join(delivered, RATING_COLUMNS, "left_semi").distinct().write.parquet(f"{staging}/already")
        already = spark.read.schema(tables.ratings.schema).parquet(f"{staging}/already")
        recorded = stored_rows_for(tables.sources, candidates).groupBy(*RATING_COLUMNS)
        merged_before = recorded.agg(F.sum("n_lines").alias("n")).where("n > 0")
        there_before = (
            already.join(merged_before, RATING_COLUMNS, "left_anti")
            .select("*", F.lit(None).cast("date").alias("landing_day"), F.lit(1).cast("long").alias("n_lines"))
        )
        tables.sources.append(delivered.unionByName(there_before))
        tables.ratings.append(candidates.join(already, RATING_COLUMNS, "left_anti"))
    finally:
        delete_own(spark, staging)


def _lines(which: Column) -> Column:
    return F.sum(F.when(which, F.col("n_lines")).otherwise(0))


def take_back_delivery(spark: SparkSession, tables: RatingTables, first_day: date, last_day: date) -> None:
    """Remove the ratings that only files landed from ``first_day`` to ``last_day`` (UTC) brought.

    Everything else stays as it is. Only the buckets that lose ratings are written anew, as one
    commit, so a reader sees the table before or after and a stopped run leaves it whole. Without a
    merged file on those days, and when repeated, nothing changes.
    """
    bad = F.coalesce(F.col("landing_day").between(first_day, last_day), F.lit(False))
    touched = bucket_values(tables.sources, tables.sources.read().where(bad))
    recorded = tables.sources.read_buckets(touched)
    staging = shared_work_folder(spark, "rollback")
    try:
        (
            recorded.groupBy(*RATING_COLUMNS)
            .agg(_lines(bad).alias("bad_lines"), _lines(~bad).alias("other_lines"))
            .where("bad_lines > 0 AND other_lines <= 0")
            .select(*RATING_COLUMNS)
            .write.parquet(f"{staging}/gone")
        )
        gone = spark.read.schema(tables.ratings.schema).parquet(f"{staging}/gone")
        buckets = bucket_values(tables.ratings, gone)
        if buckets:
            batches = tables.ratings.committed_folders()
            kept = tables.ratings.read_buckets(buckets, batches).join(gone, RATING_COLUMNS, "left_anti")
            tables.ratings.replace_buckets(kept, buckets, batches)
        balance = (
            recorded.where(bad).groupBy(*RATING_COLUMNS, "landing_day")
            .agg((-F.sum("n_lines")).alias("n_lines")).where("n_lines != 0")
        )
        balance.write.parquet(f"{staging}/balance")
        balance = spark.read.schema(RATING_SOURCE_SCHEMA).parquet(f"{staging}/balance")
        if not balance.isEmpty():
            tables.sources.append(balance)
    finally:
        delete_own(spark, staging)
