"""Shared-folder tables that cut a job into steps, and Python batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from cinerank.plans.storage import delete_own, shared_work_folder

# The folders written since the innermost ``work_tables_dropped`` began, if there is one.
_written: ContextVar[list[str] | None] = ContextVar("written", default=None)


def stored(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to the session's shared folder and read it back.

    Later steps then start from files that outlive any executor, and the work behind them
    runs once.
    """
    spark = df.sparkSession
    folder = shared_work_folder(spark, label)
    if _written.get() is not None:
        _written.get().append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


@contextmanager
def work_tables_dropped(spark: SparkSession, *keep: str) -> Iterator[None]:
    """Remove the tables that ``stored`` writes inside, except those with a label in ``keep``.

    For work whose result is in these tables, so that the others are of no more use. Inside another
    such block, the tables kept by this one are left to the other.
    """
    outer = _written.get()
    folders: list[str] = []
    token = _written.set(folders)
    try:
        yield
    finally:
        _written.reset(token)
        for folder in folders:
            if folder.rsplit("/", 1)[1].rpartition("-")[0] not in keep:
                delete_own(spark, folder)
            elif outer is not None:
                outer.append(folder)


@contextmanager
def rows_per_batch(spark: SparkSession, rows: int) -> Iterator[None]:
    """Hand Python workers at most ``rows`` rows at a time in jobs that run inside.

    For rows of several megabytes each, of which the usual 10,000 would not fit into memory.
    """
    name = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(name)
    spark.conf.set(name, rows)
    try:
        yield
    finally:
        spark.conf.set(name, before)
