"""Connected components of a link table, by alternating star contractions.

Each pass replaces links by links to the smallest neighbour, first from the larger side and
then from the smaller one, until only stars around each component's smallest node remain.
Every pass is an aggregation and a join, so a node with millions of links is spread over the
cluster, and the number of passes grows with the logarithm of the largest component.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.work import stored


def _star(links: DataFrame, larger_side: bool) -> DataFrame:
    """Relink neighbours to the smallest one. ``links`` has a > b."""
    both = links if not larger_side else links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("least"))
    joined = both.join(least, "a")
    if larger_side:
        moved = joined.where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
    else:
        moved = joined.select(F.col("b").alias("a"), F.col("least").alias("b")).unionByName(
            least.select("a", F.col("least").alias("b"))
        )
    return moved.where("a > b").distinct()


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``component`` (its smallest node) for every node of ``links`` (a, b).

    Self-links and links with a null end are ignored; a component's smallest node has no row.
    """
    ordered = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
    current = stored(
        ordered.where(F.col("a") > F.col("b")).where(F.col("b").isNotNull()).distinct(), "links"
    )
    state = None
    while True:
        check = current.agg(F.count("*").alias("n"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)")).alias("h")).first()
        if tuple(check) == state or not check["n"]:
            return current.select(F.col("a").alias("node"), F.col("b").alias("component"))
        state = tuple(check)
        current = stored(_star(_star(current, larger_side=True), larger_side=False), "links")
