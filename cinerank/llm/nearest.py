"""Exact search for the vectors with the largest inner products, by KD-trees over shards.

Vectors are dealt into shards of bounded size. Each shard builds a KD-tree by median splits, whose
nodes keep tight bounding boxes. A query visits boxes from the best possible score down and stops
at the first one that can't reach its k-th score so far. It searches one shard first, and takes the
k-th score found there along to all others.
"""

from __future__ import annotations

import heapq
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.llm.work import stored

_SHARD_ROWS = 16_384
_QUERY_ROWS = 4_096
_LEAF_ROWS = 512
_FOUND = "query_id long, vec_id long, score long"


@dataclass
class Tree:
    """Rows in tree order, and for each node: its box, its range of rows and its children."""

    ids: np.ndarray
    vectors: np.ndarray
    low: np.ndarray
    high: np.ndarray
    spans: list[tuple[int, int]]
    children: list[tuple[int, int] | None]


def build_tree(ids: np.ndarray, vectors: np.ndarray) -> Tree:
    """Split at the median of the widest dimension until a node is a leaf."""
    order = np.arange(len(ids))
    spans, children, low, high = [(0, len(ids))], [None], [], []
    node = 0
    while node < len(spans):
        begin, end = spans[node]
        rows = vectors[order[begin:end]]
        low.append(rows.min(axis=0))
        high.append(rows.max(axis=0))
        if end - begin > _LEAF_ROWS:
            middle = (end - begin) // 2
            split = np.argpartition(rows[:, (high[-1] - low[-1]).argmax()], middle)
            order[begin:end] = order[begin:end][split]
            children[node] = (len(spans), len(spans) + 1)
            spans += [(begin, begin + middle), (begin + middle, end)]
            children += [None, None]
        node += 1
    return Tree(ids[order], vectors[order], np.array(low), np.array(high), spans, children)


def search_tree(tree: Tree, query_id: int, query: np.ndarray, k: int, floor: int | None) -> tuple[np.ndarray, np.ndarray]:
    """Ids and scores of the k best rows that score at least ``floor``, ties to smaller ids."""
    # The best score in a box takes each component's better end.
    bounds = np.maximum(tree.low * query, tree.high * query).sum(axis=1)
    ids, scores = np.empty(0, np.int64), np.empty(0, tree.vectors.dtype)
    kth = -np.inf if floor is None else floor
    queue = [(-bounds[0], 0)]
    while queue and -queue[0][0] >= kth:
        _, node = heapq.heappop(queue)
        if tree.children[node]:
            for child in tree.children[node]:
                heapq.heappush(queue, (-bounds[child], child))
            continue
        begin, end = tree.spans[node]
        found = tree.vectors[begin:end] @ query
        near = np.flatnonzero((found >= kth) & (tree.ids[begin:end] != query_id))
        ids = np.concatenate((ids, tree.ids[begin:end][near]))
        scores = np.concatenate((scores, found[near]))
        if len(ids) >= k:
            best = np.lexsort((ids, -scores))[:k]
            ids, scores = ids[best], scores[best]
            kth = max(kth, scores[-1])
    return ids, scores


def _matrix(column: pa.ChunkedArray) -> np.ndarray:
    """The vectors as a matrix, of doubles where their products are exact and integers if not."""
    rows = np.array(column.to_pylist(), dtype=np.int64)
    most = max(int(np.abs(rows).max(initial=0)), 1)
    return rows.astype(np.float64) if most * most * rows.shape[1] < 1 << 52 else rows


def _search(k: int):
    def search(rows: pa.Table, queries: pa.Table) -> pa.Table:
        columns: list[list] = [[], [], []]
        if rows.num_rows and queries.num_rows:
            vectors, wanted = _matrix(rows["vector"]), _matrix(queries["vector"])
            if vectors.dtype != wanted.dtype:
                vectors, wanted = vectors.astype(np.int64), wanted.astype(np.int64)
            tree = build_tree(rows["vec_id"].to_numpy(), vectors)
            floors = queries["floor"].to_pylist()
            for query_id, query, floor in zip(queries["vec_id"].to_pylist(), wanted, floors):
                ids, scores = search_tree(tree, query_id, query, k, floor)
                for column, values in zip(columns, (np.full(len(ids), query_id), ids, scores.astype(np.int64))):
                    column.append(values)
        found = [np.concatenate(c) if c else np.empty(0, np.int64) for c in columns]
        return pa.table([pa.array(c, pa.int64()) for c in found], names=["query_id", "vec_id", "score"])

    return search


def _numbers(count: int) -> Column:
    """0 to ``count`` - 1 as an array of long."""
    return F.sequence(F.lit(0).cast("long"), F.lit(count - 1).cast("long"))


def largest_products(vectors: DataFrame, is_query: Column, k: int = 20) -> DataFrame:
    """``query_id``, ``rank`` (from 1), ``vec_id`` and ``score`` of each query's k best vectors.

    ``vectors`` has ``vec_id`` and ``vector``, an array of integers; ``is_query`` marks the rows
    that are queries too. A query's own id is never among its results. Equal scores go to the
    smaller id; with fewer vectors, all are returned. Null ids and vectors, and vectors that hold
    a null, take no part, and vectors of different lengths don't meet. Exact repeats of a row count once.
    """
    clean = vectors.where(
        "vec_id IS NOT NULL AND vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)"
    )
    rows = stored(
        clean.select("vec_id", "vector", is_query.alias("is_query"), F.size("vector").alias("width")).distinct(),
        "nearest-vectors",
    )
    size = rows.agg(F.count("*").alias("rows"), F.count_if("is_query").alias("queries")).first()
    shards, blocks = 1 + size["rows"] // _SHARD_ROWS, 1 + size["queries"] // _QUERY_ROWS
    dealt = rows.withColumn("shard", F.pmod(F.xxhash64("vec_id"), F.lit(shards)))
    queries = dealt.where("is_query").withColumn("block", F.pmod(F.xxhash64("vec_id", F.lit(1)), F.lit(blocks)))
    # Both sides of a cogroup need keys of the same type: Spark deals an int and a long to different tasks.
    members = dealt.withColumn("block", F.explode(_numbers(blocks)))
    keys = ["shard", "block", "width"]

    def found(asked: DataFrame) -> DataFrame:
        asked = asked.toDF(*asked.columns)  # as a table apart from the one it was taken from
        return members.groupBy(*keys).cogroup(asked.groupBy(*keys)).applyInArrow(_search(k), _FOUND)

    home = stored(found(queries.withColumn("floor", F.lit(None).cast("long"))), "nearest-home")
    floors = home.groupBy("query_id").agg(
        F.when(F.count("*") >= k, F.min("score")).alias("floor")
    )
    abroad = (
        queries.join(floors.withColumnRenamed("query_id", "vec_id"), "vec_id", "left")
        .withColumn("other", F.explode(_numbers(shards)))
        .where("other != shard")
        .withColumn("shard", F.col("other"))
    )
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return (
        home.unionByName(found(abroad))
        .withColumn("rank", F.row_number().over(best))
        .where(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
    )


def floored(vector: Column, scale: int = 64) -> Column:
    """A float vector as integers, ``floor(scale * x)``; null if it holds a null, NaN or infinity."""
    finite = F.forall(vector, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf")))
    whole = F.transform(vector, lambda x: F.floor(F.lit(float(scale)) * x.cast("double")))
    return F.when(finite, whole)
