"""Mine hard negatives: rows of another label that score nearly as high as an anchor's positives.

All rows are scored against the anchors, which travel in parts of bounded size. Each matrix of rows
passes on only what can still count: an anchor's best rows of its own label at first, and then, for
each of its positives, the best rows of other labels within that positive's window of scores.

The results meet in a secondary sort. Rows are dealt by anchor and sorted by anchor, falling score
and id, so one pass over a partition sees a positive before the negatives below it. It opens the
positive's window, hands out negatives until the window is full, and never holds an anchor's rows.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.llm.matrices import packed, unpacked, usable_vectors
from cinerank.llm.work import stored

_PART_BYTES = 32 << 20  # of the anchors that every task holds at once
_SLICE = 256  # anchors scored at once against one matrix
_SCORED = "anchor_id long, fall long, is_negative boolean, vec_id long"


@dataclass(frozen=True)
class Mining:
    """How many positives per anchor and negatives per positive, and the window of scores.

    A negative scores between ``low`` and ``high`` percent of its positive.
    """

    positives: int = 5
    negatives: int = 3
    low: int = 50
    high: int = 95


def _exact_floats(rows: np.ndarray, anchors: np.ndarray) -> bool:
    most = [max(int(np.abs(values.astype(np.int64)).max(initial=0)), 1) for values in (rows, anchors)]
    return most[0] * most[1] * rows.shape[1] < 1 << 53


def _first(ids: np.ndarray, scores: np.ndarray, places: np.ndarray, count: int) -> np.ndarray:
    """The first ``count`` of ``places`` by falling score, then id."""
    if len(places) > 4 * count:
        least = np.partition(scores[places], len(places) - count)[len(places) - count]
        places = places[scores[places] >= least]
    return places[np.lexsort((ids[places], -scores[places]))[:count]]


def _scored_against(anchors: list[tuple], pick: Callable) -> Callable:
    """Scores each matrix of rows against ``anchors`` and yields what ``pick`` keeps.

    An anchor is its id, its label, its vector and its positives' scores.
    """

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        by_width: dict[int, list[tuple]] = {}
        for anchor in anchors:
            by_width.setdefault(len(anchor[2]), []).append(anchor)
        for rows, (ids, labels) in unpacked(batches):
            own = by_width.get(rows.shape[1], [])
            for begin in range(0, len(own), _SLICE):
                some = own[begin : begin + _SLICE]
                vectors = np.array([anchor[2] for anchor in some], dtype=np.int64)
                kind = np.float64 if _exact_floats(rows, vectors) else np.int64
                products = (vectors.astype(kind) @ rows.T.astype(kind)).astype(np.int64)
                found = [
                    (np.full(len(places), anchor[0]), -scores[places], ids[places])
                    for anchor, scores in zip(some, products)
                    if len(places := pick(anchor, ids, labels, scores))
                ]
                if found:
                    anchor_ids, falls, vec_ids = map(np.concatenate, zip(*found))
                    yield pa.RecordBatch.from_arrays([pa.array(anchor_ids), pa.array(falls), pa.array(vec_ids)], names=["anchor_id", "fall", "vec_id"])

    return score


def _positives(mining: Mining) -> Callable:
    def pick(anchor: tuple, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        same = np.flatnonzero((labels == anchor[1]) & (ids != anchor[0]))
        return _first(ids, scores, same, mining.positives)

    return pick


def _within(positive: int, scores: np.ndarray | int, mining: Mining) -> np.ndarray | bool:
    """Which scores lie in the positive's window; its ends are rounded inwards to integers."""
    return (-(-mining.low * positive // 100) <= scores) & (scores <= mining.high * positive // 100)


def _negatives(mining: Mining) -> Callable:
    def pick(anchor: tuple, ids: np.ndarray, labels: np.ndarray, scores: np.ndarray) -> np.ndarray:
        others = np.flatnonzero(labels != anchor[1])
        windows = [others[_within(positive, scores[others], mining)] for positive in set(anchor[3])]
        kept = [_first(ids, scores, places, mining.negatives) for places in windows]
        return np.unique(np.concatenate(kept)) if kept else others[:0]

    return pick


def _windows(mining: Mining):
    """Hands out the negatives of a sorted partition."""

    def hand_out(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchor, windows = None, []
        for batch in batches:
            found = []
            for anchor_id, fall, is_negative, vec_id in zip(*(column.to_pylist() for column in batch.columns)):
                if anchor_id != anchor:
                    anchor, windows = anchor_id, []
                if not is_negative:
                    windows.append([vec_id, -fall, 0])
                    continue
                for window in windows:
                    positive_id, positive, handed = window
                    if handed < mining.negatives and _within(positive, -fall, mining):
                        window[2] += 1
                        found.append((anchor, positive_id, handed + 1, vec_id, positive, -fall))
            kinds = [pa.int64(), pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.int64()]
            columns = zip(*found) if found else [[]] * 6
            names = ["anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score"]
            yield pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], names=names)

    return hand_out


def mine_negatives(rows: DataFrame, is_anchor: Column, mining: Mining = Mining()) -> DataFrame:
    """The hardest negatives of each anchor and positive.

    ``rows`` has a long ``vec_id``, an integer ``label`` and ``vector``, an array of long;
    ``is_anchor`` marks the anchors among them. A score is the inner product of two vectors. Higher
    ones come first, and of equal ones the smaller id. Returns ``anchor_id``, ``positive_id``,
    ``rank`` (from 1), ``negative_id``, ``positive_score`` and ``negative_score``.

    Rows with a null id, label or vector, an empty vector or a null in it take no part. Of rows with
    one id, the first by label and vector counts. Vectors of different widths don't meet. Positives
    without a negative in their window give no rows, as do all that score below 0.
    """
    clean = usable_vectors(rows.select("vec_id", F.col("label").cast("long").alias("label"), "vector", is_anchor.alias("is_anchor")))
    single = (
        clean.where("vec_id IS NOT NULL AND label IS NOT NULL")
        .groupBy("vec_id").agg(F.min(F.struct("label", "vector", "is_anchor")).alias("row"))
        .select("vec_id", "row.*")
    )
    single = stored(single, "mining-rows")
    matrices = stored(packed(single, ("vec_id", "label")), "mining-matrices")
    anchors = single.where("is_anchor")
    size = anchors.agg(F.sum(8 * F.size("vector"))).first()[0] or 0
    parts = 1 + size // _PART_BYTES
    part = F.pmod(F.xxhash64("vec_id"), F.lit(parts))

    def scored(asked: DataFrame, pick: Callable) -> DataFrame:
        asked = asked.withColumn("part", part)
        layout = "anchor_id long, fall long, vec_id long"
        # Each part is bounded, whatever the number of anchors.
        held = (asked.where(F.col("part") == i).select("vec_id", "label", "vector", "scores").collect() for i in range(parts))
        return reduce(
            DataFrame.unionByName,
            [matrices.mapInArrow(_scored_against([tuple(row) for row in some], pick), layout) for some in held],
        )

    best = Window.partitionBy("anchor_id").orderBy("fall", "vec_id")
    own = scored(anchors.withColumn("scores", F.lit(None)), _positives(mining))
    positives = stored(
        own.withColumn("place", F.row_number().over(best)).where(F.col("place") <= mining.positives).drop("place"),
        "mining-positives",
    )
    wanted = positives.groupBy(F.col("anchor_id").alias("vec_id")).agg(F.collect_list(-F.col("fall")).alias("scores"))
    negatives = scored(anchors.join(wanted, "vec_id"), _negatives(mining))
    both = positives.withColumn("is_negative", F.lit(False)).unionByName(negatives.withColumn("is_negative", F.lit(True)))
    return (
        both.select("anchor_id", "fall", "is_negative", "vec_id")
        .repartition("anchor_id")
        .sortWithinPartitions("anchor_id", "fall", "is_negative", "vec_id")
        .mapInArrow(
            _windows(mining),
            "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long",
        )
    )
