"""Pack tokenized documents into training sequences by vector best fit.

A sequence has three capacities: tokens, documents and attention cost (the sum of squared piece
lengths). Pieces are placed from the longest to the shortest. Each goes to the open sequence that
can hold it under every capacity and is left with the smallest weighted norm of what remains.

Pieces of one length are interchangeable, so the choice runs over counts by length, a table no
larger than a sequence has tokens, whatever the corpus size. Each choice places a whole range of
equal pieces into a range of equal sequences. The pieces then find their places by their number
among those of their length.
"""

from __future__ import annotations

import os
import zlib
from collections import defaultdict
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.window import Window

from cinerank.llm.tokens import word_tokenizer
from cinerank.llm.work import stored


@dataclass(frozen=True)
class SequenceShape:
    """Capacities of a sequence, and their weights in the norm. By default only tokens bind:
    2048 pieces of one token cost less attention than one piece of 2048."""

    tokens: int = 2048
    documents: int = 2048
    attention: int = 2048 * 2048
    weights: tuple[float, float, float] = (1.0, 0.01, 0.01)

    def __post_init__(self):
        if self.tokens < 1 or self.documents < 1 or self.attention < self.tokens**2:
            raise ValueError("a sequence must be able to hold one full piece")


def best_fit(counts: dict[int, int], shape: SequenceShape) -> np.ndarray:
    """Placements as rows (length, first piece, pieces, first sequence, offset).

    Piece numbers count the pieces of one length; the row puts ``pieces`` of them into as many
    sequences, one each, from ``first sequence`` on. Equal pieces that fit into one sequence
    together are stacked in it, with a row for each layer.
    """
    capacity = np.array([shape.tokens, shape.documents, shape.attention], dtype=np.float64)
    scale = np.array(shape.weights) / capacity
    left = np.empty((64, 3))  # remaining capacities of each group of equal sequences
    first, size = np.zeros(64, dtype=np.int64), np.zeros(64, dtype=np.int64)
    used, sequences, rows = 0, 0, []

    def add(remaining: np.ndarray, start: int, number: int) -> None:
        nonlocal left, first, size, used
        if remaining[0] < 1 or remaining[1] < 1 or remaining[2] < 1:
            return
        if used == len(first):
            keep = np.flatnonzero(size[:used])
            left, first, size = (np.concatenate((x[keep], np.zeros_like(x))) for x in (left, first, size))
            used = len(keep)
        left[used], first[used], size[used] = remaining, start, number
        used += 1

    def stack(length: int, done: int, number: int, start: int, room: np.ndarray, most: int) -> None:
        """Fill equal sequences from ``start`` on with ``most`` pieces each, the last with the rest."""
        need = np.array([length, 1, length * length], dtype=np.float64)
        full, rest = divmod(number, most)
        for layer in range(most if full else rest):
            width = full + (layer < rest)
            rows.append((length, done, width, start, int(shape.tokens - room[0]) + layer * length))
            done += width
        if full:
            add(room - most * need, start, full)
        if rest:
            add(room - rest * need, start + full, 1)

    for length in sorted(counts, reverse=True):
        need, done, count = np.array([length, 1, length * length], dtype=np.float64), 0, counts[length]
        while done < count:
            rest = left[:used] - need
            score = np.where(
                (rest >= 0).all(axis=1) & (size[:used] > 0), ((rest * scale) ** 2).sum(axis=1), np.inf
            )
            best = int(score.argmin()) if used else -1
            # The sequence that fits best still does so with one piece more, until it is full.
            if best < 0 or not np.isfinite(score[best]):
                number, most = count - done, int((capacity // need).min())
                start, room = sequences, capacity
                sequences += -(-number // most)
            else:
                start, room = int(first[best]), left[best].copy()
                most = int((room // need).min())
                number = min(count - done, int(size[best]) * most)
                first[best] += -(-number // most)
                size[best] -= -(-number // most)
            stack(length, done, number, start, room, most)
            done += number
    return np.array(sorted(rows), dtype=np.int64).reshape(-1, 5)


def _pieces(path: str, most: int):
    """Cut each document's ids into pieces and number the pieces of each length in the task."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer, seen, task = word_tokenizer(path), defaultdict(int), TaskContext.get().partitionId()
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1).cast(pa.binary())):
                ids = np.append(tokenizer.ids(text.as_py() or b""), np.uint32(0)).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), most)):
                    part = ids[start : start + most]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part), task, seen[len(part)]))
                    seen[len(part)] += 1
            if rows:
                kinds = (pa.int64(), pa.int32(), *[pa.int64()] * 5)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(c, t) for c, t in zip(zip(*rows), kinds)],
                    names=["doc_id", "piece", "start", "length", "ids_crc32", "task", "number"],
                )

    return cut


def _placed(rows: np.ndarray):
    """Look up each piece's sequence and offset by its length and number."""
    lengths, begins = rows[:, 0], rows[:, 1]
    firsts = np.searchsorted(lengths, np.arange(lengths.max(initial=0) + 2))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, number = (np.asarray(batch.column(i)) for i in (3, 5))
            at = np.empty(len(length), dtype=np.int64)
            for value in np.unique(length):
                low, high = firsts[value], firsts[value + 1]
                mine = length == value
                at[mine] = low + np.searchsorted(begins[low:high], number[mine], side="right") - 1
            sequence = rows[at, 3] + number - rows[at, 1]
            yield pa.RecordBatch.from_arrays(
                [*batch.columns[:5], pa.array(sequence), pa.array(rows[at, 4])],
                names=["doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset"],
            )

    return place


def pack_documents(
    documents: DataFrame, tokenizer_path: str | None = None, shape: SequenceShape = SequenceShape()
) -> DataFrame:
    """One row per piece: ``doc_id``, ``piece``, ``start``, ``length``, ``ids_crc32``,
    ``sequence_id`` and ``offset``.

    Each document is its token ids and a closing 0; only documents over a sequence's tokens are
    cut. Reads ``doc_id`` and ``text``. Null and empty texts are a single 0. Repeated rows are
    packed once each. An empty table gives no rows. ``tokenizer_path`` defaults to
    ``word_bpe_49k.json`` in the folder that the TOKENIZER_DIR environment variable names.
    """
    path = tokenizer_path or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    pieces = stored(
        documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(
            _pieces(path, shape.tokens),
            "doc_id long, piece int, start long, length long, ids_crc32 long, task long, number long",
        ),
        "packing-pieces",
    )
    by_task = pieces.groupBy("length", "task").count()
    before = F.sum("count").over(Window.partitionBy("length").orderBy("task")) - F.col("count")
    offsets = stored(by_task.select("length", "task", "count", before.alias("before")), "packing-numbers")
    # At most one row for each length that a piece can have.
    counts = {r["length"]: r["n"] for r in offsets.groupBy("length").agg(F.sum("count").alias("n")).collect()}
    numbered = pieces.join(offsets.drop("count"), ["length", "task"]).select(
        "doc_id", "piece", "start", "length", "ids_crc32", (F.col("before") + F.col("number")).alias("number")
    )
    return numbered.mapInArrow(
        _placed(best_fit(counts, shape)),
        "doc_id long, piece int, start long, length long, ids_crc32 long, sequence_id long, offset long",
    )
