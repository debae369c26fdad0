"""Integer vectors packed into matrices, so that tasks read them whole and not number by number."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_PACKED = 1 << 16  # numbers in one matrix, unless a single vector has more


def usable_vectors(rows: DataFrame) -> DataFrame:
    """``rows`` whose ``vector`` is not empty and holds no null."""
    return rows.where("vector IS NOT NULL AND size(vector) > 0 AND NOT exists(vector, x -> x IS NULL)")


def _smallest(values: np.ndarray) -> np.ndarray:
    low, high = int(values.min(initial=0)), int(values.max(initial=0))
    kind = next(k for k in (np.int16, np.int32, np.int64) if np.iinfo(k).min <= low and high <= np.iinfo(k).max)
    return values.astype(kind)


def rows_as_matrix(vectors: pa.ListArray, width: int) -> np.ndarray:
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(-1, width)


def packed(rows: DataFrame, numbers: tuple[str, ...] = ()) -> DataFrame:
    """``rows`` as matrices: ``width``, ``n``, ``bytes`` (per entry), ``matrix`` and ``numbers``.

    ``rows`` has ``vector``, an array of long, and long columns ``numbers``, whose values follow
    each other in ``numbers``. Vectors of different widths go to different matrices.
    """

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vectors = batch.column(0)
            widths = vectors.value_lengths().to_numpy(zero_copy_only=False)
            for width in np.unique(widths).tolist():
                places = np.flatnonzero(widths == width)
                for part in np.array_split(places, 1 + len(places) * width // _PACKED):
                    if len(part):
                        own = batch.take(pa.array(part))
                        matrix = _smallest(rows_as_matrix(own.column(0), width))
                        beside = [own.column(i + 1).to_numpy(zero_copy_only=False) for i in range(len(numbers))]
                        yield pa.RecordBatch.from_pydict(
                            {
                                "width": pa.array([width], pa.int32()),
                                "n": pa.array([len(part)], pa.int64()),
                                "bytes": pa.array([matrix.itemsize], pa.int32()),
                                "matrix": pa.array([matrix.tobytes()], pa.binary()),
                                "numbers": pa.array([np.array(beside, np.int64).tobytes()], pa.binary()),
                            }
                        )

    layout = "width int, n long, bytes int, matrix binary, numbers binary"
    return rows.select("vector", *numbers).mapInArrow(pack, layout)


def unpacked(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Each matrix with its numbers, one row for each of their columns."""
    for batch in batches:
        for row in range(batch.num_rows):
            width, n, size, matrix, numbers = (column[row].as_py() for column in batch.columns)
            values = np.frombuffer(matrix, f"i{size}").reshape(n, width)
            yield values, np.frombuffer(numbers, np.int64).reshape(-1, n)
