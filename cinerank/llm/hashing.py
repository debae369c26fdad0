"""Vectorised 64-bit hashes of the words of a text, for use inside Spark tasks.

A word is a run of bytes other than space, tab, LF, VT, FF and CR. Its hash is a polynomial
in its bytes modulo 2**64, taken for all words of a text at once as differences of prefix
sums, so no Python code runs per word.
"""

from __future__ import annotations

import numpy as np

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_BLOCK = 1 << 18


def mix(values: np.ndarray) -> np.ndarray:
    """A bijection of 64-bit integers that spreads every input bit over the output."""
    values = values ^ (values >> np.uint64(30))
    values = values * np.uint64(0xBF58476D1CE4E5B9)
    values = values ^ (values >> np.uint64(27))
    values = values * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_FACTOR))
_IS_SPACE = np.zeros(256, dtype=bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True


def _powers(base: int, count: int) -> np.ndarray:
    steps = np.full(count, base, dtype=np.uint64)
    steps[0] = 1
    return np.multiply.accumulate(steps)


_tables = {"size": 0}


def _power_tables(size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of the factor and of its inverse; kept up to the usual block size."""
    if size <= _tables["size"]:
        return _tables["up"], _tables["down"]
    up, down = _powers(_FACTOR, size + 1), _powers(_INVERSE, size + 1)
    if size <= 2 * _BLOCK:
        _tables.update(size=size, up=up, down=down)
    return up, down


def _edges(data: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    padded = np.ones(len(data) + 2, dtype=bool)
    padded[1:-1] = _IS_SPACE[data]
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    return edges[::2], edges[1::2]


def words(text: bytes) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The hash, first byte and end of each word of a UTF-8 text, in order.

    Long texts are hashed in blocks cut at white space, so the working memory stays bounded by
    the longest word.
    """
    data = np.frombuffer(text, dtype=np.uint8)
    starts, ends = _edges(data)
    hashes = np.empty(len(starts), dtype=np.uint64)
    first = 0
    while first < len(starts):
        begin = int(starts[first])
        after = max(first + 1, int(np.searchsorted(ends, begin + _BLOCK, side="right")))
        low, high = starts[first:after] - begin, ends[first:after] - begin
        size = int(high[-1])
        up, down = _power_tables(size)
        sums = np.zeros(size + 1, dtype=np.uint64)
        np.cumsum(_BYTE_VALUES[data[begin : begin + size]] * up[:size], out=sums[1:])
        hashes[first:after] = mix((sums[high] - sums[low]) * down[low])
        first = after
    return hashes, starts, ends


def word_hashes(text: bytes) -> np.ndarray:
    return words(text)[0]


def runs(sequence: np.ndarray, length: int) -> np.ndarray:
    """The hash of every run of ``length`` consecutive words; none if there are fewer."""
    if len(sequence) < length:
        return np.empty(0, dtype=np.uint64)
    count = len(sequence) - length + 1
    total = sequence[:count].copy()
    for offset in range(1, length):
        total = total * np.uint64(_FACTOR) + sequence[offset : offset + count]
    return mix(total)


def shingle_set(text: bytes | None, length: int) -> np.ndarray:
    """Sorted distinct hashes of the runs of ``length`` words, with A-Z in lower case.

    A text with fewer words has its whole word sequence as its one element; a text without
    words, or a null one, has none.
    """
    if not text:
        return np.empty(0, dtype=np.uint64)
    sequence = word_hashes(text.lower())
    if 0 < len(sequence) < length:
        return runs(sequence, len(sequence)) + np.uint64(len(sequence))
    found = np.sort(runs(sequence, length))
    if len(found) < 2:
        return found
    return found[np.concatenate(([True], found[1:] != found[:-1]))]
