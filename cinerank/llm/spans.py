"""Remove passages that an earlier document already holds, by hashing runs of sentences.

From every sentence on, and up to every sentence, the shortest run of consecutive sentences with
enough words is hashed. Two or more whole sentences need fewer words than a single one, so that a
passage is also found when its first and last sentence are joined to other text. A run that occurs in several places is kept in the first one, by document
id and position, and its sentences are removed everywhere else. Runs overlap, so a long repeated
passage is covered whole.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.hashing import mix, words
from cinerank.llm.work import stored
from cinerank.operators.joins import small_side

_FACTOR = 0x9E3779B97F4A7C15
_INVERSE = pow(_FACTOR, -1, 1 << 64)
_JOINED_WORDS = 12  # words that make two or more whole sentences a run
_ENDS = np.zeros(256, dtype=bool)
_ENDS[list(b".!?")] = True


def sentence_runs(text: bytes, least_words: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The text's runs as hashes, first sentences and ends, and the sentences' first bytes.

    A sentence ends at a word that ends in ``.``, ``!`` or ``?``, or at a line end. The last entry
    of the first bytes is the text's length.
    """
    hashes, starts, ends = words(text.lower())
    none = np.empty(0, dtype=np.int64)
    if not len(hashes):
        return none.astype(np.uint64), none, none, none
    data = np.frombuffer(text, dtype=np.uint8)
    lines = np.searchsorted(np.flatnonzero(data == 0x0A), starts)
    last = _ENDS[data[ends - 1]] | np.append(lines[1:] != lines[:-1], True)
    last[-1] = True
    after = np.flatnonzero(last) + 1  # the word after each sentence
    begin = np.concatenate(([0], after[:-1]))
    firsts = np.append(starts[begin], len(text))
    # Long single sentences, and the shortest runs of several from and up to each sentence.
    count, joined = np.arange(len(begin)), min(_JOINED_WORDS, least_words)
    forward = np.maximum(np.searchsorted(after, begin + joined), count + 1)
    backward = np.minimum(np.searchsorted(begin, after - joined, side="right") - 1, count - 1)
    single = count[after - begin >= least_words]
    low = np.concatenate((single, count[forward < len(after)], backward[backward >= 0]))
    high = np.concatenate((single, forward[forward < len(after)], count[backward >= 0]))
    if not len(low):
        return none.astype(np.uint64), none, none, firsts
    low, high = np.unique(np.stack((low, high)), axis=1)
    powers = np.full(len(hashes), _FACTOR, dtype=np.uint64)
    inverse = np.full(len(hashes), _INVERSE, dtype=np.uint64)
    powers[0] = inverse[0] = 1
    powers, inverse = np.multiply.accumulate(powers), np.multiply.accumulate(inverse)
    sums = np.concatenate((np.zeros(1, np.uint64), np.cumsum(hashes * powers, dtype=np.uint64)))
    run = (sums[after[high]] - sums[begin[low]]) * inverse[begin[low]]
    return mix(run + (after[high] - begin[low]).astype(np.uint64)), low, high + 1, firsts


def without_repeats(text: bytes, elsewhere: np.ndarray, least_words: int) -> bytes:
    """The text without runs that are held ``elsewhere`` or that repeat an earlier run in it."""
    hashes, low, high, firsts = sentence_runs(text, least_words)
    if not len(hashes):
        return text
    _, first = np.unique(hashes, return_index=True)
    again = np.ones(len(hashes), dtype=bool)
    again[first] = False
    gone = again | np.isin(hashes, elsewhere)
    if not gone.any():
        return text
    # A repeat that overlaps its own first occurrence stays, so repetition never removes itself.
    change = np.zeros(len(firsts), dtype=np.int64)
    np.add.at(change, low[gone], 1)
    np.add.at(change, high[gone], -1)
    removed = np.cumsum(change)[:-1] > 0
    parts = [text[: firsts[0]]]
    parts += [text[firsts[i] : firsts[i + 1]] for i in np.flatnonzero(~removed)]
    return b"".join(parts)


def _hashed(least_words: int):
    def hashed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            runs = [
                np.unique(sentence_runs(t.as_py() or b"", least_words)[0]).view(np.int64)
                for t in batch.column(1).cast(pa.binary())
            ]
            offsets = np.concatenate(([0], np.cumsum([len(r) for r in runs]))).astype(np.int32)
            values = np.concatenate(runs) if runs else np.empty(0, np.int64)
            lists = pa.ListArray.from_arrays(pa.array(offsets), pa.array(values, pa.int64()))
            yield pa.RecordBatch.from_arrays([batch.column(0), lists], names=["doc_id", "runs"])

    return hashed


def remove_repeated_spans(documents: DataFrame, least_words: int = 25) -> DataFrame:
    """``documents`` with repeated spans cut out of ``text``.

    The first holder of a span, by ``doc_id`` and then position, keeps it. Texts without repeats
    come back byte for byte. Null texts stay null; a text made only of repeats becomes empty. Rows
    with equal ``doc_id`` count as one document and don't remove each other's text; a null
    ``doc_id`` is no earlier holder and loses nothing to others. All other columns pass through.
    An empty table gives no rows.
    """
    texts = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    runs = stored(
        texts.where("doc_id IS NOT NULL AND text IS NOT NULL").mapInArrow(
            _hashed(least_words), "doc_id long, runs array<long>"
        ),
        "span-runs",
    )
    places = runs.select("doc_id", F.explode("runs").alias("run"))
    shared = stored(
        places.groupBy("run").agg(F.min("doc_id").alias("first_id"), F.max("doc_id").alias("last_id"))
        .where("first_id < last_id").select("run", "first_id"),
        "span-shared",
    )
    later = stored(
        places.join(small_side(shared), "run").where("doc_id > first_id")
        .groupBy("doc_id").agg(F.collect_set("run").alias("span_runs")),
        "span-removals",
    ).withColumnRenamed("doc_id", "span_doc_id")

    @F.arrow_udf("string")
    def cut(text: pa.Array, elsewhere: pa.Array) -> pa.Array:
        kept = []
        for t, held in zip(text.cast(pa.binary()), elsewhere):
            known = np.array(held.as_py() or [], dtype=np.int64).view(np.uint64)
            kept.append(None if t.as_py() is None else without_repeats(t.as_py(), known, least_words))
        return pa.array(kept, pa.binary()).cast(pa.string())

    rows = documents.select(F.struct(*documents.columns).alias("row"))
    # Called nondeterministic, the function isn't run again for a later filter on the text.
    # One row holds all repeated runs of a document, so its size has no bound to broadcast it by.
    joined = rows.join(later, F.col("row.doc_id").cast("long") == F.col("span_doc_id"), "left")
    kept = [F.col("text") if c == "text" else F.col(f"row.`{c}`") for c in documents.columns]
    return joined.select("row", cut.asNondeterministic()("row.text", "span_runs").alias("text")).select(*kept)
