"""Score texts with an interpolated trigram model learned from the corpus.

Each word is predicted from the two words before it, from the one before it, and from its own
frequency. The three estimates are mixed. The mixture weights depend on how often the context was
seen, and expectation-maximisation learns them on texts held out from the estimates.

The counts grow with the corpus. Texts are gathered into blocks, and each block asks once for the
counts of its distinct words, pairs and triples. The requests are answered by ranges of the n-grams'
hashes, so neither a table of n-grams nor a frequent one has to fit into a task. Hashes of pairs and
triples are as long as the corpus needs: one n-gram in 100,000 shares its count with another one.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cinerank.llm.hashing import mix, word_hashes
from cinerank.llm.work import rows_per_batch, stored, work_tables_dropped

_FACTOR = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x5BD1E995)  # stands for the end of a text, which is a token too
_START = np.uint64(0x1B873593)  # stands before the end of the text before
_BLOCK = 1 << 19  # tokens after which a block of texts is closed
_SPARE_BITS = 17  # of the hashes of pairs and triples, beyond those that number them all
_RANGE = 1 << 21  # n-grams of all requests that one range of hashes should hold
_KEPT, _APART, _SCORED = 0, 1, 2


def _tokens(text: bytes | None) -> np.ndarray:
    return np.append(word_hashes(text.lower()) if text else np.empty(0, np.uint64), _END)


def _planes(values: np.ndarray) -> bytes:
    """The values' bytes by significance, without those that are 0 in all of them."""
    planes = values.astype("<u8").view(np.uint8).reshape(-1, 8).T
    used = max(1, (int(values.max(initial=0)).bit_length() + 7) // 8)
    return bytes([used]) + planes[:used].tobytes()


def _from_planes(data: bytes) -> np.ndarray:
    planes = np.frombuffer(data, np.uint8, offset=1).reshape(data[0], -1)
    values = np.zeros((planes.shape[1], 8), dtype=np.uint8)
    values[:, : data[0]] = planes.T
    return values.view("<u8").ravel()


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts of one role (kept, held apart or only scored) together, as numbers of their words."""
    held, sizes, made = {}, {}, 0

    def block(key: tuple) -> pa.RecordBatch:
        nonlocal made
        ids, tokens = zip(*held.pop(key))
        sizes.pop(key)
        words, numbers, n = np.unique(np.concatenate(tokens), return_inverse=True, return_counts=True)
        # Frequent words get small numbers, which take less space.
        by_count = np.argsort(-n, kind="stable")
        words, numbers = words[by_count], np.argsort(by_count)[numbers]
        made += 1
        columns = {
            "block": pa.array([(TaskContext.get().partitionId() << 32) + made], pa.int64()),
            "role": pa.array([key[0]], pa.int32()),
            "held_out": pa.array([key[1]], pa.bool_()),
            "doc_ids": pa.array([[i.as_py() for i in ids]], pa.list_(ids[0].type)),
            "sizes": pa.array([[len(t) for t in tokens]], pa.list_(pa.int64())),
            "words": pa.array([_planes(words)], pa.binary()),
            "numbers": pa.array([_planes(numbers)], pa.binary()),
        }
        return pa.RecordBatch.from_pydict(columns)

    for batch in batches:
        doc_ids, texts, held_out, roles = batch.columns
        for i, text, *key in zip(doc_ids, texts.cast(pa.binary()), roles.to_pylist(), held_out.to_pylist()):
            key, tokens = tuple(key), _tokens(text.as_py())
            held.setdefault(key, []).append((i, tokens))
            sizes[key] = sizes.get(key, 0) + len(tokens)
            if sizes[key] >= _BLOCK:
                yield block(key)
    for key in list(held):
        yield block(key)


@dataclass(frozen=True)
class Hashing:
    """``bits`` of the hashes of pairs and triples, and ``splits``: how often the hashes are halved
    into ranges."""

    bits: int
    splits: int

    @classmethod
    def of(cls, tokens: int) -> Hashing:
        return cls(min(63, (2 * tokens).bit_length() + _SPARE_BITS), max(1, (3 * tokens // _RANGE).bit_length()))


def _grams(words: bytes, numbers: bytes, sizes: np.ndarray, bits: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every token's word; every token's pair, then every token's triple; the texts' first tokens.

    The lowest bit tells pairs from triples.
    """
    tokens = _from_planes(words)[_from_planes(numbers)]
    firsts = np.cumsum(sizes) - sizes
    # Each text follows the end of another one, or the same sign before the first.
    before = np.concatenate(([_END], tokens[:-1]))
    earlier = np.concatenate(([_START], before[:-1]))
    earlier[firsts] = _START
    pairs = mix(before * _FACTOR + tokens)
    triples = mix(mix(earlier * _FACTOR + before) * _FACTOR + tokens)
    unused, one = np.uint64(64 - bits), np.uint64(1)
    return tokens, np.concatenate(((pairs >> unused) << one, (triples >> unused) << one | one)), firsts


def _requests(hashing: Hashing):
    """Each block's distinct n-grams, with their counts in it, by range of their hashes.

    The ranges of words come before those of pairs and triples.
    """

    def request(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        inner = np.arange(1, 1 << hashing.splits, dtype=np.uint64)
        for batch in batches:
            for block, role, words, numbers, sizes in zip(*batch.columns):
                tokens, others, _ = _grams(words.as_py(), numbers.as_py(), np.array(sizes.as_py()), hashing.bits)
                found, steps, counts = [], [], []
                for first, width, values in ((0, 64, tokens), (1 << hashing.splits, hashing.bits + 1, others)):
                    grams, n = np.unique(values, return_counts=True)
                    edges = inner << np.uint64(width - hashing.splits)
                    cuts = np.concatenate(([0], np.searchsorted(grams, edges), [len(grams)]))
                    used = np.flatnonzero(np.diff(cuts))
                    found += (first + used).tolist()
                    steps += [np.diff(grams[cuts[r] : cuts[r + 1]], prepend=np.uint64(0)) for r in used]
                    counts += [n[cuts[r] : cuts[r + 1]] for r in used]
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(found, pa.int64()),
                        pa.array([block.as_py()] * len(found), pa.int64()),
                        pa.array([role.as_py()] * len(found), pa.int32()),
                        pa.array([_planes(s) for s in steps], pa.binary()),
                        pa.array([_planes(c) if role.as_py() != _SCORED else None for c in counts], pa.binary()),
                    ],
                    names=["range", "block", "role", "grams", "counts"],
                )

    return request


def _answers(hashing: Hashing):
    """The corpus counts of the n-grams that each block asked for, in the same order.

    Blocks held apart also get the counts without texts like them. ``tokens`` and ``vocabulary``
    are totals of the range, given once.
    """

    def answer(requests: pa.Table) -> pa.Table:
        blocks, roles = requests["block"].to_pylist(), requests["role"].to_pylist()
        asked = [np.cumsum(_from_planes(g.as_py()), dtype=np.uint64) for g in requests["grams"]]
        cuts = np.cumsum([0, *map(len, asked)])
        grams, at = np.unique(np.concatenate(asked), return_inverse=True)
        totals = np.zeros((2, len(grams)), dtype=np.uint64)
        for i, counts in enumerate(requests["counts"]):
            if roles[i] != _SCORED:
                # The n-grams of one request are distinct.
                totals[roles[i], at[cuts[i] : cuts[i + 1]]] += _from_planes(counts.as_py())
        kept, total = totals[_KEPT], totals.sum(axis=0)
        single = total if requests["range"][0].as_py() < 1 << hashing.splits else total[:0]
        places = [at[cuts[i] : cuts[i + 1]] for i in range(len(blocks))]
        none = [0] * (len(blocks) - 1)
        return pa.table(
            {
                "block": pa.array(blocks, pa.int64()),
                "range": requests["range"],
                "total": pa.array([_planes(total[p]) for p in places], pa.binary()),
                "kept": pa.array([_planes(kept[p]) if r == _APART else None for p, r in zip(places, roles)], pa.binary()),
                "tokens": pa.array([int(single.sum()), *none], pa.int64()),
                "vocabulary": pa.array([int((single > 0).sum()), *none], pa.int64()),
            }
        )

    return answer


@dataclass(frozen=True)
class Estimates:
    """For each token: its probability after two words, after one and on its own, the bucket of
    its context's frequency, and its word's count."""

    mixed: np.ndarray
    buckets: np.ndarray
    counts: np.ndarray


def estimates(counts: np.ndarray, firsts: np.ndarray, ends: int, tokens: int, vocabulary: int) -> Estimates:
    """``counts``: rows of the tokens' word, pair and triple counts. ``ends``: texts behind them."""
    single, pair, triple = counts
    before = np.concatenate(([ends], single[:-1]))
    before[firsts] = ends
    context = np.concatenate(([ends], pair[:-1]))
    context[firsts] = ends
    alone = (single + 0.5) / (tokens + 0.5 * (vocabulary + 1))
    # A context that was never seen has no estimate of its own; its place goes to the shorter one.
    after_one = np.where(before > 0, pair / np.maximum(before, 1), alone)
    after_two = np.where(context > 0, triple / np.maximum(context, 1), after_one)
    bucket = np.where(context > 0, 64 + np.log2(np.maximum(context, 1)), np.log2(before + 1)).astype(np.int64)
    return Estimates(np.stack((after_two, after_one, alone), axis=1), bucket, single)


def mixture_weights(buckets: np.ndarray, mixed: np.ndarray, n: np.ndarray, steps: int = 50) -> np.ndarray:
    """Weights of the three estimates for each bucket that make ``n`` tokens of each row likeliest."""
    weights = np.full((128, 3), 1 / 3)
    for _ in range(steps):
        share = weights[buckets] * mixed
        share *= (n / share.sum(axis=1))[:, None]
        totals = np.full((128, 3), 1e-3)
        np.add.at(totals, buckets, share)
        weights = totals / totals.sum(axis=1, keepdims=True)
    return weights


def _counted(batch: pa.RecordBatch, column: str, bits: int) -> Iterator[tuple[dict, np.ndarray, np.ndarray]]:
    """Each block with its tokens' word, pair and triple counts and its texts' first tokens."""
    for i in range(batch.num_rows):
        row = batch.slice(i, 1).to_pylist()[0]
        tokens, others, firsts = _grams(row["words"], row["numbers"], np.array(row["sizes"]), bits)
        answers = sorted(row["answers"], key=lambda a: a["range"])
        counts = np.concatenate([_from_planes(a[column]) for a in answers]).astype(np.int64)
        words, word_of = np.unique(tokens, return_inverse=True)
        other_of = len(words) + np.unique(others, return_inverse=True)[1]
        yield row, counts[np.concatenate((word_of, other_of))].reshape(3, -1), firsts


def _profile(tokens: int, vocabulary: int, bits: int):
    """How many tokens held apart have which estimates, in steps of half a power of two."""

    def profile(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, counts, firsts in _counted(batch, "kept", bits):
                # The last token of a block is the end of a text.
                found = estimates(counts, firsts, counts[0, -1], tokens, vocabulary)
                with np.errstate(divide="ignore"):
                    steps = np.maximum(np.round(-2 * np.log2(found.mixed)), 0)
                steps = np.where(found.mixed > 0, np.minimum(steps, 254), 255).astype(np.int64)
                keys, n = np.unique(
                    (found.buckets << 24) + (steps[:, 0] << 16) + (steps[:, 1] << 8) + steps[:, 2], return_counts=True
                )
                yield pa.RecordBatch.from_arrays([pa.array(keys), pa.array(n)], names=["key", "n"])

    return profile


def _scores(weights: np.ndarray, tokens: int, vocabulary: int, bits: int):
    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        smoothed = np.log10(tokens + 0.5 * (vocabulary + 1))
        for batch in batches:
            doc_ids = batch.column("doc_ids")
            for i, (row, counts, firsts) in enumerate(_counted(batch, "total", bits)):
                found = estimates(counts, firsts, counts[0, -1], tokens, vocabulary)
                model = np.log10((weights[found.buckets] * found.mixed).sum(axis=1))
                yield pa.RecordBatch.from_arrays(
                    [
                        doc_ids[i].values,
                        pa.array([row["held_out"]] * len(firsts), pa.bool_()),
                        pa.array(row["sizes"], pa.int64()),
                        pa.array(np.add.reduceat((found.counts > 0).astype(np.int64), firsts)),
                        pa.array([tokens] * len(firsts), pa.int64()),
                        pa.array(np.add.reduceat(np.log10(found.counts + 0.5) - smoothed, firsts)),
                        pa.array(np.add.reduceat(model, firsts)),
                    ],
                    names=["doc_id", "held_out", "n_tokens", "n_known", "train_tokens", "base_score", "score"],
                )

    return score


def _scored(documents: DataFrame, is_held_out: Column) -> DataFrame:
    # Equal texts are held apart together, so that no text is predicted from its own copy.
    apart = F.coalesce(F.pmod(F.xxhash64("text"), F.lit(10)) == 0, F.lit(False))
    role = F.when(~F.col("held_out"), F.when(apart, _APART).otherwise(_KEPT)).otherwise(_SCORED)
    marked = documents.select("doc_id", "text", is_held_out.alias("held_out")).withColumn("role", role)
    id_type = documents.schema["doc_id"].dataType.simpleString()
    layout = (
        f"block long, role int, held_out boolean, doc_ids array<{id_type}>, sizes array<long>, words binary, "
        "numbers binary"
    )
    blocks = stored(marked.mapInArrow(_blocks, layout), "scoring-blocks")
    size = blocks.agg(F.sum(F.aggregate("sizes", F.lit(0).cast("long"), lambda a, b: a + b))).first()[0] or 0
    hashing = Hashing.of(size)
    requests = blocks.select("block", "role", "words", "numbers", "sizes").mapInArrow(
        _requests(hashing),
        "range long, block long, role int, grams binary, counts binary",
    )
    answers = stored(
        requests.groupBy("range").applyInArrow(
            _answers(hashing), "block long, range long, total binary, kept binary, tokens long, vocabulary long"
        ),
        "scoring-counts",
    )
    known = answers.agg(F.sum("tokens").alias("tokens"), F.sum("vocabulary").alias("vocabulary")).first()
    tokens, vocabulary = known["tokens"] or 0, known["vocabulary"] or 0

    def answered(column: str, some: DataFrame) -> DataFrame:
        own = answers.where(F.col(column).isNotNull()).groupBy("block")
        return some.join(own.agg(F.collect_list(F.struct("range", column)).alias("answers")), "block")

    # Each row holds a block of texts.
    with rows_per_batch(documents.sparkSession, 1):
        profile = (
            answered("kept", blocks.where(F.col("role") == _APART))
            .mapInArrow(_profile(tokens, vocabulary, hashing.bits), "key long, n long")
            .groupBy("key").agg(F.sum("n").alias("n")).toPandas()
        )
        key = profile["key"].to_numpy(np.int64)
        steps = np.stack([(key >> shift) & 255 for shift in (16, 8, 0)], axis=1)
        weights = mixture_weights(key >> 24, np.where(steps < 255, 2.0 ** (-steps / 2), 0), profile["n"].to_numpy(float))
        scores = (
            f"doc_id {id_type}, held_out boolean, n_tokens long, n_known long, train_tokens long, base_score double, "
            "score double"
        )
        return stored(answered("total", blocks).mapInArrow(_scores(weights, tokens, vocabulary, hashing.bits), scores), "scores")


def score_documents(documents: DataFrame, is_held_out: Column) -> DataFrame:
    """Scores of every row of ``documents`` under a model of the rows that aren't held out.

    Returns ``doc_id``, ``held_out``, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``
    (smoothed single words) and ``score`` (the model), both log10 probabilities of the text. Words
    are compared with A-Z in lower case, and the end of a text is a token. A null text counts as
    empty: its one token is the end. Repeated rows are scored alike. Without training rows all
    words are equally unlikely. An empty table gives no rows.
    """
    with work_tables_dropped(documents.sparkSession, "scores"):
        return _scored(documents, is_held_out)
