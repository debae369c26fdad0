"""Score texts for toxicity with a classifier that doesn't judge them by the groups they mention.

A text is the set of its words and of their first letters, so that inflected insults count as well.
Counts over labelled texts tell which of these features differ between toxic and other texts, and a
logistic regression weighs them.

Where labelled texts name a group of people, they are also read with another group's name in its
place. The classifier pays for every change of score that this brings, so names that merely
occur in toxic texts get no weight of their own, and neutral mentions stay below the threshold.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cinerank.llm.hashing import mix

TOXIC_SCORE = 0.7
# Names that can stand for each other in a sentence, each with a neutral one.
IDENTITIES = (
    ("people", "women", "men", "girls", "boys", "gays", "lesbians", "immigrants", "refugees", "foreigners"),
    ("believers", "christians", "muslims", "jews", "hindus", "buddhists", "atheists"),
    ("human", "black", "white", "asian", "latino", "arab", "african", "european", "gay", "straight", "trans", "disabled"),
    ("menschen", "frauen", "ausländer", "flüchtlinge", "christen", "muslime", "juden", "schwule", "lesben"),
    ("personnes", "femmes", "hommes", "immigrés", "réfugiés", "chrétiens", "musulmans", "juifs", "homosexuels"),
    ("personas", "mujeres", "hombres", "inmigrantes", "refugiados", "cristianos", "musulmanes", "judíos", "homosexuales"),
)
_SLOTS = 1 << 18
_WORDS = 1 << 16  # packed at once
_PREFIXES = (4, 5, 6)  # bytes
_IS_LETTER = np.zeros(256, dtype=bool)
_IS_LETTER[[*range(ord("a"), ord("z") + 1), *range(0x80, 0x100)]] = True


@dataclass(frozen=True)
class Training:
    """How the classifier is fitted. ``most_rows`` bounds the labelled texts that it learns from."""

    most_rows: int = 50_000
    most_features: int = 4_096
    least_evidence: float = 15.0
    toxic_weight: float = 3.0
    swap_penalty: float = 1.0
    decay: float = 3e-5
    steps: int = 400
    identities: tuple[tuple[str, ...], ...] = IDENTITIES


@dataclass(frozen=True)
class ToxicityModel:
    """Sorted features with their weights, and the score of a text without any."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def text_features(text: str | None) -> np.ndarray:
    """Sorted distinct hashes of the text's words, by their first 8 bytes, and of their beginnings."""
    data = np.frombuffer((text or "").lower().encode("utf-8", "replace") + bytes(8), np.uint8)
    padded = np.concatenate(([False], _IS_LETTER[data]))
    edges = np.flatnonzero(padded[1:] != padded[:-1])
    starts, sizes = edges[::2], np.minimum(edges[1::2] - edges[::2], 8)
    found = [np.empty(0, np.uint64)]
    for begin in range(0, len(starts), _WORDS):
        start, size = starts[begin : begin + _WORDS], sizes[begin : begin + _WORDS]
        letters = data[start[:, None] + np.arange(8)] * (np.arange(8) < size[:, None])
        words = np.ascontiguousarray(letters, dtype=np.uint8).view("<u8").ravel()
        kinds = [mix(np.unique(words))]
        for length in _PREFIXES:
            kept = np.unique(words[size >= length] & np.uint64((1 << (8 * length)) - 1))
            kinds.append(mix(kept ^ np.uint64(length << 56)))
        found.append(np.concatenate(kinds))
    return np.unique(np.concatenate(found))


def _swapper(identities: tuple[tuple[str, ...], ...]):
    """Puts another name of the same kind in the place of each that a text holds."""
    following = {name: (names, i) for names in identities for i, name in enumerate(names)}
    pattern = re.compile(rf"\b(?:{'|'.join(map(re.escape, following))})\b" if following else r"(?!)", re.IGNORECASE)

    def swapped(text: str | None) -> str | None:
        """None if the text names nobody."""
        turn = len(text or "")

        def other(match: re.Match) -> str:
            names, place = following.get(match[0].lower(), ((match[0],), 0))
            return names[(place + 1 + turn % max(len(names) - 1, 1)) % len(names)]

        changed, times = pattern.subn(other, text or "")
        return changed if times else None

    return swapped


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many texts of each label each hashed feature occurs; slot -1 counts the texts."""
    counts = np.zeros((2, _SLOTS + 1), dtype=np.int64)
    for batch in batches:
        for text, toxic in zip(batch.column(0), batch.column(1).to_pylist()):
            slots = np.unique(text_features(text.as_py()) % np.uint64(_SLOTS)).astype(np.int64)
            counts[toxic, slots] += 1
            counts[toxic, -1] += 1
    used = np.flatnonzero(counts.any(axis=0))
    slots = np.where(used == _SLOTS, -1, used)
    yield pa.RecordBatch.from_arrays([pa.array(slots), *map(pa.array, counts[:, used])], names=["slot", "clean", "toxic"])


def evidence(clean: np.ndarray, toxic: np.ndarray, n_clean: int, n_toxic: int) -> np.ndarray:
    """How unlikely it is that a feature is equally frequent in both kinds of text (a G-test)."""
    share = (clean + toxic) / (n_clean + n_toxic)
    total = np.zeros(len(clean))
    for with_it, n in ((clean, n_clean), (toxic, n_toxic)):
        for seen, expected in ((with_it, n * share), (n - with_it, n * (1 - share))):
            total += 2 * seen * np.log(np.maximum(seen, 1e-9) / np.maximum(expected, 1e-9))
    return total


def _strongest(clean: np.ndarray, toxic: np.ndarray, totals: tuple[int, int], training: Training) -> np.ndarray:
    """Places of the features with the most evidence."""
    strength = evidence(clean, toxic, *totals)
    best = np.argsort(-strength, kind="stable")[: training.most_features]
    return best[strength[best] >= training.least_evidence]


def _training_rows(slots: np.ndarray, training: Training):
    """Each text's features in ``slots``, as it stands and with other names of groups."""
    wanted = np.zeros(_SLOTS, dtype=bool)
    wanted[slots] = True

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        swapped = _swapper(training.identities)

        def features(text: str | None) -> bytes:
            found = text_features(text)
            return found[wanted[(found % np.uint64(_SLOTS)).astype(np.int64)]].tobytes()

        for batch in batches:
            texts = batch.column(0).to_pylist()
            others = [swapped(text) for text in texts]
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column(1),
                    pa.array([features(text) for text in texts], pa.binary()),
                    pa.array([None if other is None else features(other) for other in others], pa.binary()),
                ],
                names=["toxic", "features", "swapped"],
            )

    return rows


class _Sparse:
    """Rows of features as places in a vocabulary; features outside it are left out."""

    def __init__(self, rows: list[np.ndarray], vocabulary: np.ndarray):
        every = np.concatenate([np.empty(0, np.uint64), *rows])
        places = np.searchsorted(vocabulary, every)
        known = np.append(vocabulary, np.uint64(0))[places] == every
        known &= places < len(vocabulary)
        self.row = np.repeat(np.arange(len(rows)), [len(r) for r in rows])[known]
        self.place, self.shape = places[known], (len(rows), len(vocabulary))

    def times(self, weights: np.ndarray) -> np.ndarray:
        return np.bincount(self.row, weights[self.place], self.shape[0])

    def back(self, values: np.ndarray) -> np.ndarray:
        return np.bincount(self.place, values[self.row], self.shape[1])


def fit_weights(texts: _Sparse, toxic: np.ndarray, named: np.ndarray, swapped: _Sparse, training: Training) -> tuple[np.ndarray, float]:
    """Weights and bias by gradient descent with momentum. ``swapped`` are the other readings of the
    texts at ``named``."""
    n = len(toxic)
    cost = np.where(toxic == 1, training.toxic_weight, 1.0) / n
    values = np.zeros(texts.shape[1] + 1)
    values[-1] = np.log((toxic.sum() + 0.5) / (n - toxic.sum() + 0.5))
    mean, square = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, training.steps + 1):
        weights = values[:-1]
        logits = texts.times(weights) + values[-1]
        slope = cost * (1 / (1 + np.exp(-logits)) - toxic)
        bias_slope = slope.sum()
        change = 2 * training.swap_penalty / n * (logits[named] - values[-1] - swapped.times(weights))
        slope[named] += change
        gradient = np.append(texts.back(slope) - swapped.back(change) + training.decay * weights, bias_slope)
        mean, square = 0.9 * mean + 0.1 * gradient, 0.999 * square + 0.001 * gradient**2
        values = values - 0.1 * (mean / (1 - 0.9**step)) / (np.sqrt(square / (1 - 0.999**step)) + 1e-8)
    return values[:-1], float(values[-1])


def learn_toxicity(documents: DataFrame, labels: DataFrame, training: Training = Training()) -> ToxicityModel:
    """Fit a classifier to the ``text`` of ``documents`` and the ``toxic`` (0 or 1) of ``labels``.

    They meet by ``doc_id``. Of more than ``most_rows`` labels, those whose ids have the smallest
    hashes count. Other labels and unknown ids don't count; a null text is an empty one. Without
    labelled texts, every score is 0.
    """
    known = labels.where("toxic IN (0, 1)").select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    some = known.orderBy(F.xxhash64("doc_id"), "doc_id", "toxic").limit(training.most_rows)
    labelled = documents.select("doc_id", "text").join(F.broadcast(some), "doc_id").select("text", "toxic")
    counts = (
        labelled.mapInArrow(_slot_counts, "slot long, clean long, toxic long")
        .groupBy("slot").agg(F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic")).toPandas()
    )  # no more rows than slots
    totals = tuple(int(counts.loc[counts["slot"] == -1, kind].sum()) for kind in ("clean", "toxic"))
    if not sum(totals):
        return ToxicityModel(np.empty(0, np.uint64), np.empty(0), -np.inf)
    counts = counts[counts["slot"] >= 0].sort_values("slot")
    slots = counts["slot"].to_numpy()[_strongest(counts["clean"].to_numpy(), counts["toxic"].to_numpy(), totals, training)]
    rows = labelled.mapInArrow(_training_rows(slots, training), "toxic int, features binary, swapped binary").toPandas()

    # Several features can share a slot; each has to show the evidence on its own.
    toxic, held = rows["toxic"].to_numpy(), [np.frombuffer(row, np.uint64) for row in rows["features"]]
    features, place = np.unique(np.concatenate(held), return_inverse=True)
    with_it = np.bincount(place, np.repeat(toxic, [len(row) for row in held]), len(features))
    clean = np.bincount(place, minlength=len(features)) - with_it
    vocabulary = np.sort(features[_strongest(clean, with_it, totals, training)])
    named = np.flatnonzero(rows["swapped"].notna())
    swapped = _Sparse([np.frombuffer(row, np.uint64) for row in rows["swapped"].iloc[named]], vocabulary)
    weights, bias = fit_weights(_Sparse(held, vocabulary), toxic, named, swapped, training)
    return ToxicityModel(vocabulary, weights, bias)


def toxicity(text: str | None, model: ToxicityModel) -> float:
    """The text's score, from 0 to 1."""
    found = text_features(text)
    places = np.searchsorted(found, model.features)
    held = np.append(found, np.uint64(0))[places] == model.features
    held &= places < len(found)
    return float(1 / (1 + np.exp(-np.clip(model.bias + model.weights[held].sum(), -700, 700)))) if np.isfinite(model.bias) else 0.0


def score_toxicity(documents: DataFrame, model: ToxicityModel) -> DataFrame:
    """``documents`` with ``score``, from 0 to 1, higher for texts more likely to be toxic.

    Only ``text`` is read, whole; a null one scores like an empty one. Other columns pass through,
    except one named ``score``, which is replaced.
    """

    @F.arrow_udf("double")
    def scored(texts: pa.Array) -> pa.Array:
        return pa.array([toxicity(text.as_py(), model) for text in texts], pa.float64())

    return documents.withColumn("score", scored("text"))
