"""Language identification that allows for mixed documents.

Character trigram counts of labelled documents give one distribution per language. For each
document, expectation-maximisation estimates in which proportions the languages explain its
trigrams. Languages that don't raise the likelihood by more than a penalty are left out.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_SLOTS = 1 << 14
UNKNOWN = "und"


@dataclass(frozen=True)
class LanguageModel:
    """Probabilities of the hashed trigrams, one row of 128 KB per language."""

    languages: list[str]
    probabilities: np.ndarray


def trigram_counts(text: str) -> np.ndarray:
    """Counts of the text's character trigrams in lower case, hashed to a fixed number of slots."""
    codes = np.frombuffer(f" {text.lower()} ".encode("utf-32-le", "replace"), dtype="<u4")
    mixed = codes[:-2] * np.uint32(0x9E3779B1) + codes[1:-1] * np.uint32(0x85EBCA77) + codes[2:] * np.uint32(0xC2B2AE3D)
    mixed ^= mixed >> np.uint32(15)
    mixed *= np.uint32(0x2C1B3C6D)
    return np.bincount(mixed >> np.uint32(18), minlength=_SLOTS)


def _slot_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each task's counts by language, added up before the shuffle."""
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        for lang, text in zip(batch.column(0).to_pylist(), batch.column(1)):
            counts = trigram_counts(text.as_py())
            totals[lang] = totals[lang] + counts if lang in totals else counts
    for lang, counts in totals.items():
        slots = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays(
            [pa.array([lang] * len(slots), pa.string()), pa.array(slots, pa.int32()), pa.array(counts[slots], pa.int64())],
            names=["lang", "slot", "n"],
        )


def learn_languages(labelled: DataFrame) -> LanguageModel:
    """Fit the model on all rows with a text and a ``lang``."""
    known = labelled.where("lang IS NOT NULL AND text IS NOT NULL").select("lang", "text")
    counts = known.mapInArrow(_slot_counts, "lang string, slot int, n long").groupBy("lang", "slot").agg(F.sum("n").alias("n"))
    found = counts.toPandas()  # as many rows as the model has numbers
    languages = sorted(found["lang"].unique())
    table = np.full((len(languages), _SLOTS), 0.5)
    table[np.searchsorted(languages, found["lang"]), found["slot"]] += found["n"]
    return LanguageModel(languages, table / table.sum(axis=1, keepdims=True))


def _fit(likelihood: np.ndarray, counts: np.ndarray, shares: np.ndarray, steps: int = 25) -> tuple[np.ndarray, float]:
    """Shares of the languages by expectation-maximisation, and their log-likelihood."""
    total = counts.sum()
    for _ in range(steps):
        mixed = shares @ likelihood
        moved = shares * (likelihood @ (counts / mixed)) / total
        done = np.abs(moved - shares).max() < 1e-3
        shares = moved
        if done:
            break
    return shares, float(counts @ np.log(shares @ likelihood))


def language_shares(text: str | None, model: LanguageModel) -> dict[str, float]:
    """The text's languages and their shares; none without any letter or without a model."""
    if not text or not model.languages or not any(map(str.isalpha, text)):
        return {}
    counts = trigram_counts(text)
    slots = np.flatnonzero(counts)
    counts = counts[slots].astype(np.float64)
    likelihood = model.probabilities[:, slots]
    held = np.arange(len(model.languages))
    shares, best = _fit(likelihood, counts, np.full(len(held), 1 / len(held)))
    # Overlapping trigrams hold about a third as much evidence as independent ones.
    penalty = 1.5 * np.log(counts.sum() + 1)
    while len(held) > 1:
        fewer = np.delete(np.arange(len(held)), shares.argmin())
        start = shares[fewer] + 1e-6
        trial, value = _fit(likelihood[held[fewer]], counts, start / start.sum())
        if value + penalty < best:
            break
        held, shares, best = held[fewer], trial, value
    order = np.argsort(-shares, kind="stable")
    return {model.languages[held[i]]: float(min(1.0, shares[i])) for i in order}


def identify_languages(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """``documents`` with ``lang_pred``, ``score`` (its share) and ``lang_shares`` (all of them).

    Only ``text`` is read. Null texts and texts without a letter are ``und`` with a score of 0.
    Other columns pass through, except any of the same names, which are replaced.
    """

    @F.arrow_udf("struct<lang_pred: string, score: double, lang_shares: array<struct<lang: string, share: double>>>")
    def predicted(texts: pa.Array) -> pa.Array:
        rows = []
        for text in texts:
            shares = language_shares(text.as_py(), model)
            first = next(iter(shares.items()), (UNKNOWN, 0.0))
            pairs = [{"lang": k, "share": v} for k, v in shares.items()]
            rows.append({"lang_pred": first[0], "score": first[1], "lang_shares": pairs})
        kind = pa.struct([("lang_pred", pa.string()), ("score", pa.float64()), ("lang_shares", pa.list_(pa.struct([("lang", pa.string()), ("share", pa.float64())])))])
        return pa.array(rows, kind)

    names = ("lang_pred", "score", "lang_shares")
    others = documents.drop(*names)
    result = max(others.columns, key=len) + "_result"  # no column has this name
    judged = others.withColumn(result, predicted("text"))
    return judged.withColumns({n: F.col(f"`{result}`.{n}") for n in names}).drop(result)


def held_out(doc_id: Column, folds: int, fold: int) -> Column:
    """Whether a document belongs to one of ``folds`` equal parts, by a checksum of its id."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % folds == fold, F.lit(False))
