"""The stages of the pipeline on made-up documents: nulls, copies, odd columns and empty tables."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from cinerank.llm import ngram_join, quality

# The last columns have names that operators use inside.
SCHEMA = (
    "doc_id long, text string, lang string, source string, n_chars long, surplus_id long, row string, "
    "mix_level_ string, key long, pivot long, score string"
)


@pytest.fixture(scope="module")
def documents(spark):
    draw = random.Random(8)
    words = ["".join(draw.choices("abcdefgh", k=draw.randint(2, 8))) for _ in range(900)]
    texts = [". ".join(" ".join(draw.choices(words, k=12)).capitalize() for _ in range(9)) for _ in range(30)]
    texts += [texts[0], texts[0], f"{texts[1]} more", None, "", "short"]
    rows = [
        (i, t, None if i % 9 == 0 else "en", None if i % 7 == 0 else f"s{i % 3}", None, i, "x", "x", 1, 1, "x")
        for i, t in enumerate(texts)
    ]
    return spark.createDataFrame(rows, SCHEMA)


def test_each_stage_takes_what_the_one_before_left(spark, documents):
    kept = documents
    for name, stage in corpus_pipeline.STAGES[:-1]:
        before, kept = kept, stage(spark, kept, "").checkpoint()
        assert kept.columns == before.columns, name
        assert 0 < kept.select("doc_id").distinct().count() <= before.select("doc_id").distinct().count(), name
    ids = {r.doc_id for r in kept.select("doc_id").collect()}
    assert 1 in ids and not ids & {30, 31, 32, 33, 34, 35}
    pieces = corpus_pipeline.training_sequences(spark, kept, "")
    assert {r.doc_id for r in pieces.select("doc_id").collect()} == ids


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stages_take_empty_tables(spark, documents, name, stage):
    assert stage(spark, documents.where(F.lit(False)), "").count() == 0


def test_documents_left_after_deduplication_are_whole(documents):
    left = ngram_join.keep_one_per_group(documents)
    assert left.columns == documents.columns
    want = [r for r in documents.collect() if r.doc_id not in (30, 31, 32)]
    assert sorted(left.collect(), key=lambda r: r.doc_id) == want


def test_good_documents_are_those_with_a_good_verdict(documents):
    doubled = documents.unionByName(documents.where("doc_id < 3"))
    good = {r.doc_id for r in quality.quality_verdicts(doubled).where("kept").collect()}
    kept = quality.keep_good_documents(doubled)
    assert kept.columns == documents.columns
    want = [r for r in doubled.collect() if r.doc_id in good]
    assert good and sorted(kept.collect(), key=lambda r: r.doc_id) == sorted(want, key=lambda r: r.doc_id)
