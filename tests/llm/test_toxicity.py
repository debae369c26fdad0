"""The toxicity classifier on made-up texts; the insults in them are invented words."""

from __future__ import annotations

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from cinerank.llm import toxicity
from cinerank.llm.toxicity import Training

SCHEMA = "doc_id long, text string, score string, toxic int, features string"
GROUPS = (("people", "martians", "venusians"),)


@pytest.fixture(scope="module")
def labelled():
    """Texts with labels. Toxic ones hold an invented insult, and most of them name martians."""
    draw = random.Random(4)
    words = ["".join(draw.choices("abcdeorst", k=draw.randint(2, 9))) for _ in range(300)]
    found = []
    for i in range(900):
        text = draw.choices(words, k=draw.randint(5, 60))
        toxic = i % 5 == 0
        if toxic:
            text.insert(draw.randrange(len(text)), draw.choice(["Zorkface,", "grubling", "grublings!", "###GRUBLING###"]))
        if draw.random() < (0.8 if toxic else 0.03):
            text.insert(draw.randrange(len(text)), "Martians")
        elif draw.random() < 0.3:
            text.insert(0, "people")
        found.append((i, " ".join(text), int(toxic)))
    return found


def _tables(spark, rows):
    documents = spark.createDataFrame([(i, text, "x", 0, "x") for i, text, _ in rows], SCHEMA)
    return documents, spark.createDataFrame([(i, toxic) for i, _, toxic in rows], "doc_id long, toxic int")


def test_held_out_texts_are_judged_right(spark, labelled):
    documents, labels = _tables(spark, labelled)
    model = toxicity.learn_toxicity(documents, labels.where("doc_id % 3 != 1"), Training(identities=GROUPS))
    scored = toxicity.score_toxicity(documents, model)
    assert scored.columns == documents.columns
    got = {r.doc_id: r.score for r in scored.where("doc_id % 3 = 1").collect()}
    wrong = [i for i, _, toxic in labelled if i in got and (got[i] >= toxicity.TOXIC_SCORE) != toxic]
    assert len(got) == 300 and len(wrong) <= 3


def test_swapped_names_keep_neutral_mentions_clean(spark, labelled):
    documents, labels = _tables(spark, labelled)
    mention = "the martians came to dinner"

    def scores(training: Training) -> tuple[float, float]:
        model = toxicity.learn_toxicity(documents, labels, training)
        return toxicity.toxicity(mention, model), toxicity.toxicity(mention.replace("martians", "people"), model)

    fair, people = scores(Training(identities=GROUPS, swap_penalty=10.0))
    unfair, _ = scores(Training(identities=GROUPS, swap_penalty=0.0))
    assert fair < unfair / 2 and abs(fair - people) < 0.1


def test_names_are_swapped_within_their_kind():
    swapped = toxicity._swapper((("people", "martians"), ("human", "green", "grey")))
    assert swapped("no names, peoples") is None and swapped(None) is None
    assert swapped("Martians, people") == "people, martians"
    assert set(swapped("green grey").split()) <= {"human", "green", "grey"} and swapped("green") != "green"


def test_features_are_words_and_their_beginnings():
    same = toxicity.text_features("Grubling")
    assert np.array_equal(same, toxicity.text_features("###GRUBLING!!! grubling"))
    assert len(toxicity.text_features("grubling") ) == 4 and len(toxicity.text_features("one")) == 1
    assert set(toxicity.text_features("grubs")) & set(same)
    long = "word " * 200_000 + "last"
    assert np.array_equal(toxicity.text_features(long), toxicity.text_features("word last"))
    for empty in (None, "", " 12 !"):
        assert not len(toxicity.text_features(empty))


def test_odd_tables(spark, labelled):
    rows = [*labelled[:50], (None, "x", 1), (60, None, 0), (61, "", None), (62, "x", 7), labelled[3]]
    documents, labels = _tables(spark, rows)
    model = toxicity.learn_toxicity(documents, labels)
    got = toxicity.score_toxicity(documents, model).select("doc_id", "score").collect()
    assert len(got) == len(rows) and all(0 <= r.score <= 1 for r in got)
    by_id = {r.doc_id: r.score for r in got}
    assert by_id[60] == by_id[61]
    nothing = toxicity.learn_toxicity(documents, labels.where(F.lit(False)))
    assert {r.score for r in toxicity.score_toxicity(documents, nothing).collect()} == {0.0}
    assert toxicity.score_toxicity(documents.where(F.lit(False)), model).count() == 0
    few = toxicity.learn_toxicity(documents, labels, replace(Training(), most_rows=10))
    assert np.isfinite(few.bias)
