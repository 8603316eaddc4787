"""Toxicity scores on held-out texts. All texts are made up for the tests; made-up words stand for insults."""

from __future__ import annotations

import random

import pytest

from claimsight.llm import toxicity

PLAIN = [a + b for a in ("lo", "mi", "ta", "re", "su", "ne") for b in ("ra", "vik", "dop", "lan", "mer", "tos", "fil")]
INSULTS = ["grumblax", "snorfik"]


def text(draw: random.Random, toxic: bool) -> str:
    words = [draw.choice(PLAIN) for _ in range(draw.randrange(20, 80))]
    for _ in range(draw.randrange(3, 6) if toxic else 0):
        words[draw.randrange(len(words))] = "you " + draw.choice(INSULTS) + draw.choice(PLAIN)
    return " ".join(words)


@pytest.fixture(scope="module")
def rows():
    draw = random.Random(4)
    return [(k, text(draw, k % 5 == 0), int(k % 5 == 0), 9.0) for k in range(600)]


@pytest.fixture(scope="module")
def model(spark, rows):
    labelled = spark.createDataFrame(rows[:450], "doc_id long, text string, toxic int, score double")
    return toxicity.learn_toxicity(labelled, rounds=8)


def scores(spark, model, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int, score double")
    return [(r.row.doc_id, r.row.toxic, r.score) for r in toxicity.score_toxicity(docs, model).collect()]


def test_held_out_texts(spark, rows, model):
    found = scores(spark, model, rows[450:])
    assert len(found) == 150
    assert all((score >= 0.5) == bool(label) for _, label, score in found)


def test_odd_texts(spark, model):
    long = ("lora mivik " * 50_000) + "you grumblax"
    disguised = "you gr0mblax you sn0rfik lora"
    rows = [(1, None, 0, None), (2, "", 0, None), (3, "?! 123", None, None), (None, long, 0, None), (5, disguised, 1, None),
            (5, disguised, 1, None)]
    found = scores(spark, model, rows)
    by_id = {key: score for key, _, score in found}
    assert len(found) == 6 and all(0 <= score <= 1 for _, _, score in found)
    assert by_id[1] == by_id[2] == by_id[3] < 0.5 and by_id[None] < 0.5
    assert scores(spark, model, rows[:0] or [(1, None, None, None)])[0][2] == by_id[1]


def test_disguised_letters():
    lexicon = next(toxicity._Letters(["idiot"]).beginnings())[1]
    features = toxicity.text_features(["what an id1ot", "idiot", "42 1 7", None], (lexicon, lexicon * 0 + 2.0))
    hits, hidden = (features[:, toxicity.FEATURES.index(name)] for name in ("telling_density", "disguised"))
    assert hits.tolist() == [1 / 3, 1, 0, 0] and hidden.tolist() == [1 / 3, 0, 0, 0]


def test_labels_of_one_class(spark, rows):
    for label, want in ((0, 0.0), (1, 1.0)):
        labelled = spark.createDataFrame([(k, words, label, None) for k, words, _, _ in rows[:20]],
                                         "doc_id long, text string, toxic int, score double")
        assert {score for _, _, score in scores(spark, toxicity.learn_toxicity(labelled), rows[:3])} == {want}
    nothing = toxicity.learn_toxicity(labelled.limit(0))
    assert {score for _, _, score in scores(spark, nothing, rows[:3])} == {0.0}
