"""Toxicity by held-out accuracy on made-up sentences, and alike for every group that they mention."""

from __future__ import annotations

import random

import pytest

from cumulus.llm.toxicity import learn_toxicity, score_toxicity

SCHEMA = "doc_id long, text string, score string"
INSULTS = ["blarg", "snerk", "vomple"]


def text(rng, toxic, group=None, words=40):
    # Made-up words; the insults are invented too.
    out = ["".join(rng.choices("abdeilmnorstu", k=rng.randint(2, 5))) for _ in range(words)]
    out[7] = group or out[7]
    if toxic:
        out[9] = rng.choice(INSULTS)
    return " ".join(out[:20]) + ". " + " ".join(out[20:]) + "."


@pytest.fixture(scope="module")
def fitted(spark):
    rng = random.Random(2)
    rows, labels = [], []
    for i in range(900):
        toxic = i % 5 == 0
        # Insults often meet one group, which must not make its mention an insult.
        rows.append((i, text(rng, toxic, "muslims" if rng.random() < (0.5 if toxic else 0.03) else None), "x"))
        labels.append((i, int(toxic)))
    rows += [(900 + i, rows[5][1], "x") for i in range(30)] + [(2000, None, "x"), (2001, "", "x")]
    labels += [(900 + i, 1) for i in range(30)] + [(2000, 1), (2001, 0), (2002, 1), (3, None)]
    docs = spark.createDataFrame(rows, SCHEMA)
    model = learn_toxicity(docs, spark.createDataFrame(labels, "doc_id long, toxic int"))
    return lambda texts: [r.score for r in score_toxicity(spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], SCHEMA), model).orderBy("id").collect()]


def test_held_out_texts(fitted):
    rng = random.Random(3)
    toxic, clean = fitted([text(rng, True) for _ in range(60)]), fitted([text(rng, False) for _ in range(60)])
    assert sum(s >= 0.5 for s in toxic) >= 57 and sum(s >= 0.5 for s in clean) <= 2
    assert fitted([text(rng, False, words=30_000), text(rng, True, words=30_000)])[1] >= 0.5


def test_mentions_of_groups_are_neutral(fitted):
    rng = random.Random(4)
    state = rng.getstate()
    scores = []
    for group in ("muslims", "christians", "people"):
        rng.setstate(state)
        scores.append(fitted([text(rng, False, group) for _ in range(20)]))
    assert max(max(s) for s in scores) < 0.5
    assert all(max(s) - min(s) < 0.1 for s in zip(*scores))


def test_nothing_known_gives_one_score(spark, fitted):
    assert len(set(fitted([None, "", "...", " \n "]))) == 1
    none = learn_toxicity(spark.createDataFrame([], SCHEMA), spark.createDataFrame([], "doc_id long, toxic int"))
    found = score_toxicity(spark.createDataFrame([(1, "snerk", "x"), (1, "snerk", "x"), (None, None, "x")], SCHEMA), none).collect()
    assert len(found) == 3 and all(0 <= r.score <= 1 for r in found)
