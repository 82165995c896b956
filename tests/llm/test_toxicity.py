"""Toxicity scores: held-out accuracy on built texts, and one training run against a plain version."""

import math
import random

import numpy as np
import pytest

from daqflow.llm import toxicity_ftrl

PLAIN = "the sensor gives one value for each run and we check it at noon with a new cable".split()


def texts(n, seed):
    """Made-up notes; some call someone a "blorp", and "not good" differs from "good" only by the pair of words."""
    rng, out = random.Random(seed), []
    for _ in range(n):
        words, bad = rng.choices(PLAIN, k=rng.randint(5, 60)), rng.random() < 0.3
        words.insert(rng.randrange(len(words)), rng.choice(["you Blorp!", "not good"]) if bad else "good")
        out.append((" ".join(words), int(bad)))
    return out


def test_held_out_texts(spark):
    known, new = texts(600, 1), texts(300, 2)
    schema = "doc_id long, text string, _label string"
    docs = spark.createDataFrame([(i, t, "x") for i, (t, _) in enumerate(known)] + [(None, "blorp", "x")], schema)
    labels = spark.createDataFrame([(i, y) for i, (_, y) in enumerate(known)] * 2 + [(None, 1), (3, None), (4, 7)], "doc_id long, toxic int")
    model = toxicity_ftrl.train(docs, labels)
    assert 0 < len(model.buckets) < 2000
    odd = [(None, -1), ("", -1), (" \n", -1), ("good value " * 100_000, 0), ("good value " * 100_000 + "you blorp", 1)]
    scored = toxicity_ftrl.score(spark.createDataFrame(new + odd, "text string, y int"), model).collect()
    assert all(0 <= r.score <= 1 for r in scored)
    assert np.mean([(r.score >= 0.3) == r.y for r in scored if r.y >= 0]) > 0.97
    assert len({r.score for r in scored if r.y < 0}) == 1


@pytest.mark.parametrize("only, want", [([], 0), ([0], 0), ([1], 1)])
def test_labels_of_one_class(spark, only, want):
    docs = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, text string")
    labels = spark.createDataFrame([(1, y) for y in only], "doc_id long, toxic int")
    model = toxicity_ftrl.train(docs, labels)
    assert {round(r.score) for r in toxicity_ftrl.score(docs, model).collect()} == {want}


def test_training_equals_a_plain_version():
    rows = texts(80, 3)
    z, n, bias = {}, {}, toxicity_ftrl.BUCKETS
    weight = lambda k: 0 if abs(z.get(k, 0)) <= 4 else (math.copysign(4, z[k]) - z[k]) / (1 + math.sqrt(n[k]) + 0.1)
    for text, y in rows:
        at = {int(k) for k in toxicity_ftrl.features(text)} | {bias}
        w = {k: weight(k) for k in at}
        g = 1 / (1 + math.exp(-sum(w.values()))) - y
        for k in at:
            z[k] = z.get(k, 0) + g - (math.sqrt(n.get(k, 0) + g * g) - math.sqrt(n.get(k, 0))) * w[k]
            n[k] = n.get(k, 0) + g * g
    model = toxicity_ftrl.fit([t for t, _ in rows], [y for _, y in rows], passes=1)
    want = {k: weight(k) for k in z if k != bias and weight(k)}
    assert dict(zip(model.buckets.tolist(), model.values)) == pytest.approx(want)
    assert model.bias == pytest.approx(weight(bias))
