"""Hard negatives against scores of all pairs."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from daqflow.llm import hard_negatives

SCHEMA = "vec_id long, embedding array<float>, label int, note string"


def expected(rows, n_pos=5, n_neg=3, scale=256):
    size = max(len(r[1]) for r in rows)
    whole = {r[0]: np.pad(np.floor(scale * np.array(r[1], np.float32).astype(float)), (0, size - len(r[1]))) for r in rows}
    label, out = {r[0]: r[2] for r in rows}, set()
    for a in (i for i in label if i % 5 == 0):
        score = {i: int(whole[a] @ whole[i]) for i in label if i != a}
        order = sorted(score, key=lambda i: (-score[i], i))
        for p in [i for i in order if label[i] == label[a]][:n_pos]:
            fits = [i for i in order if label[i] != label[a] and 50 * score[p] <= 100 * score[i] <= 95 * score[p]]
            out |= {(a, p, k, i, score[p], score[i]) for k, i in enumerate(fits[:n_neg], 1)}
    return out


@pytest.mark.parametrize("size", [3, 70])
def test_equals_all_pairs(spark, monkeypatch, size):
    monkeypatch.setattr(hard_negatives, "BLOCK_ROWS", 100)
    rng = np.random.default_rng(size)
    centre = rng.normal(size=size)
    rows = [(i, [float(x) for x in (centre + rng.normal(size=size)) / size**0.5], int(rng.integers(3)), "") for i in range(400)]
    rows += [(400 + i, rows[5][1], i % 3, "") for i in range(30)]  # ties
    rows += [(500, [0.5], 1, ""), (501, [0.0] * size, 1, ""), (505, [], 2, "")]
    assert len(want := expected(rows)) > 300
    odd = [(600, None, 1, ""), (605, [None, 1.0], 1, ""), (610, [float("nan")], 1, ""), (615, [1.0], None, ""), (None, [1.0], 1, "")]
    df = spark.createDataFrame(rows + odd + rows[:20], SCHEMA).repartition(3)
    got = hard_negatives.mine(df, F.col("vec_id") % 5 == 0).collect()
    assert len(got) == len(want) and {tuple(r) for r in got} == want


def test_no_rows(spark):
    assert hard_negatives.mine(spark.createDataFrame([], SCHEMA), F.lit(True)).collect() == []
    one = spark.createDataFrame([(1, [1.0], 1, "")], SCHEMA)
    assert hard_negatives.mine(one, F.lit(True)).collect() == []


def test_intervals_hold_every_inner_product():
    rng = np.random.default_rng(1)
    x = np.concatenate([rng.normal(size=(50, 100)) * 300, np.zeros((1, 100)), np.eye(100)[:5] * 1e6])
    codes, all_ = hard_negatives.Codes(x), slice(None)
    least, most = codes.interval(all_, codes, all_)
    assert (least <= x @ x.T).all() and (x @ x.T <= most).all()
