"""Two-level ordered helpers equal a plain sort per partition, whatever the bucket width."""

import random

import pytest

from daqflow.operators.sequence import previous_two, previous_values, running_sum


def _rows():
    rng = random.Random(3)
    rows = []
    for key in range(6):
        n = [1, 2, 3, 7, 25, 60][key]
        order = sorted(rng.sample(range(0, 400), n))
        for o in order:
            rows.append((f"k{key % 3}", key, o, rng.randrange(-5, 50)))
    return rows


def _expected(rows):
    by = {}
    for a, b, o, v in rows:
        by.setdefault((a, b), []).append((o, v))
    out = {}
    for k, seq in by.items():
        seq.sort()
        total = 0
        for i, (o, v) in enumerate(seq):
            p1 = seq[i - 1] if i >= 1 else (None, None)
            p2 = seq[i - 2] if i >= 2 else (None, None)
            out[(k[0], k[1], o)] = (p1, p2, total)
            total += v
    return out


@pytest.mark.parametrize("bucket", [1, 2, 3, 5, 16, 4096])
def test_previous_two_and_running_sum_match_a_sort(spark, bucket):
    rows = _rows()
    df = spark.createDataFrame(rows, "a string, b int, o bigint, v int")
    want = _expected(rows)
    got2 = {
        (r.a, r.b, r.o): ((r.prev_o, r.prev_v), (r.prev2_o, r.prev2_v))
        for r in previous_two(df, ["a", "b"], "o", ["v"], bucket=bucket).collect()
    }
    assert got2 == {k: (w[0], w[1]) for k, w in want.items()}
    got1 = {(r.a, r.b, r.o): (r.prev_o, r.prev_v) for r in previous_values(df, ["a", "b"], "o", ["v"], bucket=bucket).collect()}
    assert got1 == {k: w[0] for k, w in want.items()}
    sums = {(r.a, r.b, r.o): r.s for r in running_sum(df, ["a", "b"], "o", "v", "s", bucket=bucket).collect()}
    assert sums == {k: w[2] for k, w in want.items()}
