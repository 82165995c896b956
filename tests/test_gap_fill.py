"""Zeros for lost packets, against plain Python, and the report of packets that land after their place was filled."""

import os
import random

import pytest

from daqflow.operators.gap_fill import fill_gaps, lost_ranges
from daqflow.streaming import live, losses

SERIES = "recording_id string, system_id int, channel int, packet_id long, samples array<int>"


def expected(rows):
    out = {}
    for box in {r[:2] for r in rows}:
        own = {(r[2], r[3]): r[4] for r in rows if r[:2] == box}
        ids = [p for _, p in own]
        ends, width = dict.fromkeys({c for c, _ in own}, 0), 0
        for p in range(min(ids), max(ids) + 1):
            width = max((len(s) for (_, q), s in own.items() if q == p and s is not None), default=width)
            for c in ends:
                samples = own.get((c, p))
                state = "data" if samples is not None else "bad" if (c, p) in own else "lost"
                counts = samples if samples is not None else [0] * width
                out[*box, c, p] = (state, ends[c], counts)
                ends[c] += len(counts)
    return out


def test_zeros_take_the_place_of_lost_packets(spark):
    rng = random.Random(4)
    rows = [("a", 1, 0, 4090, None), ("a", 1, 2, 4099, [5]), ("a", 1, 0, 13000, [1, 2]), ("b", 1, 3, 7, None)]
    for channel in range(3):
        for packet in range(5000, 5030):
            if rng.random() < 0.6:
                rows.append(("c", 2, channel, packet, None if rng.random() < 0.2 else [9] * rng.randint(0, 4)))
    series = spark.createDataFrame(rows, SERIES)
    want = expected(rows)
    got = fill_gaps(series).collect()
    assert len(got) == len(want)
    assert {tuple(r[:4]): (r.state, r.start_idx, r.counts) for r in got} == want
    lost = {(r.recording_id, r.system_id, r.channel, p) for r in lost_ranges(series).collect() for p in range(r.first_id, r.last_id + 1)}
    assert lost == {key for key, row in want.items() if row[0] == "lost"}


def test_late_packets_are_reported_once(spark, scratch):
    tables, checkpoint = live.LiveTables(os.path.join(scratch, "tables")), os.path.join(scratch, "watch")

    tables.create(spark)

    def land(batch, *packets):
        rows = [("r", 1, c, p, [p]) for c, p in packets]
        tables.table("decoded").write(spark.createDataFrame(rows, SERIES), batch)

    watch = lambda where, **options: live.wait(losses.start_loss_watch(spark, tables, where, **options))
    land(0, (0, 1), (0, 4), (1, 2))
    watch(checkpoint)
    assert losses.late_fills(spark, tables).count() == 0
    with pytest.raises(Exception, match="PacketLoss"):
        watch(os.path.join(scratch, "strict"), fail_on_loss=True)
    land(1, (0, 3), (1, 5), (2, 2), (0, 0))
    watch(checkpoint)
    watch(checkpoint)
    assert [(r.channel, r.packet_id, r.batch) for r in losses.late_fills(spark, tables).collect()] == [(0, 3, 1)]
    states = {(r.channel, r.packet_id): r.state for r in losses.filled(spark, tables).collect()}
    assert states[0, 3] == "data" and states[0, 2] == "lost" and len(states) == 18


def test_first_watch_makes_no_rows_in_python(spark, scratch, monkeypatch):
    """They would start a Python worker on every core before the first packet is looked at."""
    tables = live.LiveTables(os.path.join(scratch, "tables"))
    tables.create(spark)
    tables.table("decoded").write(spark.createDataFrame([("r", 1, 0, 7, [1])], SERIES), 0)
    monkeypatch.setattr(type(spark), "createDataFrame", lambda *_: pytest.fail("rows made in Python"))
    live.wait(losses.start_loss_watch(spark, tables, os.path.join(scratch, "watch")))
    assert losses.late_fills(spark, tables).isEmpty()
