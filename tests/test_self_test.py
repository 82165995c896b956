"""The fitted test sine equals plain least squares over all samples of a channel at once."""

from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from daqflow.functions.constants import COUNTS_PER_VOLT
from daqflow.operators import landing as L
from daqflow.operators import self_test as ST
from daqflow.operators.config import sample_rate_config
from daqflow.operators.decode import decoded_series, has_samples
from daqflow.sources import recording_file as RF
from daqflow.sources.tables import read_from


def _merged(counts, starts, rate):
    """Fit over packets that begin at ``starts`` (ns), merged two by two."""
    factors = [ST._packet_factor(np.asarray(c), s % ST.PERIOD_NS, rate) for c, s in zip(counts, starts)]
    while len(factors) > 1:
        factors = [ST._factor(np.vstack(factors[k : k + 2])) for k in range(0, len(factors), 2)]
    return ST._fit(factors[0], sum(map(len, counts)), len({v for c in counts for v in c}) == 1)


def test_known_sine_with_lost_packets():
    rate, n = 25_600, 64
    starts = [k * n * 1_000_000_000 // rate for k in range(200) if k % 7] + [86_400_000_000_000]
    t = [s / 1e9 % 1 + np.arange(n) / rate for s in starts]
    counts = [(0.25 + 2 * np.sin(200 * np.pi * x - 1.5)) * COUNTS_PER_VOLT for x in t]
    offset, amplitude, phase, residual = _merged(counts, starts, rate)
    assert (offset, amplitude, phase) == pytest.approx((0.25, 2, -1.5), abs=1e-6)
    assert residual < 1e-5


def test_equal_samples_and_ambiguous_sines():
    offset, amplitude, phase, residual = _merged([[838930] * 50], [0], 1000.0)
    assert offset == pytest.approx(838930 / COUNTS_PER_VOLT) and (amplitude, phase, residual) == (0, None, 0)
    # Two places in the period, over and over: many sines pass through both.
    assert _merged([[1, 2] * 500], [0], 200.0) == (None,) * 4
    assert _merged([[5, 6]], [0], 1000.0) == (None,) * 4
    assert _merged([[1, 2] * 500], [0], 100.0) == (None,) * 4


def test_report_equals_least_squares(spark, sf_dir):
    files = read_from(spark, sf_dir, "raw_files")
    found = RF.packets(RF.pieces_of_table(files, "file_id", "content")).withColumnRenamed("file", "recording_id")
    valid = L.land_packets(found.withColumn("landed_at", F.timestamp_micros("byte_offset"))).cache()
    report = {(r.recording_id, r.system_id, r.channel): r for r in ST.self_test_report(valid).collect()}
    rates = {r.recording_id: r.sample_rate for r in sample_rate_config(valid).collect()}
    packets, start = defaultdict(list), {}
    for r in decoded_series(valid).withColumn("fine", has_samples()).where("t0_ns IS NOT NULL").collect():
        box = (r.recording_id, r.system_id)
        start[box] = min(start.get(box, r.t0_ns), r.t0_ns)
        if r.fine and r.n > 0:
            packets[(*box, r.channel)].append(r)
    assert report.keys() == packets.keys() and report
    fitted = 0
    for key, rows in packets.items():
        got, rate = report[key], rates.get(key[0])
        assert got.samples == sum(r.n for r in rows)
        if not rate or rate <= 0:
            assert got.offset_v is None and got.residual_v is None
            continue
        if got.offset_v is None:
            continue
        t = np.concatenate([(r.t0_ns - start[key[:2]]) / 1e9 + np.arange(r.n) / rate for r in rows])
        y = np.concatenate([r.samples for r in rows]) / COUNTS_PER_VOLT
        wave = np.column_stack([np.ones(len(t)), np.sin(200 * np.pi * t), np.cos(200 * np.pi * t)])
        (offset, a, b), *_ = np.linalg.lstsq(wave, y, rcond=None)
        rest = np.sqrt(np.mean((wave @ [offset, a, b] - y) ** 2))
        assert (got.offset_v, got.amplitude_v, got.residual_v) == pytest.approx((offset, np.hypot(a, b), rest), abs=1e-7)
        if got.phase_rad is not None and got.amplitude_v > 1e-3:
            assert np.cos(got.phase_rad - np.arctan2(b, a)) == pytest.approx(1, abs=1e-9)
        fitted += 1
    assert fitted
