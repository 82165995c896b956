"""Fit of the built-in 100 Hz test sine to every channel, by least squares over all its samples.

Each packet is reduced to the triangular factor R of its rows (1, sine, cosine, volts). Factors are merged by factoring them
stacked, first for runs of packets and then for each channel, so a channel of any length comes down to sixteen numbers, and
the residual keeps its full precision however small it is beside the sine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import COUNTS_PER_VOLT
from .config import sample_rate_config
from .decode import decoded_series, has_samples
from .summary import CHANNEL_KEY, SYS_KEY

TEST_HZ = 100
PERIOD_NS = 1_000_000_000 // TEST_HZ
#: Packets whose factors are merged in one go.
RUN_PACKETS = 4096
#: Below this share of the largest, a diagonal element of R means that several sines fit equally well.
SINGULAR = 1e-10
ZERO = 1e-12

KEY = "recording_id string, system_id int, channel int"
PART = f"{KEY}, run long, samples long, low int, high int, factor array<double>"
FIT = f"{KEY}, samples long, offset_v double, amplitude_v double, phase_rad double, residual_v double"


def _factor(rows: np.ndarray) -> np.ndarray:
    """R of ``rows`` (4 columns), filled up to four rows."""
    r = np.linalg.qr(rows, mode="r")
    return np.vstack([r, np.zeros((4 - len(r), 4))])


def _packet_factor(counts: np.ndarray, phase_ns: int, rate: float) -> np.ndarray:
    """``phase_ns`` is the time since the last full period, so that long recordings lose no precision."""
    turns = phase_ns / PERIOD_NS + np.arange(len(counts)) * (TEST_HZ / rate)
    angle = 2 * np.pi * (turns % 1.0)
    return _factor(np.column_stack([np.ones(len(counts)), np.sin(angle), np.cos(angle), counts / COUNTS_PER_VOLT]))


def _fit(r: np.ndarray, samples: int, constant: bool) -> tuple[float | None, ...]:
    diagonal = np.abs(np.diag(r)[:3])
    if diagonal.min() <= SINGULAR * diagonal.max():
        return None, None, None, None
    offset, sine, cosine = np.linalg.solve(r[:3, :3], r[:3, 3])
    near = lambda v: 0.0 if abs(v) < ZERO else float(v)
    phase = near(np.arctan2(cosine, sine))
    phase = None if constant else np.pi if phase == -np.pi else phase
    return near(offset), near(np.hypot(sine, cosine)), phase, near(abs(r[3, 3]) / np.sqrt(samples))


def self_test_report(valid: DataFrame) -> DataFrame:
    """``offset_v + amplitude_v * sin(200 pi t + phase_rad)`` for every channel, and the root mean square of what remains.

    ``t`` is the time in seconds since the first packet of the box, taken from packet times, so lost, repeated or reordered
    packets don't shift the phase. Packets without a time don't count. The phase is null if all samples are equal; all four
    values are null without a positive sample rate, or if several sines fit equally well.
    """
    d = decoded_series(valid)
    start = d.groupBy(*SYS_KEY).agg(F.min("t0_ns").alias("start_ns"))
    d = d.filter(has_samples() & F.col("t0_ns").isNotNull() & (F.col("n") > 0))
    rate = sample_rate_config(valid).groupBy("recording_id").agg(F.max("sample_rate").cast("double").alias("rate"))
    packets = d.join(start, SYS_KEY).join(rate, "recording_id", "left").select(
        *CHANNEL_KEY,
        F.floor(F.col("packet_id") / RUN_PACKETS).cast("long").alias("run"),
        F.pmod(F.col("t0_ns") - F.col("start_ns"), F.lit(PERIOD_NS)).alias("phase_ns"),
        F.coalesce("rate", F.lit(0.0)).alias("rate"),
        "samples",
    )

    def factors(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for p in part.itertuples(index=False):
                counts = np.asarray(p.samples, np.int64)
                r = _packet_factor(counts, p.phase_ns, p.rate) if p.rate > 0 else np.zeros((4, 4))
                rows.append((p.recording_id, p.system_id, p.channel, p.run, len(counts), counts.min(), counts.max(), r.ravel()))
            yield pd.DataFrame(rows, columns=[c.split()[0] for c in PART.split(", ")])

    def merged(part: pd.DataFrame) -> tuple[int, int, int, np.ndarray]:
        return int(part["samples"].sum()), part["low"].min(), part["high"].max(), _factor(np.vstack(part["factor"]).reshape(-1, 4))

    def merge_run(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        samples, low, high, r = merged(part)
        return pd.DataFrame([(*key, samples, low, high, r.ravel())], columns=part.columns)

    def fit(key: tuple, part: pd.DataFrame) -> pd.DataFrame:
        samples, low, high, r = merged(part)
        return pd.DataFrame([(*key, samples, *_fit(r, samples, low == high))], columns=[c.split()[0] for c in FIT.split(", ")])

    # Factors are small, so Spark would gather those of thousands of channels in one task.
    tasks = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    parts = packets.mapInPandas(factors, PART).repartition(tasks, *CHANNEL_KEY, "run")
    runs = parts.groupBy(*CHANNEL_KEY, "run").applyInPandas(merge_run, PART)
    return runs.repartition(tasks, *CHANNEL_KEY).groupBy(*CHANNEL_KEY).applyInPandas(fit, FIT)
