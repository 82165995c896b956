"""Signal-level summaries: statistics, clipping, quantiles, block overviews,
sample-level rows, muted channels."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import COUNTS_PER_VOLT, SAMPLE_MAX, SAMPLE_MAX_PACK16, SAMPLE_MIN
from .decode import decoded_series, has_samples, unpack_samples, with_header
from .landing import data_packets
from .summary import CHANNEL_KEY


def _packet_sums(samples_col, per_sample):
    """Per-packet (count, sum, sum of squares, min, max) of an expression over samples."""
    vals = F.transform(samples_col, per_sample)
    return F.struct(
        F.size(vals).cast("bigint").alias("n"),
        F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x).alias("s"),
        F.aggregate(vals, F.lit(0.0), lambda acc, x: acc + x * x).alias("ss"),
        F.array_min(vals).alias("lo"),
        F.array_max(vals).alias("hi"),
    )


def channel_signal_stats(valid: DataFrame) -> DataFrame:
    """Sample count, min, max, mean and RMS in volts per channel.

    Per-packet partial sums are computed on the map side with array
    expressions, so only one small struct per packet reaches the aggregate.
    """
    d = decoded_series(valid).filter(has_samples() & (F.col("n") > 0))
    st = d.select(*CHANNEL_KEY, _packet_sums(F.col("samples"), lambda x: x.cast("double") / F.lit(COUNTS_PER_VOLT)).alias("p"))
    g = st.groupBy(*CHANNEL_KEY).agg(
        F.sum("p.n").alias("n"),
        F.min("p.lo").alias("min_v"),
        F.max("p.hi").alias("max_v"),
        F.sum("p.s").alias("__s"),
        F.sum("p.ss").alias("__ss"),
    )
    return g.select(
        *CHANNEL_KEY,
        "n",
        "min_v",
        "max_v",
        (F.col("__s") / F.col("n")).alias("mean_v"),
        F.sqrt(F.col("__ss") / F.col("n")).alias("rms_v"),
    )


def clipping_report(valid: DataFrame) -> DataFrame:
    """Samples at the converter's full scale per channel (muted packets excluded)."""
    d = unpack_samples(valid).filter(has_samples(zero_filled=False))
    top = F.when(F.col("pack") == 2, F.lit(SAMPLE_MAX_PACK16)).otherwise(F.lit(SAMPLE_MAX))
    clipped = F.size(F.filter(F.col("samples"), lambda x: (x == F.lit(SAMPLE_MIN)) | (x == top)))
    g = d.groupBy(*CHANNEL_KEY).agg(
        F.sum(F.size("samples")).cast("bigint").alias("samples"), F.sum(clipped).cast("bigint").alias("clipped")
    )
    g = g.filter(F.col("samples") > 0)
    return g.select(*CHANNEL_KEY, "samples", "clipped", (F.col("clipped") / F.col("samples")).alias("clipped_fraction"))


def volts_quantiles(valid: DataFrame, accuracy: int = 10000, whole_bytes: int = 1 << 26) -> DataFrame:
    """Approximate 1st, 50th and 99th percentiles of volts per channel.

    ``percentile_approx`` keeps a mergeable sketch per group (relative rank
    error about 1/accuracy), so a hot channel never gathers its samples in
    one place.  A sketch of few samples takes several times their own size,
    so channels of up to ``whole_bytes`` are shuffled as samples instead, and
    each is summed up in one task.
    """
    data = data_packets(valid)
    long = data.groupBy(*CHANNEL_KEY).agg(F.sum("payload_size").alias("bytes")).filter(F.col("bytes") > whole_bytes)
    tasks = int(valid.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    samples = lambda how: decoded_series(data.join(F.broadcast(long), CHANNEL_KEY, how)).filter(has_samples() & (F.col("n") > 0)).select(*CHANNEL_KEY, "samples")
    short = samples("left_anti").repartition(tasks, *CHANNEL_KEY)
    return _quantiles(short, accuracy).unionByName(_quantiles(samples("left_semi"), accuracy))


def _quantiles(d: DataFrame, accuracy: int) -> DataFrame:
    # The outer form spares the check for empty arrays, which would decode every packet twice.
    v = d.select(*CHANNEL_KEY, F.explode_outer("samples").alias("c")).select(
        *CHANNEL_KEY, (F.col("c").cast("double") / F.lit(COUNTS_PER_VOLT)).alias("v")
    )
    g = v.groupBy(*CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx("v", [0.01, 0.5, 0.99], accuracy).alias("q"),
    )
    return g.select(*CHANNEL_KEY, "n", F.col("q")[0].alias("p01"), F.col("q")[1].alias("p50"), F.col("q")[2].alias("p99"))


def block_overview_of(chunks: DataFrame) -> DataFrame:
    """Min, max and mean of every block's values (for plotting overviews)."""
    v = F.transform(F.col("v"), lambda x: x.cast("double"))
    return chunks.select(
        "recording_id",
        "system_id",
        "block_id",
        "channel",
        F.array_min(v).alias("min_eu"),
        F.array_max(v).alias("max_eu"),
        (F.aggregate(v, F.lit(0.0), lambda a, x: a + x) / F.size(v)).alias("mean_eu"),
    )


def sample_offset_ns(i: Column, rate: Column) -> Column:
    """floor(i * 1e9 / rate) for a positive rate, exactly: both divisions are whole and never round."""
    ns = i.cast("bigint") * 1_000_000_000
    whole = F.call_function("div", ns, rate.cast("bigint"))
    part = F.call_function("div", ns.cast("decimal(20,0)"), rate.cast("decimal(38,12)"))
    return F.when((rate == F.floor(rate)) & (rate < F.lit(2.0**62)), whole).otherwise(part)


def explode_samples_of(series: DataFrame, indexed: DataFrame, rates: DataFrame) -> DataFrame:
    """One row per sample: series index, count and nominal time."""
    idx = indexed.select("recording_id", "system_id", "channel", "packet_id", "start_idx")
    # The sample arrays are never broadcast: sort-merge join on the packet key.
    d = series.filter(has_samples() & (F.col("n") > 0)).join(
        idx.hint("merge"), ["recording_id", "system_id", "channel", "packet_id"]
    )
    d = d.join(rates.select("recording_id", "sample_rate"), "recording_id", "left")
    e = d.select(
        *CHANNEL_KEY,
        "packet_id",
        "start_idx",
        "t0_ns",
        "sample_rate",
        F.posexplode_outer("samples").alias("i", "count"),
    )
    ok = (F.col("sample_rate") > 0) & F.col("t0_ns").isNotNull()
    step = sample_offset_ns(F.col("i"), F.col("sample_rate"))
    return e.select(
        *CHANNEL_KEY,
        (F.col("start_idx") + F.col("i")).alias("sample_idx"),
        "packet_id",
        "count",
        F.when(ok, F.col("t0_ns") + step).alias("t_ns"),
    )


def muted_channels(valid: DataFrame) -> DataFrame:
    """Channels muted in each recording, with packet counts and packet range."""
    h = with_header(data_packets(valid))
    g = h.groupBy(*CHANNEL_KEY).agg(
        F.count_if("muted").alias("muted_packets"),
        F.min(F.when(F.col("muted"), F.col("packet_id"))).alias("first_packet_id"),
        F.max(F.when(F.col("muted"), F.col("packet_id"))).alias("last_packet_id"),
        F.count(F.lit(1)).alias("__all"),
    )
    return g.filter(F.col("muted_packets") > 0).select(
        *CHANNEL_KEY,
        "muted_packets",
        "first_packet_id",
        "last_packet_id",
        (F.col("muted_packets") == F.col("__all")).alias("all_muted"),
    )



def channel_spectrum(blocks: DataFrame, rates: DataFrame, size: int = 256) -> DataFrame:
    """Average power spectrum (V²/Hz) of every channel over its blocks of ``size`` counts, under a Hann window.

    Each batch of blocks is summed for each channel before anything is shuffled, so a long recording sends few rows.
    """
    window = 0.5 - 0.5 * np.cos(2 * np.pi * np.arange(size) / size)

    def power(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            volts = np.stack(part["counts"].to_numpy()) / COUNTS_PER_VOLT
            spectra = np.abs(np.fft.rfft(volts * window)) ** 2
            groups = part.reset_index(drop=True).groupby(CHANNEL_KEY).indices
            rows = [(*key, len(at), spectra[at].sum(0)) for key, at in groups.items()]
            yield pd.DataFrame(rows, columns=[*CHANNEL_KEY, "segments", "power"])

    summed = blocks.select(*CHANNEL_KEY, "counts").mapInPandas(
        power, "recording_id string, system_id int, channel int, segments long, power array<double>"
    )
    lines = summed.select(*CHANNEL_KEY, "segments", F.posexplode("power").alias("j", "power"))
    lines = lines.groupBy(*CHANNEL_KEY, "j").agg(F.sum("segments").alias("segments"), F.sum("power").alias("power"))
    whole = lines.groupBy(*CHANNEL_KEY).agg(F.max("segments").alias("segments"), F.array_sort(F.collect_list(F.struct("j", "power"))).alias("lines"))
    fs = F.col("sample_rate")

    def density(line: Column) -> Column:
        sides = F.when(line["j"].isin(0, size // 2), 1.0).otherwise(2.0)
        value = sides * line["power"] / F.col("segments") / (fs * float((window**2).sum()))
        return F.when(value < 1e-20, 0.0).otherwise(value)

    return whole.join(rates.where("sample_rate > 0").select("recording_id", "sample_rate"), "recording_id").select(
        *CHANNEL_KEY, "segments", (fs / size).alias("step_hz"), F.transform("lines", density).alias("psd")
    )
