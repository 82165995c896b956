"""Counts, extents, sample rates, series positions and gaps per recording and channel.

Everything here needs only the packet header (native expressions), never the
decoded samples, so no Python worker runs and the rows that reach a shuffle
are narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bytes import floor_div
from ..functions.constants import BASE_PACKET_BYTES, CH_DATA, N_CHANNELS, USABLE_CODES
from .config import config_state, sample_rate_config_of
from .decode import with_header
from .landing import DATA_KEY, data_packets
from .sequence import previous_two, previous_values, running_sum

SYS_KEY = ["recording_id", "system_id"]
CHANNEL_KEY = ["recording_id", "system_id", "channel"]


def packet_headers(valid: DataFrame) -> DataFrame:
    """Narrow rows of channel packets: key, header columns and series length ``n``."""
    h = with_header(data_packets(valid))
    return h.select(*DATA_KEY, "pack", "n_samples", "info_error", "t0_ns", "decode_error", "muted", "n", "landed_at")


def channel_counts_of(headers: DataFrame) -> DataFrame:
    return headers.groupBy(*CHANNEL_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum("n").cast("bigint").alias("samples"),
        F.count_if(F.col("muted")).alias("muted_packets"),
        F.count_if(~F.col("decode_error").isin(*USABLE_CODES)).alias("bad_packets"),
    )


def channel_counts(valid: DataFrame) -> DataFrame:
    """Packets and decoded samples per recording, system and channel."""
    return channel_counts_of(packet_headers(valid))


def recording_extent(valid: DataFrame) -> DataFrame:
    """Start, end (first-sample times of channel packets) and bytes of each recording."""
    h = with_header(valid.withColumn("__is_data", F.col("payload_type") == CH_DATA))
    t0 = F.when(F.col("__is_data"), F.col("t0_ns"))
    return h.groupBy("recording_id").agg(
        F.min(t0).alias("start_ns"),
        F.max(t0).alias("end_ns"),
        F.sum(F.col("payload_size") + BASE_PACKET_BYTES).alias("bytes"),
        F.count_if(F.col("__is_data")).alias("data_packets"),
        F.count_if(~F.col("__is_data")).alias("meta_packets"),
    )


def count_uniformity_of(counts: DataFrame) -> DataFrame:
    g = counts.groupBy(*SYS_KEY).agg(
        F.count_distinct(F.when(F.col("channel").between(0, N_CHANNELS - 1), F.col("channel"))).alias("present"),
        F.min(F.when(F.col("channel").between(0, N_CHANNELS - 1), F.col("samples"))).alias("lo"),
        F.max(F.when(F.col("channel").between(0, N_CHANNELS - 1), F.col("samples"))).alias("hi"),
        F.sum(F.when(F.col("channel") == 0, F.col("samples"))).alias("ch0"),
    )
    missing = F.col("present") < N_CHANNELS
    lo = F.when(missing, F.least(F.coalesce(F.col("lo"), F.lit(0)), F.lit(0))).otherwise(F.col("lo"))
    hi = F.when(missing, F.greatest(F.coalesce(F.col("hi"), F.lit(0)), F.lit(0))).otherwise(F.col("hi"))
    return g.select(
        *SYS_KEY,
        F.coalesce(F.col("ch0"), F.lit(0)).cast("bigint").alias("ch0_count"),
        lo.cast("bigint").alias("min_count"),
        hi.cast("bigint").alias("max_count"),
        (lo == hi).alias("uniform"),
        F.col("present").cast("int").alias("channels_present"),
    )


def count_uniformity(valid: DataFrame) -> DataFrame:
    """Whether all 16 channels of a recording and system hold equally many samples."""
    return count_uniformity_of(channel_counts(valid))


def export_length_of(uniformity: DataFrame, req: int = -1, bound: str = "max") -> DataFrame:
    if bound not in ("max", "min"):
        raise ValueError("bound must be 'max' or 'min'")
    target = F.col("ch0_count") if req == -1 else F.lit(req).cast("bigint")
    limit = F.col("max_count") if bound == "max" else F.col("min_count")
    return uniformity.select(
        *SYS_KEY,
        target.alias("target"),
        F.greatest(F.least(target, limit), F.lit(0)).cast("bigint").alias("length"),
    )


def export_length(valid: DataFrame, req: int = -1, bound: str = "max") -> DataFrame:
    """Samples per channel to export: the request (or channel 0's count) clamped to
    the channel maximum (``bound='max'``) or minimum."""
    return export_length_of(count_uniformity(valid), req, bound)


def sample_rate_series(headers: DataFrame) -> DataFrame:
    """Channel 0 packets with a time: interval to the previous one and the rates."""
    ch0 = headers.filter((F.col("channel") == 0) & F.col("t0_ns").isNotNull()).select(
        *SYS_KEY, "packet_id", "t0_ns", "n"
    )
    # One pass gives the two previous packets, so the previous interval (for
    # change counts) needs no second ordering of the series.
    p = previous_two(ch0, SYS_KEY, "packet_id", ["t0_ns", "n"])
    p = p.withColumns(
        {
            "dt_ns": F.col("t0_ns") - F.col("prev_t0_ns"),
            "prev_dt_ns": F.col("prev_t0_ns") - F.col("prev2_t0_ns"),
        }
    )
    good = F.col("dt_ns") > 0
    return p.select(
        *SYS_KEY,
        "packet_id",
        "dt_ns",
        F.when(good, F.col("n") / F.col("dt_ns") * F.lit(1e9)).alias("sr_measured"),
        F.when(good, F.col("prev_n") / F.col("dt_ns") * F.lit(1e9)).alias("sr_interval"),
        "prev_dt_ns",
    )


def mark_last(series: DataFrame) -> DataFrame:
    last = series.filter(F.col("sr_measured").isNotNull()).groupBy(*SYS_KEY).agg(
        F.max("packet_id").alias("__last_id")
    )
    j = series.join(last, SYS_KEY, "left")
    return j.withColumn("is_last", F.coalesce(F.col("packet_id") == F.col("__last_id"), F.lit(False))).drop(
        "__last_id"
    )


def sample_rate_measured(valid: DataFrame) -> DataFrame:
    """Measured sample rate of channel 0: per-packet series, the last one marked."""
    return mark_last(sample_rate_series(packet_headers(valid))).select(
        *SYS_KEY, "packet_id", "dt_ns", "sr_measured", "sr_interval", "is_last"
    )


def sample_rate_changes_of(series: DataFrame) -> DataFrame:
    """Interval changes per recording and system from a rate series that carries
    each packet's previous interval (``prev_dt_ns``)."""
    p = series
    changed = F.col("dt_ns").isNotNull() & F.col("prev_dt_ns").isNotNull() & (F.col("dt_ns") != F.col("prev_dt_ns"))
    return p.groupBy(*SYS_KEY).agg(
        F.count_if(changed).alias("changes"), F.count(F.col("dt_ns")).alias("intervals")
    )


def sample_rate_changes(valid: DataFrame) -> DataFrame:
    """How often the channel 0 packet interval changes within a recording."""
    return sample_rate_changes_of(sample_rate_series(packet_headers(valid)))


def series_index(headers: DataFrame) -> DataFrame:
    """Channel packets with ``start_idx``: position of their first sample in the series."""
    return running_sum(headers, CHANNEL_KEY, "packet_id", "n", "start_idx")


def sample_index_of(indexed: DataFrame, rates: DataFrame) -> DataFrame:
    r = rates.select("recording_id", "sample_rate")
    j = indexed.join(r, "recording_id", "left")
    dt = F.when(F.col("sample_rate") > 0, F.lit(1e9) / F.col("sample_rate"))
    return j.select(*DATA_KEY, "start_idx", "n", "t0_ns", dt.alias("dt_ns"))


def sample_index(valid: DataFrame) -> DataFrame:
    """Series position of each packet's first sample, and the nominal time step."""
    _, eos, state = config_state(valid)
    return sample_index_of(series_index(packet_headers(valid)), sample_rate_config_of(eos, state))


def packet_gaps(valid: DataFrame) -> DataFrame:
    """Holes in each channel's DMA packet counter."""
    d = data_packets(valid).select(*DATA_KEY)
    p = previous_values(d, CHANNEL_KEY, "packet_id", [])
    return p.filter(F.col("packet_id") - F.col("prev_packet_id") > 1).select(
        *CHANNEL_KEY,
        "prev_packet_id",
        "packet_id",
        (F.col("packet_id") - F.col("prev_packet_id") - 1).alias("gap_size"),
    )


def channel_totals(indexed: DataFrame) -> DataFrame:
    """Series length per channel."""
    return indexed.groupBy(*CHANNEL_KEY).agg(F.sum("n").cast("bigint").alias("total"))


def aligned_limits(totals: DataFrame, block_size: int) -> DataFrame:
    """Per (recording, system): number of blocks held by all 16 channels."""
    t = totals.filter(F.col("channel").between(0, N_CHANNELS - 1))
    g = t.groupBy(*SYS_KEY).agg(F.count(F.lit(1)).alias("__ch"), F.min("total").alias("__min"))
    blocks = F.when(F.col("__ch") == N_CHANNELS, floor_div(F.col("__min"), block_size)).otherwise(F.lit(0))
    return g.select(*SYS_KEY, blocks.cast("bigint").alias("aligned_blocks"))


def recording_summary(valid: DataFrame, block_size: int = 8192) -> DataFrame:
    """Dataset attributes per recording and system."""
    headers = packet_headers(valid)
    _, eos, state = config_state(valid)
    rates = sample_rate_config_of(eos, state).select("recording_id", F.col("sample_rate").alias("sample_rate_config"))
    series = sample_rate_series(headers)
    # The recording's measured rate is the last packet's (largest packet id with
    # a rate): one aggregate, no join back to the series.
    measured = series.groupBy(*SYS_KEY).agg(
        F.max_by("sr_measured", F.when(F.col("sr_measured").isNotNull(), F.col("packet_id"))).alias("sr_measured")
    )
    changes = sample_rate_changes_of(series).select(*SYS_KEY, F.col("changes").alias("sr_changes"))
    counts = headers.groupBy(*CHANNEL_KEY).agg(F.sum("n").cast("bigint").alias("total"))
    base = headers.groupBy(*SYS_KEY).agg(
        F.count_distinct("channel").cast("int").alias("n_channels"),
        F.min("t0_ns").alias("first_t_ns"),
        F.max("t0_ns").alias("last_t_ns"),
    )
    aligned = aligned_limits(counts, block_size)
    out = (
        base.join(rates, "recording_id", "left")
        .join(measured, SYS_KEY, "left")
        .join(changes, SYS_KEY, "left")
        .join(aligned, SYS_KEY, "left")
    )
    return out.select(
        *SYS_KEY,
        "sample_rate_config",
        "sr_measured",
        F.coalesce(F.col("sr_changes"), F.lit(0)).cast("bigint").alias("sr_changes"),
        "n_channels",
        F.coalesce(F.col("aligned_blocks"), F.lit(0)).cast("bigint").alias("aligned_blocks"),
        "first_t_ns",
        "last_t_ns",
    )


def sample_rate_check_of(summary: DataFrame) -> DataFrame:
    cfg, meas = F.col("sample_rate_config"), F.col("sr_measured")
    no_cfg = cfg.isNull() | (cfg <= 0)
    rel = F.when(~no_cfg & meas.isNotNull(), F.abs(meas - cfg) / cfg)
    status = (
        F.when(no_cfg, F.lit("no_config"))
        .when(meas.isNull(), F.lit("no_measure"))
        .when(rel <= 0.01, F.lit("ok"))
        .otherwise(F.lit("mismatch"))
    )
    return summary.select(*SYS_KEY, "sample_rate_config", "sr_measured", rel.alias("rel_diff"), status.alias("status"))


def sample_rate_check(valid: DataFrame) -> DataFrame:
    """Configured against measured sample rate per recording and system."""
    return sample_rate_check_of(recording_summary(valid))


def clock_drift(valid: DataFrame) -> DataFrame:
    """Largest deviation of channel 0 packet times from the configured rate's times."""
    si = sample_index(valid).filter(
        (F.col("channel") == 0) & F.col("t0_ns").isNotNull() & F.col("dt_ns").isNotNull()
    )
    first = si.groupBy(*SYS_KEY).agg(F.min_by(F.struct("t0_ns", "start_idx"), F.col("packet_id")).alias("p"))
    j = si.join(first, SYS_KEY)
    drift = F.col("t0_ns").cast("double") - (
        F.col("p.t0_ns").cast("double") + (F.col("start_idx") - F.col("p.start_idx")).cast("double") * F.col("dt_ns")
    )
    return j.groupBy(*SYS_KEY).agg(
        F.count(F.lit(1)).alias("packets"), F.max(F.abs(drift)).alias("max_abs_drift_ns")
    )
