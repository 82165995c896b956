"""Channel data decode: sample info, packet time, unpacked samples, zero fill, codes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions import bytes as B
from ..functions.codec import decode_samples, header_columns, series_length
from ..functions.constants import ERR_SIZE_GT_SAMPLES, ERR_SIZE_LT_SAMPLES, NO_ERROR, USABLE_CODES, error_text
from .landing import DATA_KEY, data_packets


def sample_info(valid: DataFrame) -> DataFrame:
    """Packing mode, announced sample count and size check code of each channel packet."""
    h = header_columns("payload")
    return data_packets(valid).select(
        *DATA_KEY, h["pack"].alias("pack"), h["n_samples"].alias("n_samples"), h["info_error"].alias("info_error")
    )


def packet_time(valid: DataFrame) -> DataFrame:
    """Time of the first sample of each channel packet."""
    h = header_columns("payload")
    return data_packets(valid).select(
        *DATA_KEY,
        h["t0_ns"].alias("t_ns"),
        B.ns_to_seconds(h["t0_ns"]).alias("t_s"),
        h["time_error"].alias("time_error"),
    )


def with_header(data: DataFrame) -> DataFrame:
    """Channel packets with their header columns added (native expressions only)."""
    h = header_columns("payload")
    return data.withColumns(
        {
            "pack": h["pack"],
            "n_samples": h["n_samples"],
            "info_error": h["info_error"],
            "t0_ns": h["t0_ns"],
            "decode_error": h["decode_error"],
        }
    ).withColumns(
        {
            "muted": F.col("decode_error") == ERR_SIZE_LT_SAMPLES,
            "n": series_length(F.col("decode_error"), F.col("n_samples")),
        }
    )


def decode(data: DataFrame) -> DataFrame:
    """Header columns plus ``samples`` for channel packets (payload_type already 2).

    Rows whose payload doesn't decode (any code but 0 and -3) get null samples.
    """
    decodable = F.col("decode_error").isin(NO_ERROR, ERR_SIZE_GT_SAMPLES)
    return with_header(data).withColumn(
        "samples", F.when(decodable, decode_samples(F.col("payload")))
    )


def has_samples(zero_filled: bool = True) -> Column:
    """Whether a packet has samples, told from its decode code, so that filters never decode a payload.

    Muted packets count only where their samples are filled with zeros.
    """
    codes = [NO_ERROR, ERR_SIZE_GT_SAMPLES] + [ERR_SIZE_LT_SAMPLES] * zero_filled
    return F.col("decode_error").isin(*codes)


def unpack_samples(valid: DataFrame) -> DataFrame:
    """Decoded signed 24-bit counts of every channel packet, with its decode code."""
    return decode(data_packets(valid)).select(
        *DATA_KEY, "pack", "n_samples", "t0_ns", "decode_error", "muted", "samples"
    )


def zero_filled(samples, decode_error, n_samples):
    """Samples with muted packets (-4) replaced by zeros of the announced length."""
    fill = F.array_repeat(F.lit(0), F.greatest(n_samples, F.lit(0)).cast("int"))
    return F.when(decode_error == ERR_SIZE_LT_SAMPLES, fill).otherwise(samples)


def decoded_series(valid: DataFrame) -> DataFrame:
    """Channel packets with ``samples`` after zero fill of muted packets.

    Columns: packet key, pack, n_samples, t0_ns, decode_error, muted, n (series
    length of the packet) and samples.
    """
    d = decode(data_packets(valid))
    return d.select(
        *DATA_KEY,
        "pack",
        "n_samples",
        "t0_ns",
        "decode_error",
        "muted",
        "n",
        zero_filled(F.col("samples"), F.col("decode_error"), F.col("n_samples")).alias("samples"),
        "landed_at",
    )


def muted_zero_fill(valid: DataFrame) -> DataFrame:
    """Muted channel packets replaced by zeros of their announced length."""
    h = with_header(data_packets(valid)).filter(F.col("decode_error") == ERR_SIZE_LT_SAMPLES)
    fill = F.greatest(F.col("n_samples"), F.lit(0)).cast("int")
    return h.select(*DATA_KEY, fill.alias("fill"), F.array_repeat(F.lit(0), fill).alias("samples"))


def decode_error_report(valid: DataFrame, strict: bool = False) -> DataFrame:
    """Channel packets per recording and decode code, with the code's text.

    With ``strict`` the job fails on the first packet whose code is fatal
    (anything but 0, -3 and -4) instead of counting it.
    """
    h = with_header(data_packets(valid))
    fatal = ~F.col("decode_error").isin(*USABLE_CODES)
    if strict:
        msg = F.concat(
            F.lit("fatal decode code "),
            F.col("decode_error").cast("string"),
            F.lit(" in recording "),
            F.col("recording_id"),
            F.lit(" packet "),
            F.col("packet_id").cast("string"),
        )
        h = h.withColumn("decode_error", F.when(fatal, F.raise_error(msg).cast("int")).otherwise(F.col("decode_error")))
    return (
        h.groupBy("recording_id", "decode_error")
        .agg(F.count(F.lit(1)).alias("packets"))
        .select(
            "recording_id",
            "decode_error",
            error_text(F.col("decode_error")).alias("error_text"),
            (~F.col("decode_error").isin(*USABLE_CODES)).alias("fatal"),
            "packets",
        )
    )
