"""Typed rows of the metadata payloads: timing statistics, time stamps, events,
command text, and the time of any metadata packet."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bytes as B
from ..functions.constants import (
    ERR_BAD_PACKET_TYPE,
    IRIG_STS_LABELS,
    LCS_CMD,
    NO_ERROR,
    PHC2SYS,
    PPS_EXT_STS_LABELS,
    PPS_SRC_LABELS,
    PPS_SYNC,
    PTP4L,
    PTP_STS_LABELS,
    RECORD_EVENT,
    TIME_STAMPS,
    UNDEFINED_LABEL,
    label_of,
    payload_label,
)

META_KEY = ["recording_id", "system_id", "packet_id"]


def _of_type(valid: DataFrame, payload_type: int) -> DataFrame:
    return valid.filter(F.col("payload_type") == payload_type)


def _when_long_enough(nbytes: int, col):
    return F.when(B.byte_len("payload") >= nbytes, col)


def _clock_stats(valid: DataFrame, payload_type: int) -> DataFrame:
    p = "payload"
    return _of_type(valid, payload_type).select(
        *META_KEY,
        _when_long_enough(20, B.ns_of(B.le_uint(p, 0, 4), B.le_uint(p, 4, 4))).alias("t_ns"),
        _when_long_enough(20, B.le_int32(p, 8)).alias("offset"),
        _when_long_enough(20, B.le_int32(p, 12)).alias("freq"),
        _when_long_enough(20, B.le_int32(p, 16)).alias("path_delay"),
    )


def ptp4l_stats(valid: DataFrame) -> DataFrame:
    """PTP daemon statistics: offset, frequency and path delay."""
    return _clock_stats(valid, PTP4L)


def phc2sys_stats(valid: DataFrame) -> DataFrame:
    """Clock-sync daemon statistics: offset, frequency and path delay."""
    return _clock_stats(valid, PHC2SYS)


def pps_sync_stats(valid: DataFrame) -> DataFrame:
    """Pulse-per-second sync statistics: error and addend."""
    p = "payload"
    return _of_type(valid, PPS_SYNC).select(
        *META_KEY,
        _when_long_enough(16, B.ns_of(B.le_uint(p, 0, 4), B.le_uint(p, 4, 4))).alias("t_ns"),
        _when_long_enough(16, B.le_int32(p, 8)).alias("error"),
        _when_long_enough(16, B.le_int32(p, 12)).alias("addend"),
    )


def time_stamps(valid: DataFrame) -> DataFrame:
    """Time-stamp packets: status word and the four second counters."""
    p = "payload"
    cols = [(0, "status"), (4, "sec_emac1"), (8, "sec_fpga"), (12, "sec_irig"), (16, "sec_linux")]
    return _of_type(valid, TIME_STAMPS).select(
        *META_KEY, *[_when_long_enough(20, B.le_uint(p, off, 4)).alias(name) for off, name in cols]
    )


def status_fields(status) -> dict:
    """The four 3-bit fields of a time-stamp status word, with labels."""
    fields = {}
    for shift, name, label, labels in [
        (0, "pps_src", "pps_src_label", PPS_SRC_LABELS),
        (3, "ptp_sts", "ptp_label", PTP_STS_LABELS),
        (6, "irig_sts", "irig_label", IRIG_STS_LABELS),
        (9, "pps_ext_sts", "pps_ext_label", PPS_EXT_STS_LABELS),
    ]:
        value = F.shiftright(status, shift).bitwiseAND(7).cast("int")
        fields[name] = value
        fields[label] = F.when(value.isNotNull(), label_of(value, labels, UNDEFINED_LABEL))
    return fields


def time_status_decode(valid: DataFrame) -> DataFrame:
    """Status word of time-stamp packets split into its four labelled fields."""
    ts = time_stamps(valid)
    f = status_fields(F.col("status"))
    order = ["pps_src", "pps_src_label", "ptp_sts", "ptp_label", "irig_sts", "irig_label", "pps_ext_sts", "pps_ext_label"]
    return ts.select(*META_KEY, *[f[k].alias(k) for k in order])


def record_events(valid: DataFrame) -> DataFrame:
    """User event markers: time, id, text, and the channel of their packet."""
    p = "payload"
    ok = B.byte_len(p) >= 12
    return _of_type(valid, RECORD_EVENT).select(
        *META_KEY,
        "channel",
        F.when(ok, B.ns_of(B.le_uint(p, 0, 4), B.le_uint(p, 4, 4))).alias("t_ns"),
        F.when(ok, B.le_uint(p, 8, 4)).alias("event_id"),
        F.when(ok, F.coalesce(B.nul_text(p, 12, 128), F.lit(""))).alias("event"),
    )


def lcs_packets(valid: DataFrame) -> DataFrame:
    """Command text and time of every configuration-command packet."""
    p = "payload"
    ok = B.byte_len(p) >= 12
    text_size = B.le_uint(p, 8, 2).cast("int")
    length = F.least(text_size, (B.byte_len(p) - 12).cast("int"))
    return _of_type(valid, LCS_CMD).select(
        *META_KEY,
        F.when(ok, B.ns_of(B.le_uint(p, 0, 4), B.le_uint(p, 4, 4))).alias("t_ns"),
        text_size.alias("text_size"),
        F.when(ok, F.coalesce(B.nul_text(p, 12, length), F.lit(""))).alias("text"),
    )


def sys_packet_time(valid: DataFrame) -> DataFrame:
    """Time of every metadata packet, whatever its payload type."""
    p = "payload"
    pt = F.col("payload_type")
    sec_nsec = B.ns_of(B.le_uint(p, 0, 4), B.le_uint(p, 4, 4))
    linux = B.ns_of(B.le_uint(p, 16, 4), F.lit(0))
    known = pt.isin(PTP4L, PHC2SYS, PPS_SYNC, LCS_CMD, RECORD_EVENT, TIME_STAMPS)
    t_ns = F.when(pt == TIME_STAMPS, linux).when(known, sec_nsec).otherwise(F.lit(0).cast("bigint"))
    time_error = F.when(known, F.lit(NO_ERROR)).otherwise(F.lit(ERR_BAD_PACKET_TYPE))
    return valid.filter(pt != 2).select(
        "recording_id", "system_id", "payload_type", "packet_id", t_ns.alias("t_ns"), time_error.alias("time_error")
    )


def metadata_index(valid: DataFrame) -> DataFrame:
    """Key, payload label and time of every metadata packet of a known type."""
    t = sys_packet_time(valid.filter(F.col("payload_type").isin(PTP4L, PHC2SYS, PPS_SYNC, LCS_CMD, TIME_STAMPS, RECORD_EVENT)))
    return t.select(
        "recording_id",
        "system_id",
        "packet_id",
        "payload_type",
        payload_label(F.col("payload_type")).alias("payload_label"),
        F.when(F.col("time_error") == 0, F.col("t_ns")).alias("t_ns"),
    )
