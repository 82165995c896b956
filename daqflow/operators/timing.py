"""Clock and delivery monitoring: timing-report counts and gaps, clock health,
status changes, counter mismatches, offset quantiles, late packets, landing
throughput."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.bytes import floor_div
from ..functions.constants import BASE_PACKET_BYTES, CH_DATA, PTP4L, STATS_TYPES
from .meta import pps_sync_stats, ptp4l_stats, status_fields, sys_packet_time, time_stamps
from .sequence import previous_values
from .summary import SYS_KEY, packet_headers

STATS_KEY = ["recording_id", "system_id", "payload_type"]
NS_PER_SEC = 1_000_000_000
NS_PER_MIN = 60 * NS_PER_SEC


DAY = 86_400


def stats_per_second_of(times: DataFrame) -> DataFrame:
    t = times.filter(F.col("payload_type").isin(*STATS_TYPES) & F.col("t_ns").isNotNull())
    sec = floor_div(F.col("t_ns"), NS_PER_SEC).cast("bigint")
    return t.groupBy(*STATS_KEY, sec.alias("sec")).agg(F.count(F.lit(1)).alias("packets"))


def stats_per_second(valid: DataFrame) -> DataFrame:
    """Timing-statistics packets per source and second."""
    return stats_per_second_of(sys_packet_time(valid))


def stats_gaps_of(per_second: DataFrame) -> DataFrame:
    """Seconds with no report strictly between a source's first and last second.

    Each present second is paired with the previous present second (a two-level
    lag, no per-source task), and only the holes between them are generated.
    """
    p = previous_values(per_second.select(*STATS_KEY, "sec"), STATS_KEY, "sec", [])
    holes = p.filter(F.col("sec") - F.col("prev_sec") > 1)
    # Day by day: a clock that jumps by decades never makes one array of all seconds between.
    days = holes.select(*STATS_KEY, "sec", F.explode(F.sequence(F.col("prev_sec") + 1, F.col("sec") - 1, F.lit(DAY))).alias("lo"))
    seq = F.sequence(F.col("lo"), F.least(F.col("lo") + DAY, F.col("sec")) - 1)
    return days.select(*STATS_KEY, F.explode(seq).alias("missing_sec"))


def stats_gaps(valid: DataFrame) -> DataFrame:
    """Seconds in which a timing source stopped reporting."""
    return stats_gaps_of(stats_per_second(valid))


def minute(ns):
    return floor_div(ns, NS_PER_MIN).cast("bigint")


def clock_health(valid: DataFrame) -> DataFrame:
    """Per-minute worst PTP offset, worst PPS error, bad PTP status and missing reports."""
    ptp = ptp4l_stats(valid).filter(F.col("t_ns").isNotNull()).select(
        *SYS_KEY,
        minute(F.col("t_ns")).alias("minute"),
        F.abs(F.col("offset").cast("bigint")).alias("off"),
        F.lit(None).cast("bigint").alias("perr"),
        F.lit(0).alias("bad"),
    )
    pps = pps_sync_stats(valid).filter(F.col("t_ns").isNotNull()).select(
        *SYS_KEY,
        minute(F.col("t_ns")).alias("minute"),
        F.lit(None).cast("bigint").alias("off"),
        F.abs(F.col("error").cast("bigint")).alias("perr"),
        F.lit(0).alias("bad"),
    )
    ts = time_stamps(valid).filter(F.col("sec_linux").isNotNull())
    ptp_sts = status_fields(F.col("status"))["ptp_sts"]
    stamps = ts.select(
        *SYS_KEY,
        floor_div(F.col("sec_linux"), 60).cast("bigint").alias("minute"),
        F.lit(None).cast("bigint").alias("off"),
        F.lit(None).cast("bigint").alias("perr"),
        F.when(ptp_sts != 1, 1).otherwise(0).alias("bad"),
    )
    u = ptp.unionByName(pps).unionByName(stamps)
    g = u.groupBy(*SYS_KEY, "minute").agg(
        F.max("off").alias("max_abs_offset"),
        F.max("perr").alias("max_abs_pps_error"),
        F.sum("bad").cast("bigint").alias("bad_ptp_status"),
    )
    gaps = stats_gaps(valid).filter(F.col("payload_type") == PTP4L)
    missing = gaps.groupBy(*SYS_KEY, floor_div(F.col("missing_sec"), 60).cast("bigint").alias("minute")).agg(
        F.count(F.lit(1)).alias("missing_seconds")
    )
    j = g.join(missing, [*SYS_KEY, "minute"], "left")
    return j.select(
        *SYS_KEY,
        "minute",
        "max_abs_offset",
        "max_abs_pps_error",
        "bad_ptp_status",
        F.coalesce(F.col("missing_seconds"), F.lit(0)).cast("bigint").alias("missing_seconds"),
    )


def clock_status_changes(valid: DataFrame) -> DataFrame:
    """Moments when a box's clock status word changed, old and new states decoded."""
    ts = time_stamps(valid).filter(F.col("sec_linux").isNotNull())
    f = status_fields(F.col("status"))
    d = ts.select(*SYS_KEY, "packet_id", "sec_linux", "status", f["ptp_label"].alias("ptp_label"), f["pps_src_label"].alias("pps_src_label"))
    p = previous_values(d, SYS_KEY, ["sec_linux", "packet_id"], ["status", "ptp_label", "pps_src_label"], bucket=86400)
    changed = F.col("prev_packet_id").isNotNull() & ~F.col("status").eqNullSafe(F.col("prev_status"))
    return p.filter(changed).select(
        *SYS_KEY,
        "packet_id",
        "sec_linux",
        "prev_status",
        "status",
        "prev_ptp_label",
        "ptp_label",
        "prev_pps_src_label",
        "pps_src_label",
    )


def second_counter_mismatch(valid: DataFrame) -> DataFrame:
    """Time-stamp packets whose four second counters disagree."""
    names = ["sec_emac1", "sec_fpga", "sec_irig", "sec_linux"]
    ts = time_stamps(valid).dropna(subset=names)
    same = (F.col("sec_emac1") == F.col("sec_linux")) & (F.col("sec_fpga") == F.col("sec_linux")) & (
        F.col("sec_irig") == F.col("sec_linux")
    )
    return ts.filter(~same).select(
        *SYS_KEY,
        "packet_id",
        "sec_linux",
        (F.col("sec_fpga") - F.col("sec_linux")).alias("fpga_minus_linux"),
        (F.col("sec_irig") - F.col("sec_linux")).alias("irig_minus_linux"),
        (F.col("sec_emac1") - F.col("sec_linux")).alias("emac_minus_linux"),
    )


def ptp_offset_quantiles(valid: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 99th percentile of absolute PTP offset."""
    p = ptp4l_stats(valid).filter(F.col("offset").isNotNull())
    g = p.groupBy(*SYS_KEY).agg(
        F.count(F.lit(1)).alias("n"),
        F.percentile_approx(F.abs(F.col("offset").cast("bigint")), [0.5, 0.99], accuracy).alias("q"),
    )
    return g.select(*SYS_KEY, "n", F.col("q")[0].alias("p50"), F.col("q")[1].alias("p99"))


def lateness(valid: DataFrame) -> DataFrame:
    """Channel packets with a time, and how late they landed in microseconds."""
    h = packet_headers(valid).filter(F.col("t0_ns").isNotNull())
    late = F.unix_micros(F.col("landed_at")) - floor_div(F.col("t0_ns"), 1000).cast("bigint")
    return h.select("recording_id", "system_id", "channel", "packet_id", "t0_ns", "landed_at", late.alias("lateness_us"))


def late_packets(valid: DataFrame, threshold_s: float = 10.0) -> DataFrame:
    """Channel packets that landed more than ``threshold_s`` after their sample time."""
    return lateness(valid).filter(F.col("lateness_us") > F.lit(int(threshold_s * 1_000_000)))


def landing_latency(valid: DataFrame, threshold_s: float = 10.0) -> DataFrame:
    """Delivery delay of channel data per recording and system."""
    lt = lateness(valid)
    return lt.groupBy(*SYS_KEY).agg(
        F.count(F.lit(1)).alias("packets"),
        F.avg("lateness_us").alias("mean_us"),
        F.max("lateness_us").alias("max_us"),
        F.count_if(F.col("lateness_us") > F.lit(int(threshold_s * 1_000_000))).alias("late"),
    )


def landing_throughput(valid: DataFrame) -> DataFrame:
    """Landed packets and bytes per box and minute of landing (tumbling windows).

    Distinct recordings are counted exactly with a two-step aggregate: first
    per (box, minute, recording), then per (box, minute).
    """
    w = F.window("landed_at", "1 minute")
    per_rec = valid.groupBy("system_id", w.alias("w"), "recording_id").agg(
        F.count(F.lit(1)).alias("packets"),
        F.sum(F.col("payload_size") + BASE_PACKET_BYTES).alias("bytes"),
        F.count_if(F.col("payload_type") == CH_DATA).alias("data_packets"),
    )
    return per_rec.groupBy("system_id", F.col("w.start").alias("window_start")).agg(
        F.sum("packets").cast("bigint").alias("packets"),
        F.sum("bytes").cast("bigint").alias("bytes"),
        F.sum("data_packets").cast("bigint").alias("data_packets"),
        F.count(F.lit(1)).alias("recordings"),
    )
