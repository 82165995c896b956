"""Recording files: header and footer packets, footer reconciliation, catalog
and health reports."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions import bytes as B
from ..functions.constants import (
    BASE_PACKET_BYTES,
    CH_DATA,
    FOOTER_PACKET_BYTES,
    FOOTER_TYPE,
    HEADER_PACKET_BYTES,
    HEADER_TYPE,
    N_CHANNELS,
    PACKET_START,
    USABLE_CODES,
)
from .config import eos_packets
from .decode import with_header
from .landing import data_packets
from .meta import lcs_packets
from .summary import count_uniformity, packet_gaps, recording_extent

WS = "[ \\t\\n\\x0B\\f\\r]"


def _trim_ws(c):
    return F.regexp_replace(c, f"^{WS}+|{WS}+$", "")


def recording_header(headers: DataFrame) -> DataFrame:
    """Header packets decoded into the keyword text and the file-list text."""
    raw = F.col("raw")
    ok = (B.byte_len(raw) == HEADER_PACKET_BYTES) & (B.le_uint(raw, 0, 1) == HEADER_TYPE)
    return headers.select(
        "recording_id",
        F.coalesce(ok, F.lit(False)).alias("header_ok"),
        B.nul_text(raw, 1, 4096).alias("keyword_value"),
        B.nul_text(raw, 4097, 1024).alias("keyword_value_files"),
    )


def header_keywords_of(header: DataFrame) -> DataFrame:
    lines = F.transform(F.split(F.col("keyword_value"), "\n"), lambda x: F.regexp_replace(x, "\r$", ""))
    e = header.filter(F.col("keyword_value").isNotNull()).select(
        "recording_id", F.posexplode(lines).alias("pos", "line")
    )
    e = e.filter(F.instr("line", "=") > 0).select(
        "recording_id",
        "pos",
        _trim_ws(F.substring_index("line", "=", 1)).alias("keyword"),
        _trim_ws(F.expr("substring(line, instr(line, '=') + 1)")).alias("value"),
    )
    e = e.filter(F.col("keyword") != "")
    return e.groupBy("recording_id", "keyword").agg(F.max_by("value", "pos").alias("value"))


def header_keywords(headers: DataFrame) -> DataFrame:
    """keyword=value pairs of each header (the last line wins for a repeated keyword)."""
    return header_keywords_of(recording_header(headers))


def header_file_list_of(header: DataFrame) -> DataFrame:
    e = header.filter(F.col("keyword_value_files").isNotNull()).select(
        "recording_id", F.posexplode(F.split(F.col("keyword_value_files"), ";")).alias("pos", "entry")
    )
    e = e.filter(F.instr("entry", "=") > 0).select(
        "recording_id",
        F.col("pos").cast("int").alias("pos"),
        _trim_ws(F.substring_index("entry", "=", 1)).alias("file_name"),
        _trim_ws(F.expr("substring(entry, instr(entry, '=') + 1)")).alias("checksum"),
    )
    g = e.groupBy("recording_id", "file_name").agg(F.max_by(F.struct("checksum", "pos"), "pos").alias("last"))
    return g.select("recording_id", "file_name", F.col("last.checksum").alias("checksum"), F.col("last.pos").alias("pos"))


def header_file_list(headers: DataFrame) -> DataFrame:
    """Configuration files named in each header, with their checksums."""
    return header_file_list_of(recording_header(headers))


def recording_footer(footers: DataFrame) -> DataFrame:
    """Footer packets decoded: start, end, per-channel sample counts, file size, text."""
    raw = F.col("raw")
    ok = F.coalesce((B.byte_len(raw) == FOOTER_PACKET_BYTES) & (B.le_uint(raw, 0, 1) == FOOTER_TYPE), F.lit(False))
    counts = F.array(*[B.le_uint(raw, 24 + 8 * i, 8) for i in range(N_CHANNELS)])
    return footers.select(
        "recording_id",
        ok.alias("footer_ok"),
        F.when(ok, B.le_uint(raw, 8, 8)).alias("start_ns"),
        F.when(ok, B.le_uint(raw, 16, 8)).alias("end_ns"),
        F.when(ok, counts).alias("sample_counts"),
        F.when(ok, B.le_uint(raw, 152, 8)).alias("file_size"),
        F.when(ok, B.nul_text(raw, 416, 256)).alias("keyword_value"),
    )


def computed_counts(valid: DataFrame) -> DataFrame:
    """Samples per (recording, channel) over all systems, from packet headers."""
    h = with_header(data_packets(valid))
    n = F.when(F.col("info_error").isin(*USABLE_CODES), F.greatest(F.col("n_samples"), F.lit(0))).otherwise(0)
    return h.groupBy("recording_id", "channel").agg(
        F.sum(n).cast("bigint").alias("computed"),
        F.min("t0_ns").alias("__start"),
        F.max("t0_ns").alias("__end"),
    )


def footer_check_of(footer: DataFrame, valid: DataFrame) -> DataFrame:
    ok = footer.filter("footer_ok")
    per_ch = ok.select(
        "recording_id", "start_ns", "end_ns", F.posexplode("sample_counts").alias("channel", "stored")
    )
    cc = computed_counts(valid)
    ext = cc.groupBy("recording_id").agg(F.min("__start").alias("t_min"), F.max("__end").alias("t_max"))
    j = per_ch.join(cc.select("recording_id", "channel", "computed"), ["recording_id", "channel"], "left").join(
        ext, "recording_id", "left"
    )
    computed = F.coalesce(F.col("computed"), F.lit(0)).cast("bigint")
    return j.select(
        "recording_id",
        F.col("channel").cast("int").alias("channel"),
        "stored",
        computed.alias("computed"),
        F.coalesce(F.col("stored") == computed, F.lit(False)).alias("counts_match"),
        F.coalesce(F.col("start_ns") == F.col("t_min"), F.lit(False)).alias("start_ok"),
        F.coalesce(F.col("end_ns") == F.col("t_max"), F.lit(False)).alias("end_ok"),
    )


def footer_check(footers: DataFrame, valid: DataFrame) -> DataFrame:
    """Stored footer counts and extent compared with what the packets hold."""
    return footer_check_of(recording_footer(footers), valid)


def reconstruct_footer(footers: DataFrame, valid: DataFrame) -> DataFrame:
    """Footer facts rebuilt from the packets for recordings without a valid footer."""
    good = recording_footer(footers).filter("footer_ok").select("recording_id")
    recs = valid.select("recording_id").distinct().join(good, "recording_id", "left_anti")
    ext = recording_extent(valid).select("recording_id", "start_ns", "end_ns")
    cc = computed_counts(valid).filter(F.col("channel").between(0, N_CHANNELS - 1))
    per = cc.groupBy("recording_id").agg(F.map_from_entries(F.collect_list(F.struct("channel", "computed"))).alias("m"))
    counts = F.transform(
        F.sequence(F.lit(0), F.lit(N_CHANNELS - 1)), lambda c: F.coalesce(F.element_at(F.col("m"), c), F.lit(0).cast("bigint"))
    )
    j = recs.join(ext, "recording_id", "left").join(per, "recording_id", "left")
    counts = F.when(F.col("m").isNull(), F.array_repeat(F.lit(0).cast("bigint"), N_CHANNELS)).otherwise(counts)
    return j.select("recording_id", "start_ns", "end_ns", counts.alias("sample_counts"))


def catalog_recordings(files: DataFrame, headers: DataFrame, footers: DataFrame, valid: DataFrame) -> DataFrame:
    """One row per recording file: file facts, header title, footer extent, channels, bytes."""
    title = (
        header_keywords(headers).filter(F.col("keyword") == "title").select("recording_id", F.col("value").alias("title"))
    )
    ext = (
        recording_footer(footers)
        .filter("footer_ok")
        .select("recording_id", F.col("start_ns").alias("f_start"), F.col("end_ns").alias("f_end"))
    )
    per_sys = data_packets(valid).groupBy("recording_id", "system_id").agg(F.count_distinct("channel").alias("n"))
    chans = per_sys.groupBy("recording_id").agg(F.sum("n").cast("bigint").alias("channels"))
    bytes_ = valid.groupBy("recording_id").agg(F.sum(F.col("payload_size") + BASE_PACKET_BYTES).alias("data_bytes"))
    site = _trim_ws(F.col("site"))
    j = (
        files.join(title, "recording_id", "left")
        .join(ext, "recording_id", "left")
        .join(chans, "recording_id", "left")
        .join(bytes_, "recording_id", "left")
    )
    return j.select(
        "recording_id",
        "system_id",
        F.when(site != "", site).alias("site"),
        "title",
        F.col("f_start").alias("start_ns"),
        F.col("f_end").alias("end_ns"),
        F.coalesce(F.col("channels"), F.lit(0)).cast("bigint").alias("channels"),
        F.coalesce(F.col("data_bytes"), F.lit(0)).cast("bigint").alias("data_bytes"),
        F.col("closed_at").isNull().alias("live"),
    )


def validate_recordings(
    raw: DataFrame, valid: DataFrame, files: DataFrame, headers: DataFrame, footers: DataFrame
) -> DataFrame:
    """Per-recording health: header, footer, configuration, counts, gaps, repeats, decode errors."""
    has_header = headers.select(
        "recording_id",
        ((B.byte_len("raw") == HEADER_PACKET_BYTES) & (B.le_uint("raw", 0, 1) == HEADER_TYPE)).alias("hh"),
    ).groupBy("recording_id").agg(F.max("hh").alias("has_header"))
    has_footer = recording_footer(footers).groupBy("recording_id").agg(F.max("footer_ok").alias("has_footer"))
    has_eos = eos_packets(lcs_packets(valid)).select(
        "recording_id", F.col("eos_packet_id").isNotNull().alias("has_eos")
    )
    uniform = count_uniformity(valid).groupBy("recording_id").agg(F.min(F.col("uniform").cast("int")).alias("u"))
    gaps = packet_gaps(valid).groupBy("recording_id").agg(F.sum("gap_size").alias("gaps"))
    framed = raw.groupBy("recording_id").agg(
        F.count_if(F.col("packet_type") == PACKET_START).alias("framed"),
        F.count_if(~F.coalesce(F.col("packet_type") == PACKET_START, F.lit(False))).alias("bad_framing"),
    )
    v = with_header(valid.withColumn("__d", F.col("payload_type") == CH_DATA))
    vcounts = v.groupBy("recording_id").agg(
        F.count(F.lit(1)).alias("valid"),
        F.count_if(F.col("__d") & (F.col("decode_error") != 0)).alias("bad_decode"),
    )
    ids = (
        raw.select("recording_id")
        .unionByName(files.select("recording_id"))
        .unionByName(headers.select("recording_id"))
        .unionByName(footers.select("recording_id"))
        .distinct()
    )
    j = ids
    for t in (has_header, has_footer, has_eos, uniform, gaps, framed, vcounts):
        j = j.join(t, "recording_id", "left")
    hb = F.coalesce(F.col("has_header"), F.lit(False))
    fb = F.coalesce(F.col("has_footer"), F.lit(False))
    eb = F.coalesce(F.col("has_eos"), F.lit(False))
    ub = F.coalesce(F.col("u") == 1, F.lit(False))
    gaps_c = F.coalesce(F.col("gaps"), F.lit(0)).cast("bigint")
    repeats = (F.coalesce(F.col("framed"), F.lit(0)) - F.coalesce(F.col("valid"), F.lit(0))).cast("bigint")
    bad_framing = F.coalesce(F.col("bad_framing"), F.lit(0)).cast("bigint")
    bad_decode = F.coalesce(F.col("bad_decode"), F.lit(0)).cast("bigint")
    out = j.select(
        "recording_id",
        hb.alias("has_header"),
        fb.alias("has_footer"),
        eb.alias("has_eos"),
        ub.alias("uniform"),
        gaps_c.alias("gaps"),
        repeats.alias("repeats"),
        bad_framing.alias("bad_framing"),
        bad_decode.alias("bad_decode"),
    )
    ok = (
        F.col("has_header")
        & F.col("has_footer")
        & F.col("has_eos")
        & F.col("uniform")
        & (F.col("gaps") == 0)
        & (F.col("repeats") == 0)
        & (F.col("bad_framing") == 0)
        & (F.col("bad_decode") == 0)
    )
    return out.withColumn("ok", ok)
