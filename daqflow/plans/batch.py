"""Batch reports over a folder of landed tables, one function per report.

Each function takes a SparkSession and a folder holding one ``<table>.parquet``
per table (packets, recording_files, header_packets, footer_packets,
sample_overrides) and returns a lazy DataFrame.  Raw packets are read with
the declared schema and landed (framing check, repeats dropped) on the way.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.constants import BLOCK_SIZE
from ..operators import config as C
from ..operators import decode as D
from ..operators import dumps as DU
from ..operators import events as E
from ..operators import files as FI
from ..operators import landing as L
from ..operators import meta as M
from ..operators import overwrite as O
from ..operators import reblock as R
from ..operators import scale as S
from ..operators import self_test as ST
from ..operators import signal as G
from ..operators import summary as Y
from ..operators import timing as TM
from ..session import scratch_path
from ..sources import recording_file as RF
from ..sources.tables import read_from, table_path
from . import jobs


def raw_packets(spark: SparkSession, base: str) -> DataFrame:
    return read_from(spark, base, "packets")


_LANDED: dict[tuple, str] = {}


def valid_packets(spark: SparkSession, base: str) -> DataFrame:
    """Valid packets of a folder's packet table, landed once per session and state of that table.

    Most reports use the valid packets in several branches of one plan, and successive reports read the same folder. So
    landing, a shuffle of every payload, runs once and writes a Parquet table to the shared folder: later scans read only
    the columns and payload types they need. Without a shared folder landing stays part of each plan.
    """
    raw = raw_packets(spark, base)
    if not (spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()):
        return L.land_packets(raw)
    key = (spark.sparkContext.applicationId, table_path(base, "packets"), jobs.state_of(spark, table_path(base, "packets")))
    landed = L.land_packets(raw)
    if key not in _LANDED:
        path = scratch_path(spark, "landed-packets")
        landed.write.parquet(path)
        _LANDED[key] = path
    return spark.read.schema(landed.schema).parquet(_LANDED[key])


# ---------------------------------------------------------------- landing


def land_packets(spark, base):
    return valid_packets(spark, base)


def framing_errors(spark, base):
    return L.framing_errors(raw_packets(spark, base))


def duplicate_packets(spark, base):
    return L.duplicate_packets(raw_packets(spark, base))


def packet_mix(spark, base):
    return L.packet_mix(valid_packets(spark, base))


# ---------------------------------------------------------------- decode


def sample_info(spark, base):
    return D.sample_info(valid_packets(spark, base))


def packet_time(spark, base):
    return D.packet_time(valid_packets(spark, base))


def unpack_samples(spark, base):
    return D.unpack_samples(valid_packets(spark, base))


def muted_zero_fill(spark, base):
    return D.muted_zero_fill(valid_packets(spark, base))


def decode_error_report(spark, base):
    return D.decode_error_report(valid_packets(spark, base))


# ---------------------------------------------------------------- metadata


def lcs_packets(spark, base):
    return M.lcs_packets(valid_packets(spark, base))


def ptp4l_stats(spark, base):
    return M.ptp4l_stats(valid_packets(spark, base))


def phc2sys_stats(spark, base):
    return M.phc2sys_stats(valid_packets(spark, base))


def pps_sync_stats(spark, base):
    return M.pps_sync_stats(valid_packets(spark, base))


def time_stamps(spark, base):
    return M.time_stamps(valid_packets(spark, base))


def record_events(spark, base):
    return M.record_events(valid_packets(spark, base))


def sys_packet_time(spark, base):
    return M.sys_packet_time(valid_packets(spark, base))


def time_status_decode(spark, base):
    return M.time_status_decode(valid_packets(spark, base))


# ---------------------------------------------------------------- configuration


def lcs_parse(spark, base):
    return C.lcs_parse(valid_packets(spark, base))


def config_at_eos(spark, base):
    return C.config_at_eos(valid_packets(spark, base))


def channel_config(spark, base):
    return C.channel_config(valid_packets(spark, base))


def sample_rate_config(spark, base):
    return C.sample_rate_config(valid_packets(spark, base))


def config_after_eos(spark, base):
    return C.config_after_eos(valid_packets(spark, base))


def box_config_history(spark, base):
    return C.box_config_history(valid_packets(spark, base), read_from(spark, base, "recording_files"))


# ---------------------------------------------------------------- scaling


def volts_double(spark, base):
    return S.volts_double(valid_packets(spark, base))


def volts_float(spark, base):
    return S.volts_float(valid_packets(spark, base))


def engineering_units(spark, base):
    return S.engineering_units(valid_packets(spark, base))


# ---------------------------------------------------------------- counts and rates


def channel_counts(spark, base):
    return Y.channel_counts(valid_packets(spark, base))


def recording_extent(spark, base):
    return Y.recording_extent(valid_packets(spark, base))


def count_uniformity(spark, base):
    return Y.count_uniformity(valid_packets(spark, base))


def export_length(spark, base):
    return Y.export_length(valid_packets(spark, base))


def sample_rate_measured(spark, base):
    return Y.sample_rate_measured(valid_packets(spark, base))


def sample_rate_changes(spark, base):
    return Y.sample_rate_changes(valid_packets(spark, base))


def sample_index(spark, base):
    return Y.sample_index(valid_packets(spark, base))


def packet_gaps(spark, base):
    return Y.packet_gaps(valid_packets(spark, base))


def recording_summary(spark, base):
    return Y.recording_summary(valid_packets(spark, base), BLOCK_SIZE)


def sample_rate_check(spark, base):
    return Y.sample_rate_check(valid_packets(spark, base))


def clock_drift(spark, base):
    return Y.clock_drift(valid_packets(spark, base))


# ---------------------------------------------------------------- blocks


def reblock(spark, base):
    return R.reblock(valid_packets(spark, base), BLOCK_SIZE)


def reblock_remainder(spark, base):
    return R.reblock_remainder(valid_packets(spark, base), BLOCK_SIZE)


def reblock_aligned(spark, base):
    return R.reblock_aligned(valid_packets(spark, base), BLOCK_SIZE)


def export_recording(spark, base, block_size: int = BLOCK_SIZE):
    valid = valid_packets(spark, base)
    return R.export_blocks(valid, C.channel_config(valid), block_size)


def bounded_export(spark, base, block_size: int = BLOCK_SIZE, req: int = -1, bound: str = "max", compat: bool = False):
    valid = valid_packets(spark, base)
    limits = R.usable_blocks(Y.export_length(valid, req, bound), block_size, compat)
    return R.export_blocks(valid, C.channel_config(valid), block_size, limits)


def block_overview(spark, base, block_size: int = BLOCK_SIZE):
    return G.block_overview_of(export_recording(spark, base, block_size))


# ---------------------------------------------------------------- signal


def channel_signal_stats(spark, base):
    return G.channel_signal_stats(valid_packets(spark, base))


def clipping_report(spark, base):
    return G.clipping_report(valid_packets(spark, base))


def volts_quantiles(spark, base):
    return G.volts_quantiles(valid_packets(spark, base))


def explode_samples(spark, base):
    valid = valid_packets(spark, base)
    headers = Y.packet_headers(valid)
    return G.explode_samples_of(D.decoded_series(valid), Y.series_index(headers), C.sample_rate_config(valid))


def muted_channels(spark, base):
    return G.muted_channels(valid_packets(spark, base))


def events_to_packets(spark, base):
    return E.events_to_packets(valid_packets(spark, base))


def overwrite_samples(spark, base):
    return O.overwrite_samples(valid_packets(spark, base), read_from(spark, base, "sample_overrides"))


def event_windows(spark, base):
    return E.event_windows(valid_packets(spark, base))


def channel_spectrum(spark, base, size: int = 256):
    valid = valid_packets(spark, base)
    return G.channel_spectrum(R.reblock(valid, size), C.sample_rate_config(valid), size)


def overwrite_roundtrip(spark, base):
    return O.overwrite_roundtrip(valid_packets(spark, base))


# ---------------------------------------------------------------- timing


def stats_per_second(spark, base):
    return TM.stats_per_second(valid_packets(spark, base))


def stats_gaps(spark, base):
    return TM.stats_gaps(valid_packets(spark, base))


def clock_health(spark, base):
    return TM.clock_health(valid_packets(spark, base))


def clock_status_changes(spark, base):
    return TM.clock_status_changes(valid_packets(spark, base))


def second_counter_mismatch(spark, base):
    return TM.second_counter_mismatch(valid_packets(spark, base))


def ptp_offset_quantiles(spark, base):
    return TM.ptp_offset_quantiles(valid_packets(spark, base))


def late_packets(spark, base):
    return TM.late_packets(valid_packets(spark, base))


def landing_latency(spark, base):
    return TM.landing_latency(valid_packets(spark, base))


def landing_throughput(spark, base):
    return TM.landing_throughput(valid_packets(spark, base))


# ---------------------------------------------------------------- files


def scan_recording_files(spark, base):
    """Packets and skipped byte ranges (no packet type) of whole recording files, kept as a table for later readers."""
    found = RF.packets(RF.pieces_of_table(read_from(spark, base, "raw_files"), "file_id", "content"))
    path = scratch_path(spark, "scanned-files")
    found.withColumn("skipped", F.col("packet_type").isNull()).write.partitionBy("skipped").parquet(path)
    return spark.read.schema(found.schema).parquet(path).drop("skipped").withColumn("file_id", F.col("file").cast("long"))


def recover_packets(spark, base):
    """Every readable packet of whole recording files, also behind damaged bytes."""
    names = ["file_id", "byte_offset", "payload_type", "system_id", "channel", "payload_size", "packet_id", "payload"]
    return scan_recording_files(spark, base).where("packet_type IS NOT NULL").select(*names)


def scan_packets_index(spark, base, range_bytes: int = 1 << 16):
    """A plan for reading the files again in ranges that begin and end with a packet, written as a table."""
    ranges = RF.packet_ranges(scan_recording_files(spark, base), range_bytes)
    ranges = ranges.select(F.col("file").cast("long").alias("file_id"), *ranges.columns[1:])
    path = scratch_path(spark, "packet-ranges")
    ranges.write.parquet(path)
    return spark.read.schema(ranges.schema).parquet(path)


def export_recording_files(spark, base, block_size: int = BLOCK_SIZE):
    """From whole recording files to the dataset's chunks, with all tables in between."""
    files = read_from(spark, base, "raw_files")
    chunks = jobs.export_files(files, "file_id", "content", scratch_path(spark, "exported-files"), block_size)
    return chunks.select(F.col("recording_id").cast("long").alias("file_id"), "system_id", "block_id", "channel", "v")


def self_test_report(spark, base):
    """Offset, amplitude and phase of the test sine on every channel of whole recording files, and what remains."""
    found = scan_recording_files(spark, base).withColumnRenamed("file", "recording_id")
    valid = L.land_packets(found.withColumn("landed_at", F.timestamp_micros("byte_offset")))
    out = ST.self_test_report(valid)
    return out.select(F.col("recording_id").cast("long").alias("file_id"), *out.columns[1:])


def repair_recording_files(spark, base):
    """Whole recording files in place of damaged or never closed ones, with a footer computed from their packets."""
    new = jobs.repair_files(read_from(spark, base, "raw_files"), "file_id", "file_name", "content", scratch_path(spark, "repaired"))
    return new.select(F.col("recording_id").cast("long").alias("file_id"), "content", "packets", "dropped_bytes")


def export_chunks_roundtrip(spark, base):
    """Datasets of long and of short blocks, written, read back and compared with values computed afresh."""
    valid, path = valid_packets(spark, base), scratch_path(spark, "export-check")
    return jobs.check_export(valid, f"{path}/long").union(jobs.check_export(valid, f"{path}/short", 256))


def build_recording_tables(spark, base):
    """All typed tables of the recordings, and a manifest of what they hold."""
    tables = [read_from(spark, base, name) for name in ("packets", "header_packets", "footer_packets")]
    return jobs.build_tables(*tables, scratch_path(spark, "recording-tables"))


def recording_header(spark, base):
    return FI.recording_header(read_from(spark, base, "header_packets"))


def header_keywords(spark, base):
    return FI.header_keywords(read_from(spark, base, "header_packets"))


def header_file_list(spark, base):
    return FI.header_file_list(read_from(spark, base, "header_packets"))


def recording_footer(spark, base):
    return FI.recording_footer(read_from(spark, base, "footer_packets"))


def footer_check(spark, base):
    return FI.footer_check(read_from(spark, base, "footer_packets"), valid_packets(spark, base))


def reconstruct_footer(spark, base):
    return FI.reconstruct_footer(read_from(spark, base, "footer_packets"), valid_packets(spark, base))


def catalog_recordings(spark, base):
    return FI.catalog_recordings(
        read_from(spark, base, "recording_files"),
        read_from(spark, base, "header_packets"),
        read_from(spark, base, "footer_packets"),
        valid_packets(spark, base),
    )


def validate_recordings(spark, base):
    return FI.validate_recordings(
        raw_packets(spark, base),
        valid_packets(spark, base),
        read_from(spark, base, "recording_files"),
        read_from(spark, base, "header_packets"),
        read_from(spark, base, "footer_packets"),
    )


# ---------------------------------------------------------------- text dumps


def csv_dump(spark, base):
    return DU.volts_rows(valid_packets(spark, base))


def wide_capture(spark, base):
    return DU.wide_lines(valid_packets(spark, base))
