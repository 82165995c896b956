"""Signal around events, spectra, sample round trips and the jobs from recording files to datasets, against plain Python."""

import glob
import os
import struct

import numpy as np
import pytest

from daqflow.operators.reblock import reblock
from daqflow.plans import batch, jobs

BASE = struct.Struct("<BBBBIQ")
HEADER = bytes([99, 172]) + b"title=made up for the test".ljust(5120, b"\0")


def test_event_windows_equal_a_scan_of_all_samples(spark, sf_dir):
    got = {tuple(r)[:6]: r for r in batch.event_windows(spark, sf_dir).collect()}
    events = batch.record_events(spark, sf_dir).where("t_ns IS NOT NULL").collect()
    samples = batch.explode_samples(spark, sf_dir).where("t_ns IS NOT NULL").toPandas()
    eu = {(r.recording_id, r.system_id, r.channel, r.packet_id): r.eu for r in batch.engineering_units(spark, sf_dir).collect()}
    by_recording = dict(list(samples.groupby("recording_id")))
    want = {}
    for e in events:
        own = by_recording.get(e.recording_id)
        if own is None:
            continue
        hit = own[(own.t_ns >= e.t_ns - 50_000_000) & (own.t_ns < e.t_ns + 200_000_000)]
        for (system, channel), part in hit.sort_values("sample_idx").groupby(["system_id", "channel"]):
            first = own[(own.system_id == system) & (own.channel == channel)].groupby("packet_id").sample_idx.min()
            values = [eu[e.recording_id, system, channel, p][i - first[p]] for p, i in zip(part.packet_id, part.sample_idx)]
            key = (e.recording_id, e.system_id, e.channel, e.packet_id, system, channel)
            want[key] = (e.event, part.t_ns.iloc[0] - e.t_ns, values)
    assert want and got.keys() == want.keys()
    for key, (event, offset, values) in want.items():
        assert (got[key].event, got[key].first_offset_ns, got[key].eu) == (event, offset, values)


def test_spectrum_equals_the_defining_sum(spark, sf_dir):
    got = {(r.recording_id, r.system_id, r.channel): r for r in batch.channel_spectrum(spark, sf_dir).collect()}
    blocks = reblock(batch.valid_packets(spark, sf_dir), 256).toPandas()
    rates = {r.recording_id: r.sample_rate for r in batch.sample_rate_config(spark, sf_dir).collect()}
    i = np.arange(256)
    window = 0.5 - 0.5 * np.cos(2 * np.pi * i / 256)
    waves = np.exp(-2j * np.pi * np.outer(np.arange(129), i) / 256)
    sides = np.where(np.isin(np.arange(129), (0, 128)), 1, 2)
    seen = 0
    for key, part in blocks.groupby(["recording_id", "system_id", "channel"]):
        fs = rates.get(key[0]) or 0
        if fs > 0:
            volts = np.stack(part.counts) / 838930.3473257934
            power = np.abs((volts * window) @ waves.T) ** 2
            assert np.allclose(got[key].psd, (sides * power / (fs * (window**2).sum())).mean(0), rtol=1e-6, atol=1e-15)
            assert (got[key].segments, got[key].step_hz) == (len(part), fs / 256)
            seen += 1
    assert seen == len(got) > 0


def test_written_samples_survive(spark, sf_dir):
    rows = batch.overwrite_roundtrip(spark, sf_dir)
    assert rows.where("ok").count() == rows.count() > 0
    assert rows.where("replaced > 0").count() > 0


def _recording(system, damaged=False):
    """A made-up recording file: units of 2 per volt on channel 0, then four packets of 4 samples in each of 16 channels."""
    text = b"MU_Per_Volt_ 2 0\nstate eos"
    packets = [BASE.pack(170, 6, system, 0, 12 + len(text), 1) + struct.pack("<IIHH", 1, 0, len(text), 0) + text]
    for k in range(4):
        for channel in range(16):
            body = struct.pack("<III", (4 + 2) << 8, 0, 100 + k) + struct.pack("<4I", *[1000 * k + channel] * 4)
            packets.append(BASE.pack(170, 2, system, channel, len(body), k) + body)
    packets.append(packets[1])
    if damaged:
        packets[-2] = b"\x01" + packets[-2][1:]  # the last packet of channel 15
    return HEADER + b"".join(packets) + bytes([171]) + bytes(671)


def test_files_to_dataset_and_rerun(spark, scratch):
    rows = [(1, "a", _recording(5)), (2, "b", _recording(6, damaged=True)), (3, "c", HEADER)]
    files = spark.createDataFrame(rows, "file_id long, name string, content binary")
    out = os.path.join(scratch, "dataset")
    got = {(r.recording_id, r.system_id, r.block_id, r.channel): r.v for r in jobs.export_files(files, "file_id", "content", out, 8).collect()}
    # Damage to one packet costs the block that needs it, in all channels.
    assert got.keys() == {("1", 5, b, c) for b in (0, 1) for c in range(16)} | {("2", 6, 0, c) for c in range(16)}
    assert got["1", 5, 1, 0] == pytest.approx([2 * 2000 / 838930.3473257934] * 4 + [2 * 3000 / 838930.3473257934] * 4)
    assert got["1", 5, 0, 3] == pytest.approx([3 / 838930.3473257934] * 4 + [1003 / 838930.3473257934] * 4)
    skipped = spark.read.parquet(f"{out}/skipped_bytes").collect()
    assert [(r.recording_id, len(r.bytes)) for r in skipped] == [(2, 44)]
    assert spark.read.parquet(f"{out}/header_packets").count() == 3
    before = sorted(glob.glob(f"{out}/chunks/*/*.parquet"))
    assert jobs.export_files(files, "file_id", "content", out, 8).count() == len(got)
    assert sorted(glob.glob(f"{out}/chunks/*/*.parquet")) == before


def test_typed_tables_stay_the_same_on_a_rerun(spark, sf_dir, scratch):
    tables = [batch.read_from(spark, sf_dir, name) for name in ("packets", "header_packets", "footer_packets")]
    first = sorted(map(str, jobs.build_tables(*tables, scratch).collect()))
    bad = spark.read.parquet(f"{scratch}/quarantine").count()
    raw = tables[0].union(tables[0])
    assert sorted(map(str, jobs.build_tables(raw, *tables[1:], scratch).collect())) == first
    assert spark.read.parquet(f"{scratch}/quarantine").count() == bad > 0


def test_written_dataset_reads_back(spark, sf_dir, scratch):
    rows = jobs.check_export(batch.valid_packets(spark, sf_dir), scratch, 32).collect()
    assert rows and all(r.ok for r in rows) and any(r.blocks for r in rows)


def test_metadata_reports_read_only_their_packets(spark, sf_dir):
    plan = batch.lcs_parse(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "EqualTo(payload_type,6)" in plan
    counts = batch.packet_mix(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "payload:binary" not in counts
