"""Spark reports against plain-Python references built from the packet format."""

import os

import numpy as np
import pytest
from pyspark.sql import functions as F

from daqflow.operators import config as C
from daqflow.operators import decode as D
from daqflow.operators import reblock as R
from daqflow.plans import batch

from . import bruteforce as BF

FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module", params=FOLDERS)
def base(request, data_root):
    return os.path.join(data_root, request.param)


def test_unpack_samples(spark, base):
    ref = BF.decoded(base)
    got = {
        (r.recording_id, r.system_id, r.channel, r.packet_id): r
        for r in batch.unpack_samples(spark, base).collect()
    }
    assert len(got) == len(ref)
    for r in ref.itertuples(index=False):
        g = got[(r.recording_id, r.system_id, r.channel, r.packet_id)]
        assert g.decode_error == r.decode_error
        assert g.pack == r.pack
        assert g.n_samples == r.n_samples
        assert g.t0_ns == r.t0_ns
        assert g.muted == r.muted
        assert g.samples == r.samples


@pytest.mark.parametrize("block_size", [32, 100])
def test_reblock_and_aligned(spark, base, block_size):
    valid = batch.valid_packets(spark, base)
    ref = BF.blocks(base, block_size)
    got = {
        (r.recording_id, r.system_id, r.channel, r.block_id): r.counts
        for r in R.reblock(valid, block_size).collect()
    }
    assert got == ref
    ref_al = BF.aligned(ref)
    got_al = {
        (r.recording_id, r.system_id, r.channel, r.block_id): r.counts
        for r in R.reblock_aligned(valid, block_size).collect()
    }
    assert got_al == ref_al


def test_export_values(spark, base):
    block_size = 32
    valid = batch.valid_packets(spark, base)
    cfg = {(r.recording_id, r.channel): r.mu_per_volt for r in C.channel_config(valid).collect()}
    ref = BF.aligned(BF.blocks(base, block_size))
    got = R.export_blocks(valid, C.channel_config(valid), block_size).collect()
    assert len(got) == len(ref)
    for r in got:
        counts = ref[(r.recording_id, r.system_id, r.channel, r.block_id)]
        want = BF.eu(counts, cfg.get((r.recording_id, r.channel), 1.0))
        assert np.array_equal(np.asarray(r.v, dtype=np.float32), np.asarray(want, dtype=np.float32))


def test_reblock_does_not_depend_on_partitions(spark, base):
    valid = batch.valid_packets(spark, base)
    before = spark.conf.get("spark.sql.shuffle.partitions")
    try:
        spark.conf.set("spark.sql.shuffle.partitions", "3")
        a = sorted(map(tuple, R.reblock(valid, 32).collect()))
        spark.conf.set("spark.sql.shuffle.partitions", "17")
        b = sorted(map(tuple, R.reblock(valid, 32).collect()))
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", before)
    assert a == b


def test_block_law(spark, base):
    valid = batch.valid_packets(spark, base)
    rem = R.reblock_remainder(valid, 32)
    bad = rem.filter(F.col("blocks") * 32 + F.col("remainder") != F.col("total")).count()
    assert bad == 0
    nblocks = R.reblock(valid, 32).count()
    assert rem.agg(F.sum("blocks")).first()[0] == nblocks


def test_lcs_parse(spark, base):
    ref = BF.lcs_parse(base)
    got = batch.lcs_parse(spark, base).toPandas()
    key = ["recording_id", "system_id", "packet_id", "pos"]
    ref = ref.sort_values(key).reset_index(drop=True)
    got = got.sort_values(key).reset_index(drop=True)
    assert len(ref) == len(got)
    for col in ["cmd", "value"]:
        assert ref[col].fillna("\0").tolist() == got[col].fillna("\0").tolist(), col
    assert ref["channel"].fillna(-1).astype(int).tolist() == got["channel"].fillna(-1).astype(int).tolist()
    assert np.allclose(ref["value_num"].to_numpy(float), got["value_num"].to_numpy(float))


def test_config_at_eos(spark, base):
    ref = BF.config_at_eos(base)
    got = {}
    for r in batch.config_at_eos(spark, base).collect():
        got[(r.recording_id, r.cmd, r.channel)] = (r.value, r.value_num, r.eos_packet_id)
    assert got.keys() == ref.keys()
    for k, (value, num, eos) in ref.items():
        assert got[k][0] == value and got[k][2] == eos
        assert got[k][1] == pytest.approx(num)


def test_text_to_number_cases(spark):
    # Made-up command values covering the number rules.
    cases = [("10.5abc", 10.5), ("abc", 0.0), ("1e3", 1000.0), ("", 0.0), (None, 0.0), ("1.2e+01", 12.0), ("3.1abc", 3.1), ("-.5x", -0.5)]
    df = spark.createDataFrame([(v,) for v, _ in cases], "v string")
    got = [r[0] for r in df.select(C.text_to_number(F.col("v"))).collect()]
    assert got == [n for _, n in cases]


def test_strict_decode_report_fails_on_fatal(spark, data_root):
    valid = batch.valid_packets(spark, os.path.join(data_root, "odd"))
    with pytest.raises(Exception):
        D.decode_error_report(valid, strict=True).collect()


def test_overwrite_samples(spark, base):
    ref = BF.overwrite(base)
    got = {
        (r.recording_id, r.system_id, r.channel, r.packet_id): (r.override_id, bytes(r.payload), r.replaced)
        for r in batch.overwrite_samples(spark, base).collect()
    }
    assert got == ref


def _rank_ok(sorted_vals, q, value):
    n = len(sorted_vals)
    lo = max(1, int(np.floor((q - 0.01) * n)))
    hi = min(n, int(np.ceil((q + 0.01) * n)))
    return value in set(sorted_vals[lo - 1 : hi])


def test_volts_quantiles_within_rank_tolerance(spark, base):
    ref = BF.decoded(base)
    series = {}
    for r in ref.itertuples(index=False):
        if r.filled is not None:
            series.setdefault((r.recording_id, r.system_id, r.channel), []).extend(
                c / BF.COUNTS_PER_VOLT for c in r.filled
            )
    got = batch.volts_quantiles(spark, base).collect()
    assert len(got) == len([k for k, v in series.items() if v])
    for r in got:
        vals = sorted(series[(r.recording_id, r.system_id, r.channel)])
        assert r.n == len(vals)
        for q, value in [(0.01, r.p01), (0.5, r.p50), (0.99, r.p99)]:
            assert _rank_ok(vals, q, value)


def test_ptp_offset_quantiles_within_rank_tolerance(spark, base):
    v = BF.valid_packets(base)
    offsets = {}
    for r in v[v.payload_type == 3].itertuples(index=False):
        if len(r.payload) >= 20:
            off = int.from_bytes(r.payload[8:12], "little", signed=True)
            offsets.setdefault((r.recording_id, r.system_id), []).append(abs(off))
    got = batch.ptp_offset_quantiles(spark, base).collect()
    assert len(got) == len(offsets)
    for r in got:
        vals = sorted(offsets[(r.recording_id, r.system_id)])
        assert r.n == len(vals)
        assert _rank_ok(vals, 0.5, r.p50) and _rank_ok(vals, 0.99, r.p99)
