"""Write jobs: landing reruns and increments, export with resume, footer merge,
override upsert and text dumps, each read back and compared with the reports."""

import os
import tempfile

import pytest
from pyspark.sql import functions as F

from daqflow.operators import config as C
from daqflow.operators import files as FI
from daqflow.operators import landing as L
from daqflow.operators import overwrite as O
from daqflow.operators import reblock as R
from daqflow.operators import summary as Y
from daqflow.plans import batch, jobs

B = 32
LANDED = [*L.LANDED_COLUMNS]


def rows(df, cols):
    return sorted((tuple(r[c] for c in cols) for r in df.select(*cols).collect()), key=repr)


def fresh():
    return tempfile.mkdtemp(prefix="daqflow-jobs-", dir="/tmp")


@pytest.fixture(scope="module")
def base(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="module")
def landed(spark, base):
    out = fresh()
    table, quarantine = os.path.join(out, "packets"), os.path.join(out, "quarantine")
    jobs.land(spark, os.path.join(base, "packets.parquet"), table, quarantine)
    return table, quarantine


def test_land_equals_valid_packets_and_quarantines_bad_framing(spark, base, landed):
    table, quarantine = landed
    assert rows(spark.read.parquet(table), LANDED) == rows(batch.land_packets(spark, base), LANDED)
    raw = batch.raw_packets(spark, base)
    assert spark.read.parquet(quarantine).count() == raw.filter(F.col("packet_type") != 170).count()


def test_land_rerun_and_increments_leave_the_table_as_one_landing(spark, base):
    out = fresh()
    raw = batch.raw_packets(spark, base)
    cut = raw.agg(F.expr("percentile_approx(landed_at, 0.5)")).first()[0]
    early, late = os.path.join(out, "early"), os.path.join(out, "late")
    raw.filter(F.col("landed_at") <= cut).write.parquet(early)
    # The later part also carries a sample of rows that already landed.
    raw.filter((F.col("landed_at") > cut) | (F.col("packet_id") % 3 == 0)).write.parquet(late)
    table, quarantine = os.path.join(out, "packets"), os.path.join(out, "quarantine")
    jobs.land(spark, early, table, quarantine)
    jobs.land(spark, late, table, quarantine)
    jobs.land(spark, late, table, quarantine)
    assert rows(spark.read.parquet(table), LANDED) == rows(batch.land_packets(spark, base), LANDED)


def test_export_writes_chunks_attributes_and_resumes(spark, base, landed):
    table, _ = landed
    out = fresh()
    jobs.export(spark, table, out, block_size=B)
    valid = spark.read.parquet(table)
    want = R.export_blocks(valid, C.channel_config(valid), B)
    cols = ["recording_id", "system_id", "block_id", "channel", "v"]
    chunks = spark.read.parquet(os.path.join(out, "chunks"))
    assert rows(chunks, cols) == rows(want, cols)
    summary = spark.read.parquet(os.path.join(out, "recording_summary"))
    want_summary = Y.recording_summary(valid, B)
    assert rows(summary, want_summary.columns) == rows(want_summary, want_summary.columns)
    config = spark.read.parquet(os.path.join(out, "channel_config"))
    assert config.count() == C.channel_config(valid).count()
    jobs.export(spark, table, out, block_size=B)
    jobs.export(spark, table, out, block_size=B, resume=False)
    assert rows(spark.read.parquet(os.path.join(out, "chunks")), cols) == rows(want, cols)
    assert spark.read.parquet(os.path.join(out, "recording_summary")).count() == want_summary.count()


def test_export_of_listed_recordings(spark, landed):
    table, _ = landed
    valid = spark.read.parquet(table)
    some = [r[0] for r in valid.select("recording_id").distinct().orderBy("recording_id").limit(3).collect()]
    out = fresh()
    jobs.export(spark, table, out, block_size=B, recordings=some)
    got = spark.read.parquet(os.path.join(out, "recording_summary")).select("recording_id").distinct()
    assert sorted(r[0] for r in got.collect()) == sorted(
        r[0] for r in Y.recording_summary(valid.filter(F.col("recording_id").isin(some)), B).select("recording_id").distinct().collect()
    )


def test_merge_footers_adds_rebuilt_rows_and_keeps_valid_ones(spark, base, landed):
    table, _ = landed
    out = os.path.join(fresh(), "recording_footer")
    footers = batch.read_from(spark, base, "footer_packets")
    jobs.merge_footers(spark, out, footers, table)
    merged = spark.read.parquet(out)
    valid_footers = FI.recording_footer(footers).filter("footer_ok")
    rebuilt = FI.reconstruct_footer(footers, spark.read.parquet(table))
    assert merged.filter(~F.col("rebuilt")).count() == valid_footers.count()
    assert rows(merged.filter("rebuilt"), ["recording_id", "start_ns", "end_ns", "sample_counts"]) == rows(
        rebuilt, ["recording_id", "start_ns", "end_ns", "sample_counts"]
    )
    kept = ["recording_id", "start_ns", "end_ns", "sample_counts", "file_size", "keyword_value"]
    assert rows(merged.filter(~F.col("rebuilt")), kept) == rows(valid_footers, kept)


def test_upsert_overrides_rewrites_payloads_by_key(spark, base, landed):
    table, _ = landed
    out = fresh()
    copy = os.path.join(out, "packets")
    spark.read.parquet(table).write.partitionBy("recording_id").parquet(copy)
    overrides = batch.read_from(spark, base, "sample_overrides")
    before = spark.read.parquet(table)
    want = O.overwrite_samples(before, overrides)
    jobs.upsert_overrides(spark, copy, overrides, os.path.join(out, "unmatched"))
    after = spark.read.parquet(copy)
    assert after.count() == before.count()
    key = L.DATA_KEY
    got = after.filter(F.col("payload_type") == 2).join(want.select(*key), key, "left_semi")
    assert rows(got, [*key, "payload"]) == rows(want, [*key, "payload"])
    untouched = after.join(want.select(*key), key, "left_anti")
    assert rows(untouched, LANDED) == rows(before.join(want.select(*key), key, "left_anti"), LANDED)
    unmatched = spark.read.parquet(os.path.join(out, "unmatched"))
    assert unmatched.count() == O.unmatched_overrides(before, overrides).count()


def test_csv_dump_reads_back_as_volts(spark, landed):
    table, _ = landed
    out = os.path.join(fresh(), "csv")
    jobs.dump_csv(spark, table, out)
    back = spark.read.option("header", "true").schema(
        "system_id int, channel int, packet_id bigint, pos int, volts double, recording_id string"
    ).csv(out)
    want = batch.DU.volts_rows(spark.read.parquet(table))
    key = [*L.DATA_KEY, "pos"]
    j = back.join(want.withColumnRenamed("volts", "want"), key, "full_outer")
    assert j.filter(F.col("volts").isNull() | F.col("want").isNull()).count() == 0
    assert j.filter(F.abs(F.col("volts") - F.col("want")) > 1e-9).count() == 0


def test_wide_dump_writes_one_header_then_one_line_per_channel(spark, landed):
    table, _ = landed
    out = os.path.join(fresh(), "wide")
    jobs.dump_wide(spark, table, out)
    packets = {}
    for r in batch.DU.wide_lines(spark.read.parquet(table)).collect():
        packets.setdefault((r.recording_id, r.system_id, r.packet_id), {})[r.channel] = (r.header, r.line)
    want = {}
    for (recording, _, _), channels in packets.items():
        text = [next(iter(channels.values()))[0], *[channels[c][1] for c in sorted(channels)]]
        want.setdefault(recording, []).extend(text)
    got = {}
    for r in spark.read.text(out).collect():
        got.setdefault(r.recording_id, []).append(r.value)
    assert {k: sorted(v) for k, v in got.items()} == {k: sorted(v) for k, v in want.items()}
    first = min(packets)
    folder = os.path.join(out, f"recording_id={first[0]}")
    texts = ["".join(open(os.path.join(folder, f)).read()) for f in os.listdir(folder) if f.endswith(".txt")]
    block = "\n".join([next(iter(packets[first].values()))[0], *[packets[first][c][1] for c in sorted(packets[first])]])
    assert any(t.startswith(block) for t in texts)


def test_a_clock_jump_makes_gaps_day_by_day(spark):
    from daqflow.operators import timing

    seconds = [5, 7, 7 + 3 * 86_400]
    table = spark.createDataFrame([("r", 1, 3, s) for s in seconds], "recording_id string, system_id int, payload_type int, sec long")
    missing = [r.missing_sec for r in timing.stats_gaps_of(table).collect()]
    assert sorted(missing) == [s for s in range(5, seconds[-1]) if s not in seconds]


def test_quarantine_and_footers_survive_reruns(spark, base, landed):
    out, raw = fresh(), os.path.join(base, "packets.parquet")
    table, quarantine, footers = (os.path.join(out, n) for n in ("packets", "quarantine", "footers"))
    jobs.land(spark, raw, table, quarantine)
    first = spark.read.parquet(quarantine).count()
    jobs.land(spark, raw, table, quarantine)
    assert spark.read.parquet(quarantine).count() == first > 0
    every = spark.read.parquet(os.path.join(base, "footer_packets.parquet"))
    jobs.merge_footers(spark, footers, every, table)
    good = spark.read.parquet(footers).filter("footer_ok").count()
    jobs.merge_footers(spark, footers, every.limit(3), table)
    assert spark.read.parquet(footers).filter("footer_ok").count() == good


def test_live_tables_start_without_some_packet_types(spark):
    from daqflow.streaming import live

    path, kind = os.path.join(fresh(), "events"), "recording_id string, packet_id long"
    live._append_new(spark, spark.createDataFrame([], kind), path, ["packet_id"])
    live._append_new(spark, spark.createDataFrame([("r", 1)], kind), path, ["packet_id"])
    assert spark.read.parquet(path).count() == 1
