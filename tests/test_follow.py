"""Recording files read while they grow equal the same files read at once, wherever the pieces end."""

import os
import random

import pytest
from pyspark.sql import functions as F

from daqflow.functions.constants import FOOTER_PACKET_BYTES
from daqflow.operators import landing as L
from daqflow.operators import reblock as R
from daqflow.operators.decode import decoded_series
from daqflow.sources import recording_file as RF
from daqflow.sources.growing_files import GrowingFilesReader
from daqflow.sources.tables import read_from
from daqflow.streaming import follow, live

from . import test_recording_file as made_up

B = 256
PIECES = "file string, known long, lo long, upto long, piece binary"
TAIL = f"recording_id string, {follow.TAIL}"


def _files():
    """Made-up files: whole, damaged in several ways, never closed, and ended inside the header."""
    damages = [None, made_up._wrong_start, made_up._junk, made_up._missing_bytes, made_up._impossible_size]
    files = {f"closed-{i}": made_up._file(d) for i, d in enumerate(damages)}
    files["open"] = made_up._file(made_up._junk, with_footer=False, tail=b"\xaa\x02\x00")
    # Bytes that look like a footer, 672 before a place where a piece ends, and a long stretch without any packet.
    files["marks"] = made_up._file(lambda p: p.insert(150, b"\xab" * 300_000))
    files["short"] = made_up._file()[:3000]
    return files


def test_pieces_may_end_anywhere(spark):
    files, rng = _files(), random.Random(3)
    cuts = {name: [0, *sorted(rng.randrange(len(data)) for _ in range(4)), len(data)] for name, data in files.items()}
    cuts["closed-0"][1:4] = [10, 5122, 5130]
    tail, found = spark.createDataFrame([], TAIL), {name: [] for name in files}

    def keep(rows):
        for r in rows.collect():
            if r.packet_type is not None:
                found[r.file].append(r.byte_offset)

    for step in range(5):
        spans = [(name, *cuts[name][step : step + 2]) for name in files]
        new = spark.createDataFrame([(n, b, a, b, files[n][a:b]) for n, a, b in spans if b > a], PIECES)
        pieces = follow.joined_pieces(new, tail)
        sure, now = follow.decided(follow.read_pieces(pieces, F.col("known") - FOOTER_PACKET_BYTES), pieces)
        keep(sure)
        rows = {r.recording_id: tuple(r) for r in tail.collect()} | {r.recording_id: tuple(r) for r in now.collect()}
        assert all(len(r[3]) <= 2 * RF.MAX_PACKET + FOOTER_PACKET_BYTES for r in rows.values())
        tail = spark.createDataFrame(list(rows.values()), TAIL)
    keep(follow.read_tails(tail))
    for name, data in files.items():
        assert sorted(found[name]) == made_up._read_bytewise(data)[0], name


def test_source_reads_each_byte_range_once(scratch):
    reader = GrowingFilesReader(scratch, 100)
    for name, size in (("a", 250), ("b", 30), ("c", 40)):
        with open(os.path.join(scratch, name), "wb") as f:
            f.write(bytes(size))
    end = reader.latestOffset()
    assert end == {"a": 250, "b": 30, "c": 40}
    tasks = reader.partitions({"a": 120}, end)
    assert [[(f, lo, upto) for f, _, lo, upto in t.ranges] for t in tasks] == [[("a", 120, 220)], [("a", 220, 250), ("b", 0, 30), ("c", 0, 40)]]
    assert reader.partitions(end, end) == []


def _grow(files, folder, share):
    for r in files:
        with open(os.path.join(folder, str(r.file_id)), "ab") as f:
            f.write(r.content[f.tell() : int(len(r.content) * share)])


@pytest.fixture(scope="module")
def recordings(spark, sf_dir):
    return read_from(spark, sf_dir, "raw_files").limit(4).cache()


def test_growing_files_equal_whole_files(spark, recordings, scratch, monkeypatch):
    folder, tables, files = os.path.join(scratch, "files"), live.LiveTables(os.path.join(scratch, "tables")), recordings.collect()
    os.makedirs(folder)
    run = lambda: live.wait(follow.start_following(spark, folder, tables, os.path.join(scratch, "checkpoint"), B))
    _grow(files, folder, 0.37)
    run()
    follow.finish(spark, tables, B)
    _grow(files, folder, 1)

    def broken(*_):
        raise RuntimeError("made-up failure before totals are written")

    with monkeypatch.context() as patch:
        patch.setattr(follow, "count_batch", broken)
        with pytest.raises(Exception, match="made-up failure"):
            run()
    run()
    follow.finish(spark, tables, B)

    found = RF.packets(RF.pieces_of_table(recordings, "file_id", "content")).withColumnRenamed("file", "recording_id")
    valid = L.land_packets(found.withColumn("landed_at", F.timestamp_micros("byte_offset"))).cache()
    rows = lambda df, *names: sorted(map(tuple, df.select(*names).collect()))
    assert rows(tables.read(spark, "packets"), *L.PACKET_KEY, "landed_at") == rows(valid, *L.PACKET_KEY, "landed_at")
    blocks = R.reblock_aligned(valid, B).groupBy("recording_id", "system_id").agg(F.count_distinct("block_id").alias("blocks"))
    ids = F.max("packet_id") - F.min("packet_id") + 1 - F.count("*")
    expected = decoded_series(valid).groupBy("recording_id", "system_id", "channel").agg(
        F.count("*").alias("packets"),
        ids.alias("lost_packets"),
        F.sum("n").alias("samples"),
        F.min("t0_ns").alias("first_t_ns"),
        F.max("t0_ns").alias("last_t_ns"),
    ).join(blocks, ["recording_id", "system_id"], "left").fillna(0, ["blocks"])
    status = follow.channel_status(spark, tables)
    assert rows(status, *expected.columns) == rows(expected, *expected.columns)
    assert status.filter("blocks > 0").count() > 0
