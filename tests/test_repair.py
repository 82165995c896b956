"""Repaired recording files hold every readable packet once and a true footer; files appear whole or not at all."""

import os

import pytest
from pyspark.sql import functions as F

from daqflow.operators import files as FI
from daqflow.operators import landing as L
from daqflow.plans import jobs
from daqflow.sources import recording_file as RF
from daqflow.sources.file_writer import WholeFiles, WholeFilesWriter
from daqflow.sources.tables import read_from

from . import test_recording_file as made_up

FILES = "file_id long, file_name string, content binary"


def _key(data, at):
    start = made_up.BASE.unpack_from(data, at)
    return start[1], start[2], start[3], start[5]


def _packets(data):
    """Packets of a file read byte by byte, of equal ones only the first."""
    first = {}
    for at in made_up._read_bytewise(data)[0]:
        first.setdefault(_key(data, at), data[at : at + 16 + made_up.BASE.unpack_from(data, at)[4]])
    return list(first.values())


def _repeated(packets):
    packets.insert(50, packets[20])
    packets.insert(90, b"\x55" * 400)


def test_damaged_files_become_whole(spark, scratch):
    text = b"site=made up".ljust(256, b"\0")
    old = {
        1: made_up._file(_repeated)[:-256] + text,
        2: made_up._file(made_up._missing_bytes, with_footer=False, tail=b"\xaa\x02"),
        3: made_up._file()[:5122],
        4: made_up._file()[:3000],
        5: None,
        6: made_up._file()[:5200],
    }
    names = {1: "/box/a.rec", 2: "/box/b.rec", 3: "/box/b.rec", 4: "c", 5: "d", 6: "e"}
    files = spark.createDataFrame([(k, names[k], v) for k, v in old.items()], FILES)
    new = {int(r.recording_id): r for r in jobs.repair_files(files, "file_id", "file_name", "content", scratch).collect()}
    assert new.keys() == {1, 2, 3, 6}
    for k, r in new.items():
        kept, data = _packets(old[k]), bytes(r.content)
        assert data[5122:-672] == b"".join(kept) and data[:5122] == old[k][:5122]
        assert r.packets == len(kept)
        end = len(old[k]) - 672 * (k == 1)
        assert r.dropped_bytes == end - 5122 - sum(map(len, kept))
        assert data[-256:] == (text if k == 1 else bytes(256))
    written = {os.path.relpath(os.path.join(d, f), scratch) for d, _, fs in os.walk(os.path.join(scratch, "files")) for f in fs}
    assert {w for w in written if not w.endswith(".crc")} == {"files/box/a.rec", "files/2/box/b.rec", "files/3/box/b.rec", "files/e"}
    assert open(os.path.join(scratch, "files/box/a.rec"), "rb").read() == bytes(new[1].content)
    assert {r.recording_id for r in spark.read.parquet(os.path.join(scratch, "not_repaired")).collect()} == {"4", "5"}

    again = spark.createDataFrame([(k, f"again-{k}", bytes(r.content)) for k, r in new.items()], FILES)
    for r in jobs.repair_files(again, "file_id", "file_name", "content", os.path.join(scratch, "again")).collect():
        assert (r.content, r.dropped_bytes) == (new[int(r.recording_id)].content, 0)


def test_new_footers_agree_with_packets(spark, sf_dir, scratch):
    new = jobs.repair_files(read_from(spark, sf_dir, "raw_files"), "file_id", "file_name", "content", scratch).cache()
    footers = RF.file_parts(new, "recording_id", "content").select(F.col("file").alias("recording_id"), F.col("footer_raw").alias("raw"))
    found = RF.packets(RF.pieces_of_table(new, "recording_id", "content")).withColumnRenamed("file", "recording_id")
    assert found.where("packet_type IS NULL").isEmpty()
    valid = L.land_packets(found.withColumn("landed_at", F.timestamp_micros("byte_offset")))
    checked = FI.footer_check(footers, valid).groupBy("recording_id").agg(F.max("computed").alias("n"), F.min(F.expr("counts_match AND (start_ok AND end_ok OR computed = 0)")).alias("ok"))
    rows = checked.collect()
    assert len(rows) == new.count() and all(r.ok for r in rows) and any(r.n for r in rows)
    sizes = FI.recording_footer(footers).join(new, "recording_id")
    assert sizes.where("file_size <> octet_length(content)").isEmpty()


def test_failed_job_leaves_no_file(spark, scratch):
    spark.dataSource.register(WholeFiles)
    rows = spark.range(0, 4, 1, 4).selectExpr("concat('f', id) file_name", "cast(if(id = 3, raise_error('made-up failure'), 'x') as binary) content")
    with pytest.raises(Exception, match="made-up failure"):
        rows.write.format("whole_files").mode("append").save(scratch)
    assert os.listdir(scratch) == []


def test_names_stay_below_the_folder(scratch):
    import pyarrow as pa

    writer = WholeFilesWriter(scratch)
    batch = lambda *names: pa.RecordBatch.from_arrays([pa.array(names), pa.array([b"x"] * len(names), pa.binary())], ["file_name", "content"])
    for name in ("../out", "", "/"):
        with pytest.raises(ValueError, match="below the target folder"):
            writer.write(iter([batch("fine", name)]))
    written = writer.write(iter([batch("same", "/same")]))
    with pytest.raises(ValueError, match="same file name"):
        writer.commit([written])
    writer.abort([written])
    assert os.listdir(scratch) == []
