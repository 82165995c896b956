"""Live landing of made-up packets in two micro-batches, with repeats, late configuration and a failure between writes."""

import datetime
import os
import struct
import threading

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from daqflow.streaming import live

NOON = datetime.datetime(2026, 3, 2, 12, tzinfo=datetime.timezone.utc)


def _row(kind, packet_id, minute, payload, channel=0):
    at = NOON + datetime.timedelta(minutes=minute)
    return ("rec-made-up", 170, kind, 1, channel, len(payload), packet_id, payload, at)


def _config(packet_id, minute, text):
    return _row(6, packet_id, minute, struct.pack("<IIHH", 1, 0, len(text), 0) + text)


def _data(packet_id, minute):
    return _row(2, packet_id, minute, struct.pack("<III", (1 + 2) << 8, 0, 100 + packet_id) + struct.pack("<I", 838930))


def _land(folder, number, rows):
    names = ["recording_id", "packet_type", "payload_type", "system_id", "channel", "payload_size", "packet_id", "payload", "landed_at"]
    kinds = [pa.string(), *[pa.int32()] * 4, pa.int64(), pa.int64(), pa.binary(), pa.timestamp("us", "UTC")]
    path = os.path.join(folder, f"part-{number}.parquet")
    pq.write_table(pa.table([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], names), path)
    os.utime(path, (1_700_000_000 + number,) * 2)


#: No event or clock packet in the first batch. Packet 1 landed before the end of configuration, and again after it.
FIRST = [_data(1, 0), _config(2, 1, b"state eos"), _data(2, 2)]
SECOND = [_data(1, 3), _data(3, 3), _config(1, 4, b"MU_Per_Volt_ 2 0")]


@pytest.mark.parametrize("fails", [False, True])
def test_late_configuration_repeats_and_replay(spark, scratch, monkeypatch, fails):
    landing, tables = os.path.join(scratch, "landing"), live.LiveTables(os.path.join(scratch, "tables"))
    os.makedirs(landing)
    start = lambda: live.wait(live.start_landing(spark, landing, tables, os.path.join(scratch, "checkpoint"), 1))
    _land(landing, 0, FIRST)
    if fails:
        def broken(*_):
            raise RuntimeError("made-up failure between configuration and decoding")

        with monkeypatch.context() as patch:
            patch.setattr(live, "decode_batch", broken)
            with pytest.raises(Exception, match="made-up failure"):
                start()
    start()
    _land(landing, 1, SECOND)
    start()
    got = {r.packet_id: r.eu[0] for r in live.decoded_units(spark, tables).collect()}
    assert got.keys() == {2, 3}
    assert all(abs(v - 2) < 1e-5 for v in got.values())


def cut(spark, tables):
    return {(r.channel, r.block_id): (r.counts, r.batch) for r in tables.read(spark, "blocks").collect()}


def _samples(packet_id, minute, *values):
    """Data packets with the given samples, as 32-bit words."""
    words = b"".join(struct.pack("<i", v) for v in values)
    return _row(2, packet_id, minute, struct.pack("<III", (len(values) + 2) << 8, 0, packet_id) + words)


def test_files_do_not_multiply_with_recordings(spark, scratch):
    table = live.LiveTables(scratch).table("eos")
    table.create(spark)
    rows = spark.range(60).selectExpr("concat('made-up-', id) recording_id", "id eos_packet_id", "timestamp_seconds(id) eos_landed_at")
    table.write(rows.repartition(2), 0)
    assert len([f for _, _, files in os.walk(scratch) for f in files if f.endswith(".parquet")]) == 2
    assert table.current(spark).select("recording_id", "eos_packet_id").exceptAll(rows.select("recording_id", "eos_packet_id")).isEmpty()
    assert table.current(spark).count() == 60


def test_decoding_does_not_wait_for_the_typed_tables(spark, scratch, monkeypatch):
    landing = os.path.join(scratch, "landing")
    os.makedirs(landing)
    _land(landing, 0, FIRST)
    decoded, waited = threading.Event(), []
    monkeypatch.setattr(live, "decode_batch", lambda *_: decoded.set())
    monkeypatch.setattr(live, "metadata_batch", lambda *_: waited.append(decoded.wait(60)))
    live.wait(live.start_landing(spark, landing, live.LiveTables(os.path.join(scratch, "live")), os.path.join(scratch, "checkpoint")))
    assert waited == [True]


def test_repeated_batch_takes_back_its_withdrawals(spark, scratch):
    table = live.LiveTables(scratch).table("eos")
    table.create(spark)
    row = spark.sql("select 'made-up' recording_id, 1L eos_packet_id, timestamp_seconds(1) eos_landed_at")
    table.write(row, 0)
    table.withdraw(row, 1)
    assert table.current(spark).isEmpty() and table.current(spark, before=1).count() == 1
    table.withdraw_none(spark, 1)
    assert table.current(spark).count() == 1 and table.current(spark, before=0).isEmpty()
