"""Recording files read in pieces equal a byte-by-byte read, and damage costs only the packets it touches."""

import os
import random
import struct

import pytest

from daqflow.sources import recording_file as RF

BASE = struct.Struct("<BBBBIQ")
TYPES = (2, 3, 4, 5, 6, 11, 12)


def _packet(rng, payload_type, channel, packet_id, size):
    # Made-up payload bytes for the test, rich in 0xAA so that many bytes look like packet starts.
    body = bytes(rng.choice([0xAA, 2, 0, rng.randrange(256)]) for _ in range(size))
    return BASE.pack(170, payload_type, 1, channel, size, packet_id) + body


def _file(damage=None, with_footer=True, tail=b"", count=300):
    """Bytes of a made-up recording file; ``damage`` changes the list of its packets."""
    rng = random.Random(7)
    packets = [_packet(rng, 2 if i % 5 else 6, i % 16, i, rng.choice([0, 3, 12, 40, 300, 1500, 2900])) for i in range(count)]
    packets[count // 2] = _packet(rng, 2, 3, count // 2, 60000)
    if damage:
        damage(packets)
    head = bytes([99, 172]) + b"title=made up for the test".ljust(5120, b"\0")
    return head + b"".join(packets) + tail + (bytes([171]) + bytes(671) if with_footer else b"")


def _read_bytewise(data):
    """Offsets of packets and skipped byte ranges, one position after the other."""
    end = len(data) - 672 if len(data) >= 672 and data[-672] == 171 else len(data)

    def after(at):
        if at + 16 > end:
            return None
        start, kind, _, channel, size, _ = BASE.unpack_from(data, at)
        fine = start == 170 and kind in TYPES and channel <= 15 and size <= 65547 and at + 16 + size <= end
        return at + 16 + size if fine else None

    at, found, skipped = 5122, [], 0
    while at < end:
        if after(at) is None:
            begin = at
            while at < end and (after(at) is None or (after(at) != end and after(after(at)) is None)):
                at += 1
            skipped += at - begin
            continue
        found.append(at)
        at = after(at)
    return found, skipped


def _wrong_start(packets):
    packets[10] = b"\x41" + packets[10][1:]


def _junk(packets):
    packets.insert(200, b"\x41" * 50)
    packets.insert(100, b"\x55" * 20000)


def _missing_bytes(packets):
    packets[30] = packets[30][:20]
    packets[31] = packets[31][:5]


def _impossible_size(packets):
    packets[77] = packets[77][:4] + b"\xff" * 4 + packets[77][8:]


CASES = {
    "clean": {},
    "one wrong start byte": {"damage": _wrong_start},
    "foreign bytes": {"damage": _junk},
    "missing bytes": {"damage": _missing_bytes},
    "impossible size": {"damage": _impossible_size},
    "still open": {"with_footer": False},
    "ends inside a packet": {"with_footer": False, "tail": bytes([170, 2, 1])},
}


@pytest.mark.parametrize("piece_bytes", [997, 50_000, 1 << 20])
def test_pieces_equal_bytewise_read(spark, piece_bytes):
    files = {name: _file(**case) for name, case in CASES.items()} | {"no packets": _file()[:5122], "ends in header": b"c\xac12"}
    table = spark.createDataFrame([*files.items(), ("null", None)], "name string, content binary")
    rows = RF.packets(RF.pieces_of_table(table, "name", "content", piece_bytes)).collect()
    for name, data in files.items():
        own = [r for r in rows if r.file == name]
        read, skipped = _read_bytewise(data)
        assert sorted(r.byte_offset for r in own if r.packet_type == 170) == read, name
        assert sum(len(r.payload) for r in own if r.packet_type is None) == skipped, name
        for r in own:
            if r.packet_type is None:
                assert data[r.byte_offset : r.byte_offset + len(r.payload)] == r.payload
            else:
                fields = (170, r.payload_type, r.system_id, r.channel, r.payload_size, r.packet_id)
                assert BASE.unpack_from(data, r.byte_offset) == fields
                assert data[r.byte_offset + 16 : r.byte_offset + 16 + r.payload_size] == r.payload
    assert not [r for r in rows if r.file == "null"]


def test_one_wrong_byte_costs_one_packet(spark):
    table = spark.createDataFrame([("a", _file(_wrong_start, count=1000))], "name string, content binary")
    found = RF.packets(RF.pieces_of_table(table, "name", "content"))
    assert found.where("packet_type = 170").count() == 999


def test_paths_equal_table(spark, scratch):
    data = _file(_junk)
    path = os.path.join(scratch, "made-up.rec")
    with open(path, "wb") as f:
        f.write(data)
    by_path = RF.packets(RF.pieces_of_paths(spark.createDataFrame([(path,)], "file_path string"), piece_bytes=30_000))
    assert sorted(r.byte_offset for r in by_path.where("packet_type = 170").collect()) == _read_bytewise(data)[0]


def test_ranges_hold_every_packet_once(spark):
    table = spark.createDataFrame([("a", _file(_junk))], "name string, content binary")
    found = RF.packets(RF.pieces_of_table(table, "name", "content"))
    ranges = sorted(RF.packet_ranges(found, 65536).collect(), key=lambda r: r.range_no)
    assert sum(r.packets for r in ranges) == found.where("packet_type = 170").count()
    assert all(a.end_offset <= b.start_offset for a, b in zip(ranges, ranges[1:]))
    assert sum(r.skipped_bytes for r in ranges) <= 20050
