"""Golden byte vectors of the channel payload codec, read with native and numpy code."""

import tracemalloc

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from daqflow.functions.codec import decode_samples, decode_samples_np, encode_samples_np, header_columns

T0 = 1700000000123456789

# name, payload hex, (info_error, pack, n), (decode_error, samples or None)
GOLDEN = [
    ("p32", "0005000015cd5b0700f1536501000000ffffff000000807f", (0, 0, 3), (0, [1, -1, -8388608])),
    ("p24", "0005004015cd5b0700f15365010000ffffff000080ffff7f", (0, 1, 4), (0, [1, -1, -8388608, 8388607])),
    ("p16", "0004008015cd5b0700f153650100ffff0080ff7f", (0, 2, 4), (0, [256, -256, -8388608, 8388352])),
    ("p24pad", "0003004015cd5b0700f153650a0000ff", (0, 1, 1), (0, [10])),
    ("long", "0003000015cd5b0700f153650500000009000000", (-3, 0, 1), (-3, [5])),
    ("muted", "0006000015cd5b0700f15365", (-4, 0, 4), (-4, None)),
    ("badpack", "000300c015cd5b0700f1536500000000", (-5, 3, 0), (-5, None)),
    ("addr0", "000000000100000002000000", (-3, 0, -2), (-3, [])),
    ("zero8", "0000000000000000", (-6, None, None), (-6, None)),
    ("zero2", "0000", (-6, None, None), (-8, None)),
    ("empty", "", (-2, None, None), (-8, None)),
]


@pytest.fixture(scope="module")
def golden(spark):
    rows = [(name, bytearray.fromhex(h)) for name, h, _, _ in GOLDEN]
    return spark.createDataFrame(rows, "name string, payload binary")


def test_native_header(golden):
    h = header_columns("payload")
    got = {
        r["name"]: r
        for r in golden.select("name", *[v.alias(k) for k, v in h.items()]).collect()
    }
    for name, _, info, dec in GOLDEN:
        r = got[name]
        assert (r["info_error"], r["pack"], r["n_samples"]) == info, name
        assert r["decode_error"] == dec[0], name
    assert got["p32"]["t0_ns"] == T0
    assert got["addr0"]["t0_ns"] == 2 * 10**9 + 1
    assert got["zero8"]["t0_ns"] is None
    assert got["zero2"]["time_error"] == -8 and got["zero8"]["time_error"] == 0


def test_arrow_decode(golden):
    got = {r["name"]: r["s"] for r in golden.select("name", decode_samples("payload").alias("s")).collect()}
    for name, _, _, (code, samples) in GOLDEN:
        assert got[name] == samples, name


def test_numpy_decode_sliced_batch():
    arr = pa.array([bytes.fromhex(h) for _, h, _, _ in GOLDEN], pa.binary()).slice(1)
    out = decode_samples_np(arr).to_pylist()
    assert out == [d[1] for _, _, _, d in GOLDEN[1:]]


def test_encode_roundtrip_and_truncation():
    payloads = pa.array([bytes.fromhex(GOLDEN[i][1]) for i in (0, 1, 2)], pa.binary())
    new = [[7, -7, 12345678], [-1, 2, -3, 8388607], [-1, -255, -256, -257]]
    out, replaced = encode_samples_np(payloads, pa.array(new, pa.list_(pa.int32())))
    dec = decode_samples_np(out).to_pylist()
    # 24-bit packs keep the low 24 bits sign-extended; 12345678 wraps.
    assert dec[0] == [7, -7, 12345678 - 2**24]
    assert dec[1] == [-1, 2, -3, 8388607]
    # 16-bit pack writes value / 256 truncated toward zero.
    assert dec[2] == [0, 0, -256, -256]
    assert replaced.to_pylist() == [3, 4, 4]


def test_encode_keeps_payload_on_error_or_bad_list():
    payloads = pa.array([bytes.fromhex(GOLDEN[4][1]), bytes.fromhex(GOLDEN[0][1]), bytes.fromhex(GOLDEN[0][1])])
    out, replaced = encode_samples_np(payloads, pa.array([[1], [], [1, None]], pa.list_(pa.int32())))
    assert out.to_pylist() == payloads.to_pylist()
    assert replaced.to_pylist() == [0, 0, 0]


def test_encode_partial_overwrite():
    payloads = pa.array([bytes.fromhex(GOLDEN[1][1])])
    out, replaced = encode_samples_np(payloads, pa.array([[9]], pa.list_(pa.int32())))
    assert decode_samples_np(out).to_pylist() == [[9, -1, -8388608, 8388607]]
    assert replaced.to_pylist() == [1]


def test_large_batches_decode_in_bounded_memory():
    """4,000 packets of the largest size, in 3-byte samples: little more than the result itself is held."""
    n = (4095 - 2) * 4 // 3
    samples = np.arange(n, dtype="<i4") * 1500 - 4_000_000
    body = samples.view(np.uint8).reshape(-1, 4)[:, :3].tobytes().ljust((4095 - 2) * 4, b"\0")
    header = (1 << 30 | 4095 << 8).to_bytes(4, "little") + bytes(8)
    batch = pa.array([header + body] * 4000, pa.binary())
    tracemalloc.start()
    out = decode_samples_np(batch)
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    values = np.asarray(out.values).reshape(4000, n)
    assert (values == samples).all()
    assert peak < 300e6

