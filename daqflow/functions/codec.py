"""Channel payload codec: read the 3-word header and decode / re-encode packed samples.

Channel payload layout (little-endian 32-bit words):

* word 0: bits 31-30 packing (0 = 32-bit words holding 24-bit samples,
  1 = 3-byte samples, 2 = 16-bit samples scaled by 256, 3 = invalid);
  bits 19-8 address of the last 32-bit word, counting the three header words.
* word 1: nanoseconds, word 2: seconds of the first sample.
* then the packed samples, padded to whole words.

The header is read with native column expressions (``header_columns``), so
jobs that only need packing, sample counts or codes never start a Python
worker.  Decoding and re-encoding the samples themselves runs in Arrow UDFs
that work on whole Arrow batches with numpy (no per-row Python call in decode).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql import types as T

from . import bytes as B
from .constants import (
    CHANNEL_HEADER_BYTES,
    ERR_BAD_PACK,
    ERR_SIZE_GT_SAMPLES,
    ERR_SIZE_LT_SAMPLES,
    ERR_SIZE_ZERO,
    ERR_SMALLER_THAN_HEADER,
    ERR_TIME_SIZE,
    NO_ERROR,
)

# ---------------------------------------------------------------- native header


def header_columns(payload: str | Column = "payload") -> dict[str, Column]:
    """Native expressions for the channel payload header.

    Returns columns ``pack``, ``n_samples`` and ``info_error`` (sample info),
    ``t0_ns``, ``time_error`` (time of the first sample) and ``decode_error``.
    """
    p = B._col(payload)
    size = B.byte_len(p)
    w0 = B.le_uint(p, 0, 4)
    pack_raw = F.shiftright(w0, 30).cast("int")
    sample_bytes = (F.shiftright(w0, 8).bitwiseAND(4095) - 2) * 4
    width = F.when(pack_raw == 0, 4).when(pack_raw == 1, 3).otherwise(2)
    # Integer division truncating toward zero (bytes may be negative).
    n_raw = F.when(pack_raw == 3, F.lit(0)).otherwise(B.trunc_div(sample_bytes, width)).cast("int")
    avail = size - CHANNEL_HEADER_BYTES
    short = size < CHANNEL_HEADER_BYTES
    info_error = (
        F.when(size == 0, F.lit(ERR_SIZE_ZERO))
        .when(short, F.lit(ERR_SMALLER_THAN_HEADER))
        .when(pack_raw == 3, F.lit(ERR_BAD_PACK))
        .when(avail < sample_bytes, F.lit(ERR_SIZE_LT_SAMPLES))
        .when(avail > sample_bytes, F.lit(ERR_SIZE_GT_SAMPLES))
        .otherwise(F.lit(NO_ERROR))
    )
    pack = F.when(~short, pack_raw)
    n_samples = F.when(~short, n_raw)
    time_error = F.when(size < 3, F.lit(ERR_TIME_SIZE)).otherwise(F.lit(NO_ERROR))
    t0_ns = F.when(~short, B.ns_of(B.le_uint(p, 8, 4), B.le_uint(p, 4, 4)))
    decode_error = F.when(size < 3, F.lit(ERR_TIME_SIZE)).otherwise(info_error)
    return {
        "pack": pack,
        "n_samples": n_samples,
        "info_error": info_error,
        "t0_ns": t0_ns,
        "time_error": time_error,
        "decode_error": decode_error,
    }


def series_length(decode_error: Column, n_samples: Column) -> Column:
    """Samples a packet adds to its channel series: decoded samples, or the zero
    fill of a muted packet, else none."""
    usable = decode_error.isin(NO_ERROR, ERR_SIZE_GT_SAMPLES, ERR_SIZE_LT_SAMPLES)
    return F.when(usable, F.greatest(n_samples, F.lit(0))).otherwise(F.lit(0)).cast("int")


# ---------------------------------------------------------------- numpy header


def _binary_parts(arr: pa.Array):
    """(offsets, data) numpy views of a binary Arrow array (offsets rebased)."""
    if isinstance(arr, pa.ChunkedArray):
        arr = arr.combine_chunks()
    if arr.type == pa.large_binary():
        off_type = np.int64
    else:
        off_type = np.int32
    bufs = arr.buffers()
    n = len(arr)
    offsets = np.frombuffer(bufs[1], dtype=off_type)[arr.offset : arr.offset + n + 1].astype(np.int64)
    data = np.frombuffer(bufs[2], dtype=np.uint8) if bufs[2] is not None else np.zeros(0, np.uint8)
    valid = np.ones(n, dtype=bool) if arr.null_count == 0 else ~np.asarray(arr.is_null())
    return offsets, data, valid


def _u32_at(data: np.ndarray, pos: np.ndarray) -> np.ndarray:
    return (
        data[pos].astype(np.int64)
        | (data[pos + 1].astype(np.int64) << 8)
        | (data[pos + 2].astype(np.int64) << 16)
        | (data[pos + 3].astype(np.int64) << 24)
    )


def decode_header_np(offsets: np.ndarray, data: np.ndarray, valid: np.ndarray):
    """Vectorised header read: returns (start, size, pack, n, decode_error)."""
    start = offsets[:-1]
    size = offsets[1:] - start
    m = len(size)
    pack = np.zeros(m, np.int64)
    n = np.zeros(m, np.int64)
    err = np.full(m, NO_ERROR, np.int64)
    has_hdr = valid & (size >= CHANNEL_HEADER_BYTES)
    idx = np.nonzero(has_hdr)[0]
    if len(idx):
        w0 = _u32_at(data, start[idx])
        pk = w0 >> 30
        sbytes = (((w0 >> 8) & 4095) - 2) * 4
        width = np.where(pk == 0, 4, np.where(pk == 1, 3, 2))
        nn = np.trunc(sbytes / width).astype(np.int64)
        nn = np.where(pk == 3, 0, nn)
        avail = size[idx] - CHANNEL_HEADER_BYTES
        e = np.where(
            pk == 3,
            ERR_BAD_PACK,
            np.where(avail < sbytes, ERR_SIZE_LT_SAMPLES, np.where(avail > sbytes, ERR_SIZE_GT_SAMPLES, NO_ERROR)),
        )
        pack[idx] = pk
        n[idx] = nn
        err[idx] = e
    err[valid & (size < CHANNEL_HEADER_BYTES)] = ERR_SMALLER_THAN_HEADER
    err[valid & (size < 3)] = ERR_TIME_SIZE
    return start, size, pack, n, err


# ---------------------------------------------------------------- decode UDF


#: Samples unpacked at once; the working arrays take about 100 bytes for each.
SLICE_SAMPLES = 1 << 19


def _unpack(data: np.ndarray, first: np.ndarray, pack: np.ndarray, k: np.ndarray) -> np.ndarray:
    """``k`` samples of each packet, whose sample bytes begin at ``first``, in a row."""
    i = np.arange(k.sum()) - np.repeat(np.cumsum(k) - k, k)
    pk = np.repeat(pack, k)
    pos = np.repeat(first, k) + np.where(pk == 0, 4, np.where(pk == 1, 3, 2)) * i
    low = data[pos].astype(np.int64) | (data[pos + 1].astype(np.int64) << 8)
    wide = pk != 2
    high = np.zeros(len(pos), np.int64)
    high[wide] = data[pos[wide] + 2]
    v24 = ((low | (high << 16)) ^ 0x800000) - 0x800000
    return np.where(wide, v24, ((low ^ 0x8000) - 0x8000) * 256)


def decode_samples_np(arr: pa.Array) -> pa.Array:
    """Decode a batch of channel payloads to ``list<int32>`` (null when the
    payload does not decode: codes other than 0 and -3)."""
    offsets, data, valid = _binary_parts(arr)
    start, size, pack, n, err = decode_header_np(offsets, data, valid)
    ok = valid & ((err == NO_ERROR) | (err == ERR_SIZE_GT_SAMPLES))
    k = np.where(ok, np.maximum(n, 0), 0)
    out_off = np.zeros(len(k) + 1, np.int64)
    np.cumsum(k, out=out_off[1:])
    total = int(out_off[-1])
    values = np.empty(total, np.int32)
    edges = np.unique(np.append(np.searchsorted(out_off, np.arange(0, total, SLICE_SAMPLES)), len(k)))
    for a, b in zip(edges, edges[1:]):
        values[out_off[a] : out_off[b]] = _unpack(data, start[a:b] + CHANNEL_HEADER_BYTES, pack[a:b], k[a:b])
    if out_off[-1] > np.iinfo(np.int32).max:
        off_arr = pa.array(out_off, pa.int64())
        return pa.LargeListArray.from_arrays(off_arr, pa.array(values), mask=pa.array(~ok))
    off_arr = pa.array(out_off.astype(np.int32), pa.int32())
    return pa.ListArray.from_arrays(off_arr, pa.array(values, pa.int32()), mask=pa.array(~ok))


@F.arrow_udf(T.ArrayType(T.IntegerType()))
def decode_samples(payload: pa.Array) -> pa.Array:
    """Arrow UDF: decoded samples of each channel payload (null unless code 0 or -3)."""
    return decode_samples_np(payload)


# ---------------------------------------------------------------- encode UDF


def encode_samples_np(payload: pa.Array, samples: pa.Array) -> tuple[pa.Array, pa.Array]:
    """Write replacement samples into channel payloads.

    Per row: when the payload header reads without any error (code 0) and the
    sample list is non-empty with no null, the first ``min(len, n)`` samples are
    rewritten in the payload's own packing and the rest kept; otherwise the
    payload is returned unchanged.  Returns (payloads, replaced counts).
    """
    offsets, data, valid = _binary_parts(payload)
    start, size, pack, n, err = decode_header_np(offsets, data, valid)
    # err above is the decode code; an info code of 0 equals a decode code of 0.
    if isinstance(samples, pa.ChunkedArray):
        samples = samples.combine_chunks()
    edge, given = np.asarray(samples.offsets), np.asarray(samples.is_valid())
    flat = samples.values.fill_null(0).to_numpy(zero_copy_only=False)
    nulls = np.concatenate([[0], np.cumsum(np.asarray(samples.values.is_null()))])
    complete = given & (nulls[edge[1:]] == nulls[edge[:-1]]) & (edge[1:] > edge[:-1])
    out = []
    replaced = np.zeros(len(samples), np.int32)
    for r in range(len(samples)):
        if not valid[r]:
            out.append(None)
            continue
        raw = data[start[r] : start[r] + size[r]]
        if err[r] != NO_ERROR or not complete[r]:
            out.append(raw.tobytes())
            continue
        values = flat[edge[r] : edge[r + 1]]
        m = int(min(len(values), n[r]))
        buf = bytearray(raw.tobytes())
        if m > 0:
            v = np.asarray(values[:m], dtype=np.int64)
            pk = int(pack[r])
            if pk == 2:
                q = _div_trunc(v, 256)
                lo = (q & 0xFFFF).astype(np.uint16).astype("<u2").tobytes()
                buf[12 : 12 + 2 * m] = lo
            else:
                u = v & 0xFFFFFF
                three = np.stack([(u & 0xFF), (u >> 8) & 0xFF, (u >> 16) & 0xFF], axis=1).astype(np.uint8)
                if pk == 0:
                    words = np.concatenate([three, np.zeros((m, 1), np.uint8)], axis=1)
                    buf[12 : 12 + 4 * m] = words.tobytes()
                else:
                    buf[12 : 12 + 3 * m] = three.tobytes()
        replaced[r] = max(m, 0)
        out.append(bytes(buf))
    return pa.array(out, pa.binary()), pa.array(replaced, pa.int32())


def _div_trunc(v: np.ndarray, d: int) -> np.ndarray:
    """Integer division truncating toward zero."""
    q = np.abs(v) // d
    return np.where(v < 0, -q, q)


@F.arrow_udf(
    T.StructType([T.StructField("payload", T.BinaryType()), T.StructField("replaced", T.IntegerType())])
)
def encode_samples(payload: pa.Array, samples: pa.Array) -> pa.Array:
    """Arrow UDF: payload with replacement samples written in, and how many were."""
    out, replaced = encode_samples_np(payload, samples)
    return pa.StructArray.from_arrays([out, replaced], names=["payload", "replaced"])
