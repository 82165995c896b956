"""Plain-Python versions of the reports, written straight from the packet format,
used as independent references in tests (no Spark, one row at a time)."""

from __future__ import annotations

import re
import struct

import numpy as np
import pandas as pd
import pyarrow.parquet as pq

COUNTS_PER_VOLT = 838930.3473257934


def valid_packets(base: str) -> pd.DataFrame:
    df = pq.read_table(f"{base}/packets.parquet").to_pandas()
    df = df[df.packet_type == 170].copy()
    df["payload"] = df["payload"].map(bytes)
    df = df.sort_values(["landed_at", "payload"], kind="stable")
    key = ["recording_id", "system_id", "channel", "payload_type", "packet_id"]
    return df.drop_duplicates(key, keep="first")


def u32(b: bytes, off: int) -> int:
    return struct.unpack_from("<I", b, off)[0]


def decode_one(p: bytes):
    """(pack, n, info_error, decode_error, t0_ns, samples) of one channel payload."""
    size = len(p)
    t0 = None
    if size >= 12:
        t0 = u32(p, 8) * 1_000_000_000 + u32(p, 4)
    if size == 0:
        info, pack, n = -2, None, None
    elif size < 12:
        info, pack, n = -6, None, None
    else:
        w0 = u32(p, 0)
        pack = w0 >> 30
        nbytes = (((w0 >> 8) & 0xFFF) - 2) * 4
        if pack == 3:
            info, n = -5, 0
        else:
            width = {0: 4, 1: 3, 2: 2}[pack]
            n = int(nbytes / width)
            avail = size - 12
            info = -4 if avail < nbytes else (-3 if avail > nbytes else 0)
    dec = -8 if size < 3 else info
    samples = None
    if dec in (0, -3):
        samples = []
        for i in range(max(n, 0)):
            if pack == 2:
                samples.append(struct.unpack_from("<h", p, 12 + 2 * i)[0] * 256)
            else:
                off = 12 + (4 if pack == 0 else 3) * i
                v = p[off] | (p[off + 1] << 8) | (p[off + 2] << 16)
                samples.append(v - (1 << 24) if v & 0x800000 else v)
    return pack, n, info, dec, t0, samples


def decoded(base: str) -> pd.DataFrame:
    v = valid_packets(base)
    d = v[v.payload_type == 2].copy()
    parts = [decode_one(p) for p in d["payload"]]
    for i, name in enumerate(["pack", "n_samples", "info_error", "decode_error", "t0_ns", "samples"]):
        d[name] = pd.Series([x[i] for x in parts], index=d.index, dtype=object)
    d["muted"] = d["decode_error"] == -4
    d["filled"] = [[0] * max(x[1], 0) if x[3] == -4 else x[5] for x in parts]
    return d


def blocks(base: str, block_size: int) -> dict:
    """(recording, system, channel, block) -> counts of every complete block."""
    d = decoded(base).sort_values("packet_id")
    out = {}
    for (rec, sys_id, ch), g in d.groupby(["recording_id", "system_id", "channel"]):
        series = [x for s in g["filled"] if s is not None for x in s]
        for k in range(len(series) // block_size):
            out[(rec, int(sys_id), int(ch), k)] = series[k * block_size : (k + 1) * block_size]
    return out


def aligned(blk: dict) -> dict:
    have = {}
    for rec, sys_id, ch, k in blk:
        if 0 <= ch < 16:
            have.setdefault((rec, sys_id, k), set()).add(ch)
    return {key: v for key, v in blk.items() if 0 <= key[2] < 16 and len(have[(key[0], key[1], key[3])]) == 16}


def eu(counts, mu: float) -> list[float]:
    c = np.float32(COUNTS_PER_VOLT)
    v = (np.asarray(counts, dtype=np.float64) / np.float64(c)).astype(np.float32)
    return list((v.astype(np.float64) * mu).astype(np.float32))


# ---------------------------------------------------------------- configuration text

WS = " \t\n\x0b\f\r"
NUM = re.compile(r"^[+-]?([0-9]+[.]?[0-9]*|[.][0-9]+)([eE][+-]?[0-9]+)?")


def lcs_rows(base: str) -> pd.DataFrame:
    v = valid_packets(base)
    d = v[v.payload_type == 6]
    rows = []
    for r in d.itertuples(index=False):
        p = r.payload
        if len(p) < 12:
            continue
        size = struct.unpack_from("<H", p, 8)[0]
        raw = p[12 : 12 + min(size, len(p) - 12)]
        raw = raw.split(b"\0", 1)[0]
        text = raw.decode("utf-8", errors="replace")
        t_ns = u32(p, 0) * 1_000_000_000 + u32(p, 4)
        rows.append((r.recording_id, r.system_id, r.packet_id, t_ns, text))
    return pd.DataFrame(rows, columns=["recording_id", "system_id", "packet_id", "t_ns", "text"])


def number(value) -> float:
    m = NUM.match(value or "")
    return float(m.group(0)) if m else 0.0


def parse(text: str):
    lines = [ln[:-1] if ln.endswith("\r") else ln for ln in text.split("\n")]
    lines = [ln for ln in lines if ln.strip(WS)]
    out = []
    for pos, ln in enumerate(lines):
        tok = [t for t in re.split(f"[{re.escape(WS)}]+", ln.strip(WS)) if t]
        cmd = tok[0]
        if len(tok) >= 3 and re.fullmatch("[0-9]+", tok[-1]):
            ch, value = int(tok[-1]), " ".join(tok[1:-1])
        else:
            ch, value = None, (" ".join(tok[1:]) if len(tok) >= 2 else None)
        out.append((pos, cmd, value, ch, number(value)))
    return out


def lcs_parse(base: str) -> pd.DataFrame:
    rows = []
    for r in lcs_rows(base).itertuples(index=False):
        for pos, cmd, value, ch, num in parse(r.text):
            rows.append((r.recording_id, r.system_id, r.packet_id, pos, r.t_ns, cmd, value, ch, num))
    return pd.DataFrame(
        rows, columns=["recording_id", "system_id", "packet_id", "pos", "t_ns", "cmd", "value", "channel", "value_num"]
    )


def config_at_eos(base: str) -> dict:
    """(recording, cmd, channel) -> (value, value_num, eos_packet_id)."""
    lcs = lcs_rows(base)
    eos = {}
    for r in lcs.itertuples(index=False):
        if "state eos" in r.text:
            eos[r.recording_id] = min(eos.get(r.recording_id, r.packet_id), r.packet_id)
    lines = lcs_parse(base).sort_values(["packet_id", "pos", "system_id"])
    out = {}
    for r in lines.itertuples(index=False):
        e = eos.get(r.recording_id)
        if e is not None and r.packet_id > e:
            continue
        ch = None if pd.isna(r.channel) else int(r.channel)
        out[(r.recording_id, r.cmd, ch)] = (r.value, r.value_num, e)
    return out


def overwrite_one(p: bytes, samples) -> tuple[bytes, int]:
    """Payload with its first samples replaced, and how many were replaced."""
    pack, n, info, _, _, _ = decode_one(p)
    if samples is None or len(samples) == 0 or any(s is None for s in samples) or info != 0:
        return p, 0
    out = bytearray(p)
    k = min(len(samples), max(n, 0))
    for i in range(k):
        v = int(samples[i])
        if pack == 0:
            out[12 + 4 * i : 16 + 4 * i] = (v & 0xFFFFFF).to_bytes(4, "little")
        elif pack == 1:
            out[12 + 3 * i : 15 + 3 * i] = (v & 0xFFFFFF).to_bytes(3, "little")
        else:
            q = abs(v) // 256 * (1 if v >= 0 else -1)
            out[12 + 2 * i : 14 + 2 * i] = (q & 0xFFFF).to_bytes(2, "little")
    return bytes(out), k


def overwrite(base: str) -> dict:
    """(packet key) -> (override_id, payload, replaced) for every matched channel packet."""
    v = valid_packets(base)
    d = v[v.payload_type == 2].set_index(["recording_id", "system_id", "channel", "packet_id"])["payload"].to_dict()
    latest = {}
    for r in sorted(pq.read_table(f"{base}/sample_overrides.parquet").to_pylist(), key=lambda r: r["override_id"]):
        latest[(r["recording_id"], r["system_id"], r["channel"], r["packet_id"])] = r
    out = {}
    for key, r in latest.items():
        if key in d:
            payload, k = overwrite_one(d[key], r["samples"])
            out[key] = (r["override_id"], payload, k)
    return out
