"""Read raw recording files into packet rows, many tasks to a file, and go on behind damaged bytes.

A file (little-endian) holds one stream byte, the header packet, packets and, if it was closed, the footer packet. A
packet is a 16-byte header (start byte, payload type, box, channel, payload size, packet id) and its payload.

A position is good if a plausible packet header stands there and the whole packet fits into the file. Reading follows
the packets from the first on. Where none begins, bytes are skipped up to the next good position whose packet is followed
by another one, the footer or the end of the file.

Files are cut into pieces of a fixed length:

1. ``chains`` reads each piece and notes, for every packet at which reading may enter it, where reading leaves it.
2. ``entries`` links these few numbers for each file, which tells where reading really enters each piece.
3. ``packets`` reads each piece from there.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.constants import (
    BASE_PACKET_BYTES,
    CH_DATA,
    FOOTER_PACKET_BYTES,
    FOOTER_TYPE,
    HEADER_PACKET_BYTES,
    META_TYPES,
    N_CHANNELS,
    PACKET_START,
)

#: A header that announces a longer payload than this is damage.
MAX_PAYLOAD = 65547
MAX_PACKET = BASE_PACKET_BYTES + MAX_PAYLOAD
#: Where packets begin: behind the stream byte and the header packet.
FIRST_PACKET = 1 + HEADER_PACKET_BYTES
PIECE_BYTES = 4 << 20

PIECE = "file string, file_end long, lo long, hi long, piece binary"
PACKET = (
    "file string, packet_type int, payload_type int, system_id int, channel int, payload_size long, packet_id long, "
    "payload binary, byte_offset long"
)


# ---------------------------------------------------------------- cutting files into pieces


def file_end(content: Column) -> Column:
    """End of a file's packets: where its footer begins, or else its last byte."""
    size = F.octet_length(content)
    mark = F.substring(content, size - FOOTER_PACKET_BYTES + 1, F.lit(1))
    closed = (size >= FOOTER_PACKET_BYTES) & (F.hex(mark) == f"{FOOTER_TYPE:X}")
    return F.when(closed, size - FOOTER_PACKET_BYTES).otherwise(size).cast("long")


def _bounds(files: DataFrame, piece_bytes: int) -> DataFrame:
    """One row for each piece of each file, from ``file_end``."""
    count = F.ceil((F.col("file_end") - FIRST_PACKET) / piece_bytes)
    cut = files.where(F.col("file_end") > FIRST_PACKET).withColumn("k", F.explode(F.sequence(F.lit(0).cast("long"), count - 1)))
    lo = F.lit(FIRST_PACKET) + F.col("k") * piece_bytes
    return cut.withColumns({"lo": lo, "hi": F.least(lo + piece_bytes, "file_end")}).drop("k")


def pieces_of_table(files: DataFrame, file: str, content: str, piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Pieces of files that a table holds whole, one in each row; ``file`` names them."""
    whole = files.select(F.col(file).cast("string").alias("file"), F.col(content).alias("content"), file_end(F.col(content)).alias("file_end"))
    length = F.least(F.col("file_end") - F.col("lo"), F.lit(piece_bytes + MAX_PACKET + BASE_PACKET_BYTES)).cast("int")
    piece = F.substring("content", (F.col("lo") + 1).cast("int"), length)
    return _bounds(whole, piece_bytes).select("file", "file_end", "lo", "hi", piece.alias("piece")).repartition("file", "lo")


def pieces_of_paths(paths: DataFrame, path: str = "file_path", piece_bytes: int = PIECE_BYTES) -> DataFrame:
    """Pieces of files in any store that pyarrow opens by address (local or mounted folders, HDFS, object stores)."""

    def ends(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            yield pd.DataFrame([(p, _open_end(p)) for p in part["file"]], columns=["file", "file_end"])

    def read(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            for row in part.itertuples(index=False):
                length = min(row.file_end, row.hi + MAX_PACKET + BASE_PACKET_BYTES) - row.lo
                with _opened(row.file) as f:
                    yield pd.DataFrame([(*row, f.read_at(length, row.lo))], columns=["file", "file_end", "lo", "hi", "piece"])

    files = paths.select(F.col(path).alias("file")).repartition("file").mapInPandas(ends, "file string, file_end long")
    return _bounds(files, piece_bytes).repartition("file", "lo").mapInPandas(read, PIECE)


def _opened(path: str) -> pa.NativeFile:
    from pyarrow.fs import FileSystem

    store, inside = FileSystem.from_uri(path)
    return store.open_input_file(inside)


def _open_end(path: str) -> int:
    with _opened(path) as f:
        size = f.size()
        closed = size >= FOOTER_PACKET_BYTES and f.read_at(1, size - FOOTER_PACKET_BYTES)[0] == FOOTER_TYPE
    return size - FOOTER_PACKET_BYTES * closed


# ---------------------------------------------------------------- packets of one piece


class Piece:
    """Good positions of one piece of a file, in file offsets, and the way reading takes through them."""

    def __init__(self, piece: bytes, lo: int, hi: int, file_end: int):
        self.raw, self.lo, self.hi = piece, lo, hi
        data = np.frombuffer(piece, np.uint8)
        at = np.flatnonzero(data[: max(0, len(data) - BASE_PACKET_BYTES + 1)] == PACKET_START)
        at = at[np.isin(data[at + 1], (CH_DATA, *META_TYPES)) & (data[at + 3] < N_CHANNELS)]
        size = sum(data[at + 4 + k].astype(np.int64) << (8 * k) for k in range(4))
        good = (size <= MAX_PAYLOAD) & (lo + at + BASE_PACKET_BYTES + size <= file_end)
        start, after = lo + at[good], lo + at[good] + BASE_PACKET_BYTES + size[good]
        followed = np.isin(after, start) | (after == file_end)
        inside = start < hi
        self.start, self.after, self.followed = start[inside], after[inside], np.flatnonzero(followed[inside])

    def packet_from(self, offset: int, searching: bool) -> int:
        """Number of the packet that reading takes at ``offset`` or, past damage, behind it; -1 if this piece has none."""
        k = int(np.searchsorted(self.start, offset))
        if not searching and k < len(self.start) and self.start[k] == offset:
            return k
        at = int(np.searchsorted(self.followed, k))
        return int(self.followed[at]) if at < len(self.followed) else -1

    def exits(self) -> np.ndarray:
        """Where reading leaves the piece after each packet; -1 if it is still searching there."""
        out = np.full(len(self.start), -1, np.int64)
        for k in range(len(out) - 1, -1, -1):
            if self.after[k] >= self.hi:
                out[k] = self.after[k]
            elif (follower := self.packet_from(self.after[k], False)) >= 0:
                out[k] = out[follower]
        return out

    def read(self, offset: int, searching: bool) -> tuple[list[int], list[tuple[int, int]]]:
        """Numbers of the packets read from ``offset`` on, and the byte ranges skipped."""
        taken, skipped = [], []
        while offset < self.hi:
            k = self.packet_from(offset, searching)
            start = int(self.start[k]) if k >= 0 else self.hi
            if start > offset:
                skipped.append((offset, start))
            if k < 0:
                break
            taken.append(k)
            offset, searching = int(self.after[k]), False
        return taken, skipped


# ---------------------------------------------------------------- the three steps


def chains(pieces: DataFrame) -> DataFrame:
    """For each piece, the packets at which reading may enter it, and where it then leaves.

    Reading enters within one packet's length, or at the first packet behind it that another one follows.
    """

    def scan(parts: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for r in part.itertuples(index=False):
                p = Piece(r.piece, r.lo, r.hi, r.file_end)
                near = int(np.searchsorted(p.start, r.lo + MAX_PACKET))
                later = p.followed[p.followed >= near][:1]
                keep = np.concatenate([np.arange(near), later]).astype(np.int64)
                rows.append((r.file, r.lo, r.hi, p.start[keep], np.isin(keep, p.followed), p.exits()[keep]))
            yield pd.DataFrame(rows, columns=["file", "lo", "hi", "start", "followed", "leaves"])

    return pieces.mapInPandas(scan, "file string, lo long, hi long, start array<long>, followed array<boolean>, leaves array<long>")


def entries(chained: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Where reading enters each piece (``offset``) and whether it is ``searching`` for a packet there.

    Reading begins behind the header, or where ``starts`` (file, offset, searching) says for each file. One small row for
    each piece of a file meets in a task; the files' bytes do not.
    """
    if starts is None:
        chained = chained.withColumns({"offset": F.lit(FIRST_PACKET), "searching": F.lit(False)})
    else:
        chained = chained.join(starts, "file")

    def link(part: pd.DataFrame) -> pd.DataFrame:
        offset, searching, rows = int(part["offset"].iloc[0]), bool(part["searching"].iloc[0]), []
        for r in part.sort_values("lo").itertuples(index=False):
            if offset >= r.hi:
                continue
            rows.append((r.file, r.lo, offset, searching))
            k = int(np.searchsorted(r.start, offset))
            if searching or k == len(r.start) or r.start[k] != offset:
                later = np.flatnonzero(np.asarray(r.followed, bool)[k:])
                k = k + int(later[0]) if len(later) else -1
            leaves = int(r.leaves[k]) if k >= 0 else -1
            offset, searching = (r.hi, True) if leaves < 0 else (leaves, False)
        return pd.DataFrame(rows, columns=["file", "lo", "offset", "searching"])

    # Small rows would be gathered in one task, which then links thousands of files one after the other.
    tasks = int(chained.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return chained.repartition(tasks, "file").groupBy("file").applyInPandas(link, "file string, lo long, offset long, searching boolean")


def packets(pieces: DataFrame, starts: DataFrame | None = None) -> DataFrame:
    """Every packet of the files, and every skipped byte range as a row without packet type whose payload is its bytes.

    A range that goes on in the next piece gives one row for each. Packets written twice give two rows. Files that end
    inside their header, and null files, give none.
    """

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for r in batch.to_pylist():
                p = Piece(r["piece"], r["lo"], r["hi"], r["file_end"])
                taken, skipped = p.read(r["offset"], r["searching"])
                yield _rows(r["file"], p, np.asarray(taken, np.int64), skipped)

    entered = pieces.join(entries(chains(pieces), starts), ["file", "lo"])
    return entered.mapInArrow(read, PACKET)


def _rows(file: str, p: Piece, taken: np.ndarray, skipped: list[tuple[int, int]]) -> pa.RecordBatch:
    data, start, after = np.frombuffer(p.raw, np.uint8), p.start[taken] - p.lo, p.after[taken] - p.lo
    head = data[start[:, None] + np.arange(BASE_PACKET_BYTES)]
    none = [None] * len(skipped)
    column = lambda values, kind: pa.array([*values.tolist(), *none], kind)
    bodies = [p.raw[a + BASE_PACKET_BYTES : b] for a, b in zip(start, after)] + [p.raw[a - p.lo : b - p.lo] for a, b in skipped]
    return pa.RecordBatch.from_arrays(
        [
            pa.array([file] * len(bodies), pa.string()),
            *[column(head[:, k], pa.int32()) for k in range(4)],
            column(after - start - BASE_PACKET_BYTES, pa.int64()),
            column(np.ascontiguousarray(head[:, 8:]).view("<i8").ravel(), pa.int64()),
            pa.array(bodies, pa.binary()),
            pa.array([*p.start[taken].tolist(), *[a for a, _ in skipped]], pa.int64()),
        ],
        names=[name.split()[0] for name in PACKET.split(", ")],
    )


# ---------------------------------------------------------------- whole files


def file_parts(files: DataFrame, file: str, content: str) -> DataFrame:
    """``file``, ``stream_byte``, ``header_raw`` and ``footer_raw`` (null if the file was not closed) of whole files."""
    c = F.col(content)
    end = file_end(c).cast("int")
    return files.select(
        F.col(file).cast("string").alias("file"),
        F.conv(F.hex(F.substring(c, 1, 1)), 16, 10).cast("int").alias("stream_byte"),
        F.substring(c, 2, HEADER_PACKET_BYTES).alias("header_raw"),
        F.when(end < F.octet_length(c), F.substring(c, end + 1, F.lit(FOOTER_PACKET_BYTES))).alias("footer_raw"),
    )


def packet_ranges(found: DataFrame, range_bytes: int = 1 << 16) -> DataFrame:
    """A plan for reading packets again: byte ranges of about ``range_bytes`` that begin and end with a packet."""
    end = F.col("byte_offset") + BASE_PACKET_BYTES + F.col("payload_size")
    ranges = (
        found.where("packet_type IS NOT NULL")
        .groupBy("file", F.floor(F.col("byte_offset") / range_bytes).alias("range_no"))
        .agg(
            F.min("byte_offset").alias("start_offset"),
            F.max(end).alias("end_offset"),
            F.count("byte_offset").alias("packets"),
            F.sum(F.col("payload_size") + BASE_PACKET_BYTES).alias("held"),
        )
    )
    return ranges.withColumn("skipped_bytes", F.col("end_offset") - F.col("start_offset") - F.col("held")).drop("held")
