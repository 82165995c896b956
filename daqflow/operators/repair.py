"""Damaged or never closed recording files turned into whole ones: header, readable packets, and a footer that is true."""

from __future__ import annotations

import struct
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.constants import CH_DATA, FOOTER_PACKET_BYTES, FOOTER_TYPE, N_CHANNELS, USABLE_CODES
from ..sources import recording_file as RF
from .decode import with_header
from .landing import PACKET_KEY

TEXT_BYTES = 256
REPAIRED = "recording_id string, content binary, packets long, dropped_bytes long"


def kept_packets(found: DataFrame) -> DataFrame:
    """Place, length, time and samples of every packet that stays: of equal ones, the first in the file.

    Only these few numbers are shuffled, not the payloads.
    """
    h = with_header(found.where("packet_type IS NOT NULL"))
    data = F.col("payload_type") == CH_DATA
    n = F.when(data & F.col("info_error").isin(*USABLE_CODES), F.greatest(F.col("n_samples"), F.lit(0))).otherwise(0)
    length = F.col("payload_size") + RF.BASE_PACKET_BYTES
    facts = F.struct("byte_offset", length.alias("length"), F.when(data, F.col("t0_ns")).alias("t0_ns"), n.cast("long").alias("n"))
    return h.groupBy(*PACKET_KEY).agg(F.min_by(facts, "byte_offset").alias("p")).select("recording_id", "channel", "p.*")


def _plans(kept: DataFrame) -> DataFrame:
    """What the new file of each recording is made of; equal in size to the old file's list of packets at most."""
    counts = [F.coalesce(F.sum(F.when(F.col("channel") == c, F.col("n"))), F.lit(0)) for c in range(N_CHANNELS)]
    return kept.groupBy("recording_id").agg(
        F.array_sort(F.collect_list(F.struct("byte_offset", "length"))).alias("ranges"),
        F.array(F.coalesce(F.min("t0_ns"), F.lit(0)), F.coalesce(F.max("t0_ns"), F.lit(0)), *counts).alias("facts"),
    )


def repaired_files(files: DataFrame, found: DataFrame) -> DataFrame:
    """New content of each file (``recording_id``, ``content``), with its packets and how many bytes were left out.

    ``found`` holds the packets of the files (see ``recording_file.packets``). Files that end inside their header have no
    row. The free text of an old footer is kept. A repaired file is repaired into itself.
    """

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for k in range(batch.num_rows):
                name, content, end, ranges, facts = (batch.column(c)[k] for c in range(5))
                old, end = memoryview(content.as_buffer()), end.as_py()
                ranges = [(r["byte_offset"], r["length"]) for r in ranges.as_py() or []]
                held = sum(length for _, length in ranges)
                size = RF.FIRST_PACKET + held + FOOTER_PACKET_BYTES
                numbers = struct.pack(f"<B7x{3 + N_CHANNELS}q", FOOTER_TYPE, *(facts.as_py() or [0] * (2 + N_CHANNELS)), size)
                text = bytes(old[-TEXT_BYTES:]) if end < len(old) else bytes(TEXT_BYTES)
                footer = numbers.ljust(FOOTER_PACKET_BYTES - TEXT_BYTES, b"\0") + text
                new = b"".join([old[: RF.FIRST_PACKET], *[old[a : a + n] for a, n in ranges], footer])
                dropped = max(0, end - RF.FIRST_PACKET) - held
                row = [(name.as_py(), pa.string()), (new, pa.binary()), (len(ranges), pa.int64()), (dropped, pa.int64())]
                yield pa.RecordBatch.from_arrays([pa.array([v], kind) for v, kind in row], ["recording_id", "content", "packets", "dropped_bytes"])

    whole = files.where(F.octet_length("content") >= RF.FIRST_PACKET)
    whole = whole.select("recording_id", "content", RF.file_end(F.col("content")).alias("file_end"))
    return whole.join(_plans(kept_packets(found)), "recording_id", "left").mapInArrow(build, REPAIRED)
