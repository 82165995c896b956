"""A streaming source of the bytes that recording files gain while boxes still write them.

``spark.readStream.format("growing_files").load(folder)`` gives the new bytes of every file in the folder, in pieces. The
offset of the stream is the size of each file, so a restarted query goes on where the last finished micro-batch ended, and
a repeated micro-batch reads the same bytes again. Files may only grow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import pyarrow as pa
from pyarrow.fs import FileSelector, FileSystem, FileType
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from ..functions.constants import BASE_PACKET_BYTES, FOOTER_PACKET_BYTES
from .recording_file import MAX_PACKET, PIECE_BYTES

#: Bytes behind a piece that it also holds: what stays undecided at a file's end fits into one piece (see ``follow``).
OVERLAP = 2 * MAX_PACKET + FOOTER_PACKET_BYTES + BASE_PACKET_BYTES


@dataclass
class Ranges(InputPartition):
    """Byte ranges of one task: (file, size of the file, begin, end)."""

    ranges: list[tuple[str, int, int, int]]


class GrowingFiles(DataSource):
    """Rows of ``file``, its size ``known`` at the time, and the ``piece`` of it from ``lo``; pieces meet at ``upto``.

    Option ``pieceBytes`` sets the length of pieces. A task reads one piece, or several short ones.
    """

    @classmethod
    def name(cls) -> str:
        return "growing_files"

    def schema(self) -> str:
        return "file string, known long, lo long, upto long, piece binary"

    def streamReader(self, schema) -> DataSourceStreamReader:
        return GrowingFilesReader(self.options["path"], int(self.options.get("pieceBytes", PIECE_BYTES)))


class GrowingFilesReader(DataSourceStreamReader):
    def __init__(self, folder: str, piece_bytes: int):
        self.folder, self.piece_bytes = folder, piece_bytes

    def initialOffset(self) -> dict:
        return {}

    def latestOffset(self) -> dict:
        store, inside = FileSystem.from_uri(self.folder)
        found = store.get_file_info(FileSelector(inside))
        return {f.base_name: f.size for f in sorted(found, key=lambda f: f.base_name) if f.type == FileType.File and f.size}

    def partitions(self, start: dict, end: dict) -> list[Ranges]:
        tasks, filled = [], self.piece_bytes
        for file, known in end.items():
            for lo in range(start.get(file, 0), known, self.piece_bytes):
                upto = min(lo + self.piece_bytes, known)
                if filled + upto - lo > self.piece_bytes:
                    tasks.append(Ranges([]))
                    filled = 0
                tasks[-1].ranges.append((file, known, lo, upto))
                filled += upto - lo
        return tasks

    def read(self, partition: Ranges) -> Iterator[pa.RecordBatch]:
        store, inside = FileSystem.from_uri(self.folder)
        kinds = [pa.string(), pa.int64(), pa.int64(), pa.int64(), pa.binary()]
        for file, known, lo, upto in partition.ranges:
            with store.open_input_file(f"{inside}/{file}") as f:
                piece = f.read_at(min(known, upto + OVERLAP) - lo, lo)
            row = (file, known, lo, upto, piece)
            yield pa.RecordBatch.from_arrays([pa.array([v], k) for v, k in zip(row, kinds)], ["file", "known", "lo", "upto", "piece"])
