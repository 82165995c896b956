"""A writer that turns rows into files of their own, all of which appear whole or not at all.

``df.write.format("whole_files").mode("append").save(folder)`` writes the ``content`` of each row under its ``file_name``.
Tasks write parts into a hidden folder that each job makes for itself. Only once every task has succeeded do the parts get
their final names and places; then, or if the job fails, its folder is removed. So a task that runs twice leaves one file, and
one that is killed leaves none. Names may hold folders, but not lead out of the target folder, and no two rows may share one.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from dataclasses import dataclass, field

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql.datasource import DataSource, DataSourceArrowWriter, WriterCommitMessage


@dataclass
class Written(WriterCommitMessage):
    """Files of one task: name of the part and final name, below the target folder."""

    parts: list[tuple[str, str]] = field(default_factory=list)


class WholeFiles(DataSource):
    @classmethod
    def name(cls) -> str:
        return "whole_files"

    def schema(self) -> str:
        return "file_name string, content binary"

    def writer(self, schema, overwrite: bool) -> DataSourceArrowWriter:
        if overwrite:
            raise ValueError("whole_files adds files to a folder; use mode append")
        return WholeFilesWriter(self.options["path"])


class WholeFilesWriter(DataSourceArrowWriter):
    """Spark makes one writer for each job and sends copies of it to the tasks."""

    def __init__(self, folder: str):
        self.folder, self.parts = folder, f".parts-{uuid.uuid4().hex}"
        store, inside = FileSystem.from_uri(folder)
        store.create_dir(f"{inside}/{self.parts}", recursive=True)

    def write(self, iterator: Iterator[pa.RecordBatch]) -> Written:
        store, inside = FileSystem.from_uri(self.folder)
        done = Written()
        for batch in iterator:
            for name, content in zip(batch["file_name"], batch["content"]):
                done.parts.append((uuid.uuid4().hex, _inside(name.as_py())))
                with store.open_output_stream(f"{inside}/{self.parts}/{done.parts[-1][0]}") as f:
                    f.write(content.as_buffer())
        return done

    def commit(self, messages: list[Written | None]) -> None:
        store, inside = FileSystem.from_uri(self.folder)
        parts = [part for message in messages if message is not None for part in message.parts]
        if len({name for _, name in parts}) < len(parts):
            raise ValueError("two rows have the same file name")
        for part, name in parts:
            store.create_dir(f"{inside}/{name}".rpartition("/")[0], recursive=True)
            store.move(f"{inside}/{self.parts}/{part}", f"{inside}/{name}")
        store.delete_dir(f"{inside}/{self.parts}")

    def abort(self, messages: list[Written | None]) -> None:
        store, inside = FileSystem.from_uri(self.folder)
        store.delete_dir(f"{inside}/{self.parts}")


def _inside(name: str) -> str:
    steps = [step for step in name.split("/") if step not in ("", ".")]
    if not steps or ".." in steps:
        raise ValueError(f"not a file name below the target folder: {name!r}")
    return "/".join(steps)
