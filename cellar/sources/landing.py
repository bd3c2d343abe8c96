"""A folder that files land in, as a stream: every complete file is taken once, whatever its name or age."""

from __future__ import annotations

import json
import os
import zlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.datasource import DataSource, DataSourceStreamReader, InputPartition

from cellar.session import local_path

SCHEMA = "path string, offset bigint, length bigint, content binary, file_crc32 bigint"
#: Bytes of one piece of a file, and of the files that one task takes.
PIECE, SHARE = 1 << 20, 64 << 20


class _Files(InputPartition):
    def __init__(self, paths: list[str]):
        self.paths = paths


class _Reader(DataSourceStreamReader):
    """Lists the folder for each batch and notes what the batch takes, so that a restart goes on from there.

    The offset is the number of notes. A note that a crash kept from becoming
    a batch belongs to the next one.
    """

    def __init__(self, folder: str, progress: str, unfinished: str):
        self.folder, self.progress, self.unfinished = folder, progress, unfinished
        self.seen: set[str] = set()
        self.notes = 0

    def _note(self, number: int) -> str:
        return f"{self.progress}/{number:012d}.json"

    def initialOffset(self) -> dict:
        return {"notes": 0}

    def latestOffset(self) -> dict:
        os.makedirs(self.progress, exist_ok=True)
        while os.path.exists(self._note(self.notes + 1)):
            self.notes += 1
            with open(self._note(self.notes), encoding="utf-8") as note:
                self.seen.update(path for path, _ in json.load(note))
        new = sorted((path, size) for path, size in self._landed() if path not in self.seen)
        if new:
            draft = f"{self.progress}/draft"
            with open(draft, "w", encoding="utf-8") as note:
                json.dump(new, note)
            os.replace(draft, self._note(self.notes + 1))
            self.notes += 1
            self.seen.update(path for path, _ in new)
        return {"notes": self.notes}

    def _landed(self) -> Iterator[tuple[str, int]]:
        folders = [self.folder]
        while folders:
            for entry in os.scandir(folders.pop()):
                if entry.is_dir(follow_symlinks=False):
                    folders.append(entry.path)
                elif entry.is_file() and not entry.name.endswith(self.unfinished):
                    yield entry.path[len(self.folder) + 1:], entry.stat().st_size

    def partitions(self, start: dict, end: dict) -> list[InputPartition]:
        shares, room = [], 0
        for number in range(start["notes"] + 1, end["notes"] + 1):
            with open(self._note(number), encoding="utf-8") as note:
                for path, size in json.load(note):
                    if room <= 0:
                        shares.append([])
                        room = SHARE
                    shares[-1].append(path)
                    room -= size + 4096
        return [_Files(paths) for paths in shares]

    def read(self, partition: _Files) -> Iterator[pa.RecordBatch]:
        for path in partition.paths:
            with open(f"{self.folder}/{path}", "rb") as file:
                offset, crc, data = 0, 0, file.read(PIECE)
                while True:
                    crc, after = zlib.crc32(data, crc), file.read(PIECE)
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([path]), pa.array([offset], pa.int64()), pa.array([len(data)], pa.int64()),
                         pa.array([data], pa.binary()), pa.array([None if after else crc], pa.int64())],
                        ["path", "offset", "length", "content", "file_crc32"])
                    if not after:
                        break
                    offset, data = offset + len(data), after

    def commit(self, end: dict) -> None:
        """The notes stay: they tell which files were taken."""


class LandingFolder(DataSource):
    """``spark.readStream.format("landing_folder")`` with options path, progress and unfinished."""

    @classmethod
    def name(cls) -> str:
        return "landing_folder"

    def schema(self) -> str:
        return SCHEMA

    def streamReader(self, schema) -> DataSourceStreamReader:
        folder, progress = (local_path(self.options[key]).rstrip("/") for key in ("path", "progress"))
        return _Reader(folder, progress, self.options.get("unfinished", "._COPYING_"))


def landing_stream(spark: SparkSession, folder: str, progress: str, unfinished: str = "._COPYING_") -> DataFrame:
    """Files below ``folder`` as they become complete, in pieces: path, offset, length, content, file_crc32.

    Names that start with a dot or underscore, empty files and files older
    than those taken before all count; names that end in ``unfinished`` do not
    until they are renamed. ``file_crc32`` stands on a file's last piece.
    ``progress`` is a folder of the query's own beside its checkpoint, which
    keeps the names of all files taken. Files stay where they are and must not
    change once complete. The folder is a POSIX path that every executor mounts.
    """
    spark.dataSource.register(LandingFolder)
    return (spark.readStream.format("landing_folder").option("path", folder).option("progress", progress)
            .option("unfinished", unfinished).load())
