"""Hadoop FileSystem helpers for small files stored alongside the tables, such as markers, logs and reports."""

from __future__ import annotations

import json
from bisect import bisect_left
from functools import cached_property
from uuid import uuid4

from pyspark.sql import SparkSession


class Location:
    """A path on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: object) -> None:
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: object) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @cached_property
    def hadoop_path(self):
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> str:
        """Return the fully qualified path, including the file system scheme."""
        return self.file_system.makeQualified(self.hadoop_path).toString()

    def exists(self) -> bool:
        return self.file_system.exists(self.hadoop_path)

    def is_complete(self) -> bool:
        """Return whether this directory has the ``_SUCCESS`` marker of a completed Spark write."""
        return (self / "_SUCCESS").exists()

    def names(self) -> list[str]:
        """Return the sorted entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        return sorted(
            status.getPath().getName()
            for status in self.file_system.listStatus(self.hadoop_path)
        )

    def modified_at(self) -> float:
        """Return the modification time in seconds since the epoch."""
        return (
            self.file_system.getFileStatus(self.hadoop_path).getModificationTime()
            / 1000
        )

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this directory."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def read_text(self) -> str:
        stream = self.file_system.open(self.hadoop_path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str = "", *, overwrite: bool = True) -> None:
        stream = self.file_system.create(self.hadoop_path, overwrite)
        try:
            stream.write(text.encode())
        finally:
            stream.close()


class Journal:
    """An append-only log of JSON records, each written atomically to a sequentially numbered file."""

    def __init__(self, folder: Location) -> None:
        self.folder = folder

    def last_number(self) -> int:
        """Return the latest sequence number, or 0 if empty. Exponential search avoids listing a large directory."""
        bound = 1
        while self._file(bound).exists():
            bound *= 2
        return bisect_left(
            range(1, bound),
            True,
            lo=bound // 2,
            key=lambda seq_num: not self._file(seq_num).exists(),
        )

    def record(self, seq_num: int) -> dict:
        return json.loads(self._file(seq_num).read_text())

    def last(self) -> dict | None:
        seq_num = self.last_number()
        return self.record(seq_num) if seq_num else None

    def append(self, record: dict) -> None:
        temp_file = self.folder / f"_draft-{uuid4().hex}"
        target_file = self._file(self.last_number() + 1)
        temp_file.write_text(json.dumps(record))
        if not temp_file.file_system.rename(
            temp_file.hadoop_path, target_file.hadoop_path
        ):
            raise OSError(f"could not add {target_file}")

    def _file(self, seq_num: int) -> Location:
        return self.folder / f"{seq_num:08d}"
