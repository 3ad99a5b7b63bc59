"""Marker files and commit logs on any Hadoop-compatible file system: local disk, HDFS or an object store."""

from __future__ import annotations

import json
from typing import Any

from pyspark.sql import SparkSession


class HadoopPath:
    """A path that is resolved with the session's Hadoop configuration, like the paths Spark itself reads."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._spark = spark
        self._path = spark._jvm.org.apache.hadoop.fs.Path(path)
        self._files = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> HadoopPath:
        return HadoopPath(self._spark, f"{self}/{name}")

    def exists(self) -> bool:
        return self._files.exists(self._path)

    def is_folder(self) -> bool:
        return self._files.isDirectory(self._path)

    def names(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        return (
            [entry.getPath().getName() for entry in self._files.listStatus(self._path)]
            if self.exists()
            else []
        )

    def read_text(self) -> str:
        stream = self._files.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def create(self, text: str = "") -> None:
        """Create a new file atomically by writing a temporary file and renaming it."""
        temp_path = HadoopPath(self._spark, f"{self}.draft")
        stream = self._files.create(temp_path._path)
        try:
            stream.write(bytearray(text.encode()))
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: HadoopPath) -> None:
        """Rename this file or directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(f"Could not move {self} to {target}")

    def discard(self) -> None:
        """Delete this file or directory recursively. Use only on paths that the caller created."""
        self._files.delete(self._path, True)


class CommitLog:
    """A log of numbered JSON files, each written atomically. The highest-numbered file holds the current state."""

    def __init__(self, log_dir: HadoopPath) -> None:
        self._folder = log_dir

    def latest(self) -> Any:
        """Return the latest committed value, or None if there are no commits."""
        commit_number = self._last_number()
        return (
            json.loads((self._folder / f"{commit_number}.json").read_text())
            if commit_number
            else None
        )

    def commit(self, value: Any) -> HadoopPath:
        """Commit ``value`` and return the path of the new commit file."""
        commit_path = self._folder / f"{self._last_number() + 1}.json"
        commit_path.create(json.dumps(value))
        return commit_path

    def _last_number(self) -> int:
        stems = (name.removesuffix(".json") for name in self._folder.names())
        return max((int(stem) for stem in stems if stem.isdecimal()), default=0)
