"""Directory listings and small metadata file I/O on any file system that Spark can write to."""

from __future__ import annotations

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession


class FileSystem:
    """Wrapper around the Hadoop file system for `root`. Handles metadata only, not table data."""

    def __init__(self, spark: SparkSession, root: str):
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        self._files = self._path(root).getFileSystem(hadoop_conf)

    def exists(self, path: str) -> bool:
        return self._files.exists(self._path(path))

    def names(self, directory: str) -> list[str]:
        """Return sorted non-hidden entry names, or an empty list if the directory is missing."""
        if not self.exists(directory):
            return []
        names = (
            entry.getPath().getName()
            for entry in self._files.listStatus(self._path(directory))
        )
        return sorted(name for name in names if not name.startswith(("_", ".")))

    def read_json(self, path: str) -> Any:
        stream = self._files.open(self._path(path))
        try:
            return json.loads(stream.readAllBytes())
        finally:
            stream.close()

    def write_json(self, path: str, content: Any) -> None:
        """Write a JSON file atomically. An existing file is never overwritten."""
        temp_path = f"{path.rpartition('/')[0]}/_draft-{uuid.uuid4().hex}"
        stream = self._files.create(self._path(temp_path), False)
        try:
            stream.write(json.dumps(content).encode())
        finally:
            stream.close()
        self.rename(temp_path, path)

    def rename(self, src: str, dst: str) -> None:
        if self.exists(dst) or not self._files.rename(self._path(src), self._path(dst)):
            raise FileExistsError(f"cannot create {dst}: another job got there first")


class TemporaryFolder(FileSystem):
    """A uniquely named temporary directory, deleted by `discard` or on application exit."""

    def __init__(self, spark: SparkSession, parent_dir: str):
        super().__init__(spark, parent_dir)
        self.path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        self._folder = self._path(self.path)
        self._files.mkdirs(self._folder)
        self._files.deleteOnExit(self._folder)

    def discard(self) -> None:
        self._files.delete(self._folder, True)
        self._files.cancelDeleteOnExit(self._folder)
