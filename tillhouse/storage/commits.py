"""A commit log that tracks which files currently make up a table."""

from __future__ import annotations

from typing import Any

from pyspark.sql import SparkSession

from tillhouse.runtime.files import FileSystem


class CommitLog:
    """A directory of versioned JSON entries; the latest one lists the table's current files.

    Data is written before the entry is committed, so readers never see partial output from a
    failed job. Concurrent writers are not supported.
    """

    def __init__(self, spark: SparkSession, log_dir: str):
        self._folder = log_dir
        self._files = FileSystem(spark, log_dir)

    def latest(self) -> dict[str, Any]:
        """Return the latest entry with its `version`, or an empty dict if there are no commits."""
        names = self._files.names(self._folder)
        return self._files.read_json(f"{self._folder}/{names[-1]}") if names else {}

    def commit(self, previous: dict[str, Any], **changes: Any) -> None:
        """Commit `changes` on top of `previous`; fail if the next version already exists."""
        version = previous.get("version", 0) + 1
        entry = {**previous, **changes, "version": version}
        self._files.write_json(f"{self._folder}/{version:010d}.json", entry)
