"""A Parquet table that supports upserts by key, emulating SQL MERGE."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import ExitStack
from math import ceil
from typing import Any, NamedTuple
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    col,
    collect_set,
    count,
    count_if,
    encode,
    explode,
    lit,
    xxhash64,
)
from pyspark.sql.types import StructType

from tillhouse.operators.joins import null_safe_semi_join, null_safe_anti_join
from tillhouse.runtime.files import FileSystem
from tillhouse.runtime.scratch import staged, staged_with
from tillhouse.storage.commits import CommitLog

ROWS_PER_FILE = 4_000_000

# When more than this many files are under a quarter full, the next merge compacts them.
MAX_SMALL_FILES = 64

MergeResolver = Callable[[DataFrame], DataFrame]
State = dict[str, Any]


class _DataFile(NamedTuple):
    """A data file with min/max statistics for its leading key column.

    The bounds are stored as strings to avoid Python's time zone conversion of timestamps.
    """

    folder: str
    name: str
    rows: int
    null_keys: int
    least: str | None
    greatest: str | None


class KeyedTable:
    """A copy-on-write table sorted by `keys`; a merge rewrites only files with changed rows.

    Data files are immutable. A merge writes new files and then commits the new file list, so the
    previous version stays readable during the merge and after a failure. Key matching is null-safe.
    """

    def __init__(self, spark: SparkSession, root: str, keys: Sequence[str]):
        self.spark = spark
        self.root = root
        self.keys = list(keys)
        self._storage = FileSystem(spark, root)
        self._log = CommitLog(spark, f"{root}/_commits")

    def exists(self) -> bool:
        return bool(self._log.latest())

    def read(self, near: DataFrame | None = None) -> DataFrame:
        """Read the whole table, or only the files whose key range contains a key from `near`."""
        state = self._log.latest()
        if not state:
            raise LookupError(f"nothing has been merged into {self.root}")
        return self._rows(
            state, _files(state) if near is None else self._files_near(state, near)
        )

    def merge(
        self,
        changes: DataFrame,
        resolver: MergeResolver | None = None,
        batch: str | None = None,
        resolved: bool = False,
    ) -> None:
        """Upsert `changes` by key.

        `resolver` reduces any mix of existing rows and changes to the rows that should be stored.
        Without it, the changes replace all existing rows with the same keys. A `batch` ID that
        matches the last commit is skipped, so retries are idempotent even for additive merges.
        Set `resolved` if the changes have been through `resolver` and come from a stored table.
        """
        state = self._log.latest()
        if batch is not None and state.get("batch") == batch:
            return
        source = resolver(changes) if resolver and not resolved else changes
        if not _files(state):
            self._commit(state, [], source, batch)
            return
        with ExitStack() as stack:
            if not resolved:
                source = stack.enter_context(staged(source))
            pruned = self._rows(state, self._files_near(state, source))
            # Numeric file IDs aggregate without a sort. A hash collision only rewrites an extra file.
            target = pruned.withColumn(
                "_file", F.crc32(encode("_metadata.file_name", "utf-8"))
            )
            matched = null_safe_semi_join(target, source, self.keys)
            updated = source
            if resolver:
                # Stage the matches so that the resolver and the diff share one scan and join.
                matched = stack.enter_context(staged(matched))
                updated = resolver(
                    _union_allow_missing_columns(matched.drop("_file"), source)
                )
            metrics = {"files": collect_set("_file"), "added": F.sum("_copies")}
            with staged_with(_find_changed_rows(matched, updated), **metrics) as (
                diff,
                stats,
            ):
                if stats["files"] or stats["added"]:
                    self._apply(state, diff, set(stats["files"]), stats["added"], batch)

    def superseded_files(self) -> list[str]:
        """List files not in the latest commit, which a retention job may delete between merges."""
        active_files = {(file.folder, file.name) for file in _files(self._log.latest())}
        return [
            f"{self.root}/{folder}/{name}"
            for folder in self._storage.names(self.root)
            for name in self._storage.names(f"{self.root}/{folder}")
            if (folder, name) not in active_files
        ]

    def _files_near(self, state: State, rows: DataFrame) -> list[_DataFile]:
        """Return the files whose range contains a leading key from `rows`, using metadata only."""
        files = _files(state)
        if len(files) < 2:
            return files
        bounded_indices = [
            index for index, file in enumerate(files) if file.least is not None
        ]
        bounds = [
            [files[index].least, files[index].greatest] for index in bounded_indices
        ]
        has_null_keys = np.array([file.null_keys > 0 for file in files])

        def match_files(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            matched = np.zeros_like(has_null_keys)
            string_bounds = pa.array(bounds, pa.list_(pa.string())).flatten()
            for keys in (batch.column(0) for batch in batches):
                sorted_keys = keys.drop_null().sort().to_numpy(zero_copy_only=False)
                key_bounds = string_bounds.cast(keys.type).to_numpy(
                    zero_copy_only=False
                )
                starts = sorted_keys.searchsorted(key_bounds[::2])
                matched[bounded_indices] |= (
                    sorted_keys.searchsorted(key_bounds[1::2], "right") > starts
                )
                matched |= has_null_keys & (keys.null_count > 0)
            yield pa.record_batch({"number": np.flatnonzero(matched)})

        file_indices = (
            rows.select(self.keys[0])
            .mapInArrow(match_files, "number bigint")
            .distinct()
        )
        return [files[row.number] for row in file_indices.collect()]

    def _apply(
        self,
        state: State,
        diff: DataFrame,
        file_hashes: set[int],
        added: int,
        batch: str | None,
    ) -> None:
        """Apply `diff`, rewriting the files in `file_hashes` and inserting `added` new rows."""
        rewrite_files = {
            file for file in _files(state) if crc32(file.name.encode()) in file_hashes
        }
        small_files = {file for file in _files(state) if file.rows < ROWS_PER_FILE // 4}
        file_count = None
        if len(small_files - rewrite_files) > MAX_SMALL_FILES:
            rewrite_files |= small_files
            row_count = added + sum(file.rows for file in rewrite_files)
            file_count = ceil(row_count / ROWS_PER_FILE)

        copies = explode(array_repeat(lit(0), col("_copies").cast("int")))
        new_rows = diff.withColumn("_copies", copies).drop("_file", "_copies")
        existing = _union_allow_missing_columns(
            self._rows(state, list(rewrite_files)), new_rows.limit(0)
        )
        outdated = diff.where(col("_file").isNotNull())
        unchanged = (
            null_safe_anti_join(existing, outdated, existing.columns)
            if rewrite_files
            else existing.limit(0)
        )
        retained_files = [file for file in _files(state) if file not in rewrite_files]
        self._commit(
            state,
            retained_files,
            _union_allow_missing_columns(unchanged, new_rows),
            batch,
            file_count,
        )

    def _commit(
        self,
        state: State,
        retained_files: list[_DataFile],
        rows: DataFrame,
        batch: str | None,
        file_count: int | None = None,
    ) -> None:
        folder = f"merge-{uuid.uuid4().hex}"
        # Salt with a row hash so that a skewed key can span several range partitions.
        range_cols = [*self.keys, xxhash64(*_get_deterministic_columns(rows))]
        partitioned = rows.repartitionByRange(
            *([file_count] if file_count else []), *range_cols
        )
        partitioned.sortWithinPartitions(*self.keys).write.parquet(
            f"{self.root}/{folder}"
        )

        leading_key = col(self.keys[0])
        written = self.spark.read.schema(rows.schema).parquet(f"{self.root}/{folder}")
        file_stats = written.groupBy("_metadata.file_name").agg(
            count("*"),
            count_if(leading_key.isNull()),
            F.min(leading_key).cast("string"),
            F.max(leading_key).cast("string"),
        )
        files = retained_files + [
            _DataFile(folder, *row) for row in file_stats.collect()
        ]
        self._log.commit(
            state, files=files, schema=rows.schema.jsonValue(), batch=batch
        )

    def _rows(self, state: State, files: Sequence[_DataFile]) -> DataFrame:
        paths = [f"{self.root}/{file.folder}/{file.name}" for file in files]
        return self.spark.read.schema(StructType.fromJson(state["schema"])).parquet(
            *paths
        )


def _files(state: State) -> list[_DataFile]:
    return [_DataFile(*entry) for entry in state.get("files", [])]


def _find_changed_rows(existing: DataFrame, updated: DataFrame) -> DataFrame:
    """Return the distinct rows whose count differs between `existing` and `updated`.

    `_copies` is the count in `updated`. `_file` identifies a file that holds the row, if any.
    """
    combined = _union_allow_missing_columns(existing, updated).repartition(
        *_get_deterministic_columns(updated)
    )
    counts = combined.groupBy(*combined.drop("_file").columns).agg(
        F.max("_file").alias("_file"),
        count("_file").alias("_stored"),
        count_if(col("_file").isNull()).alias("_copies"),
    )
    return counts.where(col("_stored") != col("_copies")).drop("_stored")


def _get_deterministic_columns(rows: DataFrame) -> list[str]:
    """Return the non-binary columns, since serialised sketches may differ between task retries."""
    return [name for name, dtype in rows.dtypes if dtype != "binary"]


def _union_allow_missing_columns(existing: DataFrame, changes: DataFrame) -> DataFrame:
    """Union by column name, filling columns missing from either side with nulls."""
    return existing.unionByName(changes, allowMissingColumns=True)
