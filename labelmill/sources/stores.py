"""Mutable Parquet tables, stored as numbered directories.

Each directory is committed with a single rename and is immutable afterwards. Readers therefore
always see a complete table, and a restarted writer can detect what it has already committed.
Each table expects a single writer; a concurrent writer fails instead of overwriting the first.

Superseded versions are retained for in-flight readers. The session setting
``spark.labelmill.supersededVersions`` controls how many (default: 1). Older versions are deleted
if the same table instance wrote them, which bounds the storage of long-running streams. Those
written by an earlier run are moved aside rather than deleted.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from labelmill.functions.literals import literal_dataframe
from labelmill.sources import files
from labelmill.sources.parquet import write_parquet

RETENTION_SETTING = "spark.labelmill.supersededVersions"


def numbered_path(directory: str, prefix: str, number: int) -> str:
    """Return the path of a numbered entry in a directory."""
    return f"{directory}/{prefix}={number}"


def list_entry_numbers(spark: SparkSession, directory: str, prefix: str) -> list[int]:
    """List the numbers of a directory's entries with the given prefix, in ascending order."""
    entries = (name.partition("=") for name in files.list_names(spark, directory))
    return sorted(
        int(number) for entry_prefix, _, number in entries if entry_prefix == prefix
    )


class _NumberedFolders:
    def __init__(self, spark: SparkSession, path: str, schema: str):
        self.spark = spark
        self.path = path
        self._no_rows = literal_dataframe(spark, [], schema).limit(0)
        self._written: set[str] = set()

    def _numbers(self, prefix: str) -> list[int]:
        return list_entry_numbers(self.spark, self.path, prefix)

    def _read(self, prefix: str, numbers: Sequence[int]) -> DataFrame:
        if not numbers:
            return self._no_rows
        paths = [numbered_path(self.path, prefix, number) for number in numbers]
        return self.spark.read.schema(self._no_rows.schema).parquet(*paths)

    def _write(
        self, df: DataFrame, prefix: str, number: int, replace: bool = False
    ) -> DataFrame:
        path = numbered_path(self.path, prefix, number)
        written_df = write_parquet(
            df.select(self._no_rows.columns), path, replace=replace
        )
        self._written.add(path)
        return written_df

    def _retire_superseded(self, *prefixes: str) -> None:
        """Delete or move aside entries older than the oldest retained version."""
        retention_count = max(0, int(self.spark.conf.get(RETENTION_SETTING, "1")))
        oldest_retained = self._numbers("version")[-1 - retention_count :][0]
        for prefix in prefixes:
            expired = [
                number for number in self._numbers(prefix) if number < oldest_retained
            ]
            for path in (
                numbered_path(self.path, prefix, number) for number in expired
            ):
                (files.remove_own if path in self._written else files.set_aside)(
                    self.spark, path
                )
                self._written.discard(path)


class VersionedTable(_NumberedFolders):
    """A table stored as full snapshots under a fixed path. Readers get the latest version."""

    def versions(self) -> list[int]:
        """List the published version numbers in ascending order."""
        return self._numbers("version")

    def read(self, up_to: int | None = None) -> DataFrame:
        """Read the latest version, capped at ``up_to`` if given. Return no rows if none exists."""
        versions = [
            version for version in self.versions() if up_to is None or version <= up_to
        ]
        return self._read("version", versions[-1:])

    def publish(self, df: DataFrame, version: int | None = None) -> DataFrame:
        """Publish ``df`` as a new version and return the table as of that version.

        The write is skipped if ``version`` or a later one has already been published.
        """
        latest_version = max(self.versions(), default=-1)
        version = latest_version + 1 if version is None else version
        if version > latest_version:
            self._write(df, "version", version)
            self._retire_superseded("version")
        return self.read(version)

    def upsert(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Upsert ``df`` on ``keys`` and publish the result as a new version."""
        unchanged_df = self.read().join(df.select(*keys), list(keys), "left_anti")
        return self.publish(unchanged_df.unionByName(df.select(unchanged_df.columns)))


class BatchTable(_NumberedFolders):
    """An append-only table. Reading it with ``spark.read.parquet`` adds a ``batch`` column."""

    def batches(self) -> list[int]:
        """List the committed batch IDs in ascending order."""
        return self._numbers("batch")

    def next_batch(self) -> int:
        """Return the ID that follows the last committed batch."""
        return max(self.batches(), default=-1) + 1

    def has_batch(self, batch_id: int) -> bool:
        """Return True if the batch has been committed."""
        return files.exists(self.spark, numbered_path(self.path, "batch", batch_id))

    def read(self, batch_ids: Sequence[int] | None = None) -> DataFrame:
        """Read the given batches, or all batches by default."""
        return self._read("batch", self.batches() if batch_ids is None else batch_ids)

    def append(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as a batch unless it already exists, and return the stored batch."""
        if self.has_batch(batch_id):
            return self.read([batch_id])
        return self._write(df, "batch", batch_id)

    def rewrite(self, df: DataFrame, batch_id: int) -> DataFrame:
        """Write ``df`` as a batch, overwriting any previous attempt."""
        return self._write(df, "batch", batch_id, replace=True)


class MergedTable(_NumberedFolders):
    """A merge-on-read table with one row per key, updated by numbered batches of changes.

    ``combine`` reduces rows to one per key. It must be associative, like a sum or a maximum, so
    that the result doesn't depend on how the changes were batched.

    Every ``fold_every``-th merge compacts the table. Other merges write only a delta, which is
    combined with the base version at read time. This suits streams of small batches.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: str,
        combine: Callable[[DataFrame], DataFrame],
        fold_every: int = 1,
    ):
        super().__init__(spark, path, schema)
        self.combine = combine
        self.fold_every = fold_every

    def _live_numbers(self) -> tuple[list[int], list[int]]:
        base_ids = self._numbers("version")[-1:]
        last_compacted = max(base_ids, default=-1)
        return base_ids, [
            number for number in self._numbers("changes") if number > last_compacted
        ]

    def last_merged(self) -> int:
        """Return the ID of the last merged batch, or -1 if there is none."""
        return max(self._numbers("version") + self._numbers("changes"), default=-1)

    def read(self) -> DataFrame:
        """Return the current row for each key."""
        base_ids, delta_ids = self._live_numbers()
        df = self._read("version", base_ids)
        return (
            self.combine(df.unionByName(self._read("changes", delta_ids)))
            if delta_ids
            else df
        )

    def merge(
        self,
        changes_df: DataFrame,
        batch_id: int | None = None,
        *,
        fold: bool = True,
        prune: Callable[[DataFrame], DataFrame] = lambda df: df,
    ) -> None:
        """Merge a batch of changes, skipping batch IDs that have already been merged.

        With ``fold=False``, any compaction that is due is deferred to a later merge. Compaction
        retains only the existing rows that ``prune`` returns.
        """
        last_batch_id = self.last_merged()
        batch_id = last_batch_id + 1 if batch_id is None else batch_id
        if batch_id <= last_batch_id:
            return
        base_ids, delta_ids = self._live_numbers()
        changes_df = changes_df.select(self._no_rows.columns)
        if not fold or len(delta_ids) + 1 < self.fold_every:
            self._write(self.combine(changes_df), "changes", batch_id)
        else:
            stored_df = self._read("version", base_ids).unionByName(
                self._read("changes", delta_ids)
            )
            self._write(
                self.combine(changes_df.unionByName(prune(stored_df))),
                "version",
                batch_id,
            )
            self._retire_superseded("version", "changes")
