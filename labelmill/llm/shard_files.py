"""Read and write directories of key-ordered shard files, with a manifest of committed files.

A task writes each file under a temporary name and renames it on completion. File names and contents
depend only on the input rows, so task retries are idempotent. The manifest lists the files reported
by successful tasks, and the directory becomes visible only after the manifest is written.
"""

from __future__ import annotations

import math
import uuid
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.llm.tasks import Batches, Columns, map_partitions
from labelmill.operators.ordering import range_index, range_starts
from labelmill.sources import files
from labelmill.sources.parquet import read_parquet
from labelmill.sources.scratch import materialize
from labelmill.sources.task_access import arrow_uri

MANIFEST = "manifest"

_SINGLE_RANGE_BYTES = 2**18


@dataclass(frozen=True)
class SharedFolder:
    """A directory on shared storage, accessible from Python workers."""

    uri: str

    @contextmanager
    def create(self, name: str) -> Iterator[pa.NativeFile]:
        """Yield an output stream to a temporary file that is renamed to ``name`` on success."""
        file_system, folder = FileSystem.from_uri(self.uri)
        file_system.create_dir(folder)
        temp_path = f"{folder}/.{name}.{uuid.uuid4().hex}.open"
        with file_system.open_output_stream(temp_path, None, 2**20) as stream:
            yield stream
        file_system.move(temp_path, f"{folder}/{name}")

    def open(self, name: str) -> pa.NativeFile:
        """Open a file in the directory for reading."""
        file_system, folder = FileSystem.from_uri(self.uri)
        return file_system.open_input_file(f"{folder}/{name}")


def range_count(total_bytes: int) -> int:
    """Return the number of range partitions for a corpus size, independent of cluster settings.

    Partition count and size grow at the same rate: 64 partitions of 16 MB for 1 GB, and about
    20,000 of 5 GB for 100 TB. This keeps all cores busy on a small corpus and limits the work lost
    to an executor failure on a large one.
    """
    return max(math.ceil(math.sqrt(total_bytes / _SINGLE_RANGE_BYTES)), 1)


def sort_into_ranges(
    df: DataFrame, sizes: DataFrame, key: str, num_ranges: int | None
) -> DataFrame:
    """Range-partition and sort ``df`` by ascending ``key``, adding the partition ID ``range_no``.

    ``sizes`` contains each row's key and ``size`` in bytes. Ties on the key are broken by the
    remaining columns. If ``num_ranges`` is None, it is computed by ``range_count``.
    """
    sizes = materialize(sizes.select(key, "size"))
    num_ranges = num_ranges or range_count(sizes.agg(F.sum("size")).first()[0] or 0)
    lower_bounds = range_starts(sizes, key, "size", num_ranges)
    return (
        df.withColumn("range_no", range_index(F.col(key), lower_bounds))
        .repartitionById(max(len(lower_bounds), 1), "range_no")
        .sortWithinPartitions(key, *(name for name in df.columns if name != key))
    )


def write_shards(
    df: DataFrame,
    path: str,
    write_partition: Callable[[SharedFolder, Batches], Iterable[Columns]],
    manifest_schema: str,
    finalize_manifest: Callable[[DataFrame], DataFrame] = lambda manifest: manifest,
) -> None:
    """Write a range-partitioned DataFrame as shard files, then commit the directory.

    ``write_partition`` writes one partition's files and yields their manifest entries.
    ``finalize_manifest`` can enrich the manifest before it is saved. ``path`` must not exist yet.
    """
    spark = df.sparkSession
    with files.staged(spark, path) as staging_dir:
        write_to_staging = partial(
            write_partition, SharedFolder(arrow_uri(spark, staging_dir))
        )
        manifest = finalize_manifest(
            map_partitions(df, write_to_staging, manifest_schema)
        )
        manifest.write.parquet(f"{staging_dir}/{MANIFEST}")


def read_manifest(spark: SparkSession, path: str) -> DataFrame:
    """Read the manifest, which has one row per committed file."""
    return read_parquet(spark, f"{path}/{MANIFEST}")


def read_shards(
    manifest: DataFrame,
    path: str,
    read_shard: Callable[[dict, pa.NativeFile], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Partition manifest entries evenly and call ``read_shard`` on each entry and its open file."""
    folder = SharedFolder(arrow_uri(manifest.sparkSession, path))

    def read_partition(batches: Batches) -> Iterator[Columns]:
        for batch in batches:
            for entry in batch.to_pylist():
                with folder.open(entry["file"]) as stream:
                    yield from read_shard(entry, stream)

    partition_id = F.col("range_no") + F.col("file_no")
    partitioned = manifest.repartitionById(
        max(manifest.select(partition_id).distinct().count(), 1), partition_id
    )
    return map_partitions(partitioned, read_partition, schema)
