"""Write text output to a large number of partition directories, each with a few small files."""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Iterable, Iterator, Sequence
from functools import partial
from itertools import groupby, pairwise
from operator import itemgetter

import pyarrow as pa
import pyarrow.compute as pc
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame

from labelmill.sources import files
from labelmill.sources.task_access import arrow_uri, is_reachable, ship_library

_NULL_IN_FOLDER_NAME = "__HIVE_DEFAULT_PARTITION__"


def write_lines(
    df: DataFrame, path: str, partition_cols: Sequence[str], line_end: str
) -> None:
    """Write to a new staging path, like ``df.write.partitionBy(*partition_cols).text(path)``.

    ``df`` must contain ``partition_cols``, whose values must not need path escaping, followed by a
    non-null text column. Rows must be sorted by ``partition_cols`` within each task.

    Spark's writer spends tens of milliseconds per file and then commits directories sequentially.
    Here each task commits its own files. Falls back to Spark if PyArrow can't access the path.
    """
    spark = df.sparkSession
    target = arrow_uri(spark, path)
    if not is_reachable(target):
        df.write.partitionBy(*partition_cols).option("maxRecordsPerFile", 0).text(
            path, lineSep=line_end
        )
        return
    ship_library(spark)
    with files.temporary_folder(spark, posixpath.dirname(path)) as temp_dir:
        files.create_if_absent(spark, f"{temp_dir}/_created")
        write_partition = partial(
            _write_files, target, arrow_uri(spark, temp_dir), line_end
        )
        df.mapInArrow(write_partition, "files bigint").write.format("noop").mode(
            "append"
        ).save()
    files.create_if_absent(spark, f"{path}/_SUCCESS")


def _write_files(
    target: str, unfinished: str, line_end: str, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write one file per partition directory and yield the file count.

    Each file is staged in ``unfinished`` and renamed after the task's partition ID once complete,
    so a retry overwrites it instead of creating a duplicate.
    """
    file_system, root = FileSystem.from_uri(target)
    temp_path = f"{FileSystem.from_uri(unfinished)[1]}/{uuid.uuid4().hex}"
    file_name = f"part-{TaskContext.get().partitionId():05}.txt"
    file_count = 0
    for partition_dir, chunks in groupby(
        _iter_partition_chunks(batches, line_end), itemgetter(0)
    ):
        with file_system.open_output_stream(temp_path) as stream:
            for _, chunk in chunks:
                stream.write(chunk)
        file_system.create_dir(f"{root}/{partition_dir}")
        file_system.move(temp_path, f"{root}/{partition_dir}/{file_name}")
        file_count += 1
    yield pa.record_batch({"files": [file_count]})


def _iter_partition_chunks(
    batches: Iterable[pa.RecordBatch], line_end: str
) -> Iterator[tuple[str, bytes]]:
    """Split batches where the partition key changes and yield (directory, encoded lines) pairs."""
    for batch in batches:
        *keys, lines = batch.columns
        boundaries = pa.concat_arrays([pc.run_end_encode(key).run_ends for key in keys])
        for start, end in pairwise(sorted({0, *boundaries.to_pylist()})):
            values = (
                key[start] if key[start].is_valid else _NULL_IN_FOLDER_NAME
                for key in keys
            )
            partition_dir = "/".join(
                f"{name}={value}" for name, value in zip(batch.schema.names, values)
            )
            joined_lines = pc.binary_join(
                pa.ListArray.from_arrays([start, end], lines), line_end
            )
            yield partition_dir, joined_lines[
                0
            ].as_buffer().to_pybytes() + line_end.encode()
