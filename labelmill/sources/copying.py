"""Distributed byte-for-byte copy of a completed output."""

from __future__ import annotations

import posixpath
from collections.abc import Callable, Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

from labelmill.sources import files
from labelmill.sources.csv_lines import list_files
from labelmill.sources.task_access import arrow_uri
from labelmill.sources.task_access import is_reachable as _is_reachable


@contextmanager
def staged_copy(
    spark: SparkSession, source: str, target: str, rewrite: Callable[[str], object]
) -> Iterator[str]:
    """Yield a staging copy of the data files in ``source``, which replaces ``target`` on exit.

    If either file system is only accessible through Spark, fall back to calling ``rewrite`` with
    the staging path. It must write the same rows to that path.
    """
    with files.staged(spark, target, replace=True) as staging_dir:
        source_uri = arrow_uri(spark, source)
        staging_uri = arrow_uri(spark, staging_dir)

        def copy_partition_files(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for file_name in map(
                    posixpath.basename, batch["file_path"].to_pylist()
                ):
                    fs.copy_files(
                        f"{source_uri}/{file_name}", f"{staging_uri}/{file_name}"
                    )
                yield batch

        if _is_reachable(source_uri) and _is_reachable(staging_uri):
            files.create_if_absent(spark, f"{staging_dir}/_SUCCESS")
            paths_df = list_files(spark, source).select("file_path")
            paths_df.mapInArrow(copy_partition_files, paths_df.schema).write.format(
                "noop"
            ).mode("append").save()
        else:
            rewrite(staging_dir)
        yield staging_dir
