"""Scratch storage that is shared by all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar
from functools import cache
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from labelmill.sources import files

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"

_scoped_scratch_paths: ContextVar[list[str]] = ContextVar("written_in_block")


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share"
        )
    return _local_folder()


@cache
def _local_folder() -> str:
    """Return the fallback temporary directory for local mode without a checkpoint directory."""
    return Path(tempfile.mkdtemp(prefix="labelmill-")).as_uri()


def scratch_folder(spark: SparkSession) -> str:
    """Return a unique path under the session's shared checkpoint directory."""
    return f"{_shared_folder(spark)}/labelmill/{uuid.uuid4().hex}"


def output_folder(spark: SparkSession, output_dir: str | None) -> str:
    """Return a job's output directory: ``output_dir`` if given, otherwise a new scratch path."""
    return str(output_dir).rstrip("/") if output_dir else scratch_folder(spark)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to shared storage once and read it back, truncating its lineage.

    Unlike a checkpoint, Parquet has accurate size statistics for join planning and supports
    pruning. The data is deleted when the application or enclosing ``temporary_tables`` block exits.
    """
    spark = df.sparkSession
    with files.temporary_folder(
        spark, f"{_shared_folder(spark)}/labelmill-temporary"
    ) as path:
        _scoped_scratch_paths.get([]).append(path)
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """Delete tables written by ``materialize`` in this context on exit, even after an error.

    A long job then needs scratch space only for its largest step, not for all steps combined.
    Any result needed afterwards must be written to permanent storage before the context exits.
    """
    scratch_paths: list[str] = []
    token = _scoped_scratch_paths.set(scratch_paths)
    try:
        yield
    finally:
        _scoped_scratch_paths.reset(token)
        for path in scratch_paths:
            files.remove_own(spark, path)
