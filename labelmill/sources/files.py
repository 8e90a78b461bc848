"""File utilities for any Hadoop-compatible file system that Spark can access."""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.errors import OverlappingPathsError

# Spark skips names that start with an underscore, so table scans ignore both directories.
STAGING_FOLDER = "_staging"
REPLACED_FOLDER = "_replaced"

STAMP_FORMAT = "%Y%m%d_%H%M%S"


def _hadoop_path(spark: SparkSession, path: str):
    return getattr(spark._jvm, "org.apache.hadoop.fs.Path")(str(path))


def _get_filesystem_and_path(spark: SparkSession, path: str):
    hadoop_path = _hadoop_path(spark, path)
    return (
        hadoop_path.getFileSystem(spark._jsparkSession.sessionState().newHadoopConf()),
        hadoop_path,
    )


def validate_path_component(name: str) -> str:
    """Return ``name`` if it is a safe path component, otherwise raise ``ValueError``."""
    if not re.fullmatch(r"[0-9A-Za-z][0-9A-Za-z_.-]*", name):
        raise ValueError(
            f"{name!r} may hold only letters, digits and inner '_', '.' or '-'"
        )
    return name


def literal_path(uri: str) -> str:
    """Decode a URI from a file listing into a path, escaping glob metacharacters."""
    return re.sub(r"[\\*?\[\]{}]", r"\\\g<0>", unquote(uri))


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified path, including its scheme."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    """Return whether a file or directory exists at ``path``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.exists(hadoop_path)


def modified_millis(spark: SparkSession, uri: str) -> int:
    """Return the modification time of the file at ``uri``, in epoch milliseconds."""
    fs, hadoop_path = _get_filesystem_and_path(spark, unquote(uri))
    return fs.getFileStatus(hadoop_path).getModificationTime()


def glob_paths(spark: SparkSession, pattern: str) -> list[str]:
    """Return the fully qualified paths that match a path or glob pattern."""
    fs, hadoop_path = _get_filesystem_and_path(spark, pattern)
    return [status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()]


def input_files(df: DataFrame) -> DataFrame:
    """Return the ``file_path`` of each input file of ``df``, including empty files.

    The listing stays in the JVM, where it is already in memory.
    """
    spark = df.sparkSession
    paths = spark._jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    paths_jdf = spark._jsparkSession.createDataset(
        paths, spark._jvm.Encoders.STRING()
    ).toDF()
    normalized_path = F.regexp_replace("value", ":///", ":/")
    return DataFrame(paths_jdf, spark).select(normalized_path.alias("file_path"))


def list_names(spark: SparkSession, folder: str) -> list[str]:
    """Return the sorted entry names in a directory, or an empty list if it doesn't exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, folder)
    if not fs.exists(hadoop_path):
        return []
    return sorted(status.getPath().getName() for status in fs.listStatus(hadoop_path))


def require_disjoint_paths(
    spark: SparkSession, input_path: str, output_path: str
) -> None:
    """Raise if the output would overwrite the input or be read as part of it."""
    target = qualify_path(spark, output_path).rstrip("/") + "/"
    for match in glob_paths(spark, input_path):
        source = match.rstrip("/") + "/"
        if source.startswith(target) or target.startswith(source):
            raise OverlappingPathsError(
                f"Output {output_path} overlaps input {input_path}"
            )


def create_if_absent(spark: SparkSession, path: str) -> bool:
    """Create an empty file. Return False if it already exists."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    return fs.createNewFile(hadoop_path)


@contextmanager
def temporary_folder(spark: SparkSession, parent: str) -> Iterator[str]:
    """Yield a unique temporary path that is deleted when the application exits."""
    path = f"{parent}/{uuid.uuid4().hex}"
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    try:
        yield path
    finally:
        fs.deleteOnExit(hadoop_path)


def move(spark: SparkSession, source: str, target: str) -> None:
    """Rename a file or directory. The target must not already exist."""
    fs, destination = _get_filesystem_and_path(spark, target)
    if fs.exists(destination):
        raise FileExistsError(f"{target} already exists")
    fs.mkdirs(destination.getParent())
    if not fs.rename(_hadoop_path(spark, source), destination):
        raise OSError(f"Could not move {source} to {target}")
    # If a concurrent writer created the target directory first, Hadoop moved the source inside it.
    if fs.exists(_hadoop_path(spark, f"{target}/{posixpath.basename(source)}")):
        raise FileExistsError(f"{target} was written by another job at the same time")


def set_aside(spark: SparkSession, path: str) -> str | None:
    """Move ``path`` into a hidden sibling directory. Return the backup path, or None if absent."""
    if not exists(spark, path):
        return None
    parent, name = posixpath.split(qualify_path(spark, path))
    timestamp = datetime.now(timezone.utc).strftime(STAMP_FORMAT)
    backup_path = (
        f"{parent}/{REPLACED_FOLDER}/{timestamp}-{uuid.uuid4().hex[:8]}/{name}"
    )
    move(spark, path, backup_path)
    return backup_path


@contextmanager
def swapped_in(spark: SparkSession, source: str, target: str) -> Iterator[None]:
    """Back up ``target`` and move ``source`` there. Roll back both if the ``with`` block fails."""
    backup_path = set_aside(spark, target)
    try:
        move(spark, source, target)
        try:
            yield
        except BaseException:
            move(spark, target, source)
            raise
    except BaseException:
        if backup_path and not exists(spark, target):
            move(spark, backup_path, target)
        raise


def swap_in(spark: SparkSession, source: str, target: str) -> None:
    """Move ``source`` to ``target``, backing up any existing target and restoring it on failure."""
    with swapped_in(spark, source, target):
        pass


def remove_own(spark: SparkSession, path: str) -> None:
    """Recursively delete a directory. Use only on directories the caller wrote during this run."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    fs.delete(hadoop_path, True)


def sibling_staging_path(spark: SparkSession, path: str) -> str:
    """Return a unique hidden staging path next to ``path``, so the final rename is cheap."""
    return staging_path(posixpath.dirname(qualify_path(spark, path)))


def staging_path(folder: str) -> str:
    """Return a unique hidden staging path under ``folder``, so the final rename is cheap."""
    return f"{folder}/{STAGING_FOLDER}/{uuid.uuid4().hex}"


@contextmanager
def staged(spark: SparkSession, path: str, *, replace: bool = False) -> Iterator[str]:
    """Yield a hidden staging path and move it to ``path`` if the ``with`` block succeeds.

    Spark's overwrite mode clears the target before writing, so a failed write would lose the last
    successful output. Staging keeps that output in place until its replacement is complete.
    """
    if not replace and exists(spark, path):
        raise FileExistsError(f"{path} already exists")
    staging = sibling_staging_path(spark, path)
    yield staging
    (swap_in if replace else move)(spark, staging, path)


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a small file. The path must not already exist."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_json(
    spark: SparkSession, path: str, content: dict, *, replace: bool = False
) -> None:
    """Write a small JSON document through a staging path to prevent partial writes."""
    with staged(spark, path, replace=replace) as staging:
        write_bytes(spark, staging, json.dumps(content).encode())


def read_json(spark: SparkSession, path: str) -> dict:
    """Read a JSON document written by ``write_json``."""
    fs, hadoop_path = _get_filesystem_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return json.loads(stream.readAllBytes())
    finally:
        stream.close()
