"""Distribute this library to executors and resolve file URIs for use in Python tasks."""

from __future__ import annotations

import io
import re
import zipfile
from pathlib import Path
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import SparkSession

import labelmill
from labelmill.sources import files
from labelmill.sources.scratch import scratch_folder

_sessions_with_library: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Make this library importable on executors that don't have it installed, once per session."""
    sc = spark.sparkContext
    if sc.applicationId in _sessions_with_library:
        return
    package = Path(labelmill.__file__).parent
    # If the package isn't a directory, it came from an archive that Spark has already distributed.
    if package.is_dir():
        buffer = io.BytesIO()
        with zipfile.ZipFile(buffer, "w") as archive:
            for module in package.rglob("*.py"):
                archive.writestr(
                    str(module.relative_to(package.parent)), module.read_bytes()
                )
        path = f"{scratch_folder(spark)}.zip"
        files.write_bytes(spark, path, buffer.getvalue())
        sc.addPyFile(path)
    _sessions_with_library.add(sc.applicationId)


def arrow_uri(spark: SparkSession, path: str) -> str:
    """Convert a Spark path to a URI for ``pyarrow.fs.FileSystem.from_uri``."""
    return quote(
        re.sub(r"\As3[an]:", "s3:", files.qualify_path(spark, path)), safe=":/@"
    )


def is_reachable(uri: str) -> bool:
    """Return True if PyArrow can access an ``arrow_uri``. Some file systems are Spark-only."""
    try:
        file_system, path = fs.FileSystem.from_uri(uri)
        file_system.get_file_info(path)
    except (OSError, pa.ArrowException):
        return False
    return True
