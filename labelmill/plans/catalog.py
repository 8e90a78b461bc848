"""Registry of all table jobs, keyed by name."""

from __future__ import annotations

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from labelmill.plans import cleaning, loading, quality, raw_files, runs, validation


def _is_table_job(member: object) -> bool:
    if not inspect.isfunction(member):
        return False
    return list(inspect.signature(member).parameters)[:2] == ["spark", "data_dir"]


TABLE_JOBS: dict[str, Callable[..., DataFrame]] = {
    name: job
    for package in (cleaning, raw_files, loading, validation, runs, quality)
    for name, job in inspect.getmembers(package, _is_table_job)
}
