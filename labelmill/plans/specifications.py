"""Load the DuckDB queries that specify the expected output of jobs."""

from __future__ import annotations

import inspect
from collections.abc import Callable
from pathlib import Path

_DEFINITIONS = Path(__file__).with_name("shared_definitions.sql")


def specification_path(job: Callable) -> Path:
    """Return the path of ``<job name>.sql`` next to the job's module. The file may not exist."""
    return Path(inspect.getfile(job)).with_name(f"{job.__name__}.sql")


def with_definitions(query: str) -> str:
    """Prepend the shared definitions to a query that runs on views named after the tables."""
    return f"{_DEFINITIONS.read_text(encoding='utf-8')}SELECT * FROM (\n{query})"


def load_specification(job: Callable) -> str:
    """Load a job's SQL specification, including the shared definitions."""
    return with_definitions(specification_path(job).read_text(encoding="utf-8"))
