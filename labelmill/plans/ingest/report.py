"""The account that an ingest run gives of itself."""

from __future__ import annotations

import functools
import json
import logging
import math
import re
from collections.abc import Callable
from dataclasses import asdict, dataclass, field
from datetime import datetime, timezone
from typing import ParamSpec

log = logging.getLogger(__name__)

_Arguments = ParamSpec("_Arguments")


def _now() -> str:
    return datetime.now(timezone.utc).isoformat(timespec="microseconds")


@dataclass(frozen=True)
class RunReport:
    """The outcome of one run. It is true in a condition exactly if the run succeeded.

    ``statistics`` has ``initial_count`` (rows read), ``transformed_count`` (kept),
    ``filtered_count`` (dropped) and whatever the job counted in its stored output.
    """

    success: bool
    timestamp: str = field(default_factory=_now)
    statistics: dict[str, int] | None = None
    sample_rows: list[dict] | None = None
    output_path: str | None = None
    rule_results: list[dict] | None = None
    error: str | None = None

    def __bool__(self) -> bool:
        return self.success

    def as_dict(self) -> dict:
        """The members that apply to this run."""
        return {
            name: value for name, value in asdict(self).items() if value is not None
        }

    def to_json(self, indent: int | None = None) -> str:
        """``as_dict`` as strict JSON. Values that JSON lacks, such as infinity, become text."""
        return json.dumps(
            _stringify_non_finite(self.as_dict()), indent=indent, default=str
        )


def _stringify_non_finite(value):
    if isinstance(value, dict):
        return {name: _stringify_non_finite(member) for name, member in value.items()}
    if isinstance(value, list):
        return [_stringify_non_finite(element) for element in value]
    return (
        str(value) if isinstance(value, float) and not math.isfinite(value) else value
    )


def _describe(error: Exception) -> str:
    """An error's message and causes. The JVM's stack frames are left to the log."""
    return re.sub(r"\n\t[^\n]*", "", str(error)).strip() or type(error).__name__


def reports_failure(
    job: Callable[_Arguments, RunReport],
) -> Callable[_Arguments, RunReport]:
    """Make a job log any error and answer with a failure report instead of raising."""

    @functools.wraps(job)
    def run(*args: _Arguments.args, **kwargs: _Arguments.kwargs) -> RunReport:
        try:
            return job(*args, **kwargs)
        except Exception as error:
            is_bad_input = isinstance(error, (FileNotFoundError, ValueError))
            log.error("%s failed: %s", job.__name__, error, exc_info=not is_bad_input)
            return RunReport(success=False, error=_describe(error))

    return run
