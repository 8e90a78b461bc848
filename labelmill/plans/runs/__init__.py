"""Manage the outputs of previous runs, using ``run_log`` and ``stored_rows``."""

from labelmill.plans.runs.comparison import (
    diff_consecutive_runs,
    find_identical_runs,
    fold_snapshots_to_history,
)
from labelmill.plans.runs.history import list_run_history, trace_retry_chains
from labelmill.plans.runs.housekeeping import compact_run_outputs, expire_old_runs
from labelmill.plans.runs.publishing import (
    publish_latest_outputs,
    published_outputs,
    roll_back_to_valid_run,
)
from labelmill.plans.runs.reports import daily_run_summary, parse_run_reports

__all__ = [
    "compact_run_outputs",
    "daily_run_summary",
    "diff_consecutive_runs",
    "expire_old_runs",
    "find_identical_runs",
    "fold_snapshots_to_history",
    "list_run_history",
    "parse_run_reports",
    "publish_latest_outputs",
    "published_outputs",
    "roll_back_to_valid_run",
    "trace_retry_chains",
]
