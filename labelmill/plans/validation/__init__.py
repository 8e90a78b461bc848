"""Manage rule suites, validate stored outputs, and infer new rules from historical data."""

from labelmill.plans.validation.datasets import (
    ValidationReport,
    Verdict,
    validate_dataset,
    validate_typed_table,
)
from labelmill.plans.validation.learning import (
    learn_row_count_bounds,
    suggest_rule_suites,
)
from labelmill.plans.validation.stored_runs import (
    audit_stored_runs,
    check_stored_schemas,
    reconcile_stored_counts,
    validate_runs_by_suite,
    validation_history_report,
)
from labelmill.plans.validation.suites import SuiteStore, setup_rule_suites

__all__ = [
    "SuiteStore",
    "ValidationReport",
    "Verdict",
    "audit_stored_runs",
    "check_stored_schemas",
    "learn_row_count_bounds",
    "reconcile_stored_counts",
    "setup_rule_suites",
    "suggest_rule_suites",
    "validate_dataset",
    "validate_runs_by_suite",
    "validate_typed_table",
    "validation_history_report",
]
