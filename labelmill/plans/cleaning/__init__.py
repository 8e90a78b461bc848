"""Clean and export label rows that have already been parsed into fields."""

from labelmill.plans.cleaning.codes import resolve_retired_labels
from labelmill.plans.cleaning.exports import csv_round_trip_text, export_ordered_csv
from labelmill.plans.cleaning.policies import (
    drop_blank_key,
    drop_null_key,
    filter_statistics,
    key_policy_statistics,
    normalize_missing_tokens,
    quarantine_missing_keys,
    sampled_drop_rate,
    select_null_key,
)
from labelmill.plans.cleaning.transforms import clean_with_transforms

__all__ = [
    "clean_with_transforms",
    "csv_round_trip_text",
    "drop_blank_key",
    "drop_null_key",
    "export_ordered_csv",
    "filter_statistics",
    "key_policy_statistics",
    "normalize_missing_tokens",
    "quarantine_missing_keys",
    "resolve_retired_labels",
    "sampled_drop_rate",
    "select_null_key",
]
