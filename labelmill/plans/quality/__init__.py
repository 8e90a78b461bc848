"""Detect data quality issues that the validation rules don't catch."""

from labelmill.plans.quality.drift import drop_rate_alerts, label_mix_drift
from labelmill.plans.quality.estimates import (
    approx_confidence_quantiles,
    approx_distinct_keys,
    approx_frequent_values,
)
from labelmill.plans.quality.rejections import (
    RejectionModel,
    predict_rejected_deliveries,
)
from labelmill.plans.quality.unusual import detect_unusual_deliveries
from labelmill.plans.quality.values import (
    check_known_labels,
    check_repeated_labels,
    check_value_formats,
    profile_columns,
)

__all__ = [
    "RejectionModel",
    "approx_confidence_quantiles",
    "approx_distinct_keys",
    "approx_frequent_values",
    "check_known_labels",
    "check_repeated_labels",
    "check_value_formats",
    "detect_unusual_deliveries",
    "drop_rate_alerts",
    "label_mix_drift",
    "predict_rejected_deliveries",
    "profile_columns",
]
