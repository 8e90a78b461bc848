"""Load deliveries into tables: quality gates, incremental loads, backfills and upserts."""

from labelmill.plans.loading.backfill import DailyTable, backfill_daily_partitions
from labelmill.plans.loading.gate import gate_deliveries
from labelmill.plans.loading.incremental import IncrementalLoad, load_new_deliveries
from labelmill.plans.loading.upsert import CurrentLabels, upsert_current_labels

__all__ = [
    "CurrentLabels",
    "DailyTable",
    "IncrementalLoad",
    "backfill_daily_partitions",
    "gate_deliveries",
    "load_new_deliveries",
    "upsert_current_labels",
]
