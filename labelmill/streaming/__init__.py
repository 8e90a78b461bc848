"""Structured Streaming jobs that incrementally update tables as data arrives.

Each job owns a directory containing its checkpoint and tables. ``start`` takes the input streams
and ``read`` returns the stored result. A job can be stopped or killed at any point and restarted
without losing or duplicating rows, and its result doesn't depend on input order or batching.
"""

from labelmill.streaming.cleaning import CleanLabels, DropRepeats, RouteRecords
from labelmill.streaming.landing import stream_csv, stream_table
from labelmill.streaming.late_rows import LateRows
from labelmill.streaming.monitoring import (
    HourlyStatistics,
    LatestPointers,
    NullKeyAlerts,
)

__all__ = [
    "CleanLabels",
    "DropRepeats",
    "HourlyStatistics",
    "LateRows",
    "LatestPointers",
    "NullKeyAlerts",
    "RouteRecords",
    "stream_csv",
    "stream_table",
]
