"""Date and time helpers for timezone-naive timestamps (``timestamp_ntz``).

``date_format`` and ``date_trunc`` convert to the session time zone first, which shifts timestamps
that fall in a daylight-saving gap. These functions are independent of the session time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def timestamp_to_date(time: Column) -> Column:
    """Cast a timestamp to a date."""
    return time.cast("date")


def week_of(time: Column) -> Column:
    """Return the start date (Monday) of the timestamp's week."""
    return F.trunc(timestamp_to_date(time), "week")


def hour_of(time: Column) -> Column:
    """Truncate a timestamp to the hour."""
    return timestamp_to_date(time).cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour(time)
    )


def stamp_of(time: Column) -> Column:
    """Format a timestamp as ``yyyyMMdd_HHmmss``, as used in run directory names."""
    return F.translate(F.substring_index(time.cast("string"), ".", 1), " -:", "_")
