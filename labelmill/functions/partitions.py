"""Helpers for partition counts, partition ids and row indices within a partition."""

from __future__ import annotations

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

# monotonically_increasing_id stores the row index in these low bits and the partition id above.
_ROW_BITS = 33


def shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's initial number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def partition_id_from_row_id(row_id: Column) -> Column:
    """Extract the partition id from a ``monotonically_increasing_id`` value."""
    return F.shiftright(row_id, _ROW_BITS).cast("int")


def index_in_partition(row_id: Column | None = None) -> Column:
    """Return the 0-based index of ``row_id`` (default: current row) in its source partition."""
    row_id = F.monotonically_increasing_id() if row_id is None else row_id
    return row_id.bitwiseAND((1 << _ROW_BITS) - 1)
