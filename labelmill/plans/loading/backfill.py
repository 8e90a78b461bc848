"""A date-partitioned table that supports backfilling a date range."""

from __future__ import annotations

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.keys import not_blank
from labelmill.operators.cleaning import drop_missing_keys
from labelmill.operators.deliveries import (
    received_before,
    received_day,
    join_deliveries,
)
from labelmill.sources import files
from labelmill.sources.parquet import replace_partitions, write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import SCHEMAS, load_table


class DailyTable:
    """A table of label rows partitioned by ``received_day``."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def exists(self) -> bool:
        """Return whether the table path exists."""
        return files.exists(self.spark, self.path)

    def read(self) -> DataFrame:
        """Read all partitions."""
        schema = f"{SCHEMAS['label_rows']}, received_day date"
        return self.spark.read.schema(schema).parquet(self.path)

    def load(self, label_rows: DataFrame, deliveries: DataFrame, policy: str) -> None:
        """Overwrite the table with the rows whose key is valid under ``policy``."""
        df = _partition_by_received_day(label_rows, deliveries, policy)
        write_parquet(df, self.path, partition_by=["received_day"])

    def backfill(
        self,
        label_rows: DataFrame,
        deliveries: DataFrame,
        policy: str,
        start: date,
        end: date,
    ) -> None:
        """Overwrite partitions from ``start`` to ``end`` inclusive, dropping any left empty."""
        if end < start:
            raise ValueError(f"The backfill ends on {end}, before it starts on {start}")
        in_range = ~received_before(start) & received_before(end + timedelta(days=1))
        df = _partition_by_received_day(label_rows, deliveries.filter(in_range), policy)
        days = (
            start + timedelta(days=offset) for offset in range((end - start).days + 1)
        )
        replace_partitions(df, self.path, "received_day", map(date.isoformat, days))


def _partition_by_received_day(
    label_rows: DataFrame, deliveries: DataFrame, policy: str
) -> DataFrame:
    valid_df = drop_missing_keys(label_rows, "image_id", policy)
    # Rebalance to write one file per small partition and split large partitions across tasks.
    return join_deliveries(valid_df, deliveries, received_day()).hint(
        "rebalance", "received_day"
    )


def backfill_daily_partitions(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    first_day: date = date(2025, 3, 10),
    last_day: date = date(2025, 3, 16),
    policy: str = "blank",
) -> DataFrame:
    """Backfill a date range of ``daily_labels`` with a stricter policy and count rows per day.

    If the table doesn't exist yet, a full load with the ``null`` policy runs first.
    """
    label_rows = load_table(spark, data_dir, "label_rows")
    deliveries = load_table(spark, data_dir, "deliveries")
    table = DailyTable(spark, f"{output_folder(spark, output_dir)}/daily_labels")
    if not table.exists():
        table.load(label_rows, deliveries, "null")
    table.backfill(label_rows, deliveries, policy, first_day, last_day)
    return (
        table.read()
        .groupBy("received_day")
        .agg(
            F.count("*").alias("stored_count"),
            F.count_if(~not_blank(F.col("image_id"))).alias("blank_key_count"),
        )
    )
