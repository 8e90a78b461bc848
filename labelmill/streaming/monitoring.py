"""Incrementally maintain small summary tables. Each batch writes only the keys it changed."""

from __future__ import annotations

from abc import abstractmethod
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelmill.functions.keys import not_blank
from labelmill.functions.times import hour_of, stamp_of
from labelmill.operators import runs
from labelmill.operators.cleaning import COUNT_COLUMNS, row_count_aggregates
from labelmill.operators.joins import skew_join
from labelmill.sources.stores import MergedTable
from labelmill.streaming.job import StreamingJob


class _SummaryJob(StreamingJob):
    schema: str

    @staticmethod
    @abstractmethod
    def _combine(df: DataFrame) -> DataFrame:
        """Reduce existing and updated rows to one row per key."""

    @cached_property
    def _table(self) -> MergedTable:
        path = f"{self.folder}/table"
        return MergedTable(
            self.spark, path, self.schema, self._combine, self.batches_per_fold
        )

    def read(self) -> DataFrame:
        return self._table.read()

    def _is_stored(self, batch_id: int) -> bool:
        return batch_id <= self._table.last_merged()

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        self._table.merge(batch_df, batch_id)


class HourlyStatistics(_SummaryJob):
    """Count input, output and dropped rows per feed and export hour.

    Each batch's counts are added to the stored totals, so the query needs neither state nor a
    watermark, and a row is counted in its export hour no matter how late it arrives.

    A stream's task count doesn't scale with batch size, so tasks hold only deliveries and the
    counts per feed and hour. Grouping by delivery and hour could yield nearly one group per row.
    """

    name = "hourly_statistics"
    schema = (
        "feed string, hour_start timestamp_ntz, "
        "initial_count bigint, transformed_count bigint, filtered_count bigint"
    )

    def start(self, label_rows: DataFrame, deliveries: DataFrame) -> StreamingQuery:
        """Start the query on a stream of label rows. ``deliveries`` is a static table."""
        self._feeds = deliveries.select("delivery_id", "feed")
        return self._start(
            label_rows.filter(F.isnotnull("exported_at")).select(
                "delivery_id",
                hour_of(F.col("exported_at")).alias("hour_start"),
                not_blank(F.col("image_id")).alias("kept"),
            )
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        sums = [F.sum(name).alias(name) for name in COUNT_COLUMNS]
        return df.groupBy("feed", "hour_start").agg(*sums)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        df = skew_join(batch_df, self._feeds, "delivery_id", hashed=True)
        super()._store(
            df.groupBy("feed", "hour_start").agg(*row_count_aggregates(F.col("kept"))),
            batch_id,
        )


class NullKeyAlerts(_SummaryJob):
    """Maintain one alert, with running counts, for each run that has written a null key.

    The query state tracks counts for all runs, so an alert includes rows before the first null.
    """

    name = "null_key_alerts"
    schema = "run_id bigint, stored_count bigint, null_key_count bigint"

    def start(self, stored_rows: DataFrame) -> StreamingQuery:
        """Start the query on a stream of rows written by runs."""
        return self._start(
            runs.stored_counts(stored_rows).filter("null_key_count > 0"), "update"
        )

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        max_counts = [
            F.max(name).alias(name) for name in ("stored_count", "null_key_count")
        ]
        return df.groupBy("run_id").agg(*max_counts)


class LatestPointers(_SummaryJob):
    """Track the latest successful run for each dataset.

    Late or duplicate log entries never move a pointer back to an older run.
    """

    name = "latest_pointers"
    schema = "dataset_id bigint, started_at timestamp_ntz, run_id bigint"

    def start(self, run_log: DataFrame) -> StreamingQuery:
        """Start the query on a stream of run log entries."""
        successful_runs_df = run_log.filter(F.col("exit_code") == 0)
        return self._start(
            successful_runs_df.select("dataset_id", "started_at", "run_id")
        )

    def read(self) -> DataFrame:
        stamp = stamp_of(F.col("started_at")).alias("stamp")
        return super().read().select("dataset_id", "run_id", stamp)

    @staticmethod
    def _combine(df: DataFrame) -> DataFrame:
        return runs.last_run_per_dataset(df)
