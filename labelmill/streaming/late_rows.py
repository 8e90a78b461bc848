"""Join a stream of rows with a stream of delivery notices, regardless of arrival order."""

from __future__ import annotations

from datetime import timedelta
from functools import cached_property

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from labelmill.operators.joins import skew_join
from labelmill.sources.stores import BatchTable, MergedTable
from labelmill.streaming.job import StreamingJob, persisted


class LateRows(StreamingJob):
    """Store rows whose export-to-delivery delay exceeds a threshold.

    Either side can arrive arbitrarily late, so a stream-stream join would keep every row in state
    indefinitely and send all rows of a delivery to one task. Since each delivery has a single
    notice, this job keeps only the notices and the pending rows that have no notice yet.

    Pending rows are appended, and reread only when a batch contains new notices. Matched rows are
    pruned periodically, so the work per batch doesn't grow with the backlog.
    """

    name = "late_rows"

    @cached_property
    def _notices(self) -> MergedTable:
        """Table of one notice per delivery, with the ID of the batch it first appeared in."""

        def get_earliest_notices(df: DataFrame) -> DataFrame:
            earliest = F.min(F.struct("noticed_in", "feed", "received_at")).alias(
                "first"
            )
            return (
                df.groupBy("delivery_id").agg(earliest).select("delivery_id", "first.*")
            )

        schema = "delivery_id bigint, noticed_in bigint, feed string, received_at timestamp_ntz"
        path = f"{self.folder}/notices"
        return MergedTable(
            self.spark, path, schema, get_earliest_notices, self.batches_per_fold
        )

    @cached_property
    def _waiting(self) -> MergedTable:
        """Table of rows that arrived before their notice, retained until pruned."""
        schema = "row_id bigint, delivery_id bigint, exported_at timestamp_ntz"
        path = f"{self.folder}/waiting"
        return MergedTable(
            self.spark, path, schema, lambda df: df, self.batches_per_fold
        )

    @cached_property
    def _late(self) -> BatchTable:
        schema = "row_id bigint, delivery_id bigint, feed string, delay_seconds bigint"
        return BatchTable(self.spark, f"{self.folder}/rows", schema)

    def start(
        self,
        label_rows: DataFrame,
        deliveries: DataFrame,
        max_delay: timedelta = timedelta(hours=24),
    ) -> StreamingQuery:
        """Start the query on both streams. A row is late if its delay exceeds ``max_delay``."""
        self._allowed = max_delay
        labels_df = label_rows.filter(F.isnotnull("exported_at")).select(
            "row_id", "delivery_id", "exported_at"
        )
        notices_df = deliveries.select("delivery_id", "feed", "received_at")
        return self._start(labels_df.unionByName(notices_df, allowMissingColumns=True))

    def read(self) -> DataFrame:
        return self._late.read()

    def _is_stored(self, batch_id: int) -> bool:
        return self._late.has_batch(batch_id)

    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        is_notice = F.isnotnull("received_at")
        batch_col = F.lit(batch_id).cast("bigint")
        self._notices.merge(
            batch_df.filter(is_notice).withColumn("noticed_in", batch_col), batch_id
        )

        incoming_df = batch_df.filter(~is_notice).select(
            "row_id", "delivery_id", "exported_at"
        )
        with (
            persisted(self._notices.read()) as notices_df,
            persisted(_join_notices(incoming_df, notices_df, "left")) as joined_df,
        ):
            new_notices_df = notices_df.filter(F.col("noticed_in") == batch_id)
            has_new_notices = not new_notices_df.isEmpty()
            # Don't prune rows matched in this batch; they are needed if the batch is replayed.
            prior_notices_df = notices_df.filter(F.col("noticed_in") < batch_id).select(
                "delivery_id"
            )
            self._waiting.merge(
                joined_df.filter(F.isnull("received_at")),
                batch_id,
                fold=has_new_notices,
                prune=lambda df: _join_notices(df, prior_notices_df, "left_anti"),
            )
            if has_new_notices:
                newly_matched_df = _join_notices(
                    self._waiting.read(), new_notices_df, "inner"
                )
                joined_df = joined_df.unionByName(newly_matched_df)
            delay = F.col("received_at") - F.col("exported_at")
            late_df = joined_df.filter(delay > F.lit(self._allowed))
            self._late.append(
                late_df.withColumn("delay_seconds", delay.cast("bigint")), batch_id
            )


def _join_notices(df: DataFrame, notices_df: DataFrame, how: str) -> DataFrame:
    """Hash join rows to their notices on ``delivery_id``.

    A stream's task count doesn't scale with batch size, so tasks hold only notices in memory.
    """
    return skew_join(df, notices_df, "delivery_id", how, hashed=True)
