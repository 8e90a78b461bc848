"""Base class for streaming jobs, with checkpointing and exactly-once batch writes."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from labelmill.session import configured

# Jobs must never evict keys, so state grows with the data and must be on disk, not on the heap.
_STATE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


class StreamingJob(ABC):
    """A streaming query that stores its checkpoint and tables under ``<output_dir>/<name>``.

    With a trigger ``interval`` such as ``"1 minute"``, the query runs until stopped. Without one,
    it processes all available data and terminates, which suits scheduled runs.

    ``partitions`` overrides the session's shuffle partition count for this query. Each state
    partition adds overhead to every batch, and the count is fixed when the query first starts.
    """

    name: str
    # Number of batches a merged table accumulates before it is compacted.
    batches_per_fold = 20

    def __init__(
        self,
        spark: SparkSession,
        output_dir: str,
        interval: str | None = None,
        partitions: int | None = None,
    ):
        self.spark = spark
        self.folder = f"{output_dir}/{self.name}"
        self.interval = interval
        self.partitions = partitions

    @abstractmethod
    def read(self) -> DataFrame:
        """Read the output committed so far."""

    @abstractmethod
    def _is_stored(self, batch_id: int) -> bool:
        """Return True if the batch has been fully committed."""

    @abstractmethod
    def _store(self, batch_df: DataFrame, batch_id: int) -> None:
        """Write a batch, or complete a partial write from an interrupted attempt."""

    def _start(
        self, stream_df: DataFrame, output_mode: str = "append"
    ) -> StreamingQuery:
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        writer = (
            stream_df.writeStream.foreachBatch(self._on_batch)
            .outputMode(output_mode)
            .option("checkpointLocation", f"{self.folder}/checkpoint")
            .trigger(**trigger)
        )
        conf = {
            key: self.spark.conf.get(key, default)
            for key, default in _STATE_DEFAULTS.items()
        }
        if self.partitions:
            conf["spark.sql.shuffle.partitions"] = str(self.partitions)
        # The query copies the session config when it starts.
        with configured(self.spark, conf):
            return writer.start()

    def _on_batch(self, batch_df: DataFrame, batch_id: int) -> None:
        if self._is_stored(batch_id):
            # A replayed batch must still be fully consumed, or Spark can't commit its state.
            batch_df.write.format("noop").mode("append").save()
        else:
            self._store(batch_df, batch_id)


@contextmanager
def persisted(rows: DataFrame) -> Iterator[DataFrame]:
    """Persist a DataFrame that feeds multiple outputs, and unpersist it on exit."""
    try:
        yield rows.persist()
    finally:
        rows.unpersist()
