"""Load each delivery exactly once, over any number of scheduled runs."""

from __future__ import annotations

import logging
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from labelmill.functions.literals import literal_dataframe
from labelmill.operators.cleaning import Cleaning, RowCounts
from labelmill.operators.joins import skew_join
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.stores import BatchTable
from labelmill.sources.tables import SCHEMAS, load_table

log = logging.getLogger(__name__)


@dataclass(frozen=True)
class UncommittedBatch:
    """A batch that has been written but is not visible to readers until it is committed."""

    number: int
    deliveries: DataFrame
    delivery_count: int
    counts: RowCounts


class IncrementalLoad:
    """Manages ``loaded_labels`` and its commit log, ``loaded_deliveries``, in one directory.

    Each run writes batch n to the table and then to the commit log. If it is interrupted between
    the writes, the next run reuses n and overwrites that batch, so no rows are lost or duplicated
    even if more deliveries have arrived. A delivery must not be listed until all of its rows are
    available.
    """

    def __init__(self, spark: SparkSession, output_dir: str):
        self._rows = BatchTable(
            spark, f"{output_dir}/loaded_labels", SCHEMAS["label_rows"]
        )
        self._ledger = BatchTable(
            spark, f"{output_dir}/loaded_deliveries", "delivery_id bigint"
        )

    def read(self) -> DataFrame:
        """Read the rows of all committed deliveries."""
        return self._rows.read(self._ledger.batches())

    def run(self, label_rows: DataFrame, deliveries: DataFrame) -> dict[str, int]:
        """Load unprocessed deliveries and return statistics for this run."""
        batch = self.write_rows(label_rows, deliveries)
        if batch:
            self.record(batch)
        delivery_count, counts = (
            (batch.delivery_count, batch.counts) if batch else (0, RowCounts(0, 0))
        )
        log.info("Took %d new deliveries: %s", delivery_count, counts)
        return {
            "new_deliveries": delivery_count,
            **counts.as_dict(),
            "stored_total": self.read().count(),
        }

    def write_rows(
        self, label_rows: DataFrame, deliveries: DataFrame
    ) -> UncommittedBatch | None:
        """Step 1: write new deliveries' rows that have a key. Return None if no delivery is new."""
        id_col = F.col("delivery_id")
        observation = Observation()
        id_stats = (
            F.count(id_col).alias("count"),
            F.min(id_col).alias("min"),
            F.max(id_col).alias("max"),
        )
        unprocessed = deliveries.select(id_col).join(
            self._ledger.read(), "delivery_id", "left_anti"
        )
        # Materialize the IDs so both steps see the same set and Spark can broadcast it if small.
        new_deliveries = materialize(unprocessed.observe(observation, *id_stats))
        if not observation.get["count"]:
            return None
        # The range filter prunes files and row groups that contain only earlier deliveries.
        candidates = label_rows.filter(
            id_col.between(observation.get["min"], observation.get["max"])
        )
        batch_number = self._ledger.next_batch()
        counts = Cleaning("image_id", "blank").write(
            skew_join(candidates, new_deliveries, "delivery_id", "left_semi"),
            lambda valid_df: self._rows.rewrite(valid_df, batch_number),
        )
        return UncommittedBatch(
            batch_number, new_deliveries, observation.get["count"], counts
        )

    def record(self, batch: UncommittedBatch) -> None:
        """Step 2: commit the batch by appending its deliveries to the commit log."""
        self._ledger.append(batch.deliveries, batch.number)


def load_new_deliveries(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Append unprocessed deliveries to ``loaded_labels`` and return statistics for this run."""
    report = IncrementalLoad(spark, output_folder(spark, output_dir)).run(
        load_table(spark, data_dir, "label_rows"),
        load_table(spark, data_dir, "deliveries"),
    )
    return literal_dataframe(
        spark, [report], ", ".join(f"{name} bigint" for name in report)
    )
