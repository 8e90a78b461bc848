"""Upsert the latest confidence for each (image, label) pair."""

from __future__ import annotations

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from labelmill.operators.deliveries import filter_labelled_rows, received_before
from labelmill.operators.joins import fits_broadcast, skew_join
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.stores import MergedTable
from labelmill.sources.tables import load_table

_SCHEMA = (
    "image_id string, label_name string, confidence string, exported_at timestamp_ntz, "
    "row_id bigint"
)


def newest_per_pair(rows: DataFrame) -> DataFrame:
    """Return the latest row by ``exported_at`` for each (image, label) pair.

    Null timestamps are treated as oldest. The highest ``row_id`` breaks ties.
    """
    latest_first = Window.partitionBy("image_id", "label_name").orderBy(
        F.desc_nulls_last("exported_at"), F.desc("row_id")
    )
    # Spark reduces each pair to one row per task before the shuffle.
    return (
        rows.withColumn("rank", F.row_number().over(latest_first))
        .filter("rank = 1")
        .drop("rank")
    )


class CurrentLabels:
    """A table holding the latest row for each (image, label) pair.

    Merges are idempotent and order-independent: a late-arriving row never overwrites a newer one.
    An interrupted merge leaves the table unchanged.

    For frequent small loads into a large table, increase ``fold_every``: each merge then writes
    only its own rows, and the table is compacted every ``fold_every`` merges.
    """

    def __init__(self, spark: SparkSession, path: str, fold_every: int = 1):
        self._table = MergedTable(spark, path, _SCHEMA, newest_per_pair, fold_every)

    def read(self) -> DataFrame:
        """Read the current rows."""
        return self._table.read()

    def merge(self, label_rows: DataFrame) -> None:
        """Upsert the rows that have both a key and a label."""
        self._table.merge(filter_labelled_rows(label_rows))


def upsert_current_labels(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    history_until: date = date(2025, 3, 17),
) -> DataFrame:
    """Load ``current_labels`` from deliveries before ``history_until``, then upsert other rows."""
    deliveries = load_table(spark, data_dir, "deliveries")
    history = deliveries.filter(received_before(history_until)).select("delivery_id")
    tagged_df = tag_history(load_table(spark, data_dir, "label_rows"), history)
    if not fits_broadcast(history):
        # Both merges read these rows, so materialize them to avoid repeating the shuffle.
        tagged_df = materialize(tagged_df)
    table = CurrentLabels(spark, f"{output_folder(spark, output_dir)}/current_labels")
    table.merge(tagged_df.filter(F.isnotnull("in_history")))
    table.merge(tagged_df.filter(F.isnull("in_history")))
    return table.read()


def tag_history(label_rows: DataFrame, history: DataFrame) -> DataFrame:
    """Return labelled rows with ``in_history`` true for deliveries in ``history``, else null."""
    history_flags = history.withColumn("in_history", F.lit(True))
    return skew_join(
        filter_labelled_rows(label_rows), history_flags, "delivery_id", "left"
    )
