"""Apply a data quality gate to multiple deliveries in one job."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.columns import CSV_NAME_BY_COLUMN
from labelmill.functions.keys import not_empty
from labelmill.operators import rules
from labelmill.operators.cleaning import row_count_aggregates
from labelmill.operators.deliveries import count_per_delivery
from labelmill.operators.joins import semi_join_high_match
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import output_folder
from labelmill.sources.tables import load_table


def validate_deliveries(
    label_rows: DataFrame, deliveries: DataFrame, suite: Sequence[rules.Rule]
) -> DataFrame:
    """Validate each delivery independently, using only rows with a non-empty key.

    Returns one row per delivery with its row counts, ``passed`` and ``failed_rules``.
    """
    has_key = not_empty(F.col("image_id"))
    checked_columns = {
        c: name
        for c, name in CSV_NAME_BY_COLUMN.items()
        if name in rules.null_checked_columns(suite)
    }
    null_counts = [
        F.count_if(has_key & F.isnull(column)).alias(name)
        for column, name in checked_columns.items()
    ]
    schema = [
        (CSV_NAME_BY_COLUMN[c], dtype)
        for c, dtype in label_rows.dtypes
        if c in CSV_NAME_BY_COLUMN
    ]
    metrics = count_per_delivery(
        label_rows, deliveries, *row_count_aggregates(has_key), *null_counts
    ).withColumns(
        {
            "stored_schema": rules.schema_fact(schema),
            "row_count": F.col("transformed_count"),
            "null_counts": rules.null_counts_fact(
                {n: F.col(n) for n in checked_columns.values()}
            ),
        }
    )
    return rules.with_validation_status(metrics, suite).select(
        "delivery_id",
        "initial_count",
        "transformed_count",
        "filtered_count",
        "passed",
        "failed_rules",
    )


def gate_deliveries(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    *,
    suite: Sequence[rules.Rule] = rules.DEFAULT_SUITE,
) -> DataFrame:
    """Publish only the deliveries that pass ``suite``.

    Rows with a non-empty key from passing deliveries are written to ``gated_labels``.
    ``delivery_verdicts`` lists every delivery and the rules it failed.
    """
    output_root = output_folder(spark, output_dir)
    label_rows = load_table(spark, data_dir, "label_rows")
    results = write_parquet(
        validate_deliveries(
            label_rows, load_table(spark, data_dir, "deliveries"), suite
        ),
        f"{output_root}/delivery_verdicts",
    )
    keyed_df = label_rows.filter(not_empty(F.col("image_id")))
    passed_df = semi_join_high_match(
        keyed_df, results.filter("passed").select("delivery_id"), "delivery_id"
    )
    write_parquet(passed_df, f"{output_root}/gated_labels")
    return results.drop("failed_rules")
