"""Select and publish one run's output for each dataset."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from labelmill.operators import rules, runs
from labelmill.operators.joins import skew_join
from labelmill.sources.parquet import write_parquet
from labelmill.sources.scratch import materialize, output_folder
from labelmill.sources.stores import VersionedTable
from labelmill.sources.tables import SCHEMAS, load_table


def published_outputs(spark: SparkSession, output_dir: str) -> VersionedTable:
    """Return the published table. An interrupted publish leaves the previous version current."""
    schema = f"dataset_id bigint, {SCHEMAS['stored_rows']}"
    return VersionedTable(spark, f"{output_dir}/published_outputs", schema)


def _publish(
    selected_runs: DataFrame, stored_rows: DataFrame, folder: str
) -> DataFrame:
    rows = skew_join(
        stored_rows, selected_runs.select("run_id", "dataset_id"), "run_id"
    )
    return published_outputs(rows.sparkSession, folder).publish(rows)


def publish_latest_outputs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each dataset's latest successful run, and return the published rows."""
    latest_runs = runs.latest_successful_runs(load_table(spark, data_dir, "run_log"))
    stored_rows = load_table(spark, data_dir, "stored_rows")
    return _publish(latest_runs, stored_rows, output_folder(spark, output_dir))


def roll_back_to_valid_run(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish each dataset's latest output that passes the default validation suite.

    Skipped outputs are left in place. The decision for each dataset is written to
    ``rollback_decisions`` and returned.
    """
    folder = output_folder(spark, output_dir)
    stored_rows = load_table(spark, data_dir, "stored_rows")
    metrics = runs.output_facts(
        load_table(spark, data_dir, "run_log"), stored_rows, ["image_id"]
    )
    validated = materialize(
        rules.with_validation_status(metrics, rules.DEFAULT_SUITE).select(
            "dataset_id", "started_at", "run_id", "row_count", "passed"
        )
    )
    latest_valid_runs = (
        validated.filter("passed")
        .groupBy("dataset_id")
        .agg(runs.last_run("row_count").alias("valid"))
    )
    valid_run = F.col("valid")
    is_skipped = valid_run.isNull() | (
        F.struct("started_at", "run_id", "row_count") > valid_run
    )
    decisions = write_parquet(
        skew_join(validated, latest_valid_runs, "dataset_id", "left")
        .groupBy("dataset_id")
        .agg(
            runs.last_run()["run_id"].alias("latest_run_id"),
            F.max("valid.run_id").alias("valid_run_id"),
            F.count_if(is_skipped).alias("skipped_runs"),
            F.zeroifnull(F.max("valid.row_count")).alias("published_count"),
        ),
        f"{folder}/rollback_decisions",
    )
    _publish(decisions.withColumnRenamed("valid_run_id", "run_id"), stored_rows, folder)
    return decisions
